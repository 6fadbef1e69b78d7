"""Exact deduplication using an extendible hash index on shared storage.

A text's key is a hash of its bytes. The directory maps the leading bits of a key to a bucket,
which is one Parquet file of distinct texts. Before texts are added, every bucket that would
overflow is split in two, and the directory doubles if that bucket spans only one slot. Each
bucket covers a key range and is written by a single task, which resolves hash collisions by
chaining and byte comparison. Unchanged buckets keep their existing files.

Files are immutable. Each index version is a bucket metadata table that is written last, so an
interrupted job leaves the previous version intact. That table stays distributed: each task plans
the splits for one directory region, and only the bucket depths are collected, to route the texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tablewright.llm import arrays
from tablewright.llm.runtime import SharedFolder, stage, write_table
from tablewright.llm.texts import iter_blocks, select_texts
from tablewright.operators.lookups import Lookup, apply_lookups
from tablewright.sources.filesystem import create_text, last_name_matching, read_text
from tablewright.sources.scratch import scratch_path
from tablewright.sources.tasks import Batches, map_arrow_batches, task_count

KEY_BITS = 62

# The directory uses one byte per slot, so this caps its broadcast size at 16 MB.
MAX_DEPTH = 24

# Each task plans the splits for up to 2 ** REGION_BITS slots.
REGION_BITS = 12

_BUCKETS_PER_TASK = 4
_ENTRY_OVERHEAD = 200
_COMBINE_BUFFER_BYTES = 16 << 20
_BUCKET_SCHEMA = "first_key long, depth int, size long, file string"
_ENTRY_SCHEMA = "key long, text binary, keep_id long, group_size long"


class BucketDirectory:
    """Maps each of ``2 ** depth`` slots to its bucket's local depth (shared leading key bits)."""

    def __init__(self, bucket_depths: np.ndarray) -> None:
        self.depth = int(bucket_depths.max())
        self.slots = np.repeat(
            bucket_depths.astype(np.uint8), 1 << (self.depth - bucket_depths)
        )

    def first_keys(self, keys: np.ndarray) -> np.ndarray:
        """Return the first key of the bucket that each key belongs to."""
        suffix_bits = KEY_BITS - self.slots[keys >> (KEY_BITS - self.depth)]
        return keys >> suffix_bits << suffix_bits

    def buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first key and depth of every bucket, in key order."""
        keys = np.arange(len(self.slots)) << (KEY_BITS - self.depth)
        is_bucket_start = self.first_keys(keys) == keys
        return keys[is_bucket_start], self.slots[is_bucket_start].astype(np.int32)

    def split_overfull(self, range_sizes: np.ndarray, capacity: int) -> None:
        """Split buckets until each fits within ``capacity`` or spans a single key range.

        ``range_sizes`` holds the bytes per equal-width key range. Its length is a power of two.
        """
        max_depth = len(range_sizes).bit_length() - 1
        while True:
            keys, depths = self.buckets()
            bucket_sizes = np.add.reduceat(range_sizes, keys >> (KEY_BITS - max_depth))
            needs_split = (bucket_sizes > capacity) & (depths < max_depth)
            if not needs_split.any():
                return
            if depths[needs_split].max() == self.depth:
                self.slots, self.depth = np.repeat(self.slots, 2), self.depth + 1
            self.slots += np.repeat(needs_split, 1 << (self.depth - depths))


class _ChainedHashTable:
    """Hash table of distinct texts, tracking the maximum id and document count of each."""

    def __init__(self) -> None:
        self.chains: dict[int, list[list]] = {}
        self.size = 0

    def add(self, key: int, text: bytes, keep_id: int, group_size: int) -> None:
        chain = self.chains.setdefault(key, [])
        for entry in chain:
            if entry[0] == text:
                entry[1:] = max(entry[1], keep_id), entry[2] + group_size
                return
        chain.append([text, keep_id, group_size])
        self.size += len(text) + _ENTRY_OVERHEAD

    def add_all(self, entries: pa.RecordBatch | pa.Table) -> None:
        columns = (
            entries[name].to_pylist()
            for name in ("key", "text", "keep_id", "group_size")
        )
        for entry in zip(*columns, strict=True):
            self.add(*entry)

    def entries(self) -> pa.RecordBatch:
        rows = [
            (key, *entry) for key in sorted(self.chains) for entry in self.chains[key]
        ]
        columns = [pa.array(column) for column in zip(*rows, strict=True)]
        return pa.record_batch(columns, ["key", "text", "keep_id", "group_size"])


@dataclass(frozen=True)
class TextKeys:
    """Text normalization and hashing settings. Fewer ``bits`` only lengthen collision chains."""

    ignore_case: bool = True
    bits: int = KEY_BITS

    def keyed(
        self, batches: Batches
    ) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
        """Yield the document ids, hash keys and normalized texts of each block."""
        for block in iter_blocks(batches):
            texts = (block.lowered() if self.ignore_case else block).texts()
            hashes = (xxh3_64_intdigest(text) >> (64 - self.bits) for text in texts)
            yield block.doc_ids.tolist(), [
                text_hash << (KEY_BITS - self.bits) for text_hash in hashes
            ], texts


@dataclass(frozen=True)
class TextIndex:
    """Deduplication index stored in ``folder``, initially empty. Supports one writer at a time."""

    spark: SparkSession
    folder: str
    keys: TextKeys = TextKeys()
    bucket_bytes: int = 8 << 20

    def buckets(self) -> DataFrame:
        """Return the first key, depth, size and file of each bucket."""
        if version := self._version():
            table_name = read_text(
                self.spark, f"{self.folder}/version-{version:08d}.txt"
            )
            return self.spark.read.schema(_BUCKET_SCHEMA).parquet(
                f"{self.folder}/{table_name}"
            )
        return self.spark.sql(
            "SELECT 0L first_key, 0 depth, 0L size, string(NULL) file"
        )

    def entries(self, with_text: bool = True) -> DataFrame:
        """Return each distinct ``text`` with ``key``, ``keep_id``, ``group_size`` and ``digest``."""
        fields = [*_ENTRY_SCHEMA.split(", "), "digest binary"]
        fields = [
            field for field in fields if with_text or not field.startswith("text")
        ]
        file_names = self.buckets().select("file").dropna()
        read = partial(
            _read_buckets, files=self._files(), columns=[f.split()[0] for f in fields]
        )
        return stage(
            map_arrow_batches(
                file_names.repartition(self._tasks(file_names)), read, ", ".join(fields)
            )
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Add documents and return each one's duplicate group across the entire index.

        The output schema matches ``find_exact_duplicate_groups``.
        """
        texts = select_texts(docs)
        fingerprint = partial(_fingerprint_texts, keys=self.keys)
        fingerprints = stage(
            map_arrow_batches(
                texts, fingerprint, "doc_id long, key long, size long, digest binary"
            )
        )
        directory, buckets = self._make_room(fingerprints)
        combine = partial(
            _combine_duplicates,
            keys=self.keys,
            directory=self.spark.sparkContext.broadcast(directory),
        )
        self._publish(
            map_arrow_batches(texts, combine, f"{_ENTRY_SCHEMA}, first_key long"),
            buckets,
        )
        group_lookup = Lookup(self.entries(with_text=False), ["key", "digest"], "inner")
        return apply_lookups(fingerprints, group_lookup).select(
            "doc_id", "keep_id", "group_size", "digest"
        )

    def _version(self) -> int:
        name = last_name_matching(self.spark, f"{self.folder}/version-*.txt")
        return int(name.removeprefix("version-").removesuffix(".txt")) if name else 0

    def _files(self) -> SharedFolder:
        return SharedFolder.at(self.spark, f"{self.folder}/buckets")

    def _tasks(self, buckets: DataFrame) -> int:
        return task_count(self.spark, buckets.count(), _BUCKETS_PER_TASK)

    def _make_room(self, fingerprints: DataFrame) -> tuple[BucketDirectory, DataFrame]:
        """Plan bucket splits. Return the new directory and its buckets with their source files."""
        current_buckets = self.buckets()
        combined = current_buckets.unionByName(
            fingerprints.select("size"), allowMissingColumns=True
        )
        total_bytes, depth = combined.agg(F.sum("size"), F.max("depth")).first()
        max_depth = min(
            MAX_DEPTH, max(depth, (total_bytes // self.bucket_bytes).bit_length() + 2)
        )
        incoming_sizes = (
            fingerprints.dropDuplicates(["key", "size"])
            .groupBy(F.shiftright("key", KEY_BITS - max_depth).alias("slot"))
            .agg(F.sum("size").alias("arriving"))
        )
        first_slot = F.shiftright("first_key", KEY_BITS - max_depth)
        capacity = self.bucket_bytes
        bucket_slots = F.sequence(
            first_slot, first_slot + F.expr(f"(1 << ({max_depth} - depth)) - 1")
        )

        def plan_splits(region: pa.Table) -> pa.Table:
            return _split_region(region.sort_by("slot"), max_depth, capacity)

        buckets = stage(
            current_buckets.withColumn("slot", F.explode(bucket_slots))
            .join(incoming_sizes, "slot", "left")
            .groupBy(F.shiftright("slot", REGION_BITS))
            .applyInArrow(plan_splits, f"{_BUCKET_SCHEMA}, changes boolean")
        )
        ordered_depths = F.sort_array(F.collect_list(F.struct("first_key", "depth")))[
            "depth"
        ]
        regions = buckets.groupBy(F.shiftright(first_slot, REGION_BITS).alias("region"))
        depths = (
            regions.agg(ordered_depths.cast("array<byte>"))
            .toArrow()
            .sort_by("region")[1]
        )
        return (
            BucketDirectory(
                depths.combine_chunks().flatten().to_numpy().astype(np.int32)
            ),
            buckets,
        )

    def _publish(self, entries: DataFrame, buckets: DataFrame) -> None:
        files = self._files()
        changed_buckets = buckets.filter("changes")

        def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _rewrite_bucket(batches, files)

        rewritten_buckets = (
            entries.unionByName(changed_buckets, allowMissingColumns=True)
            .repartition(self._tasks(changed_buckets), "first_key")
            .groupBy("first_key")
            .applyInArrow(rewrite, _BUCKET_SCHEMA)
        )
        unchanged_buckets = buckets.filter(~F.col("changes")).drop("changes")
        version = self._version() + 1
        table_name = f"directory-{uuid4().hex}"
        write_table(
            rewritten_buckets.unionByName(unchanged_buckets),
            f"{self.folder}/{table_name}",
        )
        create_text(self.spark, f"{self.folder}/version-{version:08d}.txt", table_name)


def find_exact_duplicate_groups(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Assign each row to a group of identical texts. ``ignore_case`` applies to ASCII letters only.

    Returns ``doc_id``, ``keep_id`` (the group's maximum id), ``group_size`` and ``digest``, the
    SHA-256 of the normalized text. The index is temporary; use ``TextIndex`` to persist one for
    incremental loads.

    A null text is treated as empty. Texts are compared without truncation. Rows with a null id
    are dropped. All other rows are returned and counted, including duplicates. Other columns are
    ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    return TextIndex(
        spark, scratch_path(spark, "text-index"), TextKeys(ignore_case)
    ).add(docs)


def _fingerprint_texts(batches: Batches, keys: TextKeys) -> Batches:
    for doc_ids, text_keys, texts in keys.keyed(batches):
        sizes = [len(text) + _ENTRY_OVERHEAD for text in texts]
        digests = [sha256(text).digest() for text in texts]
        yield pa.record_batch(
            {"doc_id": doc_ids, "key": text_keys, "size": sizes, "digest": digests}
        )


def _split_region(slots: pa.Table, max_depth: int, capacity: int) -> pa.Table:
    """Plan the new buckets for a region of 2 ** n adjacent slots, given each slot's old bucket."""
    region_bits = len(slots).bit_length() - 1
    old_depths = slots["depth"].to_numpy()
    old_sizes = slots["size"].to_numpy()
    incoming_sizes = slots["arriving"].fill_null(0).to_numpy()
    relative_depths = np.maximum(old_depths - (max_depth - region_bits), 0)
    directory = BucketDirectory(
        relative_depths[arrays.group_offsets(slots["first_key"].to_numpy())[:-1]]
    )
    directory.split_overfull(
        incoming_sizes + (old_sizes >> (max_depth - old_depths)), capacity
    )
    keys, depths = directory.buckets()
    first_slots = keys >> (KEY_BITS - region_bits)
    depths = depths + (max_depth - region_bits)
    return pa.table(
        {
            "first_key": slots["slot"].to_numpy()[first_slots]
            << (KEY_BITS - max_depth),
            "depth": depths,
            "size": old_sizes[first_slots],
            "file": slots["file"].take(first_slots),
            "changes": (np.add.reduceat(incoming_sizes, first_slots) > 0)
            | (depths > old_depths[first_slots]),
        }
    )


def _read_buckets(batches: Batches, files: SharedFolder, columns: list[str]) -> Batches:
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        with files.open(name) as stream:
            yield from pq.ParquetFile(stream).iter_batches(
                columns=columns, use_threads=False
            )


def _combine_duplicates(
    batches: Batches, keys: TextKeys, directory: Broadcast
) -> Batches:
    """Combine duplicates map-side, so that few copies of a frequent text are shuffled."""

    def assign_buckets(hash_table: _ChainedHashTable) -> pa.RecordBatch:
        entries = hash_table.entries()
        first_keys = directory.value.first_keys(entries["key"].to_numpy())
        return entries.append_column("first_key", pa.array(first_keys))

    buffer = _ChainedHashTable()
    for doc_ids, text_keys, texts in keys.keyed(batches):
        for doc_id, key, text in zip(doc_ids, text_keys, texts, strict=True):
            buffer.add(key, text, doc_id, 1)
        if buffer.size >= _COMBINE_BUFFER_BYTES:
            yield assign_buckets(buffer)
            buffer = _ChainedHashTable()
    if buffer.size:
        yield assign_buckets(buffer)


def _rewrite_bucket(
    batches: Iterable[pa.RecordBatch], files: SharedFolder
) -> pa.RecordBatch:
    """Rewrite a bucket to a new file, given its incoming entries and its single metadata row."""
    hash_table, metadata_rows = _ChainedHashTable(), []
    for batch in batches:
        metadata_rows += batch.filter(batch["key"].is_null()).to_pylist()
        hash_table.add_all(batch.filter(batch["key"].is_valid()))
    first_key, depth, source_file = (
        metadata_rows[0][name] for name in ("first_key", "depth", "file")
    )
    if source_file:
        key_filters = [
            ("key", ">=", first_key),
            ("key", "<", first_key + (1 << KEY_BITS - depth)),
        ]
        with files.open(source_file) as stream:
            hash_table.add_all(
                pq.read_table(stream, filters=key_filters, use_threads=False)
            )
    output_file = f"{first_key:016x}-{uuid4().hex}.parquet" if hash_table.size else None
    if output_file:
        entries = hash_table.entries()
        data, offsets = arrays.flat_bytes(entries["text"])
        digests = pa.array(
            [sha256(text).digest() for text in np.split(data, offsets[1:-1])]
        )
        table = pa.table(entries.append_column("digest", digests))
        with files.create(output_file) as stream:
            pq.write_table(table, stream, compression="zstd", use_dictionary=False)
    return pa.record_batch(
        {
            "first_key": [first_key],
            "depth": pa.array([depth], pa.int32()),
            "size": [hash_table.size],
            "file": pa.array([output_file], pa.string()),
        }
    )
