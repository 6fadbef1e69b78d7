"""Write a corpus as compressed token ids with random access for training.

Documents are range-partitioned by id, and each task writes files of a few million ids:

    magic bytes "TWPF0001"
    blocks of 128 ids, in patched frame-of-reference encoding (see ``pfor``)
    block byte offsets relative to the first block, including the final end offset
    document ids, then document token offsets, including the final end offset
    block count and document count

All indexes are little-endian 64-bit integers. The folder's ``manifest`` table, written last, lists
the files and their global start offsets. Files missing from the manifest are ignored.
"""

from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import arrays, pfor
from tablewright.llm.runtime import SharedFolder, stage
from tablewright.llm.texts import iter_blocks, select_texts
from tablewright.llm.tokenizing import encoder_for
from tablewright.operators.ordered import with_running_total
from tablewright.sources.filesystem import exists
from tablewright.sources.scratch import scratch_scope
from tablewright.sources.tasks import Batches, map_arrow_batches, task_count

MAGIC = b"TWPF0001"
IDS_PER_FILE = 1 << 22

_FILES_PER_TASK = 16
_IDS_PER_BATCH = 1 << 19
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, start long"


class TokenFile:
    """Random-access reader for a token file. Only the indexes are held in memory."""

    def __init__(self, stream: pa.NativeFile) -> None:
        if stream.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("Not a token file.")
        footer_pos = stream.size() - 16
        n_blocks, n_documents = np.frombuffer(
            stream.read_at(16, footer_pos), "<i8"
        ).tolist()
        index_size = 8 * (n_blocks + 2 * n_documents + 2)
        indexes = np.frombuffer(
            stream.read_at(index_size, footer_pos - index_size), "<i8"
        )
        split_points = [n_blocks + 1, n_blocks + 1 + n_documents]
        self._block_offsets, self.doc_ids, self.offsets = np.split(
            indexes, split_points
        )
        self._stream = stream

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        if start == end:
            return np.zeros(0, np.uint32)
        offsets = self._block_offsets[
            start // pfor.BLOCK_SIZE : -(-end // pfor.BLOCK_SIZE) + 1
        ]
        data = self._stream.read_at(offsets[-1] - offsets[0], len(MAGIC) + offsets[0])
        ids = pfor.decode(np.frombuffer(data, np.uint8), offsets[:-1] - offsets[0])
        return ids[start % pfor.BLOCK_SIZE :][: end - start]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    ids_per_file: int = IDS_PER_FILE,
    seed: int | None = None,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ``doc_id`` order.

    With a ``seed``, the order is random instead, but reproducible for the same stored ``docs``.
    ``folder`` must not already contain a manifest, and ``tokenizer_file`` must be readable from
    every executor.

    A null or empty text produces only ``end_id``. Texts are never truncated. Rows with a null id
    are dropped. Rows with duplicate ids are all written, ordered by text. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(folder)
    write = partial(
        _write_files,
        files=SharedFolder.at(spark, folder),
        tokenizer_file=tokenizer_file,
        end_id=end_id,
        ids_per_file=ids_per_file,
    )
    texts = select_texts(docs).withColumn(
        "rank", F.col("doc_id") if seed is None else F.rand(seed)
    )
    sorted_df = texts.repartitionByRange("rank").sortWithinPartitions("rank", "text")
    schema = "file string, place long, n_documents long, n_tokens long"
    with scratch_scope(spark):
        files_df = stage(map_arrow_batches(sorted_df, write, schema)).withColumn(
            "corpus", F.lit(0)
        )
        manifest = with_running_total(files_df, "corpus", "place", "n_tokens", "end")
        start = (F.col("end") - F.col("n_tokens")).alias("start")
        manifest.select("file", "n_documents", "n_tokens", start).write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the global token offset. ``ids`` is packed as little-endian uint32 values.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files_df = manifest.repartition(
        task_count(spark, manifest.count(), _FILES_PER_TASK)
    )
    read = partial(_read_files, files=SharedFolder.at(spark, folder))
    return map_arrow_batches(
        files_df, read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_file_contents(
    batches: Batches, tokenizer_file: str, end_id: int, ids_per_file: int
) -> Iterator[list[np.ndarray]]:
    """Yield the document ids, document lengths and token ids for each output file."""
    buffer, n_tokens = [], 0
    for block in iter_blocks(batches, ids_per_file // 2 + 1):
        ids, offsets = encoder_for(tokenizer_file).encode(block)
        buffer.append(
            (block.doc_ids, np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id))
        )
        n_tokens += len(buffer[-1][2])
        if n_tokens >= ids_per_file:
            yield [np.concatenate(column) for column in zip(*buffer, strict=True)]
            buffer, n_tokens = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]


def _write_files(
    batches: Batches,
    files: SharedFolder,
    tokenizer_file: str,
    end_id: int,
    ids_per_file: int,
) -> Batches:
    first_index = TaskContext.get().partitionId() << 32
    contents = _iter_file_contents(batches, tokenizer_file, end_id, ids_per_file)
    for index, (doc_ids, lengths, ids) in enumerate(contents, first_index):
        name = f"{index:016x}-{uuid4().hex}.tokens"
        with files.create(name) as stream:
            _write_file(stream, doc_ids, lengths, ids)
        entry = {
            "file": name,
            "place": index,
            "n_documents": len(doc_ids),
            "n_tokens": len(ids),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _write_file(
    stream: pa.NativeFile, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray
) -> None:
    stream.write(MAGIC)
    block_sizes = []
    for start in range(0, len(ids), _IDS_PER_BATCH):
        data, offsets = pfor.encode(ids[start : start + _IDS_PER_BATCH])
        stream.write(data)
        block_sizes.append(np.diff(offsets))
    block_offsets = arrays.lengths_to_offsets(np.concatenate(block_sizes))
    counts = [len(block_offsets) - 1, len(doc_ids)]
    indexes = [block_offsets, doc_ids, arrays.lengths_to_offsets(lengths), counts]
    stream.write(np.concatenate(indexes).astype("<i8").tobytes())


def _read_files(batches: Batches, files: SharedFolder) -> Batches:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with files.open(entry["file"]) as stream:
            token_file = TokenFile(stream)
            for start, end in arrays.chunk_ranges(token_file.offsets, _IDS_PER_BATCH):
                offsets = token_file.offsets[start : end + 1]
                ids = token_file.read(offsets[0], offsets[-1])
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": arrays.to_binary_array(ids, 4 * (offsets - offsets[0])),
                    }
                )
