"""Deduplicate byte strings across a corpus using sharded suffix arrays.

1. A count-min prefilter excludes text that cannot be duplicated.
2. The remaining text is split into segments, each holding the strings for one anchor. Segments are
   deduplicated before and after the shuffle, keeping the earliest occurrence.
3. Segments are sorted by anchor and split into shards of bounded size. A shard's suffix and LCP
   arrays group equal strings, which gives each string's first occurrence in that shard.
4. Equal strings have equal anchors, so only strings with a shard's first or last anchor can also
   appear in other shards. These sorted lists are merged across shards by binary search. A very
   frequent anchor simply spans many shards.
5. Every candidate that is not the first occurrence of its string is removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tablewright.llm import arrays, count_min
from tablewright.llm.runtime import stage, stage_result
from tablewright.llm.suffix_arrays import (
    SortedStrings,
    compute_lcp_array,
    merge_shards,
    build_suffix_array,
)
from tablewright.llm.texts import (
    Block,
    iter_blocks,
    sliding_uint64,
    select_texts,
    total_bytes,
)
from tablewright.sources.tasks import Batches, map_arrow_batches

SHARD_BYTES = 1 << 18

_SEPARATOR = 257
_SETTLED = -1
_FIRST_OCCURRENCES_SCHEMA = (
    "part int, strings binary, doc_id array<long>, start array<int>, length array<int>"
)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also occurs earlier.

    ``length`` must be at least 8. Earlier means a smaller ``doc_id``, or a smaller start offset in
    the same document. Strings never span documents and are matched on the original input, before
    any removal. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (start and length of each
    maximal removed run) and ``kept``, the remaining bytes. ``kept`` is binary because a removal can
    split a multi-byte character.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Long texts are
    not truncated. Rows with a null id are dropped. Rows that share an id are all returned and count
    as one document, so a duplicate row is not an earlier occurrence of itself. Other columns are
    ignored, and empty input produces an empty result.
    """
    if length < 8:
        raise ValueError("Strings must be at least 8 bytes long.")
    texts = select_texts(docs)
    n_entries = 2 * total_bytes(texts) // (length - _anchor_bytes(length) + 2)
    candidates = count_min.find_repeat_candidates(
        texts, partial(_find_byte_runs, length=length), n_entries
    )
    first_occurrences = stage_result(
        docs.sparkSession,
        lambda: _find_first_occurrences(
            texts.join(candidates, "doc_id"), length, shard_bytes
        ),
    )
    return map_arrow_batches(
        texts.join(
            candidates.join(first_occurrences, "doc_id", "left"), "doc_id", "left"
        ),
        partial(_remove_spans, length=length),
        """doc_id long, n_bytes long, n_removed long,
        spans array<struct<start: long, length: long>>, kept binary""",
    )


def _find_first_occurrences(
    candidate_docs: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return each document's runs of candidate strings that have no earlier occurrence."""
    parts = int(candidate_docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segments = map_arrow_batches(
        candidate_docs,
        partial(_extract_segments, length=length),
        "anchor int, text binary, doc_id long, start int",
    )
    sorted_segments = (
        segments.groupBy("anchor", "text")
        .agg(F.min(F.struct("doc_id", "start")).alias("earliest"))
        .select("anchor", "text", "earliest.*")
        .repartitionByRange("anchor", "text")
        .sortWithinPartitions("anchor")
    )
    index_shards = partial(
        _index_shards, length=length, shard_bytes=shard_bytes, parts=parts
    )
    occurrences = stage(
        map_arrow_batches(sorted_segments, index_shards, _FIRST_OCCURRENCES_SCHEMA)
    )
    resolved = occurrences.filter(F.col("part") == _SETTLED).select(
        F.inline(F.arrays_zip("doc_id", "start", "length"))
    )
    boundary = occurrences.filter(F.col("part") != _SETTLED).repartitionById(
        parts, "part"
    )
    merged = map_arrow_batches(
        boundary, partial(_merge_partition, length=length), count_min.RUN_SCHEMA
    )
    return count_min.collect_runs_per_document(resolved.unionByName(merged), "firsts")


def _anchor_bytes(length: int) -> int:
    return max(8, length // 3)


def _find_byte_runs(block: Block, length: int) -> count_min.Runs:
    hashes = sliding_uint64(block.data)
    return count_min.find_anchored_runs(
        hashes, block.offsets, length, _anchor_bytes(length), covered=8
    )


def _extract_segments(batches: Batches, length: int) -> Batches:
    for block in iter_blocks(batches):
        candidates = block.rows["candidates"]
        starts, ends = count_min.run_extents(candidates, block.offsets, length)
        non_empty = starts < ends
        starts = starts[non_empty]
        ends = ends[non_empty] + length - 1
        row_indices = np.searchsorted(block.offsets, starts, "right") - 1
        extents = zip(starts.tolist(), ends.tolist(), strict=True)
        yield pa.record_batch(
            {
                "anchor": candidates.flatten().field("key").filter(non_empty),
                "text": pa.array(
                    [block.data[start:end] for start, end in extents], pa.binary()
                ),
                "doc_id": block.doc_ids[row_indices],
                "start": (starts - block.offsets[row_indices]).astype(np.int32),
            }
        )


def _find_distinct_strings(shard: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment and offset of each string's first occurrence, sorted by string."""
    codes = np.frombuffer(shard.data, np.uint8).astype(np.uint16) + 1
    symbols = np.insert(codes, shard.offsets[1:], _SEPARATOR)
    offsets = shard.offsets + np.arange(len(shard.offsets))
    counts = np.diff(shard.offsets) - length + 1
    order, ranks = build_suffix_array(symbols)
    lcp = compute_lcp_array(symbols, order, ranks, offsets[:-1], counts, length)

    starts = order[
        arrays.interval_mask(offsets[:-1], offsets[:-1] + counts, len(symbols))[order]
    ]
    segments = arrays.offsets_to_segment_ids(offsets)[starts]
    local_starts = starts - offsets[segments]
    doc_ranks = np.unique(shard.doc_ids, return_inverse=True)[1]
    sort_keys = ((doc_ranks << 32) + shard.rows["start"].to_numpy())[
        segments
    ] + local_starts
    is_new = lcp[starts] < length
    string_ids = np.cumsum(is_new) - 1
    earliest = np.flatnonzero(
        sort_keys == np.minimum.reduceat(sort_keys, np.flatnonzero(is_new))[string_ids]
    )
    earliest = earliest[arrays.group_offsets(string_ids[earliest])[:-1]]
    return segments[earliest], local_starts[earliest]


def _index_shards(
    batches: Batches, length: int, shard_bytes: int, parts: int
) -> Batches:
    for shard in iter_blocks(batches, shard_bytes):
        segments, local_starts = _find_distinct_strings(shard, length)
        positions = shard.offsets[segments] + local_starts
        anchors = shard.rows["anchor"].to_numpy()
        is_boundary = np.isin(anchors, anchors[[0, -1]])[segments]

        is_resolved = np.zeros(len(shard.data), bool)
        is_resolved[positions[~is_boundary]] = True
        starts, ends = arrays.true_runs(is_resolved, shard.offsets)
        yield _build_first_occurrence_batch(
            shard, np.full(len(starts), _SETTLED), starts, ends - starts, 0
        )

        positions = positions[is_boundary]
        hashes = [
            xxh3_64_intdigest(shard.data[pos : pos + length])
            for pos in positions.tolist()
        ]
        part_ids = np.array(hashes, np.uint64) % parts
        order = np.argsort(part_ids, kind="stable")
        yield _build_first_occurrence_batch(
            shard, part_ids[order], positions[order], np.ones(len(positions)), length
        )


def _build_first_occurrence_batch(
    shard: Block,
    part_ids: np.ndarray,
    positions: np.ndarray,
    counts: np.ndarray,
    prefix_bytes: int,
) -> pa.RecordBatch:
    """Build one row per partition with its first-occurrence runs and ``prefix_bytes`` of each."""
    offsets = arrays.group_offsets(part_ids)
    segments = np.searchsorted(shard.offsets, positions, "right") - 1
    starts = (
        shard.rows["start"].to_numpy()[segments] + positions - shard.offsets[segments]
    )
    strings = sliding_window_view(np.frombuffer(shard.data, np.uint8), prefix_bytes)[
        positions
    ]
    return pa.record_batch(
        {
            "part": part_ids[offsets[:-1]].astype(np.int32),
            "strings": arrays.to_binary_array(
                strings.tobytes(), offsets * prefix_bytes
            ),
            "doc_id": arrays.to_list_array(shard.doc_ids[segments], offsets),
            "start": arrays.to_list_array(starts.astype(np.int32), offsets),
            "length": arrays.to_list_array(counts.astype(np.int32), offsets),
        }
    )


def _merge_partition(batches: Batches, length: int) -> Batches:
    shards = [
        SortedStrings(
            np.frombuffer(strings.as_py(), f"S{length}"),
            doc_ids.values.to_numpy(),
            starts.values.to_numpy(),
        )
        for batch in batches
        for strings, doc_ids, starts in zip(
            batch["strings"], batch["doc_id"], batch["start"], strict=True
        )
    ]
    if shards:
        _, doc_ids, starts = merge_shards(shards)
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": starts, "length": np.ones_like(starts)}
        )


def _remove_spans(batches: Batches, length: int) -> Batches:
    for block in iter_blocks(batches):
        offsets = block.offsets
        is_candidate, is_first = (
            count_min.window_start_mask(block.rows[name], offsets, length)
            for name in ("candidates", "firsts")
        )
        removed = count_min.window_coverage_mask(
            is_candidate & ~is_first, offsets, length
        )
        starts, ends = arrays.true_runs(removed, offsets)
        span_offsets = np.searchsorted(starts, offsets)
        local_starts = starts - offsets[arrays.offsets_to_segment_ids(span_offsets)]
        spans = pa.StructArray.from_arrays(
            [local_starts, ends - starts], ["start", "length"]
        )
        n_removed = arrays.segment_sums(ends - starts, span_offsets)
        kept_bytes = np.frombuffer(block.data, np.uint8)[~removed]
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(offsets),
                "n_removed": n_removed,
                "spans": arrays.to_list_array(spans, span_offsets),
                "kept": arrays.to_binary_array(
                    kept_bytes, offsets - arrays.lengths_to_offsets(n_removed)
                ),
            }
        )
