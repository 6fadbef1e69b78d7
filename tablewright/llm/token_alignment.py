"""Align the output of two tokenizers and count co-occurring token ids.

A text is split into groups at the byte offsets where both tokenizers end a token, and every A token
is linked to every B token in its group. These boundaries are found by a two-pointer merge of sorted
lists. A task merges all documents in a block in lockstep: one state array holds their A and B
pointers, each step advances them all and emits the completed groups, and finished documents are
dropped from the state. Long documents are split at word boundaries into several lanes, so that the
merge stays vectorized.

Alignments are materialized once. Corpus statistics scan them twice: first to count the documents
that link each id pair, then to look up those counts. The most frequent pairs are broadcast, up to a
fixed limit. The rest are joined; because they are rare, the join has no hot keys.
"""

from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm import arrays
from tablewright.llm.runtime import stage, stage_result
from tablewright.llm.texts import iter_blocks, select_texts
from tablewright.llm.tokenizer_pair import ID_BITS, Tokens, pair_for
from tablewright.sources.tasks import Batches, map_arrow_batches

# Maximum number of pairs to broadcast, at 17 bytes per pair.
BROADCAST_PAIRS = 1 << 20

_WORDS_PER_LANE = 128
_TOKENS_PER_CHUNK = 1 << 17
_LINKS_PER_CHUNK = 1 << 20
_PAIR_MASK = (1 << 2 * ID_BITS) - 1

_ALIGNMENT_SCHEMA = """doc_id long, n_a long, n_b long, n_groups long, n_links long,
    a_ids binary, a_cuts binary, b_ids binary, b_cuts binary"""
_SIZE_COLUMNS = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links"]
_TOKEN_COLUMNS = ["a_ids", "a_cuts", "b_ids", "b_cuts"]


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align byte-level BPE tokens (A) of space + text with SentencePiece tokens (B) of text.

    Returns a materialized table with a unique ``row`` id, ``doc_id``, the counts ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links``, the token ids ``a_ids`` and ``b_ids`` as little-endian uint32
    values, and the masks ``a_cuts`` and ``b_cuts`` (one byte per token, 1 if it ends a group).
    Special token strings are treated as plain text. Both files must be readable on every executor.

    A text has no tokens if it is null or empty, or if either tokenizer fails to reproduce its
    bytes. Long texts are not truncated. Rows with a null id are dropped, and duplicate rows are all
    returned. Other columns are ignored, and empty input produces an empty result.
    """
    align = partial(_align_blocks, a_file=a_file, b_file=b_file)
    aligned = map_arrow_batches(select_texts(docs), align, _ALIGNMENT_SCHEMA)
    return stage(aligned.withColumn("row", F.monotonically_increasing_id()))


def format_alignment_groups(aligned: DataFrame) -> DataFrame:
    """Format each row's ``groups`` as ``a1,a2|b1;a3|b2,b3``, or as empty if it has no tokens."""
    return map_arrow_batches(
        aligned.select("row", *_TOKEN_COLUMNS),
        _format_group_batches,
        "row long, groups string",
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """Count the ``documents`` (rows) that link each ``a_id`` and ``b_id`` pair.

    ``is_best`` marks the pairs with the highest count for their A id, including ties.
    """
    partial_counts = map_arrow_batches(
        aligned.select(*_TOKEN_COLUMNS), _count_pairs, "pair long, documents long"
    )
    pair_counts = partial_counts.groupBy("pair").agg(
        F.sum("documents").alias("documents")
    )
    a_id = F.shiftright("pair", ID_BITS)
    # The size of each window partition is bounded by B's vocabulary size.
    max_count = F.max("documents").over(Window.partitionBy(a_id))
    return pair_counts.select(
        a_id.alias("a_id"),
        (F.col("pair") % (1 << ID_BITS)).alias("b_id"),
        "documents",
        (F.col("documents") == max_count).alias("is_best"),
    )


def link_statistics(
    aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS
) -> DataFrame:
    """Return each row's ids and sizes, plus ``n_best`` and ``count_sum`` from ``link_counts``.

    ``n_best`` counts the row's links whose pair is marked ``is_best``, and ``count_sum`` sums the
    corpus-wide counts of all its links. Both are 0 for rows with no tokens. ``broadcast_pairs``
    does not affect the result.
    """

    def build_statistics() -> DataFrame:
        pair = (F.shiftleft("a_id", ID_BITS) + F.col("b_id")).alias("pair")
        counts = stage(link_counts(aligned).select(pair, "documents", "is_best"))
        pairs_bc = aligned.sparkSession.sparkContext.broadcast(
            _collect_frequent_pairs(counts, broadcast_pairs)
        )
        schema = f"""{aligned.select(*_SIZE_COLUMNS).schema.toDDL()}, n_best long, count_sum long,
            rare array<struct<pair: long, links: long>>"""
        frequent_stats = stage(
            map_arrow_batches(
                aligned, partial(_sum_frequent_pairs, shared=pairs_bc), schema
            )
        )
        pairs_bc.destroy()
        rare_stats = (
            frequent_stats.select("row", F.inline("rare"))
            .join(counts, "pair")
            .groupBy("row")
            .agg(
                F.sum(F.when(F.col("is_best"), F.col("links"))).alias("rare_n_best"),
                F.sum(F.col("links") * F.col("documents")).alias("rare_count_sum"),
            )
        )
        totals = [
            (F.col(n) + F.zeroifnull(f"rare_{n}")).alias(n)
            for n in ("n_best", "count_sum")
        ]
        return frequent_stats.join(rare_stats, "row", "left").select(
            *_SIZE_COLUMNS, *totals
        )

    return stage_result(aligned.sparkSession, build_statistics)


def merge_in_lockstep(
    a: Tokens, b: Tokens, lanes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of the A and B tokens that end a group, and the link count per lane.

    ``lanes`` holds the word offsets of the lane boundaries.
    """
    a_ends = np.cumsum(a.byte_lengths)
    b_ends = np.cumsum(b.byte_lengths)
    a_cuts = np.zeros(len(a.ids), bool)
    b_cuts = np.zeros(len(b.ids), bool)
    a_starts = a.offsets[lanes[:-1]]
    b_starts = b.offsets[lanes[:-1]]
    n_links = np.zeros(len(lanes) - 1, np.int64)
    pointers = [a_starts, b_starts, a_starts, b_starts]
    state = np.stack([*pointers, a.offsets[lanes[1:]], np.arange(len(n_links))])
    while state.shape[1]:
        a_pos, b_pos, a_group_start, b_group_start, a_lane_end, lane = state
        end_diff = a_ends[a_pos] - b_ends[b_pos]
        is_boundary = a_cuts[a_pos] = b_cuts[b_pos] = end_diff == 0
        a_pos += end_diff <= 0
        b_pos += end_diff >= 0
        n_links[lane] += is_boundary * (a_pos - a_group_start) * (b_pos - b_group_start)
        state[2:4] += is_boundary * (state[:2] - state[2:4])
        if not (active := a_pos < a_lane_end).all():
            state = state.compress(active, axis=1)
    return a_cuts, b_cuts, n_links


def _align_blocks(batches: Batches, a_file: str, b_file: str) -> Batches:
    for block in iter_blocks(batches):
        a, b, doc_offsets = pair_for(a_file, b_file).encode(block)
        lanes = np.union1d(doc_offsets, np.arange(0, doc_offsets[-1], _WORDS_PER_LANE))
        a_cuts, b_cuts, n_links = merge_in_lockstep(a, b, lanes)
        a_offsets = a.offsets[doc_offsets]
        b_offsets = b.offsets[doc_offsets]
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_a": np.diff(a_offsets),
                "n_b": np.diff(b_offsets),
                "n_groups": arrays.segment_sums(a_cuts, a_offsets),
                "n_links": arrays.segment_sums(
                    n_links, np.searchsorted(lanes, doc_offsets)
                ),
                "a_ids": arrays.to_binary_array(a.ids, 4 * a_offsets),
                "a_cuts": arrays.to_binary_array(a_cuts.view(np.uint8), a_offsets),
                "b_ids": arrays.to_binary_array(b.ids, 4 * b_offsets),
                "b_cuts": arrays.to_binary_array(b_cuts.view(np.uint8), b_offsets),
            }
        )


class _Side(NamedTuple):
    """One tokenizer's ``ids`` in a batch, with group offsets (``groups``) and weights (``times``)."""

    ids: np.ndarray
    groups: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, prefix: str) -> "_Side":
        ids = (
            arrays.flat_bytes(batch[f"{prefix}_ids"])[0]
            .view(np.uint32)
            .astype(np.int64)
        )
        cuts = np.flatnonzero(arrays.flat_bytes(batch[f"{prefix}_cuts"])[0].view(bool))
        return cls(ids, np.append(0, cuts + 1), np.ones(len(ids), np.int64))

    def distinct(self) -> "_Side":
        """Deduplicate ids within each group, weighting each by its occurrence count."""
        keys = arrays.offsets_to_segment_ids(self.groups) << ID_BITS | self.ids
        keys, counts = np.unique(keys, return_counts=True)
        return _Side(
            keys % (1 << ID_BITS), arrays.group_offsets(keys >> ID_BITS), counts
        )


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start, end in arrays.chunk_ranges(
            arrays.flat_bytes(batch["a_cuts"])[1], _TOKENS_PER_CHUNK
        ):
            yield batch.slice(start, end - start)


def _iter_links(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of links as packed (row, A id, B id) keys and their occurrence counts."""
    a, b = _Side.of(batch, "a"), _Side.of(batch, "b")
    row_ids = arrays.offsets_to_segment_ids(
        np.searchsorted(a.groups, arrays.flat_bytes(batch["a_cuts"])[1])
    )
    # In long repetitive text the tokenizers may never share a boundary. Such a group has few
    # distinct ids, so deduplicate them to generate each pair only once.
    if np.diff(a.groups) @ np.diff(b.groups) > _LINKS_PER_CHUNK:
        a, b = a.distinct(), b.distinct()
    group = arrays.offsets_to_segment_ids(a.groups)
    key_prefixes = (row_ids[group] << ID_BITS | a.ids) << ID_BITS
    fanout = np.diff(b.groups)[group]
    for start, end in arrays.chunk_ranges(
        arrays.lengths_to_offsets(fanout), _LINKS_PER_CHUNK
    ):
        a_indices = np.repeat(np.arange(start, end), fanout[start:end])
        b_indices = arrays.ranges(b.groups[group[start:end]], fanout[start:end])
        yield key_prefixes[a_indices] | b.ids[b_indices], a.times[a_indices] * b.times[
            b_indices
        ]


def _sum_by_key(
    keys: list[np.ndarray], values: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each key."""
    keys, values = (
        np.concatenate([np.zeros(0, np.int64), *chunks]) for chunks in (keys, values)
    )
    order = np.argsort(keys, kind="stable")
    offsets = arrays.group_offsets(keys[order])
    return keys[order[offsets[:-1]]], arrays.segment_sums(values[order], offsets)


def _count_pairs(batches: Batches) -> Batches:
    pairs, doc_counts = [], []
    for batch in _split_batches(batches):
        batch_keys = np.zeros(0, np.int64)
        for keys, _ in _iter_links(batch):
            batch_keys = np.sort(np.append(batch_keys, keys))
            batch_keys = batch_keys[arrays.group_offsets(batch_keys)[:-1]]
        batch_keys = np.sort(batch_keys & _PAIR_MASK)
        offsets = arrays.group_offsets(batch_keys)
        pairs.append(batch_keys[offsets[:-1]])
        doc_counts.append(np.diff(offsets))
        if sum(map(len, pairs)) > _LINKS_PER_CHUNK:
            yield pa.record_batch(
                list(_sum_by_key(pairs, doc_counts)), ["pair", "documents"]
            )
            pairs, doc_counts = [], []
    yield pa.record_batch(list(_sum_by_key(pairs, doc_counts)), ["pair", "documents"])


def _collect_frequent_pairs(counts: DataFrame, limit: int) -> list[np.ndarray]:
    """Collect up to ``limit`` of the most frequent pairs.

    Returns one array per column, sorted by pair and ending in a sentinel value.
    """
    bit_length = F.length(F.bin("documents"))
    selected_lengths = []
    for bits, n_pairs in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (limit := limit - n_pairs) >= 0:
            selected_lengths.append(bits)
    table = counts.filter(bit_length.isin(selected_lengths)).toArrow().sort_by("pair")
    sentinels = {"pair": _PAIR_MASK + 1, "documents": 0, "is_best": False}
    return [
        np.append(table[name].to_numpy(), sentinel)
        for name, sentinel in sentinels.items()
    ]


def _sum_frequent_pairs(batches: Batches, shared: Broadcast) -> Batches:
    """Sum each row's link statistics over the broadcast pairs; emit other pairs in ``rare``."""
    frequent_pairs, doc_counts, is_best = shared.value
    for batch in _split_batches(batches):
        row_starts = np.arange(len(batch) + 1) << 2 * ID_BITS
        n_best, count_sum = np.zeros((2, len(batch)), np.int64)
        rare_keys, rare_counts = [], []
        for keys, counts in _iter_links(batch):
            encoded = pa.array(keys & _PAIR_MASK).dictionary_encode()
            pos = np.searchsorted(
                frequent_pairs, pairs := encoded.dictionary.to_numpy()
            )
            pos = np.where(frequent_pairs[pos] == pairs, pos, -1)[
                encoded.indices.to_numpy()
            ]
            offsets = np.searchsorted(keys, row_starts)
            n_best += arrays.segment_sums(counts * is_best[pos], offsets)
            count_sum += arrays.segment_sums(counts * doc_counts[pos], offsets)
            rare_keys.append(keys[pos < 0])
            rare_counts.append(counts[pos < 0])
        keys, counts = _sum_by_key(rare_keys, rare_counts)
        rare = pa.StructArray.from_arrays(
            [keys & _PAIR_MASK, counts], ["pair", "links"]
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in _SIZE_COLUMNS},
                "n_best": n_best,
                "count_sum": count_sum,
                "rare": arrays.to_list_array(rare, np.searchsorted(keys, row_starts)),
            }
        )


@cache
def _build_id_strings(bits: int) -> pa.StringArray:
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(1 << bits) for sep in ",|;"]
    )


def _format_group_batches(batches: Batches) -> Batches:
    for batch in _split_batches(batches):
        a, b = _Side.of(batch, "a"), _Side.of(batch, "b")
        (a_cuts, a_offsets), (b_cuts, b_offsets) = (
            arrays.flat_bytes(batch[f"{n}_cuts"]) for n in "ab"
        )
        sizes = np.column_stack([np.diff(a.groups), np.diff(b.groups)]).ravel()
        is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        indices = np.empty(len(is_b), np.int64)
        indices[~is_b], indices[is_b] = 3 * a.ids + a_cuts, 3 * b.ids + 2 * b_cuts
        id_strings = _build_id_strings(int(indices.max(initial=0) // 3).bit_length())
        data, offsets = arrays.flat_bytes(id_strings.take(indices))
        formatted = arrays.to_binary_array(data, offsets[a_offsets + b_offsets]).view(
            pa.string()
        )
        yield pa.record_batch(
            {"row": batch["row"], "groups": pc.ascii_rtrim(formatted, ";")}
        )
