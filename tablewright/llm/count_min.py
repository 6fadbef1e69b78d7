"""Count-min sketch prefilter for windows that may occur more than once in a corpus.

A window is a fixed number of consecutive units (words or bytes). It is keyed by its anchor, or
minimizer: the smallest hash among its shorter n-grams. Equal windows get equal anchors, as the
sketch requires, and adjacent windows usually do too. A run of adjacent windows is therefore a
single sketch entry, which reduces shuffle volume about tenfold. Two equal windows contain their
anchor at two different positions, so counting an anchor's positions never undercounts the
occurrences of any of its windows.

A fixed-size sketch would saturate on a large corpus, so this one has a shard per million entries,
and no task holds more than one shard. Each input block sends its own sparse sketch to the shards.
Each shard merges these and emits the runs with an estimated count of at least two. The sketch
never underestimates, so there are no false negatives.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm import arrays
from tablewright.llm.runtime import stage
from tablewright.llm.texts import Block, iter_blocks
from tablewright.sources.tasks import Batches, map_arrow_batches, task_count

ENTRIES_PER_SHARD = 1 << 20

# With eight counters per entry in each of three rows, 0.2% of singleton entries are overestimated.
COUNTERS_PER_ENTRY = 8.0
DEPTH = 3

RUN_SCHEMA = "doc_id long, start int, length int"

_BLOCK_BYTES = 4 << 20
_WINDOWS_PER_CHUNK = 1 << 15
_MAX_RUN_LENGTH = 1 << 10


class Runs(NamedTuple):
    """Runs of ``length`` consecutive windows that share an ``anchor``.

    ``places`` is the number of positions at which the anchor occurs in the run. ``row`` is the
    document's index in its block, and ``start`` is the first window's position in that document.
    """

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    places: np.ndarray


def find_anchored_runs(
    hashes: np.ndarray, offsets: np.ndarray, window: int, gram: int, covered: int = 1
) -> Runs:
    """Group a block's windows into runs by anchor. Each input hash spans ``covered`` units."""
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    chunk_runs = []
    for chunk_start in range(0, max(len(hashes), 1), _WINDOWS_PER_CHUNK):
        chunk = np.array(
            hashes[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - covered]
        )
        gram_hashes = arrays.window_hashes(chunk, gram, covered)
        chunk_runs.append(
            _find_chunk_runs(
                chunk_start, gram_hashes, window - gram + 1, offsets, start_limits
            )
        )
    return Runs(*map(np.concatenate, zip(*chunk_runs, strict=True)))


def _find_chunk_runs(
    chunk_start: int,
    gram_hashes: np.ndarray,
    grams_per_window: int,
    offsets: np.ndarray,
    start_limits: np.ndarray,
) -> Runs:
    sort_keys = (gram_hashes >> 32 << 32) | np.arange(len(gram_hashes), dtype=np.uint64)
    anchor_positions = arrays.window_minima(sort_keys, grams_per_window).astype(
        np.uint32
    )
    doc_bounds = np.clip(
        np.concatenate([offsets, start_limits]) - chunk_start, 0, len(anchor_positions)
    )
    run_bounds = np.union1d(arrays.group_offsets(anchor_positions), doc_bounds)
    starts = run_bounds[:-1] + chunk_start
    lengths = np.diff(run_bounds)
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < start_limits[rows]
    anchors = gram_hashes[anchor_positions[run_bounds[:-1][in_bounds]]]
    rows, starts, lengths = (
        rows[in_bounds],
        (starts - offsets[rows])[in_bounds],
        lengths[in_bounds],
    )
    # Merge adjacent runs, since periodic text repeats the same anchor at many successive positions.
    merge_offsets = arrays.group_offsets(rows, anchors, starts // _MAX_RUN_LENGTH)
    first_indices = merge_offsets[:-1]
    return Runs(
        rows[first_indices],
        starts[first_indices],
        arrays.segment_sums(lengths, merge_offsets),
        anchors[first_indices],
        np.diff(merge_offsets),
    )


def find_repeat_candidates(
    texts: DataFrame,
    runs_in: Callable[[Block], Runs],
    estimated_entries: int,
    counters_per_entry: float = COUNTERS_PER_ENTRY,
) -> DataFrame:
    """Return ``doc_id`` and ``candidates`` (runs estimated to repeat) for documents that have any.

    Each candidate has a ``start``, a ``length`` and a ``key``, which is 32 bits of its anchor.
    ``estimated_entries`` is the approximate total number of runs and determines the shard count.
    Using fewer counters only increases the false positive rate.
    """
    shards = task_count(texts.sparkSession, estimated_entries, ENTRIES_PER_SHARD)
    # A run's shard depends on its block, so sort to ensure a retried task builds the same blocks.
    sketches = map_arrow_batches(
        texts.sortWithinPartitions("doc_id", "text"),
        partial(_sketch_blocks, runs_in=runs_in, shards=shards),
        """shard int, key array<int>, count array<tinyint>,
        doc_id array<long>, start array<int>, length array<int>""",
    )
    merge = partial(_merge_and_estimate, counters_per_entry=counters_per_entry)
    candidates = map_arrow_batches(
        sketches.repartitionById(shards, "shard"), merge, f"key int, {RUN_SCHEMA}"
    )
    return stage(collect_runs_per_document(candidates, "candidates"))


def _sketch_blocks(
    batches: Batches, runs_in: Callable[[Block], Runs], shards: int
) -> Batches:
    for block in iter_blocks(batches, _BLOCK_BYTES):
        runs = runs_in(block)
        doc_ids = block.doc_ids[runs.row]
        is_duplicate = np.ones(len(doc_ids), bool)
        is_duplicate[np.unique(runs.anchor, return_index=True)[1]] = False
        counts = np.where(
            np.isin(runs.anchor, runs.anchor[is_duplicate | (runs.places > 1)]), 2, 1
        )
        # Any shard emits a run whose count is already two, so only an anchor's first run goes to
        # that anchor's shard. The rest are salted to spread hot anchors across all shards.
        salt = arrays.mix64((doc_ids + runs.start).view(np.uint64))
        shard_ids = (np.where(is_duplicate, salt, runs.anchor >> 32) % shards).astype(
            np.int32
        )
        order = np.argsort(shard_ids, kind="stable")
        offsets = arrays.group_offsets(shard_ids[order])
        columns = {
            "key": runs.anchor.astype(np.int32),
            "count": counts.astype(np.int8),
            "doc_id": doc_ids,
            "start": runs.start.astype(np.int32),
            "length": runs.length.astype(np.int32),
        }
        list_columns = {
            name: arrays.to_list_array(values[order], offsets)
            for name, values in columns.items()
        }
        yield pa.record_batch({"shard": shard_ids[order][offsets[:-1]], **list_columns})


def _merge_and_estimate(batches: Batches, counters_per_entry: float) -> Batches:
    sketches = [
        pa.record_batch(
            {name: batch[name].flatten() for name in batch.schema.names[1:]}
        )
        for batch in batches
    ]
    if not sketches:
        return
    entries = pa.Table.from_batches(sketches)
    width = int(counters_per_entry * len(entries)) + 1
    estimates = estimate_counts(
        entries["key"].to_numpy(), entries["count"].to_numpy(), width
    )
    yield from entries.drop_columns("count").filter(estimates >= 2).to_batches()


def estimate_counts(keys: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Build a count-min sketch from the counts and return its estimate for each key."""
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    hashes = keys.astype(np.uint64)
    counts = counts.astype(np.uint32)
    for _ in range(DEPTH):
        hashes = arrays.mix64(hashes + arrays.GOLDEN_RATIO_64)
        counter_indices = (hashes % width).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, counter_indices, counts)
        np.minimum(estimates, counters[counter_indices], out=estimates)
    return estimates


def collect_runs_per_document(runs: DataFrame, output_column: str) -> DataFrame:
    """Collect ``RUN_SCHEMA`` rows into one array per document, bounded by the document's size."""
    run = F.struct(*runs.drop("doc_id").columns)
    return runs.groupBy("doc_id").agg(F.collect_list(run).alias(output_column))


def run_extents(
    runs: pa.ListArray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's half-open range of window start positions within the block."""
    rows = pc.list_parent_indices(runs).to_numpy()
    flat_runs = runs.flatten()
    # Rows with duplicate ids receive each other's runs, which may be out of bounds, so clamp them.
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])[rows]
    starts = offsets[rows] + flat_runs.field("start").to_numpy()
    ends = starts + flat_runs.field("length").to_numpy()
    return np.minimum(starts, start_limits), np.minimum(ends, start_limits)


def window_start_mask(
    runs: pa.ListArray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the units in a block at which a window from ``runs`` starts."""
    return arrays.interval_mask(*run_extents(runs, offsets, window), offsets[-1])


def window_coverage_mask(
    start_mask: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the units in a block covered by a window that starts at a flagged unit."""
    starts, ends = arrays.true_runs(start_mask, offsets)
    return arrays.interval_mask(starts, ends + window - 1, offsets[-1])
