"""Detect and collapse word-level periodic runs (tandem repeats) in text.

Short periods are found by comparing the word sequence with itself at each lag. Doing so for every
lag would be quadratic, so longer periods are searched by seed-and-extend at roughly doubling scales:

1. Hash every n-gram as long as the scale's maximum period, and select the minimum hash (the
   minimizer) in each sliding window.
2. Within a run, the window one period later selects the same n-gram, with no other occurrence in
   between. Two consecutive equal minimizers therefore form a seed whose period is their distance.
3. Compare the words around each seed at that lag to extend it to an exact run.

Hashes only generate candidates; every run is verified against the words. A text of n words needs
about log n scales regardless of content. Documents are independent, so no shuffle is needed.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm import arrays
from tablewright.llm.texts import Words, iter_blocks, select_texts
from tablewright.sources.tasks import Batches, map_arrow_batches

# Periods below this are too short for minimizers, and are scanned directly.
FIRST_SCALE = 8

_COMPARISONS_PER_CHUNK = 1 << 21
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_SCHEMA = """doc_id long, n_words long, n_dropped long,
    runs array<struct<start: long, length: long, period: long>>, text string"""


class _RunCriteria(NamedTuple):
    """Minimum length and repeat count for a periodic span to qualify as a run."""

    min_words: int
    min_repeats: int

    def runs(
        self, starts: np.ndarray, match_lengths: np.ndarray, periods: np.ndarray
    ) -> np.ndarray:
        """Return (start, length, period) rows for the matching spans that meet both thresholds."""
        candidates = np.column_stack([starts, match_lengths + periods, periods])
        return candidates[
            match_lengths + periods
            >= np.maximum(self.min_words, self.min_repeats * periods)
        ]


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` and the collapsed ``text`` per row.

    Words are split on ASCII whitespace and compared exactly. A run is a span that is maximal for
    its smallest ``period`` and has at least ``min_words`` words and ``min_repeats`` periods.
    ``runs`` lists each run's ``start`` (a zero-based word index), ``length`` and ``period``, sorted
    by start and period. Runs may overlap or nest. A word is dropped if it falls in any run after
    that run's first period. The remaining words are joined with single spaces.

    A null or empty text has no runs and becomes an empty string. There is no limit on text or
    period length. Rows with a null ID are dropped, and duplicate rows are preserved. Other columns
    are ignored, and empty input produces an empty result.
    """
    if min_repeats < 3:
        raise ValueError(
            "A run needs three periods or more to hold two windows of minimizers."
        )
    collapse = partial(_collapse_blocks, rule=_RunCriteria(min_words, min_repeats))
    return map_arrow_batches(select_texts(docs), collapse, _SCHEMA)


def _collapse_blocks(batches: Batches, rule: _RunCriteria) -> Batches:
    for block in iter_blocks(batches):
        words = block.words()
        doc_indices, starts, lengths, periods = _find_periodic_runs(words, rule)
        run_offsets = words.offsets[doc_indices] + starts
        drop_mask = arrays.interval_mask(
            run_offsets + periods, run_offsets + lengths, len(words.starts)
        )
        runs = pa.StructArray.from_arrays(
            [starts, lengths, periods], ["start", "length", "period"]
        )
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_words": np.diff(words.offsets),
                "n_dropped": arrays.segment_sums(drop_mask, words.offsets),
                "runs": arrays.to_list_array(
                    runs, np.searchsorted(doc_indices, np.arange(len(words.offsets)))
                ),
                "text": words.joined(~drop_mask),
            }
        )


def _find_periodic_runs(words: Words, rule: _RunCriteria) -> tuple[np.ndarray, ...]:
    """Return the document index, start, length and period of every run, in sorted order."""
    # Surround each text with unique sentinels so that runs cannot cross document boundaries.
    sentinel_indices = np.arange(len(words.offsets))
    word_ids = words.values().dictionary_encode().indices.to_numpy()
    codes = np.insert(word_ids, words.offsets, -1 - sentinel_indices)
    max_period = int(np.diff(words.offsets).max()) // rule.min_repeats
    runs = np.concatenate(
        [*_find_runs_by_lag(codes, rule), *_find_runs_by_scale(codes, rule, max_period)]
    )
    # Deduplicate: a run is also found at multiples of its period, always with the same span.
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[arrays.group_offsets(runs[:, 0], runs[:, 1])[:-1]]
    starts, lengths, periods = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    text_starts = words.offsets + sentinel_indices + 1
    doc_indices = np.searchsorted(text_starts, starts, "right") - 1
    return doc_indices, starts - text_starts[doc_indices], lengths, periods


def _find_runs_by_lag(codes: np.ndarray, rule: _RunCriteria) -> Iterator[np.ndarray]:
    for period in range(1, FIRST_SCALE):
        starts, ends = arrays.true_runs(
            codes[:-period] == codes[period:], np.zeros(1, np.int64)
        )
        yield rule.runs(starts, ends - starts, np.full(len(starts), period))


def _find_runs_by_scale(
    codes: np.ndarray, rule: _RunCriteria, max_period: int
) -> Iterator[np.ndarray]:
    hashes = arrays.mix64(codes.astype(np.uint64))
    prev_width = 1
    min_period = FIRST_SCALE
    while min_period <= max_period:
        width = min_period * rule.min_repeats // 2
        # The widest window that fits twice, one period apart, into the scale's shortest run.
        window = (rule.min_repeats - 1) * min_period - width + 1
        hashes = arrays.window_hashes(hashes, width, prev_width)
        positions, periods = _find_seeds(hashes, window, min_period, width)
        if len(positions):
            yield from _extend_seeds(
                codes, rule, positions - window, positions + width + window, periods
            )
        prev_width, min_period = width, width + 1


def _find_seeds(
    hashes: np.ndarray, window: int, min_period: int, max_period: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find minimizers whose next occurrence is ``min_period`` to ``max_period`` words later.

    Returns their positions and distances, sorted by distance and then position.
    """
    sort_keys = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    minima = arrays.window_minima(sort_keys, window)
    positions = (minima[arrays.group_offsets(minima)[:-1]] & _LOW_32_MASK).astype(
        np.int64
    )
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    distances = np.diff(positions)
    is_seed = (
        (np.diff(hashes[positions]) == 0)
        & (distances >= min_period)
        & (distances <= max_period)
    )
    positions = positions[:-1][is_seed]
    distances = distances[is_seed]
    order = np.lexsort((positions, distances))
    return positions[order], distances[order]


def _extend_seeds(
    codes: np.ndarray,
    rule: _RunCriteria,
    starts: np.ndarray,
    ends: np.ndarray,
    periods: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the runs that lie strictly inside the merged search intervals around the seeds.

    Every window of a run produces a seed, so the merged interval extends past both ends of the run.
    """
    starts = np.maximum(starts, 0)
    ends = np.minimum(ends, len(codes) - periods)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (periods[1:] != periods[:-1]) | (starts[1:] > ends[:-1])
    starts = starts[is_boundary[:-1]]
    periods = periods[is_boundary[:-1]]
    sizes = ends[is_boundary[1:]] - starts
    for lo, hi in arrays.chunk_ranges(
        arrays.lengths_to_offsets(sizes), _COMPARISONS_PER_CHUNK
    ):
        offsets = arrays.lengths_to_offsets(sizes[lo:hi])
        positions = arrays.ranges(starts[lo:hi], sizes[lo:hi])
        lags = np.repeat(periods[lo:hi], sizes[lo:hi])
        match_starts, match_ends = arrays.true_runs(
            codes[positions] == codes[positions + lags], offsets
        )
        is_interior = ~np.isin(match_starts, offsets) & ~np.isin(match_ends, offsets)
        match_starts = match_starts[is_interior]
        match_ends = match_ends[is_interior]
        yield rule.runs(
            positions[match_starts], match_ends - match_starts, lags[match_starts]
        )
