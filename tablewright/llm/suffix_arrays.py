"""Build per-shard suffix and longest common prefix (LCP) arrays, and merge sorted shards."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.llm import arrays

# Two ranks and a position must fit in one 64-bit sort key. Symbols must be positive, because 0 is
# the end-of-text sentinel.
MAX_SYMBOLS = 1 << 21

_SYMBOLS_PER_COMPARISON = 16


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse, the rank of the suffix at each position.

    Uses Larsson-Sadakane prefix doubling: suffixes with the same first ``depth`` symbols form a
    group, which takes the rank of its last member. Sorting a group by the ranks ``depth``
    positions ahead doubles the depth. Singleton groups are final and skipped in later passes.
    """
    size = len(symbols)
    if size >= MAX_SYMBOLS:
        raise ValueError(f"A shard must have fewer than {MAX_SYMBOLS} symbols.")
    # Pack the suffix position into the key's low bits, since sort is much faster than argsort.
    bits = size.bit_length()
    keys, depth = _pack_leading_symbols(symbols, 63 - bits)
    order = np.empty(size, np.int64)
    ranks = np.full(size + 1, -1, np.int32)
    suffixes = unsorted = np.arange(size)
    while len(unsorted):
        keys = np.sort((keys << bits) | suffixes)
        suffixes = keys & (1 << bits) - 1
        group_offsets = arrays.group_offsets(keys >> bits)
        group_ranks = np.repeat(unsorted[group_offsets[1:] - 1], np.diff(group_offsets))
        order[unsorted], ranks[suffixes] = suffixes, group_ranks
        has_next = group_ranks != unsorted
        tied = np.flatnonzero(has_next | np.roll(has_next, 1))
        suffixes = suffixes[tied]
        unsorted = unsorted[tied]
        keys = (
            (group_ranks[tied] << bits) + ranks[np.minimum(suffixes + depth, size)] + 1
        )
        depth *= 2
    return order, ranks[:size]


def _pack_leading_symbols(symbols: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into ``bits`` bits; return the keys and symbol count."""
    alphabet = np.cumsum(np.bincount(symbols) > 0)
    bits_per_symbol = int(alphabet[-1]).bit_length()
    padded = np.append(alphabet[symbols], np.zeros(bits // bits_per_symbol, np.int64))
    keys = np.zeros(len(symbols), np.int64)
    for step in range(bits // bits_per_symbol):
        keys <<= bits_per_symbol
        keys |= padded[step : step + len(symbols)]
    return keys, bits // bits_per_symbol


def compute_lcp_array(
    symbols: np.ndarray,
    order: np.ndarray,
    ranks: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``order``, capped at ``limit``.

    Uses Kasai's algorithm: the LCP drops by at most one between consecutive text positions, so
    each comparison resumes from that lower bound. The ranges given by ``starts`` and ``lengths``
    are processed in lockstep. The result is indexed by text position and is 0 outside the ranges.
    """
    padded = np.append(symbols, np.zeros(_SYMBOLS_PER_COMPARISON, symbols.dtype))
    windows = sliding_window_view(padded, _SYMBOLS_PER_COMPARISON)
    # The first suffix has no predecessor, so compare it with the empty suffix.
    predecessors = np.append(len(symbols), order)
    lcp_array = np.zeros(len(symbols), np.int32)
    lcp = np.zeros(len(starts), np.int32)
    for step in range(int(lengths.max(initial=0))):
        active = lengths > step
        starts = starts[active]
        lengths = lengths[active]
        lcp = np.maximum(lcp[active] - 1, 0)
        pos = starts + step
        prev_pos = predecessors[ranks[pos]]
        matching = np.arange(len(pos))
        while len(matching):
            offset = lcp[matching]
            mismatches = (
                windows[pos[matching] + offset] != windows[prev_pos[matching] + offset]
            )
            has_mismatch = mismatches.any(axis=1)
            n_matched = np.where(
                has_mismatch, mismatches.argmax(axis=1), _SYMBOLS_PER_COMPARISON
            )
            lcp[matching] = np.minimum(offset + n_matched, limit)
            matching = matching[~has_mismatch & (lcp[matching] < limit)]
        lcp_array[pos] = lcp
    return lcp_array


class SortedStrings(NamedTuple):
    """Distinct equal-length strings in ascending order, each with its earliest known occurrence."""

    strings: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray


def merge_shards(shards: list[SortedStrings]) -> SortedStrings:
    """Merge shards pairwise by binary search, keeping the earliest occurrence of each string."""
    if len(shards) == 1:
        return shards[0]
    mid = len(shards) // 2
    left = merge_shards(shards[:mid])
    right = merge_shards(shards[mid:])
    insert_indices = np.searchsorted(left.strings, right.strings)
    match_indices = np.minimum(insert_indices, len(left.strings) - 1)
    is_new = left.strings[match_indices] != right.strings
    is_earlier = ~is_new & np.where(
        right.doc_ids == left.doc_ids[match_indices],
        right.starts < left.starts[match_indices],
        right.doc_ids < left.doc_ids[match_indices],
    )

    def merge_field(left_values: np.ndarray, right_values: np.ndarray) -> np.ndarray:
        values = left_values.copy()
        values[insert_indices[is_earlier]] = right_values[is_earlier]
        return np.insert(values, insert_indices[is_new], right_values[is_new])

    return SortedStrings(*map(merge_field, left, right))
