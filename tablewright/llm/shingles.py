"""Task-level word shingling, circulant MinHash and exact Jaccard similarity."""

from dataclasses import dataclass
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.llm import arrays
from tablewright.llm.components import min_reachable_nodes
from tablewright.llm.texts import Block

UNIVERSE_SIZE = 1 << 21

_SHINGLES_PER_CHUNK = 1 << 10
_MATRIX_CELLS = 1 << 22


def build_shingle_sets(block: Block, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased first. A text with fewer than ``width`` words produces a single
    shingle of all its words, or an empty set if it has no words.
    """
    words = block.lowered().words()
    hashes = words.hashes()
    shingles = arrays.window_hashes(hashes, width)
    shingle_sets = []
    for start, end in zip(
        words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True
    ):
        if end - start < width:
            shingle_sets.append(
                arrays.mix64(arrays.window_hashes(hashes[start:end], end - start))
            )
        else:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(
                doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
            )
    return shingle_sets


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures of length ``bands * rows`` from two permutations (Li and Li's C-MinHash).

    The first permutation is applied to the universe once. Signature value k is the minimum over
    the set of the second permutation, circularly shifted by k. All hash values of an element are
    therefore contiguous in one lookup table. With the defaults, two sets with Jaccard similarity
    0.8 have a three in a million chance of sharing no band.
    """

    bands: int = 32
    rows: int = 5
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one shingle set."""
        initial_perm, shifted_perms = permutations(self.seed, self.bands * self.rows)
        signature = np.full(shifted_perms.shape[1], UNIVERSE_SIZE, np.int32)
        elements = initial_perm[(shingles % UNIVERSE_SIZE).view(np.int64)]
        for start in range(0, len(elements), _SHINGLES_PER_CHUNK):
            values = shifted_perms[elements[start : start + _SHINGLES_PER_CHUNK]]
            np.minimum(signature, values.min(axis=0), out=signature)
        return signature

    def band_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of LSH keys per set, hashing each band's index and signature values."""
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
        for row in range(self.rows):
            keys = arrays.mix64(keys + signatures[:, row :: self.rows])
        return keys.view(np.int64)


@cache
def permutations(seed: int, shifts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view of the second in which column k is shifted by k."""
    rng = np.random.default_rng(seed)
    first, second = (rng.permutation(UNIVERSE_SIZE).astype(np.int32) for _ in range(2))
    return first, sliding_window_view(np.append(second, second[: shifts - 1]), shifts)


def cluster_by_jaccard(
    shingles: np.ndarray, offsets: np.ndarray, percent: int
) -> np.ndarray:
    """Label each set with the lowest set index in its connected component.

    Two sets are adjacent if their exact Jaccard similarity is at least ``percent`` percent. All
    pairs are compared, so this is intended for a few hundred sets.
    """
    sizes = np.diff(offsets)
    order = np.argsort(shingles, kind="stable")
    doc_freqs = np.diff(arrays.group_offsets(shingles[order]))
    set_ids = arrays.offsets_to_segment_ids(offsets)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    column_offsets = arrays.lengths_to_offsets(doc_freqs)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_size = max(1, _MATRIX_CELLS // len(sizes))
    for start in range(0, len(doc_freqs), chunk_size):
        chunk = column_offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(sizes), len(chunk) - 1), np.float32)
        incidence[
            set_ids[chunk[0] : chunk[-1]], arrays.offsets_to_segment_ids(chunk)
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    adjacency = 100 * intersections >= percent * (
        sizes[:, None] + sizes - intersections
    )
    return min_reachable_nodes(len(sizes), *np.nonzero(adjacency))
