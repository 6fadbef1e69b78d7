"""Build a positional inverted index over a corpus and run phrase and proximity searches on it.

The index is partitioned by document. It is a Parquet table with one row per segment (a few
megabytes of text), holding the segment's terms and their posting lists. Neither building nor
searching shuffles the corpus, and frequent words do not become hot keys.

The search items are never collected in one place either. Tasks convert them to phrase blocks and
write those to the shared scratch directory. Each search task decodes a few segments once, then
matches one phrase block at a time against them, using only the posting lists for that block's terms.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII case folding.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm import arrays
from tablewright.llm.runtime import SharedFolder, write_table
from tablewright.llm.texts import (
    ALPHANUMERIC,
    Block,
    iter_blocks,
    select_texts,
    total_bytes,
)
from tablewright.sources.scratch import scratch_path
from tablewright.sources.tasks import Batches, map_arrow_batches

SEGMENT_BYTES = 4 << 20

# Maximum bytes of search item text per phrase block, not counting one long item.
ITEM_BLOCK_BYTES = 4 << 20

_SEGMENTS_PER_CHUNK = 4
_CANDIDATES_PER_CHUNK = 1 << 20
_MATCH_SCHEMA = "doc_id long, item_id string, start long, end long"
_SEGMENT_SCHEMA = """doc_ids array<long>, n_words array<long>,
    terms binary, term_lengths binary, frequencies binary, gaps binary"""


def build_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write a positional index of all words in ``docs`` to a new table at ``path`` and return it."""
    build_segments = partial(_index_segments, segment_bytes=segment_bytes)
    return write_table(
        map_arrow_batches(select_texts(docs), build_segments, _SEGMENT_SCHEMA), path
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``n_words`` of every indexed row."""
    return index.select(F.inline(F.arrays_zip("doc_ids", "n_words"))).toDF(
        "doc_id", "n_words"
    )


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int = 13,
    slop: int = 0,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Search the indexed documents for phrases from ``items`` (columns ``item_id`` and ``text``).

    An item's phrases are its word n-grams of length ``window``, or the whole item if it is shorter.
    A match contains a phrase's words in order, with at most ``slop`` intervening words in total.
    Returns ``doc_id``, ``item_id`` as a string, and the word span from ``start`` to ``end``
    (exclusive) covered by overlapping matches. Items are searched in size-bounded blocks stored as
    scratch files, so the result must not outlive the enclosing ``scratch_scope``.
    """
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    items = items.filter(F.col("text").isNotNull())
    repartitioned = items.repartition(total_bytes(items) // block_bytes + 1)
    folder = SharedFolder.at(
        index.sparkSession, scratch_path(index.sparkSession, "phrases")
    )
    write_phrases = partial(
        _store_phrases, folder=folder, window=window, block_bytes=block_bytes
    )
    files = [
        row["file"]
        for row in map_arrow_batches(
            repartitioned, write_phrases, "file string"
        ).collect()
    ]
    return map_arrow_batches(
        index,
        partial(_search_blocks, folder=folder, files=files, slop=slop),
        _MATCH_SCHEMA,
    )


def _dictionary_encode_words(
    block: Block,
) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Return the term dictionary, each word's term ID, and each text's word offset."""
    words = block.lowered().words(ALPHANUMERIC)
    encoded = words.values().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.offsets


class _Phrases(NamedTuple):
    """A block of dictionary-encoded search phrases.

    Phrase i is ``words[starts[i]:][:lengths[i]]``, as indices into ``terms``, from ``items[i]``.
    """

    item_ids: pa.StringArray
    terms: pa.BinaryArray
    words: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: Block, window: int) -> "_Phrases":
        terms, term_ids, offsets = _dictionary_encode_words(block)
        word_counts = np.diff(offsets)
        phrase_counts = np.maximum(word_counts - window + 1, word_counts > 0)
        item_indices = np.repeat(np.arange(len(word_counts)), phrase_counts)
        starts = arrays.ranges(offsets[:-1], phrase_counts)
        lengths = np.minimum(word_counts, window)[item_indices]
        return cls(
            block.rows["item_id"], terms, term_ids, item_indices, starts, lengths
        )

    @classmethod
    def read(cls, folder: SharedFolder, name: str) -> "_Phrases":
        with folder.open(name) as file:
            batch = pa.ipc.open_stream(file).read_next_batch()
        item_ids, terms, *numeric_columns = (
            column.flatten() for column in batch.columns
        )
        return cls(item_ids, terms, *(column.to_numpy() for column in numeric_columns))

    def write(self, folder: SharedFolder, name: str) -> None:
        columns = [
            arrays.to_list_array(values, np.array([0, len(values)])) for values in self
        ]
        batch = pa.record_batch(columns, list(self._fields))
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with (
            folder.create(name) as file,
            pa.ipc.new_stream(file, batch.schema, options=options) as writer,
        ):
            writer.write_batch(batch)


def _store_phrases(
    batches: Batches, folder: SharedFolder, window: int, block_bytes: int
) -> Batches:
    for block in iter_blocks(batches, block_bytes):
        name = f"{uuid4().hex}.arrow"
        _Phrases.of(block, window).write(folder, name)
        yield pa.record_batch({"file": [name]})


def _index_segments(batches: Batches, segment_bytes: int) -> Batches:
    def encode_varints(values: np.ndarray) -> pa.BinaryArray:
        return arrays.pack_varints(values, np.array([0, len(values)]))

    for block in iter_blocks(batches, segment_bytes):
        terms, term_ids, offsets = _dictionary_encode_words(block)
        term_bytes, term_offsets = arrays.flat_bytes(terms)
        frequencies = np.bincount(term_ids)
        positions = (
            np.sort((term_ids.astype(np.int64) << 32) | np.arange(len(term_ids)))
            & 0xFFFFFFFF
        )
        # Term IDs follow first-occurrence order, so first positions ascend and can be delta-encoded.
        gaps = np.diff(positions, prepend=0)
        posting_starts = arrays.lengths_to_offsets(frequencies)[:-1]
        gaps[posting_starts] = np.diff(positions[posting_starts], prepend=0)
        yield pa.record_batch(
            {
                "doc_ids": [block.doc_ids],
                "n_words": [np.diff(offsets)],
                "terms": [term_bytes.tobytes()],
                "term_lengths": encode_varints(np.diff(term_offsets)),
                "frequencies": encode_varints(frequencies),
                "gaps": encode_varints(gaps),
            }
        )


class _Segment(NamedTuple):
    """A decoded index segment. Term i's posting list starts at ``lists[i]`` in ``positions``."""

    doc_ids: pa.Int64Array
    offsets: np.ndarray
    terms: pa.BinaryArray
    lists: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Segment":
        term_lengths, frequencies, gaps = (
            arrays.unpack_varints(batch[name])[0]
            for name in ("term_lengths", "frequencies", "gaps")
        )
        posting_offsets = arrays.lengths_to_offsets(frequencies)
        prefix_sums = np.cumsum(gaps)
        shifts = (
            np.cumsum(gaps[posting_offsets[:-1]]) - prefix_sums[posting_offsets[:-1]]
        )
        return cls(
            batch["doc_ids"].flatten(),
            arrays.lengths_to_offsets(batch["n_words"].flatten().to_numpy()),
            arrays.to_binary_array(
                batch["terms"][0].as_py(), arrays.lengths_to_offsets(term_lengths)
            ),
            posting_offsets,
            (prefix_sums + np.repeat(shifts, frequencies)).astype(np.uint32),
        )


class _Postings:
    """One segment's postings for the query terms, as sorted ``term_id << 32 | position`` keys."""

    def __init__(self, segment: _Segment, query_terms: pa.BinaryArray) -> None:
        query_term_ids = (
            pc.index_in(segment.terms, query_terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        matched = np.flatnonzero(query_term_ids >= 0)
        matched = matched[np.argsort(query_term_ids[matched])]
        counts = segment.lists[matched + 1] - segment.lists[matched]
        positions = segment.positions[arrays.ranges(segment.lists[matched], counts)]
        entries = positions + np.repeat(query_term_ids[matched] << 32, counts)
        self._entries = np.append(entries, np.iinfo(np.int64).max)
        self.frequencies = np.zeros(len(query_terms), np.int64)
        self.frequencies[query_term_ids[matched]] = counts
        self._lists = arrays.lengths_to_offsets(self.frequencies)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        indices = arrays.ranges(self._lists[term_ids], self.frequencies[term_ids])
        return self._entries[indices] & 0xFFFFFFFF

    def distances(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each position's distance to its term's next occurrence (very large if none)."""
        search_keys = (term_ids.astype(np.int64) << 32) + positions
        return self._entries[np.searchsorted(self._entries, search_keys)] - search_keys


def _find_phrase_occurrences(
    postings: _Postings, term_ids: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield match rows, starts and ends for equal-length phrases, one per row of ``term_ids``."""
    frequency_order = np.argsort(postings.frequencies[term_ids], axis=1)
    rarest_terms = term_ids[np.arange(len(term_ids)), frequency_order[:, 0]]
    counts = postings.frequencies[rarest_terms]
    for lo, hi in arrays.chunk_ranges(
        arrays.lengths_to_offsets(counts * (slop + 1)), _CANDIDATES_PER_CHUNK
    ):
        rows = np.repeat(np.arange(lo, hi), counts[lo:hi])
        starts = postings.positions(rarest_terms[lo:hi]) - frequency_order[rows, 0]
        rows = np.repeat(rows, slop + 1)
        starts = (starts[:, None] - np.arange(slop + 1)).ravel()
        rows = rows[starts >= 0]
        starts = starts[starts >= 0]
        for word_indices in frequency_order.T[1:]:
            is_candidate = (
                postings.distances(
                    term_ids[rows, word_indices[rows]], starts + word_indices[rows]
                )
                <= slop
            )
            rows = rows[is_candidate]
            starts = starts[is_candidate]
        # Each term is within slop of its expected position. Verify order by matching greedily.
        ends = starts
        for word_index, column in enumerate(term_ids.T):
            ends = (
                ends + np.minimum(postings.distances(column[rows], ends), slop + 1) + 1
            )
            within_slop = ends - starts <= word_index + 1 + (slop if word_index else 0)
            rows = rows[within_slop]
            starts = starts[within_slop]
            ends = ends[within_slop]
        yield rows, starts, ends


def _search_blocks(
    batches: Batches, folder: SharedFolder, files: list[str], slop: int
) -> Batches:
    decoded = (
        _Segment.of(batch.slice(row, 1))
        for batch in batches
        for row in range(len(batch))
    )
    while segments := list(islice(decoded, _SEGMENTS_PER_CHUNK)):
        for name in files:
            yield from _search_segments(segments, _Phrases.read(folder, name), slop)


def _search_segments(segments: list[_Segment], phrases: _Phrases, slop: int) -> Batches:
    for segment in segments:
        postings = _Postings(segment, phrases.terms)
        missing_cumsum = arrays.lengths_to_offsets(
            postings.frequencies[phrases.words] == 0
        )
        has_all_terms = (
            missing_cumsum[phrases.starts + phrases.lengths]
            == missing_cumsum[phrases.starts]
        )
        for length in np.unique(phrases.lengths[has_all_terms]):
            candidates = np.flatnonzero(has_all_terms & (phrases.lengths == length))
            term_ids = phrases.words[
                phrases.starts[candidates, None] + np.arange(length)
            ]
            for rows, starts, ends in _find_phrase_occurrences(
                postings, term_ids, slop
            ):
                yield _merge_match_spans(
                    segment,
                    phrases.item_ids,
                    phrases.items[candidates[rows]],
                    starts,
                    ends,
                )


def _merge_match_spans(
    segment: _Segment,
    item_ids: pa.StringArray,
    item_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Drop matches that cross document boundaries and merge overlapping spans per item."""
    offsets = segment.offsets
    within_doc = ends <= offsets[np.searchsorted(offsets, starts, "right")]
    starts, ends = (
        np.sort((item_indices[within_doc] << 32) | bounds[within_doc])
        for bounds in (starts, ends)
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    (item_indices, starts), ends = (
        np.divmod(starts[is_boundary[:-1]], 1 << 32),
        ends[is_boundary[1:]] & 0xFFFFFFFF,
    )
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": segment.doc_ids.take(doc_indices),
            "item_id": item_ids.take(item_indices),
            "start": starts - offsets[doc_indices],
            "end": ends - offsets[doc_indices],
        }
    )
