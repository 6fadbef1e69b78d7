"""Task-level helpers to process documents as blocks of UTF-8 bytes and split them into words."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm import arrays
from tablewright.sources.tasks import Batches

BLOCK_BYTES = 1 << 20

# Lookup tables that flag which byte values can be part of a word.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (null becomes empty) and ``extra_cols``, dropping null ids."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    selected = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text, *extra_cols
    )
    return selected.filter(F.col("doc_id").isNotNull())


def total_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end of ``data``."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


class Words(NamedTuple):
    """Words stored as byte ranges of ``data``. Document i starts at word index ``offsets[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        windows = sliding_uint64(self.data)
        lengths = self.ends - self.starts

        def hash_chunk(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            value = windows[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return arrays.mix64(
                value + remaining.view(np.uint64) * arrays.GOLDEN_RATIO_64
            )

        hashes = hash_chunk(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        offsets = 8 * arrays.ranges(1, extra_chunks)
        tails = hash_chunk(self.starts[word_idx] + offsets, lengths[word_idx] - offsets)
        hashes[long_words] += np.add.reduceat(
            tails, arrays.lengths_to_offsets(extra_chunks)[:-1]
        )
        return hashes

    def values(self, indices: np.ndarray | None = None) -> pa.BinaryArray:
        """Return the bytes of the words at ``indices``, or of all words by default."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        word_indices = np.arange(len(self.starts)) if indices is None else indices
        return arrays.to_binary_array(self.data, boundaries).take(2 * word_indices)

    def joined(self, keep: np.ndarray) -> pa.StringArray:
        """Join each document's words selected by the ``keep`` mask with single spaces."""
        indices = np.flatnonzero(keep)
        lists = arrays.to_list_array(
            self.values(indices), np.searchsorted(indices, self.offsets)
        )
        return pc.binary_join(lists, b" ").view(pa.string())


class Block(NamedTuple):
    """A batch of rows and their concatenated texts. Text i starts at byte ``offsets[i]``."""

    rows: pa.RecordBatch
    data: bytes
    offsets: np.ndarray

    @property
    def doc_ids(self) -> np.ndarray:
        """The document id of each row."""
        return self.rows["doc_id"].to_numpy()

    def lowered(self) -> "Block":
        """Return a copy of the block with only the ASCII letters in ``data`` lowercased."""
        return self._replace(data=self.data.lower())

    def texts(self) -> list[bytes]:
        """Return each text as bytes."""
        return arrays.to_binary_array(self.data, self.offsets).to_pylist()

    def words(self, word_bytes: bytes = NOT_WHITE_SPACE) -> Words:
        """Split each text into words, the maximal runs of bytes flagged in ``word_bytes``."""
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        starts, ends = arrays.true_runs(is_word_byte, self.offsets)
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def iter_blocks(batches: Batches, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split batches into blocks of at most ``max_bytes`` bytes of ``text``.

    A text that exceeds the limit gets its own block.
    """
    # Workers are reused, so their allocators would otherwise retain peak memory from earlier steps.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for batch in batches:
        data, offsets = arrays.flat_bytes(batch["text"])
        for start, end in arrays.chunk_ranges(offsets, max_bytes):
            yield Block(
                batch.slice(start, end - start),
                data[offsets[start] : offsets[end]].tobytes(),
                offsets[start : end + 1] - offsets[start],
            )
