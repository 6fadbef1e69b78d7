"""Pack tokenized documents into training sequences with sum-of-squares online bin packing.

The packer keeps a histogram of open windows (bins) by fill level and places each incoming document
so as to minimize the sum of squared counts. This keeps a few windows open at many levels, so most
documents find an exact fit without lookahead or sorting.

Each task packs documents as it tokenizes them, so full windows are never shuffled. Pieces in windows
still open at the end of a task are repacked in a second pass, in larger partitions and longest
first, which avoids padding on small input files. Any remaining windows are filled by splitting.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm import arrays
from tablewright.llm.runtime import stage
from tablewright.llm.texts import iter_blocks, select_texts
from tablewright.llm.tokenizing import encoder_for
from tablewright.sources.tasks import Batches, map_arrow_batches

# Above this total open-window capacity (32 MB of token IDs), a packer flushes by splitting pieces.
MAX_OPEN_TOKENS = 1 << 23

_WINDOWS_PER_BATCH = 256
_PLACEMENT_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long"


class Piece(NamedTuple):
    """A contiguous slice of one document's token IDs, stored as little-endian uint32."""

    doc_id: int
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // 4

    def part(self, start: int, end: int) -> "Piece":
        """Return the slice of tokens in ``[start, end)``."""
        return self._replace(
            start=self.start + start, ids=self.ids[4 * start : 4 * end]
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer for windows of ``capacity`` tokens, full once at most ``slack`` are free."""

    def __init__(
        self, capacity: int, slack: int = 0, open_tokens: int = MAX_OPEN_TOKENS
    ) -> None:
        self.capacity = capacity
        self._full = capacity - slack
        self.counts = np.zeros(capacity + 1, np.int32)
        self._at_level: dict[int, list[Window]] = defaultdict(list)
        self._most_open = open_tokens // capacity

    def best_level(self, length: int) -> int:
        """Return the fill level where a piece minimizes the sum of squares; ties go to the highest.

        Level 0 means a new window. Level 0 and the full levels are excluded from the sum.
        """
        source_counts = self.counts[: self.capacity - length + 1]
        target_counts = self.counts[length:]
        removal_cost = np.where(source_counts > 0, 1 - 2 * source_counts, 1 << 30)
        insertion_cost = 2 * target_counts + 1
        removal_cost[0] = insertion_cost[max(self._full - length, 0) :] = 0
        return (
            len(source_counts) - 1 - int((removal_cost + insertion_cost)[::-1].argmin())
        )

    def pack(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack pieces in order and yield windows as they fill. Each piece must fit in a window."""
        for piece in pieces:
            level, window = self.best_level(piece.length), []
            if level:
                window = self._at_level[level].pop()
                self.counts[level] -= 1
            window.append(piece)
            level += piece.length
            if level >= self._full:
                yield window
                continue
            self._at_level[level].append(window)
            self.counts[level] += 1
            if len(window) == 1 and self.counts.sum() > self._most_open:
                yield from self.close_by_cutting()

    def take_open(self) -> list[Window]:
        """Remove and return all open windows, fullest first."""
        levels = sorted(self._at_level, reverse=True)
        self.counts[:] = 0
        return [window for level in levels for window in self._at_level.pop(level)]

    def close_by_cutting(self) -> Iterator[Window]:
        """Flush open windows, filling the fullest by splitting pieces from the emptiest.

        Only the last window can remain underfilled.
        """
        windows = deque(self.take_open())
        donor_pieces = []
        while windows:
            window = windows.popleft()
            level = sum(piece.length for piece in window)
            while level < self._full and (donor_pieces or windows):
                donor_pieces = donor_pieces or windows.pop()
                piece, free_tokens = donor_pieces.pop(), self.capacity - level
                window.append(piece.part(0, free_tokens))
                level += window[-1].length
                if piece.length > free_tokens:
                    donor_pieces.append(piece.part(free_tokens, piece.length))
            yield window
        if donor_pieces:
            yield donor_pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    slack: int = 8,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id``, its ``offset`` in that sequence, and its ``ids`` as
    little-endian uint32. Sequences have no gaps and are within ``slack`` tokens of ``capacity``,
    except for at most one per second-pass partition. Sequence IDs are unique but not consecutive.
    ``tokenizer_file`` must be accessible from every executor.

    A null or empty text produces only ``end_id``. A text longer than ``capacity`` fills whole
    sequences, and its remainder is packed like a document. Ties go to the fullest window. Rows with
    a null ID are dropped, and duplicate rows are packed separately. Other columns are ignored, and
    empty input produces an empty result.
    """
    if not 0 <= slack < capacity:
        raise ValueError("The slack must be at least 0 and less than the capacity.")
    packer_kwargs = {"capacity": capacity, "slack": slack}
    encode_and_pack = partial(
        _pack_texts, tokenizer_file=tokenizer_file, end_id=end_id, **packer_kwargs
    )
    first_pass = stage(
        map_arrow_batches(select_texts(docs), encode_and_pack, _PLACEMENT_SCHEMA)
    )
    is_open = F.col("sequence_id") < 0
    remaining = first_pass.filter(is_open)
    repartitioned = remaining.repartition(
        remaining.count() * capacity // MAX_OPEN_TOKENS + 1, "sequence_id"
    )
    sorted_pieces = repartitioned.sortWithinPartitions(
        F.octet_length("ids").desc(), *Piece._fields
    )
    second_pass = stage(
        map_arrow_batches(
            sorted_pieces.select(*Piece._fields),
            partial(_pack_remaining_pieces, **packer_kwargs),
            _PLACEMENT_SCHEMA,
        )
    )
    length = F.expr("octet_length(ids) div 4").alias("length")
    pieces = first_pass.filter(~is_open).unionByName(second_pass)
    return pieces.select(
        "doc_id", "start", length, "doc_tokens", "sequence_id", "offset", "ids"
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return the ``length``, piece ``offsets`` and padded ``ids`` for each ``sequence_id``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "length",
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count("length") == 1, ids).otherwise(padded).alias("ids"),
    )


def _encode_pieces(
    batches: Batches, tokenizer_file: str, end_id: int, capacity: int
) -> Iterator[Piece]:
    for block in iter_blocks(batches):
        ids, offsets = encoder_for(tokenizer_file).encode(block)
        ids_with_eos = np.insert(ids, offsets[1:], end_id)
        encoded_docs = arrays.to_binary_array(
            ids_with_eos, 4 * (offsets + np.arange(len(offsets)))
        ).to_pylist()
        for doc_id, data in zip(block.doc_ids.tolist(), encoded_docs, strict=True):
            doc = Piece(doc_id, 0, len(data) // 4, data)
            yield from (
                doc.part(start, start + capacity)
                for start in range(0, doc.length, capacity)
            )


def _pack_texts(
    batches: Batches, tokenizer_file: str, end_id: int, capacity: int, slack: int
) -> Batches:
    packer = SumOfSquaresPacker(capacity, slack)
    full_windows = packer.pack(
        _encode_pieces(batches, tokenizer_file, end_id, capacity)
    )
    yield from _windows_to_batches(full_windows, _generate_sequence_ids(pass_no=0))
    # A negative sequence ID marks a window as still open.
    yield from _windows_to_batches(
        packer.take_open(),
        (~sequence_id for sequence_id in _generate_sequence_ids(pass_no=0)),
    )


def _pack_remaining_pieces(batches: Batches, capacity: int, slack: int) -> Batches:
    packer = SumOfSquaresPacker(capacity, slack)
    full_windows = packer.pack(
        Piece(**row) for batch in batches for row in batch.to_pylist()
    )
    yield from _windows_to_batches(
        chain(full_windows, packer.close_by_cutting()),
        _generate_sequence_ids(pass_no=1),
    )


def _generate_sequence_ids(pass_no: int) -> Iterator[int]:
    return count((2 * TaskContext.get().partitionId() + pass_no) << 32)


def _windows_to_batches(
    windows: Iterable[Window], sequence_ids: Iterator[int]
) -> Batches:
    windows_with_ids = zip(windows, sequence_ids)
    columns = [*Piece._fields, "sequence_id", "offset"]
    schema = pa.schema(
        {name: pa.binary() if name == "ids" else pa.int64() for name in columns}
    )
    while chunk := list(islice(windows_with_ids, _WINDOWS_PER_BATCH)):
        rows = []
        for window, sequence_id in chunk:
            offset = 0
            for piece in window:
                rows.append((*piece, sequence_id, offset))
                offset += piece.length
        yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=schema)
