import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewright.llm import queries
from tablewright.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tablewright.llm.tables import read_table, tokenizer_file
from tests.llm.corpus import documents, make_documents_df
from tests.support import tuples


def make_piece(length):
    return Piece(0, 0, length, bytes(4 * length))


def filling(window):
    return sum(piece.length for piece in window)


@pytest.mark.parametrize("slack", [0, 3])
def test_piece_placement_minimizes_sum_of_squares(slack):
    def simulate_placement(level, length):
        updated = Counter(levels)
        updated.update({level: -1, level + length: 1})
        return {
            fill: count
            for fill, count in updated.items()
            if count and 0 < fill < 30 - slack
        }

    rng, packer, levels = random.Random(2), SumOfSquaresPacker(30, slack), {}
    for length in (rng.randint(1, 30) for _ in range(3000)):
        candidates = sorted(
            (fill for fill in [0, *levels] if fill + length <= 30), reverse=True
        )
        best = min(
            candidates,
            key=lambda fill: sum(
                n * n for n in simulate_placement(fill, length).values()
            ),
        )
        assert packer.best_level(length) == best
        closed, levels = list(packer.pack([make_piece(length)])), simulate_placement(
            best, length
        )
        assert list(map(filling, closed)) == [best + length] * (
            best + length >= 30 - slack
        )
        assert {
            fill: count for fill, count in enumerate(packer.counts) if count
        } == levels


def test_splits_unpackable_pieces_to_bound_memory():
    packer = SumOfSquaresPacker(100, open_tokens=2000)
    closed = []
    for _ in range(1000):
        closed += packer.pack([make_piece(51)])
        assert packer.counts.sum() <= 20
    closed += packer.close_by_cutting()
    assert sum(map(filling, closed)) == 51_000 and len(closed) < 1.05 * 510


def test_packs_every_token_exactly_once_without_gaps(spark, text_folder):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    texts = dict(tuples(read_table(spark, text_folder, "documents"), "doc_id", "text"))
    tokens_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in texts.items()
    }
    pieces = sorted(queries.packed_sequences(spark, text_folder).collect())
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in pieces:
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(tokens),
        )
        assert piece.length and piece.ids_crc32 == zlib.crc32(
            tokens[piece.start :][: piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    _, *lengths = sorted(sequence_lengths.values())
    assert 2040 <= min(lengths) and max(lengths) == 2048
    assert pieces == sorted(queries.packed_sequences(spark, text_folder).collect())


def test_many_small_partitions_yield_minimum_sequences_with_few_splits(spark):
    rng = random.Random(4)
    rows = [(doc_id, "a " * rng.randint(0, 50)) for doc_id in range(4000)]
    docs = make_documents_df(spark, rows, partitions=24)
    pieces = pack_documents(
        docs, tokenizer_file(queries.TOKENIZER), 1, capacity=64, slack=0
    )
    n_tokens = sum(len(text) // 2 + 1 for _, text in rows)
    n_sequences = pieces.select("sequence_id").distinct().count()
    assert n_sequences == -(-n_tokens // 64)
    # Concatenate-and-chunk packs just as densely, but splits a document in nearly every sequence.
    assert pieces.count() - len(rows) < n_sequences / 5


def test_concatenates_pieces_in_order_and_pads_unless_length_is_power_of_two(spark):
    def pack_and_assemble(rows, capacity):
        docs = make_documents_df(spark, rows)
        pieces = pack_documents(docs, tokenizer_file(queries.TOKENIZER), 1, capacity)
        return (
            pieces.collect(),
            assemble_sequences(pieces, capacity, pad_id=7).collect(),
        )

    pieces, sequences = pack_and_assemble(documents()[:60], capacity=300)
    expected_ids = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        expected_ids[piece.sequence_id] += piece.ids
    for row in sequences:
        padding = 0 if row.length.bit_count() == 1 else 300 - row.length
        assert row.ids == expected_ids.pop(row.sequence_id) + b"\7\0\0\0" * padding
    assert not expected_ids
    _, (eos_only,) = pack_and_assemble(
        [(1, None), (2, ""), (2, ""), (3, " \n"), (None, "a")], capacity=300
    )
    assert (eos_only.offsets, eos_only.ids) == ([0, 1, 2, 3], b"\1\0\0\0" * 4)
