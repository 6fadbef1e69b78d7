import random

import pytest

from tablewright.llm.decontamination import measure_contamination
from tablewright.llm.positional_index import build_index, find_matches
from tablewright.llm.tables import SCHEMAS
from tests.llm.corpus import make_documents_df
from tests.support import make_df, get_physical_plan, tuples


def brute_force(rows, items, window, slop):
    """Return ``(doc_id, item_id, position)`` for every word covered by a match."""
    hits = set()
    for item_id, item in items:
        item_words = item.split()
        phrases = [
            item_words[i : i + window]
            for i in range(max(len(item_words) - window + 1, 1))
        ]
        for doc_id, text in rows:
            words = text.split()
            for phrase, start in (
                (ngram, pos) for ngram in phrases for pos in range(len(words))
            ):
                lookahead = iter(
                    enumerate(words[start : start + len(phrase) + slop], start)
                )
                positions = [
                    next((pos for pos, token in lookahead if token == word), None)
                    for word in phrase
                ]
                if positions[0] == start and None not in positions:
                    hits |= {
                        (doc_id, str(item_id), pos)
                        for pos in range(start, positions[-1] + 1)
                    }
    return hits


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_are_exact_across_segments_and_item_blocks(spark, tmp_path, slop):
    rng = random.Random(6)

    def make_texts(count, min_words, max_words):
        return [
            " ".join(rng.choices("aabcde", k=rng.randint(min_words, max_words)))
            for _ in range(count)
        ]

    rows = list(enumerate(make_texts(60, 0, 25)))
    items = list(enumerate([*make_texts(12, 1, 7), "a zz"]))
    index = build_index(
        make_documents_df(spark, rows), str(tmp_path / "index"), segment_bytes=200
    )
    benchmark = make_df(spark, SCHEMAS["benchmark"], items)
    matches = find_matches(index, benchmark, window=4, slop=slop, block_bytes=40)
    hits = {
        (doc, item, pos) for doc, item, *span in tuples(matches) for pos in range(*span)
    }
    assert index.count() > 5
    assert hits == brute_force(rows, items, 4, slop)


def test_benchmark_items_are_not_fetched_to_driver_or_broadcast(
    spark, tmp_path, monkeypatch
):
    def fail_if_called(*_):
        pytest.fail("The items must stay in the tasks.")

    rows = [(1, "so item7 is here"), (2, "item31 is here item2 is not")]
    index = build_index(make_documents_df(spark, rows), str(tmp_path / "index"))
    texts = [*(f"item{number} is here" for number in range(40)), "." * 200, ""]
    items = make_df(spark, SCHEMAS["benchmark"], list(enumerate(texts)))
    monkeypatch.setattr(type(items), "toLocalIterator", fail_if_called)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", fail_if_called)
    matches = find_matches(index, items, block_bytes=100)
    assert get_physical_plan(matches).count("+- Scan parquet") == 1
    assert tuples(matches) == [(1, "7", 1, 4), (2, "31", 0, 3)]


def test_flags_five_percent_overlap_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "hit " + "w " * 19),
        (2, "hit " + "w " * 20),
        (3, "x"),
        (3, "x"),
        (None, "hit"),
    ]
    items = make_df(spark, SCHEMAS["benchmark"], [(7, "HIT"), (None, "x")])
    assert tuples(
        measure_contamination(
            make_documents_df(spark, [*rows, (4, None)], partitions=6), items
        )
    ) == [
        (1, 20, 1, ["7"], True),
        (2, 21, 1, ["7"], False),
        (3, 1, 1, [], True),
        (3, 1, 1, [], True),
        (4, 0, 0, [], False),
    ]
