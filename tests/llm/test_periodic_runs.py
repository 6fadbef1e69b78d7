import random
from hashlib import sha256

import numpy as np
import pytest

from tablewright.llm.periodic_runs import collapse_periodic_runs
from tablewright.llm.queries import periodic_run_report
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, split_ascii_words
from tests.support import get_physical_plan, tuples


def reference_runs(words, min_words=6, min_repeats=4):
    """Return ``(start, length, period)`` for each run by comparing words at every lag."""
    vocab, runs = {}, {}
    word_ids = np.array([vocab.setdefault(word, len(vocab)) for word in words])
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        for start, end in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if end - start + period >= max(min_words, min_repeats * period):
                runs.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda r: r[::2]
    )


def reference_collapse_runs(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def reference_report(doc_id, words):
    runs, longest = reference_runs(words), [None] * 4
    if runs:
        start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2]))
        longest = [start, length, period, 1000 * length // period]
    texts = "".join("{},{},{}\n".format(*run) for run in runs), reference_collapse_runs(
        words, runs
    )
    return (
        doc_id,
        len(runs),
        *longest,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def random_repetitive_words(rng, depth):
    """Generate words that repeat at nested periods, often just below the threshold for a run."""
    if not depth:
        return rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 12))
    pattern = random_repetitive_words(rng, depth - 1) + random_repetitive_words(rng, 0)
    length = len(pattern) * rng.randint(3, 5) + rng.randint(-2, 2)
    return (
        random_repetitive_words(rng, 0)[1:]
        + (pattern * 7)[:length]
        + random_repetitive_words(rng, 0)[1:]
    )


def fibonacci_words(length):
    previous, current = ["a"], ["a", "b"]
    while len(current) < length:
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize("rule", [(6, 4), (2, 3), (40, 5)])
def test_runs_and_collapsed_texts_match_brute_force(spark, rule):
    rng = random.Random(3)
    samples = [
        random_repetitive_words(rng, depth) for depth in [0, 1, 1, 2, 2, 3] * 40
    ] + [fibonacci_words(900)]
    rows = list(
        enumerate(
            [*map(" ".join, samples), *EDGE_CASE_TEXTS, "x x x", "x x x", "x x x"]
        )
    )
    expected = []
    for doc_id, text in [*rows, rows[-1]]:
        words = split_ascii_words(text)
        runs = reference_runs(words, *rule)
        collapsed = reference_collapse_runs(words, runs)
        expected.append(
            (
                doc_id,
                len(words),
                len(words) - len(split_ascii_words(collapsed)),
                runs,
                collapsed,
            )
        )
    docs = make_documents_df(spark, [*rows, rows[-1], (None, "a " * 9)])
    assert tuples(collapse_periodic_runs(docs, *rule)) == expected


def test_detects_runs_at_minimum_length_but_not_below(spark):
    def make_text(period, length):
        return " ".join(f"w{pos % period}" for pos in range(length))

    periods = [*range(2, 300), 1151, 1152, 100_003]
    rows = [
        (sign * q, make_text(q, 4 * q - (sign < 0)))
        for q in periods
        for sign in (1, -1)
    ]
    runs_by_doc = dict(
        tuples(collapse_periodic_runs(make_documents_df(spark, rows)), "doc_id", "runs")
    )
    assert runs_by_doc == {q: [(0, 4 * q, q)] for q in periods} | {
        -q: [] for q in periods
    }


def test_report_breaks_longest_run_ties_by_earliest_start(spark):
    rows = list(
        enumerate(["a b " * 4 + "x " + "c " * 8, "b " + "a " * 500, *EDGE_CASE_TEXTS])
    )
    report = tuples(periodic_run_report(make_documents_df(spark, rows)))
    assert report == [
        reference_report(doc_id, split_ascii_words(text)) for doc_id, text in rows
    ]
    assert report[0][:6] == (0, 2, 0, 8, 2, 4000)


def test_avoids_shuffle_and_handles_empty_input(spark):
    collapsed = collapse_periodic_runs(
        spark.range(0).selectExpr("id AS doc_id", "'' AS text")
    )
    assert "Exchange" not in get_physical_plan(collapsed) and collapsed.collect() == []
