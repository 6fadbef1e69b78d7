import random
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import count_min
from tablewright.llm.substring_dedup import remove_repeated_passages
from tablewright.llm.texts import select_texts
from tests.llm.corpus import (
    documents,
    random_text,
    make_documents_df,
    split_ascii_words,
)
from tests.support import tuples


def brute_force(rows, window):
    tokenized = [(row[0], split_ascii_words(row[1])) for row in rows]

    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(ngram for _, words in tokenized for ngram in get_ngrams(words))
    results = []
    for doc_id, words in tokenized:
        starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        retained_words = [
            word for index, word in enumerate(words) if index not in removed
        ]
        results.append((doc_id, len(words), len(removed), " ".join(retained_words)))
    return sorted(results)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("window, counters_per_entry", [(35, 0.01), (3, 8), (1, 8)])
def test_dedup_matches_brute_force_for_any_sketch_size(
    spark, window, counters_per_entry
):
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, documents()), window, counters_per_entry
    )
    assert tuples(deduped_df) == brute_force(documents(), window)


def test_count_min_sketch_never_underestimates_and_is_mostly_exact():
    keys = np.random.default_rng(0).integers(-5000, 5000, 10_000).astype(np.int32)
    true_counts = np.bincount(keys + 5000)[keys + 5000]
    estimates = count_min.estimate_counts(
        keys, np.ones(len(keys), np.int8), 8 * len(keys)
    )
    assert (estimates >= true_counts).all() and (estimates == true_counts).mean() > 0.99


def test_prefilter_skips_unique_text(spark):
    def find_runs(block):
        words = block.words()
        return count_min.find_anchored_runs(words.hashes(), words.offsets, 35, 18)

    rng = random.Random(0)
    rows = [(doc_id, random_text(rng, 500)) for doc_id in range(50)]
    texts_df = select_texts(make_documents_df(spark, [*rows, (50, rows[0][1])]))
    candidate_rows = count_min.find_repeat_candidates(
        texts_df, find_runs, 3000
    ).collect()
    window_counts = {
        row.doc_id: sum(run.length for run in row.candidates) for row in candidate_rows
    }
    assert window_counts.pop(0) == window_counts.pop(50) == 466
    assert sum(window_counts.values()) < 0.02 * 49 * 466


def test_duplicate_rows_count_as_repeats_and_null_ids_are_dropped(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "e"), (None, "x y z"), (2, "x y z")]
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows), window=3)
    assert tuples(deduped_df) == [
        (1, 1, 0, "e"),
        (1, 4, 4, ""),
        (1, 4, 4, ""),
        (2, 3, 0, "x y z"),
    ]
