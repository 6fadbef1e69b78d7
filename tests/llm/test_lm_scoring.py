import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.lm_scoring import cross_entropy_difference
from tests.llm.corpus import (
    documents,
    lowered,
    make_documents_df,
    split_ascii_words,
    write_tables,
)
from tests.support import tuples


def brute_force(rows, min_count):
    docs = [
        (row[0], split_ascii_words(lowered(row[1])), row[2] == "bb") for row in rows
    ]
    target_counts = Counter(
        word for _, words, in_target in docs if in_target for word in words
    )
    vocab_size = 2 + sum(count >= min_count for count in target_counts.values())

    def to_bigrams(words):
        return list(
            pairwise(
                [
                    0,
                    *(
                        word if target_counts[word] >= min_count else 1
                        for word in words
                    ),
                    0,
                ]
            )
        )

    def fit_model(train_docs):
        bigrams = Counter(pair for words in train_docs for pair in to_bigrams(words))
        unigrams = Counter(word for _, word in bigrams.elements())

        def loss(pair, leave_out, total=unigrams.total()):
            unigram_prob = (unigrams[pair[1]] - leave_out + 1) / (
                total - leave_out + vocab_size
            )
            return -math.log2(
                (bigrams[pair] - leave_out + 200 * unigram_prob)
                / (unigrams[pair[0]] - leave_out + 200)
            )

        return lambda words, leave_out: sum(
            loss(pair, leave_out) for pair in to_bigrams(words)
        ) / (len(words) + 1)

    target = fit_model(words for _, words, in_target in docs if in_target)
    background = fit_model(words for _, words, _ in docs)
    losses = [
        (i, len(words) + 1, target(words, in_target), background(words, 1))
        for i, words, in_target in docs
    ]
    return sorted((*row, row[2] - row[3]) for row in losses)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("min_count", [1, 2, 9])
def test_scores_match_brute_force(spark, min_count):
    rows = [*documents(), documents()[4]]
    docs = make_documents_df(spark, [*rows, (None, "no id", "bb")])
    scores = cross_entropy_difference(docs, F.col("lang") == "bb", min_count=min_count)
    assert tuples(scores) == [
        pytest.approx(row) for row in brute_force(rows, min_count)
    ]


def test_vocabulary_over_one_million_words_is_not_truncated(spark):
    n_words = (1 << 20) + 5
    text = " ".join(f"w{number:x}" for number in range(n_words))
    scores = cross_entropy_difference(
        make_documents_df(spark, [(1, text), (2, text)]), F.lit(True)
    )
    # Every token and bigram occurs twice, so its leave-one-out count is 1.
    unigram_prob = 2 / (2 * (n_words + 1) - 1 + n_words + 2)
    loss = -math.log2((1 + 200 * unigram_prob) / (1 + 200))
    assert tuples(scores) == [
        pytest.approx((i, n_words + 1, loss, loss, 0)) for i in (1, 2)
    ]


def test_blocks_without_words_are_scored(spark):
    rows = [(1, None, "bb"), (2, " ", "aa"), (3, "a b a b c", "bb")]
    docs = make_documents_df(spark, rows[:2]).union(make_documents_df(spark, rows[2:]))
    scores = cross_entropy_difference(docs, F.col("lang") == "bb")
    assert tuples(scores) == [pytest.approx(row) for row in brute_force(rows, 2)]


def test_in_domain_documents_score_lowest_even_when_unlabelled(spark):
    rows = [row for row in documents()[:90] if len(row[1]) > 400]
    in_target = (F.col("lang") == "bb") & (F.col("doc_id") % 2 == 0)
    scores = cross_entropy_difference(make_documents_df(spark, rows), in_target)
    expected = {row[0] for row in rows if row[2] == "bb"}
    assert {
        doc_id for _, doc_id in tuples(scores, "score", "doc_id")[: len(expected)]
    } == expected


def test_scores_are_finite_with_empty_target_set(spark):
    scores = cross_entropy_difference(
        make_documents_df(spark, [(1, None), (2, "a b")]), F.lit(None)
    )
    assert [math.isfinite(score) for (score,) in tuples(scores, "score")] == [
        True,
        True,
    ]


def test_query_uses_high_quality_non_harmful_documents_as_target(spark, tmp_path):
    labels_by_lang = {
        "bb": [(1, 0), (1, 0)],
        "aa": [(1, 1)],
        "cc": [(0, 0), (1, None)],
        None: [],
    }
    labels = [
        (row[0], *label) for row in documents() for label in labels_by_lang[row[2]]
    ]
    folder = write_tables(
        spark, tmp_path, documents=documents(), labels=[*labels, (9999, 1, 0)]
    )
    scores = queries.target_likeness(spark, folder)
    assert tuples(scores) == [pytest.approx(row) for row in brute_force(documents(), 2)]
