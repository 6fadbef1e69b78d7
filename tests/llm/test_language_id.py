import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import kneser_ney, language_id, queries
from tablewright.llm.language_id import (
    filter_accepted_documents,
    identify_languages,
    train_languages,
)
from tablewright.llm.tables import read_table
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    random_text,
    make_documents_df,
    write_tables,
)
from tests.support import data_folder, tuples


def to_code_points(grams):
    return np.array(
        [[ord(character) for character in gram] for gram in grams], np.uint32
    )


def reference_probability(counts, gram):
    if not gram:
        return 1 / 0x110000
    lower_order_prob = reference_probability(
        Counter(ngram[1:] for ngram in counts), gram[1:]
    )
    context_counts = [
        count for ngram, count in counts.items() if ngram[:-1] == gram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (1 + sum(count == n for count in counts.values()) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[gram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_probabilities_match_interpolated_kneser_ney_and_sum_to_one():
    text = "abracadabra barbara cadaver"
    counts = Counter(text[start : start + 3] for start in range(len(text) - 2))
    model = kneser_ney.fit(to_code_points(counts), np.array(list(counts.values())))
    alphabet = sorted(set(text))
    for context in ("ab", "ra", "zb", "zz"):
        grams = [context + character for character in [*alphabet, "?"]]
        (probs,) = kneser_ney.ngram_probabilities([model], to_code_points(grams))
        assert probs == pytest.approx(
            [reference_probability(counts, gram) for gram in grams]
        )
        assert probs[:-1].sum() + probs[-1] * (
            0x110000 - len(alphabet)
        ) == pytest.approx(1)


@pytest.fixture(scope="module")
def languages(spark):
    return train_languages(make_documents_df(spark, documents()), texts_per_language=25)


def test_identifies_known_languages_and_rejects_unknown_languages(spark, languages):
    rng = random.Random(7)
    known = [
        (random_text(rng, n_words, lang), lang)
        for lang in SYLLABLES
        for n_words in (3, 20, 200)
    ]
    # The dominant language of the longest text only appears after the first million characters.
    known.append(
        (f"{random_text(rng, 160_000, 'aa')} {random_text(rng, 400_000, 'cc')}", "cc")
    )
    unknown = [
        "The quick brown fox jumps over the lazy dog.",
        "Ξεσκεπάζω την ψυχοφθόρα βδελυγμία",
    ]
    rows = list(enumerate([*(text for text, _ in known), *unknown]))
    predictions = sorted(
        identify_languages(make_documents_df(spark, rows), languages).collect()
    )
    assert [row.lang_pred for row in predictions[:10]] == [lang for _, lang in known]
    assert [row.rejected for row in predictions[:9] + predictions[10:]] == [
        False
    ] * 9 + [True] * 2
    assert all(
        row.lang_pred in SYLLABLES and (row.score < 0.5) == row.rejected
        for row in predictions
    )


def test_texts_without_letters_are_undetermined(spark, languages):
    rows = [(1, None), (2, ""), (3, "12 ?! \0"), (3, "12 ?! \0"), (None, "kalo")]
    predictions = identify_languages(make_documents_df(spark, rows), languages)
    assert tuples(predictions) == [
        (doc_id, "und", 0.0, None, True) for doc_id in (1, 2, 3, 3)
    ]
    untrained = identify_languages(make_documents_df(spark, [(1, "kalo")]), [])
    assert tuples(untrained) == [(1, "und", 0.0, None, True)]


def test_accepted_rows_preserve_all_columns(spark, languages):
    docs = make_documents_df(
        spark, [(1, "kalo mine tusa", "wrong label", "web", 14), (2, "???")]
    )
    assert (
        filter_accepted_documents(docs, languages).collect()
        == docs.filter("doc_id = 1").collect()
    )


def acceptance_rates(spark, label):
    """Train on ``label`` and return the held-out acceptance rate for each true language."""
    docs = read_table(spark, data_folder("sf0.01"), "documents")
    is_held_out = F.col("doc_id") % 3 == 0
    models = train_languages(docs.filter(~is_held_out).withColumn("lang", label))
    predictions = identify_languages(docs.filter(is_held_out), models).join(
        docs, "doc_id"
    )
    return dict(
        tuples(predictions.groupBy("lang").agg(F.avg((~F.col("rejected")).cast("int"))))
    )


@pytest.mark.parametrize("left_out", ["en", "de", "es", "fr", "en de fr"])
def test_rejects_unseen_languages_in_known_script(spark, left_out):
    excluded_langs = left_out.split()
    rates = acceptance_rates(
        spark, F.when(~F.col("lang").isin(excluded_langs), F.col("lang"))
    )
    assert max(rates.pop(lang) for lang in excluded_langs) < 0.05
    assert min(rates.values()) > 0.95


def test_accepts_language_split_across_two_labels(spark):
    label = F.concat("lang", (F.col("doc_id") % 2).cast("string"))
    assert min(acceptance_rates(spark, label).values()) > 0.95


def test_held_out_documents_are_identified(spark):
    folder = data_folder("sf0.01")
    docs = read_table(spark, folder, "documents")
    held_out = (
        queries.document_languages(spark, folder)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    flags = [F.col("lang") == F.col("lang_pred"), ~F.col("rejected")]
    accuracy, acceptance_rate = held_out.agg(
        *(F.avg(flag.cast("int")) for flag in flags)
    ).first()
    assert accuracy > 0.95 and acceptance_rate > 0.9


@pytest.mark.parametrize("texts", [1, 5])
@pytest.mark.parametrize("others", [documents(), []], ids=["beside others", "alone"])
def test_rejects_unknown_scripts_when_trained_with_rare_label(spark, others, texts):
    samples = ["ciao a tutti", "grazie", "buona sera", "prego", "xyzzy"][:texts]
    rare_rows = [(9000 + i, text, "it") for i, text in enumerate(samples)]
    models = train_languages(
        make_documents_df(spark, [*others, *rare_rows]), texts_per_language=25
    )
    unknown = make_documents_df(
        spark, [(1, "Ξεσκεπάζω την ψυχοφθόρα βδελυγμία"), (2, "مرحبا بالعالم")]
    )
    assert tuples(identify_languages(unknown, models), "rejected") == [(True,), (True,)]


def test_training_raises_when_ngram_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_NGRAMS", 5)
    with pytest.raises(ValueError, match="n-grams"):
        train_languages(make_documents_df(spark, [(1, "kalo mine", "aa")]))


def test_query_picks_lowest_cross_entropy_and_breaks_ties_alphabetically(
    spark, tmp_path
):
    def to_ngrams(text):
        return [("\0" * 3 + text)[start : start + 4] for start in range(len(text))]

    rng = random.Random(1)
    train_texts = {lang: random_text(rng, 12, lang) for lang in SYLLABLES}
    train_texts["ab"] = train_texts["aa"]
    held_out = [doc_id for doc_id in range(60) if crc32(str(doc_id).encode()) % 5 == 0]
    train_rows = zip(
        sorted(set(range(60)) - set(held_out)),
        train_texts.values(),
        train_texts,
        strict=False,
    )
    test_rows = [
        (doc_id, random_text(rng, 3, rng.choice([*SYLLABLES])), "zz")
        for doc_id in held_out
    ]
    rows = [(*row, None, None) for row in [*train_rows, *test_rows]]
    expected = []
    for doc_id, text, *_ in sorted(rows):
        losses = {
            lang: [
                -math.log2(reference_probability(Counter(to_ngrams(train_text)), g))
                for g in to_ngrams(text)
            ]
            for lang, train_text in train_texts.items()
        }
        loss, lang = min(
            (np.mean(ngram_losses), lang) for lang, ngram_losses in losses.items()
        )
        expected.append(
            (doc_id, doc_id in held_out, lang, pytest.approx(loss, abs=1e-5))
        )
    predictions = queries.document_languages(
        spark, write_tables(spark, tmp_path, documents=rows)
    )
    assert (
        tuples(predictions, "doc_id", "held_out", "lang_pred", "cross_entropy")
        == expected
    )
