import random
from itertools import pairwise

import corpus_pipeline
from tablewright.sources.scratch import materialize
from tests.llm.corpus import (
    benchmark_items,
    replace_random_words,
    random_text,
    make_documents_df,
    write_tables,
)
from tests.support import tuples


def test_each_stage_drops_only_expected_documents(spark, odd_texts):
    rng = random.Random(9)
    clean = [
        (i, random_text(rng, 120), "aa", "rare" if i < 3 else "web") for i in range(40)
    ]
    bad_texts = {
        100: None,
        101: "",
        102: "Ξεσκεπάζω την ψυχοφθόρα βδελυγμία",
        200: clean[5][1].upper(),
        201: replace_random_words(rng, clean[6][1], 1),
        300: f"{random_text(rng, 100)} {benchmark_items()[0][1]}",
    }
    docs = make_documents_df(
        spark, [*clean, clean[0], *bad_texts.items(), (None, random_text(rng, 50))]
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, materialize(stage(spark, docs, odd_texts))
        assert docs.columns == columns or stage is corpus_pipeline.write_tokens
        ids_by_stage.append([doc_id for (doc_id,) in tuples(docs, "doc_id")])
    clean_ids = [0, *range(40)]
    assert ids_by_stage[:3] == [
        [*clean_ids, 200, 201, 300],
        [*clean_ids, 300],
        clean_ids,
    ]
    assert ids_by_stage[3][:12] == [0] * 6 + [1] * 3 + [2] * 3 and len(
        ids_by_stage[3]
    ) == len(clean_ids)
    assert ids_by_stage[4] == ids_by_stage[3]


def test_each_stage_handles_null_empty_and_duplicate_rows(spark, odd_texts):
    docs = make_documents_df(spark, [(1, None), (2, ""), (2, ""), (None, None)])
    counts = [
        stage(spark, docs, odd_texts).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 4, 4, 0, 3]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []


def test_unlabelled_corpus_is_kept_unless_language_examples_are_configured(
    spark, odd_texts, caplog
):
    rows = [
        (1, random_text(random.Random(1), 40)),
        (2, "Ξεσκεπάζω την ψυχοφθόρα βδελυγμία"),
        (3, "12"),
    ]
    filtered = corpus_pipeline.keep_known_languages(
        spark, make_documents_df(spark, rows), odd_texts
    )
    assert (
        tuples(filtered, "doc_id") == [(1,), (2,)]
        and "No language is labelled" in caplog.text
    )
    session = spark.newSession()
    session.conf.set(
        corpus_pipeline.LANGUAGE_EXAMPLES_KEY, f"{odd_texts}/documents.parquet"
    )
    filtered = corpus_pipeline.keep_known_languages(
        session, make_documents_df(session, rows), odd_texts
    )
    assert tuples(filtered, "doc_id") == [(1,)]


def test_seeded_shuffle_is_deterministic_and_separates_duplicates(spark, odd_texts):
    session = spark.newSession()
    session.conf.set(corpus_pipeline.SHUFFLE_SEED_KEY, "0")
    docs = materialize(
        make_documents_df(session, [(doc_id // 3, "a") for doc_id in range(300)])
    )
    orderings = [
        tuples(
            corpus_pipeline.write_tokens(session, docs, odd_texts), "start", "doc_id"
        )
        for _ in range(2)
    ]
    ids = [doc_id for _, doc_id in orderings[0]]
    assert orderings[0] == orderings[1] and sorted(ids) == [
        doc_id // 3 for doc_id in range(300)
    ]
    assert sum(left == right for left, right in pairwise(ids)) < 20
