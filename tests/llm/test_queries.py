from hashlib import sha256

import pytest

from tablewright.llm import duckdb_sql, queries
from tablewright.sources import scratch
from tests.llm.corpus import make_documents_df, write_tables
from tests.support import assert_matches_sql, name_of, tuples

EXPECTED_SQL = {
    queries.repeated_passages: duckdb_sql.REMOVE_REPEATED_PASSAGES,
    queries.exact_duplicates: duckdb_sql.EXACT_GROUPS,
    queries.near_duplicates: duckdb_sql.NEAR_DUPLICATE_GROUPS,
    queries.benchmark_overlap: duckdb_sql.BENCHMARK_OVERLAP,
}

WITHOUT_SQL = [
    queries.maximal_conversations,
    queries.target_likeness,
    queries.token_round_trip,
    queries.repeated_bytes,
    queries.document_languages,
    queries.source_mix,
    queries.tokenizer_alignment,
    queries.packed_sequences,
]


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=name_of)
def test_query_matches_sql(spark, text_folder, query):
    assert_matches_sql(query(spark, text_folder), EXPECTED_SQL[query], text_folder)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", [*EXPECTED_SQL, *WITHOUT_SQL], ids=name_of)
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.benchmark_overlap, queries.token_round_trip],
    ids=name_of,
)
def test_query_resolves_scratch_paths_through_mount_table(
    spark, odd_texts, mounted, monkeypatch, query
):
    expected = tuples(query(spark, odd_texts))
    monkeypatch.setattr(
        scratch, "_own_folders", dict.fromkeys(scratch._own_folders, mounted)
    )
    assert tuples(query(spark, odd_texts)) == expected


def test_queries_handle_corpus_of_null_and_empty_texts(spark, tmp_path):
    rows = [(1, None, None, None, None), (2, "", None, None, None)]
    folder = write_tables(spark, tmp_path, documents=rows)
    empty_digest = sha256().hexdigest()
    runs = queries.periodic_run_report(make_documents_df(spark, rows))
    assert tuples(runs) == [
        (doc_id, 0, *[None] * 4, empty_digest, empty_digest) for doc_id in (1, 2)
    ]
    aligned = queries.tokenizer_alignment(spark, folder)
    assert tuples(aligned) == [(doc_id, *[0] * 6, "") for doc_id in (1, 2)]
    packed = queries.packed_sequences(spark, folder)
    assert tuples(packed, "doc_id", "length", "offset") == [(1, 1, 0), (2, 1, 1)]
