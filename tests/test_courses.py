import json

import pytest

from tablewright.plans.courses import catalog, duckdb_sql, queries, reports
from tests.support import assert_matches_sql, make_input_df, name_of, tuples

EXPECTED_SQL = {
    queries.course_catalog_load: duckdb_sql.LOAD_COUNTS,
    queries.course_authorships: duckdb_sql.AUTHORSHIPS,
    queries.dangling_prerequisites: duckdb_sql.DANGLING_PREREQUISITES,
    queries.composite_key_discovery: duckdb_sql.COMPOSITE_FOREIGN_KEYS,
    queries.advanced_authors: duckdb_sql.ADVANCED_AUTHORS,
    queries.dearest_author: duckdb_sql.HIGHEST_RATE_AUTHOR,
    queries.direct_prerequisites: duckdb_sql.PREREQUISITES_BY_SUBJECT,
    queries.prerequisite_closure: duckdb_sql.ALL_PREREQUISITES,
    queries.module_study_levels: duckdb_sql.STUDY_LEVELS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=name_of)
def test_query_matches_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), EXPECTED_SQL[query], folder)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    # The authors are fictitious.
    authors = [
        ("a", "Kim", 500, 1),
        ("a", "Kim", 900, 1),
        ("b", "Max", 1, 4),
        ("a", None, 999, 1),
    ]
    modules = [
        ("DB", 2, "Tables", None, authors),
        ("DB", 10, "Joins", [("DB", 2), ("DB", 2), ("DB", 404)], None),
        ("DB", 11, "Plans", [("DB", 10), ("DB", 2), None], []),
    ]
    target_dir = str(tmp_path_factory.mktemp("courses"))
    return catalog.load_catalog(
        make_input_df(spark, "course_modules", modules), target_dir
    )


def test_rejected_candidates_are_stored_with_reason(loaded):
    rejected_by_reason = {
        row.reason: (row.table_name, *json.loads(row.candidate).values())
        for row in loaded["rejected_candidate"].collect()
    }
    assert rejected_by_reason == {
        "missing_value": ("author", "a", None, 999, 1),
        "unknown_level": ("author", "b", "Max", 1, 4),
        "repeated_author_id": ("author", "a", "Kim", 500, 1),
        "unknown_module": ("module_prerequisite", "DB", 10, "DB", 404),
        "unknown_author": ("author_module_mapping", "b", "DB", 2),
    }


def test_shared_prerequisite_is_listed_twice_and_modules_sort_numerically(loaded):
    summary_df = reports.summarize_prerequisites_by_subject(
        loaded["module"], loaded["module_prerequisite"]
    )
    assert tuples(summary_df) == [("DB", 3, "DB 2; DB 2; DB 10")]
