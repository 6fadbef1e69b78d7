import pytest

from tablewright.plans.films import duckdb_sql, queries
from tablewright.sources.inputs import read_input
from tests.support import assert_matches_sql, name_of, tuples

EXPECTED_SQL = {
    queries.films_per_rating: duckdb_sql.FILMS_PER_RATING,
    queries.actor_film_counts: duckdb_sql.FILMS_PER_ACTOR,
    queries.film_title_lookup: duckdb_sql.FILMS_WITH_TITLE,
    queries.film_title_and_id_lookup: duckdb_sql.FILMS_WITH_TITLE_OR_ID,
}
ORDERED_QUERIES = {queries.films_per_rating, queries.actor_film_counts}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=name_of)
def test_query_matches_sql(spark, folder, query):
    assert_matches_sql(
        query(spark, folder),
        EXPECTED_SQL[query],
        folder,
        ordered=query in ORDERED_QUERIES,
    )


def test_preview_returns_three_distinct_films(spark, folder):
    preview_df = queries.film_preview(spark, folder)
    film_rows = tuples(read_input(spark, folder, "films"), *preview_df.columns)
    preview_rows = tuples(preview_df)
    assert len(set(preview_rows)) == 3 and set(preview_rows) <= set(film_rows)
