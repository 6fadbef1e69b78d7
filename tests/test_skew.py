"""End-to-end query tests on skewed inputs with broadcast joins disabled."""

import pytest

from tablewright.plans.mart import duckdb_sql as mart_sql
from tablewright.plans.mart import queries as mart
from tablewright.plans.orders import duckdb_sql as orders_sql
from tablewright.plans.orders import queries as orders
from tablewright.plans.visits import duckdb_sql as visits_sql
from tablewright.plans.visits import queries as visits
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    append_input_file,
    name_of,
    get_physical_plan,
)

SALTED_QUERIES = {
    orders.supplier_product_report: orders_sql.PRODUCT_RANGES,
    orders.employee_sales: orders_sql.EMPLOYEE_SALES,
    orders.spending_spread: orders_sql.SPENDING_SPREAD,
    visits.visit_foreign_keys: visits_sql.FOREIGN_KEYS,
    visits.restaurant_revenue_all_guests: visits_sql.RESTAURANT_REVENUE_OF_ALL_GUESTS,
    visits.visits_normalize_load: visits_sql.VISIT_LISTING,
    mart.country_revenue_by_quarter: mart_sql.REVENUE_BY_QUARTER,
    mart.mart_missing_key_counts: mart_sql.MISSING_KEY_COUNTS,
}


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Replicate fact rows 40 times over the same few dimension keys to make each a hot key."""
    tables = dict(generate_edge_case_tables(seed=2))
    for name in ("lineitem", "visit_rows"):
        tables[name] = tables[name] * 40
    for name, key in (
        ("film_payments", "payment_id"),
        ("music_invoice_lines", "invoice_line_id"),
    ):
        tables[name] = [
            {**row, key: row_id} for row_id, row in enumerate(tables[name] * 40)
        ]
    path = tmp_path_factory.mktemp("skewed")
    for name, rows in tables.items():
        for start in range(4):
            append_input_file(path, name, rows[start::4])
    return str(path)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", SALTED_QUERIES, ids=name_of)
def test_query_with_salted_joins_matches_sql(spark, skewed, query):
    result_df = query(spark, skewed)
    assert "_salt" in get_physical_plan(result_df)
    assert_matches_sql(result_df, SALTED_QUERIES[query], skewed)
