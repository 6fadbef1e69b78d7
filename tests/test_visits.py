from bisect import bisect_left, bisect_right
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tablewright.operators.constraints import ConstraintError, require_keys
from tablewright.plans.visits import audit, duckdb_sql, queries, reports
from tablewright.plans.visits.load import load_visits
from tablewright.plans.visits.requests import store_requests
from tablewright.plans.visits.views import FileVisits, LoadedVisits
from tablewright.sources.inputs import VISIT_TEXT_COLUMNS, read_input
from tablewright.sources.table_set import TableSet
from tests.support import (
    assert_matches_sql,
    collect_tables,
    name_of,
    get_physical_plan,
    sql_rows,
    tuples,
)

ORDERED_QUERIES = {queries.restaurant_revenue_report, queries.annual_revenue_report}


def test_bill_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    revenues_sql = f"""SELECT restaurant, list_sort(list(food_bill + alcohol_bill))
        FROM ({duckdb_sql.VISIT_LISTING}) GROUP BY restaurant"""
    revenues_by_restaurant = dict(sql_rows(revenues_sql, folder))
    estimates = queries.approx_bill_quantiles(spark, folder).collect()
    assert sorted(row.restaurant for row in estimates) == sorted(revenues_by_restaurant)
    for row in estimates:
        revenues = revenues_by_restaurant[row.restaurant]
        assert row.visits == len(revenues)
        for name, quantile in reports.BILL_QUANTILES.items():
            min_rank = bisect_left(revenues, row[name]) + 1
            max_rank = bisect_right(revenues, row[name])
            tolerance = 0.002 * row.visits + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.visits
                <= max_rank + tolerance
            )


def test_column_profile_is_exact_except_for_approx_distinct_count(spark, folder):
    rows = read_input(spark, folder, "visit_rows").collect()
    profile = queries.approx_visit_column_profile(spark, folder).collect()
    assert tuple(stats.column_name for stats in profile) == VISIT_TEXT_COLUMNS
    for name, blank_rows, max_length, approx_distinct in profile:
        values = [row[name] for row in rows if row[name]]
        assert (blank_rows, max_length) == (
            len(rows) - len(values),
            max(map(len, values)),
        )
        assert approx_distinct == pytest.approx(len(set(values)), rel=0.03)


@pytest.fixture(scope="module")
def rows(spark, awkward):
    return read_input(spark, awkward, "visit_rows")


@pytest.fixture(scope="module")
def loaded(rows, tmp_path_factory):
    return load_visits(rows, str(tmp_path_factory.mktemp("visits")))


@pytest.fixture(scope="module")
def extended(spark, awkward, loaded):
    """Apply all visit requests to the loaded tables and return the new version."""
    return store_requests(read_input(spark, awkward, "visit_requests"), loaded.root)


def test_every_row_is_either_loaded_or_quarantined(awkward, rows, loaded):
    assert_matches_sql(loaded["rejected_visit"], duckdb_sql.REJECTED_ROWS, awkward)
    valid_count = rows.count() - loaded["rejected_visit"].count()
    assert {
        loaded[name].count() for name in ("visit", "billing", "alcohol_billing")
    } == {valid_count}


@pytest.mark.usefixtures("as_if_large")
def test_failed_load_publishes_nothing_and_rerun_is_deterministic(
    spark, rows, loaded, tmp_path
):
    failing_key_check = patch(
        "tablewright.plans.visits.load.require_keys", side_effect=ConstraintError
    )
    with failing_key_check, pytest.raises(ConstraintError):
        load_visits(rows.limit(5), str(tmp_path))
    assert list(TableSet(spark, str(tmp_path))) == []
    assert collect_tables(
        load_visits(rows.repartition(5), str(tmp_path))
    ) == collect_tables(loaded)


@pytest.mark.parametrize(
    "report",
    [reports.restaurant_revenue, reports.annual_revenue, reports.latest_visit],
    ids=name_of,
)
def test_reports_match_between_loaded_tables_and_source_file(rows, loaded, report):
    assert (
        report(LoadedVisits.of(loaded)).collect()
        == report(FileVisits.of(rows)).collect()
    )


def test_requests_preserve_loaded_rows_and_key_constraints(loaded, extended):
    for name in loaded:
        assert set(loaded[name].inputFiles()) <= set(extended[name].inputFiles())
    assert extended["customer"].count() > loaded["customer"].count()
    require_keys(extended, list(extended.specs.values()))


def test_store_requests_is_idempotent(spark, awkward, extended):
    rerun_tables = store_requests(
        read_input(spark, awkward, "visit_requests"), extended.root
    )
    assert collect_tables(rerun_tables) == collect_tables(extended)
    assert rerun_tables.counters == extended.counters


def test_annual_revenue_includes_bills_without_alcohol_rows(extended):
    assert extended["alcohol_billing"].count() < extended["billing"].count()
    food_total = extended["billing"].agg(F.sum("food_bill")).first()[0]
    alcohol_total = extended["alcohol_billing"].agg(F.sum("alcohol_bill")).first()[0]
    annual_rows = reports.annual_revenue(LoadedVisits.of(extended)).collect()
    assert sum(row.total_revenue for row in annual_rows) == food_total + alcohol_total


@pytest.mark.parametrize(
    "table, field", [("visit", "wait_time"), ("billing", "alcohol_bill")]
)
def test_audit_counts_missing_rows_as_compared_and_mismatched(
    spark, awkward, extended, table, field
):
    def get_field_stats(tables):
        report_df = audit.compare_with_requests(tables, requests_df, "by_name")
        return report_df.filter(F.col("field_name") == field).first()

    requests_df = read_input(spark, awkward, "visit_requests")
    incomplete_df = extended[table].join(
        extended["stored_request"], "visit_key", "anti"
    )
    baseline = get_field_stats(extended)
    incomplete = get_field_stats({**extended, table: incomplete_df})
    assert (
        baseline.mismatches
        < baseline.compared
        == incomplete.compared
        == incomplete.mismatches
    )


def test_latest_visit_pushes_key_filter_down_to_billing_scans(loaded):
    plan = get_physical_plan(reports.latest_visit(LoadedVisits.of(loaded)))
    key = loaded.counters["visit_key"]
    assert (
        plan.count(f"EqualTo(visit_key,{key})") == 2
        and f"EqualTo(billing_key,{key})" in plan
    )
    assert "hashpartitioning" not in plan


def test_reconciliation_allows_differences_within_tolerance(rows, loaded):
    rejected_count = loaded["rejected_visit"].count()
    matches = dict(
        tuples(
            audit.reconcile(rows, loaded, Decimal(rejected_count)), "metric", "matches"
        )
    )
    assert matches["visits"] and not matches["food_bill"]


def test_annual_report_prunes_columns_and_avoids_joins(spark, awkward):
    plan = get_physical_plan(queries.annual_revenue_report(spark, awkward))
    assert "Join" not in plan and "customer_name" not in plan
