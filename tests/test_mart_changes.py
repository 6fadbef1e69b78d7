from datetime import date, datetime
from decimal import Decimal
from shutil import copytree

import pytest
from pyspark.sql import functions as F

from tablewright.operators.constraints import require_keys
from tablewright.operators.temporal import as_of_join
from tablewright.plans.edits import delete_rows, update_rows
from tablewright.plans.mart import derived, duckdb_sql, reports, rollups, wide
from tablewright.plans.mart.corrections import correct_sales
from tablewright.plans.mart.dimensions import CUSTOMER
from tablewright.plans.mart.load import add_sales, load_star
from tablewright.plans.mart.model import MONTHLY_REVENUE, SALES_FACTS, Sources
from tablewright.plans.mart.queries import LOAD_TIME
from tablewright.plans.mart.refresh import get_member_periods, refresh_dimensions
from tablewright.sources.table_set import TableSet
from tests.support import assert_matches_sql, collect_tables, make_df, tuples

LATER = datetime(2026, 2, 1)
LATEST = datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def sources(spark, awkward):
    return Sources.read(spark, awkward)


def get_sales_batch(sources, batch_index):
    return {
        "film_payments": sources.film_payments.filter(
            f"pmod(payment_id, 3) = {batch_index}"
        ),
        "music_invoice_lines": sources.music_invoice_lines.filter(
            f"pmod(invoice_line_id, 3) = {batch_index}"
        ),
    }


@pytest.fixture(scope="module")
def first_third(sources, tmp_path_factory):
    initial_sources = sources._replace(**get_sales_batch(sources, 0))
    target = str(tmp_path_factory.mktemp("star"))
    star = load_star(initial_sources, target, LOAD_TIME, aggregates=True)
    wide.replace_wide_sales(star, wide.flatten(star))
    return star.root


@pytest.fixture
def star(spark, first_third, tmp_path):
    """Return a per-test copy of the star schema with a third of the sales and all derived tables."""
    return TableSet(spark, str(copytree(first_third, tmp_path / "star")))


def assert_aggregates_match_facts(star):
    facts = star["sales_facts"]
    expected_monthly = rollups.add_to_monthly_revenue(
        MONTHLY_REVENUE.empty(star.spark), facts
    )
    assert tuples(star["monthly_revenue"]) == tuples(expected_monthly)
    assert tuples(star["time_agg_facts"]) == tuples(rollups.time_rollup(facts))


def test_incremental_sales_loads_match_full_load(awkward, sources, star):
    for batch_index in (1, 2, 1):
        star = add_sales(*get_sales_batch(sources, batch_index).values(), star.root)
    facts = star["sales_facts"].drop("country", "run_no", "sale_year")
    assert_matches_sql(facts, duckdb_sql.SALES_FACTS, awkward)
    assert_matches_sql(star["dropped_sales"], duckdb_sql.DROPPED_SALES, awkward)
    assert_matches_sql(star["monthly_revenue"], duckdb_sql.MONTHLY_REVENUE, awkward)
    assert_matches_sql(star["time_agg_facts"], duckdb_sql.TIME_ROLLUP, awkward)
    assert tuples(star["wide_sales"]) == tuples(wide.flatten(star))
    monthly_sales = reports.get_reporting_sales(
        {"monthly_revenue": star["monthly_revenue"]}
    )
    assert_matches_sql(reports.headline(monthly_sales), duckdb_sql.HEADLINE, awkward)
    assert_matches_sql(
        reports.revenue_by_year(monthly_sales), duckdb_sql.REVENUE_BY_YEAR, awkward
    )
    assert_matches_sql(
        reports.revenue_by_quarter(monthly_sales),
        duckdb_sql.REVENUE_BY_QUARTER,
        awkward,
    )


@pytest.mark.usefixtures("as_if_large")
def test_incremental_distinct_customer_counts_are_exact_without_prior_facts(
    spark, tmp_path
):
    facts = spark.range(30_000).selectExpr(
        "id",
        "pmod(hash(id), 700) - 100L AS customer_key",
        "date_add(DATE '2023-11-20', pmod(hash(id, 1), 150)) AS transaction_date",
        "year(transaction_date) AS sale_year",
        "string(id % 2) AS country",
        "'FILM' AS source_system",
        "int(id % 5) AS quantity",
        "CAST(id % 7 AS decimal(10,2)) AS amount",
    )
    star = TableSet(spark, str(tmp_path))
    star.replace(SALES_FACTS.like("sales_facts", facts), facts.filter("id < 500"))
    derived.keep_time_rollup(star)
    star.drop("sales_facts")
    for batch_filter in ("id BETWEEN 500 AND 502", "id > 502", "false"):
        derived.update_incrementally(star, facts.filter(batch_filter))
    assert tuples(star["time_agg_facts"]) == tuples(rollups.time_rollup(facts))


def test_aggregates_stay_consistent_after_fact_edits_and_later_loads(sources, star):
    delete_rows(star, "sales_facts", F.expr("amount > 1 AND sale_year = 2024"))
    assignments = {"transaction_date": F.lit(date(2010, 5, 6))}
    update_rows(star, "sales_facts", F.expr("sale_year = 2023"), assignments)
    assert set(tuples(star["sales_facts"].filter("sale_year = 2010"), "time_key")) == {
        (20100506,)
    }
    assert "wide_sales" not in star
    assert_aggregates_match_facts(TableSet(star.spark, star.root))
    assert_aggregates_match_facts(
        add_sales(*get_sales_batch(sources, 0).values(), star.root)
    )
    with pytest.raises(ValueError, match="apart from the facts"):
        delete_rows(star, "monthly_revenue", F.lit(True))
    with pytest.raises(ValueError, match="sale_year"):
        update_rows(star, "sales_facts", F.lit(True), {"sale_year": F.lit(1)})


def test_corrections_are_idempotent_and_withdrawn_sales_are_not_reloaded(sources, star):
    sales = get_sales_batch(sources, 0)
    payments = sales["film_payments"].withColumns(
        {"entry_no": F.lit(1), "withdrawn": F.lit(True)}
    )
    lines = sales["music_invoice_lines"].withColumn(
        "entry_no", F.explode(F.lit([2, 1]))
    )
    lines = lines.withColumns(
        {"withdrawn": F.col("entry_no") == 1, "quantity": F.lit(1)}
    )
    original_facts = star["sales_facts"]
    corrected = correct_sales(payments, lines, star.root)
    music_facts = original_facts.filter("source_system = 'MUSIC'")
    expected = music_facts.selectExpr("sales_fact_id", "1", "if(quantity = 1, 1, 2)")
    assert tuples(
        corrected["sales_facts"], "sales_fact_id", "quantity", "run_no"
    ) == tuples(expected)
    withdrawn = corrected["dropped_sales"].filter("source_system = 'FILM'")
    assert tuples(withdrawn, "missing_keys") == [("withdrawn",)] * payments.count()
    assert_aggregates_match_facts(corrected)
    assert_aggregates_match_facts(TableSet(star.spark, star.root, star.version))
    assert collect_tables(correct_sales(payments, lines, star.root)) == collect_tables(
        corrected
    )
    replayed = add_sales(*sales.values(), star.root)
    assert tuples(replayed["sales_facts"]) == tuples(corrected["sales_facts"])


def test_refresh_timestamps_only_changed_members_and_supports_as_of_lookups(
    spark, sources, star
):
    def with_values(df, condition, **values):
        updates = {
            n: F.when(F.expr(condition), v).otherwise(F.col(n))
            for n, v in values.items()
        }
        return df.withColumns(updates)

    updated_sources = sources._replace(
        music_tracks=with_values(sources.music_tracks, "track_id = 3", genre="New"),
        film_customers=with_values(
            sources.film_customers, "customer_id = 2", country="Far"
        ),
        films=sources.films.limit(0),
    )
    old_product = (
        star["dim_product"]
        .filter("source_system = 'MUSIC' AND source_product_id = '3'")
        .first()
    )
    refreshed = refresh_dimensions(updated_sources, star.root, LATER)
    is_updated = F.col("last_update") > F.lit(LOAD_TIME.isoformat()).cast(
        "timestamp_ntz"
    )
    updated_products = refreshed["dim_product"].filter(is_updated)
    assert tuples(updated_products, "product_key", "category_genre") == [
        (old_product.product_key, "New")
    ]
    assert refreshed["dim_product"].count() == star["dim_product"].count()
    assert refreshed["dim_customer"].filter(is_updated).isEmpty()
    assert (2, "Far") in tuples(refreshed["film_customer_country"])
    new_location = refreshed["dim_location"].filter("country = 'Far'")
    assert tuples(new_location, "location_key") == [(star["dim_location"].count() + 1,)]
    require_keys(refreshed, list(refreshed.specs.values()))
    replayed = refresh_dimensions(updated_sources, star.root, LATEST)
    assert (
        collect_tables(replayed) == collect_tables(refreshed)
        and "wide_sales" not in replayed
    )

    lookup_rows = [
        (old_product.product_key, ts) for ts in (datetime(2025, 1, 1), LOAD_TIME, LATER)
    ]
    lookups = make_df(spark, "product_key long, at timestamp_ntz", lookup_rows)
    joined = as_of_join(
        lookups, get_member_periods(replayed, "dim_product"), "product_key", "at"
    )
    assert [genre for _, genre in tuples(joined, "at", "category_genre")] == [
        None,
        old_product[5],
        "New",
    ]
    with pytest.raises(ValueError, match="older than"):
        refresh_dimensions(sources, star.root, LOAD_TIME)


def test_update_timestamps_only_changed_members(star):
    price = Decimal("0.99")
    is_film = F.col("source_system") == "FILM"
    affected = star["dim_product"].filter(
        is_film & ~F.col("unit_price").eqNullSafe(price)
    )
    products = update_rows(
        star, "dim_product", is_film, {"unit_price": F.lit(price)}, at=LATER
    )
    timestamps = dict(tuples(products, "product_key", "last_update"))
    assert [(key,) for key in timestamps if timestamps[key] == LATER] == tuples(
        affected, "product_key"
    )
    assert 0 < affected.count() < products.filter(is_film).count()
    assert tuples(star["dim_product_history"]) == [
        (*row, LATER) for row in tuples(affected)
    ]


def test_surrogate_key_of_deleted_member_is_not_reused(sources, star):
    max_key = star["dim_customer"].count()
    delete_rows(star, "sales_facts", F.col("customer_key") == max_key)
    delete_rows(star, "dim_customer", F.col("customer_key") == max_key, at=LATER)
    assert tuples(CUSTOMER.additions(star, sources, LATEST), "customer_key") == [
        (max_key + 1,)
    ]
