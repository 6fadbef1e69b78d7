"""Mart jobs that run on the film and music extracts in a folder.

These reports read from ``get_loadable_sales``. To report on an already loaded star schema, pass the
result of ``get_reporting_sales`` to the same report functions, as the ``mart-report`` command does.
"""

from collections.abc import Mapping
from datetime import date, datetime
from fractions import Fraction
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.inclusion import (
    unpivot_to_cells,
    discover_inclusion_dependencies,
)
from tablewright.operators.reshape import union_by_name
from tablewright.operators.spelling import cluster_spellings
from tablewright.plans.mart import (
    audit,
    dimensions,
    operational,
    reports,
    rollups,
    spans,
    wide,
)
from tablewright.plans.mart.countries import (
    find_country_corrections,
    with_corrected_countries,
)
from tablewright.plans.mart.facts import extract_all_sales, get_loadable_sales
from tablewright.plans.mart.load import load_delivery, load_star, replace_dimensions
from tablewright.plans.mart.model import (
    DEFAULT_CALENDAR,
    FILM,
    MUSIC,
    SALES_FACTS,
    Calendar,
    Sources,
)
from tablewright.plans.publishing import publish_load
from tablewright.session import run_concurrently
from tablewright.sources.inputs import input_path, read_input
from tablewright.sources.scratch import scratch_path
from tablewright.sources.table_set import TableSet

# Use a fixed load timestamp to keep the output deterministic.
LOAD_TIME = datetime(2026, 1, 1)

# Fiscal years run from 6 April to 5 April, so they only align with the rollup's daily grain.
FISCAL_YEARS = {
    f"{year}/{year + 1}": Calendar(date(year, 4, 6), date(year + 1, 4, 5))
    for year in range(
        DEFAULT_CALENDAR.first_day.year - 1, DEFAULT_CALENDAR.last_day.year + 1
    )
}


def _read_facts(spark: SparkSession, folder: str) -> DataFrame:
    return get_loadable_sales(Sources.read(spark, folder))


def _create_empty_star(spark: SparkSession) -> TableSet:
    return TableSet(spark, scratch_path(spark, "mart"))


def _load_star_with_aggregates(spark: SparkSession, folder: str) -> TableSet:
    target = scratch_path(spark, "mart")
    return load_star(Sources.read(spark, folder), target, LOAD_TIME, aggregates=True)


def mart_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load both source systems into the star schema and read back the facts."""
    star = load_star(
        Sources.read(spark, folder), scratch_path(spark, "mart"), LOAD_TIME
    )
    return star[SALES_FACTS.name].drop("country", "run_no", "sale_year")


def mart_incremental_load(
    spark: SparkSession,
    folder: str,
    sales_before: date = date(2025, 1, 1),
    customers_before: date = date(2018, 1, 1),
) -> DataFrame:
    """Return the facts after a load up to the cutoffs and an incremental load of all the data."""
    sources = Sources.read(spark, folder)
    target = scratch_path(spark, "mart")

    def filter_before(df: DataFrame, column: str, cutoff: date) -> DataFrame:
        return df.filter(
            F.col(column) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
        )

    initial_sources = sources._replace(
        film_customers=filter_before(
            sources.film_customers, "create_date", customers_before
        ),
        film_payments=filter_before(
            sources.film_payments, "payment_date", sales_before
        ),
        music_invoice_lines=filter_before(
            sources.music_invoice_lines, "invoice_date", sales_before
        ),
    )
    load_star(initial_sources, target, LOAD_TIME)
    return load_delivery(sources, target, LOAD_TIME)[SALES_FACTS.name].drop(
        "country", "sale_year"
    )


def mart_operational_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six extracts from the normalized source tables, then read back and union them."""
    film_tables, music_tables = (
        operational.split_stacked_tables(
            spark.read.parquet(input_path(folder, name)), schemas
        )
        for name, schemas in operational.STACKED_INPUTS.items()
    )
    target = scratch_path(spark, "extracts")
    operational.replace_extracts(
        operational.extract_sources(film_tables, music_tables), target
    )
    extracts = Sources.read(spark, target)
    actors = F.expr(
        "transform(actors, a -> concat_ws(' ', a.actor_id, a.first_name, a.last_name))"
    )
    delimited_columns = {
        "categories": F.concat_ws("; ", "categories"),
        "actors": F.concat_ws("; ", actors),
    }
    combined = union_by_name(
        df.select(F.lit(name).alias("input_name"), df[0].alias("row_id"), "*")
        for name, df in extracts._replace(
            films=extracts.films.withColumns(delimited_columns)
        )
        ._asdict()
        .items()
    )
    columns = [name for name in combined.columns if name != "state_name"]
    columns.insert(columns.index("postal_code"), "state_name")
    return combined.select(columns)


def mart_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dimensions and return their row counts, plus source and mart country counts."""
    sources = Sources.read(spark, folder)
    star = _create_empty_star(spark)
    replace_dimensions(star, sources, LOAD_TIME)
    star.publish()
    return audit.load_counts(star, sources)


def mart_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Build the location dimension with surrogate keys."""
    return dimensions.LOCATION.build(Sources.read(spark, folder), LOAD_TIME)


def mart_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension with surrogate keys."""
    return dimensions.CUSTOMER.build(Sources.read(spark, folder), LOAD_TIME)


def mart_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension with surrogate keys."""
    return dimensions.PRODUCT.build(Sources.read(spark, folder), LOAD_TIME)


def mart_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily time dimension, flagging dates with sales in either source system."""
    dim_time = dimensions.build_time_dimension(spark, DEFAULT_CALENDAR)
    return dimensions.mark_days_with_sales(dim_time, Sources.read(spark, folder))


def conformed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return film payments and music invoice lines conformed to a common schema."""
    return extract_all_sales(Sources.read(spark, folder))


def mart_headline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the year range, the latest year's revenue and the previous year's top countries."""
    return reports.headline(_read_facts(spark, folder))


def country_revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Report previous-year, latest-year and total revenue for the top five countries."""
    return reports.revenue_by_year(_read_facts(spark, folder))


def country_revenue_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Report revenue per calendar quarter and average sale amount for the top five countries."""
    return reports.revenue_by_quarter(_read_facts(spark, folder))


def mart_time_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the aggregate fact table at day, month, quarter and year grain."""
    return rollups.replace_time_rollup(
        _create_empty_star(spark), _read_facts(spark, folder)
    )


def mart_fiscal_years(
    spark: SparkSession, folder: str, years: Mapping[str, Calendar] = FISCAL_YEARS
) -> DataFrame:
    """Load the mart and compute metrics by fiscal year and country using only the rollup."""
    summary = spans.summarize_spans(
        _load_star_with_aggregates(spark, folder), years, by=["country"]
    )
    return summary.withColumnRenamed("span", "fiscal_year")


def mart_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Load the mart and count new, retained, returned and lost customers by system and quarter."""
    return spans.compute_customer_retention(
        _load_star_with_aggregates(spark, folder), by=["source_system"]
    )


def mart_catalog_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Load and publish the mart, then query the catalog tables for revenue by year and category."""
    star = load_star(
        Sources.read(spark, folder), scratch_path(spark, "mart"), LOAD_TIME
    )
    return reports.aggregate_revenue_by_category(
        publish_load(star, f"mart_{uuid4().hex}").tables()
    )


def approx_customer_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per month, quarter and year, by country and source system."""
    return rollups.estimate_distinct_customers(_read_facts(spark, folder))


def mart_one_big_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the denormalized sales table and return the columns that describe each sale."""
    denormalized = wide.flatten_sources(Sources.read(spark, folder), LOAD_TIME)
    wide_sales = wide.replace_wide_sales(_create_empty_star(spark), denormalized)
    return wide_sales.withColumnRenamed("unit_price", "list_price").select(
        "source_system",
        "source_transaction_id",
        "transaction_date",
        "year_num",
        "quarter_num",
        "month_name",
        "day_of_week",
        "weekend_flag",
        "first_name",
        "last_name",
        "email",
        "product_type",
        "title",
        "category_genre",
        "artist_actor",
        "media_type",
        "list_price",
        "country",
        "quantity",
        "amount",
    )


def mart_missing_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales extracted, missing each dimension key, and loaded, per source system."""
    return audit.count_missing_keys(Sources.read(spark, folder))


def mart_dropped_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected payments and invoice lines with their missing keys."""
    return audit.dropped_sales(Sources.read(spark, folder))


def mart_overlong_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count values per dimension column that are too long for a relational copy of the mart."""
    return audit.count_overlong_values(
        dimensions.preview_dimensions(Sources.read(spark, folder))
    )


def mart_ambiguous_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the countries that have more than one location."""
    return audit.repeated_countries(
        dimensions.location_members(Sources.read(spark, folder))
    )


def orphan_sales_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer, film and track IDs in sales that have no matching parent record."""
    return audit.find_orphan_ids(Sources.read(spark, folder))


def foreign_key_discovery(
    spark: SparkSession, folder: str, orphan_share: Fraction = Fraction(5, 100)
) -> DataFrame:
    """Find candidate foreign keys and their referenced columns within each source system."""

    def find_candidates(system: str, input_name: str) -> DataFrame:
        cells = unpivot_to_cells(read_input(spark, folder, input_name), "source_table")
        candidates = discover_inclusion_dependencies(cells, orphan_share)
        return candidates.select(F.lit(system).alias("source_system"), "*")

    inputs = {FILM: "filmdb_rows", MUSIC: "musicdb_rows"}
    return union_by_name(
        run_concurrently(
            spark, *(partial(find_candidates, *item) for item in inputs.items())
        )
    )


def lookup_spelling_groups(
    spark: SparkSession, folder: str, edits: int = 1
) -> DataFrame:
    """Cluster near-duplicate spellings of the countries and names used as lookup keys."""
    lookup_columns = [
        ("country", "film_customers", "country"),
        ("country", "music_customers", "country"),
        ("country", "music_invoice_lines", "billing_country"),
        *(
            (name, "visit_rows", name)
            for name in ("restaurant", "server_name", "customer_name")
        ),
    ]
    spellings = union_by_name(
        read_input(spark, folder, table).selectExpr(
            f"'{scope}' AS scope", f"{name} AS spelling"
        )
        for scope, table, name in lookup_columns
    )
    return cluster_spellings(spellings, edits).withColumnRenamed("scope", "lookup_name")


def mart_corrected_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Compare loadable sales and revenue per country before and after spelling corrections."""
    sources = Sources.read(spark, folder)
    corrections = find_country_corrections(sources)
    versions = {
        "as_spelled": sources,
        "corrected": with_corrected_countries(sources, corrections),
    }
    sales = union_by_name(
        get_loadable_sales(extracts).selectExpr(
            "country", f"1 sales_{name}", f"amount revenue_{name}"
        )
        for name, extracts in versions.items()
    )
    sum_exprs = (F.zeroifnull(F.sum(name)).alias(name) for name in sales.columns[1:])
    country_mapping = corrections.selectExpr(
        "spelling AS country", "main_spelling AS corrected_to"
    )
    return (
        sales.groupBy("country")
        .agg(*sum_exprs)
        .join(country_mapping, "country", "left")
    )
