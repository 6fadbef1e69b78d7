"""Audit reports for a mart load: source and loaded row counts, and why rows were dropped."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import all_not_null
from tablewright.operators.constraints import (
    max_length,
    find_duplicate_keys,
    count_rule_violations,
)
from tablewright.operators.reshape import count_table_rows, union_by_name
from tablewright.plans.mart.dimensions import preview_dimensions
from tablewright.plans.mart.facts import conform_delivered_sales, with_dimension_keys
from tablewright.plans.mart.model import (
    DEFAULT_CALENDAR,
    DIM_LOCATION,
    DIMENSIONS,
    DROPPED_SALES,
    FILM,
    MUSIC,
    Calendar,
    Sources,
)

# Maximum lengths of the dimensions' string columns in a relational copy of the star schema.
# Parquet does not truncate longer values, so violations are reported but not rejected.
MAX_LENGTHS = {
    "dim_location": {
        "address": 70,
        "city": 50,
        "state_province": 40,
        "postal_code": 10,
        "country": 50,
    },
    "dim_customer": {"first_name": 45, "last_name": 45, "email": 60},
    "dim_product": {
        "title": 255,
        "category_genre": 25,
        "artist_actor": 100,
        "language_name": 20,
        "media_type": 50,
    },
}


def count_overlong_values(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values exceeding the maximum length, per dimension and string column."""
    return union_by_name(
        count_rule_violations(
            dimensions[table], [max_length(*limit) for limit in column_limits.items()]
        ).select(F.lit(table).alias("table_name"), "column_name", "violations")
        for table, column_limits in MAX_LENGTHS.items()
    )


def load_counts(star: Mapping[str, DataFrame], sources: Sources) -> DataFrame:
    """Count the rows in each dimension and the distinct countries in each source and the mart."""
    row_counts = count_table_rows(
        {dimension.name: star[dimension.name] for dimension in DIMENSIONS}
    )
    country_tables = {
        "film_countries": sources.film_customers,
        "music_countries": sources.music_customers,
        "mart_countries": star[DIM_LOCATION.name],
    }
    country_counts = [
        table.agg(
            F.lit(metric).alias("metric"), F.count_distinct("country").alias("total")
        )
        for metric, table in country_tables.items()
    ]
    return union_by_name([row_counts.toDF("metric", "total"), *country_counts])


def repeated_countries(locations: DataFrame) -> DataFrame:
    """Return countries with multiple locations. Their facts use only the first location_key."""
    return find_duplicate_keys(locations, ["country"]).withColumnRenamed(
        "occurrences", "locations"
    )


def _dry_run_load(sources: Sources, calendar: Calendar) -> DataFrame:
    conformed_sales = conform_delivered_sales(
        sources.film_payments, sources.music_invoice_lines
    )
    return with_dimension_keys(
        conformed_sales, preview_dimensions(sources, calendar=calendar)
    )


def dropped_sales(sources: Sources, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Return the payments and invoice lines that a load would drop, with their missing keys."""
    dropped = _dry_run_load(sources, calendar).filter(F.col("missing_keys").isNotNull())
    return DROPPED_SALES.conform(dropped)


def count_missing_keys(
    sources: Sources, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count source, extracted, dropped and loaded rows per system, and rows missing each key."""
    metrics = {
        "extracted": F.count("*"),
        "missing_customer": F.count_if(F.col("customer_key").isNull()),
        "missing_product": F.count_if(F.col("product_key").isNull()),
        "missing_location": F.count_if(F.col("location_key").isNull()),
        "outside_calendar": F.count_if(F.col("time_key").isNull()),
        "dropped": F.count("missing_keys"),
        "loaded": F.count_if(F.col("missing_keys").isNull()),
    }
    is_extractable = ~F.col("is_fee") & all_not_null("product_id", "country")
    outcome_counts = (
        _dry_run_load(sources, calendar)
        .filter((F.col("source_system") == MUSIC) | is_extractable)
        .groupBy("source_system")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    source_counts = count_table_rows(
        {FILM: sources.film_payments, MUSIC: sources.music_invoice_lines}
    )
    source_counts = source_counts.toDF("source_system", "source_rows")
    return source_counts.join(outcome_counts, "source_system", "left").fillna(0)


def find_orphan_ids(sources: Sources) -> DataFrame:
    """Return customer and product ids referenced by sales but missing from their source system."""
    payments = sources.film_payments
    invoice_lines = sources.music_invoice_lines
    foreign_keys = {
        "film_customer": (payments, "customer_id", sources.film_customers),
        "film": (payments, "film_id", sources.films),
        "music_customer": (invoice_lines, "customer_id", sources.music_customers),
        "track": (invoice_lines, "track_id", sources.music_tracks),
    }

    def count_orphan_rows(
        name: str, sales: DataFrame, join_key: str, parent_table: DataFrame
    ) -> DataFrame:
        # Aggregate first so the join processes one row per id, however many sales reference it.
        id_counts = (
            sales.filter(all_not_null(join_key))
            .groupBy(join_key)
            .agg(F.count("*").alias("orphan_rows"))
        )
        orphans = id_counts.join(parent_table, join_key, "anti").withColumnRenamed(
            join_key, "missing_id"
        )
        return orphans.select(F.lit(name).alias("reference_name"), "*")

    return union_by_name(
        count_orphan_rows(name, *foreign_key)
        for name, foreign_key in foreign_keys.items()
    )
