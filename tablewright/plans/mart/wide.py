"""Denormalize the star schema into one wide table for tools that do not support joins."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import to_date_key
from tablewright.operators.lookups import Lookup, apply_lookups
from tablewright.plans.mart.dimensions import preview_dimensions
from tablewright.plans.mart.facts import (
    build_music_country_lookup,
    extract_booked_sales,
)
from tablewright.plans.mart.model import (
    DEFAULT_CALENDAR,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_TIME,
    FILM,
    SALES_FACTS,
    Calendar,
    Sources,
)
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec

WIDE_SALES = "wide_sales"


def flatten(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per fact with its country and all calendar, customer and product attributes."""

    def build_dimension_lookup(table: TableSpec) -> Lookup:
        return Lookup(
            star[table.name].drop("last_update"), [*table.key, "source_system"], "inner"
        )

    fact_columns = [
        "source_transaction_id",
        "transaction_date",
        "country",
        "quantity",
        "amount",
    ]
    foreign_keys = ["time_key", "customer_key", "product_key"]
    return apply_lookups(
        star[SALES_FACTS.name].select("source_system", *fact_columns, *foreign_keys),
        build_dimension_lookup(DIM_PRODUCT),
        build_dimension_lookup(DIM_CUSTOMER),
        Lookup(star[DIM_TIME.name].drop("full_date"), ["time_key"], "inner"),
    ).drop("customer_key", "product_key")


def flatten_sources(
    sources: Sources, load_time: datetime, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the wide table directly from the sources, equivalent to a load followed by ``flatten``.

    Each dimension is joined once, and that join also filters out unmatched sales.
    """
    is_film = F.col("source_system") == FILM
    day = F.col("transaction_date")
    booked_sales = extract_booked_sales(sources).filter(calendar.covers(day))
    music_sales = apply_lookups(
        booked_sales.filter(~is_film), build_music_country_lookup(sources)
    )
    sales = music_sales.unionByName(booked_sales.filter(is_film)).withColumn(
        "time_key", to_date_key(day)
    )
    # A fact references its film's first dimension row, which has the lowest category value.
    films = sources.films.withColumn("categories", F.array(F.array_min("categories")))
    star = preview_dimensions(sources._replace(films=films), load_time, calendar)
    customer_countries = sources.film_customers.selectExpr(
        "customer_id AS customer_key", f"'{FILM}' AS source_system", "country AS home"
    )
    star[DIM_CUSTOMER.name] = star[DIM_CUSTOMER.name].join(
        customer_countries, customer_countries.columns[:2], "left"
    )
    star[SALES_FACTS.name] = sales.withColumnsRenamed(
        {"customer_id": "customer_key", "product_id": "product_key"}
    )
    wide_df = flatten(star).withColumn("country", F.coalesce("country", "home"))
    return wide_df.filter(F.col("country").isNotNull()).drop("home")


def replace_wide_sales(target: TableSet, wide_df: DataFrame) -> DataFrame:
    """Overwrite the wide sales table, partitioned by year, publish it and return it as read back."""
    spec = replace(TableSpec.like(WIDE_SALES, wide_df), partition_by=["year_num"])
    written = target.replace(spec, wide_df)
    target.publish()
    return written
