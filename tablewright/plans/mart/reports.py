"""Revenue reports over sales facts from ``get_loadable_sales`` or ``get_reporting_sales``.

Country spellings are not normalized, and ties are broken by country name in ascending order.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import format_currency
from tablewright.operators.ranking import rank_top_n
from tablewright.plans.mart.model import DIM_PRODUCT, MONTHLY_REVENUE, SALES_FACTS
from tablewright.sources.scratch import materialize


def get_reporting_sales(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return the input for country reports: monthly revenue if available, otherwise the facts.

    Each monthly row is treated as a sale on the first of the month and keeps ``transaction_count``.
    """
    if MONTHLY_REVENUE.name not in star:
        return star[SALES_FACTS.name]
    monthly = star[MONTHLY_REVENUE.name].withColumn("sale_year", F.year("month_start"))
    return monthly.withColumnsRenamed(
        {"month_start": "transaction_date", "total_revenue": "amount"}
    )


def _sum_revenue_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("amount")).otherwise(0)).cast("decimal(38,2)")


def _aggregate_by_country_and_year(facts: DataFrame) -> DataFrame:
    """Materialize revenue by country and year to avoid rescanning the facts for the latest year."""
    grouped = facts.groupBy("country", "sale_year")
    return materialize(
        grouped.agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))
    )


def rank_countries_by_revenue(
    facts: DataFrame, year: int | Column, places: int
) -> DataFrame:
    """Return the rank, name and revenue of the top ``places`` countries in the given year."""
    grouped = facts.filter(F.col("sale_year") == year).groupBy("country")
    totals = grouped.agg(F.sum("amount").alias("amount"))
    return rank_top_n(totals, [F.desc("amount"), "country"], places)


def headline(facts: DataFrame) -> DataFrame:
    """Report the year range, latest year's revenue and previous year's top two countries."""
    yearly = _aggregate_by_country_and_year(facts)
    latest_year = yearly.agg(F.max("sale_year")).scalar()
    ranked = rank_countries_by_revenue(yearly, latest_year - 1, places=2)
    top_countries = ranked.agg(
        F.sort_array(F.collect_list(F.struct("place", "country", "amount")))
    )
    yearly_totals = yearly.groupBy("sale_year").agg(F.sum("amount").alias("amount"))
    summary = yearly_totals.agg(
        F.min("sale_year").alias("min_year"),
        F.max("sale_year").alias("latest_year"),
        (F.max("sale_year") - 1).alias("previous_year"),
        F.max_by("amount", "sale_year").alias("latest_revenue"),
    )
    first = F.get("podium", 0)
    second = F.get("podium", 1)
    return summary.withColumn("podium", top_countries.scalar()).select(
        *summary.columns,
        format_currency(F.col("latest_revenue")).alias("latest_revenue_text"),
        first["country"].alias("top_country"),
        first["amount"].alias("top_revenue"),
        second["country"].alias("second_country"),
        second["amount"].alias("second_revenue"),
    )


def revenue_by_year(facts: DataFrame, places: int = 5) -> DataFrame:
    """Report the top countries' revenue in the latest sales year, the year before and in total."""
    yearly = _aggregate_by_country_and_year(facts)
    years_before_latest = yearly.agg(F.max("sale_year")).scalar() - F.col("sale_year")
    country_totals = (
        yearly.withColumn("age", years_before_latest)
        .groupBy("country")
        .agg(
            _sum_revenue_where(F.col("age") == 1).alias("revenue_prev_year"),
            _sum_revenue_where(F.col("age") == 0).alias("revenue_latest_year"),
            F.sum("amount").alias("total_revenue"),
        )
    )
    return rank_top_n(country_totals, [F.desc("total_revenue"), "country"], places)


def revenue_by_quarter(facts: DataFrame, places: int = 5) -> DataFrame:
    """Report the top countries' revenue per calendar quarter and average sale across all years."""
    quarter = F.quarter("transaction_date")
    sales_count = (
        F.sum("transaction_count")
        if "transaction_count" in facts.columns
        else F.count("*")
    )
    quarterly = facts.groupBy("country", quarter.alias("quarter")).agg(
        F.sum("amount").alias("amount"), sales_count.alias("sales")
    )
    country_totals = quarterly.groupBy("country").agg(
        *[
            _sum_revenue_where(F.col("quarter") == n).alias(f"q{n}_revenue")
            for n in (1, 2, 3, 4)
        ],
        (F.sum("amount").cast("double") / F.sum("sales")).alias("avg_revenue"),
        F.sum("amount").alias("total"),
    )
    return rank_top_n(country_totals, [F.desc("total"), "country"], places).drop(
        "total"
    )


def aggregate_revenue_by_category(star: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate revenue, units, sales and distinct products by year, system and category or genre.

    Films count under their first category. Facts are pre-aggregated before the product join, so
    even a high-volume product joins as one row per year, and year filters push down to the scan.
    """
    measures = {
        "total_revenue": "amount",
        "total_units": "quantity",
        "transaction_count": F.lit(1),
    }
    grouped = star[SALES_FACTS.name].groupBy("sale_year", "product_key")
    products = star[DIM_PRODUCT.name].select(
        "product_key", "source_system", "category_genre"
    )
    return (
        grouped.agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .join(products, "product_key")
        .groupBy("sale_year", "source_system", "category_genre")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            F.count("*").alias("products"),
        )
        .withColumn("total_revenue", F.col("total_revenue").cast("decimal(38,2)"))
    )
