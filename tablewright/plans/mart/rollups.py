"""Aggregates of the sales facts by period, country and source system."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import to_date_key
from tablewright.functions.numbers import ratio
from tablewright.operators.constraints import require_keys
from tablewright.operators.profiling import SKETCH_BITS
from tablewright.operators.reshape import union_by_name
from tablewright.plans.mart.model import MONTHLY_REVENUE, TIME_ROLLUP
from tablewright.sources.table_set import TableSet

LEVELS = ("DAY", "MONTH", "QUARTER", "YEAR")

MARKET_COLUMNS = ("country", "source_system")


def _period_start(day: Column, level: str) -> Column:
    return day if level == "DAY" else F.trunc(day, level)


def _explode_time_levels(
    df: DataFrame, date_column: str, levels: Iterable[str]
) -> DataFrame:
    """Explode to one row per level, adding the time_level and time_key of the enclosing period."""
    periods = [
        F.struct(
            F.lit(level).alias("time_level"),
            to_date_key(_period_start(F.col(date_column), level)).alias("time_key"),
        )
        for level in levels
    ]
    return df.select("*", F.inline(F.array(*periods)))


def _to_partial_aggregates(facts: DataFrame) -> DataFrame:
    return facts.withColumns(
        {
            **dict.fromkeys(
                ["total_revenue", "min_revenue", "max_revenue"], F.col("amount")
            ),
            **dict.fromkeys(
                ["total_units", "min_units", "max_units"], F.col("quantity")
            ),
            "transaction_count": F.lit(1),
        }
    )


def _build_merge_aggregates() -> list[Column]:
    return [
        F.sum("total_revenue").alias("total_revenue"),
        F.min("min_revenue").alias("min_revenue"),
        F.max("max_revenue").alias("max_revenue"),
        F.sum("total_units").alias("total_units"),
        F.min("min_units").alias("min_units"),
        F.max("max_units").alias("max_units"),
        F.sum("transaction_count").alias("transaction_count"),
    ]


def merge_partial_aggregates(
    parts: DataFrame, key: Sequence[str] = TIME_ROLLUP.key
) -> DataFrame:
    """Merge partial aggregates into the rollup measures for each key.

    No two partial aggregates for a key may count the same sale or customer.
    """
    customer_count = F.sum("customer_count").alias("customer_count")
    txn_count = F.col("transaction_count")
    merged = parts.groupBy(*key).agg(*_build_merge_aggregates(), customer_count)
    averages = {
        "avg_revenue": ratio(F.col("total_revenue"), txn_count, 2),
        "avg_units": ratio(F.col("total_units"), txn_count, 2),
    }
    measures = [
        field for field in TIME_ROLLUP.schema if field.name not in TIME_ROLLUP.key
    ]
    cast_measures = (
        F.col(field.name).cast(field.dataType).alias(field.name) for field in measures
    )
    return merged.withColumns(averages).select(*key, *cast_measures)


def time_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate revenue, units, transactions and customers by day, month, quarter and year.

    Customer counts are exact distinct counts. These are not additive, and grouping sets would
    shuffle every fact once per level. Instead, each customer is counted on their first purchase
    date in a period. That count is additive, so every level is built from daily totals. Each window
    partition holds one customer's purchase dates for one year, so it has at most 366 rows.
    """
    aggregates = _build_merge_aggregates()
    day = F.col("transaction_date")
    customer_days = (
        _to_partial_aggregates(facts)
        .groupBy("customer_key", day, *MARKET_COLUMNS)
        .agg(*aggregates)
    )
    customer_year_window = Window.partitionBy(
        "customer_key", F.year(day), *MARKET_COLUMNS
    ).orderBy(day)

    def is_first_in_period(level: str) -> Column:
        return ~_period_start(F.col("day_before"), level).eqNullSafe(
            _period_start(day, level)
        )

    daily_totals = (
        customer_days.withColumn("day_before", F.lag(day).over(customer_year_window))
        .groupBy(day, *MARKET_COLUMNS)
        .agg(
            *aggregates,
            F.array(*[F.count_if(is_first_in_period(level)) for level in LEVELS]).alias(
                "firsts"
            ),
        )
    )
    new_customer_count = F.map_from_arrays(F.lit(list(LEVELS)), "firsts")[
        F.col("time_level")
    ]
    partials = _explode_time_levels(daily_totals, "transaction_date", LEVELS)
    return merge_partial_aggregates(
        partials.withColumn("customer_count", new_customer_count)
    )


def new_customers(existing_bitmaps: DataFrame, facts: DataFrame) -> DataFrame:
    """Return bitmaps of the customers in ``facts`` but not in ``existing_bitmaps``, per rollup row.

    Only bitmaps for the periods present in ``facts`` are read. Each bitmap is one 64-bit integer:
    most days have few customers per country, so Spark's 4 KB bitmaps would be nearly all zeros.
    """
    # Safe to collect: the number of periods is bounded by the calendar.
    date_periods = _explode_time_levels(
        facts.select("transaction_date").distinct(), "transaction_date", LEVELS
    )
    periods = (
        date_periods.groupBy("time_level").agg(F.collect_set("time_key")).collect()
    )
    predicates = [
        f"time_level = '{level}' AND time_key IN ({str(keys)[1:-1]})"
        for level, keys in periods
    ]
    years = {key // 10_000 for _, keys in periods for key in keys}
    period_bitmaps = existing_bitmaps.filter(F.col("sale_year").isin(years)).filter(
        " OR ".join(predicates) or "false"
    )
    incoming_bitmaps = facts.withColumns(
        {
            "block": F.shiftright("customer_key", 6),
            "arriving": F.expr("shiftleft(1L, int(customer_key & 63))"),
        }
    )
    new_bits = F.bit_or("arriving").bitwiseAND(
        F.bitwise_not(F.zeroifnull(F.bit_or("customers")))
    )
    return (
        union_by_name(
            [
                _explode_time_levels(
                    incoming_bitmaps.drop("time_key"), "transaction_date", LEVELS
                ),
                period_bitmaps,
            ]
        )
        .groupBy("sale_year", *TIME_ROLLUP.key, "block")
        .agg(new_bits.alias("customers"))
        .filter(F.col("customers") != 0)
    )


def add_to_time_rollup(
    rollup: DataFrame, facts: DataFrame, new_bitmaps: DataFrame
) -> DataFrame:
    """Merge new facts and their ``new_customers`` bitmaps into the rollup at all four levels."""
    daily_totals = (
        _to_partial_aggregates(facts)
        .groupBy("transaction_date", *MARKET_COLUMNS)
        .agg(*_build_merge_aggregates())
    )
    customer_counts = new_bitmaps.withColumn("customer_count", F.bit_count("customers"))
    return merge_partial_aggregates(
        union_by_name(
            [
                rollup,
                _explode_time_levels(daily_totals, "transaction_date", LEVELS),
                customer_counts,
            ]
        )
    )


def replace_time_rollup(star: TableSet, facts: DataFrame) -> DataFrame:
    """Overwrite the aggregate fact table, validate its key, publish it and return it as read back."""
    written = star.replace(TIME_ROLLUP, time_rollup(facts))
    require_keys(star, [TIME_ROLLUP])
    star.publish()
    return written


def estimate_distinct_customers(facts: DataFrame) -> DataFrame:
    """Count transactions and estimate distinct customers by month, quarter and year.

    Each task shuffles only one HyperLogLog sketch per month and market. Quarterly and yearly
    estimates merge the monthly sketches.
    """
    monthly_sketches = facts.groupBy(
        F.trunc("transaction_date", "MONTH").alias("month"), *MARKET_COLUMNS
    ).agg(
        F.count("*").alias("sales"),
        F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("sketch"),
    )
    return (
        _explode_time_levels(monthly_sketches, "month", ("MONTH", "QUARTER", "YEAR"))
        .groupBy(*TIME_ROLLUP.key)
        .agg(
            F.sum("sales").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
        )
    )


def add_to_monthly_revenue(monthly: DataFrame, facts: DataFrame) -> DataFrame:
    """Merge new facts, including late-arriving ones, into the totals for their transaction month."""
    month = F.trunc("transaction_date", "MONTH").alias("month_start")
    increments = facts.groupBy(month, *MARKET_COLUMNS).agg(
        F.sum("amount").alias("total_revenue"),
        F.sum("quantity").alias("total_units"),
        F.count("*").alias("transaction_count"),
    )
    measures = [name for name in monthly.columns if name not in MONTHLY_REVENUE.key]
    grouped = monthly.unionByName(increments).groupBy(*MONTHLY_REVENUE.key)
    return grouped.agg(*[F.sum(name).alias(name) for name in measures])
