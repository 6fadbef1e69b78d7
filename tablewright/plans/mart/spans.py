"""Exact customer metrics for any date range and set of markets, without scanning the fact table.

The rollup's customer counts are not additive across periods or countries, but its bitmaps can be
merged. Each bitmap covers a block of 64 customers, so work is distributed across blocks and a large
country does not cause skew. Each customer takes one bit regardless of their number of sales.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.reshape import union_by_name
from tablewright.plans.mart.model import ROLLUP_CUSTOMERS, TIME_ROLLUP, Calendar
from tablewright.plans.mart.rollups import MARKET_COLUMNS, merge_partial_aggregates

_MONTHS_PER_LEVEL = {"YEAR": 12, "QUARTER": 3, "MONTH": 1}


def iter_covering_periods(span: Calendar) -> Iterator[tuple[str, date]]:
    """Yield (level, start date) for the fewest rollup periods that exactly cover the span."""
    day, end = span.first_day, span.last_day + timedelta(1)
    while day < end:
        level, next_start = next(
            period for period in _iter_periods_starting_on(day) if period[1] <= end
        )
        yield level, day
        day = next_start


def summarize_spans(
    star: Mapping[str, DataFrame],
    spans: Mapping[str, Calendar],
    by: Sequence[str] = MARKET_COLUMNS,
) -> DataFrame:
    """Aggregate the rollup per named ``span``, grouped ``by`` country, source_system, both or neither.

    Spans are inclusive and may overlap. Each customer is counted once per output row, even if they
    bought on several days or in several countries. Spans and markets without sales are omitted.
    """
    rollup, bitmaps = _get_rollup_tables(star, by)
    if not spans:
        raise ValueError("Name at least one span.")
    predicates = {name: _is_in_span(span) for name, span in spans.items()}
    span_names = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in predicates.items()))
    )

    def explode_spans(df: DataFrame) -> DataFrame:
        return df.filter(reduce(or_, predicates.values())).withColumn(
            "span", F.explode(span_names)
        )

    years = {
        day.year for span in spans.values() for _, day in iter_covering_periods(span)
    }
    blocks = explode_spans(bitmaps.filter(F.col("sale_year").isin(years))).groupBy(
        "span", *by, "block"
    )
    customer_counts = blocks.agg(
        F.bit_count(F.bit_or("customers")).alias("customer_count")
    )
    return merge_partial_aggregates(
        union_by_name([explode_spans(rollup).drop("customer_count"), customer_counts]),
        ["span", *by],
    )


def compute_customer_retention(
    star: Mapping[str, DataFrame],
    level: str = "QUARTER",
    by: Sequence[str] = MARKET_COLUMNS,
) -> DataFrame:
    """Compute retention and churn by month, quarter or year, up to the latest period with a sale.

    A period's ``customers`` are ``new_customers`` if they never bought in that market before,
    ``retained`` if they bought in the previous period, and ``returned`` otherwise. Customers from
    the previous period who did not buy again are ``lost``. Periods with none of these are omitted.
    """
    rollup, bitmaps = _get_rollup_tables(star, by)
    if level not in _MONTHS_PER_LEVEL:
        raise ValueError(f"The level must be one of {', '.join(_MONTHS_PER_LEVEL)}.")
    matches_level = F.col("time_level") == level
    start = F.to_date(F.col("time_key").cast("string"), "yyyyMMdd")
    bitmap = F.col("customers")
    empty_bitmap = F.lit(0).cast("bigint")

    def build_period_struct(
        period: Column, current: Column, previous: Column
    ) -> Column:
        return F.struct(
            period.alias("period_start"), current.alias("now"), previous.alias("before")
        )

    next_start = F.add_months(start, _MONTHS_PER_LEVEL[level])
    period_rows = F.inline(
        F.array(
            build_period_struct(start, bitmap, empty_bitmap),
            build_period_struct(next_start, empty_bitmap, bitmap),
        )
    )
    blocks = (
        bitmaps.filter(matches_level)
        .select(*by, "block", period_rows)
        .filter(
            F.col("period_start")
            <= rollup.filter(matches_level).agg(F.max(start)).scalar()
        )
        .groupBy(*by, "block", "period_start")
        .agg(F.bit_or("now").alias("now"), F.bit_or("before").alias("before"))
    )
    # The size of each window partition is bounded by the calendar.
    block_window = Window.partitionBy(*by, "block").orderBy("period_start")
    previously_active = F.bit_or("now").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_exprs = {
        "customers": "now",
        "new_customers": "now & ~ever",
        "retained": "now & before",
        "returned": "now & ever & ~before",
        "lost": "before & ~now",
    }
    return (
        blocks.withColumn("ever", F.zeroifnull(previously_active))
        .groupBy("period_start", *by)
        .agg(
            *(
                F.sum(F.bit_count(F.expr(expr))).alias(segment)
                for segment, expr in segment_exprs.items()
            )
        )
    )


def _get_rollup_tables(
    star: Mapping[str, DataFrame], by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    if unknown_columns := sorted(set(by) - set(MARKET_COLUMNS)):
        raise ValueError(f"The rollup is not kept by {', '.join(unknown_columns)}.")
    if ROLLUP_CUSTOMERS.name not in star:
        raise ValueError(
            "The star keeps no rollup. Load it with aggregates, or roll it up first."
        )
    return star[TIME_ROLLUP.name], star[ROLLUP_CUSTOMERS.name]


def _iter_periods_starting_on(day: date) -> Iterator[tuple[str, date]]:
    """Yield (level, exclusive end date) for each period that starts on ``day``, longest first."""
    for level, months in _MONTHS_PER_LEVEL.items():
        if day.day == 1 and (day.month - 1) % months == 0:
            year_offset, month_index = divmod(day.month - 1 + months, 12)
            yield level, date(day.year + year_offset, month_index + 1, 1)
    yield "DAY", day + timedelta(1)


def _is_in_span(span: Calendar) -> Column:
    keys_by_level = defaultdict(list)
    for level, day in iter_covering_periods(span):
        keys_by_level[level].append(f"{day:%Y%m%d}")
    predicates = (
        f"time_level = '{name}' AND time_key IN ({', '.join(keys_by_level[name])})"
        for name in keys_by_level
    )
    return F.expr(" OR ".join(predicates) or "false")
