"""Historical end-of-day sales totals per employee.

The incrementally maintained totals hold only the current state. This module converts the three
change feeds to daily validity periods and splits a line's period wherever its product's price or its
order's employee changes. State is never duplicated per day, and the number of periods per line is
bounded by the number of days, however often its product or order changes.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import all_not_null
from tablewright.operators.temporal import (
    overlap_join,
    sum_over_time,
    build_validity_periods,
)
from tablewright.plans.totals.lines import line_amount
from tablewright.session import run_concurrently
from tablewright.sources.scratch import scratch_scope
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec

CLOSING_TOTAL = TableSpec(
    "closing_total",
    """employee_id bigint NOT NULL, day date NOT NULL, change decimal(38,2) NOT NULL,
    total_sold decimal(38,2) NOT NULL""",
    key=["employee_id", "day"],
)

_LINE_COLUMNS = ("order_id", "product_id", "quantity")


def replace_closing_totals(
    tables: TableSet,
    line_changes: DataFrame,
    price_changes: DataFrame,
    order_changes: DataFrame,
) -> DataFrame:
    """Write, publish and return one row per employee and day on which their total changed.

    The end-of-day state of a line, product or order is its latest change up to then, ordered by
    timestamp and change_id. A line counts while it, its product and its order all exist, using the
    product's price and the order's employee. Duplicate and out-of-order changes are supported.
    """
    exists = F.col("op") != "delete"
    flat_df = line_changes.select("*", *(f"new_row.{name}" for name in _LINE_COLUMNS))
    with scratch_scope(tables.spark):
        line_periods, price_periods, order_periods = run_concurrently(
            tables.spark,
            partial(
                _build_daily_validity_periods,
                flat_df,
                "line_id",
                _LINE_COLUMNS,
                exists & all_not_null("new_row"),
            ),
            partial(
                _build_daily_validity_periods,
                price_changes,
                "product_id",
                ["price"],
                exists,
            ),
            partial(
                _build_daily_validity_periods,
                order_changes,
                "order_id",
                ["employee_id"],
                exists,
            ),
        )
        line_amounts = overlap_join(
            line_periods.drop("line_id"), price_periods, "product_id"
        ).select("order_id", line_amount().alias("worth"), "valid_from", "valid_to")
        totals = sum_over_time(
            overlap_join(line_amounts, order_periods, "order_id"),
            "employee_id",
            "worth",
        )
        closing_totals = totals.withColumnsRenamed({"at": "day", "total": "total_sold"})
        written_df = tables.replace(CLOSING_TOTAL, closing_totals)
    tables.publish()
    return written_df


def get_totals_as_of(closing_totals: DataFrame, as_of_date: date) -> DataFrame:
    """Return end-of-day totals with their last change date (``since``). An omitted employee's total is 0."""
    by_employee = closing_totals.filter(F.col("day") <= as_of_date).groupBy(
        "employee_id"
    )
    latest_total = F.max_by("total_sold", "day").alias("total_sold")
    return by_employee.agg(latest_total, F.max("day").alias("since"))


def _build_daily_validity_periods(
    feed: DataFrame, key: str, values: Sequence[str], exists: Column
) -> DataFrame:
    ordering_cols = {
        "day": F.to_date("changed_at"),
        "turn": F.struct("changed_at", "change_id"),
    }
    return build_validity_periods(
        feed.withColumns(ordering_cols), key, "day", "turn", values, exists
    )
