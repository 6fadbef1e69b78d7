"""Incremental table maintenance jobs that read their inputs from a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.edits import delete_rows, update_rows
from tablewright.plans.orders.model import read_order_book
from tablewright.plans.totals import closing, maintenance, prices
from tablewright.plans.totals.history import build_total_history
from tablewright.plans.totals.lines import (
    is_snapshot,
    filter_live_lines,
    live_lines,
    merge_lines,
)
from tablewright.plans.totals.maintenance import EMPLOYEE_TOTAL
from tablewright.sources.inputs import SCHEMAS, input_path, read_input
from tablewright.sources.scratch import scratch_path
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec

_INVOICE_LINES = "music_invoice_lines"


def totals_over_versions(
    tables: TableSet, *version_columns: str, kind: str = "decimal(38,2)"
) -> DataFrame:
    """Return current employee totals, plus those of versions 1, 2, ... as ``version_columns``."""
    employees = tables[EMPLOYEE_TOTAL.name]
    for version, name in enumerate(version_columns, start=1):
        version_df = TableSet(tables.spark, tables.root, version)[EMPLOYEE_TOTAL.name]
        version_totals = version_df.select(
            "employee_id", F.col("total_sold").alias(name)
        )
        employees = employees.join(version_totals, "employee_id", "left")
    id_columns = [
        name for name in ("employee_id", "employee_name") if name in employees.columns
    ]
    totals = [
        F.zeroifnull(name).cast(kind).alias(name)
        for name in (*version_columns, "total_sold")
    ]
    return employees.select(*id_columns, *totals, "live_lines")


def _backfill_scratch_tables(spark: SparkSession, folder: str) -> TableSet:
    order_book = read_order_book(spark, folder)
    return maintenance.backfill_totals(order_book, scratch_path(spark, "totals"))


def employee_totals_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill each employee's sales total from all order lines and return the stored result."""
    employees = _backfill_scratch_tables(spark, folder)[EMPLOYEE_TOTAL.name]
    return employees.select("employee_id", "employee_name", "total_sold")


def employee_totals_lifecycle(
    spark: SparkSession,
    folder: str,
    replace: str = "return_flag = 'R' AND ship_date >= TIMESTAMP_NTZ '2001-01-01'",
    double: str = "quantity = 1",
    remove: str = "quantity = 2 AND line_status = 'F'",
) -> DataFrame:
    """Return employee totals after each step: a backfill, then a line insert, update and delete.

    The conditions are SQL predicates. Lines matching ``replace`` are copied with a quantity of 1,
    those matching ``double`` are set to a quantity of 2, and those matching ``remove`` are deleted.
    """
    tables = _backfill_scratch_tables(spark, folder)
    replacements = filter_live_lines(tables, F.expr(replace)).withColumn(
        "quantity", F.lit(1)
    )
    maintenance.insert_lines(tables, replacements)
    tables.publish()
    maintenance.update_lines(tables, F.expr(double), {"quantity": F.lit(2)})
    tables.publish()
    maintenance.delete_lines(tables, F.expr(remove))
    tables.publish()
    version_columns = ("total_backfilled", "total_after_insert", "total_after_update")
    return totals_over_versions(tables, *version_columns, kind="decimal(38,4)")


def employee_totals_maintain(spark: SparkSession, folder: str) -> DataFrame:
    """Return employee totals before and after applying the feed's changes to its snapshot."""
    feed = read_input(spark, folder, "order_line_changes")
    tables = TableSet(spark, scratch_path(spark, "totals"))
    for batch in (feed.filter(is_snapshot()), feed.filter(~is_snapshot())):
        maintenance.apply_changes(tables, batch)
        tables.publish()
    return totals_over_versions(tables, "total_before")


def employee_totals_after_price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return employee totals after the feed snapshots, then after line, price and order changes."""
    tables = TableSet(spark, scratch_path(spark, "totals"))
    feeds = {name: read_input(spark, folder, name) for name in maintenance.FEEDS}
    snapshots = {name: feed.filter(is_snapshot()) for name, feed in feeds.items()}
    for batch in (
        snapshots,
        *({name: feed.filter(~is_snapshot())} for name, feed in feeds.items()),
    ):
        maintenance.apply_feeds(tables, batch)
        tables.publish()
    return totals_over_versions(
        tables, "total_before", "total_after_lines", "total_after_prices"
    )


def order_lines_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed's changes into its snapshot and return the live order lines."""
    feed = read_input(spark, folder, "order_line_changes")
    tables = TableSet(spark, scratch_path(spark, "lines"))
    for batch in (feed.filter(is_snapshot()), feed.filter(~is_snapshot())):
        merge_lines(tables, batch)
        tables.publish()
    return live_lines(tables)


def employee_total_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effect of every line change on each affected employee's total."""
    return build_total_history(read_input(spark, folder, "order_line_changes"))


def line_prices_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Write each product's price periods and value every line change at its as-of price."""
    feed = read_input(spark, folder, "product_price_changes")
    periods = prices.replace_price_periods(
        TableSet(spark, scratch_path(spark, "prices")), feed
    )
    return prices.with_line_values(
        read_input(spark, folder, "order_line_changes"), periods
    )


def employee_closing_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's end-of-day total on days when lines, prices or orders changed it."""
    feeds = (read_input(spark, folder, name) for name in maintenance.FEEDS)
    return closing.replace_closing_totals(
        TableSet(spark, scratch_path(spark, "closing")), *feeds
    )


def _store_invoice_lines(spark: SparkSession, folder: str) -> TableSet:
    tables = TableSet(spark, scratch_path(spark, "invoice-lines"))
    spec = TableSpec(_INVOICE_LINES, SCHEMAS[_INVOICE_LINES], key=["invoice_line_id"])
    tables.attach(spec, input_path(folder, _INVOICE_LINES))
    tables.publish()
    return tables


def update_lines_where(
    spark: SparkSession,
    folder: str,
    condition: str = "billing_country = 'UPT' AND quantity = 1",
    column: str = "quantity",
    value: str = "2",
) -> DataFrame:
    """Return the invoice lines after an update. ``condition`` and ``value`` are SQL expressions."""
    tables = _store_invoice_lines(spark, folder)
    return update_rows(
        tables, _INVOICE_LINES, F.expr(condition), {column: F.expr(value)}
    )


def delete_lines_where(
    spark: SparkSession,
    folder: str,
    condition: str = "billing_country <> 'UPT' AND quantity > 1",
) -> DataFrame:
    """Delete the invoice lines matching a SQL predicate and return the remaining lines."""
    return delete_rows(
        _store_invoice_lines(spark, folder), _INVOICE_LINES, F.expr(condition)
    )
