"""Order lines and their parent tables: products supply the price, and orders the employee."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.lookups import (
    Lookup,
    is_broadcastable,
    apply_lookups,
    filter_by_batch_keys,
)
from tablewright.plans.totals.fed_tables import FedTable
from tablewright.sources.scratch import scratch_scope
from tablewright.sources.table_set import TableSet

LINE_FIELDS = ("order_id", "employee_id", "product_id", "quantity", "price")

LINES = FedTable.of(
    "order_line_state",
    "line_id",
    "order_id bigint, employee_id bigint, product_id bigint, quantity int, price decimal(10,2)",
)
PRODUCTS = FedTable.of(
    "product_state", "product_id", "price decimal(12,2), stated boolean"
)
ORDERS = FedTable.of("order_state", "order_id", "employee_id bigint, stated boolean")

# The column that order lines look up from each parent table.
PARENT_FIELDS = {PRODUCTS: "price", ORDERS: "employee_id"}


def is_snapshot() -> Column:
    """Return whether a feed row belongs to the initial snapshot rather than being a change."""
    return F.col("op") == "snapshot"


def state_after_change(field_names: Sequence[str] = LINE_FIELDS) -> list[Column]:
    """Return the columns of a line's state after a change. Data fields are null unless it is live."""
    is_live = (F.col("op") != "delete") & F.col("new_row").isNotNull()
    fields = [
        F.when(is_live, F.col("new_row")[name]).alias(name) for name in field_names
    ]
    last_change_id = F.col("change_id").alias("last_change_id")
    return [F.col("line_id"), *fields, last_change_id, is_live.alias("live")]


def line_amount() -> Column:
    """Return quantity times price, or 0 if either is null."""
    return F.zeroifnull(F.col("quantity") * F.col("price"))


def changes_to_states(table: FedTable, changes: DataFrame) -> DataFrame:
    """Convert each change in a table's feed to the resulting row state."""
    if table is LINES:
        feed_fields = changes.schema["new_row"].dataType.names
        missing_cols = {
            name: F.lit(None).cast("int")
            for name in LINE_FIELDS
            if name not in feed_fields
        }
        states = changes.select(
            state_after_change([name for name in LINE_FIELDS if name in feed_fields])
        )
        return states.withColumns(missing_cols)
    metadata_exprs = [
        "true AS stated",
        "change_id AS last_change_id",
        "op <> 'delete' AS live",
    ]
    return changes.selectExpr(table.key, PARENT_FIELDS[table], *metadata_exprs)


def with_employee_and_price(
    tables: Mapping[str, DataFrame], lines: DataFrame
) -> DataFrame:
    """Enrich lines with the product's price and the order's employee, where those tables exist.

    A line is ``counted`` only while its parent rows in those tables are live. If a parent's value
    was never set (``stated`` is false), the line keeps its own value.
    """
    lookups = []
    resolved_cols = {}
    is_counted = F.lit(True)
    for parent, col_name in PARENT_FIELDS.items():
        if parent.name not in tables:
            continue
        live_df = tables[parent.name].filter("live")
        candidate_df = (
            live_df
            if is_broadcastable(live_df)
            else filter_by_batch_keys(live_df, lines, parent.key)
        )
        lookup_df = candidate_df.select(
            parent.key, F.struct(col_name, "stated").alias(parent.name)
        )
        lookups.append(Lookup(lookup_df, [parent.key]))
        parent_row = F.col(parent.name)
        resolved_cols[col_name] = F.when(
            ~parent_row["stated"], F.col(col_name)
        ).otherwise(parent_row[col_name])
        is_counted &= parent_row.isNotNull()
    joined_df = apply_lookups(lines, *lookups).withColumns(
        {**resolved_cols, "counted": is_counted}
    )
    return joined_df.select(*lines.columns, "counted")


def merge_lines(tables: TableSet, changes: DataFrame) -> None:
    """Merge changes, which may be duplicated or out of order, into the lines. The caller must publish.

    Use ``maintenance.apply_changes`` instead if employee totals are also maintained.
    """
    with scratch_scope(tables.spark):
        LINES.merge(tables, changes_to_states(LINES, changes))


def live_lines(tables: TableSet) -> DataFrame:
    """Return the live order lines with their current employee and price."""
    lines = tables.read_or_empty(LINES.spec).filter("live")
    return with_employee_and_price(tables, lines).drop("counted", "live")


def filter_live_lines(tables: TableSet, condition: Column) -> DataFrame:
    """Return matching live lines, joining the parent tables only if the condition may need them."""
    lines = tables.read_or_empty(LINES.spec).filter("live")
    if not any(name in str(condition).lower() for name in PARENT_FIELDS.values()):
        return lines.filter(condition)
    enriched_df = with_employee_and_price(
        tables, lines.select("*", F.struct("*").alias("_stored"))
    )
    return enriched_df.filter(condition).select("_stored.*")
