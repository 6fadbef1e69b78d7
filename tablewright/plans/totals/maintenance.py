"""Sales totals per employee: backfilled once from all orders, then maintained incrementally.

Change feeds and direct edits share a final step, which subtracts the affected lines' old amounts
from their old employees and adds the new amounts to their new employees. The totals therefore always
match a full recomputation without re-aggregating unaffected lines. A line's price and employee are
looked up rather than stored, so product and order changes never rewrite lines. The caller must
publish, which makes all tables visible atomically.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import all_not_null
from tablewright.operators.lookups import Lookup, coalesce_if_small, apply_lookups
from tablewright.operators.mutations import update_where
from tablewright.operators.reshape import union_by_name
from tablewright.plans.orders.model import OrderBook
from tablewright.plans.orders.sales import to_hundredths, get_priced_lines
from tablewright.plans.totals.fed_tables import Change, FedTable, as_initial_state
from tablewright.plans.totals.lines import (
    PARENT_FIELDS,
    LINE_FIELDS,
    LINES,
    ORDERS,
    PRODUCTS,
    line_amount,
    filter_live_lines,
    changes_to_states,
    with_employee_and_price,
)
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec

EMPLOYEE_TOTAL = TableSpec(
    "employee_total",
    "employee_id bigint NOT NULL, total_sold decimal(38,4) NOT NULL, live_lines bigint NOT NULL",
    key=["employee_id"],
    range_by="employee_id",
)

FEEDS = {
    "order_line_changes": LINES,
    "product_price_changes": PRODUCTS,
    "order_header_changes": ORDERS,
}

_BACKFILLED = "backfilled"
_MIN_LINE_ID = "least_line_id"


def backfill_totals(book: OrderBook, target_path: str) -> TableSet:
    """Overwrite ``target_path`` with the book's lines, products and orders, and recomputed totals.

    Extra line and employee columns are preserved. All three feeds can be applied afterwards, and a
    line with a missing order or product counts once that parent arrives. After a backfill, only the
    order feed can add employees; without one, the line feed can too.
    """
    tables = TableSet(book.lines.sparkSession, target_path)
    tables.clear()
    lines = _as_new_lines(
        book.lines.withColumn("quantity", to_hundredths("quantity")), below=0
    )
    products = book.products.withColumns(
        {"price": to_hundredths("price"), "stated": F.lit(True)}
    )
    # Some order books assign employees per line rather than per order.
    has_order_employee = F.lit("employee_id" in book.orders.columns)
    orders = _add_missing_columns(book.orders, ORDERS).withColumn(
        "stated", has_order_employee
    )
    employees = book.employees.drop("total_sold", "live_lines")
    sales = _sum_by_employee(
        [_line_deltas(get_priced_lines(book).withColumn("sign", F.lit(1)))]
    )
    totals = employees.join(sales, "employee_id", "left").select(
        *employees.columns,
        F.zeroifnull("gained").cast("decimal(38,4)").alias("total_sold"),
        F.zeroifnull("lines").alias("live_lines"),
    )
    has_generated_ids = LINES.key not in book.lines.columns
    run_concurrently(
        tables.spark,
        lambda: tables.replace(
            EMPLOYEE_TOTAL.with_columns_of(totals).fitted_to(employees), totals
        ),
        partial(
            tables.replace,
            LINES.spec.with_columns_of(lines),
            lines,
            in_order=has_generated_ids,
        ),
        partial(tables.replace, PRODUCTS.spec, as_initial_state(products)),
        partial(tables.replace, ORDERS.spec, as_initial_state(orders)),
    )
    tables.counters[_BACKFILLED] = 1
    tables.publish()
    return tables


def apply_feeds(tables: TableSet, feeds: Mapping[str, DataFrame]) -> None:
    """Merge a batch from any of the ``FEEDS``. Duplicate, stale and replayed changes have no effect.

    Without a backfill, lines use their own price and employee until the first product or order
    batch. After that, only lines whose product or order appears in that feed are counted.
    """
    changes = {FEEDS[name]: df for name, df in feeds.items()}
    tables_before = {
        table.name: tables[table.name]
        for table in FEEDS.values()
        if table.name in tables
    }
    merge_tasks = [
        partial(table.merge, tables, changes_to_states(table, df))
        for table, df in changes.items()
    ]
    with scratch_scope(tables.spark):
        merge_results = dict(
            zip(changes, run_concurrently(tables.spark, *merge_tasks), strict=True)
        )
        deltas = _get_referenced_employees(tables, changes)
        signed_lines = []
        if LINES in merge_results:
            signed_lines.append(_to_signed_lines(merge_results.pop(LINES)))
        if merge_results and LINES.name in tables_before:
            affected_lines = materialize(
                _get_affected_lines(tables_before, merge_results).select(*LINE_FIELDS)
            )
            deltas.append(
                _counted_line_deltas(
                    tables_before, affected_lines.withColumn("sign", F.lit(-1))
                )
            )
            signed_lines.append(affected_lines.withColumn("sign", F.lit(1)))
        if signed_lines:
            deltas.append(_counted_line_deltas(tables, union_by_name(signed_lines)))
        _apply_total_deltas(tables, deltas)
        if ORDERS in changes and _BACKFILLED in tables.counters:
            _add_missing_employees(tables, changes[ORDERS])


def apply_changes(tables: TableSet, changes: DataFrame) -> None:
    """Merge order-line changes. They may omit price and employee_id if the parent tables exist."""
    apply_feeds(tables, {"order_line_changes": changes})


def insert_lines(tables: TableSet, lines: DataFrame) -> None:
    """Insert lines that match the line table's schema, assigning them new negative IDs."""
    if _MIN_LINE_ID not in tables.counters:
        _track_min_line_id(tables, tables.read_or_empty(LINES.spec))
    with scratch_scope(tables.spark):
        new_lines = materialize(
            _as_new_lines(lines.drop(LINES.key), tables.counters[_MIN_LINE_ID])
        )
        inserts = tables.append(LINES.spec, new_lines)
        _track_min_line_id(tables, inserts)
        _apply_total_deltas(
            tables,
            [
                _counted_line_deltas(
                    tables, _to_signed_lines(Change(inserts.limit(0), inserts))
                )
            ],
        )


def update_lines(
    tables: TableSet, condition: Column, assignments: Mapping[str, Column]
) -> None:
    """Update matching live lines. Columns from an existing parent table must be changed via its feed."""
    parent_cols = {
        name for parent, name in PARENT_FIELDS.items() if parent.name in tables
    }
    if read_only_cols := set(assignments) & (
        set(LINES.spec.schema.names) - set(LINE_FIELDS) | parent_cols
    ):
        raise ValueError(
            f"These columns of a line cannot be assigned: {sorted(read_only_cols)}"
        )
    _edit_lines(tables, condition, assignments)


def delete_lines(tables: TableSet, condition: Column) -> None:
    """Soft-delete matching live lines. Only a newer change from the feed can restore a line."""
    _edit_lines(tables, condition, {"live": F.lit(False)})


def _edit_lines(
    tables: TableSet, condition: Column, assignments: Mapping[str, Column]
) -> None:
    matched_lines = filter_live_lines(tables, condition).select(
        "*", F.struct("*").alias("former")
    )
    with scratch_scope(tables.spark):
        change = LINES.store(
            tables, update_where(matched_lines, F.lit(True), assignments)
        )
        _apply_total_deltas(
            tables, [_counted_line_deltas(tables, _to_signed_lines(change))]
        )


def _add_missing_columns(df: DataFrame, table: FedTable) -> DataFrame:
    missing_names = set(PARENT_FIELDS.values()) - set(df.columns)
    missing_fields = [
        field for field in table.spec.schema if field.name in missing_names
    ]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def _as_new_lines(lines: DataFrame, below: int) -> DataFrame:
    """Initialize lines as live. Without an ID column, generate negative IDs to avoid clashing with feed IDs."""
    generated_id = below - 1 - F.monotonically_increasing_id()
    line_id = (
        F.col(LINES.key).cast("long") if LINES.key in lines.columns else generated_id
    )
    return as_initial_state(
        _add_missing_columns(lines, LINES).withColumn(LINES.key, line_id)
    )


def _track_min_line_id(tables: TableSet, lines: DataFrame) -> None:
    min_id = lines.agg(F.min(LINES.key)).first()[0] or 0
    tables.counters[_MIN_LINE_ID] = min(min_id, tables.counters.get(_MIN_LINE_ID, 0))


def _get_referenced_employees(
    tables: TableSet, changes: Mapping[FedTable, DataFrame]
) -> list[DataFrame]:
    """Return the batch's employee IDs, so each gets a row even if the batch also removes their lines or orders."""
    if ORDERS in changes:
        return [changes[ORDERS].select("employee_id")]
    if LINES not in changes or ORDERS.name in tables:
        return []
    row_images = [
        name for name in ("old_row", "new_row") if name in changes[LINES].columns
    ]
    employee_ids = F.explode(F.array(*(f"{name}.employee_id" for name in row_images)))
    return [changes[LINES].select(employee_ids.alias("employee_id"))]


def _get_affected_lines(
    tables_before: Mapping[str, DataFrame], parent_changes: Mapping[FedTable, Change]
) -> DataFrame:
    """Return the live lines whose parent rows changed. A feed's first batch affects every line."""
    lines = tables_before[LINES.name].filter("live")
    if any(parent.name not in tables_before for parent in parent_changes):
        return lines
    return _filter_by_any_key(
        lines,
        [
            parent_changes[parent].current.select(parent.key)
            for parent in parent_changes
        ],
    )


def _filter_by_any_key(lines: DataFrame, keys: list[DataFrame]) -> DataFrame:
    """Return lines matching any of ``keys``, each a single-column DataFrame of distinct join keys."""
    keys_by_flag = {f"_has_{df.columns[0]}": df for df in keys}
    lookups = (
        Lookup(df.withColumn(flag, F.lit(True)), df.columns)
        for flag, df in keys_by_flag.items()
    )
    return (
        apply_lookups(lines, *lookups)
        .filter(F.coalesce(*keys_by_flag))
        .drop(*keys_by_flag)
    )


def _add_missing_employees(tables: TableSet, order_changes: DataFrame) -> None:
    """Append totals for employees missing from the backfill, computed from all of their lines."""
    employee_ids = (
        order_changes.select("employee_id")
        .filter(all_not_null("employee_id"))
        .distinct()
    )
    new_employees = materialize(
        employee_ids.join(tables[EMPLOYEE_TOTAL.name], "employee_id", "anti")
    )
    if new_employees.isEmpty():
        return
    order_ids = (
        tables[ORDERS.name]
        .join(new_employees, "employee_id", "semi")
        .select(ORDERS.key)
    )
    lines = _filter_by_any_key(
        tables[LINES.name].filter("live"), [new_employees, materialize(order_ids)]
    )
    signed_lines = materialize(lines.select(*LINE_FIELDS, F.lit(1).alias("sign")))
    sales = new_employees.join(
        _sum_by_employee([_counted_line_deltas(tables, signed_lines)]),
        "employee_id",
        "left",
    )
    totals = sales.fillna(0).toDF(*EMPLOYEE_TOTAL.schema.names)
    tables.append(
        EMPLOYEE_TOTAL, union_by_name([tables[EMPLOYEE_TOTAL.name].limit(0), totals])
    )


def _to_signed_lines(change: Change) -> DataFrame:
    return union_by_name(
        lines.filter("live").select(*LINE_FIELDS, F.lit(sign).alias("sign"))
        for lines, sign in zip(change, (-1, 1), strict=True)
    )


def _counted_line_deltas(
    tables: Mapping[str, DataFrame], signed_lines: DataFrame
) -> DataFrame:
    return _line_deltas(with_employee_and_price(tables, signed_lines).filter("counted"))


def _line_deltas(signed_lines: DataFrame) -> DataFrame:
    signed_amount = F.when(F.col("sign") > 0, line_amount()).otherwise(-line_amount())
    return signed_lines.select(
        "employee_id", signed_amount.alias("gained"), F.col("sign").alias("lines")
    )


def _sum_by_employee(deltas: list[DataFrame]) -> DataFrame:
    by_employee = (
        union_by_name(deltas).filter(all_not_null("employee_id")).groupBy("employee_id")
    )
    return by_employee.agg(
        F.sum("gained").alias("gained"), F.sum("lines").alias("lines")
    )


def _apply_total_deltas(tables: TableSet, deltas: list[DataFrame]) -> None:
    """Add deltas to the totals, rewriting only the partitions that contain an affected employee."""
    empty_df = EMPLOYEE_TOTAL.empty(tables.spark).toDF("employee_id", "gained", "lines")
    total_cols = EMPLOYEE_TOTAL.schema.names
    net_deltas = materialize(
        _sum_by_employee([empty_df, *deltas]).fillna(0).toDF(*total_cols)
    )
    if EMPLOYEE_TOTAL.name not in tables:
        tables.replace(EMPLOYEE_TOTAL, net_deltas)
        return
    partitions = tables.partitions_of(EMPLOYEE_TOTAL.name, net_deltas)
    existing_totals = partitions.rows.select(*total_cols, F.struct("*").alias("stored"))
    updated_totals = (
        coalesce_if_small(union_by_name([existing_totals, net_deltas]))
        .groupBy("employee_id")
        .agg(
            *(F.sum(name).alias(name) for name in total_cols[1:]),
            F.any_value("stored", True).alias("stored"),
        )
    )
    output_df = (
        updated_totals.filter(all_not_null("stored"))
        if _BACKFILLED in tables.counters
        else updated_totals
    )
    extra_cols = [
        F.col("stored")[name].alias(name)
        for name in partitions.rows.columns
        if name not in total_cols
    ]
    partitions.replace(output_df.select(*total_cols, *extra_cols))
