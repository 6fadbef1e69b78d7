from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.operators.constraints import ConstraintError
from tablewright.plans.edits import delete_rows, update_rows
from tablewright.plans.orders.model import OrderBook, read_order_book
from tablewright.plans.totals import duckdb_sql, queries
from tablewright.plans.totals.lines import LINE_FIELDS, LINES, live_lines
from tablewright.plans.totals.maintenance import (
    FEEDS,
    apply_changes,
    apply_feeds,
    backfill_totals,
    insert_lines,
)
from tablewright.sources.inputs import read_input
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec
from tests.support import (
    assert_matches_sql,
    collect_tables,
    make_df,
    make_input_df,
    name_of,
    tuples,
    work_done,
)

EXPECTED_SQL = {
    queries.employee_totals_backfill: duckdb_sql.BACKFILLED_TOTALS,
    queries.employee_totals_maintain: duckdb_sql.TOTALS_BEFORE_AND_AFTER,
    queries.employee_totals_lifecycle: duckdb_sql.TOTALS_THROUGH_EDITS,
    queries.employee_totals_after_price_change: duckdb_sql.TOTALS_THROUGH_THREE_FEEDS,
    queries.order_lines_merge: duckdb_sql.LIVE_LINES,
    queries.employee_total_history: duckdb_sql.TOTAL_HISTORY,
    queries.line_prices_as_of: duckdb_sql.LINES_WITH_AS_OF_PRICES,
    queries.employee_closing_totals: duckdb_sql.CLOSING_TOTALS,
    queries.update_lines_where: duckdb_sql.UPDATED_LINES,
    queries.delete_lines_where: duckdb_sql.REMAINING_LINES,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=name_of)
def test_query_matches_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), EXPECTED_SQL[query], folder)


@pytest.mark.usefixtures("as_if_large")
def test_history_matches_sql_when_employees_and_lines_span_partitions(spark, awkward):
    history_df = queries.employee_total_history(spark, awkward)
    assert_matches_sql(history_df, duckdb_sql.TOTAL_HISTORY, awkward)


def apply_feed_batch(tables, feed_name, *changes):
    apply_feeds(tables, {feed_name: make_input_df(tables.spark, feed_name, changes)})


def make_order_book(spark, prices, employee_by_order, lines):
    return OrderBook(*[None] * len(OrderBook._fields))._replace(
        employees=make_df(spark, "employee_id long", [(3,), (4,)]),
        products=make_df(spark, "product_id long, price decimal(10,2)", prices.items()),
        orders=make_df(
            spark, "order_id long, employee_id long", employee_by_order.items()
        ),
        lines=make_df(
            spark,
            "line_id long, order_id long, product_id long, quantity int, employee_id long",
            [
                (line_id, *line, employee_by_order.get(line[0]))
                for line_id, line in lines.items()
            ],
        ),
    )


def test_all_three_feeds_apply_incrementally_after_backfill(spark, tmp_path):
    prices = {1: Decimal(10), 2: Decimal("0.5"), 3: None}
    employee_by_order = {1: 3, 2: 4, 3: 5}
    lines = {n: (n % 4 + 1, n // 4 + 1, n + 1) for n in range(16)}
    tables = backfill_totals(
        make_order_book(spark, prices, employee_by_order, lines), str(tmp_path)
    )
    changes = [
        ("order_header_changes", employee_by_order, 1, 4),
        ("product_price_changes", prices, 2, Decimal(7)),
        ("order_line_changes", lines, 0, (2, 2, 50)),
        ("order_header_changes", employee_by_order, 4, 3),
        ("product_price_changes", prices, 4, Decimal(1)),
        ("order_header_changes", employee_by_order, 2, None),
        ("order_header_changes", employee_by_order, 1, 5),
        ("product_price_changes", prices, 1, "delete"),
    ]
    for change_id, (feed_name, state, key, value) in enumerate(changes):
        op, state[key] = "update", value
        if value == "delete":
            op, value = state.pop(key), None
        fields = (
            [None, (value[0], None, *value[1:], None)] if state is lines else [value]
        )
        line_files = tables[LINES.name].inputFiles()
        apply_feed_batch(tables, feed_name, (change_id, op, key, None, *fields))
        line_amounts = {3: [], 4: [], 5: [], None: []}
        for order_id, product_id, quantity in lines.values():
            if order_id in employee_by_order and product_id in prices:
                line_amounts[employee_by_order[order_id]].append(
                    quantity * (prices[product_id] or 0)
                )
        employee_ids = sorted({3, 4, employee_by_order[1]})
        expected = [
            (emp_id, sum(line_amounts[emp_id]), len(line_amounts[emp_id]))
            for emp_id in employee_ids
        ]
        assert tuples(tables["employee_total"]) == expected
        assert (tables[LINES.name].inputFiles() == line_files) == (state is not lines)


def test_totals_track_line_inserts_updates_and_deletes(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))

    def apply_and_get_totals(change_id, op, employee_id=None, quantity=None):
        line = {"employee_id": employee_id, "quantity": quantity, "price": Decimal(10)}
        change = {"change_id": change_id, "op": op, "line_id": 1, "new_row": line}
        apply_changes(tables, make_input_df(spark, "order_line_changes", [change]))
        return tuples(tables["employee_total"])

    assert apply_and_get_totals(1, "insert", employee_id=7, quantity=1) == [(7, 10, 1)]
    assert apply_and_get_totals(2, "update", employee_id=7, quantity=2) == [(7, 20, 1)]
    assert apply_and_get_totals(3, "update", employee_id=8, quantity=2) == [
        (7, 0, 0),
        (8, 20, 1),
    ]
    assert apply_and_get_totals(5, "delete") == [(7, 0, 0), (8, 0, 0)]
    tables.compact(LINES.name)
    assert tables[LINES.name].count() == 1
    assert apply_and_get_totals(4, "update", employee_id=8, quantity=9) == [
        (7, 0, 0),
        (8, 0, 0),
    ]


def test_line_changes_are_enriched_with_order_employee_and_product_price(
    spark, tmp_path
):
    schema = """change_id bigint, op string, line_id bigint,
        new_row struct<order_id: bigint, product_id: bigint, quantity: int>"""
    rows = [
        (1, "insert", 1, (10, 5, 2)),
        (2, "insert", 2, (11, 5, 1)),
        (3, "delete", 2, None),
    ]
    tables = TableSet(spark, str(tmp_path))
    snapshot_fields = {"change_id": 0, "op": "snapshot"}
    orders = [
        {**snapshot_fields, "order_id": order_id, "employee_id": order_id - 3}
        for order_id in (10, 11)
    ]
    apply_feed_batch(tables, "order_header_changes", *orders)
    products = [{**snapshot_fields, "product_id": 5, "price": Decimal("1.25")}]
    apply_feed_batch(tables, "product_price_changes", *products)
    apply_changes(
        tables, make_df(spark, schema, [*rows, (4, "insert", 3, (404, 5, 1))])
    )
    assert tuples(tables["employee_total"]) == [(7, Decimal("2.50"), 1), (8, 0, 0)]
    assert tuples(live_lines(tables), "line_id", "employee_id") == [(1, 7), (3, None)]


def test_out_of_order_and_replayed_batches_match_full_recomputation(
    spark, awkward, tmp_path
):
    changes_df = read_input(spark, awkward, "order_line_changes")
    tables = TableSet(spark, str(tmp_path))
    for batch_filter in (
        "change_id > 200",
        "change_id < 100",
        "change_id BETWEEN 50 AND 250",
    ):
        apply_changes(tables, changes_df.filter(batch_filter))
    assert_matches_sql(tables["employee_total"], duckdb_sql.CURRENT_TOTALS, awkward)
    assert_matches_sql(live_lines(tables), duckdb_sql.LIVE_LINES, awkward)
    before_replay = collect_tables(tables)
    apply_changes(tables, changes_df)
    assert collect_tables(tables) == before_replay


def test_backfill_preserves_other_columns_and_overwrites_stale_totals(
    spark, awkward, tmp_path
):
    order_book = read_order_book(spark, awkward)
    initial_df = backfill_totals(order_book, str(tmp_path))["employee_total"]
    assert initial_df.columns == [
        *order_book.employees.columns,
        "total_sold",
        "live_lines",
    ]
    stale_book = order_book._replace(
        employees=initial_df.withColumn("total_sold", F.lit(-1))
    )
    assert tuples(
        backfill_totals(stale_book, str(tmp_path))["employee_total"]
    ) == tuples(initial_df)


@pytest.mark.usefixtures("as_if_large")
def test_out_of_order_and_replayed_feeds_match_full_recomputation(
    spark, awkward, tmp_path
):
    tables = TableSet(spark, str(tmp_path))
    for name in [*FEEDS, "product_price_changes", "order_header_changes"]:
        apply_feeds(tables, {name: read_input(spark, awkward, name)})
    expected_sql = f"""SELECT employee_id, total_sold, live_lines
        FROM ({duckdb_sql.TOTALS_THROUGH_THREE_FEEDS}) WHERE live_lines > 0"""
    assert_matches_sql(
        tables["employee_total"].filter("live_lines > 0"), expected_sql, awkward
    )
    assert not tables["employee_total"].filter("total_sold <> 0").isEmpty()


def test_total_stays_consistent_across_backfill_feed_and_edits(spark, tmp_path):
    order_book = make_order_book(
        spark, {5: Decimal(10)}, {6: 3, 7: 4}, {8: (6, 5, 9), 9: (7, 5, 1)}
    )
    tables = backfill_totals(order_book, str(tmp_path))

    def get_total():
        return tables["employee_total"].filter("employee_id = 3").first().total_sold

    def upsert_line(change_id, quantity):
        line = {"order_id": 6, "product_id": 5, "quantity": quantity}
        change = {"change_id": change_id, "op": "update", "line_id": 1, "new_row": line}
        apply_changes(tables, make_input_df(spark, "order_line_changes", [change]))

    initial_total = get_total()
    is_target_line = F.col("line_id") == 1
    upsert_line(1, quantity=1)
    upsert_line(2, quantity=2)
    assert get_total() == initial_total + 20
    update_rows(tables, LINES.name, is_target_line, {"quantity": F.lit(5)})
    assert get_total() == initial_total + 50
    delete_rows(tables, LINES.name, is_target_line & (F.col("quantity") == 2))
    assert get_total() == initial_total + 50
    remaining_df = delete_rows(
        tables, LINES.name, is_target_line & (F.col("quantity") == 5)
    )
    upsert_line(2, quantity=2)
    assert (
        get_total() == initial_total and remaining_df.filter(is_target_line).isEmpty()
    )
    upsert_line(3, quantity=4)
    assert get_total() == initial_total + 40
    assert tuples(
        delete_rows(tables, LINES.name, F.col("employee_id") == 3), "line_id"
    ) == [(9,)]
    assert get_total() == 0
    with pytest.raises(ValueError, match="apart from the lines"):
        update_rows(tables, "employee_total", F.lit(True), {"total_sold": F.lit(0)})


@pytest.mark.usefixtures("as_if_large", "narrow_ranges")
def test_small_batch_or_edit_avoids_full_table_shuffle_and_rewrite(spark, tmp_path):
    def make_changes(ids_df, change_id):
        new_row_expr = (
            "named_struct('order_id', id, 'employee_id', id % 4000, 'product_id', id,"
        )
        new_row_expr += " 'quantity', 1, 'price', 1.5) AS new_row"
        return ids_df.selectExpr(
            f"{change_id}L AS change_id",
            "'update' AS op",
            "id AS line_id",
            new_row_expr,
        )

    tables = TableSet(spark, str(tmp_path))
    apply_changes(tables, make_changes(spark.range(40_000), 1))
    items_df = spark.range(40_000, numPartitions=40)
    tables.replace(TableSpec("item", "id bigint", key=["id"], range_by="id"), items_df)
    with work_done(spark) as metrics:
        apply_changes(tables, make_changes(spark.range(7, 9), 2))
        insert_lines(
            tables, make_changes(spark.range(1), 3).select("new_row.*")[[*LINE_FIELDS]]
        )
        update_rows(tables, "item", F.col("id") == 5, {"id": F.lit(-5)})
    assert metrics["rows shuffled"] < 5_000 and metrics["rows written"] < 5_000
    assert (
        tables["employee_total"].agg(F.sum("total_sold")).first()[0]
        == Decimal("1.5") * 40_001
    )
    assert tuples(tables["item"].filter("id < 7")) == [
        (-5,),
        *((n,) for n in (0, 1, 2, 3, 4, 6)),
    ]


@pytest.fixture
def family(spark, tmp_path):
    parent = TableSpec("parent", "id int, a int, b int", key=["id"])
    child = TableSpec("child", "id int", foreign_keys=[(["id"], "parent")])
    tables = TableSet(spark, str(tmp_path))
    tables.replace(
        parent, make_df(spark, parent.columns, [(1, 1, 2), (2, None, 3), (3, 5, 6)])
    )
    tables.replace(child, make_df(spark, child.columns, [(1,)]))
    tables.publish()
    return TableSet(spark, str(tmp_path))


def test_update_reads_old_values_and_preserves_previous_version(spark, family):
    swapped_df = update_rows(
        family, "parent", F.col("a") < 5, {"a": F.col("b"), "b": F.col("a")}
    )
    assert tuples(swapped_df) == [(1, 2, 1), (2, None, 3), (3, 5, 6)]
    assert tuples(TableSet(spark, family.root, version=1)["parent"])[0] == (1, 1, 2)


def test_delete_violating_foreign_key_is_not_published(spark, family):
    assert tuples(delete_rows(family, "parent", F.col("a") > 1), "id") == [(1,), (2,)]
    with pytest.raises(ConstraintError):
        delete_rows(family, "parent", F.col("id") == 1)
    assert (
        TableSet(spark, family.root)["parent"].count() == family["parent"].count() == 2
    )


@pytest.mark.parametrize("table, new_id", [("parent", 2), ("child", 404)])
def test_update_violating_primary_or_foreign_key_is_not_published(
    spark, family, table, new_id
):
    with pytest.raises(ConstraintError):
        update_rows(family, table, F.col("id") % 2 == 1, {"id": F.lit(new_id)})
    assert TableSet(spark, family.root).version == 1
