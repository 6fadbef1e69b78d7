from decimal import Decimal

import pytest

from tablewright.plans.totals.lines import ORDERS
from tablewright.plans.totals.maintenance import (
    EMPLOYEE_TOTAL,
    apply_changes,
    apply_feeds,
)
from tablewright.plans.totals.resync import resync
from tablewright.sources.table_set import TableSet
from tests.support import make_df, make_input_df, tuples

LINE_FEED = "order_line_changes"
PRICE_FEED = "product_price_changes"
EXTRACT_SCHEMA = "line_id int, order_id int, employee_id int, product_id int, quantity int, price int"


def make_line_changes(spark, *changes):
    """Build CDC updates from (change_id, line_id, quantity), using line_id as the employee ID."""
    rows = [
        (
            change_id,
            "update",
            line_id,
            None,
            None,
            (1, line_id, 1, quantity, Decimal(1)),
        )
        for change_id, line_id, quantity in changes
    ]
    return make_input_df(spark, LINE_FEED, rows)


def totals(tables):
    return dict(tuples(tables[EMPLOYEE_TOTAL.name], "employee_id", "total_sold"))


def test_resync_recovers_missed_changes_keeps_newer_and_ignores_stale(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    apply_changes(
        tables, make_line_changes(spark, (1, 1, 1), (2, 2, 1), (3, 3, 1), (11, 4, 9))
    )
    quantities = {1: 1, 2: 5, 4: 2, 5: 7, None: 8}
    extract_df = make_df(
        spark,
        EXTRACT_SCHEMA,
        [(line_id, 1, line_id, 1, n, 1) for line_id, n in quantities.items()],
    )
    corrections_df = resync(tables, LINE_FEED, extract_df, through=10)
    assert tuples(corrections_df, "line_id", "op") == [
        (2, "update"),
        (3, "delete"),
        (5, "insert"),
    ]
    tables.publish()
    tables = TableSet(spark, str(tmp_path))
    assert totals(tables) == {1: 1, 2: 5, 3: 0, 4: 9, 5: 7}
    apply_changes(tables, make_line_changes(spark, (4, 1, 99), (5, 3, 99), (12, 2, 6)))
    assert totals(tables) == {1: 1, 2: 6, 3: 0, 4: 9, 5: 7}
    with pytest.raises(ValueError, match="later extract"):
        resync(tables, LINE_FEED, extract_df, through=9)


def test_product_price_resync_updates_totals(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    prices_df = make_input_df(spark, PRICE_FEED, [(1, "snapshot", 1, None, Decimal(2))])
    apply_feeds(
        tables, {LINE_FEED: make_line_changes(spark, (1, 1, 3)), PRICE_FEED: prices_df}
    )
    resync(
        tables,
        PRICE_FEED,
        make_df(spark, "product_id int, price int", [(1, 10)]),
        through=5,
    )
    assert totals(tables) == {1: 30}


def test_line_extract_may_omit_only_columns_supplied_by_parent_tables(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    prices_df = make_input_df(spark, PRICE_FEED, [(1, "snapshot", 1, None, Decimal(2))])
    apply_feeds(
        tables, {LINE_FEED: make_line_changes(spark, (1, 1, 3)), PRICE_FEED: prices_df}
    )
    unassigned_orders_df = make_df(
        spark, ORDERS.spec.schema.toDDL(), [(1, None, False, 0, True)]
    )
    tables.replace(ORDERS.spec, unassigned_orders_df)
    extract_df = make_df(spark, EXTRACT_SCHEMA, [(1, 1, 1, 1, 4, None)]).drop("price")
    with pytest.raises(ValueError, match="employee_id"):
        resync(tables, LINE_FEED, extract_df.drop("employee_id"), through=5)
    resync(tables, LINE_FEED, extract_df, through=5)
    assert totals(tables) == {1: 8}
