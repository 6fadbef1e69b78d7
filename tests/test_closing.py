from datetime import date, datetime
from decimal import Decimal

from tablewright.plans.totals.closing import replace_closing_totals, get_totals_as_of
from tablewright.plans.totals.maintenance import FEEDS
from tablewright.sources.table_set import TableSet
from tests.support import make_input_df, tuples


def test_closing_totals_track_price_order_and_line_changes_and_ignore_same_day_reversals(
    spark, tmp_path
):
    def make_ts(day, hour=12):
        return datetime(2025, 1, day, hour)

    line = (1, None, 1, 3, None)
    line_changes = [
        (1, "insert", 1, make_ts(1), None, line),
        (2, "delete", 1, make_ts(9), line, None),
    ]
    price_changes = [
        (1, make_ts(2), 10),
        (2, make_ts(4, 9), 99),
        (3, make_ts(4, 17), 10),
        (4, make_ts(5), 20),
    ]
    price_changes = [
        (change_id, "update", 1, ts, Decimal(price))
        for change_id, ts, price in price_changes
    ]
    order_changes = [(1, "insert", 1, make_ts(1), 7), (2, "update", 1, make_ts(7), 8)]
    feeds = zip(
        FEEDS, (line_changes * 2, price_changes[::-1], order_changes), strict=True
    )
    feed_dfs = [make_input_df(spark, *feed) for feed in feeds]
    closing_df = replace_closing_totals(TableSet(spark, str(tmp_path)), *feed_dfs)
    actual = [
        (employee, day.day, delta, total)
        for employee, day, delta, total in tuples(closing_df)
    ]
    assert actual == [
        (7, 2, 30, 30),
        (7, 5, 30, 60),
        (7, 7, -60, 0),
        (8, 7, 60, 60),
        (8, 9, -60, 0),
    ]
    assert tuples(get_totals_as_of(closing_df, date(2025, 1, 6))) == [
        (7, 60, date(2025, 1, 5))
    ]
    assert get_totals_as_of(closing_df, date(2025, 1, 1)).isEmpty()
