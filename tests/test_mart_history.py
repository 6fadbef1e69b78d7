from datetime import date, datetime, time, timedelta
from itertools import pairwise
from random import Random

import pytest

from tablewright.plans.mart.dimensions import CUSTOMER, LOCATION, PRODUCT
from tablewright.plans.mart.history import (
    member_changes,
    get_members_as_of,
    sales_with_members,
)
from tests.support import make_df, tuples, work_done

START = datetime(2024, 1, 10)
KEYS = range(1, 25)
DELETED_KEY = 99
TRACKED_COLUMNS = {"customer": "email", "product": "category_genre"}


def generate_histories(seed):
    """Return (value, start, end) versions per key, with zero-length ones and one deleted member."""
    rng = Random(seed)
    histories = {DELETED_KEY: [("a", START, START + timedelta(3))]}
    for key in KEYS:
        count = 30 if key == 1 else rng.randrange(4)
        timestamps = [
            START + timedelta(hours=12 * rng.randrange(40)) for _ in range(count + 1)
        ]
        intervals = pairwise([*sorted(timestamps), None])
        histories[key] = [
            (rng.choice(["a", "b", "", None]), *interval) for interval in intervals
        ]
    return histories


HISTORIES = {"customer": generate_histories(1), "product": generate_histories(2)}


def get_nonempty_versions(role, key):
    return [row for row in HISTORIES[role][key] if row[1] != row[2]]


def sales():
    """Generate sales extending past both ends of the history, with over a third on one hot key."""
    rng, keys = Random(3), [*KEYS, *[1] * 12]
    days = [date(2024, 1, 1) + timedelta(rng.randrange(40)) for _ in range(3000)]
    return [(str(n), day, *rng.choices(keys, k=2)) for n, day in enumerate(days)]


@pytest.fixture(scope="module")
def star(spark):
    def make_table(fields, rows):
        return make_df(
            spark, ", ".join(f"{name} {data_type}" for name, data_type in fields), rows
        )

    tables = {LOCATION.table.name: LOCATION.table.empty(spark)}
    for dimension in (CUSTOMER, PRODUCT):
        fields = [
            (field.name, field.dataType.simpleString())
            for field in dimension.table.schema
        ]
        rows = [
            {dimension.key: key, TRACKED_COLUMNS[dimension.role]: value}
            | {"last_update": start, "valid_from": start, "valid_to": end}
            for key, versions in HISTORIES[dimension.role].items()
            for value, start, end in versions
        ]
        history_fields = [
            *fields[:-1],
            ("valid_from", "timestamp_ntz"),
            ("valid_to", "timestamp_ntz"),
        ]
        tables[dimension.table.name] = make_table(
            fields, [row for row in rows if not row["valid_to"]]
        )
        tables[dimension.history] = make_table(
            history_fields, [row for row in rows if row["valid_to"]]
        )
    schema = """source_transaction_id string, transaction_date date,
        customer_key long, product_key long"""
    literals = [
        "'FILM' AS source_system",
        "'Vel' AS country",
        "1 AS quantity",
        "2 AS amount",
    ]
    return {
        **tables,
        "sales_facts": make_df(spark, schema, sales()).selectExpr("*", *literals),
    }


@pytest.mark.usefixtures("as_if_large")
def test_sales_join_to_dimension_versions_valid_at_start_of_day(star):
    def get_version(role, key, day):
        as_of = datetime.combine(day, time())
        return next(
            (value, end)
            for value, _, end in get_nonempty_versions(role, key)
            if not end or as_of < end
        )

    expected = [
        (
            sale_id,
            *get_version("customer", customer, day),
            *get_version("product", product, day),
        )
        for sale_id, day, customer, product in sales()
    ]
    columns = [
        name
        for role, attribute in TRACKED_COLUMNS.items()
        for name in (attribute, f"{role}_valid_to")
    ]
    assert tuples(
        sales_with_members(star), "source_transaction_id", *columns
    ) == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
def test_sales_are_shuffled_once_per_dimension_when_members_rarely_change(spark, star):
    key_exprs = [
        f"2 + pmod(hash(id, '{role}'), 23) AS {role}_key" for role in TRACKED_COLUMNS
    ]
    date_expr = "date_add(DATE '2020-01-01', int(id % 3000)) AS transaction_date"
    literals = [
        "'FILM' AS source_system",
        "'Vel' AS country",
        "1 AS quantity",
        "2 AS amount",
    ]
    facts = spark.range(20_000).selectExpr(
        "string(id) AS source_transaction_id", date_expr, *key_exprs, *literals
    )
    histories = {
        d.history: star[d.history].filter(f"{d.key} <> 1") for d in (CUSTOMER, PRODUCT)
    }
    with work_done(spark) as metrics:
        joined_rows = sales_with_members(
            {**star, **histories, "sales_facts": facts}
        ).collect()
    assert len(joined_rows) == 20_000
    assert metrics["rows shuffled"] + metrics["rows written"] < 2.2 * len(joined_rows)


@pytest.mark.parametrize("days", [-1, 0, 3, 10.5, 99])
def test_get_members_as_of_returns_point_in_time_snapshot(star, days):
    as_of = START + timedelta(days)
    expected = [
        (key, value, start)
        for key, versions in sorted(HISTORIES["customer"].items())
        for value, start, end in versions
        if start <= as_of and (not end or as_of < end)
    ]
    snapshot = get_members_as_of(star, CUSTOMER, as_of)
    assert snapshot.columns == CUSTOMER.table.schema.names
    assert tuples(snapshot, "customer_key", "email", "last_update") == expected


def test_member_changes_lists_attribute_changes_and_deletions(star):
    expected = [
        (role, DELETED_KEY, START + timedelta(3), None, None, None)
        for role in TRACKED_COLUMNS
    ]
    for role, attribute in TRACKED_COLUMNS.items():
        for key in KEYS:
            transitions = [
                (old[2], old[0], new[0])
                for old, new in pairwise(get_nonempty_versions(role, key))
            ]
            expected += [
                (role, key, ts, attribute, a, b) for ts, a, b in transitions if a != b
            ]
    assert tuples(member_changes(star)) == sorted(expected)
