import random
from collections import Counter

import pytest

from tablewright.operators.differences import (
    build_change_feed,
    diff_by_key,
    filter_to_differing_leaves,
)
from tests.support import make_df, tuples, work_done

ROW_SCHEMA = "id long, a string, b string, amount int"


def test_diff_finds_deletes_inserts_and_updates_by_shuffling_only_differing_leaves(
    spark,
):
    left_df = spark.range(1_000_000).selectExpr(
        "id", "string(id) AS name", "1 AS amount"
    )
    right_df = left_df.filter("id <> 5").union(spark.sql("SELECT -70000, 'new', 4"))
    right_df = right_df.selectExpr("id", "nullif(name, '999999') AS name", "amount")
    with work_done(spark) as metrics:
        diffs = tuples(diff_by_key(left_df, right_df, "id", ["amount"]))
    assert diffs == [
        (-70000, 0, 1, None, 4),
        (5, 1, 0, None, -1),
        (999_999, 1, 1, ["name"], 0),
    ]
    assert metrics["rows shuffled"] < 5_000
    assert [
        df.count() for df in filter_to_differing_leaves(left_df, right_df, "id")
    ] == [128, 128]
    assert diff_by_key(left_df, left_df.repartition(3), "id").isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_diff_matches_brute_force(spark):
    rng, values = random.Random(3), ["x", "", None]
    left_rows = [
        (key, *rng.choices(values, k=2), rng.choice([1, None]))
        for key in range(-600, 600)
    ]
    left_rows += [
        *left_rows[:99],
        *left_rows[:1] * 500,
        (None, "x", None, 1),
        (2**63 - 1, "x", None, 1),
    ]
    swapped_rows = [(key, b, a, amount) for key, a, b, amount in left_rows]
    right_rows = [
        rng.choices(pair, [30, 1])[0]
        for pair in zip(left_rows, swapped_rows, strict=True)
    ]
    right_rows = [*right_rows[2:-2], *swapped_rows[-2:], left_rows[700], left_rows[700]]
    dfs = make_df(spark, ROW_SCHEMA, left_rows), make_df(spark, ROW_SCHEMA, right_rows)
    diff_df = diff_by_key(*dfs, "id", level_bits=(8, 4, 1))
    mismatches = (Counter(left_rows) - Counter(right_rows)) + (
        Counter(right_rows) - Counter(left_rows)
    )
    key_counts = [Counter(row[0] for row in rows) for rows in (left_rows, right_rows)]
    expected = {key: (key_counts[0][key], key_counts[1][key]) for key, *_ in mismatches}
    assert {
        row.id: (row.our_rows, row.their_rows) for row in diff_df.collect()
    } == expected


def test_change_feed_supports_string_keys_and_rejects_conflicting_duplicates(spark):
    unchanged_df = spark.range(50_000).selectExpr(
        "concat('k', id) AS code", "1 AS amount"
    )
    old = [("gone", 1), ("changed", None), ("copied", 2), (None, 3)]
    new = [("new", None), ("changed", 5), ("copied", 2), ("copied", 2), (None, 4)]
    old, new = (
        unchanged_df.union(make_df(spark, "code string, amount int", rows))
        for rows in (old, new)
    )
    with work_done(spark) as metrics:
        changes = tuples(build_change_feed(old, new, "code", level_bits=(10, 4)))
    assert changes == [
        ("delete", "gone", (1,), None),
        ("insert", "new", None, (None,)),
        ("update", None, (3,), (4,)),
        ("update", "changed", (None,), (5,)),
    ]
    assert metrics["rows shuffled"] < 10_000
    with pytest.raises(Exception, match="share the key k7"):
        build_change_feed(
            unchanged_df, unchanged_df.union(spark.sql("SELECT 'k7', 2")), "code", [6]
        ).collect()
