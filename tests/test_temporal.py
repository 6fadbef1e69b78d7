import random
from bisect import bisect_right
from collections import Counter
from itertools import groupby, pairwise
from math import inf

import pytest
from pyspark.sql import functions as F

from tablewright.operators.temporal import (
    as_of_join,
    overlap_join,
    sum_over_time,
    build_validity_periods,
)
from tests.support import make_df, get_physical_plan, tuples, work_done

CHANGE_SCHEMA = "id int, at int, number int, price int, listed boolean"
PERIOD_SCHEMA = "id int, price int, valid_from int, valid_to int"


def reference_periods(changes):
    periods = []
    for key in sorted({change[0] for change in changes}):
        key_changes = sorted(change[1:] for change in changes if change[0] == key)
        states = {
            ts: (price,) if listed else () for ts, _, price, listed in key_changes
        }
        transitions = [
            next(group) for _, group in groupby(states.items(), lambda entry: entry[1])
        ]
        end_times = [ts for ts, _ in transitions[1:]] + [None]
        intervals = zip(transitions, end_times, strict=True)
        periods += [
            (key, *state, start, end) for (start, state), end in intervals if state
        ]
    return periods


@pytest.mark.usefixtures("as_if_large")
def test_validity_periods_and_as_of_join_handle_skewed_key(spark):
    rng = random.Random(2)

    def sample_skewed_key():
        return rng.choice([1] * 20 + list(range(6)))

    changes = [
        (
            sample_skewed_key(),
            rng.randrange(9000),
            seq,
            rng.choice([1, 2, None]),
            rng.random() < 0.8,
        )
        for seq in range(6000)
    ]
    expected = reference_periods(changes)
    changes_df = make_df(
        spark, CHANGE_SCHEMA, [*changes, *changes[:50], (None, 1, 1, 1, True)]
    )
    periods_df = build_validity_periods(
        changes_df, "id", "at", "number", ["price"], F.col("listed")
    )
    assert (
        sorted(map(tuple, periods_df.collect()), key=lambda period: period[::2])
        == expected
    )

    def lookup_as_of(key, ts):
        candidate = expected[
            bisect_right(expected, (key, ts), key=lambda period: period[::2]) - 1
        ]
        is_match = (
            candidate[0] == key
            and candidate[2] <= ts
            and (candidate[3] is None or ts < candidate[3])
        )
        return candidate[1:] if is_match else (None,) * 3

    rows = [
        (n, sample_skewed_key(), rng.choice([4500, rng.randrange(-50, 20_000)]))
        for n in range(20_000)
    ]
    left_df = make_df(spark, "n int, id int, at int", rows).repartition(5)
    joined_df = as_of_join(left_df, periods_df, "id", "at")
    assert tuples(joined_df) == [(*row, *lookup_as_of(*row[1:])) for row in rows]
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("price"), F.count("*").alias("n")
    )
    assert partition_counts_df.agg(F.max("n")).first()[0] < len(rows) / 3
    assert "Cartesian" not in get_physical_plan(
        joined_df
    ) and "NestedLoop" not in get_physical_plan(joined_df)


def test_as_of_join_uses_half_open_periods_and_keeps_unmatched_rows(spark):
    periods_df = make_df(
        spark, PERIOD_SCHEMA, [(1, 7, 10, 20), (1, 0, 10, 10), (None, 8, 0, None)]
    )
    rows = [(None, 10), (1, None), (1, 9), (1, 10), (1, 10), (1, 19), (1, 20), (2, 15)]
    joined_df = as_of_join(
        make_df(spark, "id int, at int", rows), periods_df, "id", "at"
    )
    assert [row[2] for row in tuples(joined_df)] == [
        None,
        None,
        None,
        7,
        7,
        7,
        None,
        None,
    ]
    with pytest.raises(ValueError, match="price"):
        as_of_join(joined_df, periods_df, "id", "at")


def random_spans(rng, count):
    """Yield (key, row ID, start, end) rows, including open-ended, empty, reversed and null cases."""
    for row_id in range(count):
        start = rng.randrange(-5, 65)
        end = rng.choice([None, start + rng.randrange(-1, 20)])
        yield rng.choice([1, 1, 1, 2, 3, None]), row_id, rng.choice(
            [start] * 30 + [None]
        ), end


@pytest.mark.usefixtures("as_if_large")
def test_overlap_join_matches_brute_force(spark):
    rng = random.Random(4)
    periods = [(None, 1, 0, None), (1, 1, 7, 7), (1, 1, None, 9)]
    for key, last_end in ((1, None), (2, 60)):
        intervals = pairwise([*sorted(rng.sample(range(60), 20)), last_end])
        periods += [
            (key, rng.choice([5, None]), *interval)
            for interval in intervals
            if rng.random() < 0.8
        ]
    rows = list(random_spans(rng, 1500))
    rows += rows[:40]
    expected = Counter()
    for key, row_id, start, end in rows:
        for period_key, price, valid_from, valid_to in periods:
            if None not in (key, start, valid_from) and key == period_key:
                overlap_start = max(start, valid_from)
                overlap_end = min({end, valid_to, inf} - {None})
                if overlap_start < overlap_end:
                    expected[
                        key,
                        row_id,
                        price,
                        overlap_start,
                        None if overlap_end == inf else overlap_end,
                    ] += 1
    left_df = make_df(spark, PERIOD_SCHEMA.replace("price", "n"), rows).repartition(3)
    joined_df = overlap_join(left_df, make_df(spark, PERIOD_SCHEMA, periods), "id")
    assert Counter(map(tuple, joined_df.collect())) == expected
    with pytest.raises(ValueError, match="price"):
        overlap_join(joined_df, make_df(spark, PERIOD_SCHEMA, periods), "id")


def test_single_key_overlap_join_shuffle_is_linear_in_output_size(spark):
    num_periods = 20_000
    periods_df = spark.range(num_periods).selectExpr(
        "1 AS k", "2 * id AS valid_from", "2 * id + 2 valid_to"
    )
    left_df = periods_df.selectExpr(
        "k", "valid_from + 1 AS valid_from", "valid_to + 1 AS valid_to"
    )
    with work_done(spark) as metrics:
        assert overlap_join(left_df, periods_df, "k").count() == 2 * num_periods - 1
    assert metrics["rows shuffled"] < 12 * num_periods


def test_sum_over_time_matches_point_in_time_sums(spark):
    rng = random.Random(5)
    intervals = random_spans(rng, 400)
    periods = [
        (key, rng.choice([-1, 1, 2, None]), start, end)
        for key, _, start, end in intervals
    ]

    def sum_as_of(key, ts):
        started_periods = [
            p for p in periods if p[0] == key and p[2] is not None and p[2] <= ts
        ]
        return sum(
            price or 0
            for _, price, _, end in started_periods
            if end is None or ts < end
        )

    time_points = [(key, ts) for key in (1, 2, 3) for ts in range(-6, 90)]
    steps = [
        (key, ts, sum_as_of(key, ts) - sum_as_of(key, ts - 1), sum_as_of(key, ts))
        for key, ts in time_points
    ]
    totals_df = sum_over_time(make_df(spark, PERIOD_SCHEMA, periods), "id", "price")
    assert tuples(totals_df) == [step for step in steps if step[2]]
