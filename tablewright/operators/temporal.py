"""Build validity periods from a change feed, and run temporal joins and aggregations on them.

A join on the key with a BETWEEN filter compares each row with every period of its key, which is
quadratic for a key with many rows and many periods. For high-churn keys, rows and periods are
instead sorted into one timeline, and the latest period is forward-filled onto each row. The
timeline is split into partitions of similar size, so one key can span any number of tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.conditions import all_not_null
from tablewright.functions.text import quoted
from tablewright.operators.lookups import (
    Lookup,
    broadcast_if_few_keys,
    apply_lookups,
    materialize_for_size_stats,
)
from tablewright.operators.ordered import (
    with_forward_fill,
    with_lead,
    with_lag,
    with_running_total,
)
from tablewright.operators.reshape import union_by_name
from tablewright.sources.scratch import materialize

# For keys with at most this many periods, each row is compared with every period.
MAX_LOOKUP_PERIODS = 8

_VALIDITY_COLUMNS = ("valid_from", "valid_to")


def build_validity_periods(
    changes: DataFrame,
    key: str,
    time_col: str,
    sequence_col: str,
    value_cols: Sequence[str],
    is_upsert: Column,
) -> DataFrame:
    """Build SCD Type 2 periods: the maximal [valid_from, valid_to) spans with unchanged values.

    A change sets its key's ``value_cols`` as of ``time_col`` if ``is_upsert`` is true, and deletes
    the key otherwise. Among simultaneous changes, the highest ``sequence_col`` wins. Comparisons
    are null-safe, no-op changes start no new period, and the current period has a null valid_to.
    """
    state = F.when(is_upsert, F.struct(*value_cols))
    deduplicated = (
        changes.filter(all_not_null(key, time_col))
        .groupBy(key, F.col(time_col).alias("valid_from"))
        .agg(F.max_by(state, sequence_col).alias("_state"))
    )
    with_previous = with_lag(deduplicated, key, "valid_from", "_state", "_before")
    transitions = with_previous.filter(
        ~F.col("_state").eqNullSafe(F.col("_before"))
    ).drop("_before")
    periods = with_lead(transitions, key, "valid_from", "valid_from", "valid_to")
    return periods.filter(all_not_null("_state")).select(
        key, "_state.*", "valid_from", "valid_to"
    )


def as_of_join(
    df: DataFrame,
    periods: DataFrame,
    key: str,
    time_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left join each row to the period of its key that is valid at ``time_col``.

    Periods are half-open, [valid_from, valid_to), and must not overlap within a key. The period
    columns are null for rows with no matching period, a null key or a null time. No row is dropped
    or duplicated. Keys with at most ``MAX_LOOKUP_PERIODS`` periods use a single lookup join, with
    hot keys detected from ``like`` if given. Only the remaining keys use the timeline join.
    """
    period_cols = [name for name in periods.columns if name != key]
    if conflicting_cols := sorted(set(period_cols) & set(df.columns)):
        raise ValueError(
            f"Both the rows and the periods have {', '.join(conflicting_cols)}."
        )
    is_zero_length = F.col("valid_to").eqNullSafe(F.col("valid_from"))
    valid_periods = periods.filter(all_not_null(key, "valid_from") & ~is_zero_length)
    period_counts = valid_periods.groupBy(key).agg(F.count("*").alias("_periods"))
    high_churn_keys = materialize(
        period_counts.filter(F.col("_periods") > MAX_LOOKUP_PERIODS).select(key)
    )
    if high_churn_keys.isEmpty():
        return _as_of_join_by_lookup(
            df, valid_periods, key, time_col, period_cols, like
        )
    sides = (materialize_for_size_stats(df), valid_periods)
    keys = broadcast_if_few_keys(high_churn_keys)
    low_churn = (apply_lookups(side, Lookup(keys, [key], "anti")) for side in sides)
    high_churn = (apply_lookups(side, Lookup(keys, [key], "semi")) for side in sides)
    return union_by_name(
        [
            _as_of_join_by_lookup(*low_churn, key, time_col, period_cols),
            _as_of_join_by_timeline(*high_churn, key, time_col, period_cols),
        ]
    )


def _as_of_join_by_lookup(
    df: DataFrame,
    periods: DataFrame,
    key: str,
    time_col: str,
    period_cols: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Join on the key and keep one period per row: the latest to have started, else the first."""

    def has_reached(bound_col: str) -> Column:
        return (F.col(bound_col) <= F.col(time_col)).eqNullSafe(True)

    window = Window.partitionBy(key).orderBy("valid_from")
    neighbours = {"_previous": F.lag("valid_from"), "_next": F.lead("valid_from")}
    with_neighbours = periods.withColumns(
        {name: expr.over(window) for name, expr in neighbours.items()}
    )
    joined = apply_lookups(df, Lookup(with_neighbours, [key]), like=like)
    matched = joined.filter(
        (has_reached("valid_from") | ~all_not_null("_previous")) & ~has_reached("_next")
    )
    is_active = has_reached("valid_from") & ~has_reached("valid_to")
    active_values = (
        F.when(is_active, F.col(quoted(name))).alias(name) for name in period_cols
    )
    return matched.select(*map(quoted, df.columns), *active_values)


def _as_of_join_by_timeline(
    df: DataFrame,
    periods: DataFrame,
    key: str,
    time_col: str,
    period_cols: Sequence[str],
) -> DataFrame:
    def to_events(
        source_df: DataFrame, event_time_col: str, tiebreaker: int, payload_col: str
    ) -> DataFrame:
        sort_key = F.struct(
            F.col(event_time_col).alias("time"), F.lit(tiebreaker).alias("turn")
        )
        return source_df.select(
            key, sort_key.alias("place"), F.struct("*").alias(payload_col)
        )

    period_starts = to_events(periods, "valid_from", 0, "period")
    timeline = union_by_name([period_starts, to_events(df, time_col, 1, "row")])
    matched = with_forward_fill(timeline, key, "place", "period", "latest").filter(
        all_not_null("row")
    )
    is_expired = (F.col("latest.valid_to") <= F.col("place.time")).eqNullSafe(True)
    active_values = (
        F.when(~is_expired, F.col("latest")[name]).alias(name) for name in period_cols
    )
    return matched.select("row.*", *active_values)


def overlap_join(df: DataFrame, periods: DataFrame, key: str) -> DataFrame:
    """Join each row to every overlapping period of its key, returning the intersected intervals.

    Both sides use [valid_from, valid_to), where a null valid_to is open-ended. ``periods`` must not
    overlap within a key; rows of ``df`` may. Records with a null key, a null start or an empty
    interval never match.

    The periods that a row overlaps are consecutive. A running count of period starts and ends along
    the timeline indexes the periods and gives each row its first and last index, so only pairs that
    belong in the result are generated.
    """
    period_cols = [
        name for name in periods.columns if name not in (key, *_VALIDITY_COLUMNS)
    ]
    if conflicting_cols := sorted(set(period_cols) & set(df.columns)):
        raise ValueError(
            f"Both the rows and the periods have {', '.join(conflicting_cols)}."
        )
    # Events with the same timestamp sort as: row end, period end, period start, row start.
    timeline = union_by_name(
        [
            _explode_endpoints(periods, key, "period", turns=(2, 1)).withColumn(
                "step", F.lit(1)
            ),
            _explode_endpoints(df, key, "row", turns=(3, 0)).withColumn(
                "step", F.lit(0)
            ),
        ]
    )
    running_counts = materialize(
        with_running_total(timeline, "key", "place", "step", "passed").drop("place")
    )
    indexed_periods = running_counts.filter(all_not_null("period")).selectExpr(
        "key", "passed >> 1 AS number", "period"
    )
    exploded_rows = (
        running_counts.filter("step = 0")
        .groupBy("key", "id")
        .agg(
            F.any_value("row", True).alias("row"),
            F.expr("min(passed) >> 1 AS first"),
            F.expr("(max(passed) - 1) >> 1 AS last"),
        )
        .filter(F.col("first") <= F.col("last"))
        .select("key", "row", F.explode(F.sequence("first", "last")).alias("number"))
    )
    return apply_lookups(
        exploded_rows, Lookup(indexed_periods, ["key", "number"], "inner")
    ).select(
        *(
            F.col("row")[name].alias(name)
            for name in df.columns
            if name not in _VALIDITY_COLUMNS
        ),
        *(F.col("period")[name].alias(name) for name in period_cols),
        F.greatest("row.valid_from", "period.valid_from").alias("valid_from"),
        F.least("row.valid_to", "period.valid_to").alias("valid_to"),
    )


def sum_over_time(periods: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute a running total of ``value_col`` over each group's active periods.

    Returns one row for each time ``at`` which the sum changes, with the ``change`` and the new
    ``total``. Periods may overlap. Null values count as 0, and periods with a null group, a null
    start or an empty interval are ignored.
    """
    start_delta = F.struct(
        F.col("valid_from").alias("at"), F.col(value_col).alias("change")
    )
    end_delta = F.struct(
        F.col("valid_to").alias("at"), (-F.col(value_col)).alias("change")
    )
    deltas = (
        periods.filter(_is_valid_period(group_col))
        .select(group_col, F.inline(F.array(start_delta, end_delta)))
        .filter(all_not_null("at"))
        .groupBy(group_col, "at")
        .agg(F.sum("change").alias("change"))
    )
    return with_running_total(
        deltas.filter(F.col("change") != 0), group_col, "at", "change", "total"
    )


def _is_valid_period(key: str) -> Column:
    is_empty = (F.col("valid_to") <= F.col("valid_from")).eqNullSafe(True)
    return all_not_null(key, "valid_from") & ~is_empty


def _explode_endpoints(
    df: DataFrame, key: str, payload_col: str, turns: tuple[int, int]
) -> DataFrame:
    """Explode each valid interval into a start and an end event that share an ``id``.

    The start event carries the source row in ``payload_col``. ``turns`` holds the sort tiebreakers
    for the start and end events.
    """

    def build_sort_key(bound_col: str, tiebreaker: int) -> Column:
        time = F.col("whole")[bound_col]
        return F.struct(
            time.isNull().alias("never"),
            time.alias("time"),
            F.lit(tiebreaker).alias("turn"),
        )

    valid_periods = df.filter(_is_valid_period(key))
    with_ids = valid_periods.select(key, F.monotonically_increasing_id(), F.struct("*"))
    sort_keys = F.explode(F.array(*map(build_sort_key, _VALIDITY_COLUMNS, turns)))
    endpoints = with_ids.toDF("key", "id", "whole").withColumn("place", sort_keys)
    start_payload = F.when(F.col("place.turn") == turns[0], F.col("whole"))
    return endpoints.select("key", "id", "place", start_payload.alias(payload_col))
