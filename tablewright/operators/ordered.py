"""Skew-resistant row numbering, running totals, lag, lead and forward fill.

A plain window sorts each group in a single task, which fails for very large groups and for global
row numbering. Here the rows are range-partitioned into slices of similar size, so a large group
spans many slices. Each slice is processed independently, then adjusted by the carry-over from the
preceding slices. Rows are shuffled once. The slices, or their boundaries, are materialized first,
because they come from a sample and would change if the plan were recomputed.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.lookups import join_null_safe
from tablewright.sources.scratch import materialize

_SAMPLE_FRACTION = 0.01


class NumberedRows(NamedTuple):
    """Numbered rows and the last number assigned, from which the next batch should continue."""

    rows: DataFrame
    last: int


def _repartition_by_range(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    # Break ties by input partition ID, so that even duplicate rows can be split across partitions.
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.repartitionByRange(*order_by, "_origin").drop("_origin")


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, after: int = 0
) -> NumberedRows:
    """Add ``output_col`` with row numbers starting at ``after + 1`` in the given order.

    The numbers have no gaps and do not depend on how the input is partitioned, except that ties
    are numbered in arbitrary order. Only one count per slice is collected.
    """
    sorted_df = _repartition_by_range(df, order_by).sortWithinPartitions(*order_by)
    sliced_df = materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    slice_stats = (
        sliced_df.groupBy("_slice").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = [0] * (max((row["_slice"] for row in slice_stats), default=0) + 1)
    last_number = after
    for slice_id, first_position, count in sorted(slice_stats):
        offsets[slice_id] = last_number + 1 - first_position
        last_number += count
    # Pass the offsets as one string, since a list would cost a JVM call per slice.
    offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )
    row_number = F.col("_position") + F.get(offset_array, F.col("_slice"))
    return NumberedRows(
        sliced_df.withColumn(output_col, row_number).drop("_slice", "_position"),
        last_number,
    )


def _cuts(df: DataFrame, sort_key: Column, num_ranges: int) -> Column:
    """Return a constant array of the lower bounds of up to ``num_ranges`` similarly sized ranges."""
    boundaries_df = (
        df.select(sort_key.alias("place"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .repartitionByRange(num_ranges, "place")
        .withColumn("range", F.spark_partition_id())
        .groupBy("range")
        .agg(F.min("place").alias("place"))
        .agg(F.sort_array(F.collect_list("place")).alias("cuts"))
    )
    # Pass the boundaries as one JSON string, since a list would cost a JVM call per boundary.
    boundaries_json = boundaries_df.select(F.to_json("cuts")).first()[0]
    return F.from_json(F.lit(boundaries_json), boundaries_df.schema["cuts"].dataType)


def find_range_index(sort_key: Column, boundaries: Column, num_ranges: int) -> Column:
    """Count the boundaries less than or equal to ``sort_key`` using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(num_ranges.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _with_slice_prefix(
    df: DataFrame,
    group_col: str,
    order: str,
    slice_agg: Column,
    combine: Callable[[str], Column],
    direction: Callable[[str], Column] = F.asc,
) -> DataFrame:
    """Add ``_slice``, and ``_carry`` with ``slice_agg`` combined over the group's earlier slices."""
    materialized_df = materialize(df.withColumn("_origin", F.spark_partition_id()))
    sort_key = F.struct(group_col, order, "_origin")
    num_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boundaries = _cuts(materialized_df, sort_key, num_ranges)
    sliced_df = materialized_df.withColumn(
        "_slice", find_range_index(sort_key, boundaries, num_ranges)
    ).drop("_origin")
    # Only groups that span a boundary need a carry-over. This limits both broadcasts to two rows
    # per slice, and keeps all other groups out of the intermediate shuffles.
    boundary_groups_df = (
        df.sparkSession.range(1, numPartitions=1)
        .select(F.inline(boundaries))
        .select(group_col)
    )
    preceding_window = Window.partitionBy(group_col).orderBy(direction("_slice"))
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_df = (
        join_null_safe(sliced_df, F.broadcast(boundary_groups_df), [group_col], "semi")
        .groupBy(group_col, "_slice")
        .agg(slice_agg.alias("_summary"))
        .select(
            group_col,
            "_slice",
            combine("_summary").over(preceding_window).alias("_carry"),
        )
    )
    return join_null_safe(
        sliced_df, F.broadcast(carry_df), [group_col, "_slice"], "left"
    )


def with_running_total(
    df: DataFrame, group_col: str, order: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the running total of the non-null ``value_col`` within each group."""
    sliced_df = _with_slice_prefix(df, group_col, order, F.sum(value_col), F.sum)
    window = Window.partitionBy(group_col, "_slice").orderBy(order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(value_col).over(window) + F.zeroifnull("_carry")
    return sliced_df.withColumn(output_col, total).drop("_slice", "_carry")


def with_lag(
    df: DataFrame, group_col: str, order: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``value_col``, or null for a group's first row."""
    return _with_adjacent_value(
        df, group_col, order, value_col, output_col, F.max_by(value_col, order), F.asc
    )


def with_lead(
    df: DataFrame, group_col: str, order: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the next row's ``value_col``, or null for a group's last row."""
    return _with_adjacent_value(
        df, group_col, order, value_col, output_col, F.min_by(value_col, order), F.desc
    )


def with_forward_fill(
    df: DataFrame, group_col: str, order: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the group's last non-null ``value_col`` up to the current row."""
    last_non_null = partial(F.last, ignorenulls=True)
    slice_agg = F.max_by(value_col, F.when(F.col(value_col).isNotNull(), F.col(order)))
    num_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    sliced_df = _with_slice_prefix(df, group_col, order, slice_agg, last_non_null)
    sliced_df = sliced_df.repartitionById(num_slices, "_slice")
    window = Window.partitionBy(group_col, "_slice").orderBy(order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled_value = F.coalesce(last_non_null(value_col).over(window), "_carry")
    return sliced_df.withColumn(output_col, filled_value).drop("_slice", "_carry")


def _with_adjacent_value(
    df: DataFrame,
    group_col: str,
    order: str,
    value_col: str,
    output_col: str,
    boundary_agg: Column,
    direction: Callable[[str], Column],
) -> DataFrame:
    sliced_df = _with_slice_prefix(
        df, group_col, order, boundary_agg, F.last, direction
    )
    window = Window.partitionBy(group_col, "_slice").orderBy(direction(order))
    is_first_in_slice = F.row_number().over(window) == 1
    adjacent_value = F.when(is_first_in_slice, F.col("_carry")).otherwise(
        F.lag(value_col).over(window)
    )
    return sliced_df.withColumn(output_col, adjacent_value).drop("_slice", "_carry")
