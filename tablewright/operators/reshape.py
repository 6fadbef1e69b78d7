"""Helpers for unioning DataFrames and reshaping aggregates into rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def summarize(
    df: DataFrame, label_col: str, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Build a summary table of aggregates in one pass over ``df``.

    ``metrics`` maps each output row's ``label_col`` value to its columns, which are aggregates or
    constants. Every label produces a row, even when ``df`` is empty.
    """
    structs = [
        F.struct(
            F.lit(label).alias(label_col),
            *[expr.alias(name) for name, expr in exprs.items()]
        )
        for label, exprs in metrics.items()
    ]
    return df.agg(F.array(*structs).alias("_lines")).select(F.inline("_lines"))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``table_name`` and ``row_count``."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
