"""Top-N and min/max row selection without a global sort."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.sources.scratch import materialize


def rank_top_n(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with their 1-based rank in a leading ``place`` column.

    Each task keeps only its local top ``n`` rows.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def filter_extreme_rows(
    df: DataFrame, agg_func: Callable[[str], Column], measure_col: str
) -> DataFrame:
    """Return all rows tied for the ``agg_func`` (``F.max`` or ``F.min``) of ``measure_col``.

    The input is read twice, so it is materialized. A ranking window would run in a single task.
    """
    df = materialize(df)
    return df.filter(F.col(measure_col) == df.agg(agg_func(measure_col)).scalar())
