"""Run ad hoc SQL against named DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register each table as a temporary view under its name, then run ``query``.

    Markers like ``:limit`` are bound from ``parameters``, never interpolated into the SQL string.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(parameters or {}))
