"""UPDATE, DELETE and last-write-wins deduplication as DataFrame transformations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import quoted


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update existing columns where the condition is true. Expressions see pre-update values."""
    return rows.withColumns(
        {
            name: F.when(condition, value.cast(rows.schema[name].dataType)).otherwise(
                F.col(quoted(name))
            )
            for name, value in assignments.items()
        }
    )


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where the condition is true. As in SQL, a null condition keeps the row."""
    return rows.filter(~condition.eqNullSafe(True))


def get_latest_per_key(rows: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Return the row with the highest ``sequence_col`` per key. Tied rows must be exact duplicates.

    Unlike a window, this partially aggregates frequently updated keys before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (key, sequence_col)]
    latest_df = rows.groupBy(key).agg(
        F.max(sequence_col).alias(sequence_col),
        *[F.max_by(name, sequence_col).alias(name) for name in value_cols]
    )
    return latest_df.select(rows.columns)
