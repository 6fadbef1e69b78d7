"""Surrogate key assignment for dimension members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.lookups import first_match_lookup, apply_lookups
from tablewright.operators.ordered import NumberedRows, number_rows


def build_distinct_members(
    df: DataFrame, attributes: Sequence[str], order: str, key: str, after: int = 0
) -> NumberedRows:
    """Build one member per distinct ``attributes`` tuple, keyed in order of first occurrence."""
    members_df = df.groupBy(*attributes).agg(F.min(order).alias("_first"))
    numbered = number_rows(members_df, ["_first"], key, after)
    return NumberedRows(numbered.rows.select(key, *attributes), numbered.last)


def get_first_occurrences(
    df: DataFrame, match_on: Sequence[str], attributes: Sequence[str], order: str
) -> DataFrame:
    """Return the ``order`` and ``attributes`` of the earliest row for each ``match_on`` key."""
    return df.groupBy(*match_on).agg(
        F.min(order).alias(order),
        *[F.min_by(name, order).alias(name) for name in attributes]
    )


def find_or_create_members(
    occurrences_df: DataFrame,
    members_df: DataFrame,
    match_on: Sequence[str],
    order: str,
    key: str,
    after: int,
) -> NumberedRows:
    """Add ``key`` and ``created`` columns to the result of ``get_first_occurrences``.

    Matching is null-safe. A matched row gets the lowest key among its matching members. Unmatched
    rows get new keys that continue from ``after`` in the given order, as if inserted sequentially.
    """
    lookup = first_match_lookup(
        members_df.withColumnRenamed(key, "_found"), match_on, "_found"
    )
    joined_df = apply_lookups(occurrences_df, lookup._replace(match_nulls=True))
    is_new = F.col("_found").isNull()
    numbered_df = number_rows(joined_df, [~is_new, order], "_next", after).rows
    keyed_df = numbered_df.withColumns(
        {key: F.coalesce("_found", "_next"), "created": is_new}
    )
    return NumberedRows(
        keyed_df.drop("_found", "_next"), after + keyed_df.filter("created").count()
    )
