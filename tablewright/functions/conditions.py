"""Conditional expressions for filtering and labelling rows."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.text import quoted


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def all_in_range(ranges: Mapping[str, tuple[float, float]]) -> Column:
    """Check that every column in ``ranges`` is within its bounds (inclusive)."""
    return reduce(
        and_, [F.col(quoted(name)).between(*bounds) for name, bounds in ranges.items()]
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first matching condition, or null if none match."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
