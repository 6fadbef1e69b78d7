"""Dimension history queries: point-in-time snapshots, change logs and as-of joins with sales.

Each row version is valid from its timestamp until that of the next version. Versions with a
zero-length validity period are ignored.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.reshape import union_by_name
from tablewright.operators.temporal import as_of_join
from tablewright.plans.mart.dimensions import (
    CONFORMED_DIMENSIONS,
    CUSTOMER,
    PRODUCT,
    Dimension,
)
from tablewright.plans.mart.model import SALES_FACTS
from tablewright.plans.mart.refresh import get_member_periods
from tablewright.sources.scratch import materialize

Star = Mapping[str, DataFrame]

_DATE_COLUMN = "transaction_date"
_SALE_COLUMNS = [
    "source_system",
    "source_transaction_id",
    _DATE_COLUMN,
    "country",
    "quantity",
    "amount",
]


def get_members_as_of(star: Star, dimension: Dimension, as_of: datetime) -> DataFrame:
    """Return the dimension rows valid at ``as_of``, including members deleted since then."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    is_expired = (F.col("valid_to") <= as_of_ts).eqNullSafe(True)
    snapshot = _periods(star, dimension).filter(
        (F.col("valid_from") <= as_of_ts) & ~is_expired
    )
    return snapshot.withColumnRenamed("valid_from", "last_update").drop("valid_to")


def member_changes(star: Star) -> DataFrame:
    """Return old and new values as strings per dimension, member_key, changed_at and attribute.

    A deletion produces a single row with a null attribute and null values.
    """
    return union_by_name(
        _get_member_changes(star, dimension) for dimension in CONFORMED_DIMENSIONS
    )


def sales_with_members(star: Star) -> DataFrame:
    """Return one row per fact, with its customer and product as of the start of the sale date.

    A sale that predates a member's first load uses the earliest available version.
    ``customer_valid_to`` and ``product_valid_to`` record when a version was superseded and are null
    for current versions. The facts are shuffled at most once per dimension.
    """
    dimensions = (CUSTOMER, PRODUCT)
    facts = star[SALES_FACTS.name].select(
        *_SALE_COLUMNS, *(dim.key for dim in dimensions)
    )
    sales = facts.withColumn("at", F.col(_DATE_COLUMN).cast("timestamp_ntz"))
    for dimension in dimensions:
        joined = as_of_join(
            sales,
            _get_backdated_periods(star, dimension),
            dimension.key,
            "at",
            like=facts,
        )
        sales = joined.drop("valid_from").withColumnRenamed(
            "valid_to", f"{dimension.role}_valid_to"
        )
    return sales.drop("at")


def _periods(star: Star, dimension: Dimension) -> DataFrame:
    periods = get_member_periods(star, dimension.table.name)
    return periods.filter(~F.col("valid_to").eqNullSafe(F.col("valid_from")))


def _get_member_changes(star: Star, dimension: Dimension) -> DataFrame:
    """Return the attribute changes between consecutive versions of each member.

    Each version starts when the previous one ends, so an equi-join pairs them without a window.
    """
    periods = _periods(star, dimension)
    attributes = dimension.attributes

    def build_join_side(boundary_column: str, alias: str) -> DataFrame:
        values = F.array(*(F.col(name).cast("string") for name in attributes)).alias(
            alias
        )
        key = F.col(dimension.key).alias("member_key")
        return periods.select(key, F.col(boundary_column).alias("changed_at"), values)

    expired = build_join_side("valid_to", "old_value").filter(
        F.col("changed_at").isNotNull()
    )
    joined = expired.join(
        build_join_side("valid_from", "new_value"), ["member_key", "changed_at"], "left"
    )
    changes = F.filter(
        F.arrays_zip("attribute", "old_value", "new_value"),
        lambda pair: ~pair["old_value"].eqNullSafe(pair["new_value"]),
    )
    diffs = joined.withColumn("attribute", F.lit(attributes)).withColumn(
        "differing", changes
    )
    return diffs.filter(~F.array_size("differing").eqNullSafe(0)).select(
        F.lit(dimension.role).alias("dimension"),
        "member_key",
        "changed_at",
        F.inline_outer("differing"),
    )


def _get_backdated_periods(star: Star, dimension: Dimension) -> DataFrame:
    """Return attributes by validity period, backdating each member's first to ``datetime.min``."""
    key = dimension.key
    periods = _periods(star, dimension)
    expired = periods.filter(F.col("valid_to").isNotNull())
    earliest_starts = materialize(
        expired.groupBy(key).agg(F.min("valid_from").alias("first"))
    )
    min_ts = F.lit(datetime.min.isoformat()).cast("timestamp_ntz")
    start = F.when(F.col("valid_from") > F.col("first"), F.col("valid_from")).otherwise(
        min_ts
    )
    joined = periods.join(earliest_starts, key, "left")
    return joined.select(
        key, *dimension.attributes, start.alias("valid_from"), "valid_to"
    )
