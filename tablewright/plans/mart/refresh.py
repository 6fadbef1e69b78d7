"""Slowly changing dimensions with stable surrogate keys and separate history tables.

A member's ``last_update`` is the start of its row's validity period. On a change, the member gets
a new timestamp and the previous row moves to the history table with that timestamp as ``valid_to``.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.reshape import union_by_name
from tablewright.plans.mart.dimensions import CONFORMED_DIMENSIONS, Dimension
from tablewright.plans.mart.load import note_home_countries, build_report_jobs, utc_now
from tablewright.plans.mart.model import Sources
from tablewright.plans.mart.wide import WIDE_SALES
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec


def refresh_dimensions(
    sources: Sources, target: str, delivered_at: datetime | None = None
) -> TableSet:
    """Upsert dimension members into the star schema at ``target`` and publish a single version.

    Only members with changed attributes are timestamped with ``delivered_at`` (default: current
    UTC time), so the refresh is idempotent. New members get the next surrogate keys, and members
    absent from the delivery are retained. An address whose country changes becomes a new member,
    because facts reference a location for its country. The delivery's sales are not read.
    """
    star = TableSet(sources.films.sparkSession, target)
    timestamp = delivered_at or utc_now()

    def upsert_dimension(dimension: Dimension) -> None:
        existing = star[dimension.table.name]
        updates = materialize(dimension.changes(existing, sources, timestamp))
        if not updates.isEmpty():
            superseded = existing.join(updates, dimension.key, "semi")
            archive_superseded_rows(star, dimension.table.name, superseded, timestamp)
            partitions = star.partitions_of(dimension.table.name, updates)
            partitions.replace(
                partitions.rows.join(updates, dimension.key, "anti").unionByName(
                    updates
                )
            )
        star.append(dimension.table, dimension.additions(star, sources, timestamp))

    with scratch_scope(star.spark):
        jobs = [
            partial(upsert_dimension, dimension) for dimension in CONFORMED_DIMENSIONS
        ]
        run_concurrently(star.spark, *jobs, partial(note_home_countries, star, sources))
    run_concurrently(star.spark, *build_report_jobs(star, sources))
    star.publish()
    return star


def archive_superseded_rows(
    star: TableSet, name: str, superseded: DataFrame, changed_at: datetime
) -> None:
    """Archive dimension rows as valid until ``changed_at``. Raise if any row is newer than that."""
    valid_to = F.lit(changed_at.isoformat()).cast("timestamp_ntz")
    if not superseded.filter(F.col("last_update") > valid_to).isEmpty():
        raise ValueError(
            f"A change of {name} at {changed_at} is older than a row that it would replace."
        )
    expired = superseded.withColumnRenamed("last_update", "valid_from").withColumn(
        "valid_to", valid_to
    )
    star.append(TableSpec.like(f"{name}_history", expired), expired)
    star.drop(WIDE_SALES)


def get_member_periods(star: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Return current and historical dimension rows with valid_from and valid_to for as-of joins."""
    current = star[name].withColumnRenamed("last_update", "valid_from")
    history = [star[f"{name}_history"]] if f"{name}_history" in star else []
    return union_by_name(
        [current.withColumn("valid_to", F.lit(None).cast("timestamp_ntz")), *history]
    )
