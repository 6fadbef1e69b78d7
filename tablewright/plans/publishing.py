"""Publish the current version of a load, such as the visit database or star schema, to the catalog."""

from collections.abc import Iterable
from hashlib import sha256
from itertools import chain

from pyspark.sql import functions as F

from tablewright.plans.visits.model import ALCOHOL_BILLING, BILLING, VISIT
from tablewright.sources.catalog import WHOLE_TABLE, TableContent, Database
from tablewright.sources.filesystem import qualify_path
from tablewright.sources.table_set import TableSet
from tablewright.sources.tasks import task_count

VISITS_PER_BUCKET = 1 << 23


def publish_load(
    tables: TableSet,
    database: str,
    table_names: Iterable[str] | None = None,
    only_changed: bool = False,
) -> Database:
    """Copy the tables in ``table_names`` (all by default) to catalog tables in ``database``.

    Partitioning is preserved. The visit, billing and alcohol billing tables are bucketed identically
    by visit_key, so joining them ``USING (visit_key)`` needs no shuffle.

    With ``only_changed``, data that has not been written since the last publish is skipped. For
    example, after loading this year's sales, the fact partitions for other years are left untouched.
    """
    spark = tables.spark
    selected_names = tables if table_names is None else table_names
    contents = {
        name: TableContent(tables[name], tables.specs[name].partition_by)
        for name in selected_names
    }
    if bucketed_names := contents.keys() & {
        VISIT.name,
        BILLING.name,
        ALCOHOL_BILLING.name,
    }:
        target_buckets = task_count(
            spark, tables.counters["visit_key"], VISITS_PER_BUCKET
        )
        num_buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        for name in bucketed_names:
            df = tables[name]
            if name == ALCOHOL_BILLING.name:
                df = df.withColumn("visit_key", F.col("billing_key"))
            contents[name] = TableContent(
                df, bucket_by="visit_key", buckets=num_buckets
            )
    for name, content in contents.items():
        contents[name] = content._replace(revisions=_revisions(tables, name, content))
    target_db = Database(spark, database)
    target_db.publish(
        contents, qualify_path(spark, f"{tables.root}/published"), only_changed
    )
    return target_db


def _revisions(
    tables: TableSet, table_name: str, content: TableContent
) -> dict[str, str]:
    """Compute revision hashes. Written folders are immutable, so their names identify their data."""
    if tables.has_attached_data(table_name):
        return {}
    partitions, layout = (
        tables.folders_by_partition(table_name),
        tables.specs[table_name].layout,
    )
    if not len(layout) == len(content.partition_by) == 1:
        partitions = {WHOLE_TABLE: chain.from_iterable(partitions.values())}
    hash_inputs = {
        partition: repr((sorted(folders), content.buckets))
        for partition, folders in partitions.items()
    }
    return {
        partition: sha256(text.encode()).hexdigest()
        for partition, text in hash_inputs.items()
    }
