"""Publish tables to the session catalog so that plain SQL and other tools can query them.

Published tables are external Parquet tables. Publishing writes new files and then repoints the
table names, and dropping only removes catalog entries, so neither deletes any data.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import quoted
from tablewright.session import run_concurrently

# Table comment that distinguishes published tables from others in the same database.
_OWNERSHIP_MARKER = "Published by tablewright"

# Prefix of the table properties that store the revision of a table or of each partition.
_REVISION_PREFIX = "tablewright.revision."

WHOLE_TABLE = "all"


class TableContent(NamedTuple):
    """A table's data and layout. Tables with matching bucketing join without a shuffle.

    ``revisions`` maps ``WHOLE_TABLE``, or each value of the table's single partition column, to a
    revision string that changes whenever the corresponding data or layout changes.
    """

    rows: DataFrame
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    buckets: int = 1
    revisions: Mapping[str, str] = {}


class Database(NamedTuple):
    """A catalog database that exposes the tables of a single load."""

    spark: SparkSession
    name: str

    def publish(
        self,
        contents: Mapping[str, TableContent],
        location: str,
        only_changed: bool = False,
    ) -> None:
        """Publish ``contents``, replacing all previously published tables.

        All tables are staged under ``location`` first, then swapped in one at a time because the
        catalog has no transactions. Tables not published by tablewright are never replaced.
        With ``only_changed``, tables and numeric partitions whose revision is already published
        reuse their existing files.
        """
        spark, publish_id = self.spark, uuid4().hex
        create_sql = (
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION :location"
        )
        spark.sql(create_sql, {"location": location})
        if conflicts := sorted(
            set(self._names(ours=False)) & set(map(str.lower, contents))
        ):
            raise ValueError(
                f"{self.name} has tables of its own named {', '.join(conflicts)}."
            )
        reusable = self._names(ours=True) if only_changed else []
        staged = {}
        writes = []
        for name, content in contents.items():
            published_revisions = (
                self._revisions(name) if name.lower() in reusable else {}
            )
            if published_revisions and published_revisions == content.revisions:
                continue
            unchanged = [
                key
                for key, _ in published_revisions.items() & content.revisions.items()
            ]
            staged[name], path = (
                f"{name}_{publish_id}",
                f"{location}/{publish_id}/{name}",
            )
            partitions = filter(str.isdecimal, unchanged)
            writes.append(
                partial(self._write, staged[name], content, path, name, partitions)
            )
        try:
            run_concurrently(spark, *writes)
        except Exception:
            for name in staged.values():
                spark.sql(f"DROP TABLE IF EXISTS {self._full(name)}")
            raise
        for name in staged:
            spark.sql(f"DROP TABLE IF EXISTS {self._full(name)}")
            spark.sql(
                f"ALTER TABLE {self._full(staged[name])} RENAME TO {self._full(name)}"
            )
        self.drop(keep=list(contents))

    def tables(self) -> dict[str, DataFrame]:
        """Return the published tables, keyed by name."""
        return {
            name: self.spark.table(self._full(name)) for name in self._names(ours=True)
        }

    def drop(self, keep: Sequence[str] = ()) -> None:
        """Drop published tables not in ``keep``, leaving their files and the database in place."""
        for name in set(self._names(ours=True)) - set(map(str.lower, keep)):
            self.spark.sql(f"DROP TABLE {self._full(name)}")

    def _full(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def _names(self, ours: bool) -> list[str]:
        catalog = self.spark.catalog
        name = quoted(self.name)
        tables = catalog.listTables(name) if catalog.databaseExists(name) else []
        permanent = (table for table in tables if not table.isTemporary)
        return sorted(
            table.name
            for table in permanent
            if (table.description == _OWNERSHIP_MARKER) == ours
        )

    def _revisions(self, table: str) -> dict[str, str]:
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self._full(table)}").collect()
        revision_rows = (
            row for row in properties if row.key.startswith(_REVISION_PREFIX)
        )
        return {
            key.removeprefix(_REVISION_PREFIX): revision
            for key, revision in revision_rows
        }

    def _folder(self, table: str, partition: str) -> str:
        metadata = self.spark.sql(
            f"DESCRIBE FORMATTED {self._full(table)} {partition}"
        ).collect()
        return next(row.data_type for row in metadata if row[::2] == ("Location", ""))

    def _write(
        self,
        table: str,
        content: TableContent,
        path: str,
        old_table: str,
        unchanged: Iterable[str],
    ) -> None:
        """Write a new table that reuses the ``unchanged`` partitions of ``old_table``."""
        df, partition_by, bucket_by, buckets, revisions = content
        reused = {
            value: f"PARTITION ({quoted(partition_by[0])} = '{value}')"
            for value in unchanged
        }
        if reused:
            is_reused = F.col(quoted(partition_by[0])).cast("string").isin(list(reused))
            df = df.filter(~is_reused.eqNullSafe(True))
        # Shuffling and bucketing use the same hash, so each bucket becomes one sorted file.
        writer = (
            df.repartition(buckets, bucket_by) if bucket_by else df
        ).write.partitionBy(*partition_by)
        if bucket_by:
            writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
        writer.saveAsTable(self._full(table), format="parquet", path=path)
        self.spark.sql(f"COMMENT ON TABLE {self._full(table)} IS '{_OWNERSHIP_MARKER}'")
        alter_sql = f"ALTER TABLE {self._full(table)}"
        for partition in reused.values():
            folder = self._folder(old_table, partition)
            self.spark.sql(
                f"{alter_sql} ADD {partition} LOCATION :folder", {"folder": folder}
            )
        for key, revision in revisions.items():
            params = {"name": _REVISION_PREFIX + key, "revision": revision}
            self.spark.sql(f"{alter_sql} SET TBLPROPERTIES (:name = :revision)", params)
