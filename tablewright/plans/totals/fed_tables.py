"""Tables maintained from a change data capture (CDC) feed of inserts, updates and deletes.

Each table has one row per key and is partitioned by key range. A batch rewrites the affected
partitions using an anti-join and a union. Deleted rows are retained as tombstones (``live`` is
false), so a late-arriving older change cannot restore them.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.lookups import is_broadcastable, filter_by_batch_keys
from tablewright.operators.mutations import get_latest_per_key
from tablewright.sources.scratch import materialize
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec

# The ``last_change_id`` of a row that no feed has changed yet.
INITIAL_CHANGE_ID = -(2**63)


class Change(NamedTuple):
    """The before and after images of the rows affected by a write."""

    former: DataFrame
    current: DataFrame


class FedTable(NamedTuple):
    """A CDC target table. ``spec`` defines its schema until a backfill adds more columns."""

    name: str
    key: str
    spec: TableSpec

    @classmethod
    def of(cls, name: str, key: str, fields_ddl: str) -> "FedTable":
        """Define a table with a bigint key and the feed columns declared in ``fields_ddl``."""
        metadata_ddl = "last_change_id bigint NOT NULL, live boolean NOT NULL"
        schema_ddl = f"{key} bigint NOT NULL, {fields_ddl}, {metadata_ddl}"
        return cls(name, key, TableSpec(name, schema_ddl, key=[key], range_by=key))

    @property
    def extract_counter(self) -> str:
        """Name of the counter holding the last change ID included in a full extract of the table."""
        return f"{self.name} extracted through"

    def merge(self, tables: TableSet, source_df: DataFrame) -> Change:
        """Upsert the latest source row per key if newer than the stored row. The caller must publish.

        Columns missing from the feed keep their stored values. Rows older than the last full
        extract are ignored.
        """
        if (high_water_mark := tables.counters.get(self.extract_counter)) is not None:
            source_df = source_df.filter(F.col("last_change_id") >= high_water_mark)
        latest_df = get_latest_per_key(source_df, self.key, "last_change_id")
        if self.name not in tables:
            written_df = tables.replace(self.spec.fitted_to(source_df), latest_df)
            return Change(written_df.limit(0), written_df)
        target_df = tables[self.name]
        lookup_df = (
            target_df
            if is_broadcastable(target_df)
            else filter_by_batch_keys(target_df, source_df, self.key)
        )
        is_newer = F.col("last_change_id") > F.col("former.last_change_id")
        target_only_cols = [
            name for name in target_df.columns if name not in source_df.columns
        ]
        upserts = (
            latest_df.join(
                lookup_df.select(self.key, F.struct("*").alias("former")),
                self.key,
                "left",
            )
            .filter(F.col("former").isNull() | is_newer)
            .withColumns({name: F.col("former")[name] for name in target_only_cols})
        )
        return self.store(tables, upserts)

    def store(self, tables: TableSet, upserts: DataFrame) -> Change:
        """Upsert rows by key. Their ``former`` struct holds the before image, or null for a new key."""
        upserts = materialize(upserts)
        current_df = tables.specs[self.name].conform(upserts)
        partitions = tables.partitions_of(self.name, upserts)
        partitions.replace(
            partitions.rows.join(current_df, self.key, "anti").unionByName(current_df)
        )
        return Change(
            upserts.filter(F.col("former").isNotNull()).select("former.*"), current_df
        )


def as_initial_state(df: DataFrame) -> DataFrame:
    """Mark rows as live with the initial change ID, so any change from a feed supersedes them."""
    return df.withColumns(
        {"last_change_id": F.lit(INITIAL_CHANGE_ID), "live": F.lit(True)}
    )
