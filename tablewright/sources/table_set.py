"""A versioned set of Parquet tables with atomic multi-table commits.

Every write goes to a new subfolder, and each version is a small JSON manifest that lists the
subfolders of each table. The manifest is written last, so readers never see a partial load, an
interrupted job leaves the previous version intact, and no files are overwritten or deleted.

A write appends to a table, replaces it, or replaces some of its partitions.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import quoted
from tablewright.operators.lookups import is_broadcastable
from tablewright.sources import filesystem
from tablewright.sources.table_spec import KEY_RANGE, TableSpec

Transform = Callable[[DataFrame], DataFrame]

_FORMAT = 2
_WRITE_ID = "write_id"

# Spark's partition name for null and empty string values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Partitions(NamedTuple):
    """The ``rows`` of selected table partitions, with a callback to ``replace`` them."""

    rows: DataFrame
    replace: Transform
    count: int


class TableSet(Mapping[str, DataFrame]):
    """A snapshot of the tables under ``root`` at a given version, by default the latest.

    Changes are visible only to this instance until ``publish`` is called. ``counters`` are
    committed atomically with the tables and hold related state, such as the last assigned key
    or the last applied micro-batch ID. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self._latest_version() if version is None else version
        self.clear()
        if self.version:
            manifest = json.loads(
                filesystem.read_text(spark, self._version_file(self.version))
            )
            if manifest.get("format") != _FORMAT:
                raise ValueError(
                    f"{root} has an older format. Load its tables into a new folder."
                )
            self.specs = {
                spec["name"]: TableSpec(**spec) for spec in manifest["tables"]
            }
            self.counters = manifest["counters"]
            self._folders = manifest["folders"]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"There is no table {name!r} in {self.root}")
        return self._read(self.specs[name], self._folders[name])

    def __contains__(self, name: object) -> bool:
        return name in self.specs

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self.specs))

    def __len__(self) -> int:
        return len(self.specs)

    def read_or_empty(self, spec: TableSpec) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return self[spec.name] if spec.name in self else spec.empty(self.spark)

    def replace(
        self, spec: TableSpec, df: DataFrame, in_order: bool = False
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and return the rows read back from storage.

        Range-partitioned data is repartitioned and sorted by key range unless already ``in_order``.
        """
        return self._write(spec, df, keep=[], in_order=in_order)

    def append(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the new rows read back from storage."""
        stored_spec = self.specs.get(spec.name, spec)
        return self._write(stored_spec, df, keep=self._folders.get(spec.name, []))

    def append_where(
        self, spec: TableSpec, df: DataFrame, condition: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Append rows matching ``condition`` and return (accepted, rejected) from a single write."""
        accepted_id = _new_write_id()
        rejected_id = _new_write_id()
        typed_df = df.withColumns(
            {c.name: F.col(c.name).cast(c.dataType) for c in spec.schema}
        )
        tagged_df = typed_df.withColumn(
            _WRITE_ID, F.when(condition, accepted_id).otherwise(rejected_id)
        )
        partition_cols = [_WRITE_ID, *spec.partition_by]
        writer = tagged_df.sortWithinPartitions(
            *partition_cols, *spec.sort_by
        ).write.partitionBy(*partition_cols)
        writer.parquet(f"{self.root}/{spec.name}", mode="append")
        accepted_dir, rejected_dir = (
            f"{spec.name}/{_WRITE_ID}={write_id}"
            for write_id in (accepted_id, rejected_id)
        )
        for folder in (accepted_dir, rejected_dir):
            filesystem.make_folder(self.spark, self._path(folder))
        self.specs[spec.name] = spec
        self._folders[spec.name] = [*self._folders.get(spec.name, []), accepted_dir]
        rejected_df = self.spark.read.schema(typed_df.schema).parquet(
            self._path(rejected_dir)
        )
        return self._read(spec, [accepted_dir]), rejected_df

    def partitions_of(self, name: str, affected_df: DataFrame) -> Partitions:
        """Return the existing table partitions that the rows of ``affected_df`` map to."""
        spec = self.specs[name]
        value_by_folder = self._partition_values(name)
        affected_values = set(value_by_folder.values())
        # A single key range is small enough to select without scanning the affected rows.
        if not spec.range_by or len(affected_values) > 1:
            partition_rows = (
                affected_df.select(spec.partition().cast("string")).distinct().collect()
            )
            affected_values = {value or _NULL_PARTITION for (value,) in partition_rows}
        affected_folders = [
            folder
            for folder, value in value_by_folder.items()
            if value in affected_values
        ]
        unaffected_folders = [
            folder
            for folder, value in value_by_folder.items()
            if value not in affected_values
        ]
        write = partial(self._write, spec, keep=unaffected_folders)
        return Partitions(
            self._read(spec, affected_folders), write, len(affected_folders)
        )

    def rewrite(self, name: str, affected_df: DataFrame, transform: Transform) -> None:
        """Rewrite any existing partitions that ``affected_df`` maps to by applying ``transform``."""
        partitions = self.partitions_of(name, affected_df)
        if partitions.count:
            partitions.replace(transform(partitions.rows))

    def folders_by_partition(self, name: str) -> dict[str, list[str]]:
        """Map each top-level partition to its folders. Any write to a partition changes its list."""
        partition_folders = defaultdict(list)
        for folder, value in self._partition_values(name).items():
            partition_folders[value].append(folder)
        return partition_folders

    def compact(self, name: str) -> None:
        """Compact a table into one folder of well-sized files, recomputing its key range width."""
        spec = replace(self.specs[name], range_bits=None)
        df = self[name]
        self.replace(
            spec, df if spec.range_by else df.hint("rebalance", *spec.partition_by)
        )

    def attach(self, spec: TableSpec, path: str) -> None:
        """Register existing unpartitioned Parquet data as a table, without copying it."""
        self.specs[spec.name] = spec
        self._folders[spec.name] = [filesystem.qualify_path(self.spark, path)]

    def has_attached_data(self, name: str) -> bool:
        """Return whether a table references external files, which other writers may modify."""
        return any(self._path(folder) == folder for folder in self._folders[name])

    def drop(self, name: str) -> None:
        """Drop a table if it exists. Earlier versions stay readable."""
        self.specs.pop(name, None)
        self._folders.pop(name, None)

    def clear(self) -> None:
        """Drop all tables and counters. Earlier versions stay readable."""
        self.specs: dict[str, TableSpec] = {}
        self.counters: dict[str, int] = {}
        self._folders: dict[str, list[str]] = {}

    def publish(self) -> None:
        """Commit all changes atomically. Fails if another writer has committed in the meantime."""
        manifest = {
            "format": _FORMAT,
            "tables": [asdict(self.specs[name]) for name in self],
            "folders": self._folders,
            "counters": self.counters,
        }
        filesystem.create_text(
            self.spark,
            self._version_file(self.version + 1),
            json.dumps(manifest, indent=1),
        )
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List data folders this version does not reference, such as replaced or orphaned writes.

        They are safe to delete once no job is running and no earlier version is needed.
        """
        referenced = {
            folder for folders in self._folders.values() for folder in folders
        }
        partially_referenced = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for table in filesystem.list_subfolders(self.spark, self.root):
            for write_folder in self._subfolders(table, _WRITE_ID):
                if write_folder in partially_referenced:
                    candidates += self._subfolders(
                        write_folder, self.specs[table].layout[0]
                    )
                else:
                    candidates.append(write_folder)
        return sorted(map(self._path, set(candidates) - referenced))

    def _subfolders(self, folder: str, partition_col: str) -> list[str]:
        names = filesystem.list_subfolders(self.spark, self._path(folder))
        return [
            f"{folder}/{name}" for name in names if name.startswith(f"{partition_col}=")
        ]

    def _partition_values(self, name: str) -> dict[str, str]:
        """Map each of a table's top-level partition folders to its partition value."""
        if not (partition_cols := self.specs[name].layout):
            return dict.fromkeys(self._folders[name], _NULL_PARTITION)
        partition_folders = []
        for folder in self._folders[name]:
            is_write_root = folder.rpartition("/")[2].startswith(f"{_WRITE_ID}=")
            partition_folders += (
                self._subfolders(folder, partition_cols[0])
                if is_write_root
                else [folder]
            )
        return {
            folder: unquote(folder.rpartition("=")[2]) for folder in partition_folders
        }

    def _path(self, folder: str) -> str:
        return folder if ":" in folder else f"{self.root}/{folder}"

    def _write(
        self, spec: TableSpec, df: DataFrame, keep: list[str], in_order: bool = False
    ) -> DataFrame:
        folder = f"{spec.name}/{_WRITE_ID}={_new_write_id()}"
        df = spec.conform(df)
        if spec.range_by:
            spec = spec.fitted_to(df) if spec.range_bits is None else spec
            df = df.withColumn(KEY_RANGE, spec.partition())
            if not in_order:
                clustered_df = (
                    df.coalesce(1)
                    if is_broadcastable(df)
                    else df.hint("rebalance", KEY_RANGE)
                )
                df = clustered_df.sortWithinPartitions(KEY_RANGE, spec.range_by)
        elif spec.sort_by:
            df = df.sortWithinPartitions(*spec.partition_by, *spec.sort_by)
        df.write.partitionBy(*spec.layout).parquet(self._path(folder))
        self.specs[spec.name] = spec
        self._folders[spec.name] = [*keep, folder]
        return self._read(spec, [folder])

    def _read(self, spec: TableSpec, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return spec.empty(self.spark)
        reader = self.spark.read.schema(spec.schema)
        if not spec.layout:
            return reader.parquet(*map(self._path, folders))
        reader = reader.option("basePath", f"{self.root}/{spec.name}")
        return reader.parquet(*map(self._path, folders)).select(
            *map(quoted, spec.schema.names)
        )

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Relies on version numbers having no gaps."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _new_write_id() -> str:
    return f"w{uuid4().hex}"
