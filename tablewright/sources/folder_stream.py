"""A streaming source for the regular files that arrive in a folder.

Spark's built-in file source skips empty files and names starting with an underscore, and tracks
every name it has seen in a single process. This source includes those files, and its offset is just
two numbers: the latest modification time and a checksum of the files up to that time.

A micro-batch contains the files modified between two offsets. Moving in a file with an older
timestamp changes the checksum, which makes the batch list the older files again. Delivery is
therefore at-least-once, and consumers must deduplicate by file name.
"""

import sys
import time
from collections.abc import Iterator
from hashlib import blake2b

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tablewright.sources.filesystem import arrow_uri
from tablewright.sources.folders import (
    LISTING_SCHEMA,
    FolderEntry,
    paginate_entries,
    entries,
)
from tablewright.sources.tasks import Batches, ship_library


def watch_folder(
    spark: SparkSession, folder: str, quiet_seconds: float = 0
) -> DataFrame:
    """Stream the file_name and size_bytes of each file that arrives directly in ``folder``.

    Producers should write to a dot-prefixed name and rename the file once it is complete. If they
    write in place, set ``quiet_seconds`` to emit a file only after it has gone unmodified for
    that long.
    """
    ship_library(spark)
    _register_data_source(spark)
    reader = spark.readStream.format(_FolderDataSource.name())
    return reader.options(
        uri=arrow_uri(spark, folder), quiet_seconds=quiet_seconds
    ).load()


class FolderStreamReader(DataSourceStreamReader):
    """Computes a folder's offsets and lists the files between two offsets in a single task."""

    def __init__(self, uri: str, quiet_seconds: float) -> None:
        self._uri = uri
        self._quiet_seconds = quiet_seconds

    def initialOffset(self) -> dict[str, int]:
        return {"newest": 0, "checksum": 0}

    def latestOffset(self) -> dict[str, int]:
        cutoff_ns = (time.time() - self._quiet_seconds) * 1e9
        max_mtime = 0
        checksum = 0
        for file in self._files():
            if not self._quiet_seconds or file.modified <= cutoff_ns:
                max_mtime = max(max_mtime, file.modified)
                checksum = checksum ^ _hash_entry(file)
        return {"newest": max_mtime, "checksum": checksum}

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[InputPartition]:
        return [InputPartition((start, end))]

    def read(self, partition: InputPartition) -> Batches:
        return paginate_entries(self._between(*partition.value))

    def _between(
        self, start: dict[str, int], end: dict[str, int]
    ) -> Iterator[FolderEntry]:
        checksum = 0
        for file in self._files():
            if file.modified <= start["newest"]:
                checksum ^= _hash_entry(file)
            elif file.modified <= end["newest"]:
                yield file
        if checksum != start["checksum"]:
            yield from (
                file for file in self._files() if file.modified <= start["newest"]
            )

    def _files(self) -> Iterator[FolderEntry]:
        return (entry for entry in entries(self._uri) if entry.is_file)


class _FolderDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "tablewright_folder"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> FolderStreamReader:
        return FolderStreamReader(
            self.options["uri"], float(self.options["quiet_seconds"])
        )


def _register_data_source(spark: SparkSession) -> None:
    """Register the source, pickled by value because the offset worker cannot import added files."""
    modules = [sys.modules[name] for name in (__name__, entries.__module__)]
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
    try:
        spark.dataSource.register(_FolderDataSource)
    finally:
        for module in modules:
            cloudpickle.unregister_pickle_by_value(module)


def _hash_entry(entry: FolderEntry) -> int:
    return int.from_bytes(
        blake2b(repr(tuple(entry)).encode(), digest_size=8).digest(), signed=True
    )
