"""Storage helpers for staging operator results and sharing files between tasks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.filesystem import arrow_uri, make_folder
from tablewright.sources.scratch import scratch_path, scratch_scope

_WRITE_CONF = {
    # Delete shuffle files when the query ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit batch size, since both the executor and its Python worker hold each batch off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(12 << 20),
}


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table tuned for multi-megabyte rows, and read it back."""
    parquet_options = {
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    with _override_conf(df.sparkSession, _WRITE_CONF):
        df.write.options(**parquet_options).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` in the shared scratch directory so it survives executor loss."""
    return write_table(df, scratch_path(df.sparkSession, "stage"))


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and clean up any intermediate data it staged."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark):
        return write_table(build(), path)


class SharedFolder(NamedTuple):
    """A shared directory in which tasks read and write whole files.

    Each task attempt must write to a unique file name and report that name in its output. Spark
    commits the output of only one attempt, so files from uncommitted attempts are never read.
    """

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "SharedFolder":
        """Return a ``SharedFolder`` for a Spark path, creating the directory if needed."""
        make_folder(spark, path)
        return cls(arrow_uri(spark, path))

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing."""
        fs, path = FileSystem.from_uri(self.uri)
        return fs.open_output_stream(f"{path}/{name}", compression=None)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access."""
        fs, path = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{path}/{name}")
