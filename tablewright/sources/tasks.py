"""Helpers for running this library's Python code on Spark executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextvars import Context
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.filesystem import create_file
from tablewright.sources.scratch import scratch_path

Batches = Iterator[pa.RecordBatch]

_shipped_to: set[str] = set()


def map_arrow_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of every partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return a task count that uses every core and gives each task at most ``max_per_task``."""
    return max(spark.sparkContext.defaultParallelism, -(-total_size // max_per_task))


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors where it is not installed."""
    if spark.sparkContext.applicationId in _shipped_to:
        return
    package_path = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it came from an archive that Spark has already distributed.
    if package_path.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_path.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_path.parent)), module.read_bytes()
                )
        # Use an empty context to bypass any scratch scope: executors added later still need the file.
        zip_path = Context().run(scratch_path, spark, "library") + ".zip"
        create_file(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _shipped_to.add(spark.sparkContext.applicationId)
