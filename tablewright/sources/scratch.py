"""Materialize intermediate results in a scratch folder shared by the cluster.

Materializing a DataFrame protects it from executor loss, truncates its lineage, and gives Spark
size statistics for join planning. Each application creates its own subfolder and never deletes
anything outside it.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.filesystem import resolve_hadoop_path

_scoped_paths: ContextVar[list[str] | None] = ContextVar("scratch_paths", default=None)
_own_folders: dict[tuple[str, str | None], str] = {}


def _create_scratch_folder(spark: SparkSession, shared: str | None) -> str:
    if shared:
        folder = f"{shared.rstrip('/')}/tablewright-{uuid4().hex}"
    elif spark.sparkContext.master.startswith("local"):
        folder = "file://" + tempfile.mkdtemp(prefix="tablewright-")
    else:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``.

    What is written there lasts until the enclosing ``scratch_scope`` or the application ends.
    Only a local session may leave the setting unset, and then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _own_folders:
        _own_folders[cache_key] = _create_scratch_folder(spark, checkpoint_dir)
    path = f"{_own_folders[cache_key]}/{label}-{uuid4().hex}"
    scope = _scoped_paths.get()
    if scope is not None:
        scope.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch paths on exit. DataFrames that read them must not outlive it."""
    allocated_paths: list[str] = []
    token = _scoped_paths.set(allocated_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in allocated_paths:
            _delete_scratch_path(spark, path)


def _delete_scratch_path(spark: SparkSession, own_path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, own_path)
    fs.delete(hadoop_path, True)


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads the result."""
    return _write(rows, scratch_path(rows.sparkSession, "rows"))


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, keeping only the latest checkpoint."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint ``state_df``, delete the previous checkpoint, and return the new one."""
        path = scratch_path(state_df.sparkSession, "pass")
        checkpoint_df = _write(state_df, path)
        if self._latest:
            _delete_scratch_path(state_df.sparkSession, self._latest)
        self._latest = path
        return checkpoint_df
