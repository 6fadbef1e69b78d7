"""Read and write folders of binary files as DataFrames of file names and contents.

Spark's ``binaryFile`` source silently skips empty files and names starting with an underscore,
both of which ingestion must account for. These functions instead use Arrow's file systems (local,
HDFS, S3, GCS) inside tasks.
"""

import os
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import islice
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.filesystem import arrow_uri, exists, make_folder
from tablewright.sources.scratch import materialize
from tablewright.sources.tasks import Batches, map_arrow_batches, task_count

# A read task emits a batch once it has buffered this many bytes.
BATCH_BYTES = 32 << 20

# Opening a file costs more than reading it, so tasks are sized by file count.
FILES_PER_TASK = 5_000

NAMES_PER_PAGE = 10_000

LISTING_SCHEMA = "file_name string, size_bytes bigint"


class FolderEntry(NamedTuple):
    """A file or subfolder. ``modified`` is in nanoseconds since the Unix epoch."""

    name: str
    is_file: bool
    size: int
    modified: int


def read_folder(spark: SparkSession, folder: str, depth: int = 0) -> DataFrame:
    """Return file_name, size_bytes and content for each file ``depth`` levels below ``folder``.

    ``file_name`` is relative to ``folder``. Hidden files and subfolders are skipped. Each folder is
    listed in pages by a single task, and folders at the same level are listed in parallel. The
    listing is then repartitioned to read the contents across the cluster. ``size_bytes`` is the
    size at listing time.
    """
    uri = arrow_uri(spark, folder)
    parents_df = spark.range(1, numPartitions=1).select(F.lit("").alias("file_name"))
    for _ in range(depth):
        subfolders_df = map_arrow_batches(
            parents_df,
            partial(_list_folders, uri=uri, want_files=False),
            LISTING_SCHEMA,
        )
        parents_df = subfolders_df.repartition(spark.sparkContext.defaultParallelism)
    files_df = map_arrow_batches(
        parents_df, partial(_list_folders, uri=uri, want_files=True), LISTING_SCHEMA
    )
    return with_contents(files_df, folder)


def with_contents(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``content`` column to a file listing, reading the files in parallel.

    Files renamed or deleted since the listing are skipped.
    """
    spark = listing_df.sparkSession
    files_df = materialize(listing_df)
    repartitioned_df = files_df.repartition(
        task_count(spark, files_df.count(), FILES_PER_TASK)
    )
    read_partition = partial(_read_files, uri=arrow_uri(spark, folder))
    return map_arrow_batches(
        repartitioned_df, read_partition, f"{LISTING_SCHEMA}, content binary"
    )


def write_folder(files: DataFrame, folder: str, resume: bool = False) -> None:
    """Write each row's ``content`` to the file at its relative ``path`` in a new folder.

    Paths must be unique, and a path that escapes the folder fails the job. Files are written
    atomically and never overwritten. With ``resume``, the folder may already exist, so an
    interrupted job can write its remaining files.
    """
    spark = files.sparkSession
    if exists(spark, folder) and not resume:
        raise FileExistsError(folder)
    make_folder(spark, folder)
    repartitioned_df = files.select("path", "content").repartition(
        task_count(spark, files.count(), FILES_PER_TASK), "path"
    )
    written_df = map_arrow_batches(
        repartitioned_df,
        partial(_write_files, uri=arrow_uri(spark, folder)),
        "path string",
    )
    written_df.write.format("noop").mode("append").save()


def entries(uri: str, subfolder: str = "") -> Iterator[FolderEntry]:
    """Iterate over a folder's non-hidden entries. Arrow loads remote listings eagerly."""
    fs, root = FileSystem.from_uri(uri)
    path = f"{root}/{subfolder}"
    listing = (
        _list_local_entries(path)
        if isinstance(fs, LocalFileSystem)
        else _list_remote_entries(fs, path)
    )
    return (
        entry._replace(name=subfolder + entry.name)
        for entry in listing
        if entry.name[0] != "."
    )


def paginate_entries(listing: Iterable[FolderEntry]) -> Batches:
    """Yield entries as record batches of bounded size. Subfolder names get a trailing slash."""
    rows = (
        (entry.name if entry.is_file else f"{entry.name}/", entry.size)
        for entry in listing
    )
    while page := list(islice(rows, NAMES_PER_PAGE)):
        yield pa.record_batch(
            list(map(list, zip(*page, strict=True))), ["file_name", "size_bytes"]
        )


def _list_local_entries(path: str) -> Iterator[FolderEntry]:
    with os.scandir(path) as listing:
        for entry in listing:
            # An in-flight file may be renamed between the listing and the stat call.
            with suppress(FileNotFoundError):
                yield FolderEntry(
                    entry.name,
                    entry.is_file(),
                    entry.stat().st_size,
                    entry.stat().st_mtime_ns,
                )


def _list_remote_entries(fs: FileSystem, path: str) -> Iterator[FolderEntry]:
    for info in fs.get_file_info(FileSelector(path)):
        yield FolderEntry(
            info.base_name, info.is_file, info.size or 0, info.mtime_ns or 0
        )


def _list_folders(batches: Batches, uri: str, want_files: bool) -> Batches:
    parents = (parent for batch in batches for parent in batch["file_name"].to_pylist())
    listing = (entry for parent in parents for entry in entries(uri, parent))
    return paginate_entries(entry for entry in listing if entry.is_file == want_files)


def _read_files(batches: Batches, uri: str) -> Batches:
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, name in enumerate(batch["file_name"].to_pylist(), start=1):
            contents.append(_read_content(fs, root, name))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= BATCH_BYTES or end == len(batch):
                chunk = batch.slice(end - len(contents), len(contents))
                yield chunk.append_column(
                    "content", pa.array(contents, pa.binary())
                ).drop_null()
                contents, buffered_bytes = [], 0


def _read_content(fs: FileSystem, root: str, name: str) -> bytes | None:
    """Return a file's bytes, or None if it is missing. Raise if the task cannot find ``root``."""
    try:
        with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        if fs.get_file_info(root).type == FileType.NotFound:
            raise
        return None


def _write_files(batches: Batches, uri: str) -> Batches:
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"Not a plain relative path: {path!r}")
            target = f"{root}/{path}"
            if fs.get_file_info(target).is_file:
                continue
            parent = target.rpartition("/")[0]
            fs.create_dir(parent)
            temp_path = f"{parent}/.{uuid4().hex}.pending"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            fs.move(temp_path, target)
        yield batch.select(["path"])
