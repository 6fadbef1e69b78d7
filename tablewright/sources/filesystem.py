"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can write."""

import re
from urllib.parse import quote
from uuid import uuid4

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert an existing Spark path to a URI that tasks can open with Arrow's file systems.

    Mount tables such as viewfs are resolved. Arrow supports mounted folders, HDFS, S3 and GCS, and
    reads credentials from the environment. Paths that Arrow cannot access fail here, before any
    task starts.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    resolved = fs.resolvePath(hadoop_path).toString()
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", resolved
    ).groups()
    uri = f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}{quote(uri_path)}"
    try:
        arrow_fs, arrow_path = FileSystem.from_uri(uri)
        if arrow_fs.get_file_info(arrow_path).type == FileType.NotFound:
            raise FileNotFoundError(uri)
    except (OSError, ArrowException) as error:
        raise ValueError(
            f"Tasks cannot open {path} directly. Use a mounted folder, HDFS, S3 or GCS, with "
            "credentials in the environment and not only in Hadoop's settings."
        ) from error
    return uri


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of direct subfolders, or an empty list if ``path`` does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def last_name_matching(spark: SparkSession, pattern: str) -> str | None:
    """Return the last file name in sort order that matches a glob, or None if nothing matches."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file using ``create_file``."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. The file must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
