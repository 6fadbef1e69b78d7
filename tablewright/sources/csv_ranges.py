"""Read multiline CSV in parallel by splitting each file into byte ranges.

Spark reads a multiline file in a single task because an arbitrary line break may or may not end a
record. Here, a first pass scans each byte range for both possible start states: outside and inside
a quoted field. Chaining the results from the start of the file resolves each range's actual state,
so every task in the second pass can locate the first record in its range.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial
from io import BufferedReader
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import csv
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.filesystem import arrow_uri
from tablewright.sources.tasks import Batches, map_arrow_batches

# Selects the columns to read from a file's header.
ColumnSelector = Callable[[Sequence[str]], list[str]]

# Matches unquoted characters, quoted fields, and literal quotes (those not at a field's start).
RECORD_PATTERN = r'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+'

MIN_RANGE_BYTES = 1 << 20
MAX_RANGE_BYTES = 64 << 20

_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst")
_RECORD_RE = re.compile(RECORD_PATTERN.encode())
_RECORDS_RE = re.compile(rf"{RECORD_PATTERN}(?:\n{RECORD_PATTERN})*+".encode())


class _ByteRange(NamedTuple):
    """A file split for records starting in ``(start, end]``. ``end`` is None for the last split."""

    path: str
    start: int
    end: int | None
    starts_quoted: bool = False


def read_in_ranges(
    spark: SparkSession, path: str, choose: ColumnSelector, width: int
) -> DataFrame:
    """Read the ``width`` selected columns as strings. Compressed files are not split."""
    files = (
        spark.read.format("binaryFile").load(path).select("path", "length").collect()
    )
    bytes_per_task = (
        sum(length for _, length in files) // spark.sparkContext.defaultParallelism + 1
    )
    range_size = min(max(bytes_per_task, MIN_RANGE_BYTES), MAX_RANGE_BYTES)
    ranges = []
    for file, length in files:
        offsets = (
            [0] if file.endswith(_COMPRESSED_SUFFIXES) else range(0, length, range_size)
        )
        uri = arrow_uri(spark, file)
        ranges += [_ByteRange(uri, *bounds) for bounds in pairwise([*offsets, None])]
    if bounded_ranges := [part for part in ranges if part.end]:
        schema = "path string, start long, ends_quoted array<boolean>"
        scan_results = _map_ranges(
            spark, bounded_ranges, _scan_quote_states, schema
        ).collect()
        end_states = {
            (file, start): ends_quoted for file, start, ends_quoted in scan_results
        }
        for index, part in enumerate(ranges):
            if part.end:
                quoted = end_states[part.path, part.start][part.starts_quoted]
                ranges[index + 1] = ranges[index + 1]._replace(starts_quoted=quoted)
    schema = ", ".join(f"column{index} string" for index in range(width))
    return _map_ranges(spark, ranges, partial(_parse_range, choose=choose), schema)


def _map_ranges(
    spark: SparkSession,
    ranges: list[_ByteRange],
    read: Callable[[_ByteRange], Batches],
    schema: str,
) -> DataFrame:
    broadcast_ranges = spark.sparkContext.broadcast(ranges)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield from read(broadcast_ranges.value[index])

    return map_arrow_batches(
        spark.range(len(ranges), numPartitions=max(len(ranges), 1)),
        read_partition,
        schema,
    )


def _open(uri: str) -> BufferedReader:
    fs, path = FileSystem.from_uri(uri)
    opener = (
        fs.open_input_stream
        if uri.endswith(_COMPRESSED_SUFFIXES)
        else fs.open_input_file
    )
    return BufferedReader(opener(path))


def _ends_in_quotes(lines: bytes, starts_quoted: bool) -> bool:
    return not _RECORDS_RE.fullmatch(b'"' * starts_quoted + lines)


def _lines(file: BufferedReader, part: _ByteRange) -> bytes:
    """Read the complete lines that start in a range. The first range includes the header."""
    file.seek(part.start)
    skip_bytes = len(file.readline()) if part.start else 0
    file.seek(part.start)
    return (file.read(part.end and part.end - part.start) + file.readline())[
        skip_bytes:
    ]


def _scan_quote_states(part: _ByteRange) -> Batches:
    with _open(part.path) as file:
        lines = _lines(file, part)
    end_states = [_ends_in_quotes(lines, quoted) for quoted in (False, True)]
    yield pa.record_batch(
        {"path": [part.path], "start": [part.start], "ends_quoted": [end_states]}
    )


def _read_to_record_end(file: BufferedReader, lines: bytes, quoted: bool) -> bytes:
    """Extend ``lines`` by reading from ``file`` until the last record is complete."""
    chunks = [lines]
    while chunks[-1] and (quoted := _ends_in_quotes(chunks[-1], quoted)):
        chunks.append(file.readline())
    return b"".join(chunks)


def _read_records(file: BufferedReader, part: _ByteRange) -> bytes:
    data = _read_to_record_end(file, _lines(file, part), part.starts_quoted)
    return data[_RECORD_RE.match(b'"' + data).end() :] if part.starts_quoted else data


def _parse_range(part: _ByteRange, choose: ColumnSelector) -> Batches:
    read_options = csv.ReadOptions(use_threads=False, block_size=16 << 20)
    parse_options = csv.ParseOptions(newlines_in_values=True)
    with _open(part.path) as file:
        header = _read_to_record_end(file, file.readline(), quoted=False) + b"\n"
    columns = choose(
        csv.read_csv(pa.BufferReader(header), read_options, parse_options).column_names
    )
    convert_options = csv.ConvertOptions(
        include_columns=columns,
        column_types=dict.fromkeys(columns, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
    )
    with _open(part.path) as file:
        is_compressed = part.path.endswith(_COMPRESSED_SUFFIXES)
        prefix = header if part.start else b""
        source = (
            file
            if is_compressed
            else pa.BufferReader(prefix + _read_records(file, part) + b"\n")
        )
        for batch in csv.open_csv(source, read_options, parse_options, convert_options):
            yield batch.rename_columns(
                [f"column{index}" for index in range(len(columns))]
            )
