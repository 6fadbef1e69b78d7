"""Shared test helpers for building small inputs and comparing results against DuckDB."""

import json
import math
import os
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources.inputs import SCHEMAS


def data_folder(name: str) -> str:
    """Return the path to a folder of input tables under TEST_DATA_DIR."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _to_arrow_table(schema: StructType, rows: Iterable[tuple | Mapping]) -> pa.Table:
    records = [
        (
            dict(row)
            if isinstance(row, Mapping)
            else dict(zip(schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a small DataFrame. Columns missing from a mapping row are set to null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(struct_type, rows), struct_type)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a small DataFrame with the declared schema of an input table."""
    return make_df(spark, SCHEMAS[table_name], rows)


def append_input_file(
    folder: Path, table_name: str, rows: Iterable[tuple | Mapping]
) -> None:
    """Append a Parquet part file to an input table in ``folder``."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        _to_arrow_table(StructType.fromDDL(SCHEMAS[table_name]), rows), part_file
    )


def _order(row: tuple) -> tuple:
    non_float_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), repr(row)


def tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first, selecting ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_tables(tables: Mapping[str, DataFrame]) -> dict[str, list[tuple]]:
    """Collect each table as sorted tuples, keyed by table name."""
    return {name: tuples(df) for name, df in tables.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect shuffle and I/O task metrics for the ``with`` block from the Spark event log."""

    def wait_for_event_log() -> Path:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return next(Path(spark.conf.get("spark.eventLog.dir")).glob("local-*"))

    start_offset = wait_for_event_log().stat().st_size
    totals = Counter()
    yield totals
    with wait_for_event_log().open("rb") as log:
        log.seek(start_offset)
        for line in log:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                metrics = json.loads(line).get("Task Metrics", defaultdict(Counter))
                totals["rows shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals["bytes shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                totals["rows written"] += metrics["Output Metrics"]["Records Written"]
                totals["rows read"] += metrics["Input Metrics"]["Records Read"]


def name_of(function: Callable) -> str:
    """Return a function's name for use as a pytest parameter ID."""
    return function.__name__


def sql_result(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over views of the folder's input tables and return its columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def sql_rows(sql: str, folder: str) -> list[tuple]:
    """Return only the rows from ``sql_result``."""
    return sql_result(sql, folder)[1]


def _same(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-6)
    return type(ours) is type(theirs) and ours == theirs


def assert_matches_sql(
    result_df: DataFrame, sql: str, folder: str, ordered: bool = False
) -> None:
    """Assert that columns and rows match DuckDB's result, including row order if ``ordered``."""
    columns, expected = sql_result(sql, folder)
    assert result_df.columns == columns
    actual = [tuple(row) for row in result_df.collect()]
    if not ordered:
        actual.sort(key=_order)
        expected.sort(key=_order)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
