"""Read and write CSV with a header, in the RFC 4180 dialect used by spreadsheets and databases."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablewright.functions.text import matches, quoted
from tablewright.sources.csv_ranges import RECORD_PATTERN, read_in_ranges

# Escape embedded quotes by doubling them. Spark's default escaping corrupts backslashes and NULs.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new folder. Nulls and empty strings both become empty fields."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    multiline: bool = True,
    in_ranges: bool = False,
) -> DataFrame:
    """Read the columns in ``schema`` from a CSV file or folder, resolved by ``match_headings``.

    Empty fields are read as null, and quotes inside unquoted fields are literal. A missing column
    or malformed record fails the job. All files must have the same header.

    Spark can only split a file across tasks if no field contains a line break, so an initial pass
    checks for multiline records. Set ``multiline=False`` to skip it. Use ``in_ranges`` to split
    the input by byte range when it consists of a few very large files with multiline records.
    """
    fields = StructType.fromDDL(schema)
    select_columns = partial(match_headings, fields.names)
    if in_ranges:
        text_df = read_in_ranges(spark, path, select_columns, len(fields))
    else:
        raw_df = _csv_reader(spark).csv(
            path, multiLine=multiline and _has_multiline_record(spark, path)
        )
        text_df = raw_df.select(*map(quoted, select_columns(raw_df.columns)))
    casts = {
        field.name: _parse_column(field)
        for field in fields
        if field.dataType != StringType()
    }
    return text_df.toDF(*fields.names).withColumns(casts)


def read_csv_lines(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read all columns of single-line CSV records as strings, or infer types in an extra pass.

    All files must have the same header.
    """
    return _csv_reader(spark).csv(path, inferSchema=infer_types)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)


def _has_multiline_record(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field."""
    line = F.col("value")
    return (
        not spark.read.text(path)
        .filter(line.contains('"') & ~matches(line, RECORD_PATTERN))
        .isEmpty()
    )


def normalize_heading(heading: str) -> str:
    """Lowercase and remove whitespace and underscores, so ``HighBP`` matches ``high_bp``."""
    return re.sub(r"[\s_]", "", heading).lower()


def match_headings(names: Sequence[str], headings: Sequence[str]) -> list[str]:
    """Resolve each name to exactly one heading, preferring an exact match to a normalized one."""
    resolved = []
    for name in names:
        normalized_matches = [
            h for h in headings if normalize_heading(h) == normalize_heading(name)
        ]
        candidates = [h for h in normalized_matches if h == name] or normalized_matches
        if len(candidates) != 1:
            raise ValueError(
                f"Expected one heading for {name!r}, but found {len(candidates)}."
            )
        resolved += candidates
    return resolved


def _parse_column(field: StructField) -> Column:
    raw_value = F.col(quoted(field.name))
    parse_error = F.raise_error(F.concat(F.lit(f"MALFORMED {field.name}: "), raw_value))
    return F.coalesce(
        raw_value.try_cast(field.dataType), F.when(raw_value.isNotNull(), parse_error)
    )
