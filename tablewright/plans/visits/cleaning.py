"""Parse the flat file's text columns into typed values and validate its visit rows."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import first_matching_label
from tablewright.functions.dates import (
    correct_century_if_after,
    parse_clock_time,
    parse_iso_date,
    parse_month_first,
)
from tablewright.functions.numbers import parse_amount, parse_integer
from tablewright.functions.text import blank_to_null, parse_flag
from tablewright.sources.inputs import VISIT_TEXT_COLUMNS

# Sentinel values the file uses for a visit without a server and an unrecorded party size.
NO_SERVER = "N/A"
PARTY_NOT_RECORDED = 99

# Rows missing any of these values are rejected.
REQUIRED_COLUMNS = (
    "restaurant",
    "meal_type",
    "payment_method",
    "ordered_alcohol",
    "visit_date",
)

# Defaults for missing or unparseable numeric values.
DEFAULTS = {
    "party_size": 1,
    "wait_time": 0,
    "food_bill": 0,
    "tip_amount": 0,
    "discount_applied": 0,
    "alcohol_bill": 0,
}

# Rows that match on these columns are duplicates, regardless of their IDs and bill amounts.
VISIT_DEDUP_KEY = (
    "restaurant",
    "customer_name",
    "server_emp_id",
    "visit_date",
    "visit_time",
    "meal_type",
    "party_size",
    "genders",
    "wait_time",
)

_PARSERS = {
    "server_name": lambda text: blank_to_null(text, NO_SERVER),
    "start_date_hired": parse_month_first,
    "end_date_hired": parse_month_first,
    "server_birth_date": parse_month_first,
    "visit_date": lambda text: F.coalesce(
        parse_month_first(text), parse_iso_date(text)
    ),
    "visit_time": parse_clock_time,
    "party_size": parse_integer,
    "wait_time": parse_integer,
    "loyalty_member": lambda text: parse_flag(blank_to_null(text), "true"),
    "ordered_alcohol": lambda text: parse_flag(blank_to_null(text), "yes"),
    "hourly_rate": parse_amount,
    "food_bill": parse_amount,
    "tip_amount": parse_amount,
    "discount_applied": parse_amount,
    "alcohol_bill": parse_amount,
}


def nullify_blanks(raw_df: DataFrame) -> DataFrame:
    """Replace empty strings with null, leaving other values unparsed."""
    return raw_df.withColumns(
        {name: blank_to_null(F.col(name)) for name in VISIT_TEXT_COLUMNS}
    )


def deduplicate_visits(raw_df: DataFrame) -> DataFrame:
    """Return one unparsed row per visit, with its lowest ID and its row count as ``copies``."""
    grouped = nullify_blanks(raw_df).groupBy(*VISIT_DEDUP_KEY)
    deduplicated_df = grouped.agg(
        F.min("visit_id").alias("first_visit_id"), F.count("*").alias("copies")
    )
    return deduplicated_df.select("first_visit_id", *VISIT_DEDUP_KEY, "copies")


@cache
def _parse_column(name: str) -> Column:
    return _PARSERS.get(name, blank_to_null)(F.col(name))


def clean(raw_df: DataFrame) -> DataFrame:
    """Parse the raw columns without trimming or applying defaults. Unparseable values become null."""
    parsed_df = raw_df.withColumns(
        {name: _parse_column(name) for name in VISIT_TEXT_COLUMNS}
    )
    wait_time = F.col("wait_time")
    birth_date = F.col("server_birth_date")
    return parsed_df.withColumns(
        {
            "party_size": F.nullif("party_size", F.lit(PARTY_NOT_RECORDED)),
            "wait_time": F.when(wait_time < 0, 0).otherwise(wait_time),
            "server_birth_date": correct_century_if_after(
                birth_date, F.col("start_date_hired")
            ),
        }
    )


def with_defaults(cleaned_df: DataFrame) -> DataFrame:
    """Fill null numeric values in the cleaned rows with ``DEFAULTS``."""
    return cleaned_df.fillna(DEFAULTS)


def _reject_reason() -> Column:
    return first_matching_label(
        {f"no_{name}": _parse_column(name).isNull() for name in REQUIRED_COLUMNS}
    )


def filter_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows that pass validation, still unparsed."""
    return raw_df.filter(_reject_reason().isNull())


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the first failed check as ``reason``."""
    return raw_df.withColumn("reason", _reject_reason()).filter(
        F.col("reason").isNotNull()
    )
