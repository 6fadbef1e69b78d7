"""Date and time parsers that return null for invalid values and ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.text import matches

# Two-digit years up to and including this value map to the 2000s; higher ones map to the 1900s.
CENTURY_PIVOT = 68


def _parse_two_digit_year_date(
    year: Column, month: Column, day: Column, pivot: int
) -> Column:
    century = F.when(year <= f"{pivot:02d}", "20").otherwise("19")
    return F.concat_ws("-", F.concat(century, year), month, day).try_cast("date")


def parse_month_first(text: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse a date in M/d/yy format."""
    month = F.substring_index(text, "/", 1)
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    date = _parse_two_digit_year_date(F.substring(text, -2, 2), month, day, pivot)
    return F.when(matches(text, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}"), date)


def parse_day_first(text: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse a date in ddMMyy format."""
    day, month, year = (F.substring(text, start, 2) for start in (1, 3, 5))
    return F.when(
        matches(text, "[0-9]{6}"), _parse_two_digit_year_date(year, month, day, pivot)
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd format. Year 0000 is invalid and returns null."""
    return F.when(
        matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def parse_clock_time(text: Column) -> Column:
    """Parse a time in H:mm format and return it as an HH:mm:ss string."""
    is_valid = matches(text, "([01]?[0-9]|2[0-3]):[0-5][0-9]")
    return F.when(is_valid, F.concat(F.lpad(text, 5, "0"), F.lit(":00")))


def correct_century_if_after(date: Column, max_date: Column) -> Column:
    """Subtract 100 years from dates after ``max_date`` to fix misinterpreted two-digit years."""
    return F.when(date > max_date, F.add_months(date, -1200)).otherwise(date)


def to_date_key(date: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)
