"""Strict number parsing, exact ratios and currency formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from tablewright.functions.text import matches

INTEGER_PATTERN = "-?[0-9]{1,9}"
AMOUNT_PATTERN = "-?[0-9]{1,15}([.][0-9]{1,4})?"


def parse_integer(text: Column) -> Column:
    """Strictly parse an integer. Input that needs a lenient cast, such as `` 4``, returns null."""
    return F.when(matches(text, INTEGER_PATTERN), text).cast("int")


def parse_amount(text: Column) -> Column:
    """A plain decimal that fits decimal(19,4) without rounding. ``NA`` or ``$12.5`` is null."""
    return F.when(matches(text, AMOUNT_PATTERN), text).cast("decimal(19,4)")


def try_cast_number(value: Column, dtype: DataType) -> Column:
    """Cast a string or number to ``dtype``. Integer types map ``40.0`` to 40, ``1.9`` to null."""
    number = value.try_cast("double")
    if not isinstance(dtype, IntegralType):
        return number.try_cast(dtype)
    return F.when(
        number % 1 == 0, F.coalesce(value.try_cast(dtype), number.try_cast(dtype))
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark sorts NaN above every number."""
    return F.when(F.abs(value) < float("inf"), value)


def ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide integers or decimals exactly and round half up. Division by zero returns null.

    Decimal division already rounds its result, so rounding again can cause a double-rounding
    error. Truncating to ``scale + 1`` decimal places before rounding avoids this.
    """
    scale_factor = F.lit(10 ** (scale + 1)).cast(f"decimal({scale + 2},0)")
    truncated = F.call_function(
        "div", numerator * scale_factor, F.nullifzero(denominator)
    )
    return F.round(truncated / scale_factor, scale)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return ratio(part * 100, total, 1).cast("decimal(12,1)")


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the value down to the nearest multiple of ``step``."""
    floored = F.floor(value)
    return floored - F.pmod(floored, F.lit(step))


def format_currency(amount: Column) -> Column:
    """Format an amount as ``$1,234.50`` or ``-$1,234.50``."""
    rounded = F.round(amount, 2)
    return F.concat(
        F.when(rounded < 0, "-$").otherwise("$"), F.format_number(F.abs(rounded), 2)
    )
