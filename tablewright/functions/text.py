"""Predicates and conversions for raw string columns."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def blank_to_null(text: Column, *sentinels: str) -> Column:
    """Replace empty strings and missing-value ``sentinels`` with null."""
    return F.when(~text.isin("", *sentinels), text)


def matches(text: Column, pattern: str) -> Column:
    """Check that the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def has_prefix(text: Column, prefix: str) -> Column:
    """Check that the string starts with the literal ``prefix`` (ASCII case-insensitive)."""
    return text.rlike(rf"\A(?i:{re.escape(prefix)})")


def parse_flag(text: Column, true_value: str) -> Column:
    """Return whether the string equals ``true_value`` (ASCII case-insensitive). Preserves nulls."""
    return matches(text, f"(?i:{re.escape(true_value)})")
