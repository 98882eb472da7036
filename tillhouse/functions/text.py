"""String normalization and numeric parsing. Trimming removes only U+0020 spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    initcap,
    lower,
    regexp_replace,
    trim,
    upper,
    when,
)

INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def title_cased(text: Column) -> Column:
    """Trim the string and convert each space-separated word to title case."""
    return initcap(trim(text))


def lower_cased(text: Column) -> Column:
    """Trim and lowercase the string."""
    return lower(trim(text))


def casefold(text: Column) -> Column:
    """Trim and case-fold the string so that case variants such as ß, ẞ and SS compare equal.

    The trim goes between the case conversions because Spark would optimize away the inner one if they were adjacent.
    """
    return upper(trim(lower(text)))


def trim_or_default(text: Column, default: str) -> Column:
    """Return the trimmed string, or `default` if it is empty or null."""
    return when(trim(text) != "", trim(text)).otherwise(default)


def read_integer(text: Column) -> Column:
    """Parse a 32-bit integer, returning null for invalid input."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def read_number(text: Column) -> Column:
    """Parse a decimal string as a double, or null if invalid. A plain cast would also accept `NaN`, `inf` and `5d`."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def number_text(number: Column) -> Column:
    """Format a double as the shortest string with at least one decimal place and no scientific notation."""
    text = number.cast("string")
    fixed_point = format_string("%.30f", number)
    return when(
        text.contains("E"), regexp_replace(fixed_point, r"(\.\d+?)0*\z", "$1")
    ).otherwise(text)
