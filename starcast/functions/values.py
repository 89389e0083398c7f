"""Parse numbers, dates and lists from dirty strings. Invalid values become null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts alone are too permissive: they accept "4d", "0x1p2", "2016" and "2016-03-07 08:15".
NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def sql_number(value: float) -> str:
    """Format a number as an exact SQL literal. Without the ``D`` suffix, Spark would parse ``3.5`` as a decimal."""
    if isinstance(value, int):
        return str(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def is_finite(number: Column) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def readable_number(text: Column) -> Column:
    """Parse a decimal string as a finite double. A sign, an exponent and surrounding spaces are allowed."""
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & is_finite(number), number)


def readable_date(text: Column) -> Column:
    """Parse a string that is exactly a valid year-month-day date, otherwise return null. Zero padding is optional."""
    return F.when(
        text.rlike(DATE_PATTERN) & ~text.startswith("0000"), text.try_cast("date")
    )


def is_blank(text: Column) -> Column:
    return F.ltrim(text) == ""


def list_length(text: Column, no_entries: str) -> Column:
    """Count the items in a comma-separated list, including empty ones. Return 0 for null or ``no_entries``.

    Counts commas instead of splitting, because a friend list can hold thousands of ids.
    """
    n_commas = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    return F.when(text != no_entries, n_commas + 1).otherwise(0).cast("bigint")
