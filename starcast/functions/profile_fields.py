"""Profile fields derived from individual user and business records."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.values import list_length
from starcast.schemas import COMPLIMENTS

DAYS_PER_YEAR = 365.25


def stars_or_zero(stars: Column) -> Column:
    """Fill null stars with 0, which distinguishes an existing unrated profile from the cold-start default."""
    return F.coalesce(stars, F.lit(0.0))


def attribute_keys(attributes: Column) -> Column:
    """Return the distinct top-level keys in ascending order. A map parsed from JSON may contain duplicate keys."""
    return F.sort_array(F.array_distinct(F.map_keys(attributes)))


def attribute_count(keys: Column) -> Column:
    return F.coalesce(F.array_size(keys), F.lit(0)).cast("bigint")


def category_count(categories: Column) -> Column:
    """Count categories. Business records encode an empty list as an empty string."""
    return list_length(categories, no_entries="")


def entry_count(entries: Column) -> Column:
    """Count friends or award years. User records encode an empty list as ``None``, so an empty string counts as 1."""
    return list_length(entries, no_entries="None")


def compliment_mean() -> Column:
    """Return the mean of a user record's compliment counts, treating nulls as 0."""
    sum_expr = " + ".join(f"coalesce({name}, 0D)" for name in COMPLIMENTS)
    return F.expr(sum_expr) / len(COMPLIMENTS)


def membership_years(signup_date: Column, as_of: datetime.date) -> Column:
    return (
        F.datediff(F.lit(as_of.isoformat()).cast("date"), signup_date) / DAYS_PER_YEAR
    )
