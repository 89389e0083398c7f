"""Join, deduplication and ranking helpers that stay parallel when keys are skewed."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.values import sql_number

Defaults = Mapping[str, float]

MAX_LISTED_KEYS = 256


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: str = "line_no", **extra_aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``, and add any named per-key aggregates.

    Using an aggregate instead of a window shuffles at most one row per key and task, and also works on
    streaming DataFrames.
    """
    value_columns_sql = ", ".join(name for name in df.columns if name not in key)
    aggregates = [agg.alias(name) for name, agg in extra_aggs.items()]
    latest = df.groupBy(*key).agg(
        F.expr(f"max_by(struct({value_columns_sql}), {order_by}) AS _latest"),
        *aggregates,
    )
    return latest.selectExpr(*key, "_latest.*", *extra_aggs)


def top_k_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so a large group is never sorted in a single task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    defaults: Defaults | None = None,
    found: str | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup``, which must have one row per key.

    Unmatched rows get ``defaults``, or null for columns without a default. Nulls in matched rows are preserved.
    ``found`` names an optional boolean column that indicates whether the row matched.
    """
    value_columns = [name for name in lookup.columns if name not in key]
    joined = _skew_aware_join(
        df, lookup, key, [*value_columns, "true AS _matched"], "left"
    )
    match_flag = [f"_matched IS NOT NULL AS {found}"] if found else []
    return joined.selectExpr(
        *df.columns,
        *match_flag,
        *with_defaults(value_columns, "_matched", defaults or {}),
    )


def with_defaults(
    columns: Iterable[str], marker_col: str, defaults: Defaults
) -> list[str]:
    """Build SQL expressions that select ``columns``, substituting their defaults where ``marker_col`` is null."""
    return [
        (
            f"nvl2({marker_col}, {name}, {sql_number(defaults[name])}) AS {name}"
            if name in defaults
            else name
        )
        for name in columns
    ]


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right``."""
    return _skew_aware_join(left, right, key, [], "left_anti")


def semi_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``."""
    return _skew_aware_join(left, right, key, [], "left_semi")


def build_pushdown_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate that matches every value of ``column`` in ``keys_df`` and can be pushed down to a scan.

    Uses an IN list for up to ``MAX_LISTED_KEYS`` distinct values, and a min/max range otherwise.
    """
    values = [
        value
        for (value,) in keys_df.select(column)
        .distinct()
        .limit(MAX_LISTED_KEYS + 1)
        .collect()
    ]
    if len(values) > MAX_LISTED_KEYS:
        return F.col(column).between(
            *keys_df.agg(F.min(column), F.max(column)).first()
        ) | F.isnull(column)
    return F.col(column).isin(
        [value for value in values if value is not None]
    ) | F.isnull(column)


def semi_join_with_pushdown(
    stored: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run ``semi_join`` with predicate pushdown, for a table whose files are sorted by the key.

    ``keys_df`` is evaluated more than once, so it should be cheap to read.
    """
    return semi_join(
        stored.filter(build_pushdown_filter(keys_df, key[0])), keys_df, key
    )


def _skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    value_exprs: Sequence[str],
    how: str,
) -> DataFrame:
    """Join on null-safe equality, which also lets adaptive query execution split a hot key across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. With plain equality, a
    lookup that was just aggregated by the key keeps its partitioning, and the hot key ends up in one task.
    Null-safe keys partition differently, which forces a separate shuffle of the lookup. That shuffle also
    provides size statistics, so Spark can broadcast the lookup if it is small.
    """
    renamed = lookup.selectExpr(
        *[f"{name} AS _other_{name}" for name in key], *value_exprs
    )
    return df.join(
        renamed, F.expr(" AND ".join(f"{name} <=> _other_{name}" for name in key)), how
    )
