"""Skew-resistant joins and aggregations for data where one key accounts for a large fraction of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.arrays import ROW_OVERHEAD
from starcast.scratch import Scratch

MAX_HOT_KEYS = 4096
MAX_BROADCAST_IDS = 2_000_000
# Practical limit on shuffle partitions. Above it, each task processes several groups sequentially.
MAX_TASKS = 200_000
# Bundles are hash-partitioned, so they must be small to keep tasks balanced.
BUNDLES_PER_TASK = 32


def hash_partition_id(n_partitions: Column | int, *cols: Column | str) -> Column:
    """Hash ``cols`` uniformly into ``n_partitions``. The result is deterministic, so task retries are safe."""
    return F.pmod(F.xxhash64(*cols), F.lit(n_partitions))


def explode_partition_ids(n_partitions: Column | int) -> Column:
    """Replicate each row once per partition id in ``0 .. n_partitions - 1``."""
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(n_partitions).cast("long") - 1)
    )


def repartition_by_index(df: DataFrame, index_col: str, n_partitions: int) -> DataFrame:
    """Create one partition per value of a zero-based ``int`` column, avoiding the collisions of hash partitioning."""
    return df.repartitionById(min(max(n_partitions, 1), MAX_TASKS), index_col)


def join_groups(df: DataFrame, groups: DataFrame, key: str, size_col: str) -> DataFrame:
    """Inner join ``df`` to ``groups`` on a possibly skewed key.

    ``groups`` must be materialized, with one fixed-width row per key and that key's row count in ``df`` as
    ``size_col``. The ``MAX_HOT_KEYS`` largest groups are broadcast, so their rows are not shuffled. No other key
    can account for more than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    hot_groups = F.broadcast(groups.orderBy(F.desc(size_col), key).limit(MAX_HOT_KEYS))
    return df.join(hot_groups, key).unionByName(
        df.join(hot_groups, key, "left_anti").join(groups, key)
    )


def prepare_id_lookup(ids: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize and count a column of integer ids for filtering a wide table with a semi or anti join.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast to avoid shuffling the wide table. Above that, both sides shuffle.
    """
    materialized, metrics = scratch.materialize_and_measure(ids, n_ids=F.count("*"))
    return (
        F.broadcast(materialized)
        if metrics["n_ids"] <= MAX_BROADCAST_IDS
        else materialized
    )


def estimate_row_bytes() -> Column:
    """Estimate a row's size in a task as the byte length of ``text`` plus a fixed overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD


def count_duplicates(df: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``n_rows``.

    A first pass over ``key`` alone finds duplicate values, including null, so only their rows are shuffled.
    """
    key_hash = F.xxhash64(key)
    unit_counts = df.withColumn("n_rows", F.lit(1).cast("long"))
    dup_keys = prepare_id_lookup(
        df.groupBy(key_hash.alias("repeated"))
        .count()
        .filter("count > 1")
        .drop("count"),
        scratch,
    )
    if dup_keys.isEmpty():
        return unit_counts
    join_condition = key_hash == F.col("repeated")
    dup_counts = (
        df.join(dup_keys, join_condition, "left_semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("n_rows"))
    )
    return unit_counts.join(dup_keys, join_condition, "left_anti").unionByName(
        dup_counts
    )


def bundle_duplicates(df: DataFrame, key: str, task_bytes: int) -> DataFrame:
    """Collapse duplicates into numbered bundles of ``n_rows`` rows, each a small fraction of ``task_bytes``.

    ``bundle`` acts as a salt: without it, millions of copies of a row would all hash to the same partition.
    """
    n_bundles = F.least(
        "n_rows",
        F.ceil(
            F.col("n_rows") * estimate_row_bytes() / (task_bytes / BUNDLES_PER_TASK)
        ),
    )
    bundles = count_duplicates(df, key, Scratch()).withColumn(
        "bundle", explode_partition_ids(n_bundles)
    )
    return bundles.withColumn(
        "n_rows", F.call_function("div", F.col("n_rows") + F.col("bundle"), n_bundles)
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt: str,
    **aggs: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to each row, each specified as (``F.sum``, ``F.min`` or ``F.max``, value).

    Rows are pre-aggregated by ``keys`` and ``salt``, so a group's final task receives only one subtotal per salt.
    """
    subtotals = df.groupBy(*keys, salt).agg(
        *[agg_func(value).alias(name) for name, (agg_func, value) in aggs.items()]
    )
    window = Window.partitionBy(*keys)
    totals = subtotals.withColumns(
        {
            name: agg_func(F.col(name)).over(window)
            for name, (agg_func, _) in aggs.items()
        }
    )
    return df.join(totals, [*keys, salt])
