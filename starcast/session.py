"""Helpers for building a SparkSession, running actions concurrently and creating small literal DataFrames."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.schemas import Schema, to_ddl

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with adaptive query execution, which the joins rely on to handle skewed keys."""
    defaults = {
        "spark.app.name": "starcast",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column makes wide plans several times slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    return SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions on up to ``max_workers`` threads and return their results in input order.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for any config keys that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(
    spark: SparkSession, n_rows: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Choose a partition count for repeatedly scanned data: one per core, subject to partition size limits."""
    target_parallelism = min(
        math.ceil(n_rows / min_rows_per_task), spark.sparkContext.defaultParallelism
    )
    return max(target_parallelism, math.ceil(n_rows / max_rows_per_task), 1)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Build a small DataFrame, such as a report, from literals so that evaluating it starts no Python worker."""
    records = F.array(*[F.struct(*[F.lit(value) for value in row]) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(records.cast(f"array<struct<{to_ddl(schema)}>>"))
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it are optimized away."""
    return create_literal_df(spark, [], schema).limit(0)
