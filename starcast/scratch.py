"""Helpers that write intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starcast.filesystem import TemporaryDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured directory for intermediate data. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="starcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for results with no explicit output location."""
    return f"{get_shared_dir(spark)}/starcast-{purpose}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory in shared storage that is deleted when the application exits."""
    return TemporaryDirectory(spark, get_shared_dir(spark), f"starcast-{purpose}").path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


class Scratch:
    """Context manager that materializes intermediate tables for a single step and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: list[TemporaryDirectory] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()

    def materialize(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        temp_dir = TemporaryDirectory(spark, get_shared_dir(spark), "starcast-rows")
        self._folders.append(temp_dir)
        rows.write.mode("append").parquet(temp_dir.path)
        return spark.read.schema(rows.schema).parquet(temp_dir.path)

    def materialize_and_measure(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        observation = Observation()
        observed_df = rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
        return self.materialize(observed_df), observation.get

    def release(self, keep_latest: int = 0) -> None:
        """Delete all materialized tables except the ``keep_latest`` most recent."""
        while len(self._folders) > keep_latest:
            self._folders.pop(0).release()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back. The files remain until the application exits.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives Spark accurate size
    statistics, so a join broadcasts the result only if it is small.
    """
    return Scratch().materialize(rows)


def materialize_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute global aggregates in the same pass."""
    return Scratch().materialize_and_measure(rows, **aggregates)
