"""Distributed row numbering. Recovers file order, which Spark does not preserve, without a single-task read."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.scratch import materialize


def file_position() -> Column:
    """Return a sort key that orders the rows of one folder by file name, then by position in the file."""
    position = [F.col("_metadata.file_block_start"), F.monotonically_increasing_id()]
    return F.struct(*_file_name_sort_key(F.col("_metadata.file_name")), *position)


def number_in_file_order(scan: DataFrame, column: str) -> DataFrame:
    """Number the rows of a file scan consecutively from 1, ordered by folder, file name and position in the file."""
    path = F.col("_block.file_path")
    order = [
        F.regexp_replace(path, "/[^/]*$", ""),
        *_file_name_sort_key(F.substring_index(path, "/", -1)),
        "_block",
    ]
    return _number_blocks(
        scan,
        F.struct("_metadata.file_path", "_metadata.file_block_start"),
        order,
        column,
        first=1,
    )


def number_in_sorted_order(
    df: DataFrame, order: Sequence[str], column: str, first: int
) -> DataFrame:
    """Number rows consecutively from ``first``, ascending by ``order``, using a distributed sort."""
    return _number_blocks(
        df.orderBy(*order), F.spark_partition_id(), ["_block"], column, first
    )


def _file_name_sort_key(name: Column) -> list[Column]:
    # Spark only pads part numbers to five digits, so longer ones must be compared numerically.
    part_number = F.when(
        name.startswith("part-"),
        F.split_part(name, F.lit("-"), F.lit(2)).try_cast("int"),
    )
    return [part_number, name]


def _number_blocks(
    df: DataFrame,
    block: Column,
    block_order: Sequence[Column | str],
    column: str,
    first: int,
) -> DataFrame:
    """Number rows within each block, then offset them by the row count of all preceding blocks.

    Row ids are materialized before counting, so task retries cannot make them inconsistent with the counts. The
    window and the broadcast hold one small row per split or partition, less than Spark's own planning metadata.
    """
    indexed = materialize(
        df.withColumns({"_block": block, "_place": F.monotonically_increasing_id()})
    )
    block_stats = indexed.groupBy("_block").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(Window.orderBy(*block_order))
    offsets = block_stats.select(
        "_block", (cumulative_count - F.col("_last") + (first - 1)).alias("_shift")
    )
    row_number = (F.col("_place") + F.col("_shift")).alias(column)
    return indexed.join(F.broadcast(offsets), "_block").select(row_number, *df.columns)
