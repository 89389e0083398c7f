"""Deterministic shuffling into shards with equal row counts, using only DataFrame functions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.numbering import number_in_sorted_order

ROUNDS = 8


def permute_index(index: Column, n_rows: int, seed: int) -> Column:
    """Map ``index`` through a seeded permutation of ``0 .. n_rows - 1``.

    A Feistel network permutes the cells of the smallest near-square grid that holds all rows. Cycle walking
    re-encrypts out-of-range results until they are in range. Each padding cell is visited at most once, so the
    iterations are bounded by the number of padding cells, which is less than the square root of ``n_rows``.
    """
    height = math.isqrt(max(n_rows, 1) - 1) + 1
    width = max(-(-n_rows // height), 1)

    def feistel_round(cell: Column, round_no: Column) -> Column:
        left = F.call_function("div", cell, F.lit(width))
        right = cell % width
        return (
            right * height
            + (left + F.pmod(F.xxhash64(F.lit(seed), round_no, right), F.lit(height)))
            % height
        )

    def encrypt(cell: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), cell, feistel_round)

    def cycle_walk(cell: Column, _: Column) -> Column:
        return F.when(cell < n_rows, cell).otherwise(encrypt(cell))

    permuted = encrypt(index.cast("long"))
    padding_cells = F.array_repeat(F.lit(0), height * width - n_rows)
    return F.when(permuted < n_rows, permuted).otherwise(
        F.aggregate(padding_cells, permuted, cycle_walk)
    )


def assign_shards(
    df: DataFrame, n_shards: int, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard. Shard sizes differ by at most 1.

    Rows are numbered by a distributed sort on ``order``, with nulls first and ties broken by a row hash, so the
    result depends on the data and the seed but not on the partitioning. Duplicate rows get distinct positions.
    Existing ``shard`` and ``slot`` columns are replaced and all others are preserved. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    df = df.drop("shard", "slot")
    row = F.struct("*")
    sortable = df.select(
        F.struct(*order).alias("key"),
        F.xxhash64(row.cast("string")).alias("tie"),
        row.alias("row"),
    )
    # Duplicate rows are interchangeable, so any salt can safely spread them across the sort's range partitions.
    salted = sortable.withColumn("copy", F.spark_partition_id())
    numbered = number_in_sorted_order(salted, ["key", "tie", "copy"], "number", first=0)
    permuted = numbered.select(
        "row", permute_index(F.col("number"), numbered.count(), seed).alias("position")
    )
    shard = (F.col("position") % n_shards).cast("int")
    slot = F.call_function("div", F.col("position"), F.lit(n_shards))
    return permuted.select("row.*", shard.alias("shard"), slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. Each shard's files hold ascending slot ranges."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
