"""Reports with a fixed set of rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_summary_report(
    df: DataFrame, row_specs: Sequence[Mapping[str, Column | str | int]]
) -> DataFrame:
    """Return one row per entry of ``row_specs``, whose values are constants or aggregates over all of ``df``.

    The input is scanned once and only partial aggregates are shuffled. Empty input still produces every row.
    """
    structs = [F.struct(*map(F.lit, spec.values())) for spec in row_specs]
    return (
        df.groupBy()
        .agg(F.array(*structs).alias("_lines"))
        .select(F.inline("_lines"))
        .toDF(*row_specs[0])
    )


def mark_best(report: DataFrame, error: Column, tie_break: str) -> DataFrame:
    """Flag the row with the lowest error in a fixed-size report as ``is_best``."""
    rank = F.row_number().over(Window.orderBy(error.asc_nulls_last(), tie_break))
    return report.withColumn("is_best", rank == 1).sortWithinPartitions(tie_break)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs`` by name, prepending ``label_col`` to identify each row's source. Missing columns are null."""
    labelled = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def with_run_metrics(df: DataFrame, **metrics: float | None) -> DataFrame:
    """Attach run metrics as metadata on the ``line_no`` column. Parquet preserves this metadata."""
    return df.withMetadata("line_no", {"figures": metrics})


def figures(df: DataFrame) -> dict:
    """Return the run metrics stored in column metadata, such as the number of excluded training rows."""
    return {
        name: value
        for field in df.schema
        for name, value in field.metadata.get("figures", {}).items()
    }
