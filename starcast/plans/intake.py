"""Jobs that ingest raw files into the directory of Parquet tables that all other jobs read."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.keyed import join_lookup, semi_join_with_pushdown
from starcast.operators.reports import union_with_label
from starcast.scratch import materialize
from starcast.session import run_concurrently
from starcast.sources.csv_input import read_predictions
from starcast.sources.dataset import JSON_TABLES, DatasetFolder, DatasetLayout
from starcast.sources.deliveries import (
    FILE_KEY,
    read_delivered_folders,
    fail_on_modified_files,
)
from starcast.sources.tables import Tables

DATASET_TABLES = (*JSON_TABLES, "train_pairs", "score_pairs")


def convert_dataset(
    spark: SparkSession,
    dataset_dir: str,
    scoring_file: str,
    tables_dir: str,
    layout: DatasetLayout = DatasetLayout(),
) -> None:
    """Parse a dataset folder and a scoring file once and write them as seven new tables."""
    dataset = DatasetFolder(spark, dataset_dir, scoring_file, layout)
    tables = Tables(spark, tables_dir)

    def convert_table(name: str) -> None:
        tables.create(name, dataset.as_table(name))

    run_concurrently(spark, [partial(convert_table, name) for name in DATASET_TABLES])


def count_table_rows(tables: Tables) -> DataFrame:
    """Return the row count of each table in a converted dataset."""
    return union_with_label(
        "table_name",
        {
            name: tables[name].agg(F.count("*").alias("n_rows"))
            for name in DATASET_TABLES
        },
    )


def convert_predictions(
    spark: SparkSession, prediction_file: str, tables_dir: str
) -> None:
    """Load a prediction file into the ``outside_scores`` table, which the evaluation and blending jobs read."""
    Tables(spark, tables_dir).create(
        "outside_scores", read_predictions(spark, prediction_file)
    )


def receive_folders(
    spark: SparkSession, folders: Sequence[str], tables_dir: str
) -> None:
    """Atomically append delivered folders to ``delivery_lines``, numbering new lines after all existing ones.

    Previously ingested files are loaded incrementally: only new lines are appended. Raises
    ``DeliveryModifiedError`` if lines that were already ingested have changed.
    """
    tables = Tables(spark, tables_dir)
    if "delivery_lines" not in tables:
        tables.add_delivered_lines(read_delivered_folders(spark, folders))
        return
    existing_df = tables["delivery_lines"]
    checksum = F.sum(F.xxhash64("raw_line").cast("decimal(38, 0)"))
    [last_line_no] = existing_df.agg(F.max("line_no")).first()
    lines_df = read_delivered_folders(spark, folders, last_line_no or 0)
    files_df = materialize(
        lines_df.groupBy(*FILE_KEY).agg(F.min("line_no").alias("first_no"))
    )
    ingested_stats_df = (
        semi_join_with_pushdown(existing_df, files_df, FILE_KEY)
        .groupBy(*FILE_KEY)
        .agg(F.count("*").alias("n_known"), checksum.alias("was"))
    )
    lines_df = join_lookup(
        lines_df,
        materialize(join_lookup(files_df, ingested_stats_df, FILE_KEY, {"n_known": 0})),
        FILE_KEY,
    )
    is_new = F.expr("line_no >= first_no + n_known")
    fail_on_modified_files(
        lines_df.filter(~is_new)
        .groupBy(*FILE_KEY, "was")
        .agg(checksum.alias("now"))
        .filter("now <> was")
    )
    if not lines_df.filter(is_new).isEmpty():
        tables.add_delivered_lines(lines_df.filter(is_new))
