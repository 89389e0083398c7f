"""Streaming ingestion of delivered JSON lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.operators.reports import union_with_label
from starcast.plans.deliveries import REJECTS, TYPED_TABLES, append_lines
from starcast.sources.deliveries import JSON_FILES, LINEAGE_COLUMNS
from starcast.sources.store import Store, StoreVersion
from starcast.sources.tables import Tables
from starcast.streaming.sink import read_once, start_store_sink


def start_ingest(
    lines_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Ingest each line exactly once by committing a batch's five typed tables and its rejects atomically."""

    def write_batch(version: StoreVersion, batch: DataFrame) -> None:
        with read_once(batch):
            append_lines(version, batch, JSON_FILES)

    return start_store_sink(
        store,
        lines_df.filter(F.col("file_name").isin(*JSON_FILES)),
        write_batch,
        interval,
    )


def stream_ingest_deliveries(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each delivered JSON line to its typed table or to quarantine, and summarize the stored lines."""
    store = Store.at(spark, output_dir, "ingest-stream")
    start_ingest(
        Tables(spark, tables_dir).stream("delivery_lines"), store
    ).awaitTermination()
    return summarize_ingest_outcomes(store.current())


def summarize_ingest_outcomes(version: StoreVersion) -> DataFrame:
    """Return the count and line number range of the stored lines per folder, file and outcome."""
    loaded_df = union_with_label(
        "file_name",
        {
            name: version.read(TYPED_TABLES[name]).select(*LINEAGE_COLUMNS)
            for name in JSON_FILES
        },
    )
    return (
        loaded_df.unionByName(version.read(REJECTS), allowMissingColumns=True)
        .groupBy(
            "folder",
            "file_name",
            F.coalesce("reason", F.lit("loaded")).alias("outcome"),
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )
