"""Ingestion jobs for delivered folders: typed scans, quarantine of invalid lines, and line count reconciliation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.keyed import semi_join
from starcast.operators.reports import union_with_label
from starcast.schemas import PAIR_KEY
from starcast.scratch import materialize
from starcast.session import run_concurrently
from starcast.sources import deliveries
from starcast.sources.dataset import (
    BUSINESS_FILE,
    PHOTO_FILE,
    REVIEW_FILE,
    SCORE_FILE,
    TIP_FILE,
    TRAIN_FILE,
    USER_FILE,
)
from starcast.sources.deliveries import ALL_FILES, CSV_FILES, REJECTED_LINE
from starcast.sources.store import Store, StoredTable, StoreVersion
from starcast.sources.tables import Tables

_TABLE_NAMES = {
    USER_FILE: "users",
    BUSINESS_FILE: "businesses",
    REVIEW_FILE: "reviews",
    TIP_FILE: "tips",
    PHOTO_FILE: "photos",
    TRAIN_FILE: "train_pairs",
    SCORE_FILE: "score_pairs",
}
TYPED_TABLES = {
    file_name: StoredTable(name, deliveries.record_schema(file_name))
    for file_name, name in _TABLE_NAMES.items()
}
REJECTS = StoredTable("rejected_lines", REJECTED_LINE)
LOADED_FILES = StoredTable(
    "loaded_files",
    {"folder": "string", "file_name": "string", "n_lines": "bigint"},
    ("folder", "file_name"),
)
QUARANTINE = StoredTable("quarantine", REJECTED_LINE, ("line_no",))


def scan_user_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse delivered user records into typed columns. Fields of the wrong type become null."""
    return deliveries.scan(Tables(spark, tables_dir)["delivery_lines"], USER_FILE).drop(
        "folder"
    )


def scan_business_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse delivered business records into typed columns, including their attribute keys."""
    columns = (
        "name",
        "city",
        "state",
        "stars",
        "review_count",
        "is_open",
        "attribute_keys",
        "categories",
    )
    businesses = deliveries.scan(
        Tables(spark, tables_dir)["delivery_lines"], BUSINESS_FILE
    )
    return businesses.select("line_no", "business_id", *columns)


def scan_activity_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union delivered reviews, tips and photos into one typed table, with the record type in ``kind``."""
    scan = partial(deliveries.scan, Tables(spark, tables_dir)["delivery_lines"])
    dfs_by_kind = {
        "review": scan(REVIEW_FILE).withColumnsRenamed(
            {"review_id": "record_id", "text": "body"}
        ),
        "tip": scan(TIP_FILE).withColumnsRenamed({"text": "body"}),
        "photo": scan(PHOTO_FILE).withColumnsRenamed(
            {"photo_id": "record_id", "caption": "body"}
        ),
    }
    return union_with_label("kind", dfs_by_kind).select(
        "line_no",
        "kind",
        "record_id",
        *PAIR_KEY,
        "stars",
        "useful",
        "funny",
        "cool",
        "likes",
        "label",
        "body"
    )


def scan_pairs_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse delivered training and scoring pairs by column position, ignoring header names."""
    return deliveries.pairs(
        deliveries.validate_lines(
            Tables(spark, tables_dir)["delivery_lines"], CSV_FILES
        )
    )


def quarantine_bad_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert invalid delivered lines into the quarantine table, unchanged and with their rejection reasons."""
    rejected = deliveries.rejected(
        deliveries.validate_lines(Tables(spark, tables_dir)["delivery_lines"])
    )
    return Store.at(spark, output_dir, "quarantine").upsert(QUARANTINE, rejected)


def load_dataset_folders(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered folders into seven typed tables and a rejects table, then reconcile line counts."""
    store = Store.at(spark, output_dir, "loaded-folders")
    load_folders(store, Tables(spark, tables_dir)["delivery_lines"])
    return reconcile_line_counts(store.current())


def load_folders(store: Store, lines: DataFrame) -> None:
    """Load complete folders. Reloading a folder replaces its data and leaves other folders unchanged."""
    count_exprs = [
        F.count_if(F.col("file_name") == file_name) for file_name in ALL_FILES
    ]
    counts_by_file = F.map_from_arrays(F.lit(list(ALL_FILES)), F.array(*count_exprs))
    line_counts = materialize(
        lines.groupBy("folder").agg(counts_by_file.alias("counts"))
    )
    folders = line_counts.select("folder")
    with store.update() as version:
        if not semi_join(version.read(LOADED_FILES), folders, ["folder"]).isEmpty():
            tables = [*TYPED_TABLES.values(), REJECTS]
            run_concurrently(
                store.spark,
                [partial(version.retract, table, folders) for table in tables],
            )
        files = line_counts.select(
            "folder", F.explode("counts").alias("file_name", "n_lines")
        )
        upsert_loaded_files = partial(version.upsert, LOADED_FILES, files)
        run_concurrently(
            store.spark,
            [partial(append_lines, version, lines, ALL_FILES), upsert_loaded_files],
        )


def append_lines(
    version: StoreVersion, lines: DataFrame, file_names: Sequence[str]
) -> None:
    """Validate each line of the given files and append it to its typed table or to the rejects table."""
    validated = deliveries.validate_lines(lines, file_names)
    appends = [
        partial(
            version.append,
            TYPED_TABLES[name],
            deliveries.parse_valid_records(validated, name),
        )
        for name in file_names
    ]
    run_concurrently(
        version.spark,
        [partial(version.append, REJECTS, deliveries.rejected(validated)), *appends],
    )


def reconcile_line_counts(version: StoreVersion) -> DataFrame:
    """Return the received, header, rejected and loaded line counts for each folder and expected file."""
    loaded = union_with_label(
        "file_name",
        {name: version.read(TYPED_TABLES[name]).select("folder") for name in ALL_FILES},
    )
    stored = union_with_label(
        "outcome", {"loaded": loaded, "rejected": version.read(REJECTS)}
    )
    join_key = ["folder", "file_name"]
    counts = stored.groupBy(*join_key).agg(
        F.expr("count_if(outcome = 'rejected') AS n_rejected"),
        F.expr("count_if(outcome = 'loaded') AS n_loaded"),
    )
    has_header = F.col("file_name").isin(*CSV_FILES) & (F.col("n_lines") > 0)
    return (
        version.read(LOADED_FILES)
        .withColumn("n_header", has_header.cast("bigint"))
        .join(counts, join_key, "left")
        .fillna(0)
    )
