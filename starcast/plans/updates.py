"""Jobs that incrementally update stored profiles, activity aggregates and features from delivered folders.

If its store is new, each job runs an initial load from the raw history before merging the delivered lines. Later
runs on the same ``output_dir`` only merge. A merge writes only the changed rows and commits them atomically,
so it is safe to interrupt or rerun, and folders can be processed in any order.
"""

import datetime
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import activity, features, incremental, profiles
from starcast.operators.features import Lookups
from starcast.operators.incremental import PROFILE_HISTORY_SCHEMA, mark_as_initial_load
from starcast.operators.keyed import join_lookup, build_pushdown_filter
from starcast.plans.deliveries import QUARANTINE
from starcast.schemas import (
    BUSINESS_FEATURES,
    BUSINESS_KEY,
    FEATURES,
    LINE,
    LINE_KEY,
    PAIR_KEY,
    USER_FEATURES,
    USER_KEY,
)
from starcast.scratch import materialize
from starcast.session import run_concurrently
from starcast.sources import deliveries
from starcast.sources.dataset import (
    BUSINESS_FILE,
    PHOTO_FILE,
    REVIEW_FILE,
    TIP_FILE,
    USER_FILE,
)
from starcast.sources.store import Store, StoredTable, StoreVersion
from starcast.sources.tables import Tables

USER_PROFILES = StoredTable(
    "user_profiles",
    {"user_id": "string"} | USER_FEATURES | PROFILE_HISTORY_SCHEMA,
    USER_KEY,
)
BUSINESS_PROFILES = StoredTable(
    "business_profiles",
    {"business_id": "string"} | BUSINESS_FEATURES | PROFILE_HISTORY_SCHEMA,
    BUSINESS_KEY,
)
PAIR_TOTALS = StoredTable("pair_totals", activity.PAIR_TOTALS_SCHEMA, PAIR_KEY)
LABEL_TOTALS = StoredTable(
    "label_totals", activity.LABEL_TOTALS_SCHEMA, activity.LABEL_KEY
)
FEATURE_TABLE = StoredTable(
    "features", LINE | FEATURES | {"touched": "boolean"}, LINE_KEY
)
MERGED_FILES = StoredTable(
    "merged_files",
    {
        "folder": "string",
        "file_name": "string",
        "n_lines": "bigint",
        "last_line_no": "bigint",
    },
    deliveries.FILE_KEY,
)

# Each function merges validated lines into one table of a store version and returns the changed lookup rows.
MergeFunctions = Sequence[Callable[[StoreVersion, DataFrame], DataFrame]]


def upsert_user_profiles(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = profiles.DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert delivered user records into the stored profiles. ``outcome`` holds each user's merge result."""
    raw_tables = Tables(spark, tables_dir)
    store = Store.at(spark, output_dir, "user-profiles")
    if not store.current().has(USER_PROFILES):
        with store.update() as version:
            _pin_as_of(version, as_of)
            version.replace(
                USER_PROFILES,
                mark_as_initial_load(features.user_lookup(raw_tables, as_of)),
            )
    with store.update() as version:
        _merge_new_lines(
            version, raw_tables, [USER_FILE], [partial(_merge_users, as_of=as_of)]
        )
    return version.read(USER_PROFILES).drop("line_no")


def upsert_business_profiles(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered business records into the stored profiles. ``outcome`` holds each business's merge result."""
    raw_tables = Tables(spark, tables_dir)
    store = Store.at(spark, output_dir, "business-profiles")
    if not store.current().has(BUSINESS_PROFILES):
        store.replace(
            BUSINESS_PROFILES,
            mark_as_initial_load(features.business_lookup(raw_tables)),
        )
    with store.update() as version:
        _merge_new_lines(version, raw_tables, [BUSINESS_FILE], [_merge_businesses])
    return version.read(BUSINESS_PROFILES).drop("line_no")


def merge_pair_activity(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered reviews and tips into the stored per-pair aggregates without rescanning the history."""
    raw_tables = Tables(spark, tables_dir)
    store = Store.at(spark, output_dir, "pair-activity")
    if not store.current().has(PAIR_TOTALS):
        store.replace(
            PAIR_TOTALS, activity.pair_totals(raw_tables["reviews"], raw_tables["tips"])
        )
    with store.update() as version:
        _merge_new_lines(version, raw_tables, [REVIEW_FILE, TIP_FILE], [_merge_pairs])
    return activity.pair_features(version.read(PAIR_TOTALS))


def refresh_feature_table(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = profiles.DEFAULT_AS_OF,
) -> DataFrame:
    """Update the stored feature rows affected by delivered records and mark them as ``touched``."""
    raw_tables = Tables(spark, tables_dir)
    store = Store.at(spark, output_dir, "feature-table")
    if not store.current().has(FEATURE_TABLE):
        _create_feature_table(store, raw_tables, as_of)
    with store.update() as version:
        merges = [
            partial(_merge_users, as_of=as_of),
            _merge_businesses,
            _merge_photos,
            _merge_pairs,
        ]
        changed_lookups = Lookups(
            *_merge_new_lines(version, raw_tables, deliveries.JSON_FILES, merges)
        )
        updated_df = incremental.update_affected_features(
            version.read(FEATURE_TABLE), changed_lookups
        )
        version.upsert(FEATURE_TABLE, updated_df.withColumn("touched", F.lit(True)))
    return version.read(FEATURE_TABLE)


def _create_feature_table(
    store: Store, raw_tables: Tables, as_of: datetime.date
) -> None:
    """Write the initial feature table and the lookup tables that later merges depend on."""
    initial_loads = [
        (USER_PROFILES, mark_as_initial_load(features.user_lookup(raw_tables, as_of))),
        (BUSINESS_PROFILES, mark_as_initial_load(features.business_lookup(raw_tables))),
        (LABEL_TOTALS, activity.label_totals(raw_tables["photos"])),
        (PAIR_TOTALS, activity.pair_totals(raw_tables["reviews"], raw_tables["tips"])),
    ]
    with store.update() as version:
        _pin_as_of(version, as_of)
        writes = [partial(version.replace, table, df) for table, df in initial_loads]
        users_df, businesses_df, label_totals_df, pair_totals_df = run_concurrently(
            store.spark, writes
        )
        lookups = Lookups(
            users=users_df.drop(*PROFILE_HISTORY_SCHEMA),
            businesses=businesses_df.drop(*PROFILE_HISTORY_SCHEMA),
            photos=activity.photo_features(label_totals_df),
            pairs=activity.pair_features(pair_totals_df),
        )
        features_df = features.attach_features(
            features.cast_pairs(raw_tables["train_pairs"]), lookups
        )
        version.replace(FEATURE_TABLE, features_df.withColumn("touched", F.lit(False)))


def _pin_as_of(version: StoreVersion, as_of: datetime.date) -> None:
    """Record ``as_of`` on first use and reject later changes, so all account ages share one reference date."""
    pinned_as_of = version.notes.setdefault("as_of", as_of.isoformat())
    if pinned_as_of != as_of.isoformat():
        raise ValueError(
            f"The profiles in {version.root} are as of {pinned_as_of}, not {as_of}."
        )


def _merge_new_lines(
    version: StoreVersion,
    raw_tables: Tables,
    file_names: Sequence[str],
    merges: MergeFunctions,
) -> list[DataFrame]:
    """Apply the merge functions to unprocessed lines and return the rows that each one changed.

    Each file's line count and high-water mark are committed with the tables, so no line is double-counted or reparsed.
    Files are append-only: a change in the number of already processed lines raises ``DeliveryModifiedError``.
    """
    delivered_df = raw_tables["delivery_lines"].filter(
        F.col("file_name").isin(*file_names)
    )
    lines_df = join_lookup(
        delivered_df, version.read(MERGED_FILES), MERGED_FILES.key, {"n_lines": 0}
    )
    is_new = F.expr("last_line_no IS NULL OR line_no > last_line_no")
    aggregates = [
        F.count("*").alias("n_now"),
        F.count_if(is_new).alias("n_new"),
        F.max("line_no").alias("last_line_no"),
    ]
    file_stats_df = materialize(
        lines_df.groupBy(*MERGED_FILES.key, "n_lines").agg(*aggregates)
    )
    deliveries.fail_on_modified_files(file_stats_df.filter("n_lines + n_new <> n_now"))
    pending_files_df = file_stats_df.filter("n_new > 0").withColumn(
        "n_lines", F.col("n_now")
    )
    judged = deliveries.validate_lines(
        lines_df.filter(is_new & build_pushdown_filter(pending_files_df, "folder")),
        file_names,
    )
    audit_writes = [
        partial(version.upsert, QUARANTINE, deliveries.rejected(judged)),
        partial(version.upsert, MERGED_FILES, pending_files_df),
    ]
    results = run_concurrently(
        version.spark,
        [*[partial(merge, version, judged) for merge in merges], *audit_writes],
    )
    return results[: len(merges)]


def _merge_users(
    version: StoreVersion, judged: DataFrame, as_of: datetime.date
) -> DataFrame:
    _pin_as_of(version, as_of)
    return _upsert_latest_profiles(
        version,
        USER_PROFILES,
        profiles.user_profiles(
            deliveries.parse_valid_records(judged, USER_FILE), as_of
        ),
    )


def _merge_businesses(version: StoreVersion, judged: DataFrame) -> DataFrame:
    delivered_df = profiles.business_profiles(
        deliveries.parse_valid_records(judged, BUSINESS_FILE)
    )
    return _upsert_latest_profiles(version, BUSINESS_PROFILES, delivered_df)


def _merge_pairs(version: StoreVersion, judged: DataFrame) -> DataFrame:
    new_totals_df = activity.pair_totals(
        deliveries.parse_valid_records(judged, REVIEW_FILE),
        deliveries.parse_valid_records(judged, TIP_FILE),
    )
    return activity.pair_features(
        _upsert_running_totals(version, PAIR_TOTALS, new_totals_df)
    )


def _merge_photos(version: StoreVersion, judged: DataFrame) -> DataFrame:
    changed_df = _upsert_running_totals(
        version,
        LABEL_TOTALS,
        activity.label_totals(deliveries.parse_valid_records(judged, PHOTO_FILE)),
    )
    return incremental.recompute_photo_features(version.read(LABEL_TOTALS), changed_df)


def _upsert_latest_profiles(
    version: StoreVersion, table: StoredTable, delivered_df: DataFrame
) -> DataFrame:
    return version.upsert(
        table,
        incremental.get_profile_upserts(
            version.read(table), materialize(delivered_df), table.key
        ),
    )


def _upsert_running_totals(
    version: StoreVersion, table: StoredTable, new_totals_df: DataFrame
) -> DataFrame:
    return version.upsert(
        table,
        incremental.merge_totals(
            version.read(table), materialize(new_totals_df), table.key
        ),
    )
