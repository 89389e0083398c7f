"""Streaming jobs that maintain profiles and activity aggregates. Their final tables match the batch jobs' output."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.values import finite_or_null, readable_date
from starcast.operators import activity, profiles
from starcast.operators.incremental import merge_totals, recompute_photo_features
from starcast.schemas import (
    BUSINESS_KEY,
    LINE,
    PAIR,
    PAIR_KEY,
    PHOTO_FEATURES,
    REVIEW,
    REVIEW_FEATURES,
    TIP_FEATURES,
    USER_FEATURES,
    USER_KEY,
)
from starcast.sources.store import Store, StoredTable, StoreVersion
from starcast.sources.tables import Tables
from starcast.streaming.sink import read_once, start_store_sink

_BUSINESS_MONTH = {"business_id": "string", "month_start": "date"}

USER_PROFILES = StoredTable(
    "user_profiles", {"user_id": "string"} | LINE | USER_FEATURES, USER_KEY
)
PAIR_ACTIVITY = StoredTable(
    "pair_activity",
    PAIR | {"n_reviews": "bigint"} | REVIEW_FEATURES | TIP_FEATURES,
    PAIR_KEY,
)
LABEL_TOTALS = StoredTable(
    "label_totals", activity.LABEL_TOTALS_SCHEMA, activity.LABEL_KEY
)
PHOTO_STATS = StoredTable(
    "photo_stats", {"business_id": "string"} | PHOTO_FEATURES, BUSINESS_KEY
)
UNDATED_REVIEWS = StoredTable("undated_reviews", REVIEW)
MONTH_TOTALS = StoredTable(
    "month_totals",
    _BUSINESS_MONTH
    | {"n_reviews": "bigint", "sum_stars": "double", "n_stars": "bigint"},
    tuple(_BUSINESS_MONTH),
)


def start_user_profiles(
    records_df: DataFrame,
    store: Store,
    as_of: datetime.date = profiles.DEFAULT_AS_OF,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert user profiles. State keeps the highest ``line_no`` per user, so older records arriving late are ignored."""
    updates_df = profiles.user_profiles(profiles.cast_users(records_df), as_of)
    return start_store_sink(
        store,
        updates_df,
        lambda version, batch: version.upsert(USER_PROFILES, batch),
        interval,
    )


def start_pair_activity(
    reviews_df: DataFrame, tips_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Aggregate reviews and tips into one row of totals per pair, so neither stream has to wait for the other."""
    updates_df = activity.pair_features(activity.pair_totals(reviews_df, tips_df))
    return start_store_sink(
        store,
        updates_df,
        lambda version, batch: version.upsert(PAIR_ACTIVITY, batch),
        interval,
    )


def start_photo_stats(
    photos_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert photo stats. State holds one count per (business, label), so no entry grows with the number of labels."""

    def write_batch(version: StoreVersion, batch: DataFrame) -> None:
        updated_labels_df = version.upsert(LABEL_TOTALS, batch)
        version.upsert(
            PHOTO_STATS,
            recompute_photo_features(version.read(LABEL_TOTALS), updated_labels_df),
        )

    return start_store_sink(
        store, activity.label_totals(photos_df), write_batch, interval
    )


def start_monthly_stars(
    reviews_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Aggregate reviews by business and review month, counting each once even if it is late or duplicated."""

    def write_batch(version: StoreVersion, batch: DataFrame) -> None:
        stars = finite_or_null(F.col("stars"))
        with read_once(batch) as cached_df:
            version.append(UNDATED_REVIEWS, cached_df.filter(F.isnull("month_start")))
            totals_df = (
                cached_df.filter(F.isnotnull("month_start"))
                .groupBy(*_BUSINESS_MONTH)
                .agg(
                    F.count("*").alias("n_reviews"),
                    F.sum(stars).alias("sum_stars"),
                    F.count(stars).alias("n_stars"),
                )
            )
            version.upsert(
                MONTH_TOTALS,
                merge_totals(version.read(MONTH_TOTALS), totals_df, MONTH_TOTALS.key),
            )

    with_month_df = reviews_df.withColumn(
        "month_start", F.trunc(readable_date(F.col("date")), "month")
    )
    # Text accounts for most of a review's size, so keep it only for quarantined rows.
    pruned_df = with_month_df.withColumn(
        "text", F.when(F.isnull("month_start"), F.col("text"))
    )
    return start_store_sink(
        store, _deduplicate_reviews(pruned_df), write_batch, interval
    )


def stream_user_profiles(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update user profiles from records that may arrive out of order."""
    store = Store.at(spark, output_dir, "user-stream")
    start_user_profiles(
        Tables(spark, tables_dir).stream("user_records"), store
    ).awaitTermination()
    return store.read(USER_PROFILES)


def stream_pair_activity(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each pair's review means and tip totals from the review and tip streams."""
    tables = Tables(spark, tables_dir)
    store = Store.at(spark, output_dir, "activity-stream")
    start_pair_activity(
        tables.stream("reviews"), tables.stream("tips"), store
    ).awaitTermination()
    return store.read(PAIR_ACTIVITY)


def stream_photo_business_stats(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each business's photo count and distinct label count."""
    store = Store.at(spark, output_dir, "photo-stream")
    start_photo_stats(
        Tables(spark, tables_dir).stream("photos"), store
    ).awaitTermination()
    return store.read(PHOTO_STATS)


def stream_business_monthly_stars(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each business's monthly review count and mean stars to help detect stale profile ratings."""
    store = Store.at(spark, output_dir, "monthly-stream")
    start_monthly_stars(
        Tables(spark, tables_dir).stream("reviews"), store
    ).awaitTermination()
    return store.read(MONTH_TOTALS).selectExpr(
        *_BUSINESS_MONTH, "n_reviews", "try_divide(sum_stars, n_stars) AS mean_stars"
    )


def _deduplicate_reviews(reviews_df: DataFrame) -> DataFrame:
    """Emit each ``review_id`` once, in the batch where it first appears. There is no watermark, so late rows are kept.

    State holds only IDs. Reviews are deduplicated within each input partition first, so that a heavily
    duplicated review cannot skew a single task.
    """
    partition_deduped_df = reviews_df.withColumn(
        "_split", F.spark_partition_id()
    ).dropDuplicates(["review_id", "_split"])
    return partition_deduped_df.dropDuplicates(["review_id"]).drop("_split")
