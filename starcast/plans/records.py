"""Jobs on individual raw tables: deduplication, profiles, activity aggregates, column pruning and indexes."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import activity, features, profiles
from starcast.operators.keyed import latest_per_key
from starcast.operators.reports import union_with_label
from starcast.schemas import BUSINESS_KEY, COMPLIMENTS, TABLES, USER_KEY
from starcast.session import run_concurrently
from starcast.sources.store import Store, StoredTable
from starcast.sources.tables import Tables

# Columns that the pruning jobs drop from each raw table.
PRUNED_COLUMNS = {
    "user_records": ("name", "friends", "elite", "member_since", *COMPLIMENTS),
    "business_records": (
        "name",
        "neighborhood",
        "address",
        "attributes",
        "categories",
        "hours",
        "postal_code",
        "city",
        "state",
    ),
    "reviews": ("review_id", "date", "text"),
    "tips": ("date", "text"),
    "photos": ("photo_id", "caption"),
}

LATEST_RECORD_TABLES = {
    "user": StoredTable(
        "user_records", TABLES["user_records"] | {"n_records": "bigint"}, USER_KEY
    ),
    "business": StoredTable(
        "business_records",
        TABLES["business_records"] | {"n_records": "bigint"},
        BUSINESS_KEY,
    ),
}


def last_record_per_key(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the full latest record per user and business, and return each ID with its line number and record count."""
    tables = Tables(spark, tables_dir)
    with Store.at(spark, output_dir, "last-records").update() as version:

        def write_latest_records(table: StoredTable) -> DataFrame:
            latest_df = version.replace(
                table,
                latest_per_key(tables[table.name], table.key, n_records=F.count("*")),
            )
            return latest_df.select(*table.key, "line_no", "n_records").toDF(
                "entity_id", "line_no", "n_records"
            )

        summary_dfs = run_concurrently(
            spark,
            [
                partial(write_latest_records, table)
                for table in LATEST_RECORD_TABLES.values()
            ],
        )
    return union_with_label("entity", dict(zip(LATEST_RECORD_TABLES, summary_dfs)))


def user_profile(
    spark: SparkSession, tables_dir: str, as_of: datetime.date = profiles.DEFAULT_AS_OF
) -> DataFrame:
    """Compute each user's ten model inputs from their latest record."""
    return features.user_lookup(Tables(spark, tables_dir), as_of)


def business_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each business's five model inputs from its latest record."""
    return features.business_lookup(Tables(spark, tables_dir))


def review_pair_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean review stars and votes per user-business pair."""
    totals_df = activity.pair_totals(reviews=Tables(spark, tables_dir)["reviews"])
    return activity.pair_features(totals_df).drop("n_reviews")


def tip_pair_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the total likes and tip count per user-business pair."""
    return activity.pair_features(
        activity.pair_totals(tips=Tables(spark, tables_dir)["tips"])
    )


def photo_business_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the distinct photo labels and total photos per business."""
    return activity.photo_features(
        activity.label_totals(Tables(spark, tables_dir)["photos"])
    )


def state_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign consecutive integer IDs to the distinct states across all business records."""
    return profiles.build_value_index(
        Tables(spark, tables_dir)["business_records"], "state"
    )


def city_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign consecutive integer IDs to the distinct city names across all business records, regardless of state."""
    return profiles.build_value_index(
        Tables(spark, tables_dir)["business_records"], "city"
    )


def prune_user_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all user records without the name, friends, elite, sign-up date and compliment columns."""
    return _read_pruned_table(spark, tables_dir, "user_records")


def prune_business_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all business records without the name, attribute and location columns."""
    return _read_pruned_table(spark, tables_dir, "business_records")


def prune_review_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all reviews without the review ID, date and text columns."""
    return _read_pruned_table(spark, tables_dir, "reviews")


def prune_tip_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all tips without the date and text columns."""
    return _read_pruned_table(spark, tables_dir, "tips")


def prune_photo_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all photos without the photo ID and caption columns."""
    return _read_pruned_table(spark, tables_dir, "photos")


def _read_pruned_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return Tables(spark, tables_dir)[name].drop(*PRUNED_COLUMNS[name])
