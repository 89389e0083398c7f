"""Individual steps of the feature pipeline, for tracing an unexpected feature value back to its source.

The field jobs return one row per raw record, including superseded records, with both the raw field and the
derived value. The join jobs enrich the training pairs from a single source.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions import profile_fields as fields
from starcast.functions.values import readable_date, readable_number
from starcast.operators import features
from starcast.operators.keyed import Defaults, join_lookup
from starcast.operators.profiles import DEFAULT_AS_OF
from starcast.operators.reports import union_with_label
from starcast.plans import records
from starcast.plans.features import build_training_inputs
from starcast.schemas import BUSINESS_KEY, COMPLIMENTS, PAIR_KEY, USER_KEY
from starcast.sources.tables import Tables


def attribute_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct attribute keys and their count for each business record."""
    keys = fields.attribute_keys(F.col("attributes"))
    count = fields.attribute_count(keys)
    return _select_business_columns(
        spark, tables_dir, keys.alias("attribute_keys"), count.alias("num_attrs")
    )


def category_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the categories and their count for each business record."""
    count = fields.category_count(F.col("categories"))
    return _select_business_columns(
        spark, tables_dir, "categories", count.alias("num_categories")
    )


def stars_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw and parsed star rating for each user and business record, using 0 if parsing fails."""
    dfs_by_entity = {
        "user": _select_user_columns(spark, tables_dir, "average_stars"),
        "business": _select_business_columns(spark, tables_dir, "stars"),
    }
    stars_df = union_with_label(
        "entity",
        {
            entity: df.toDF("line_no", "entity_id", "stars_text")
            for entity, df in dfs_by_entity.items()
        },
    )
    return stars_df.withColumn(
        "stars", fields.stars_or_zero(readable_number(F.col("stars_text")))
    )


def elite_year_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the elite years and their count for each user record."""
    return _select_user_columns(
        spark,
        tables_dir,
        "elite",
        fields.entry_count(F.col("elite")).alias("num_elite"),
    )


def friend_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the friend list and friend count for each user record."""
    return _select_user_columns(
        spark,
        tables_dir,
        "friends",
        fields.entry_count(F.col("friends")).alias("num_friends"),
    )


def compliment_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the compliment counts and their mean for each user record."""
    return _select_user_columns(
        spark, tables_dir, *COMPLIMENTS, fields.compliment_mean().alias("usr_avg_comp")
    )


def signup_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw and parsed sign-up date for each user record, using null if parsing fails."""
    return _select_user_columns(
        spark,
        tables_dir,
        "member_since",
        readable_date(F.col("member_since")).alias("signup_date"),
    )


def membership_years(
    spark: SparkSession, tables_dir: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the sign-up date and the account age on ``as_of`` for each user record."""
    account_age = fields.membership_years(F.col("signup_date"), as_of)
    return (
        signup_date(spark, tables_dir)
        .drop("member_since")
        .withColumn("membership_years", account_age)
    )


def normalize_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the training and scoring pairs with numeric ratings. Missing or unparseable ratings become null."""
    return features.union_pair_sets(Tables(spark, tables_dir))


def join_review_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join per-pair review means to the training pairs."""
    review_means_df = records.review_pair_means(spark, tables_dir)
    return _enrich_training_pairs(
        review_means_df, tables_dir, PAIR_KEY, features.REVIEW_DEFAULTS
    )


def join_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join user profiles to the training pairs, with cold-start defaults for unknown users."""
    defaults = features.ColdStart().user_defaults
    return _enrich_training_pairs(
        records.user_profile(spark, tables_dir), tables_dir, USER_KEY, defaults
    )


def join_business_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join business profiles to the training pairs, with cold-start defaults for unknown businesses."""
    defaults = features.ColdStart().business_defaults
    return _enrich_training_pairs(
        records.business_profile(spark, tables_dir), tables_dir, BUSINESS_KEY, defaults
    )


def join_tip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join per-pair tip totals to the training pairs."""
    return _enrich_training_pairs(
        records.tip_pair_totals(spark, tables_dir),
        tables_dir,
        PAIR_KEY,
        features.TIP_DEFAULTS,
    )


def join_photo_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join per-business photo counts to the training pairs, even if there is no matching business record."""
    photo_stats_df = records.photo_business_stats(spark, tables_dir)
    return _enrich_training_pairs(
        photo_stats_df, tables_dir, BUSINESS_KEY, features.PHOTO_DEFAULTS
    )


def select_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the 19 unscaled model inputs and the rating for each training row."""
    return build_training_inputs(Tables(spark, tables_dir)).drop(*PAIR_KEY)


def _select_user_columns(
    spark: SparkSession, tables_dir: str, *columns: Column | str
) -> DataFrame:
    return Tables(spark, tables_dir)["user_records"].select(
        "line_no", "user_id", *columns
    )


def _select_business_columns(
    spark: SparkSession, tables_dir: str, *columns: Column | str
) -> DataFrame:
    return Tables(spark, tables_dir)["business_records"].select(
        "line_no", "business_id", *columns
    )


def _enrich_training_pairs(
    lookup_df: DataFrame, tables_dir: str, join_key: tuple[str, ...], defaults: Defaults
) -> DataFrame:
    return join_lookup(
        Tables(lookup_df.sparkSession, tables_dir)["train_pairs"].drop("rating"),
        lookup_df,
        join_key,
        defaults,
    )
