"""User and business profiles: model features derived from the latest record for each id."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions import profile_fields as fields
from starcast.functions.values import readable_date, readable_number
from starcast.operators.keyed import join_lookup, latest_per_key
from starcast.operators.numbering import number_in_sorted_order
from starcast.schemas import BUSINESS_KEY, USER_KEY

# Reference date for account ages. A fixed date keeps features reproducible.
DEFAULT_AS_OF = datetime.date(2020, 1, 1)

UNKNOWN_STATE_ID = -1


def cast_users(raw_records: DataFrame) -> DataFrame:
    """Cast raw user records to match delivered records, with numeric stars and a typed signup date."""
    stars = readable_number(F.col("average_stars"))
    signup_date = readable_date(F.col("member_since"))
    return raw_records.withColumns(
        {"average_stars": stars, "member_since": signup_date}
    )


def cast_businesses(raw_records: DataFrame) -> DataFrame:
    """Cast raw business records to match delivered records, with numeric stars and extracted attribute keys."""
    stars = readable_number(F.col("stars"))
    keys = fields.attribute_keys(F.col("attributes"))
    return raw_records.withColumns({"stars": stars, "attribute_keys": keys})


def user_profiles(
    users: DataFrame, as_of: datetime.date = DEFAULT_AS_OF, order: str = "line_no"
) -> DataFrame:
    """Return the ten features and the ``order`` column from each user's latest typed record.

    Features are derived before deduplication to keep the long friend lists out of the shuffle.
    """
    features = users.select(
        "user_id",
        order,
        *[
            F.col(name).alias(f"usr_{name}")
            for name in ("review_count", "useful", "funny", "cool", "fans")
        ],
        fields.stars_or_zero(F.col("average_stars")).alias("usr_avg_stars"),
        fields.entry_count(F.col("elite")).alias("num_elite"),
        fields.entry_count(F.col("friends")).alias("num_friends"),
        fields.compliment_mean().alias("usr_avg_comp"),
        fields.membership_years(F.col("member_since"), as_of).alias("membership_years"),
    )
    return latest_per_key(features, USER_KEY, order)


def business_profiles(businesses: DataFrame, order: str = "line_no") -> DataFrame:
    """Return the five features and the ``order`` column from each business's latest typed record."""
    features = businesses.select(
        "business_id",
        order,
        fields.stars_or_zero(F.col("stars")).alias("bus_avg_stars"),
        F.col("review_count").alias("bus_review_count"),
        F.col("is_open").alias("bus_is_open"),
        fields.attribute_count(F.col("attribute_keys")).alias("num_attrs"),
        fields.category_count(F.col("categories")).alias("num_categories"),
    )
    return latest_per_key(features, BUSINESS_KEY, order)


def get_latest_business_fields(
    businesses: DataFrame, *columns: str, order: str = "line_no"
) -> DataFrame:
    """Return the given columns from each business's latest record."""
    return latest_per_key(
        businesses.select("business_id", order, *columns), BUSINESS_KEY, order
    ).drop(order)


def mean_stars(
    users: DataFrame, businesses: DataFrame, order: str = "line_no"
) -> DataFrame:
    """Return one row with the count and mean of user and business stars, using the latest typed record per id."""
    user_stars = latest_per_key(
        users.select("user_id", order, "average_stars"), USER_KEY, order
    )
    business_stars = latest_per_key(
        businesses.select("business_id", order, "stars"), BUSINESS_KEY, order
    )
    return user_stars.unionByName(business_stars, allowMissingColumns=True).agg(
        F.count("average_stars").alias("n_users"),
        F.avg("average_stars").alias("user_mean"),
        F.count("stars").alias("n_businesses"),
        F.avg("stars").alias("business_mean"),
    )


def build_value_index(df: DataFrame, column: str) -> DataFrame:
    """Assign each distinct value of a column a zero-based ``<column>_id``, in ascending order with null first."""
    indexed = number_in_sorted_order(
        df.select(column).distinct(), [column], f"{column}_id", first=0
    )
    return indexed.select(column, f"{column}_id")


def attach_state(pairs: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add ``business_known``, ``state`` and ``state_id``. A null state gets its own id."""
    states = join_lookup(
        get_latest_business_fields(businesses, "state"),
        build_value_index(businesses, "state"),
        ["state"],
    )
    return join_lookup(
        pairs,
        states,
        BUSINESS_KEY,
        {"state_id": UNKNOWN_STATE_ID},
        found="business_known",
    )
