"""Features from reviews, tips and photos.

All features are derived from additive aggregates, so the same code supports full batch runs, incremental merges
into stored totals, and streaming.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.values import finite_or_null
from starcast.schemas import PAIR, PAIR_KEY

# Maps each review feature to the review field it averages.
_REVIEW_FIELDS = {
    "review_avg_stars": "stars",
    "useful": "useful",
    "funny": "funny",
    "cool": "cool",
}

PAIR_TOTALS_SCHEMA = {
    **PAIR,
    "n_reviews": "bigint",
    **{f"sum_{field}": "double" for field in _REVIEW_FIELDS.values()},
    **{f"n_{field}": "bigint" for field in _REVIEW_FIELDS.values()},
    "sum_likes": "bigint",
    "n_tips": "bigint",
}
LABEL_KEY = ("business_id", "label")
LABEL_TOTALS_SCHEMA = {"business_id": "string", "label": "string", "n_photos": "bigint"}


def sum_by_key(keys: Sequence[str], first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column by ``keys``. A sum is null if all its inputs are null."""
    df = first
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df.groupBy(*keys).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys]
    )


def pair_totals(
    reviews: DataFrame | None = None, tips: DataFrame | None = None
) -> DataFrame:
    """Aggregate the given sources into totals per pair. Every row is counted, including duplicates."""
    sources = []
    if reviews is not None:
        sums = [
            f"CAST({field} AS DOUBLE) AS sum_{field}"
            for field in _REVIEW_FIELDS.values()
        ]
        counts = [
            f"nvl2({field}, 1, 0) AS n_{field}" for field in _REVIEW_FIELDS.values()
        ]
        cleaned_reviews = reviews.withColumn("stars", finite_or_null(F.col("stars")))
        sources.append(
            cleaned_reviews.selectExpr(*PAIR_KEY, "1 AS n_reviews", *sums, *counts)
        )
    if tips is not None:
        sources.append(tips.selectExpr(*PAIR_KEY, "likes AS sum_likes", "1 AS n_tips"))
    return sum_by_key(PAIR_KEY, *sources)


def pair_features(totals: DataFrame) -> DataFrame:
    """Compute ``n_reviews``, review means and tip features for whichever sources are present in ``totals``.

    Pairs with no reviews get null stars and 0 votes. Pairs with no tips get 0 ``likes`` and ``upvotes``.
    """
    features = []
    if "n_reviews" in totals.columns:
        features.append("coalesce(n_reviews, 0) AS n_reviews")
        for feature, field in _REVIEW_FIELDS.items():
            default = "NULL" if field == "stars" else "0"
            features.append(
                f"nvl2(n_reviews, try_divide(sum_{field}, n_{field}), {default}) AS {feature}"
            )
    if "n_tips" in totals.columns:
        features += [
            "nvl2(n_tips, sum_likes, 0) AS likes",
            "coalesce(n_tips, 0) AS upvotes",
        ]
    return totals.selectExpr(*PAIR_KEY, *features)


def label_totals(photos: DataFrame) -> DataFrame:
    """Count photos by business and label. Null is treated as a separate label."""
    return photos.groupBy(*LABEL_KEY).agg(F.count("*").alias("n_photos"))


def photo_features(totals: DataFrame) -> DataFrame:
    """Compute each business's distinct label count and photo count from label totals, without collecting labels."""
    return totals.groupBy("business_id").agg(
        F.count("*").alias("num_cat"), F.sum("n_photos").alias("num_img")
    )
