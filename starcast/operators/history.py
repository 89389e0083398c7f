"""Leave-one-out review features, which exclude a pair's own reviews to prevent target leakage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.activity import sum_by_key, pair_totals
from starcast.operators.keyed import join_lookup
from starcast.schemas import PAIR_KEY
from starcast.scratch import materialize
from starcast.session import get_shuffle_partitions

_FIELDS = ("stars", "useful", "funny", "cool")
_TOTALS = (
    "n_reviews",
    *[f"{prefix}_{field}" for prefix in ("sum", "n") for field in _FIELDS],
)


def attach_review_history(pairs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add counts and means of the user's reviews of other businesses, and of other users' reviews of the business.

    A pair's own reviews are never included in its sums. Subtracting them from a total instead would leave a
    floating-point error, which a single outlier can make as large as the result.
    """
    requested_pairs = pairs.select(*PAIR_KEY, F.lit(1).alias("n_asked"))
    pair_stats = sum_by_key(PAIR_KEY, pair_totals(reviews), requested_pairs)
    pair_stats = _with_leave_one_out_stats(
        pair_stats, "usr", own="user_id", other="business_id"
    )
    pair_stats = _with_leave_one_out_stats(
        pair_stats, "bus", own="business_id", other="user_id"
    )
    return join_lookup(
        pairs, pair_stats.filter("n_asked > 0").drop("n_asked", *_TOTALS), PAIR_KEY
    )


def _with_leave_one_out_stats(
    pair_stats: DataFrame, prefix: str, own: str, other: str
) -> DataFrame:
    """Add leave-one-out review counts and means per ``own`` id, salting the key to handle skew.

    Each row's totals combine the other rows in its salt bucket (``near``) with the id's other buckets (``far``).
    """
    salt = F.pmod(
        F.xxhash64(other), F.lit(get_shuffle_partitions(pair_stats.sparkSession))
    )
    salted = materialize(pair_stats).withColumn("salt", salt)
    subtotals = sum_by_key([own, "salt"], salted.select(own, "salt", *_TOTALS))
    other_buckets = subtotals.select(
        own, "salt", _leave_one_out_sums([own], "salt").alias("far")
    )
    df = salted.withColumn("near", _leave_one_out_sums([own, "salt"], other)).join(
        other_buckets, [own, "salt"]
    )
    totals = {name: F.col("near")[name] + F.col("far")[name] for name in _TOTALS}
    means = {
        f"{prefix}_other_{field}": F.try_divide(
            totals[f"sum_{field}"], totals[f"n_{field}"]
        )
        for field in _FIELDS
    }
    return df.withColumns(
        {f"{prefix}_other_reviews": totals["n_reviews"], **means}
    ).drop("salt", "near", "far")


def _leave_one_out_sums(partition_by: Sequence[str], order_by: str) -> Column:
    """Return a struct of totals over the window partition, excluding the current row."""
    windows = [
        Window.partitionBy(*partition_by)
        .orderBy(direction(order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
        for direction in (F.asc, F.desc)
    ]
    sums = {
        name: [F.coalesce(F.sum(name).over(window), F.lit(0)) for window in windows]
        for name in _TOTALS
    }
    return F.struct(
        *[
            (preceding + following).alias(name)
            for name, (preceding, following) in sums.items()
        ]
    )
