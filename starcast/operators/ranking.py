"""Ranking metrics that evaluate recommendations against the businesses users liked in held-out data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.features import filter_rated
from starcast.operators.keyed import join_lookup, top_k_per_group, semi_join, anti_join
from starcast.operators.numbering import number_in_sorted_order
from starcast.schemas import BUSINESS_KEY, PAIR_KEY, USER_KEY

LIKED_STARS = 4


def liked_pairs(held_out: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the pairs with a mean held-out rating of at least ``LIKED_STARS``, excluding those in ``ratings``."""
    mean_ratings = (
        filter_rated(held_out).groupBy(*PAIR_KEY).agg(F.avg("rating").alias("rating"))
    )
    return anti_join(
        mean_ratings.filter(F.col("rating") >= LIKED_STARS).select(*PAIR_KEY),
        ratings,
        PAIR_KEY,
    )


def evaluate_rankings(liked: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return one row of metrics for ``rankings``, which holds user-business pairs ranked by ``place``."""
    return _compute_ranking_metrics(
        liked,
        semi_join(rankings, liked, PAIR_KEY),
        rankings.select("user_id").distinct(),
    )


def evaluate_popularity_baseline(
    liked: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Return ranking metrics for recommending each user the ``k`` most rated businesses they have not rated.

    The lists are never built. A liked business's position is its popularity rank minus the number of higher-ranked
    businesses the user has rated, and only a user's ``k`` highest-ranked likes can reach the top ``k``.
    """
    popularity = ratings.groupBy("business_id").agg((-F.count("*")).alias("scarcity"))
    ranks = number_in_sorted_order(
        popularity, ["scarcity", "business_id"], "rank", first=1
    ).drop("scarcity")
    candidates = top_k_per_group(
        join_lookup(liked, ranks, BUSINESS_KEY).dropna(), USER_KEY, ["rank"], k
    )
    already_rated = join_lookup(ratings, ranks, BUSINESS_KEY).selectExpr(
        "user_id AS rater", "rank AS skipped"
    )
    positions = (
        candidates.join(already_rated, F.expr("user_id <=> rater AND skipped < rank"))
        .select("user_id", "rank", "skipped")
        .union(candidates.select("user_id", "rank", F.lit(None)))
        .groupBy("user_id", "rank")
        .agg(F.expr("rank - count(skipped) AS place"))
    )
    rated_all = (
        ratings.groupBy("user_id").count().filter(F.col("count") == ranks.count())
    )
    served_users = anti_join(
        liked.select("user_id").distinct(), rated_all, USER_KEY
    ).filter(F.lit(not ranks.isEmpty()))
    return _compute_ranking_metrics(
        liked, positions.filter(F.col("place") <= k), served_users
    )


def _compute_ranking_metrics(
    liked: DataFrame, hits: DataFrame, served_users: DataFrame
) -> DataFrame:
    hit_stats = hits.groupBy("user_id").agg(
        F.count("*").alias("n_hits"), F.expr("1 / min(place) AS reciprocal")
    )
    user_stats = liked.groupBy("user_id").agg(F.count("*").alias("n_liked"))
    user_stats = join_lookup(
        user_stats, hit_stats, USER_KEY, {"n_hits": 0, "reciprocal": 0}
    )
    return join_lookup(
        user_stats, served_users, USER_KEY, found="is_served"
    ).selectExpr(
        "count(*) AS n_users",
        "count_if(is_served) AS n_served",
        "coalesce(sum(n_hits), 0) AS n_hits",
        "avg(n_hits / n_liked) AS recall",
        "avg(reciprocal) AS mrr",
    )
