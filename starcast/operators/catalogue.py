"""Exact top-k business recommendations over the full catalogue, without scoring the user-business cross join.

Businesses with identical leaf masks form an equivalence class, as do users. Business classes are sorted by mask
and arranged in a hierarchy with up to ``FAN_OUT`` children per group. Each user class searches this hierarchy by
branch and bound: a group is expanded only if its upper bound reaches a score that enough businesses are already
known to achieve. The remaining candidates are guaranteed to include the top k. More or deeper trees loosen the
bounds, so fewer groups are pruned.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.features import (
    TIP_DEFAULTS,
    Lookups,
    attach_features,
    join_business_features,
)
from starcast.operators.keyed import join_lookup, top_k_per_group, semi_join, anti_join
from starcast.operators.leaf_masks import LeafMasks
from starcast.operators.model import RatingModel, imputed_inputs_sql
from starcast.operators.numbering import number_in_sorted_order
from starcast.schemas import BUSINESS_KEY, PAIR_KEY, TIP_FEATURES, USER_KEY
from starcast.scratch import Scratch, materialize
from starcast.session import create_literal_df, get_shuffle_partitions

FAN_OUT = 8
MAX_BROADCAST_MASK_BYTES = 64 * 1024**2
# MLlib sums the trees in a different order, so scores within this tolerance may tie or swap ranks in its predictions.
ROUNDING_TOLERANCE = 1e-9

_RUN_LENGTH = 1024


def recommend_unrated_businesses(
    model: RatingModel, lookups: Lookups, seen_pairs: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` profiled businesses by prediction, breaking ties by lowest business id.

    Covers every user in ``lookups`` or ``seen_pairs``. Pairs in ``seen_pairs`` are never recommended.
    """
    seen = seen_pairs.select(*PAIR_KEY).distinct()
    tip_pairs = lookups.pairs.select(*PAIR_KEY)
    user_ids = lookups.users.select("user_id").union(seen.select("user_id")).distinct()
    # The search assumes that no pair has tips. It fetches one extra candidate for each pair that is seen or
    # has tips, and pairs with tips are added to the candidates separately.
    limits = (
        seen.union(tip_pairs)
        .groupBy("user_id")
        .agg((F.count("*") + k).alias("n_wanted"))
    )
    users = join_lookup(
        user_ids, lookups.users, USER_KEY, lookups.cold_start.user_defaults
    )
    users = join_lookup(users, limits, USER_KEY, {"n_wanted": k})
    catalogue = semi_join(
        join_business_features(lookups), lookups.businesses, BUSINESS_KEY
    )
    tip_pairs = semi_join(
        semi_join(tip_pairs, lookups.businesses, BUSINESS_KEY), user_ids, USER_KEY
    )
    candidates = anti_join(
        generate_candidates(model, users, catalogue).union(tip_pairs).distinct(),
        seen,
        PAIR_KEY,
    )
    scored = model.predict(attach_features(candidates, lookups))
    top_k = top_k_per_group(scored, USER_KEY, [F.desc("prediction"), "business_id"], k)
    return top_k.select("user_id", "place", "business_id", "prediction")


def generate_candidates(
    model: RatingModel, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return candidate pairs that include each user's top ``n_wanted`` businesses, assuming no pair has tips."""
    masks = LeafMasks(
        users.sparkSession,
        model.trees,
        model.scaler.inputs,
        _inputs_without_tips(model, users),
    )
    # Users share a search if they have the same masks and their n_wanted rounds up to the same power of two.
    depth_sql = "shiftleft(1L, int(ceil(log2(n_wanted))))"
    users = _with_masks(users, model, masks).selectExpr(
        "user_id", "n_wanted", "masks AS user_masks", f"{depth_sql} AS depth"
    )
    users = materialize(
        users.withColumn(
            "search", F.expr("unhex(sha2(concat(depth, string(user_masks)), 256))")
        )
    )
    members = _with_masks(businesses, model, masks).select("business_id", "masks")
    members = number_in_sorted_order(
        members, ["masks", "business_id"], "member_no", first=0
    )
    classes = members.groupBy("masks").agg(
        F.count("*").alias("n_members"), F.min("member_no").alias("first_no")
    )
    classes = materialize(
        number_in_sorted_order(classes, ["first_no"], "group", first=0)
    )
    top_classes = _search_top_classes(
        users.select("search", "user_masks", "depth").distinct(), classes, masks
    )
    ranges = (
        users.join(top_classes, "search")
        .filter("n_better < n_wanted")
        .selectExpr(
            "user_id",
            "first_no",
            "first_no + least(n_members, n_wanted - n_better) - 1 AS last_no",
        )
    )
    # Explode each range in two steps so that array sizes stay bounded as the catalogue grows.
    chunks = ranges.selectExpr(
        "user_id",
        "last_no",
        f"explode(sequence(first_no, last_no, {_RUN_LENGTH})) AS start",
    )
    member_no_sql = f"explode(sequence(start, least(start + {_RUN_LENGTH - 1}, last_no))) AS member_no"
    return (
        chunks.selectExpr("user_id", member_no_sql)
        .join(members, "member_no")
        .select(*PAIR_KEY)
    )


def _search_top_classes(
    searches: DataFrame, classes: DataFrame, masks: LeafMasks
) -> DataFrame:
    """Find the classes that contain each search's top ``depth`` businesses, using branch and bound.

    A group's ``score`` is that of its largest class. The pruning threshold ``bar`` is the highest score reached by
    ``depth`` members of those classes, so a group whose upper ``bound`` is below it can be discarded. In the
    result, ``n_better`` counts the businesses that outscore a class by at least ``ROUNDING_TOLERANCE``.
    """
    levels = [classes.withColumn("all_masks", F.col("masks"))]
    level_sizes = [classes.count()]
    while level_sizes[-1] > FAN_OUT**2:
        levels.append(materialize(_build_parent_groups(levels[-1])))
        level_sizes.append(-(-level_sizes[-1] // FAN_OUT))

    searches = searches.repartition(
        get_shuffle_partitions(searches.sparkSession), "search"
    )
    search_window = Window.partitionBy("search")
    cumulative_members = F.sum("n_members").over(search_window.orderBy(F.desc("score")))
    scores = {
        "bound": masks.best_score("user_masks", "all_masks"),
        "score": masks.best_score("user_masks", "masks"),
    }
    pending = searches.withColumn(
        "group", F.expr(f"explode(sequence(0L, {level_sizes[-1]} - 1))")
    )
    scratch = Scratch()
    for groups, n_groups in zip(reversed(levels), reversed(level_sizes)):
        # The upper levels have too few distinct join keys to shuffle on, and are small enough to broadcast.
        can_broadcast = n_groups * (16 * len(masks) + 128) <= MAX_BROADCAST_MASK_BYTES
        frontier = scratch.materialize(
            pending.join(F.broadcast(groups) if can_broadcast else groups, "group")
            .withColumns(scores)
            .withColumn(
                "assured", F.when(cumulative_members >= F.col("depth"), F.col("score"))
            )
            .withColumn("bar", F.max("assured").over(search_window))
            .filter(f"bar IS NULL OR bound >= bar - {ROUNDING_TOLERANCE}")
            .select("search", "group", "first_no", "n_members", "score")
        )
        scratch.release(keep_latest=1)
        children_sql = f"explode(sequence(group * {FAN_OUT}, group * {FAN_OUT} + {FAN_OUT - 1})) AS group"
        pending = searches.join(frontier.hint("merge"), "search").selectExpr(
            *searches.columns, children_sql
        )
    window = f"PARTITION BY search ORDER BY score DESC RANGE BETWEEN UNBOUNDED PRECEDING AND {ROUNDING_TOLERANCE} PRECEDING"
    return frontier.selectExpr(
        "search",
        "first_no",
        "n_members",
        f"coalesce(sum(n_members) OVER ({window}), 0) AS n_better",
    )


def _build_parent_groups(groups: DataFrame) -> DataFrame:
    """Merge every ``FAN_OUT`` adjacent groups into a parent with the union of their masks and their largest class."""
    largest = F.max(F.struct("n_members", "first_no", "masks")).alias("largest")
    union = "aggregate(children, children[0], (all, one) -> zip_with(all, one, (x, y) -> x | y)) AS all_masks"
    siblings = groups.groupBy(F.expr(f"group DIV {FAN_OUT}").alias("group"))
    return siblings.agg(
        F.collect_list("all_masks").alias("children"), largest
    ).selectExpr("group", union, "largest.*")


def _with_masks(df: DataFrame, model: RatingModel, masks: LeafMasks) -> DataFrame:
    imputed = {
        name: F.expr(sql)
        for name, sql in imputed_inputs_sql(model.scaler).items()
        if name in df.columns
    }
    return df.withColumns(imputed).withColumn("masks", masks.of(imputed))


def _inputs_without_tips(model: RatingModel, users: DataFrame) -> dict[str, float]:
    defaults = create_literal_df(
        users.sparkSession,
        [[TIP_DEFAULTS[name] for name in TIP_FEATURES]],
        TIP_FEATURES,
    )
    imputed = {
        name: F.expr(sql)
        for name, sql in imputed_inputs_sql(model.scaler).items()
        if name in TIP_FEATURES
    }
    return defaults.withColumns(imputed).first().asDict()
