"""The offsets baseline: the mean rating plus a user bias and a business bias (Koren, 2008).

The offsets minimise the squared error with L2 regularization of strength ``penalty``. User offsets have a closed
form given the business offsets, which leaves a sparse, positive definite system in the businesses alone. It is
solved by conjugate gradients, which need about a dozen passes over the ratings where alternating updates can
need hundreds. Every vector is a DataFrame, and only three scalars per iteration are collected to the driver.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.values import sql_number
from starcast.operators.features import NEUTRAL_STARS, filter_rated
from starcast.operators.keyed import join_lookup
from starcast.schemas import BUSINESS_KEY, PAIR_KEY, USER_KEY
from starcast.scratch import Scratch, materialize, materialize_and_measure
from starcast.session import choose_num_partitions

PENALTY = 5.0
TOLERANCE = 1e-8
MAX_ITERATIONS = 500

# Minimum and maximum number of cells per task. A cell aggregates the ratings of one user-business pair.
CELLS_PER_TASK = (25_000, 4_000_000)
RATINGS_PER_SALT = 100_000


class NotConverged(RuntimeError):
    """Raised when the offsets do not converge within ``MAX_ITERATIONS``."""


@dataclass(frozen=True)
class Offsets:
    mean_rating: float
    users: DataFrame
    businesses: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``. The offset defaults to 0 for ids without training ratings."""
        joined = join_lookup(pairs, self.users, USER_KEY, {"user_offset": 0})
        joined = join_lookup(
            joined, self.businesses, BUSINESS_KEY, {"business_offset": 0}
        )
        prediction = self.mean_rating + F.col("user_offset") + F.col("business_offset")
        return joined.select(*pairs.columns, prediction.alias("prediction"))


def fit_offsets(
    pairs: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> Offsets:
    """Fit on typed pairs until every offset is guaranteed to be within ``tolerance`` of its optimal value."""
    if penalty <= 0:
        raise ValueError("The minimum is unique only under a positive penalty.")
    per_pair = (
        filter_rated(pairs)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    )
    cells, metrics = materialize_and_measure(
        per_pair, n=F.sum("n"), total=F.sum("total"), n_cells=F.count("*")
    )
    mean = metrics["total"] / metrics["n"] if metrics["n"] else NEUTRAL_STARS
    cells = cells.withColumn("excess", F.col("total") - F.col("n") * mean)
    weighted = materialize(_with_shares_and_salt_counts(cells, penalty))
    n_tasks = choose_num_partitions(
        pairs.sparkSession, metrics["n_cells"], *CELLS_PER_TASK
    )
    with _partition_and_cache(
        weighted, "user", n_tasks
    ) as by_user, _partition_and_cache(weighted, "business", n_tasks) as by_business:
        business_offsets = _solve_for_businesses(
            by_user, by_business, penalty, tolerance
        )
    user_offsets = (
        join_lookup(cells, business_offsets, BUSINESS_KEY)
        .groupBy("user_id")
        .agg(
            (
                F.expr("sum(excess - n * business_offset)") / (F.sum("n") + penalty)
            ).alias("user_offset")
        )
    )
    return Offsets(mean, user_offsets, business_offsets)


def _with_shares_and_salt_counts(cells: DataFrame, penalty: float) -> DataFrame:
    """Add each cell's ``share`` of its user's weight, and the salt bucket counts for its user and business."""
    n_salts = F.ceil(F.sum("n") / RATINGS_PER_SALT)
    user_stats = cells.groupBy("user_id").agg(
        (F.sum("n") + penalty).alias("user_weight"),
        F.sum("excess").alias("user_excess"),
        n_salts.alias("user_salts"),
    )
    business_stats = cells.groupBy("business_id").agg(n_salts.alias("business_salts"))
    joined = join_lookup(
        join_lookup(cells, business_stats, BUSINESS_KEY), user_stats, USER_KEY
    )
    return joined.withColumn("share", F.expr("n / user_weight"))


@contextmanager
def _partition_and_cache(
    cells: DataFrame, side: str, n_tasks: int
) -> Iterator[DataFrame]:
    """Cache the cells partitioned by ``<side>_id`` to avoid shuffling them each iteration. Hot keys are salted."""
    partition_key = [f"{side}_id", "salt"]
    salted = cells.withColumn("salt", F.pmod(F.xxhash64(*PAIR_KEY), f"{side}_salts"))
    cached = (
        salted.repartition(n_tasks, *partition_key)
        .sortWithinPartitions(*partition_key)
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()


def _join_vector(
    partitioned_cells: DataFrame, side: str, vector: DataFrame, value_col: str
) -> DataFrame:
    """Join each id's value to its cells, replicating it across the id's salt buckets."""
    replicated = vector.selectExpr(
        f"{side}_id", value_col, f"explode(sequence(0, {side}_salts - 1)) AS salt"
    )
    return partitioned_cells.join(replicated, [f"{side}_id", "salt"], "left")


def _solve_for_businesses(
    by_user: DataFrame, by_business: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Run Jacobi-preconditioned conjugate gradients with one reduction per iteration (Chronopoulos and Gear, 1989).

    The matrix is diagonally dominant by a margin of at least ``penalty``, so each offset's error is bounded by
    the largest absolute residual divided by ``penalty``.
    """
    state = by_business.groupBy("business_id", "business_salts").agg(
        (F.sum("n") + penalty).alias("weight"),
        (F.expr("sum(n * (1 - share))") + penalty).alias("diagonal"),
        F.expr("sum(excess - share * user_excess) AS residual"),
        *[
            F.lit(0.0).alias(name)
            for name in ("business_offset", "direction", "direction_image")
        ],
    )
    prev_norm = float("inf")
    alpha = 1.0
    scratch = Scratch()
    for _ in range(MAX_ITERATIONS):
        state, metrics = scratch.materialize_and_measure(
            _with_matvec_product(
                state.withColumn("guess", F.expr("residual / diagonal")),
                by_user,
                by_business,
            ),
            norm=F.expr("sum(residual * guess)"),
            curvature=F.expr("sum(image * guess)"),
            worst=F.expr("coalesce(max(abs(residual)), 0)"),
        )
        scratch.release(keep_latest=1)
        if metrics["worst"] / penalty <= tolerance:
            return state.select("business_id", "business_offset")
        beta = metrics["norm"] / prev_norm
        alpha = metrics["norm"] / (
            metrics["curvature"] - beta * metrics["norm"] / alpha
        )
        prev_norm = metrics["norm"]
        direction_updates = {
            "direction": F.expr(f"guess + {sql_number(beta)} * direction"),
            "direction_image": F.expr(f"image + {sql_number(beta)} * direction_image"),
        }
        solution_updates = {
            "business_offset": F.expr(
                f"business_offset + {sql_number(alpha)} * direction"
            ),
            "residual": F.expr(f"residual - {sql_number(alpha)} * direction_image"),
        }
        state = (
            state.withColumns(direction_updates)
            .withColumns(solution_updates)
            .drop("image")
        )
    raise NotConverged(
        f"The largest residual is still {metrics['worst']} after {MAX_ITERATIONS} passes."
    )


def _with_matvec_product(
    state: DataFrame, by_user: DataFrame, by_business: DataFrame
) -> DataFrame:
    """Add ``image``, the product of the system matrix and ``guess``, by aggregating per user and then per business."""
    joined = _join_vector(by_business, "business", state, "guess")
    user_sums = joined.groupBy("user_id", "user_salts").agg(
        F.expr("sum(n * guess) AS pull")
    )
    business_sums = (
        _join_vector(by_user, "user", user_sums, "pull")
        .groupBy("business_id")
        .agg(F.expr("sum(share * pull) AS back"))
    )
    return state.join(business_sums, "business_id").selectExpr(
        *state.columns, "weight * guess - back AS image"
    )
