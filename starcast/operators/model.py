"""The rating model: scaling bounds, the mean rating, and gradient-boosted trees fit on mean-centered ratings."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise, zip_longest

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.metrics import absolute_error, root_mean_square
from starcast.functions.values import sql_number
from starcast.operators.boosting import TreeSettings, boost, split_ensemble
from starcast.operators.features import filter_rated
from starcast.operators.scaling import Scaler
from starcast.operators.tree_scoring import BatchScorer, RowScorer, create_scorer
from starcast.schemas import MODEL_INPUTS
from starcast.scratch import checkpoint, materialize
from starcast.session import MAX_CONCURRENT_ACTIONS, choose_num_partitions

log = logging.getLogger(__name__)

TUNED = TreeSettings()
# A small ensemble for jobs that train many models or need one fast.
QUICK = TreeSettings(
    n_trees=16, max_depth=4, min_leaf_rows=30, learning_rate=0.2, input_share=0.7
)

# MLlib trees do not accept nulls. Scaled training values start at 0, so a split can isolate this sentinel.
MISSING_INPUT = -1.0

# Minimum and maximum number of training rows per task.
ROWS_PER_TASK = (25_000, 2_000_000)
# Each concurrent fit caches its own bins and residuals. If they spill, every tree level rereads them from disk.
CACHED_ROWS_PER_CORE = 750_000


class NoTrainingRows(ValueError):
    """Raised when the training data has no rated rows."""


@dataclass(frozen=True)
class RatingModel:
    """A trained model. A loaded model reads its trees from ``trees_folder``, which must exist while it is in use."""

    scaler: Scaler
    mean_rating: float
    trees: GBTRegressionModel
    settings: TreeSettings
    n_rated: int
    n_unrated: int
    trees_folder: str | None = None

    @cached_property
    def _scorers(self) -> list[RowScorer | BatchScorer]:
        spark = SparkSession.active()
        parts = split_ensemble(spark, self.trees)
        tree_offsets = accumulate((part.getNumTrees for part in parts), initial=0)
        return [
            create_scorer(spark, part, self.trees_folder, offset)
            for part, offset in zip(parts, tree_offsets)
        ]

    def predict(self, features: DataFrame, column: str = "prediction") -> DataFrame:
        """Add the predicted rating, without rounding or clipping. Very large models score in several passes."""
        df = features.select(
            F.struct("*").alias("_row"),
            _feature_vector(self.scaler),
            F.lit(self.mean_rating).alias("_sum"),
        )
        for i, scorer in enumerate(self._scorers):
            scored = scorer.with_prediction(materialize(df) if i else df)
            df = scored.selectExpr("_row", "features", "_sum + prediction AS _sum")
        return df.select("_row.*", F.col("_sum").alias(column))

    def rmse(self, features: DataFrame) -> float | None:
        """Return the RMSE over the rated rows, or None if there are none."""
        return (
            self.predict(filter_rated(features))
            .agg(root_mean_square(absolute_error()))
            .first()[0]
        )

    def rmse_by_tree_count(self, features: DataFrame) -> list[float | None]:
        """Return the RMSE over the rated rows after each boosting iteration, in as many passes as scoring takes."""
        df = _labelled_vectors(filter_rated(features), self.scaler, self.mean_rating)
        if df.isEmpty():
            return [None] * self.trees.getNumTrees
        mse_values = list(self._scorers[0].errors_by_tree_count(df))
        for prev_scorer, scorer in pairwise(self._scorers):
            df = materialize(
                prev_scorer.with_prediction(df).selectExpr(
                    "features", "label - prediction AS label"
                )
            )
            mse_values += scorer.errors_by_tree_count(df)
        return [math.sqrt(mse) for mse in mse_values]

    def importances(self) -> dict[str, float]:
        """Return each feature's importance: its fraction of the squared error reduction across all trees."""
        return dict(
            zip_longest(
                self.scaler.inputs,
                self.trees.featureImportances.toArray().tolist(),
                fillvalue=0.0,
            )
        )


@dataclass(frozen=True)
class TrainingSet:
    """Rated feature rows prepared for training, with the fitted scaler and summary statistics.

    Every fit scans ``rows`` three times before its first tree, so they are checkpointed as labelled, scaled vectors.
    """

    rows: DataFrame
    scaler: Scaler
    mean_rating: float
    n_rated: int
    n_unrated: int

    @classmethod
    def prepare(
        cls, features: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
    ) -> "TrainingSet":
        """Fit the scaler on all rows, then filter out unrated rows. Scans ``features`` twice.

        Rows are repartitioned and sorted by ``line_no``. This avoids skew from hot keys and keeps sampling
        deterministic across reruns and executor failures.
        """
        bound_exprs = [
            f"array(double(min({name})), double(max({name})))" for name in inputs
        ]
        summary = features.selectExpr(
            "count(*)", "count(rating)", "avg(rating)", *bound_exprs
        )
        [(n_rows, n_rated, mean_rating, *bounds)] = summary.collect()
        log.info(
            "Training on %d rated rows; %d rows without a rating are set aside.",
            n_rated,
            n_rows - n_rated,
        )
        if n_rated == 0:
            raise NoTrainingRows(f"None of the {n_rows} training rows has a rating.")
        n_partitions = choose_num_partitions(
            features.sparkSession, n_rated, *ROWS_PER_TASK
        )
        partitioned = (
            filter_rated(features)
            .repartition(n_partitions, "line_no")
            .sortWithinPartitions("line_no")
        )
        scaler = Scaler({name: tuple(min_max) for name, min_max in zip(inputs, bounds)})
        labelled = checkpoint(_labelled_vectors(partitioned, scaler, mean_rating))
        return cls(labelled, scaler, mean_rating, n_rated, n_rows - n_rated)

    @property
    def fits_at_once(self) -> int:
        """Maximum number of concurrent fits of this size. Small fits need concurrency to keep the cores busy."""
        max_cached_rows = (
            CACHED_ROWS_PER_CORE
            * self.rows.sparkSession.sparkContext.defaultParallelism
        )
        return max(1, min(max_cached_rows // self.n_rated, MAX_CONCURRENT_ACTIONS))

    def fit(
        self, settings: TreeSettings = TUNED, inputs: Sequence[str] | None = None
    ) -> RatingModel:
        """Train on all prepared features, or on the subset named in ``inputs``."""
        scaler = self.scaler if inputs is None else self.scaler.restricted_to(inputs)
        trees = boost(self._rows_with(scaler.inputs), settings)
        return RatingModel(
            scaler, self.mean_rating, trees, settings, self.n_rated, self.n_unrated
        )

    def _rows_with(self, inputs: tuple[str, ...]) -> DataFrame:
        if inputs == self.scaler.inputs:
            return self.rows
        # The stored vectors are dense, so their values can be indexed by feature position.
        values = F.unwrap_udt("features")["values"]
        selected = F.array(*[values[self.scaler.inputs.index(name)] for name in inputs])
        return self.rows.withColumn("features", array_to_vector(selected))


def train(
    features: DataFrame,
    settings: TreeSettings = TUNED,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> RatingModel:
    """Fit the scaler and trees. ``features`` should be materialized or otherwise cheap to scan twice."""
    return TrainingSet.prepare(features, inputs).fit(settings)


def imputed_inputs_sql(scaler: Scaler) -> dict[str, str]:
    """Return a SQL expression per feature that scales it and imputes null and NaN with ``MISSING_INPUT``."""
    sentinel = sql_number(MISSING_INPUT)
    return {
        name: f"coalesce(nanvl({scaler.scaled(name)}, {sentinel}), {sentinel})"
        for name in scaler.inputs
    }


def _feature_vector(scaler: Scaler) -> Column:
    return array_to_vector(
        F.expr(f"array({', '.join(imputed_inputs_sql(scaler).values())})")
    ).alias("features")


def _labelled_vectors(df: DataFrame, scaler: Scaler, mean_rating: float) -> DataFrame:
    return df.select(
        _feature_vector(scaler), (F.col("rating") - mean_rating).alias("label")
    )
