"""Distributed gradient-boosted tree regression with squared error loss, using MLlib."""

from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from starcast.scratch import get_shared_dir

# Each tree level runs a job that carries the residuals' lineage, including every tree since the last checkpoint.
TREES_PER_CHECKPOINT = 2
# Checkpoint shallow trees less often: they add little to a job, while each checkpoint writes one residual per row.
SHALLOW_DEPTH = 6
SHALLOW_TREES_PER_CHECKPOINT = 10
# Tree size grows with the training data, so cap the number of nodes sent to the executors at once.
MAX_SHIPPED_NODES = 2_000_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a boosted ensemble. The defaults are tuned for the rating model."""

    n_trees: int = 250
    max_depth: int = 17
    min_leaf_rows: int = 101
    learning_rate: float = 0.02
    row_share: float = 0.8
    input_share: float = 0.5
    seed: int = 2020
    max_bins: int = 32

    def __post_init__(self) -> None:
        if min(self.n_trees, self.max_depth, self.min_leaf_rows) < 1:
            raise ValueError("n_trees, max_depth and min_leaf_rows must be positive.")
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.row_share, self.input_share)
        ):
            raise ValueError(
                "learning_rate, row_share and input_share must be above 0 and at most 1."
            )


class _Ensemble(GBTRegressionModel):
    # Wrap trees lazily. PySpark eagerly wraps every tree of a new model, which takes as long as training a few.
    trees = property(GBTRegressionModel.trees.func)


class _Booster(GBTRegressor):
    def _create_model(self, java_model) -> _Ensemble:
        return _Ensemble(java_model)


def boost(train_df: DataFrame, settings: TreeSettings) -> GBTRegressionModel:
    """Fit a stochastic gradient boosting model (Friedman, 2002) on the ``features`` and ``label`` columns.

    The first tree is the initial model and has weight 1. Each later tree fits the residuals of all preceding trees
    and is scaled by the learning rate. Features are binned once for all trees. ``train_df`` is read several
    times, so it must come from materialized data with stable partitioning and row order.
    """
    # MLlib only truncates lineage if the SparkContext has a checkpoint directory.
    get_shared_dir(train_df.sparkSession)
    is_shallow = settings.max_depth <= SHALLOW_DEPTH
    booster = _Booster(
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        # MLlib fits twice the residual, so halve the step size to get the configured learning rate.
        stepSize=settings.learning_rate / 2,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.input_share)),
        seed=settings.seed,
        checkpointInterval=(
            SHALLOW_TREES_PER_CHECKPOINT if is_shallow else TREES_PER_CHECKPOINT
        ),
    )
    return booster.fit(train_df)


def split_ensemble(
    spark: SparkSession, ensemble: GBTRegressionModel
) -> list[GBTRegressionModel]:
    """Split ``ensemble`` into sub-ensembles whose predictions sum to the original prediction.

    Each has at most ``MAX_SHIPPED_NODES`` nodes or consists of a single tree.
    """
    if ensemble.totalNumNodes <= MAX_SHIPPED_NODES:
        return [ensemble]
    trees = ensemble._java_obj.trees()
    weights = ensemble._java_obj.treeWeights()
    trees_per_part = max(1, MAX_SHIPPED_NODES // max(tree.numNodes() for tree in trees))
    java_model_cls = spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel
    parts = [
        slice(start, min(start + trees_per_part, len(trees)))
        for start in range(0, len(trees), trees_per_part)
    ]
    return [
        _Ensemble(
            java_model_cls(f"{ensemble.uid}_{part.start}", trees[part], weights[part])
        )
        for part in parts
    ]
