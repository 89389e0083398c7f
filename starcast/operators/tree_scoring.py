"""Tree ensemble inference for DataFrames with a ``features`` vector column.

MLlib evaluates all trees for one row at a time. Once the trees exceed the CPU cache, nearly every node access
is a cache miss. Large ensembles are therefore evaluated one tree at a time over a batch of rows.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.scratch import create_scratch_dir

# Pickle this module by value so that executors do not need starcast installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Converting trees to arrays takes a few seconds, which outweighs the speedup for smaller ensembles.
MAX_ROW_BY_ROW_NODES = 100_000

# Per node: split feature index (-1 for a leaf), threshold, right and left child, and weighted prediction.
_TreeArrays = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class RowScorer:
    """Delegates scoring to MLlib without starting a Python worker."""

    def __init__(self, ensemble: GBTRegressionModel) -> None:
        self._ensemble = ensemble

    def with_prediction(self, df: DataFrame) -> DataFrame:
        return self._ensemble.transform(df)

    def errors_by_tree_count(self, df: DataFrame) -> list[float]:
        """Return the mean squared error against ``label`` after each boosting iteration."""
        return self._ensemble.evaluateEachIteration(df, "squared")


class BatchScorer:
    """Vectorized scorer that reaches the same leaves as MLlib, using tree arrays that are broadcast once."""

    def __init__(self, node_data: DataFrame, weights: Sequence[float]) -> None:
        self._trees = node_data.sparkSession.sparkContext.broadcast(
            _trees_to_arrays(node_data, weights)
        )

    def with_prediction(self, df: DataFrame) -> DataFrame:
        trees = self._trees

        @F.arrow_udf("double")
        def predict_batch(inputs: pa.Array) -> pa.Array:
            return pa.array(sum(_iter_tree_contributions(trees.value, inputs)))

        return df.withColumn("prediction", predict_batch(vector_to_array("features")))

    def errors_by_tree_count(self, df: DataFrame) -> list[float]:
        trees = self._trees

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels, predictions = batch["label"].to_numpy(), accumulate(
                    _iter_tree_contributions(trees.value, batch["inputs"])
                )
                totals = [
                    np.square(labels - prediction).sum() for prediction in predictions
                ]
                yield pa.record_batch({"n_rows": [len(batch)], "totals": [totals]})

        inputs = df.select(vector_to_array("features").alias("inputs"), "label")
        by_batch = inputs.mapInArrow(
            sum_squared_errors, "n_rows bigint, totals array<double>"
        )
        by_tree = by_batch.selectExpr(
            "n_rows", "posexplode(totals) AS (tree, total)"
        ).groupBy("tree")
        return [
            mse
            for _, mse in sorted(
                by_tree.agg(F.sum("total") / F.sum("n_rows")).collect()
            )
        ]


def create_scorer(
    spark: SparkSession,
    ensemble: GBTRegressionModel,
    model_dir: str | None = None,
    tree_offset: int = 0,
) -> RowScorer | BatchScorer:
    """Choose a scorer by ensemble size. Trees saved in ``model_dir`` are reused, starting at ``tree_offset``."""
    if ensemble.totalNumNodes <= MAX_ROW_BY_ROW_NODES:
        return RowScorer(ensemble)
    if model_dir is None:
        model_dir = f"{create_scratch_dir(spark, 'trees')}/model"
        tree_offset = 0
        ensemble.write().save(model_dir)
    weights = ensemble.treeWeights
    node_data = spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*")
    return BatchScorer(
        node_data.filter(
            F.col("treeID").between(tree_offset, tree_offset + len(weights) - 1)
        ),
        weights,
    )


def _trees_to_arrays(
    node_data: DataFrame, weights: Sequence[float]
) -> list[_TreeArrays]:
    """Convert MLlib's saved node table to per-tree arrays. Leaves point to themselves, so finished rows stay there."""
    nodes = node_data.selectExpr(
        "treeID",
        "id",
        "bigint(split.featureIndex) AS input",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "bigint(if(leftChild < 0, id, leftChild)) AS left",
        "bigint(if(leftChild < 0, id, rightChild)) AS right",
        "prediction",
    )
    table = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_ids, *columns = [column.to_numpy() for column in table.columns]
    by_tree = [
        np.split(column, np.flatnonzero(node_ids == 0)[1:]) for column in columns
    ]
    return [
        (
            split_features,
            thresholds,
            np.column_stack([right, left]).ravel(),
            weight * values,
        )
        for weight, split_features, thresholds, left, right, values in zip(
            weights, *by_tree, strict=True
        )
    ]


def _iter_tree_contributions(
    trees: Sequence[_TreeArrays], inputs: pa.Array
) -> Iterator[np.ndarray]:
    """Yield each tree's contribution to the prediction of every row."""
    flat_inputs = inputs.flatten().to_numpy()
    lengths = inputs.value_lengths().to_numpy()
    row_offsets = np.cumsum(lengths) - lengths
    for split_features, thresholds, children, values in trees:
        nodes = np.zeros(len(inputs), np.int64)
        while (feature_indices := split_features[nodes]).max(initial=-1) >= 0:
            nodes = children[
                2 * nodes
                + (flat_inputs[row_offsets + feature_indices] <= thresholds[nodes])
            ]
        yield values[nodes]
