"""Bitmask encoding of a tree ensemble, so that user and business features can be evaluated independently.

Each leaf is assigned one bit, with the highest-scoring leaf in the lowest bit, using as many words as the tree
needs. A user's or business's mask marks the leaves that are still reachable given its inputs. For each tree, the
single bit set in both masks identifies the pair's exit leaf (Lucchese et al., 2015). With the union of several
businesses' masks, the lowest common bit is the highest-scoring leaf that any of them reaches.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F

from starcast.functions.values import sql_number
from starcast.scratch import create_scratch_dir

# Leave the sign bit unused so that arithmetic on a word cannot overflow.
WORD_BITS = 63

_UNBOUNDED_RANGE = (-math.inf, math.inf)


@dataclass(frozen=True)
class _Leaf:
    """A tree leaf, reached when every input falls within its ``(low, high]`` interval in ``limits``."""

    value: float
    limits: dict[str, tuple[float, float]]


class LeafMasks:
    """Leaf bitmasks for a model, with ``fixed_inputs`` held constant at the given values."""

    def __init__(
        self,
        spark: SparkSession,
        model: GBTRegressionModel,
        inputs: tuple[str, ...],
        fixed_inputs: Mapping[str, float],
    ) -> None:
        self._words: list[list[_Leaf]] = []
        self._words_of_trees: list[range] = []
        for nodes, weight in zip(_load_tree_nodes(spark, model), model.treeWeights):
            leaves = sorted(
                _iter_leaves(nodes, weight, inputs, fixed_inputs),
                key=lambda leaf: -leaf.value,
            )
            first_word = len(self._words)
            self._words += [
                leaves[start : start + WORD_BITS]
                for start in range(0, len(leaves), WORD_BITS)
            ]
            self._words_of_trees.append(range(first_word, len(self._words)))

    def __len__(self) -> int:
        return len(self._words)

    def of(self, input_columns: Collection[str]) -> Column:
        """Build a row's mask words from ``input_columns``, which must already be preprocessed for the trees."""
        mask = F.expr(
            _array_literal_sql([2 ** len(word) - 1 for word in self._words], "bigint")
        )
        for name in input_columns:
            mask = F.zip_with(
                mask,
                F.expr(self._allowed_by(name)),
                lambda left, right: left.bitwiseAND(right),
            )
        return mask

    def best_score(self, user_masks: str, business_masks: str) -> Column:
        """Sum each tree's highest leaf value in both masks: exact for one business, an upper bound for a union."""

        def best_leaf_sql(word_index: int) -> str:
            common_bits = (
                f"({user_masks}[{word_index}] & {business_masks}[{word_index}])"
            )
            leaf_values = _array_literal_sql(
                [leaf.value for leaf in self._words[word_index]], "double"
            )
            return (
                f"get({leaf_values}, bit_count(~{common_bits} & ({common_bits} - 1)))"
            )

        return F.expr(
            _balanced_sum(
                [
                    f"coalesce({', '.join(map(best_leaf_sql, words))})"
                    for words in self._words_of_trees
                ]
            )
        )

    def _allowed_by(self, column: str) -> str:
        """Build SQL for the leaves reachable given one input, with a constant mask per interval between thresholds."""
        bounds = np.full((len(self._words), WORD_BITS, 2), _UNBOUNDED_RANGE)
        for word_index, leaves in enumerate(self._words):
            bounds[word_index, : len(leaves)] = [
                leaf.limits.get(column, _UNBOUNDED_RANGE) for leaf in leaves
            ]

        def mask_sql(value: float) -> str:
            reachable = (bounds[:, :, 0] < value) & (value <= bounds[:, :, 1])
            return _array_literal_sql(
                (reachable @ 2 ** np.arange(WORD_BITS, dtype=np.int64)).tolist(),
                "bigint",
            )

        bin_edges = [*np.unique(bounds[np.isfinite(bounds)]).tolist(), math.inf]
        return f"CASE {' '.join(f'WHEN {column} <= {sql_number(edge)} THEN {mask_sql(edge)}' for edge in bin_edges)} END"


def _load_tree_nodes(
    spark: SparkSession, model: GBTRegressionModel
) -> list[dict[int, Row]]:
    """Load each tree's nodes, keyed by id, by saving the model and reading MLlib's Parquet output."""
    model_path = f"{create_scratch_dir(spark, 'trees')}/model"
    model.write().save(model_path)
    trees: list[dict[int, Row]] = [{} for _ in model.treeWeights]
    for tree_id, node in (
        spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData").collect()
    ):
        trees[tree_id][node.id] = node
    return trees


def _iter_leaves(
    nodes: Mapping[int, Row],
    weight: float,
    inputs: Sequence[str],
    fixed_inputs: Mapping[str, float],
) -> Iterator[_Leaf]:
    """Yield a tree's leaves, pruning branches that are unreachable given ``fixed_inputs``."""
    stack = [(nodes[0], {})]
    while stack:
        node, bounds = stack.pop()
        if node.leftChild < 0:
            yield _Leaf(weight * node.prediction, bounds)
            continue
        feature, [threshold] = (
            inputs[node.split.featureIndex],
            node.split.leftCategoriesOrThreshold,
        )
        low, high = bounds.get(feature, _UNBOUNDED_RANGE)
        branches = {
            node.leftChild: (low, min(high, threshold)),
            node.rightChild: (max(low, threshold), high),
        }
        for child_id, (child_low, child_high) in branches.items():
            if (
                feature not in fixed_inputs
                or child_low < fixed_inputs[feature] <= child_high
            ):
                stack.append(
                    (nodes[child_id], bounds | {feature: (child_low, child_high)})
                )


def _array_literal_sql(values: Sequence[float], element_type: str) -> str:
    """Build SQL for a constant array, encoded as one string to keep the query plan small for large models."""
    return f"CAST(split('{','.join(map(repr, values))}', ',') AS array<{element_type}>)"


def _balanced_sum(terms: Sequence[str]) -> str:
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
