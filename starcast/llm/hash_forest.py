"""Approximate nearest neighbour search by Euclidean distance, using LSH forests (Bawa et al., 2005)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starcast.llm.arrays import MEGABYTE, concat_ranges, whole
from starcast.llm.skew import (
    MAX_TASKS,
    count_duplicates,
    repartition_by_index,
    explode_partition_ids,
    hash_partition_id,
)
from starcast.llm.tasks import prepare_workers
from starcast.scratch import Scratch

HASH_BITS = 32
ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest settings. ``recall`` is the minimum probability of finding each true neighbour, for any input.

    A task holds one shard of the index and one block of queries, each of about ``shard_bytes``.
    """

    recall: float = 0.95
    n_trees: int = 96
    shard_bytes: int = 64 * MEGABYTE
    min_shards: int = 4
    seed: int = 0


class LSHForest:
    """Each tree is a sorted array of hash codes, whose bits record which side of a random hyperplane a vector is on.

    The hyperplanes pass through the median of the vectors. Hyperplanes through the origin would put embeddings that
    share a common direction all on one side. Each code is prefixed with its tree index, so all trees are stored in
    one sorted array and searched together.
    """

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int):
        self.vectors = vectors
        self.n_trees = n_trees
        self.centre = np.median(vectors, axis=0)
        self.planes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], n_trees * HASH_BITS)
        )
        norms = np.linalg.norm(vectors - self.centre, axis=1)
        self.norm_range = norms.min(), norms.max()
        hash_codes = self.hash_strings(vectors).T
        order = np.argsort(hash_codes, axis=1).astype(np.int32)
        self.strings = np.take_along_axis(hash_codes, order, axis=1).ravel()
        self.rows = order.ravel()

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        batches = (
            vectors[start : start + ROWS_PER_BATCH]
            for start in range(0, len(vectors), ROWS_PER_BATCH)
        )
        sign_bits = [
            np.packbits((batch - self.centre) @ self.planes > 0, axis=1)
            for batch in batches
        ]
        return (
            np.concatenate(sign_bits).view(">u4") | np.arange(self.n_trees) << HASH_BITS
        )

    def search(
        self,
        query: np.ndarray,
        exclude_mask: np.ndarray,
        k: int,
        decisive: int,
        miss: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of the candidates examined, at least ``k`` if that many exist.

        The search starts at the longest prefix that any tree shares with the query, then shortens the prefix in all
        trees at once. It stops when the probability of missing a row as close as the candidate at rank ``decisive``
        is at most ``miss``. The empty prefix matches every row.
        """
        shifts = np.arange(HASH_BITS + 1)[:, None]
        prefixes = self.hash_strings(query[None]) >> shifts
        lows, highs = (
            np.searchsorted(self.strings, (bound << shifts).T).T
            for bound in (prefixes, prefixes + 1)
        )
        seen = exclude_mask.copy()
        low = lows[0]
        high = lows[0]
        candidates = np.empty(0, np.int64)
        distances = np.empty(0)
        for dropped_bits in np.flatnonzero((highs > lows).any(axis=1)):
            starts = np.concatenate([lows[dropped_bits], high])
            stops = np.concatenate([low, highs[dropped_bits]])
            low = lows[dropped_bits]
            high = highs[dropped_bits]
            matched = np.zeros_like(seen)
            matched[self.rows[concat_ranges(starts, stops - starts)]] = True
            new_candidates = np.flatnonzero(matched & ~seen)
            seen |= matched
            candidates = np.concatenate([candidates, new_candidates])
            distances = np.concatenate(
                [
                    distances,
                    np.linalg.norm(self.vectors[new_candidates] - query, axis=1),
                ]
            )
            if len(candidates) >= k:
                radius = np.partition(distances, decisive - 1)[decisive - 1]
                if (
                    1 - self._agreement(query, radius) ** (HASH_BITS - dropped_bits)
                ) ** self.n_trees <= miss:
                    break
        return candidates, distances

    def _agreement(self, query: np.ndarray, radius: float) -> float:
        """Return the minimum per-bit collision probability between the query and a row within ``radius``."""
        query_norm = np.linalg.norm(query - self.centre)
        worst_case_norm = np.clip(
            math.sqrt(max(query_norm**2 - radius**2, 0)), *self.norm_range
        )
        if query_norm * worst_case_norm == 0:
            # The angle is undefined at the centre, so only an identical vector is guaranteed to collide.
            return float(radius == 0)
        return (
            1
            - np.arccos(
                np.clip(
                    (query_norm**2 + worst_case_norm**2 - radius**2)
                    / (2 * query_norm * worst_case_norm),
                    -1,
                    1,
                )
            )
            / math.pi
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours, or all if there are fewer, as ``query_id``, 1-based
    ``rank``, ``vec_id`` and ``score`` (the exact distance in double precision). Ties are broken by the smaller id.

    Both inputs have ``vec_id`` and ``embedding``; extra columns are ignored. A query never matches its own id and is
    compared only with vectors of the same dimension. Rows with a null id are dropped, as are vectors that are null,
    zero or contain a null or non-finite component. Duplicate rows count once, an id with several vectors of the same
    dimension keeps the lexicographically smallest, and empty input gives empty output.

    Every row is indexed. Shards are hash-partitioned by id, so identical vectors cannot cause skew, and each query
    block is searched against every shard.
    """
    spark = vectors.sparkSession
    valid_vectors = _filter_valid_vectors(vectors)
    valid_queries = _filter_valid_vectors(queries)
    n_shards = max(
        settings.min_shards, _estimate_partition_count(valid_vectors, settings)
    )
    n_blocks = _estimate_partition_count(valid_queries, settings)
    miss_probability = (1 - settings.recall) / 2
    max_shard_rank = _max_rank_per_shard(k, n_shards, miss_probability)

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(query_block):
            ids, matrix = _deduplicate_vectors(shard)
            forest = LSHForest(matrix, settings.n_trees, settings.seed)
            for query_id, query in zip(*_deduplicate_vectors(query_block)):
                candidates, distances = forest.search(
                    query, ids == query_id, k, max_shard_rank, miss_probability
                )
                top_k = np.lexsort((candidates, distances))[:k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        distances[top_k],
                    )
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    def group_by_tile(df: DataFrame) -> GroupedData:
        """Give each (shard, block) tile a task that AQE cannot coalesce, as it costs far more than its size suggests."""
        task_id = ((F.col("shard") * n_blocks + F.col("block")) % MAX_TASKS).cast("int")
        partitioned = repartition_by_index(
            df.withColumn("task", task_id), "task", n_shards * n_blocks
        )
        return partitioned.groupBy("task", "shard", "block", "length")

    prepare_workers(spark)
    shards = valid_vectors.select(
        "*",
        hash_partition_id(n_shards, "vec_id").alias("shard"),
        explode_partition_ids(n_blocks).alias("block"),
    )
    query_blocks = valid_queries.select(
        "*",
        explode_partition_ids(n_shards).alias("shard"),
        hash_partition_id(n_blocks, "vec_id").alias("block"),
    )
    neighbours = (
        group_by_tile(shards)
        .cogroup(group_by_tile(query_blocks))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors_with_id = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector"
    ).filter("vec_id IS NOT NULL")
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_non_zero = F.exists("vector", lambda component: component != 0)
    valid_vectors = count_duplicates(vectors_with_id, "vec_id", Scratch()).filter(
        is_finite & is_non_zero
    )
    return valid_vectors.select("vec_id", "vector", F.size("vector").alias("length"))


def _estimate_partition_count(df: DataFrame, settings: ForestSettings) -> int:
    """Estimate the ``shard_bytes`` partitions needed for the vectors as doubles, plus a hash and row index per tree."""
    total_bytes = df.agg(F.sum(8 * F.col("length") + 12 * settings.n_trees)).first()[0]
    return math.ceil((total_bytes or 1) / settings.shard_bytes)


def _max_rank_per_shard(k: int, n_shards: int, miss: float) -> int:
    """Return the within-shard rank that a global top-``k`` neighbour exceeds with probability at most ``miss``."""
    p_same_shard = 1 / n_shards
    rank_probabilities = [
        math.comb(k - 1, n_closer)
        * p_same_shard**n_closer
        * (1 - p_same_shard) ** (k - 1 - n_closer)
        for n_closer in range(k)
    ]
    return min(k, int(np.searchsorted(np.cumsum(rank_probabilities), 1 - miss)) + 1)


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and one vector per id, chosen deterministically regardless of shuffle order."""
    matrix = whole(table["vector"]).flatten().to_numpy().reshape(len(table), -1)
    order = np.lexsort(matrix.T[::-1])
    ids, first_indices = np.unique(table["vec_id"].to_numpy()[order], return_index=True)
    return ids, matrix[order[first_indices]].astype(np.float64)
