"""Connected components, computed within groups of rows without enumerating pairs, or from an edge table."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.skew import explode_partition_ids, join_groups, hash_partition_id
from starcast.llm.tasks import iter_sorted_groups, map_batches
from starcast.scratch import Scratch

# Takes a row index and candidate row indices within a block, and returns a mask of the matching candidates.
Comparison = Callable[[int, np.ndarray], np.ndarray]

BLOCKS_PER_BATCH = 256


def link_within_groups(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch], Comparison],
    block_weight: int,
    scratch: Scratch,
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connectivity as an all-pairs comparison within each ``group``.

    ``members`` is a materialized table of ``group``, ``node``, the row's ``weight`` and any columns ``compare`` reads.
    Each task processes blocks of about ``block_weight`` and emits one edge per row instead of all pairs. Larger groups
    are split into blocks, with the group's pivot row replicated to each. Rows connected to the pivot need no pairwise
    comparison, so a group of near-duplicates has linear cost. Only the remaining rows are compared with every block.
    """
    group_sizes = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("n_blocks"),
        F.min_by("node", F.xxhash64("node")).alias("pivot"),
    )
    skewed_groups, metrics = scratch.materialize_and_measure(
        group_sizes.filter("n_blocks > 1"), n_groups=F.count("*")
    )
    blocks = members.withColumns({"block": F.col("group"), "root": F.col("node")})
    if not metrics["n_groups"]:
        return _find_block_components(blocks, compare).drop("block")
    block_edges, tiles = _split_skewed_groups(
        members, skewed_groups, compare, block_weight, scratch
    )
    blocks = blocks.join(skewed_groups, "group", "left_anti").unionByName(
        tiles.select(blocks.columns)
    )
    return block_edges.unionByName(_find_block_components(blocks, compare)).drop(
        "block"
    )


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each connected ``node`` with the minimum node of its component as ``root``.

    In each iteration, a node takes its minimum neighbour as its parent. The parent edge is shortcut to the grandparent
    and all other edges are moved to their endpoints' parents, until only stars remain (after Liu and Tarjan, 2019).
    The edge count never grows, and even a chain of length n converges in about log(n) iterations.
    """
    with Scratch() as iteration_scratch:
        edges = iteration_scratch.materialize(
            _orient_edges(input_edges, "node", "root").distinct()
        )
        while True:
            nodes, metrics = iteration_scratch.materialize_and_measure(
                _aggregate_neighbours(edges),
                unsettled=F.count_if(F.expr("parent < node AND parent < greatest")),
            )
            if not metrics["unsettled"]:
                return scratch.materialize(
                    nodes.select("node", F.col("parent").alias("root"))
                )
            for endpoint in ("node", "root"):
                parents = nodes.select("node", "parent", "degree").toDF(
                    endpoint, f"{endpoint}_parent", "degree"
                )
                edges = join_groups(edges, parents, endpoint, "degree").drop("degree")
            src = F.when(
                F.col("root") == F.col("node_parent"), F.col("node")
            ).otherwise(F.col("node_parent"))
            edges = iteration_scratch.materialize(
                _orient_edges(edges, src, "root_parent")
            )
            iteration_scratch.release(keep_latest=1)


def _orient_edges(edges: DataFrame, src: Column | str, dst: str) -> DataFrame:
    return edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    ).filter("node > root")


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    neighbours = edges.union(edges.select("root", "node")).groupBy("node")
    parent = F.least(F.min("root"), "node")
    return neighbours.agg(
        parent.alias("parent"),
        F.max("root").alias("greatest"),
        F.count("*").alias("degree"),
    )


def _split_skewed_groups(
    members: DataFrame,
    skewed_groups: DataFrame,
    compare,
    block_weight: int,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return intra-block edges, and extra blocks that pair rows not connected to the pivot with their whole group."""
    rows = join_groups(members, skewed_groups, "group", "n_blocks").withColumn(
        "root", F.col("node")
    )
    partitioned = rows.withColumn("part", hash_partition_id(F.col("n_blocks"), "node"))
    pivots = rows.filter("node = pivot").withColumn(
        "part", explode_partition_ids(F.col("n_blocks"))
    )
    block_id = F.xxhash64("group", "part")
    block_edges = scratch.materialize(
        _find_block_components(
            partitioned.unionByName(pivots).withColumn("block", block_id), compare
        ).distinct()
    )

    pivot_edges = pivots.select(block_id.alias("block"), "node").join(
        block_edges, ["block", "node"]
    )
    pivot_roots = pivot_edges.select(
        "block", "root", F.lit(True).alias("anchored")
    ).distinct()
    with_roots = (
        partitioned.drop("root")
        .withColumn("block", block_id)
        .join(block_edges, ["block", "node"])
    )
    root = F.when(F.col("anchored"), F.col("pivot")).otherwise(F.col("root"))
    relabelled = scratch.materialize(
        with_roots.join(pivot_roots, ["block", "root"], "left").withColumn("root", root)
    )

    unmatched_by_group = relabelled.filter("root != pivot").groupBy("group")
    split_counts = unmatched_by_group.agg(
        F.ceil(F.sum("weight") / block_weight).alias("n_cuts"),
        F.max("n_blocks").alias("size"),
    )
    pending_rows = join_groups(
        relabelled, scratch.materialize(split_counts), "group", "size"
    )
    replicated = pending_rows.withColumn("cut", explode_partition_ids(F.col("n_cuts")))
    unmatched = pending_rows.filter("root != pivot").withColumn(
        "cut", hash_partition_id(F.col("n_cuts"), "node", "group")
    )
    tiles = replicated.unionByName(
        unmatched.withColumn("part", explode_partition_ids(F.col("n_blocks")))
    )
    return block_edges, tiles.withColumn("block", F.xxhash64("group", "part", "cut"))


def _find_block_components(
    df: DataFrame, compare: Callable[[pa.RecordBatch], Comparison]
) -> DataFrame:
    """Return each row's ``block``, ``node`` and the minimum ``root`` it is connected to within the block."""

    def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labelled_blocks = (
            np.stack(
                [
                    block["block"].to_numpy(),
                    block["node"].to_numpy(),
                    _find_min_roots(block, compare(block)),
                ]
            )
            for block in iter_sorted_groups(batches, "block")
        )
        while chunk := list(islice(labelled_blocks, BLOCKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.concatenate(chunk, axis=1)), ["block", "node", "root"]
            )

    blocks = df.repartition("block").sortWithinPartitions("block")
    return map_batches(blocks, label_components, "block long, node long, root long")


def _find_min_roots(block: pa.RecordBatch, is_match: Comparison) -> np.ndarray:
    """Find each row's minimum root by graph traversal, comparing only against unvisited rows."""
    initial_roots = block["root"].to_numpy()
    roots = initial_roots.copy()
    unvisited = np.argsort(initial_roots)
    while len(unvisited):
        root = initial_roots[unvisited[0]]
        n_same_root = np.searchsorted(initial_roots[unvisited], root, "right")
        frontier = unvisited[:n_same_root].tolist()
        unvisited = unvisited[n_same_root:]
        while frontier and len(unvisited):
            matches = is_match(frontier.pop(), unvisited)
            if matches.any():
                reached = (
                    matches
                    if matches.all()
                    else np.isin(
                        initial_roots[unvisited], initial_roots[unvisited[matches]]
                    )
                )
                roots[unvisited[reached]] = root
                frontier += unvisited[reached].tolist()
                unvisited = unvisited[~reached]
    return roots
