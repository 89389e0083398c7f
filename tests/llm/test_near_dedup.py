"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from starcast.llm import near_dedup, queries
from starcast.llm.arrays import mix64
from starcast.llm.components import connected_components, link_within_groups
from starcast.llm.darts import WeightedSets, compute_minhash_signatures
from starcast.llm.near_dedup import SimilaritySettings, near_duplicates
from starcast.scratch import Scratch
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    read_rows,
)


def brute_force_dedup(rows):
    shingles, postings = {}, defaultdict(set)
    for doc_id, text in rows:
        words = (text or "").lower().split()
        shingles[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in shingles[doc_id]:
            postings[shingle].add(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for id_a, id_b in {
        pair
        for ids in set(map(frozenset, postings.values()))
        for pair in combinations(sorted(ids), 2)
    }:
        a, b = shingles[id_a], shingles[id_b]
        if (
            clusters[id_a] is not clusters[id_b]
            and 5 * (a & b).total() >= 4 * (a | b).total()
        ):
            merged = clusters[id_a] | clusters[id_b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(clusters[doc_id]), doc_id == min(clusters[doc_id]))
        for doc_id, _ in rows
    ]


@pytest.mark.parametrize("scale", [0.3, 1, 40])
def test_minhash_estimates_weighted_jaccard_similarity(scale):
    left, right = np.random.default_rng(1).exponential(scale, (2, 30))
    elements = np.tile(mix64(np.arange(30, dtype=np.uint64)), 2)
    signatures = compute_minhash_signatures(
        WeightedSets(np.array([0, 30, 60]), elements, np.concatenate([left, right])),
        4096,
    )
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.03
    )
    assert (
        compute_minhash_signatures(
            WeightedSets(np.array([0, 30]), elements[:30], right), 4096
        )
        == signatures[1]
    ).all()


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(500, 700)],
        (7777, 7777),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "node long, root long"), Scratch()
    )
    assert_same_rows(
        result_df,
        [(node, 0) for node in chain]
        + [(node, 500) for node in [*range(500, 700), 900]],
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(104)]
    at_threshold = [words, words[:84]]
    below_threshold = [words[::-1], words[::-1][:83]]
    texts = [
        *map(" ".join, at_threshold + below_threshold),
        *EDGE_CASE_TEXTS,
        " A ",
        "long text " * 130_000,
        "long text " * 9,
    ]
    rows = [*enumerate(texts), (1, texts[1])]
    expected = brute_force_dedup(rows)
    assert [cluster_id for _, cluster_id, _ in expected[:7]] == [0, 0, 2, 3, 4, 4, 4]
    assert_same_rows(near_duplicates(documents(spark, [*rows, (None, "a")])), expected)
    assert to_tuples(near_duplicates(documents(spark, []))) == []


def test_finds_all_matches_when_groups_span_multiple_blocks(spark):
    """Cover exact duplicates, near duplicates on both sides of the threshold, chained edits and a shared passage."""
    base = prose(1, 150)
    passage = prose(2, 100)
    chain = [prose(3, 150)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 2, step))
    dissimilar = [
        apply_random_edits(base, 4 + seed % 2, seed) for seed in range(100, 120)
    ]
    texts = (
        [base] * 30
        + [apply_random_edits(base, 1 + seed % 3, seed) for seed in range(60)]
        + chain
    )
    texts += (
        dissimilar
        + [apply_random_edits(text, 1, 7) for text in dissimilar]
        + [f"{passage} {prose(seed, 16)}" for seed in range(200, 260)]
    )
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    settings = SimilaritySettings(block_rows=16, block_bytes=16_000)
    assert_same_rows(
        near_duplicates(documents(spark, rows), settings), brute_force_dedup(rows)
    )


def test_duplicate_rows_are_compared_once(spark, monkeypatch):
    row_counts = []

    def link_spy(members_df, *args):
        row_counts.append(members_df.count())
        return link_within_groups(members_df, *args)

    monkeypatch.setattr(near_dedup, "link_within_groups", link_spy)
    rows = [(1, prose(1, 150)), (2, apply_random_edits(prose(1, 150), 1, 0))] * 500
    assert_same_rows(
        near_duplicates(documents(spark, rows)), [(1, 1, True), (2, 1, False)] * 500
    )
    assert row_counts == [2, 2]


def test_matches_brute_force_on_sample_corpus(spark, sample_tables):
    expected = brute_force_dedup(
        read_rows(sample_tables, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.find_near_duplicates(spark, sample_tables), expected)
