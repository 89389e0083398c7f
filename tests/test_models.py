"""Tests for trained models, using held-out accuracy and brute-force reference results."""

import math
import threading
from collections import defaultdict
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from starcast.operators.boosting import MAX_SHIPPED_NODES, TreeSettings, boost
from starcast.operators.catalogue import recommend_unrated_businesses
from starcast.operators.features import (
    Lookups,
    attach_features,
    split_pair_sets,
    cast_pairs,
)
from starcast.operators.model import QUICK, TrainingSet, train
from starcast.plans.deliveries_sql import SCAN_PAIRS_CSV
from starcast.plans.features import build_train_and_score_inputs
from starcast.plans.features_sql import SCORE_PAIRS, TRAIN_PAIRS
from starcast.session import create_literal_df
from starcast.sources.tables import Tables
from tests.compare import assert_same_rows, rmse, run_sql, to_tuples
from tests.made_up import make_edge_case_rows, pairs, write_tables


@pytest.fixture(scope="module")
def sample_sets(spark, sample_tables):
    return split_pair_sets(build_train_and_score_inputs(Tables(spark, sample_tables)))


def assert_beats_mean_baseline(predictions_df, tables_dir):
    labels = sorted(to_tuples(run_sql(SCORE_PAIRS, tables_dir)))
    rows = sorted(
        to_tuples(
            predictions_df.select("line_no", "user_id", "business_id", "prediction")
        )
    )
    assert [row[:3] for row in rows] == [label[:3] for label in labels]
    assert all(math.isfinite(row[3]) for row in rows)
    assert len({row[1:] for row in rows}) == len({row[1:3] for row in rows})
    [(mean,)] = to_tuples(
        run_sql(f"SELECT avg(rating) FROM ({TRAIN_PAIRS})", tables_dir)
    )
    scored = [
        (label[3], row[3]) for label, row in zip(labels, rows) if label[3] is not None
    ]
    assert rmse(rating - pred for rating, pred in scored) <= 0.9 * rmse(
        rating - mean for rating, _ in scored
    )


def test_each_tree_fits_residuals_of_previous_trees(spark):
    """Each stump splits on the feature with the largest residual effect, so features alternate as effects shrink."""
    bit_exprs = [f"getbit(id, {pos}) AS {name}" for pos, name in enumerate("abc")]
    df = spark.range(64).selectExpr(
        "id AS line_no", *bit_exprs, "8D * a + 3 * b + 2 * c AS rating"
    )
    model = train(
        df,
        TreeSettings(12, 1, 1, learning_rate=0.3, row_share=1, input_share=1),
        list("abc"),
    )
    effects, expected = [0.0, 3.0, 2.0], []
    for _ in range(12):
        expected.append(math.hypot(*effects) / 2)
        effects[effects.index(max(effects))] *= 0.7
    assert model.rmse_by_tree_count(df) == pytest.approx(expected)


def test_cache_eviction_during_fit_does_not_change_predictions(spark, sample_sets):
    training_set = TrainingSet.prepare(sample_sets[0])
    settings = replace(QUICK, n_trees=6)
    baseline_model = training_set.fit(settings)
    fit_done = threading.Event()
    jsc = spark.sparkContext._jsc

    def evict_cached_blocks():
        while not fit_done.wait(0.1):
            for rdd_id in list(jsc.getPersistentRDDs()):
                jsc.env().blockManager().master().removeRdd(rdd_id, False)

    threading.Thread(target=evict_cached_blocks, daemon=True).start()
    try:
        model_with_eviction = training_set.fit(settings)
    finally:
        fit_done.set()
    assert_same_rows(
        model_with_eviction.predict(sample_sets[1]),
        baseline_model.predict(sample_sets[1]),
    )


def test_small_ensemble_writes_no_extra_checkpoints(spark, sample_sets):
    training_set = TrainingSet.prepare(sample_sets[0])
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    training_set.fit(replace(QUICK, n_trees=6))
    assert set(checkpoint_dir.iterdir()) <= existing_checkpoints


def test_fit_reuses_materialized_feature_vectors(sample_sets, monkeypatch, capsys):
    def explain_and_boost(matrix, settings):
        matrix.explain()
        return boost(matrix, settings)

    monkeypatch.setattr("starcast.operators.model.boost", explain_and_boost)
    TrainingSet.prepare(sample_sets[0]).fit(replace(QUICK, n_trees=1))
    plan = capsys.readouterr().out
    assert "Scan ExistingRDD" in plan and "Project" not in plan


@pytest.mark.parametrize("chosen", ["b", "ca", "cab"])
def test_selecting_features_at_fit_matches_selecting_at_prepare(spark, chosen):
    feature_exprs = ["id % 2 AS a", "nullif(id % 5, 4) AS b", "10 * (id % 7) AS c"]
    df = spark.range(140).selectExpr(
        "id AS line_no", *feature_exprs, "4D * a + coalesce(b, 9) + c / 10 AS rating"
    )
    settings = TreeSettings(3, 2, 1, learning_rate=0.5)
    subset_model = TrainingSet.prepare(df, list("abc")).fit(settings, list(chosen))
    assert_same_rows(
        subset_model.predict(df), train(df, settings, list(chosen)).predict(df)
    )


def test_scoring_trees_in_chunks_does_not_change_predictions(sample_sets, monkeypatch):
    model = train(sample_sets[0], replace(QUICK, n_trees=5))
    expected = to_tuples(model.predict(sample_sets[1]))
    monkeypatch.setattr("starcast.operators.boosting.MAX_SHIPPED_NODES", 70)
    assert_same_rows(model.predict(sample_sets[1]), expected)


@pytest.mark.parametrize("shipped_nodes", [MAX_SHIPPED_NODES, 1500])
def test_large_model_uses_arrow_batches_and_matches_row_scoring(
    sample_sets, monkeypatch, capsys, shipped_nodes
):
    model = train(sample_sets[0], TreeSettings(n_trees=4, min_leaf_rows=10))
    expected = to_tuples(model.predict(sample_sets[1]))
    monkeypatch.setattr("starcast.operators.tree_scoring.MAX_ROW_BY_ROW_NODES", 0)
    monkeypatch.setattr("starcast.operators.boosting.MAX_SHIPPED_NODES", shipped_nodes)
    batch_scored_df = replace(model).predict(sample_sets[1])
    batch_scored_df.explain()
    assert "ArrowEvalPython" in capsys.readouterr().out
    assert_same_rows(batch_scored_df, expected)


@pytest.mark.parametrize("min_leaf_rows", [1, 100])
def test_batch_scoring_handles_thresholds_missing_values_and_single_leaf_trees(
    spark, monkeypatch, min_leaf_rows
):
    train_df = spark.range(40).selectExpr(
        "id AS line_no", "nullif(id % 4, 3) AS a", "pow(id % 4, 2) AS rating"
    )
    model = train(train_df, TreeSettings(2, 3, min_leaf_rows), ["a"])
    values = [None, math.nan, -math.inf, -1.0, 0.0, 0.5, 0.51, 1.5, 2.0, math.inf]
    edge_cases_df = create_literal_df(
        spark, enumerate(values), {"line_no": "bigint", "a": "double"}
    )
    expected = to_tuples(model.predict(edge_cases_df).drop("a"))
    monkeypatch.setattr("starcast.operators.tree_scoring.MAX_ROW_BY_ROW_NODES", 0)
    batch_model = replace(model)
    assert_same_rows(batch_model.predict(edge_cases_df).drop("a"), expected)
    assert batch_model.predict(edge_cases_df.filter("line_no < 0")).collect() == []


@pytest.mark.parametrize(
    ("row_by_row_nodes", "shipped_nodes"), [(0, MAX_SHIPPED_NODES), (40, 70)]
)
def test_large_model_gives_same_rmse_without_sending_all_trees_to_each_task(
    sample_sets, monkeypatch, row_by_row_nodes, shipped_nodes
):
    model = train(sample_sets[0], replace(QUICK, n_trees=5))
    expected = model.rmse_by_tree_count(sample_sets[1])
    monkeypatch.setattr(
        "starcast.operators.tree_scoring.MAX_ROW_BY_ROW_NODES", row_by_row_nodes
    )
    monkeypatch.setattr("starcast.operators.boosting.MAX_SHIPPED_NODES", shipped_nodes)
    monkeypatch.setattr(
        model.trees,
        "evaluateEachIteration",
        lambda *_: pytest.fail("Every task got all trees."),
    )
    skewed_df = (
        sample_sets[1]
        .filter("line_no % 9 = 0")
        .union(sample_sets[1].filter("line_no % 9 > 0"))
    )
    assert replace(model).rmse_by_tree_count(skewed_df) == pytest.approx(
        expected, rel=1e-12
    )


def test_boosting_applies_configured_learning_rate(spark):
    """The first stump fits the full effect of ``a``; the second fits a quarter of the effect of ``b``."""
    df = spark.range(40).selectExpr(
        "id AS line_no", "id % 2 AS a", "id DIV 20 AS b", "4D * a + b AS rating"
    )
    settings = TreeSettings(2, 1, 1, learning_rate=0.25, row_share=1, input_share=1)
    model = TrainingSet.prepare(df, ["a", "b"]).fit(settings)
    assert model.rmse(df) == pytest.approx(0.5 * 0.75)


@pytest.mark.parametrize(
    "wrong",
    [{"n_trees": 0}, {"row_share": 0}, {"input_share": 1.5}, {"learning_rate": 1.2}],
)
def test_rejects_invalid_tree_settings(wrong):
    with pytest.raises(ValueError):
        TreeSettings(**wrong)


@pytest.mark.parametrize(
    ("tables", "settings", "k"),
    [
        ("sample_tables", QUICK, 10),
        (
            "sample_tables",
            replace(QUICK, n_trees=4, max_depth=17, min_leaf_rows=10),
            10,
        ),
        ("awkward_tables", replace(QUICK, n_trees=5, max_depth=6, min_leaf_rows=1), 3),
        ("awkward_tables", replace(QUICK, n_trees=1, min_leaf_rows=5000), 50),
    ],
)
def test_recommendations_match_brute_force_top_k(spark, request, tables, settings, k):
    raw = Tables(spark, request.getfixturevalue(tables))
    lookups = Lookups.derive(raw).materialized()
    train_pairs_df = raw["train_pairs"]
    model = train(attach_features(cast_pairs(train_pairs_df), lookups), settings)
    assert (
        settings.max_depth <= 6 or model.trees.totalNumNodes > 4 * 64 * settings.n_trees
    )
    users_df = (
        raw["user_records"]
        .select("user_id")
        .union(train_pairs_df.select("user_id"))
        .distinct()
    )
    all_pairs_df = users_df.crossJoin(
        raw["business_records"].select("business_id").distinct()
    )
    unseen_df = all_pairs_df.join(
        train_pairs_df, ["user_id", "business_id"], "left_anti"
    )
    candidates_by_user = defaultdict(list)
    scored_df = model.predict(attach_features(unseen_df, lookups)).select(
        "user_id", "business_id", "prediction"
    )
    for user_id, business_id, prediction in to_tuples(scored_df):
        candidates_by_user[user_id].append((-prediction, business_id))
    expected = [
        (user_id, rank, business_id, -negated_score)
        for user_id, candidates in candidates_by_user.items()
        for rank, (negated_score, business_id) in enumerate(
            sorted(candidates)[:k], start=1
        )
    ]
    assert_same_rows(
        recommend_unrated_businesses(model, lookups, train_pairs_df, k), expected
    )
