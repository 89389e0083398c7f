"""Tests for model evaluation, hyperparameter search and feature selection."""

import math
from dataclasses import replace
from statistics import pstdev

import pytest

from starcast.operators.model import QUICK, TrainingSet
from starcast.operators.selection import (
    EliminationStep,
    SearchSpace,
    run_trials,
    select_smallest_within_tolerance,
)
from starcast.plans.experiments_sql import BASELINE_RMSE
from starcast.plans.features import build_training_inputs
from starcast.plans.features_sql import TRAIN_PAIRS
from starcast.sources.tables import Tables
from tests.compare import rmse, run_sql, to_tuples
from tests.made_up import make_edge_case_rows, pairs, write_tables

RATED_TRAIN_PAIRS = f"SELECT * FROM ({TRAIN_PAIRS}) WHERE rating IS NOT NULL"


@pytest.fixture(scope="module")
def mean_rmse(sample_tables):
    """Return the held-out RMSE of a baseline that always predicts the mean training rating."""
    return {
        name: error
        for name, _, error in to_tuples(run_sql(BASELINE_RMSE, sample_tables))
    }["train_mean"]


@pytest.fixture(scope="module")
def rating_spread(sample_tables):
    return pstdev(
        row[3] for row in to_tuples(run_sql(RATED_TRAIN_PAIRS, sample_tables))
    )


@pytest.fixture(scope="module")
def tables_without_labels(tmp_path_factory):
    train_rows = pairs(*[(f"u{i}", "b", "4") for i in range(30)])
    return write_tables(
        tmp_path_factory.mktemp("unlabelled"),
        train_pairs=train_rows,
        score_pairs=pairs(("u", "b")),
    )


def test_large_fits_run_sequentially_and_match_parallel_results(
    spark, sample_tables, monkeypatch
):
    train_df = build_training_inputs(Tables(spark, sample_tables))
    candidates = [replace(QUICK, n_trees=n_trees) for n_trees in (1, 2)]
    parallel_trials = run_trials(train_df, candidates)
    original_fit = TrainingSet.fit
    events = []

    def spy_fit(*args):
        events.append("start")
        model = original_fit(*args)
        events.append("end")
        return model

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    monkeypatch.setattr("starcast.operators.model.CACHED_ROWS_PER_CORE", 1)
    for sequential, parallel in zip(
        run_trials(train_df, candidates), parallel_trials, strict=True
    ):
        assert sequential.fold_rmse == pytest.approx(parallel.fold_rmse, rel=1e-12)
    assert events == ["start", "end"] * 4


def test_search_is_deterministic_and_within_bounds():
    space = SearchSpace(max_depth=(2, 3), learning_rate=(0.01, 0.02))
    first, *sampled = space.draw(50)
    assert first == QUICK and [first, *sampled] == space.draw(50)
    assert all(
        trial.max_depth in (2, 3) and 0.01 <= trial.learning_rate <= 0.02
        for trial in sampled
    )


def test_small_sample_covers_hyperparameter_range():
    assert sorted(
        trial.max_depth for trial in SearchSpace(max_depth=(3, 6)).draw(5)[1:]
    ) == [3, 4, 5, 6]


def test_selects_smallest_feature_set_within_tolerance():
    errors = {"abcd": 1.0, "abc": 0.9, "ab": 0.905, "a": 0.95}
    steps = [
        EliminationStep(tuple(features), features[-1], error)
        for features, error in errors.items()
    ]
    assert [
        len(select_smallest_within_tolerance(steps, tol).inputs)
        for tol in (0, 0.01, 0.1)
    ] == [3, 2, 1]
