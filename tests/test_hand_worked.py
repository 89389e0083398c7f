"""Tests for reports on small synthetic datasets with ties and nulls, using hand-calculated expected results."""

import math

import pytest

from starcast.jobs import discover_table_jobs
from starcast.operators.reports import figures
from tests.compare import assert_same_rows
from tests.made_up import NAN, pairs, write_tables


def scores(*rows: tuple) -> list[dict]:
    return [
        dict(zip(("line_no", "user_id", "business_id", "prediction"), row))
        for row in rows
    ]


def make_job_runner(spark, tables_dir):
    return lambda name, **options: discover_table_jobs()[name](
        spark, tables_dir, **options
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a job runner over a small scored dataset.

    Lines 1 to 4 have absolute errors of 1, 3, 0.5 and 0.5. Line 5 has no rating, line 6 has a NaN
    prediction, and line 7 has no prediction.
    """
    labels = [
        ("u", "a", "5"),
        ("u", "a", "1"),
        ("new", "b", "4"),
        ("u", "x", "4"),
        ("u", "b", None),
        ("new", "x", "2"),
    ]
    predicted = [
        (1, "u", "a", 4.0),
        (2, "u", "a", 4.0),
        (3, "new", "b", 3.5),
        (4, "u", "y", 4.5),
        (5, "u", "b", 4.5),
    ]
    tables_dir = write_tables(
        tmp_path_factory.mktemp("scored"),
        user_records=[{"user_id": "u", "average_stars": stars} for stars in ("1", "4")]
        + [{"user_id": "silent"}],
        business_records=[
            {
                "business_id": "a",
                "name": "Cafe",
                "stars": "2",
                "state": "NV",
                "city": "Reno",
            },
            {"business_id": "b", "stars": "3", "state": "NV"},
        ],
        reviews=[{"review_id": "r", "user_id": "u", "business_id": "a", "stars": 5.0}],
        photos=[{"photo_id": "p", "business_id": "x"}],
        train_pairs=pairs(("u", "a", "5"), ("u", "a", "3"), ("other", "b", "n/a")),
        score_pairs=pairs(*labels, ("u", "a", "3")),
        outside_scores=scores(*predicted, (6, "new", "x", NAN), (9, "new", "b", 2.0)),
    )
    return make_job_runner(spark, tables_dir)


@pytest.fixture(scope="module")
def run_neighbours(spark, tmp_path_factory):
    """Return a job runner over ratings with known item-item similarities.

    Across three shared users, a and b have a similarity of 1, c has a similarity of 0.5 with both,
    and d is perfectly negatively correlated with both.
    """
    stars = {"a": "135", "b": "135", "c": "153", "d": "531"}
    train_rows = [
        (f"p{user}", business, rating)
        for business, row in stars.items()
        for user, rating in enumerate(row)
    ]
    tables_dir = write_tables(
        tmp_path_factory.mktemp("neighbours"),
        train_pairs=pairs(
            *train_rows,
            ("u", "b", "5"),
            ("u", "d", None),
            ("v", "c", "2"),
            ("w", "d", "1"),
        ),
        score_pairs=pairs(
            ("u", "a", "4"),
            ("v", "b", "4"),
            ("w", "c", "5"),
            ("w", "z", "5"),
            ("u", "c", None),
        ),
        outside_scores=scores((1, "u", "a", 3.0), (3, "w", "c", 4.0)),
    )
    return make_job_runner(spark, tables_dir)


def test_errors_by_cold_start(run):
    known = ("known", 4, 2, 2.0, math.sqrt(5))
    cold_start = [
        ("new_user", 1, 1, 0.5, 0.5),
        ("new_business", 1, 1, 0.5, 0.5),
        ("both_new", 1, 0, None, None),
    ]
    assert_same_rows(run("error_by_cold_start"), [known, *cold_start])


def test_errors_by_location(run):
    cities = [
        ("city", "NV", "Reno", 2, math.sqrt(5)),
        ("city", "NV", None, 1, 0.5),
        ("city", None, None, 1, 0.5),
    ]
    states = [
        ("state", "NV", None, 3, math.sqrt(10.25 / 3)),
        ("state", None, None, 1, 0.5),
    ]
    assert_same_rows(
        run("error_by_location"),
        [*cities, *states, ("all", None, None, 4, math.sqrt(10.5 / 4))],
    )


def test_errors_by_true_rating(run):
    expected = [
        (1.0, 1, 4.0, 3.0, 0, 0, 0, 1, 0),
        (4.0, 2, 4.0, 0.5, 2, 0, 0, 0, 0),
        (5.0, 1, 4.0, 1.0, 0, 1, 0, 0, 0),
    ]
    assert_same_rows(run("error_by_true_rating"), expected)


def test_worst_predicted_businesses_break_ties_by_id(run):
    worst_df = run("worst_predicted_businesses", k=2, min_lines=1)
    assert_same_rows(
        worst_df, [(1, "a", "Cafe", 2, math.sqrt(5)), (2, "b", None, 1, 0.5)]
    )


def test_prediction_audit_reports_each_issue_type(run):
    expected = [
        (4, "u", "x", "other_pair"),
        (6, "new", "x", "no_value"),
        (7, "u", "a", "missing"),
    ]
    assert_same_rows(
        run("audit_prediction_file"), [*expected, (9, "new", "b", "surplus")]
    )


def test_matching_by_pair_uses_last_finite_prediction(run):
    result_df = run("match_predictions_by_pair").select(
        "line_no", "n_predictions", "prediction", "abs_error"
    )
    matched_rows = [
        (1, 2, 4.0, 1.0),
        (2, 2, 4.0, 3.0),
        (3, 2, 2.0, 2.0),
        (5, 1, 4.5, None),
        (7, 2, 4.0, 1.0),
    ]
    assert_same_rows(result_df, [*matched_rows, (4, 0, None, None), (6, 0, None, None)])


def test_top_scores_skip_training_pairs_and_break_ties_by_id(run):
    assert_same_rows(
        run("top_scored_per_user"),
        [("u", 1, "b", 4.5), ("u", 2, "y", 4.5), ("new", 1, "b", 2.0)],
    )


def test_cold_start_imputes_mean_of_latest_valid_stars(run):
    assert_same_rows(run("cold_start_means"), [(1, 4.0, 2, 2.5)])
    features_df = (
        run("cold_start_mean_features")
        .filter("line_no IN (3, 4)")
        .drop("user_id", "business_id")
    )
    assert_same_rows(
        features_df, [(3, False, True, 4.0, 3.0), (4, True, False, 4.0, 2.5)]
    )


def test_side_table_coverage(run):
    sources = ["user_records", "business_records", "reviews", "tips", "photos"]
    train = [
        ("train", source, 3, *counts)
        for source, *counts in zip(sources, [2, 3, 2, 0, 0], [1, 0, 1, 2, 2])
    ]
    score = [
        ("score", source, 7, *counts)
        for source, *counts in zip(sources, [5, 5, 3, 0, 2], [1, 1, 4, 5, 2])
    ]
    assert_same_rows(run("side_table_coverage"), train + score)


def test_drift_counts_values_outside_training_range(run):
    """Business stars range from 2 to 3 in training; two scoring rows get the unknown-business default of 3.5."""
    drift_df = run("feature_range_drift").filter(
        "feature IN ('bus_avg_stars', 'usr_useful')"
    )
    assert_same_rows(
        drift_df,
        [
            ("bus_avg_stars", 0, 0, 7 / 3, 19 / 7, 0, 2),
            ("usr_useful", 3, 7, None, None, 0, 0),
        ],
    )


def test_training_matrix_counts_dropped_unrated_rows(run):
    assert figures(run("assemble_training_matrix")) == {"n_unrated": 1}


def test_history_features_exclude_reviews_of_the_same_pair(spark, tmp_path):
    review_rows = [
        ("u", "a", 1e300, 2**62),
        ("u", "b", 4.0, -1),
        ("u", "b", NAN, None),
        ("v", "a", 1.0, None),
    ]
    reviews = [
        dict(zip(("user_id", "business_id", "stars", "useful"), row))
        for row in review_rows
    ]
    tables_dir = write_tables(
        tmp_path,
        reviews=reviews,
        train_pairs=pairs(("u", "a")),
        score_pairs=pairs(("new", "b")),
    )
    columns = [
        f"{prefix}_other_{name}"
        for prefix in ("usr", "bus")
        for name in ("reviews", "stars", "useful")
    ]
    history_df = make_job_runner(spark, tables_dir)("review_history_features").select(
        "pair_set", *columns
    )
    assert_same_rows(
        history_df,
        [("train", 2, 4.0, -1.0, 1, 1.0, None), ("score", 0, None, None, 2, 4.0, -1.0)],
    )
