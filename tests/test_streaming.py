"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import importlib
import random

import pytest
from pyspark.sql import functions as F

from starcast.jobs import discover_table_jobs
from starcast.operators.features import attach_features
from starcast.sources.store import Store
from starcast.sources.tables import Tables
from starcast.streaming import records, scoring
from starcast.streaming.scoring_sql import STREAM_PAIR_FEATURES
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.made_up import make_edge_case_rows, pairs, write_part, write_tables

STREAMED_TABLES = {
    "stream_ingest_deliveries": ["delivery_lines"],
    "stream_user_profiles": ["user_records"],
    "stream_pair_activity": ["reviews", "tips"],
    "stream_photo_business_stats": ["photos"],
    "stream_business_monthly_stars": ["reviews"],
    "stream_pair_features": ["score_pairs"],
    "stream_error_report": ["score_pairs", "outside_scores"],
}


@pytest.fixture
def run_with_stops(spark, tmp_path, stop_at_publishing):
    """Return a runner that feeds a job the edge-case rows in three shuffled batches.

    The job is interrupted once just after committing a batch and once just before.
    """

    def run(job, streamed_tables):
        static_rows = make_edge_case_rows()
        streamed_rows = {name: static_rows.pop(name) for name in streamed_tables}
        tables_dir = write_tables(tmp_path / "tables", **static_rows)
        store_dir = str(tmp_path / "store")
        for rows in streamed_rows.values():
            random.Random(len(rows)).shuffle(rows)

        def run_batch(batch_index):
            for name, rows in streamed_rows.items():
                write_part(tables_dir, name, rows[batch_index::3], part=batch_index + 1)
            return job(spark, tables_dir, store_dir)

        run_batch(0)
        with stop_at_publishing(published=True):
            run_batch(1)
        with stop_at_publishing(published=False):
            run_batch(2)
        return job(spark, tables_dir, store_dir), Store(spark, store_dir)

    return run


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_independent_of_batching_order_and_restarts(
    awkward_tables, run_with_stops, name
):
    job = discover_table_jobs()[name]
    df, store = run_with_stops(job, STREAMED_TABLES[name])
    assert store.current().number == 3
    assert_matches_sql(
        df,
        getattr(importlib.import_module(f"{job.__module__}_sql"), name.upper()),
        awkward_tables,
    )


def test_batch_above_broadcast_threshold_produces_same_features(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr("starcast.operators.features.MAX_BROADCAST_ID_BYTES", 0)
    assert_matches_sql(
        scoring.stream_pair_features(spark, awkward_tables),
        STREAM_PAIR_FEATURES,
        awkward_tables,
    )


def test_running_stream_updates_monthly_totals_and_quarantines_undated_reviews(
    spark, tmp_path
):
    def make_review(review_id, date, stars):
        ids = {"review_id": review_id, "user_id": "u", "business_id": "b"}
        return ids | {"date": date, "stars": stars, "text": f"about {review_id}"}

    def await_monthly_totals():
        query.processAllAvailable()
        return store.read(records.MONTH_TOTALS).select(
            F.month("month_start"), "n_reviews", "sum_stars"
        )

    initial = [
        make_review("r1", "2015-1-9", 5.0),
        make_review("r2", "2019-06-30", 1.0),
        make_review("r3", "soon", 2.0),
    ]
    tables_dir = write_tables(tmp_path / "odd [name]", reviews=initial)
    store = Store(spark, str(tmp_path / "store"))
    query = records.start_monthly_stars(
        Tables(spark, tables_dir).stream("reviews"), store, "100 milliseconds"
    )
    try:
        assert_same_rows(await_monthly_totals(), [(1, 1, 5.0), (6, 1, 1.0)])
        write_part(
            tables_dir,
            "reviews",
            [*initial, make_review("r4", "2015-01-31", 3.0)],
            part=1,
        )
        assert_same_rows(await_monthly_totals(), [(1, 2, 8.0), (6, 1, 1.0)])
    finally:
        query.stop()
    assert to_tuples(store.read(records.UNDATED_REVIEWS)) == [
        ("r3", "u", "b", 2.0, None, None, None, "soon", "about r3")
    ]


def test_state_keeps_only_unmatched_lines_and_is_written_incrementally(spark, tmp_path):
    labels = pairs(("u", "b", "5"), ("u", "b", None), ("u", "b", "1"))
    tables_dir = write_tables(tmp_path / "tables", score_pairs=labels)
    store = Store(spark, str(tmp_path / "store"))
    assert_same_rows(
        scoring.stream_error_report(spark, tables_dir, store.root),
        [(n, 0, None) for n in range(5)],
    )
    late_scores = [
        {"line_no": line_no, "user_id": "x", "business_id": "y", "prediction": 3.0}
        for line_no in (1, 2, 9)
    ]
    write_part(tables_dir, "outside_scores", late_scores, part=1)
    report_df = scoring.stream_error_report(spark, tables_dir, store.root)
    assert_same_rows(
        report_df, [(bucket, int(bucket == 2), 2.0) for bucket in range(5)]
    )
    assert_same_rows(
        store.read(scoring.UNMATCHED_LINES).drop("n_halves"),
        [(3, 1.0, None), (9, None, 3.0)],
    )
    first_part, second_part = store.current().parts["waiting_lines"]
    assert first_part.startswith("waiting_lines/00000001")
    assert_same_rows(
        spark.read.parquet(f"{store.root}/{second_part}").select("line_no"),
        [(1,), (2,), (9,)],
    )
