"""Tests that stored tables reach the same state however deliveries are batched, ordered, replayed or interrupted."""

import datetime

import pytest

from starcast.plans import updates, updates_sql
from starcast.plans.deliveries import QUARANTINE
from starcast.plans.deliveries_sql import QUARANTINE_BAD_LINES
from starcast.sources.deliveries import DeliveryModifiedError
from starcast.sources.store import Store
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.made_up import make_edge_case_rows, lines, pairs, write_tables

MERGE_CASES = {
    "upsert_user_profiles": (updates.USER_PROFILES, "file_name = 'user.json'"),
    "upsert_business_profiles": (
        updates.BUSINESS_PROFILES,
        "file_name = 'business.json'",
    ),
    "merge_pair_activity": (
        updates.PAIR_TOTALS,
        "file_name IN ('review_train.json', 'tip.json')",
    ),
    "refresh_feature_table": (updates.FEATURE_TABLE, "file_name LIKE '%.json'"),
}


@pytest.mark.parametrize("name", MERGE_CASES)
def test_handles_late_duplicate_and_interrupted_deliveries(
    spark, tmp_path, awkward_tables, stop_at_publishing, name
):
    job, (table, file_filter) = getattr(updates, name), MERGE_CASES[name]
    store = Store(spark, str(tmp_path / "store"))
    history = make_edge_case_rows()
    delivery_lines = history.pop("delivery_lines")

    def merge(run_name: str, *folders: str, **tables):
        selected_lines = [line for line in delivery_lines if line["folder"] in folders]
        return job(
            spark,
            write_tables(tmp_path / run_name, delivery_lines=selected_lines, **tables),
            store.root,
        )

    merge("first", "", "Drop_1", **history)
    rows_before_interrupt = to_tuples(store.read(table))
    with stop_at_publishing(published=False):
        merge("stopped", "drop_1")
    assert_same_rows(store.read(table), rows_before_interrupt)

    # The input no longer includes the raw history, so the job must read it from the stored tables.
    result_df = merge("rest", "drop_1", "Drop_1", "drop 3=/x")
    assert_matches_sql(result_df, getattr(updates_sql, name.upper()), awkward_tables)
    quarantine_sql = f"SELECT * FROM ({QUARANTINE_BAD_LINES}) WHERE {file_filter}"
    assert_matches_sql(store.read(QUARANTINE), quarantine_sql, awkward_tables)


def test_refresh_writes_only_affected_rows(spark, tmp_path):
    # The delivered records are synthetic.
    delivery_lines = lines("f", "user.json", '{"user_id":"u1","average_stars":2}')
    delivery_lines += lines(
        "f", "tip.json", '{"user_id":"u2","business_id":"b2","likes":4}'
    )
    train_rows = pairs(("u1", "b1", "5"), ("u2", "b2", "4"), ("u2", "b1", "3"))
    tables_dir = write_tables(
        tmp_path / "tables", train_pairs=train_rows, delivery_lines=delivery_lines
    )
    store = Store(spark, str(tmp_path / "store"))
    refreshed_df = updates.refresh_feature_table(spark, tables_dir, store.root)
    assert_same_rows(
        refreshed_df.select("line_no", "usr_avg_stars", "usr_fans", "likes", "touched"),
        [(1, 2.0, None, 0, True), (2, 3.5, 0, 4, True), (3, 3.5, 0, 0, False)],
    )
    assert (
        spark.read.parquet(
            f"{store.root}/{store.current().parts['features'][-1]}"
        ).count()
        == 2
    )


def test_merges_appended_file_and_rejects_truncated_file(spark, tmp_path):
    def merge(run_name: str, *likes: int):
        tips = [
            f'{{"user_id":"u","business_id":"b","likes":{count}}}' for count in likes
        ]
        tables_dir = write_tables(
            tmp_path / run_name, delivery_lines=lines("f", "tip.json", *tips)
        )
        return to_tuples(
            updates.merge_pair_activity(
                spark, tables_dir, str(tmp_path / "store")
            ).select("likes", "upvotes")
        )

    assert merge("first", 1) == [(1, 1)]
    assert merge("grown", 1, 10) == merge("again", 1, 10) == [(11, 2)]
    with pytest.raises(DeliveryModifiedError, match="f/tip.json"):
        merge("shrunk", 1)


def test_store_rejects_different_as_of_date(spark, tmp_path, empty_tables):
    updates.upsert_user_profiles(spark, empty_tables, str(tmp_path))
    with pytest.raises(ValueError, match="as of 2020-01-01, not 2021-01-01"):
        updates.upsert_user_profiles(
            spark, empty_tables, str(tmp_path), datetime.date(2021, 1, 1)
        )


def test_job_cannot_update_store_owned_by_another_job(spark, tmp_path, empty_tables):
    updates.merge_pair_activity(spark, empty_tables, str(tmp_path))
    with pytest.raises(ValueError, match="store for pair-activity"):
        updates.refresh_feature_table(spark, empty_tables, str(tmp_path))
