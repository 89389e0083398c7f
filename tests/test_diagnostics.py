"""Tests for approximate aggregates, compared with exact DuckDB results, and for table schema validation."""

from bisect import bisect_left, bisect_right

import pyarrow as pa
import pytest

from starcast.operators.diagnostics import column_quantiles, distinct_users_per_business
from starcast.plans import diagnostics, evaluation
from starcast.plans.evaluation_sql import EVALUATED_LINES
from starcast.plans.features_sql import TRAINING_VALUES
from starcast.schemas import MODEL_INPUTS
from starcast.sources.tables import SchemaMismatchError
from tests.compare import run_sql, to_tuples
from tests.made_up import write_part, write_tables

TABLE_FIXTURES = ["sample_tables", "awkward_tables", "empty_tables"]


def assert_quantiles(result_df, sorted_values, percentiles):
    rows = sorted(to_tuples(result_df))
    assert [row[:2] for row in rows] == [
        (group, pct) for group in sorted(sorted_values) for pct in percentiles
    ]
    for group, pct, count, estimate in rows:
        values = sorted_values[group]
        assert count == len(values)
        if not values:
            assert estimate is None
            continue
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance
        )


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_feature_quantiles_are_within_rank_tolerance(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    sql = f"SELECT feature, list(value ORDER BY value) FROM ({TRAINING_VALUES}) WHERE value IS NOT NULL GROUP BY 1"
    values = dict.fromkeys(MODEL_INPUTS, []) | dict(to_tuples(run_sql(sql, tables_dir)))
    assert_quantiles(
        diagnostics.approx_feature_quantiles(spark, tables_dir),
        values,
        (1, 25, 50, 75, 99),
    )


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_error_quantiles_are_within_rank_tolerance(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    sql = f"SELECT rating, list(abs_error ORDER BY abs_error) FROM ({EVALUATED_LINES}) GROUP BY rating"
    errors = dict(to_tuples(run_sql(sql, tables_dir)))
    assert_quantiles(
        evaluation.approx_error_quantiles(spark, tables_dir), errors, (50, 90, 95, 99)
    )


def test_quantiles_stay_accurate_when_merged_across_many_partitions(spark):
    df = spark.range(1_000_000, numPartitions=200).selectExpr(
        "id * 7919 % 1000000 AS shuffled", "id AS ascending"
    )
    percentiles = (1, 50, 99)
    values = dict.fromkeys(df.columns, range(1_000_000))
    assert_quantiles(column_quantiles(df, df.columns, percentiles), values, percentiles)


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_approx_distinct_users_are_within_tolerance(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    sql = "SELECT business_id, count(*), count(DISTINCT user_id) FROM reviews GROUP BY business_id"
    rows = sorted(to_tuples(diagnostics.approx_business_reviewers(spark, tables_dir)))
    for (*actual, estimate), (*expected, exact) in zip(
        rows, sorted(to_tuples(run_sql(sql, tables_dir))), strict=True
    ):
        assert (
            actual == expected
            and 1 <= estimate <= actual[1]
            and abs(estimate - exact) <= 0.05 * exact + 1
        )


def test_approx_distinct_users_are_within_tolerance_at_high_cardinality(spark):
    reviews_df = spark.range(1_200_000).selectExpr(
        "string(id % 20) AS business_id", "string(id % 600000) AS user_id"
    )
    for _, n_reviews, estimate in to_tuples(distinct_users_per_business(reviews_df)):
        assert n_reviews == 60_000 and estimate == pytest.approx(30_000, rel=0.05)


def test_schema_mismatch_fails_validation(spark, tmp_path):
    tables_dir = write_tables(tmp_path)
    write_part(
        tables_dir,
        "tips",
        pa.table(
            {"user_id": ["u"], "business_id": ["b"], "likes": ["3"], "text": [""]}
        ),
    )
    with pytest.raises(
        SchemaMismatchError,
        match="tips: likes is string, expected bigint; date is missing",
    ):
        diagnostics.validate_input_records(spark, tables_dir)
