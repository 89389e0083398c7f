"""Tests that physical plans keep the properties the jobs need to scale on a cluster."""

import re

import pytest

from starcast.plans import deliveries, evaluation, features, records
from tests.compare import settings

# Lower Spark's thresholds so that the sample tables are planned as if they were very large.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "job",
    [features.feature_table, features.state_feature, evaluation.error_by_cold_start],
)
def test_business_id_join_uses_skew_optimization(spark, sample_tables, job):
    with settings(spark, LARGE_SCALE_CONFIG):
        plan = get_executed_plan(job(spark, sample_tables))
    assert re.search(r"Join\(skew=true\) \[coalesce\(business_id", plan)


@pytest.mark.parametrize("job", [features.feature_table])
def test_plan_has_no_forced_broadcast_cross_join_python_udf_or_single_partition(
    spark, sample_tables, job
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(job(spark, sample_tables))
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_prunes_review_text_at_scan_and_friends_before_shuffle(spark, sample_tables):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "99",
        },
    ):
        assert "text:string" not in get_executed_plan(
            features.feature_table(spark, sample_tables)
        )
        post_shuffle_plan = get_executed_plan(
            records.user_profile(spark, sample_tables)
        ).split("Exchange")[0]
    assert not re.search(r"\bfriends#", post_shuffle_plan)


def test_top_k_limit_is_applied_before_shuffle(spark, sample_tables):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(evaluation.top_scored_per_user(spark, sample_tables)),
    )


def test_filter_on_parsed_fields_does_not_reparse_json(spark, sample_tables):
    users_df = deliveries.scan_user_json(spark, sample_tables)
    plan = get_executed_plan(users_df.filter("fans > 0 AND cool > 0"))
    assert (
        plan.count("from_json(") == get_executed_plan(users_df).count("from_json(") > 0
    )
    assert "EqualTo(file_name,user.json)" in plan
