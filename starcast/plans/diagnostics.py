"""Diagnostic jobs to run before training: data quality, join key coverage and feature selection."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import diagnostics
from starcast.operators.features import split_pair_sets
from starcast.operators.scaling import Scaler
from starcast.plans.features import (
    feature_table,
    build_train_and_score_inputs,
    build_training_inputs,
)
from starcast.schemas import MODEL_INPUTS, REVIEW_FEATURES
from starcast.sources.tables import Tables

INPUT_PERCENTILES = (1, 25, 50, 75, 99)


def validate_input_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows with invalid values that would distort the features. A schema mismatch fails the job."""
    tables = Tables(spark, tables_dir)
    rules = diagnostics.validation_rules()
    for table_name in rules:
        tables.check_schema(table_name)
    return diagnostics.count_failures(tables, rules)


def side_table_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the pairs matched by each source table, revealing cold starts and the lack of reviews for scoring pairs."""
    return diagnostics.compute_key_coverage(Tables(spark, tables_dir))


def feature_range_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the drift of each model input between the training and scoring sets."""
    inputs_df = build_train_and_score_inputs(Tables(spark, tables_dir))
    train_df, _ = split_pair_sets(inputs_df)
    return diagnostics.compute_range_drift(inputs_df, Scaler.fit(train_df))


def feature_rating_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each feature's correlation with the rating. A value near 1 indicates target leakage."""
    column_pairs = [(name, "rating") for name in (*REVIEW_FEATURES, *MODEL_INPUTS)]
    correlations_df = diagnostics.correlations(
        feature_table(spark, tables_dir), column_pairs
    )
    return correlations_df.selectExpr("feature_a AS feature", "n_rows", "correlation")


def feature_pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise correlations between model inputs to identify redundant features."""
    return diagnostics.pairwise_correlations(
        build_training_inputs(Tables(spark, tables_dir)), MODEL_INPUTS
    )


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate quantiles of each model input to reveal long tails that distort min-max scaling."""
    return diagnostics.column_quantiles(
        build_training_inputs(Tables(spark, tables_dir)),
        MODEL_INPUTS,
        INPUT_PERCENTILES,
    )


def approx_business_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the distinct reviewer count per business to show where similarities have enough support."""
    return diagnostics.distinct_users_per_business(Tables(spark, tables_dir)["reviews"])
