"""Jobs that export and rank the predictions in ``outside_scores`` and evaluate them against ``score_pairs`` labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import evaluation
from starcast.operators.diagnostics import group_quantiles
from starcast.operators.features import flag_known, cast_pairs
from starcast.operators.profiles import get_latest_business_fields
from starcast.scratch import new_work_path
from starcast.sources import csv_input, csv_output
from starcast.sources.tables import Tables

ERROR_PERCENTILES = (50, 90, 95, 99)


def write_prediction_file(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the predictions to CSV in line order, then read the output back and return it with ``row_no``."""
    base_dir = output_dir or new_work_path(spark, "predictions")
    path = f"{base_dir}/predictions.csv" if single_file else f"{base_dir}/predictions"
    csv_output.write_predictions(
        Tables(spark, tables_dir)["outside_scores"], path, single_file
    )
    return csv_input.read_predictions(spark, path).withColumnRenamed(
        "line_no", "row_no"
    )


def align_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each prediction to its rating by line number and add the absolute error and error bucket."""
    tables = Tables(spark, tables_dir)
    return evaluation.predictions_with_labels(
        tables["outside_scores"], cast_pairs(tables["score_pairs"])
    )


def match_predictions_by_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each scoring row to the latest prediction for its pair, for files with unreliable line order."""
    tables = Tables(spark, tables_dir)
    return evaluation.match_by_pair(
        cast_pairs(tables["score_pairs"]), tables["outside_scores"]
    )


def audit_prediction_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return missing lines, extra lines and lines with a mismatched pair or no value. Empty for a valid file."""
    tables = Tables(spark, tables_dir)
    return evaluation.unanswered_lines(tables["score_pairs"], tables["outside_scores"])


def error_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows in each of the five error buckets, ordered by bucket."""
    return evaluation.error_distribution(
        _get_labeled_predictions(Tables(spark, tables_dir))
    )


def prediction_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the overall RMSE, with counts of total and evaluated scoring rows."""
    return evaluation.overall_rmse(_get_labeled_predictions(Tables(spark, tables_dir)))


def error_by_cold_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute error metrics per cold-start segment: both known, new user, new business and both new."""
    tables = Tables(spark, tables_dir)
    return evaluation.errors_by_cold_start(
        flag_known(_get_labeled_predictions(tables), tables)
    )


def error_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the RMSE per city, per state and overall to show where a location feature would help."""
    tables = Tables(spark, tables_dir)
    locations_df = get_latest_business_fields(
        tables["business_records"], "state", "city"
    )
    return evaluation.errors_by_location(_get_labeled_predictions(tables), locations_df)


def error_by_true_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean prediction, RMSE and error bucket counts for each true rating."""
    return evaluation.errors_by_rating(
        _get_labeled_predictions(Tables(spark, tables_dir))
    )


def approx_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of the absolute error for each true rating."""
    evaluated_df = evaluation.counted(
        _get_labeled_predictions(Tables(spark, tables_dir))
    )
    return group_quantiles(evaluated_df, "rating", "abs_error", ERROR_PERCENTILES)


def worst_predicted_businesses(
    spark: SparkSession, tables_dir: str, k: int = 20, min_lines: int = 10
) -> DataFrame:
    """Return the ``k`` highest-RMSE businesses and their names, requiring at least ``min_lines`` evaluated rows."""
    tables = Tables(spark, tables_dir)
    worst_df = evaluation.worst_businesses(
        _get_labeled_predictions(tables), k, min_lines
    )
    matched_records_df = tables["business_records"].join(
        F.broadcast(worst_df), "business_id", "left_semi"
    )
    names_df = F.broadcast(get_latest_business_fields(matched_records_df, "name"))
    return worst_df.join(names_df, "business_id", "left").select(
        "place", "business_id", "name", "n_rows", "rmse"
    )


def top_scored_per_user(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Return each user's top ``k`` businesses by predicted rating, excluding pairs in the training set."""
    tables = Tables(spark, tables_dir)
    return evaluation.best_new_businesses(
        tables["outside_scores"], tables["train_pairs"], k
    )


def _get_labeled_predictions(tables: Tables) -> DataFrame:
    return evaluation.labels_with_predictions(
        cast_pairs(tables["score_pairs"]), tables["outside_scores"]
    )
