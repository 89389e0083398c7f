"""DuckDB reference SQL for the final results of the streaming jobs in ``scoring`` that do not need a model."""

from starcast.plans.evaluation_sql import ERROR_DISTRIBUTION, PREDICTION_RMSE
from starcast.plans.features_sql import SCORING_FEATURES

STREAM_PAIR_FEATURES = SCORING_FEATURES

STREAM_ERROR_REPORT = f"""
SELECT bucket, n_rows, (SELECT rmse FROM ({PREDICTION_RMSE})) AS overall_rmse FROM ({ERROR_DISTRIBUTION})"""
