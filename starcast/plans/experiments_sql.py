"""DuckDB reference query for the only job in ``experiments`` that does not train a model."""

from starcast.plans.features_sql import SCORE_PAIRS, TRAIN_PAIRS
from starcast.plans.records_sql import BUSINESS_PROFILE, USER_PROFILE

_BASELINE_PREDICTORS = {
    "train_mean": f"coalesce((SELECT avg(rating) FROM ({TRAIN_PAIRS})), 3.5)",
    "user_stars": "coalesce(usr_avg_stars, 3.5)",
    "business_stars": "coalesce(bus_avg_stars, 3.5)",
    "both_stars": "(coalesce(usr_avg_stars, 3.5) + coalesce(bus_avg_stars, 3.5)) / 2",
    "both_stars_mean_defaults": "(coalesce(usr_avg_stars, 3.76) + coalesce(bus_avg_stars, 3.75)) / 2",
}

BASELINE_RMSE = f"""
WITH lines AS MATERIALIZED (
    SELECT * FROM ({SCORE_PAIRS})
    LEFT JOIN ({USER_PROFILE}) USING (user_id) LEFT JOIN ({BUSINESS_PROFILE}) USING (business_id))
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS predictor, count(rating) AS n_rows, sqrt(avg((rating - {expr}) ^ 2)) AS rmse FROM lines"
    for name, expr in _BASELINE_PREDICTORS.items()
)
