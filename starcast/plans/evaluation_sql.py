"""DuckDB reference queries for the exact results of the jobs in ``evaluation``."""

from starcast.functions.values_sql import finite_or_null
from starcast.plans.features_sql import SCORE_PAIRS
from starcast.plans.records_sql import LATEST_BUSINESS_RECORDS

EVALUATED_LINES = f"""
SELECT s.*, o.prediction, abs(s.rating - o.prediction) AS abs_error, least(floor(abs_error), 4)::INT AS bucket
FROM ({SCORE_PAIRS}) s JOIN outside_scores o USING (line_no)
WHERE s.rating IS NOT NULL AND isfinite(o.prediction)"""

_RMSE = "sqrt(avg(abs_error * abs_error)) AS rmse"

WRITE_PREDICTION_FILE = """
SELECT row_number() OVER (ORDER BY line_no) AS row_no, user_id, business_id, prediction FROM outside_scores"""

ALIGN_PREDICTIONS = f"""
SELECT *, abs(rating - prediction) AS abs_error,
       CASE WHEN abs_error IS NOT NULL THEN least(floor(abs_error), 4)::INT END AS bucket
FROM (SELECT line_no, o.user_id, o.business_id, {finite_or_null("o.prediction")} AS prediction, s.rating
      FROM outside_scores o LEFT JOIN ({SCORE_PAIRS}) s USING (line_no))"""

_LATEST_PREDICTIONS = """
SELECT user_id, business_id, prediction, count(*) OVER pair AS n_predictions
FROM outside_scores WHERE isfinite(prediction)
WINDOW pair AS (PARTITION BY user_id, business_id)
QUALIFY line_no = max(line_no) OVER pair"""

MATCH_PREDICTIONS_BY_PAIR = f"""
SELECT s.*, coalesce(n_predictions, 0) AS n_predictions, prediction, abs(rating - prediction) AS abs_error
FROM ({SCORE_PAIRS}) s LEFT JOIN ({_LATEST_PREDICTIONS}) USING (user_id, business_id)"""

AUDIT_PREDICTION_FILE = """
SELECT line_no, coalesce(s.user_id, o.user_id) AS user_id, coalesce(s.business_id, o.business_id) AS business_id,
       CASE WHEN o.user_id IS NULL THEN 'missing'
            WHEN s.user_id IS NULL THEN 'surplus'
            WHEN s.user_id <> o.user_id OR s.business_id <> o.business_id THEN 'other_pair'
            WHEN o.prediction IS NULL OR NOT isfinite(o.prediction) THEN 'no_value' END AS problem
FROM score_pairs s FULL JOIN outside_scores o USING (line_no)
WHERE problem IS NOT NULL"""

ERROR_DISTRIBUTION = f"""
SELECT bucket, label, count(line_no) AS n_rows
FROM (VALUES (0, '>=0 and <1:'), (1, '>=1 and <2:'), (2, '>=2 and <3:'), (3, '>=3 and <4:'), (4, '>=4:'))
     AS buckets(bucket, label)
LEFT JOIN ({EVALUATED_LINES}) USING (bucket)
GROUP BY bucket, label ORDER BY bucket"""

PREDICTION_RMSE = f"""
SELECT (SELECT count(*) FROM score_pairs) AS n_lines, count(*) AS n_rows, {_RMSE} FROM ({EVALUATED_LINES})"""

ERROR_BY_COLD_START = f"""
WITH lines AS (
    SELECT line_no, abs_error, s.user_id IN (SELECT user_id FROM user_records) AS user_known,
           s.business_id IN (SELECT business_id FROM business_records) AS business_known
    FROM score_pairs s LEFT JOIN ({EVALUATED_LINES}) USING (line_no))
SELECT segment, count(line_no) AS n_lines, count(abs_error) AS n_rows, avg(abs_error) AS mae, {_RMSE}
FROM (VALUES ('known', true, true), ('new_user', false, true), ('new_business', true, false),
             ('both_new', false, false)) AS segments(segment, user_known, business_known)
LEFT JOIN lines USING (user_known, business_known)
GROUP BY segment"""

ERROR_BY_LOCATION = f"""
WITH lines AS (
    SELECT abs_error, state, city FROM ({EVALUATED_LINES}) LEFT JOIN ({LATEST_BUSINESS_RECORDS}) USING (business_id))
SELECT 'city' AS grain, state, city, count(*) AS n_rows, {_RMSE} FROM lines GROUP BY state, city
UNION ALL SELECT 'state', state, NULL, count(*), {_RMSE} FROM lines GROUP BY state
UNION ALL SELECT 'all', NULL, NULL, count(*), {_RMSE} FROM lines"""

ERROR_BY_TRUE_RATING = f"""
SELECT rating, count(*) AS n_rows, avg(prediction) AS mean_prediction, {_RMSE},
       {", ".join(f"count(*) FILTER (bucket = {bucket}) AS n_bucket_{bucket}" for bucket in range(5))}
FROM ({EVALUATED_LINES}) GROUP BY rating"""

WORST_PREDICTED_BUSINESSES = f"""
SELECT (row_number() OVER (ORDER BY round(rmse, 9) DESC, business_id))::INT AS place, business_id, name, n_rows, rmse
FROM (SELECT business_id, count(*) AS n_rows, {_RMSE} FROM ({EVALUATED_LINES}) GROUP BY business_id HAVING n_rows >= 10)
LEFT JOIN ({LATEST_BUSINESS_RECORDS}) USING (business_id)
QUALIFY place <= 20"""

TOP_SCORED_PER_USER = f"""
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, business_id))::INT AS place,
       business_id, prediction
FROM ({_LATEST_PREDICTIONS}) ANTI JOIN train_pairs USING (user_id, business_id)
QUALIFY place <= 5"""
