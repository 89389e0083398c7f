"""DuckDB reference SQL for the final results of the streaming jobs in ``records``."""

from starcast.functions.values_sql import finite_or_null, try_parse_date
from starcast.plans.records_sql import (
    PHOTO_BUSINESS_STATS,
    REVIEW_MEANS,
    TIP_PAIR_TOTALS,
    TYPED_USERS,
    USER_INPUTS,
)
from starcast.plans.updates_sql import JOINED_ACTIVITY

STREAM_USER_PROFILES = f"""
SELECT user_id, line_no, {USER_INPUTS} FROM ({TYPED_USERS})
QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)"""

STREAM_PAIR_ACTIVITY = f"""
WITH r AS (SELECT user_id, business_id, count(*) AS n_reviews, {REVIEW_MEANS} FROM reviews GROUP BY ALL),
     t AS ({TIP_PAIR_TOTALS})
{JOINED_ACTIVITY}"""

STREAM_PHOTO_BUSINESS_STATS = PHOTO_BUSINESS_STATS

STREAM_BUSINESS_MONTHLY_STARS = f"""
SELECT business_id, date_trunc('month', {try_parse_date("date")})::DATE AS month_start, count(*) AS n_reviews,
       avg({finite_or_null("stars")}) AS mean_stars
FROM (SELECT DISTINCT ON (review_id) * FROM reviews)
WHERE month_start IS NOT NULL
GROUP BY business_id, month_start"""
