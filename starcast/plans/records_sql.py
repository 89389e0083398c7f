"""DuckDB reference queries for the jobs in ``records``."""

from starcast.functions.values_sql import (
    finite_or_null,
    try_parse_date,
    try_parse_number,
)
from starcast.schemas import COMPLIMENTS

LATEST_USER_RECORDS = """
SELECT * FROM user_records QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)"""

LATEST_BUSINESS_RECORDS = """
SELECT * FROM business_records QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)"""

LAST_RECORD_PER_KEY = """
SELECT 'user' AS entity, user_id AS entity_id, max(line_no) AS line_no, count(*) AS n_records
FROM user_records GROUP BY user_id
UNION ALL
SELECT 'business', business_id, max(line_no), count(*) FROM business_records GROUP BY business_id"""

TYPED_USERS = f"""
SELECT * REPLACE ({try_parse_number("average_stars")} AS average_stars, {try_parse_date("member_since")} AS member_since)
FROM user_records"""

TYPED_BUSINESSES = f"""
SELECT * REPLACE ({try_parse_number("stars")} AS stars), list_sort(map_keys(attributes)) AS attribute_keys
FROM business_records"""

USER_INPUTS = f"""
review_count AS usr_review_count, useful AS usr_useful, funny AS usr_funny, cool AS usr_cool, fans AS usr_fans,
coalesce(average_stars, 0) AS usr_avg_stars,
CASE WHEN elite IS NULL OR elite = 'None' THEN 0 ELSE len(string_split(elite, ',')) END AS num_elite,
CASE WHEN friends IS NULL OR friends = 'None' THEN 0 ELSE len(string_split(friends, ',')) END AS num_friends,
coalesce(list_sum([{", ".join(COMPLIMENTS)}]), 0)::DOUBLE / 11 AS usr_avg_comp,
(DATE '2020-01-01' - member_since)::DOUBLE / 365.25 AS membership_years"""

BUSINESS_INPUTS = """
coalesce(stars, 0) AS bus_avg_stars, review_count AS bus_review_count, is_open AS bus_is_open,
coalesce(len(attribute_keys), 0) AS num_attrs,
CASE WHEN categories IS NULL OR categories = '' THEN 0 ELSE len(string_split(categories, ',')) END AS num_categories"""

USER_PROFILE = f"""
SELECT user_id, {USER_INPUTS} FROM ({TYPED_USERS}) QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)"""

BUSINESS_PROFILE = f"""
SELECT business_id, {BUSINESS_INPUTS} FROM ({TYPED_BUSINESSES})
QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)"""

REVIEW_MEANS = f"""
avg({finite_or_null("stars")}) AS review_avg_stars, avg(useful) AS useful, avg(funny) AS funny, avg(cool) AS cool"""

TIP_TOTALS = "sum(likes)::BIGINT AS likes, count(*) AS upvotes"

PHOTO_COUNTS = (
    "count(DISTINCT label) + max((label IS NULL)::INT) AS num_cat, count(*) AS num_img"
)

REVIEW_PAIR_MEANS = f"SELECT user_id, business_id, {REVIEW_MEANS} FROM reviews GROUP BY user_id, business_id"

TIP_PAIR_TOTALS = (
    f"SELECT user_id, business_id, {TIP_TOTALS} FROM tips GROUP BY user_id, business_id"
)

PHOTO_BUSINESS_STATS = (
    f"SELECT business_id, {PHOTO_COUNTS} FROM photos GROUP BY business_id"
)

STATE_INDEX = """
SELECT state, row_number() OVER (ORDER BY state NULLS FIRST) - 1 AS state_id FROM business_records GROUP BY state"""

CITY_INDEX = """
SELECT city, row_number() OVER (ORDER BY city NULLS FIRST) - 1 AS city_id FROM business_records GROUP BY city"""

PRUNE_USER_COLUMNS = "SELECT line_no, user_id, review_count, useful, funny, cool, fans, average_stars FROM user_records"

PRUNE_BUSINESS_COLUMNS = (
    "SELECT line_no, business_id, stars, review_count, is_open FROM business_records"
)

PRUNE_REVIEW_COLUMNS = (
    "SELECT user_id, business_id, stars, useful, funny, cool FROM reviews"
)

PRUNE_TIP_COLUMNS = "SELECT user_id, business_id, likes FROM tips"

PRUNE_PHOTO_COLUMNS = "SELECT business_id, label FROM photos"
