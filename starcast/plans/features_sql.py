"""DuckDB reference queries for the jobs in ``features``."""

from starcast.functions.values_sql import try_parse_number
from starcast.plans import records_sql
from starcast.schemas import MODEL_INPUTS

TRAIN_PAIRS = f"SELECT line_no, user_id, business_id, {try_parse_number('rating')} AS rating FROM train_pairs"

SCORE_PAIRS = f"SELECT line_no, user_id, business_id, {try_parse_number('rating')} AS rating FROM score_pairs"

TRAIN_AND_SCORE_PAIRS = f"SELECT 'train' AS pair_set, * FROM ({TRAIN_PAIRS}) UNION ALL SELECT 'score', * FROM ({SCORE_PAIRS})"

# Joins the pairs ``p`` to reviews ``r``, users ``u``, businesses ``b``, tips ``t`` and photos ``i``.
JOINED_FEATURES = """
SELECT p.line_no, p.user_id, p.business_id, r.review_avg_stars,
       if(r.user_id IS NULL, 0, r.useful) AS useful,
       if(r.user_id IS NULL, 0, r.funny) AS funny,
       if(r.user_id IS NULL, 0, r.cool) AS cool,
       if(u.user_id IS NULL, 0, u.usr_review_count) AS usr_review_count,
       u.usr_useful, u.usr_funny, u.usr_cool,
       if(u.user_id IS NULL, 0, u.usr_fans) AS usr_fans,
       if(u.user_id IS NULL, 3.5, u.usr_avg_stars) AS usr_avg_stars,
       if(u.user_id IS NULL, 0, u.num_elite) AS num_elite,
       if(u.user_id IS NULL, 0, u.num_friends) AS num_friends,
       if(u.user_id IS NULL, 0, u.usr_avg_comp) AS usr_avg_comp,
       u.membership_years,
       if(b.business_id IS NULL, 3.5, b.bus_avg_stars) AS bus_avg_stars,
       if(b.business_id IS NULL, 0, b.bus_review_count) AS bus_review_count,
       b.bus_is_open, b.num_attrs, b.num_categories,
       if(t.user_id IS NULL, 0, t.likes) AS likes,
       coalesce(t.upvotes, 0) AS upvotes, coalesce(i.num_cat, 0) AS num_cat, coalesce(i.num_img, 0) AS num_img,
       p.rating
FROM p
LEFT JOIN r ON r.user_id = p.user_id AND r.business_id = p.business_id
LEFT JOIN u ON u.user_id = p.user_id
LEFT JOIN b ON b.business_id = p.business_id
LEFT JOIN t ON t.user_id = p.user_id AND t.business_id = p.business_id
LEFT JOIN i ON i.business_id = p.business_id"""

_SIDE_TABLES = f"""
r AS ({records_sql.REVIEW_PAIR_MEANS}), u AS ({records_sql.USER_PROFILE}), b AS ({records_sql.BUSINESS_PROFILE}),
t AS ({records_sql.TIP_PAIR_TOTALS}), i AS ({records_sql.PHOTO_BUSINESS_STATS})"""

FEATURE_TABLE = f"WITH p AS ({TRAIN_PAIRS}), {_SIDE_TABLES} {JOINED_FEATURES}"

SCORING_FEATURES = f"WITH p AS ({SCORE_PAIRS}), {_SIDE_TABLES} {JOINED_FEATURES}"

# Unpivots each feature row into one row per model input.
_INPUT_VALUES = f"""
unnest({list(MODEL_INPUTS)}) AS feature, unnest(range({len(MODEL_INPUTS)})) AS place,
unnest([{", ".join(MODEL_INPUTS)}]::DOUBLE[]) AS value"""

TRAINING_VALUES = f"SELECT line_no, rating, {_INPUT_VALUES} FROM ({FEATURE_TABLE})"

SCORING_VALUES = (
    f"SELECT line_no, user_id, business_id, {_INPUT_VALUES} FROM ({SCORING_FEATURES})"
)

STATE_FEATURE = f"""
SELECT p.pair_set, p.line_no, p.user_id, p.business_id, b.business_id IS NOT NULL AS business_known, b.state,
       if(b.business_id IS NULL, -1, s.state_id) AS state_id
FROM ({TRAIN_AND_SCORE_PAIRS}) p
LEFT JOIN ({records_sql.LATEST_BUSINESS_RECORDS}) b ON b.business_id = p.business_id
LEFT JOIN ({records_sql.STATE_INDEX}) s ON s.state IS NOT DISTINCT FROM b.state"""

COLD_START_MEANS = f"""
WITH u AS (SELECT {try_parse_number("average_stars")} AS stars FROM ({records_sql.LATEST_USER_RECORDS})),
     b AS (SELECT {try_parse_number("stars")} AS stars FROM ({records_sql.LATEST_BUSINESS_RECORDS}))
SELECT (SELECT count(stars) FROM u) AS n_users, (SELECT avg(stars) FROM u) AS user_mean,
       (SELECT count(stars) FROM b) AS n_businesses, (SELECT avg(stars) FROM b) AS business_mean"""

COLD_START_MEAN_FEATURES = f"""
WITH means AS ({COLD_START_MEANS})
SELECT p.line_no, p.user_id, p.business_id,
       u.user_id IS NOT NULL AS user_known, b.business_id IS NOT NULL AS business_known,
       coalesce(u.usr_avg_stars, (SELECT user_mean FROM means), 3.5) AS usr_avg_stars,
       coalesce(b.bus_avg_stars, (SELECT business_mean FROM means), 3.5) AS bus_avg_stars
FROM score_pairs p
LEFT JOIN ({records_sql.USER_PROFILE}) u ON u.user_id = p.user_id
LEFT JOIN ({records_sql.BUSINESS_PROFILE}) b ON b.business_id = p.business_id"""

MINMAX_FIT = f"""
SELECT feature, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM (SELECT unnest({list(MODEL_INPUTS)}) AS feature) LEFT JOIN ({TRAINING_VALUES}) USING (feature)
GROUP BY feature"""

_SCALED = "(value - min_value) / if(max_value = min_value, 1, max_value - min_value)"

MINMAX_APPLY = f"""
SELECT line_no, user_id, business_id,
       {", ".join(f"max({_SCALED}) FILTER (feature = '{name}') AS {name}" for name in MODEL_INPUTS)}
FROM ({SCORING_VALUES}) JOIN ({MINMAX_FIT}) USING (feature)
GROUP BY line_no, user_id, business_id"""

ASSEMBLE_TRAINING_MATRIX = f"""
SELECT line_no, list({_SCALED} ORDER BY place) AS inputs, rating
FROM ({TRAINING_VALUES}) JOIN ({MINMAX_FIT}) USING (feature)
WHERE rating IS NOT NULL
GROUP BY line_no, rating"""


def _other_reviews(prefix: str, join_key: str, exclusion_key: str) -> str:
    vote_averages = ", ".join(
        f"avg({name}) AS {prefix}_other_{name}" for name in ("useful", "funny", "cool")
    )
    return f"""
    SELECT p.user_id, p.business_id, count(r.{join_key}) AS {prefix}_other_reviews,
           avg(stars) FILTER (isfinite(stars)) AS {prefix}_other_stars, {vote_averages}
    FROM (SELECT DISTINCT user_id, business_id FROM ({TRAIN_AND_SCORE_PAIRS})) p
    LEFT JOIN reviews r ON r.{join_key} = p.{join_key} AND r.{exclusion_key} <> p.{exclusion_key}
    GROUP BY p.user_id, p.business_id"""


REVIEW_HISTORY_FEATURES = f"""
SELECT * EXCLUDE (rating) FROM ({TRAIN_AND_SCORE_PAIRS})
JOIN ({_other_reviews("usr", "user_id", "business_id")}) USING (user_id, business_id)
JOIN ({_other_reviews("bus", "business_id", "user_id")}) USING (user_id, business_id)"""
