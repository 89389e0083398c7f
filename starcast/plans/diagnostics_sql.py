"""DuckDB reference queries for the exact results of the jobs in ``diagnostics``."""

from starcast.functions.values_sql import try_parse_date, try_parse_number
from starcast.plans.features_sql import FEATURE_TABLE, SCORING_VALUES, TRAINING_VALUES
from starcast.schemas import COMPLIMENTS, MODEL_INPUTS, REVIEW_FEATURES

_VALIDATION_RULES = [
    ("user_stars", "user_records", f"{try_parse_number('average_stars')} IS NULL"),
    ("user_lists", "user_records", "elite IS NULL OR friends IS NULL"),
    (
        "user_compliments",
        "user_records",
        f"list_count([{', '.join(COMPLIMENTS)}]) < 11",
    ),
    ("user_date", "user_records", f"{try_parse_date('member_since')} IS NULL"),
    ("business_stars", "business_records", f"{try_parse_number('stars')} IS NULL"),
    ("review_values", "reviews", "list_count([stars, useful, funny, cool]) < 4"),
    ("tip_likes", "tips", "likes IS NULL"),
    (
        "photo_label",
        "photos",
        "coalesce(label, '') NOT IN ('drink', 'food', 'inside', 'menu', 'outside')",
    ),
    ("train_rating", "train_pairs", f"{try_parse_number('rating')} IS NULL"),
    ("score_rating", "score_pairs", f"{try_parse_number('rating')} IS NULL"),
]

VALIDATE_INPUT_RECORDS = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule_name, count(*) AS n_checked, count(*) FILTER ({failure_condition}) AS n_failed FROM {table}"
    for rule, table, failure_condition in _VALIDATION_RULES
)

_SOURCE_KEYS = {
    "user_records": "[user_id]",
    "business_records": "[business_id]",
    "reviews": "[user_id, business_id]",
    "tips": "[user_id, business_id]",
    "photos": "[business_id]",
}

SIDE_TABLE_COVERAGE = "\nUNION ALL".join(
    f"""
    SELECT '{pair_set}' AS pair_set, '{source}' AS source_table, count(*) AS n_rows, count(found) AS n_matched,
           count(DISTINCT {join_key}) FILTER (found IS NULL) AS n_missing_keys
    FROM {pair_set}_pairs LEFT JOIN (SELECT DISTINCT {join_key} AS found FROM {source}) ON found = {join_key}"""
    for pair_set in ("train", "score")
    for source, join_key in _SOURCE_KEYS.items()
)

_INPUT_NAMES = f"SELECT unnest({list(MODEL_INPUTS)}) AS feature, unnest(range({len(MODEL_INPUTS)})) AS place"

FEATURE_RANGE_DRIFT = f"""
WITH train AS (
    SELECT feature, count(line_no) - count(value) AS train_nulls, avg(value) AS train_mean,
           min(value) AS low, max(value) AS high
    FROM ({_INPUT_NAMES}) LEFT JOIN ({TRAINING_VALUES}) USING (feature) GROUP BY feature)
SELECT feature, train_nulls, count(line_no) - count(value) AS score_nulls, train_mean, avg(value) AS score_mean,
       count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above
FROM train LEFT JOIN ({SCORING_VALUES}) USING (feature)
GROUP BY feature, train_nulls, train_mean"""

_CORRELATION = "count(x) AS n_rows, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation"

FEATURE_RATING_CORRELATION = f"WITH features AS MATERIALIZED ({FEATURE_TABLE})" + "\nUNION ALL".join(
    f"""
    SELECT '{name}' AS feature, {_CORRELATION}
    FROM (SELECT {name} AS x, rating AS y FROM features) WHERE x IS NOT NULL AND y IS NOT NULL"""
    for name in (*REVIEW_FEATURES, *MODEL_INPUTS)
)

FEATURE_PAIR_CORRELATION = f"""
WITH present AS MATERIALIZED (SELECT * FROM ({TRAINING_VALUES}) WHERE value IS NOT NULL),
     names AS ({_INPUT_NAMES}),
     wanted AS (SELECT a.feature AS feature_a, b.feature AS feature_b FROM names a JOIN names b ON a.place < b.place),
     points AS (SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
                FROM present a JOIN present b ON a.line_no = b.line_no AND a.place < b.place)
SELECT feature_a, feature_b, {_CORRELATION}
FROM wanted LEFT JOIN points USING (feature_a, feature_b)
GROUP BY feature_a, feature_b"""
