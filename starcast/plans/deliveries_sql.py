"""DuckDB reference queries for the jobs in ``deliveries``."""

from starcast.functions.values_sql import (
    finite_or_null,
    try_parse_date,
    try_parse_number,
)
from starcast.schemas import COMPLIMENTS


def _json_text(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN doc ->> '$.{field}' END"


def _json_number(field: str) -> str:
    is_number = f"json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast(doc ->> '$.{field}' AS DOUBLE) END"


def _json_stars(field: str) -> str:
    return f"coalesce({finite_or_null(_json_number(field))}, {try_parse_number(_json_text(field))})"


def _text_columns(*fields: str) -> str:
    return ", ".join(f"{_json_text(field)} AS {field}" for field in fields)


def _counter_columns(*fields: str) -> str:
    return ", ".join(
        f"""CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT')
                 THEN try_cast(doc ->> '$.{field}' AS BIGINT) END AS {field}"""
        for field in fields
    )


_FILES = [
    "user.json",
    "business.json",
    "review_train.json",
    "tip.json",
    "photo.json",
    "train.csv",
    "score.csv",
]

CLASSIFIED_LINES = f"""
SELECT *, CASE
    WHEN is_csv AND line_no = min(line_no) OVER (PARTITION BY folder, file_name) THEN 'header'
    WHEN trim(raw_line, ' ') = '' THEN 'blank'
    WHEN if(is_csv, len(fields) < 2, json_type(doc) IS DISTINCT FROM 'OBJECT') THEN 'malformed'
    WHEN is_csv AND (fields[1] = '' OR fields[2] = '') THEN 'missing_id'
    WHEN file_name IN ('user.json', 'review_train.json', 'tip.json') AND coalesce({_json_text("user_id")}, '') = ''
        THEN 'missing_id'
    WHEN NOT is_csv AND file_name <> 'user.json' AND coalesce({_json_text("business_id")}, '') = '' THEN 'missing_id'
    WHEN is_csv AND len(fields) = 3 AND trim(fields[3], ' ') <> '' AND {try_parse_number("fields[3]")} IS NULL
        THEN 'bad_rating'
    ELSE 'loaded' END AS outcome
FROM (SELECT *, file_name LIKE '%.csv' AS is_csv, string_split(raw_line, ',') AS fields,
             CASE WHEN json_valid(raw_line) THEN raw_line END AS doc
      FROM delivery_lines WHERE file_name IN {_FILES})"""

_LOADED_LINES = f"({CLASSIFIED_LINES}) WHERE outcome = 'loaded'"

QUARANTINE_BAD_LINES = f"""
SELECT line_no, folder, file_name, raw_line, outcome AS reason FROM ({CLASSIFIED_LINES})
WHERE outcome NOT IN ('header', 'loaded')"""

SCAN_PAIRS_CSV = f"""
SELECT line_no, folder, file_name, fields[1] AS user_id, fields[2] AS business_id,
       CASE WHEN len(fields) = 3 THEN {try_parse_number("fields[3]")} END AS rating
FROM {_LOADED_LINES} AND is_csv"""

SCAN_USER_JSON = f"""
SELECT line_no, {_text_columns("user_id", "name")}, {_counter_columns("review_count", "useful", "funny", "cool", "fans")},
       {_json_stars("average_stars")} AS average_stars, {_text_columns("elite", "friends")},
       {try_parse_date(_json_text("member_since"))} AS member_since, {_counter_columns(*COMPLIMENTS)}
FROM {_LOADED_LINES} AND file_name = 'user.json'"""

SCAN_BUSINESS_JSON = f"""
SELECT line_no, {_text_columns("business_id", "name", "city", "state")}, {_json_stars("stars")} AS stars,
       {_counter_columns("review_count", "is_open")},
       CASE WHEN json_type(doc, '$.attributes') = 'OBJECT'
            THEN list_sort(list_distinct(json_keys(doc, '$.attributes'))) END AS attribute_keys,
       {_text_columns("categories")}
FROM {_LOADED_LINES} AND file_name = 'business.json'"""

SCAN_ACTIVITY_JSON = f"""
SELECT line_no, kind, record_id, user_id, business_id, stars, useful, funny, cool, likes, label, body
FROM (SELECT line_no, 'review' AS kind, {_json_text("review_id")} AS record_id, {_text_columns("user_id", "business_id")},
             {_json_number("stars")} AS stars, {_counter_columns("useful", "funny", "cool")}, {_json_text("text")} AS body
      FROM {_LOADED_LINES} AND file_name = 'review_train.json'
      UNION ALL BY NAME
      SELECT line_no, 'tip' AS kind, {_text_columns("user_id", "business_id")}, {_counter_columns("likes")}, {_json_text("text")} AS body
      FROM {_LOADED_LINES} AND file_name = 'tip.json'
      UNION ALL BY NAME
      SELECT line_no, 'photo' AS kind, {_json_text("photo_id")} AS record_id, {_text_columns("business_id", "label")},
             {_json_text("caption")} AS body
      FROM {_LOADED_LINES} AND file_name = 'photo.json')"""

LOAD_DATASET_FOLDERS = f"""
SELECT folder, file_name, count(outcome) AS n_lines, count(*) FILTER (outcome = 'header') AS n_header,
       count(*) FILTER (outcome NOT IN ('header', 'loaded')) AS n_rejected,
       count(*) FILTER (outcome = 'loaded') AS n_loaded
FROM (SELECT folder, unnest({_FILES}) AS file_name FROM (SELECT DISTINCT folder FROM delivery_lines))
LEFT JOIN ({CLASSIFIED_LINES}) USING (folder, file_name)
GROUP BY folder, file_name"""
