"""DuckDB SQL equivalents of the jobs in ``updates``, fully recomputed from all historical and delivered rows."""

from starcast.plans import records_sql
from starcast.plans.deliveries_sql import (
    SCAN_ACTIVITY_JSON,
    SCAN_BUSINESS_JSON,
    SCAN_USER_JSON,
)
from starcast.plans.features_sql import JOINED_FEATURES, TRAIN_PAIRS
from starcast.plans.records_sql import PHOTO_COUNTS, REVIEW_MEANS, TIP_TOTALS


def _upsert_sql(
    key: str, feature_exprs: str, stored_sql: str, delivered_sql: str
) -> str:
    return f"""
    SELECT {key}, {feature_exprs},
           CASE WHEN NOT delivered THEN 'kept'
                WHEN bool_and(delivered) OVER (PARTITION BY {key}) THEN 'inserted' ELSE 'updated' END AS outcome
    FROM (SELECT *, false AS delivered FROM ({stored_sql}) UNION ALL BY NAME SELECT *, true AS delivered FROM ({delivered_sql}))
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY delivered DESC, line_no DESC) = 1"""


UPSERT_USER_PROFILES = _upsert_sql(
    "user_id", records_sql.USER_INPUTS, records_sql.TYPED_USERS, SCAN_USER_JSON
)

UPSERT_BUSINESS_PROFILES = _upsert_sql(
    "business_id",
    records_sql.BUSINESS_INPUTS,
    records_sql.TYPED_BUSINESSES,
    SCAN_BUSINESS_JSON,
)

# Full outer join of the per-pair review aggregates ``r`` and tip aggregates ``t``.
JOINED_ACTIVITY = """
SELECT user_id, business_id, coalesce(r.n_reviews, 0) AS n_reviews, review_avg_stars,
       if(r.n_reviews IS NULL, 0, useful) AS useful, if(r.n_reviews IS NULL, 0, funny) AS funny,
       if(r.n_reviews IS NULL, 0, cool) AS cool, if(t.upvotes IS NULL, 0, likes) AS likes,
       coalesce(t.upvotes, 0) AS upvotes
FROM r FULL JOIN t USING (user_id, business_id)"""

_ALL_ACTIVITY = f"""
delivered AS MATERIALIZED ({SCAN_ACTIVITY_JSON}),
r AS (SELECT user_id, business_id, count(*) AS n_reviews, {REVIEW_MEANS}
      FROM (FROM reviews UNION ALL BY NAME FROM delivered WHERE kind = 'review') GROUP BY user_id, business_id),
t AS (SELECT user_id, business_id, {TIP_TOTALS}
      FROM (FROM tips UNION ALL BY NAME FROM delivered WHERE kind = 'tip') GROUP BY user_id, business_id)"""

MERGE_PAIR_ACTIVITY = f"WITH {_ALL_ACTIVITY} {JOINED_ACTIVITY}"

REFRESH_FEATURE_TABLE = f"""
WITH p AS ({TRAIN_PAIRS}), u AS ({UPSERT_USER_PROFILES}), b AS ({UPSERT_BUSINESS_PROFILES}), {_ALL_ACTIVITY},
i AS (SELECT business_id, {PHOTO_COUNTS}
      FROM (FROM photos UNION ALL BY NAME FROM delivered WHERE kind = 'photo') GROUP BY business_id)
SELECT *, user_id IN (SELECT user_id FROM u WHERE outcome <> 'kept')
          OR business_id IN (SELECT business_id FROM b WHERE outcome <> 'kept')
          OR business_id IN (SELECT business_id FROM delivered WHERE kind = 'photo')
          OR [user_id, business_id] IN (SELECT [user_id, business_id] FROM delivered WHERE kind <> 'photo') AS touched
FROM ({JOINED_FEATURES})"""
