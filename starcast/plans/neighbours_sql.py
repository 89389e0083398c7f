"""DuckDB reference queries for the exact results of the jobs in ``neighbours``.

Similarities are computed with a brute-force self-join of each user's rating history.
"""

from starcast.functions.values_sql import finite_or_null
from starcast.plans.features_sql import SCORE_PAIRS, TRAIN_PAIRS

_SIMILARITIES = f"""
ratings AS MATERIALIZED (
    SELECT user_id, business_id, avg(rating) AS rating FROM ({TRAIN_PAIRS})
    WHERE rating IS NOT NULL GROUP BY user_id, business_id),
similarities AS MATERIALIZED (
    SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS n_common,
           round(corr(a.rating, b.rating), 9) + 0 AS similarity
    FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.business_id < b.business_id
    GROUP BY business_a, business_b
    HAVING n_common >= 3 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)),
links AS (
    SELECT unnest([business_a, business_b]) AS business_id, unnest([business_b, business_a]) AS neighbour_id,
           n_common, similarity
    FROM similarities WHERE similarity > 0),
top_neighbours AS (
    SELECT business_id,
           (row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, neighbour_id))::INT AS place,
           neighbour_id, n_common, similarity
    FROM links QUALIFY place <= 20)"""


def _cf_scores_sql(
    pairs_table: str, max_neighbours: int = 20, min_common: int = 3
) -> str:
    return f"""
    SELECT user_id, business_id, count(*) AS n_neighbours, sum(similarity * rating) / sum(similarity) AS cf_score
    FROM (SELECT p.user_id, p.business_id, l.similarity, r.rating
          FROM (SELECT DISTINCT user_id, business_id FROM {pairs_table}) p
          JOIN ratings r ON r.user_id = p.user_id
          JOIN links l ON l.business_id = p.business_id AND l.neighbour_id = r.business_id
          WHERE l.n_common >= {min_common}
          QUALIFY row_number() OVER (PARTITION BY p.user_id, p.business_id ORDER BY l.similarity DESC, l.neighbour_id)
                  <= {max_neighbours})
    GROUP BY user_id, business_id"""


ITEM_SIMILARITIES = f"WITH {_SIMILARITIES} SELECT * FROM similarities"

ITEM_TOP_NEIGHBOURS = f"WITH {_SIMILARITIES} SELECT * FROM top_neighbours"

ITEM_CF_PREDICT = f"""
WITH {_SIMILARITIES}
SELECT line_no, user_id, business_id, coalesce(n_neighbours, 0)::INT AS n_neighbours, cf_score AS prediction
FROM score_pairs LEFT JOIN ({_cf_scores_sql("score_pairs")}) USING (user_id, business_id)"""

APPROX_ITEM_CF_PREDICT = f"SELECT * EXCLUDE (n_neighbours) FROM ({ITEM_CF_PREDICT})"

ITEM_CF_PARAMETER_SWEEP = f"WITH {_SIMILARITIES}" + "\nUNION ALL".join(
    f"""
    SELECT {max_neighbours} AS max_neighbours, {min_common} AS min_common, count(*) AS n_rated,
           count(cf_score) AS n_predicted, sqrt(avg((rating - cf_score) ^ 2)) AS rmse
    FROM ({SCORE_PAIRS}) LEFT JOIN ({_cf_scores_sql("score_pairs", max_neighbours, min_common)}) USING (user_id, business_id)
    WHERE rating IS NOT NULL"""
    for max_neighbours in (5, 10, 20)
    for min_common in (3, 5, 10)
)

ITEM_CF_RECOMMEND = f"""
WITH {_SIMILARITIES},
candidates AS (
    SELECT user_id, neighbour_id AS business_id, count(*) AS n_sources,
           round(sum(similarity * rating) / sum(similarity), 6) AS score
    FROM ratings JOIN top_neighbours USING (business_id) GROUP BY user_id, neighbour_id)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, n_sources DESC, business_id))::INT AS place,
       business_id, n_sources, score
FROM candidates ANTI JOIN ratings USING (user_id, business_id)
QUALIFY place <= 10"""

EVALUATE_RECOMMENDATIONS = f"""
WITH seen AS (SELECT DISTINCT user_id, business_id FROM ({TRAIN_PAIRS}) WHERE rating IS NOT NULL),
liked AS (
    SELECT user_id, business_id FROM ({SCORE_PAIRS}) ANTI JOIN seen USING (user_id, business_id)
    GROUP BY user_id, business_id HAVING avg(rating) >= 4),
users AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY user_id),
offers AS (SELECT * FROM users, (SELECT business_id, count(*) AS n_raters FROM seen GROUP BY business_id)),
lists AS (
    SELECT 'item_cf' AS recommender, user_id, business_id, place FROM ({ITEM_CF_RECOMMEND})
    UNION ALL
    SELECT 'most_rated', user_id, business_id,
           row_number() OVER (PARTITION BY user_id ORDER BY n_raters DESC, business_id) AS place
    FROM offers ANTI JOIN seen USING (user_id, business_id) QUALIFY place <= 10),
served AS (
    SELECT recommender, n_liked, count(is_hit) AS n_hits, min(place) FILTER (is_hit) AS first_hit
    FROM lists JOIN users USING (user_id) LEFT JOIN (SELECT *, true AS is_hit FROM liked) USING (user_id, business_id)
    GROUP BY recommender, user_id, n_liked)
SELECT recommender, n_users, count(n_liked) AS n_served, coalesce(sum(n_hits), 0)::BIGINT AS n_hits,
       coalesce(sum(n_hits / n_liked), 0) / nullif(n_users, 0) AS recall,
       coalesce(sum(1 / first_hit), 0) / nullif(n_users, 0) AS mrr
FROM (SELECT unnest(['item_cf', 'most_rated']) AS recommender, count(*) AS n_users FROM users)
LEFT JOIN served USING (recommender)
GROUP BY recommender, n_users"""

HYBRID_BLEND = f"""
WITH {_SIMILARITIES}
SELECT *, if(cf_score IS NULL, model_score, 0.1 * cf_score + 0.9 * model_score) AS prediction
FROM (SELECT line_no, user_id, business_id, {finite_or_null("prediction")} AS model_score, cf_score
      FROM outside_scores LEFT JOIN ({_cf_scores_sql("outside_scores")}) USING (user_id, business_id))"""

BLEND_WEIGHT_SWEEP = f"""
WITH errors AS (
    SELECT unnest(range(0, 101, 10)) AS weight_pct, rating - model_score AS model_error,
           rating - coalesce(cf_score, model_score) AS cf_error
    FROM ({HYBRID_BLEND}) JOIN ({SCORE_PAIRS}) USING (line_no)),
sweep AS (
    SELECT weight_pct::INT AS weight_pct, count(model_error) AS n_rows,
           sqrt(avg((weight_pct / 100 * cf_error + (100 - weight_pct) / 100 * model_error) ^ 2)) AS rmse
    FROM range(0, 101, 10) AS weights(weight_pct) LEFT JOIN errors USING (weight_pct) GROUP BY weight_pct)
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), weight_pct) = 1 AS is_best FROM sweep"""
