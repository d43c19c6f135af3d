"""DuckDB reference queries for the exact audits."""

from venuelens.plans.common_sql import RATINGS, STATE_SIZES, TOP_LISTS, USER_RATINGS

TABLE_LINKS = "UNION ALL".join(
    f"""
SELECT '{source}.{key}' AS link, count(*) AS n_rows, (SELECT count(*) FROM {source}) - count(*) AS n_repeats,
       count(orphan) AS n_orphan_rows, count(DISTINCT orphan) AS n_orphan_ids,
       (SELECT count(*) FROM {target} ANTI JOIN {source} USING ({key})) AS n_unused
FROM (SELECT DISTINCT *, CASE WHEN {key} NOT IN (SELECT {key} FROM {target}) THEN {key} END AS orphan FROM {source})
"""
    for source, key, target in (
        ("reviews", "user_id", "users"),
        ("reviews", "business_id", "businesses"),
        ("stored_scores", "user_id", "users"),
        ("stored_scores", "business_id", "businesses"),
        ("checkin_grids", "business_id", "businesses"),
    )
)

STORED_SCORE_ERRORS = f"""
WITH {RATINGS},
errors AS (
    SELECT state, (score - r.stars)::DOUBLE AS error
    FROM ratings r JOIN stored_scores USING (user_id, business_id) LEFT JOIN businesses USING (business_id)
)
SELECT CASE grouping(state) WHEN 1 THEN 'all' ELSE 'state' END AS level, state, count(*) AS n_matched,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mean_abs_error
FROM errors GROUP BY ROLLUP (state)
"""

TOP_LIST_QUALITY = f"""
WITH {TOP_LISTS}, {USER_RATINGS}, {STATE_SIZES}
SELECT t.state, count(DISTINCT user_id) AS n_lists, count(*) AS n_entries, count(DISTINCT business_id) AS n_businesses,
       count(DISTINCT business_id) / state_size AS coverage, count(rating) AS n_rated, avg(rating) AS mean_rating,
       count(*) FILTER (rating >= 4) / nullif(count(rating), 0) AS liked_share
FROM top_lists t LEFT JOIN user_ratings USING (user_id, business_id)
JOIN state_sizes s ON s.state IS NOT DISTINCT FROM t.state GROUP BY t.state, state_size
"""
