"""DuckDB SQL for the expected output of the monitoring streams after all input is processed."""

from venuelens.plans.common_sql import MAP_CELL, ON_MAP, RATINGS

PING_DENSITY = f"""
SELECT date_trunc('hour', ts) AS hour_start, {MAP_CELL}, count(*) AS n_pings, count(DISTINCT user_id) AS n_users
FROM (SELECT DISTINCT *, 12 AS zoom FROM pings WHERE {ON_MAP} AND received_at <= ts + INTERVAL 1 HOUR) GROUP BY ALL
"""

DAILY_SCORE_ERRORS = f"""
WITH {RATINGS}
SELECT loaded_at::DATE AS load_date, count(*) AS n_ratings, count(score) AS n_matched,
       sqrt(avg((score - stars)::DOUBLE ** 2)) AS rmse
FROM ratings LEFT JOIN stored_scores USING (user_id, business_id) GROUP BY ALL
"""

REQUEST_OUTCOMES = """
WITH pages AS (SELECT DISTINCT user_id, state FROM stored_scores JOIN businesses USING (business_id))
SELECT DISTINCT request_id, CASE
           WHEN coalesce(r.user_id, '') = '' THEN 'invalid_id'
           WHEN u.user_id IS NULL THEN 'unknown_user'
           WHEN NOT EXISTS (FROM pages p WHERE p.user_id = r.user_id) THEN 'no_recommendations'
           WHEN NOT EXISTS (FROM pages p WHERE p.user_id = r.user_id AND p.state = coalesce(r.state, 'ON'))
               THEN 'empty_state'
           ELSE 'ok'
       END AS outcome, u.name AS user_name
FROM page_requests r LEFT JOIN users u ON u.user_id = nullif(r.user_id, '')
"""
