"""DuckDB SQL query for the responses to page requests."""

from venuelens.plans.common_sql import LOCAL_CELLS, TOP_LISTS

SERVED_PAGES = f"""
WITH {TOP_LISTS}, {LOCAL_CELLS},
weeks AS (SELECT business_id, list(checkin ORDER BY day, hour) AS week FROM hourly GROUP BY ALL),
charted AS (SELECT user_id, business_id, week FROM top_lists JOIN weeks USING (business_id)),
lists AS (SELECT user_id, state, list(business_id ORDER BY rn) AS listed FROM top_lists GROUP BY ALL),
requests AS (
    SELECT DISTINCT request_id, user_id, coalesce(state, 'ON') AS state, business_id, CASE
        WHEN coalesce(user_id, '') = '' THEN 'invalid_id'
        WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
        WHEN user_id NOT IN (SELECT user_id FROM lists) THEN 'no_recommendations'
        WHEN user_id NOT IN (SELECT user_id FROM charted) THEN 'no_checkins'
        ELSE 'ok'
    END AS outcome
    FROM page_requests
)
SELECT request_id, outcome, if(outcome = 'ok', name, NULL) AS user_name,
       if(outcome = 'ok', coalesce(listed, []), NULL) AS business_ids, if(outcome = 'ok', week, NULL) AS checkins
FROM requests LEFT JOIN users USING (user_id) LEFT JOIN lists USING (user_id, state)
LEFT JOIN charted USING (user_id, business_id)
"""
