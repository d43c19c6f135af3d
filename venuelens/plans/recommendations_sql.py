"""DuckDB SQL equivalents of the recommendation jobs."""

from venuelens.plans.common_sql import (
    LOCAL_CELLS,
    TOP_LISTS,
    json_value,
    latest_lines_cte,
)
from venuelens.plans.loads_sql import LOADED_CHECKINS

RECOMMENDATIONS = f"""
WITH {TOP_LISTS}
SELECT md5(concat_ws(':', length(user_id), length(business_id), user_id, business_id)) AS uid, user_id,
       city AS business_city, business_id, full_address AS business_full_address, latitude AS business_latitude,
       longitude AS business_longitude, name AS business_name, is_open AS business_open,
       review_count AS business_review_count, stars AS business_stars, state AS business_state, user_name,
       score AS user_pred_rating
FROM top_lists
"""

RECOMMENDATION_CHECKINS = f"""
WITH {LOCAL_CELLS}
SELECT r.* REPLACE (concat_ws('-', uid, day, hour) AS uid), day, hour, checkin
FROM ({RECOMMENDATIONS}) r JOIN hourly USING (business_id)
"""

SCORE_DETAILS = """
SELECT user_id, business_id, city, full_address, latitude, longitude, b.name AS business_name, is_open, review_count,
       stars, state, u.name AS user_name, score AS user_pred_rating
FROM stored_scores JOIN businesses b USING (business_id) JOIN users u USING (user_id)
"""

TOP_LIST_CHANGES = f"""
WITH {TOP_LISTS}, {latest_lines_cte("business", "business_id")},
states AS (
    SELECT business_id, state FROM businesses ANTI JOIN winners USING (business_id)
    UNION ALL SELECT business_id, {json_value("state")} FROM winners
),
new_lists AS (
    SELECT user_id, business_id, state,
           row_number() OVER (PARTITION BY user_id, state ORDER BY score DESC, business_id)::INT AS rn
    FROM stored_scores JOIN states USING (business_id) JOIN users USING (user_id) QUALIFY rn <= 20
)
SELECT user_id, business_id,
       CASE WHEN o.rn IS NULL THEN 'added' WHEN n.rn IS NULL THEN 'removed' ELSE 'moved' END AS change_kind,
       o.state AS old_state, o.rn AS old_rn, n.state AS new_state, n.rn AS new_rn
FROM top_lists o FULL JOIN new_lists n USING (user_id, business_id)
WHERE o.state IS DISTINCT FROM n.state OR o.rn IS DISTINCT FROM n.rn
"""

RECOMMENDATION_REACH = f"""
WITH {TOP_LISTS},
scored AS (SELECT user_id, business_id FROM stored_scores SEMI JOIN users USING (user_id))
SELECT business_id, b.state, count(user_id) AS n_scored, count(rn) AS n_listed, count(*) FILTER (rn = 1) AS n_first,
       avg(rn) AS mean_rank
FROM businesses b LEFT JOIN scored USING (business_id) LEFT JOIN top_lists USING (user_id, business_id) GROUP BY ALL
"""

DELIVERED_CHECKINS = f"""
SELECT user_id, line_id, business_id, business_name, business_state, user_name, user_pred_rating, day, hour, checkin
FROM ({RECOMMENDATIONS}) JOIN ({LOADED_CHECKINS}) USING (business_id)
"""
