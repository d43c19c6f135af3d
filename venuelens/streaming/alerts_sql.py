"""DuckDB SQL for the expected output of the alert streams after all pings have been processed."""

from venuelens.plans.common_sql import (
    DISTANCE,
    FAVOURITE_MATCHES,
    ON_GLOBE,
    VALID_PINGS,
    TOP_LISTS,
)

PROXIMITY_ALERTS = f"""
WITH {FAVOURITE_MATCHES}
SELECT ping_id, fav_idx, user_id, ts, distance_m, message FROM matches
"""

LATEST_ALERTS = f"""
WITH {FAVOURITE_MATCHES}
SELECT DISTINCT ON (user_id) user_id, ping_id, ts, fav_idx, message
FROM matches ORDER BY ts DESC, ping_id DESC, fav_idx DESC
"""

RECOMMENDATION_ALERTS = f"""
WITH {TOP_LISTS}, {VALID_PINGS}
SELECT ping_id, user_id, business_id, score AS user_pred_rating, {DISTANCE} AS distance_m,
       count(*) OVER (PARTITION BY ping_id)::INT AS n_nearby
FROM real_pings p JOIN (SELECT * FROM top_lists WHERE {ON_GLOBE}) q USING (user_id)
WHERE distance_m < 1000 QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY score DESC, business_id) = 1
"""
