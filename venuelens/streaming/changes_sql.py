"""DuckDB SQL for the expected change notifications after all pings have been processed."""

from venuelens.plans.common_sql import FAVOURITE_MATCHES

ALERT_CHANGES = f"""
WITH {FAVOURITE_MATCHES},
shown AS (
    SELECT ping_id, user_id, ts, max(fav_idx) AS fav_idx FROM matches
    WHERE received_at <= ts + INTERVAL 1 HOUR GROUP BY ALL
)
SELECT *, lag(fav_idx) OVER (PARTITION BY user_id ORDER BY ts, ping_id) AS previous_idx
FROM shown QUALIFY previous_idx IS DISTINCT FROM fav_idx
"""
