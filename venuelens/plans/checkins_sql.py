"""DuckDB reference queries for the check-in jobs."""

from venuelens.plans.common_sql import BOUNDING_BOX, LOCAL_CELLS, STATE_SIZES

HOURLY_CHECKINS = f"""
WITH {LOCAL_CELLS}
SELECT business_id, day, hour, checkin FROM hourly
"""

DAY_SERIES = f"""
WITH {LOCAL_CELLS}
SELECT business_id, day, ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][day + 1] AS day_name,
       list(hour ORDER BY hour) AS hours, list(cell ORDER BY hour) AS checkins,
       min(hour) AS min_hour, max(hour) AS max_hour, min(cell) AS min_checkin, max(cell) AS max_checkin
FROM local_cells WHERE cell IS NOT NULL GROUP BY business_id, day HAVING count(*) > 1
"""

PEAK_HOURS = f"""
WITH {LOCAL_CELLS}
SELECT business_id, sum(checkin) OVER (PARTITION BY business_id)::BIGINT AS weekly_checkins, day AS peak_day,
       hour AS peak_hour, checkin AS peak_checkins, checkin / weekly_checkins AS peak_share
FROM local_cells
QUALIFY weekly_checkins > 0 AND row_number() OVER (PARTITION BY business_id ORDER BY checkin DESC, day, hour) = 1
"""

STATE_PROFILES = f"""
WITH {LOCAL_CELLS}
SELECT state, day, hour, sum(checkin)::BIGINT AS checkins, count(*) FILTER (checkin > 0) AS n_active,
       sum(checkin) / nullif(sum(sum(checkin)) OVER (PARTITION BY state), 0) AS week_share
FROM hourly GROUP BY state, day, hour
"""

CHECKIN_COVERAGE = f"""
WITH {STATE_SIZES}
SELECT business_id, state, hour_offset,
       CASE WHEN state IS NULL THEN 'no_state' WHEN state_size <= 100 THEN 'small_state'
            WHEN hour_offset IS NULL THEN 'no_offset'
            WHEN business_id NOT IN (SELECT business_id FROM checkin_grids) THEN 'no_grid' ELSE 'kept' END AS outcome
FROM businesses LEFT JOIN state_sizes USING (state) LEFT JOIN state_zones USING (state)
"""

QUALIFYING_STATES = f"""
SELECT state, count(*) AS n_businesses, hour_offset, {BOUNDING_BOX}
FROM businesses LEFT JOIN state_zones USING (state)
WHERE state IS NOT NULL GROUP BY state, hour_offset HAVING count(*) > 100
"""
