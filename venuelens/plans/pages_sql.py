"""DuckDB SQL queries for the page data."""

from venuelens.plans.common_sql import BOUNDING_BOX, LOCAL_CELLS, ON_GLOBE, TOP_LISTS
from venuelens.sources.zones import MAP_CENTRES

SERVED_LISTS = f"""
WITH {TOP_LISTS}
SELECT request_id, t.business_id, rn, name, review_count, t.state, full_address, is_open, city, stars,
       latitude, longitude
FROM (SELECT DISTINCT * FROM page_requests) r
JOIN top_lists t ON t.user_id = r.user_id AND t.state = coalesce(r.state, 'ON')
"""

SERVED_CHECKINS = f"""
WITH {TOP_LISTS}, {LOCAL_CELLS}
SELECT request_id, business_id, day, hour, checkin
FROM (SELECT DISTINCT * FROM page_requests) JOIN top_lists USING (user_id, business_id) JOIN hourly USING (business_id)
"""

MARKERS = rf"""
WITH {TOP_LISTS}
SELECT user_id, business_id, state, latitude, longitude, concat(name, ' - ', shown) AS title,
       concat(name, chr(10), 'Rating:', shown, chr(10), 'Address:', full_address) AS info
FROM (SELECT *, regexp_replace(stars::VARCHAR, '\.0$', '') AS shown FROM top_lists) WHERE {ON_GLOBE}
"""

CHART_AXES = f"""
WITH {TOP_LISTS},
bars AS (SELECT *, name IS NOT NULL AND rn = min(rn) OVER (PARTITION BY user_id, state, name) AS is_new FROM top_lists)
SELECT user_id, state, count(*)::INT AS n_bars, coalesce(list(name ORDER BY rn) FILTER (is_new), []) AS names,
       max(stars) AS max_stars
FROM bars GROUP BY ALL
"""

MAP_VIEWS = f"""
WITH {TOP_LISTS}
SELECT user_id, state, centre_latitude, centre_longitude, (count(*) FILTER {ON_GLOBE})::INT AS n_markers, {BOUNDING_BOX}
FROM top_lists LEFT JOIN state_zones USING (state) GROUP BY ALL
"""

PAGE_AVAILABILITY = f"""
WITH {TOP_LISTS}, {LOCAL_CELLS}
SELECT user_id, count(t.business_id) AS n_listed, count(h.business_id) AS n_charted,
       CASE WHEN n_listed = 0 THEN 'no_recommendations' WHEN n_charted = 0 THEN 'no_checkins' ELSE 'ok' END AS outcome
FROM users LEFT JOIN top_lists t USING (user_id)
LEFT JOIN (SELECT DISTINCT business_id FROM hourly) h ON h.business_id = t.business_id GROUP BY user_id
"""

USER_CHECKINS = f"""
WITH {TOP_LISTS}, {LOCAL_CELLS},
charts AS (SELECT business_id, list(checkin ORDER BY day, hour) AS counts FROM hourly GROUP BY ALL)
SELECT user_id, count(*)::INT AS n_businesses,
       to_json(map(list(business_id ORDER BY business_id), list(counts ORDER BY business_id)))::VARCHAR AS payload
FROM top_lists JOIN charts USING (business_id) GROUP BY ALL
"""

DEFAULT_MAP_CENTRES = f"""
WITH centres(state, centre_latitude, centre_longitude) AS (
    VALUES {", ".join(f"('{state}', {lat}::DOUBLE, {lon}::DOUBLE)" for state, (lat, lon) in MAP_CENTRES.items())}
)
SELECT state, count(business_id) AS n_businesses, centre_latitude, centre_longitude
FROM businesses FULL JOIN centres USING (state) GROUP BY ALL
"""
