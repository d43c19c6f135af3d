"""DuckDB SQL equivalents of the map jobs."""

from venuelens.plans.common_sql import (
    BOUNDING_BOX,
    CSV_RECORDS,
    DISTANCE,
    FAVOURITE_MATCHES,
    MAP_CELL,
    ON_GLOBE,
    ON_MAP,
    VALID_PINGS,
    csv_decimal,
    csv_text,
)

MAP_POINTS = rf"""
WITH {CSV_RECORDS}
SELECT line_id, file_name, nullif(regexp_replace(trim({csv_text("id")}, ' '), '\\([''"])', '\1', 'g'), '') AS name,
       {csv_decimal("stars")} AS stars, {csv_decimal("lat")} AS latitude, {csv_decimal("lon")} AS longitude,
       concat(name, ' - ', trim({csv_text("stars")}, ' ')) AS title
FROM records WHERE dataset = 'points' AND trim(array_to_string(fields[1:len(names)], ''), ' ') <> ''
"""

MAP_POINT_BOUNDS = f"""
WITH boxes AS (SELECT file_name, count(*) AS n_points, {BOUNDING_BOX} FROM ({MAP_POINTS}) WHERE {ON_GLOBE} GROUP BY ALL)
SELECT file_name, unnest([1, 2, 3, 4]) AS corner_no, unnest(['NE', 'SE', 'SW', 'NW']) AS corner,
       unnest([north, south, south, north]) AS latitude, unnest([east, east, west, west]) AS longitude, n_points
FROM boxes
"""

MAP_POINT_CLUSTERS = f"""
WITH cells AS (SELECT *, {MAP_CELL} FROM (SELECT *, unnest(range(21))::INT AS zoom FROM ({MAP_POINTS}) WHERE {ON_MAP}))
SELECT file_name, zoom, cell_x, cell_y, count(*) AS n_points, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM cells GROUP BY file_name, zoom, cell_x, cell_y
"""

GRID_CLUSTERS = f"""
WITH cells AS (SELECT *, {MAP_CELL} FROM (SELECT *, unnest(range(21))::INT AS zoom FROM businesses WHERE {ON_MAP}))
SELECT zoom, cell_x, cell_y, count(*) AS n_businesses, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM cells GROUP BY zoom, cell_x, cell_y
"""

NEARBY_BUSINESSES = f"""
WITH {VALID_PINGS}
SELECT ping_id, business_id, user_id, {DISTANCE} AS distance_m
FROM real_pings p
JOIN (SELECT * FROM businesses WHERE {ON_GLOBE}) q ON q.latitude BETWEEN p.latitude - 0.01 AND p.latitude + 0.01
WHERE distance_m < 1000
"""

FAVOURITE_PASSES = f"""
WITH {FAVOURITE_MATCHES}
SELECT user_id, fav_idx, name, count(ping_id) AS n_pings, min(ts) AS first_ts, max(ts) AS last_ts,
       min(distance_m) AS closest_m
FROM places LEFT JOIN matches USING (user_id, fav_idx) GROUP BY ALL
"""
