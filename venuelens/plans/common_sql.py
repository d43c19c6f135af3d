"""Shared DuckDB SQL fragments: common table expressions (CTEs) and column expressions used by several jobs."""

RATINGS = """
ratings AS (SELECT DISTINCT review_id, user_id, business_id, stars, loaded_at FROM reviews WHERE stars IS NOT NULL)"""

USER_RATINGS = f"""{RATINGS},
user_ratings AS (SELECT user_id, business_id, avg(stars) AS rating FROM ratings GROUP BY ALL)"""

HOLDOUT = f"""{RATINGS},
folded AS (SELECT *, ('0x' || md5(review_id)[1:8])::BIGINT % 10 AS fold FROM ratings),
training AS (SELECT * FROM folded WHERE fold <= 5),
test AS (SELECT * FROM folded WHERE fold >= 8)"""

TOP_LISTS = """
top_lists AS (
    SELECT s.user_id, u.name AS user_name, s.score, b.*,
           row_number() OVER (PARTITION BY s.user_id, b.state ORDER BY s.score DESC, b.business_id)::INT AS rn
    FROM stored_scores s JOIN users u ON u.user_id = s.user_id JOIN businesses b ON b.business_id = s.business_id
    QUALIFY rn <= 20
)"""

STATE_SIZES = """
state_sizes AS (SELECT state, count(*) AS state_size FROM businesses GROUP BY state)"""

GRID_CELLS = """
grid_cells AS (
    SELECT business_id, split_part(cell_name, '_', 3)::INT AS h, split_part(cell_name, '_', 4)::INT AS d, cell
    FROM (SELECT DISTINCT * FROM checkin_grids) UNPIVOT INCLUDE NULLS (cell FOR cell_name IN (COLUMNS('checkin_info_')))
)"""

LOCAL_CELLS = f"""{GRID_CELLS}, {STATE_SIZES},
local_cells AS (
    SELECT business_id, state, state_size, cell, coalesce(cell, 0) AS checkin,
           ((d + floor((h + hour_offset) / 24)::INT) % 7 + 7) % 7 AS day, ((h + hour_offset) % 24 + 24) % 24 AS hour
    FROM grid_cells JOIN businesses USING (business_id) JOIN state_zones USING (state) JOIN state_sizes USING (state)
),
hourly AS (SELECT business_id, state, day, hour, checkin FROM local_cells WHERE state_size > 100)"""

JSON_OBJECTS = """
objects AS MATERIALIZED (
    SELECT line_id, dataset, exported_at, line AS record FROM json_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
)"""

JSON_LEAVES = f"""RECURSIVE {JSON_OBJECTS},
nodes(line_id, dataset, exported_at, path, node) AS (
    SELECT line_id, dataset, exported_at, NULL::VARCHAR, record::JSON FROM objects
    UNION ALL
    SELECT line_id, dataset, exported_at, concat_ws('.', path, name), json_extract(node, '$."' || name || '"')
    FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes WHERE json_type(node) = 'OBJECT')
),
leaves AS (
    SELECT *, replace(replace(path, '.', '_'), ' ', '') AS column_name,
           CASE coalesce(json_type(node), 'NULL') WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'ARRAY' THEN 'list' WHEN 'VARCHAR' THEN 'string' ELSE 'number' END AS kind
    FROM nodes WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
)"""

CSV_RECORDS = r"""
records AS (
    SELECT *, string_split(header, ',') AS names,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
               CASE WHEN written[1] = '"' THEN replace(written[2:-3], '""', '"') ELSE written[1:length(written) - 1] END
               FOR written IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
           ] END AS fields
    FROM csv_lines
)"""

ON_GLOBE = "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"
ON_MAP = "(latitude BETWEEN -85.05 AND 85.05 AND longitude BETWEEN -180 AND 180)"

BOUNDING_BOX = f"""
    min(latitude) FILTER {ON_GLOBE} AS south, max(latitude) FILTER {ON_GLOBE} AS north,
    min(longitude) FILTER {ON_GLOBE} AS west, max(longitude) FILTER {ON_GLOBE} AS east"""

MAP_CELL = """
    floor(256 * pow(2, zoom) * (longitude + 180) / 360 / 50)::BIGINT AS cell_x,
    floor(256 * pow(2, zoom) * (0.5 - ln(tan(radians(45 + latitude / 2))) / (2 * pi())) / 50)::BIGINT AS cell_y"""

# Haversine distance in metres between the rows aliased as p and q.
DISTANCE = """2 * 6378137 * asin(sqrt(least(1, pow(sin(radians(q.latitude - p.latitude) / 2), 2)
    + cos(radians(p.latitude)) * cos(radians(q.latitude)) * pow(sin(radians(q.longitude - p.longitude) / 2), 2))))"""

VALID_PINGS = f"""
real_pings AS (SELECT DISTINCT * FROM pings WHERE {ON_GLOBE})"""

FAVOURITE_MATCHES = f"""{VALID_PINGS},
places AS (
    SELECT user_id, (generate_subscripts(favourites, 1) - 1)::INT AS fav_idx, unnest(favourites, recursive := true)
    FROM users
),
matches AS (
    SELECT ping_id, user_id, ts, received_at, fav_idx, {DISTANCE} AS distance_m,
           concat('Hey! Check out ', name, '! It is just near by at ', address, '.') AS message
    FROM real_pings p JOIN (SELECT * FROM places WHERE {ON_GLOBE}) q USING (user_id)
    WHERE distance_m < 1000
)"""

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BOOLEAN": "'BOOLEAN'",
    "INT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def json_value(path: str, sql_type: str = "VARCHAR") -> str:
    """Return SQL that extracts ``path`` from ``record``, or null if its JSON type does not match ``sql_type``."""
    value = f"try_cast(json_extract_string(record, '$.{path}') AS {sql_type})"
    return f"CASE WHEN json_type(record, '$.{path}') IN ({_JSON_TYPES[sql_type]}) THEN {value} END"


def latest_lines_cte(dataset: str, *id_columns: str) -> str:
    """Build the ``winners`` CTE: the latest line per first id column, excluding lines with a missing or empty id."""
    return f"""{JSON_OBJECTS},
winners AS (
    SELECT *, {", ".join(f"{json_value(name)} AS {name}" for name in id_columns)} FROM objects
    WHERE dataset = '{dataset}' AND {" AND ".join(f"{name} <> ''" for name in id_columns)}
    QUALIFY row_number() OVER (PARTITION BY {id_columns[0]} ORDER BY exported_at DESC, line_id DESC) = 1
)"""


def csv_text(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def csv_int(name: str) -> str:
    return (
        f"try_cast(regexp_extract({csv_text(name)}, '^ *([+-]?[0-9]+) *$', 1) AS INT)"
    )


def csv_decimal(name: str) -> str:
    numeric_text = rf"regexp_extract({csv_text(name)}, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1)"
    return f"nullif(nullif(try_cast({numeric_text} AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)"
