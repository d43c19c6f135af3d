"""DuckDB SQL equivalents of the upsert jobs."""

from venuelens.plans.common_sql import GRID_CELLS, json_value, latest_lines_cte


def _single_line_value(key: str) -> str:
    return f"translate({json_value(key)}, chr(13) || chr(10), '  ')"


def _origin(table: str, key: str) -> str:
    return f"CASE WHEN {key} IN (SELECT {key} FROM {table}) THEN 'updated' ELSE 'inserted' END"


EXPORTED_REVIEWS = f"""{latest_lines_cte("review", "review_id", "user_id", "business_id")},
exported_reviews AS (
    SELECT review_id, user_id, business_id, {json_value("stars", "INT")} AS stars, {json_value("date")} AS review_date,
           {json_value("votes.cool", "INT")} AS votes_cool, {json_value("votes.funny", "INT")} AS votes_funny,
           {json_value("votes.useful", "INT")} AS votes_useful, line_id
    FROM winners
)"""

_CELL_PATH = '''checkin_info."' || h || '-' || d || '"'''

EXPORTED_CELLS = f"""{latest_lines_cte("checkin", "business_id")},
exported_cells AS (
    SELECT business_id, h::INT AS h, d::INT AS d, coalesce({json_value(_CELL_PATH, "INT")}, 0) AS cell
    FROM (SELECT *, unnest(range(24)) AS h FROM (SELECT *, unnest(range(7)) AS d FROM winners))
)"""

MERGED_REVIEWS = f"""
WITH {EXPORTED_REVIEWS}
SELECT DISTINCT * EXCLUDE (loaded_at), 'kept' AS origin FROM reviews ANTI JOIN winners USING (review_id)
UNION ALL
SELECT * EXCLUDE (line_id), {_origin("reviews", "review_id")} FROM exported_reviews
"""

MERGED_BUSINESSES = f"""
WITH {latest_lines_cte("business", "business_id")}
SELECT *, 'kept' AS origin FROM businesses ANTI JOIN winners USING (business_id)
UNION ALL
SELECT business_id, {_single_line_value("name")}, {_single_line_value("full_address")}, {_single_line_value("city")}, {_single_line_value("state")},
       {json_value("latitude", "DOUBLE")}, {json_value("longitude", "DOUBLE")}, {json_value("stars", "DOUBLE")},
       {json_value("review_count", "INT")}, {json_value("open", "BOOLEAN")}, {_origin("businesses", "business_id")}
FROM winners
"""

MERGED_USERS = f"""
WITH {latest_lines_cte("user", "user_id")}
SELECT user_id, name, member_since, len(favourites)::INT AS n_favourites, 'kept' AS origin
FROM users ANTI JOIN winners USING (user_id)
UNION ALL
SELECT user_id, {_single_line_value("name")}, {_single_line_value("member_since")}, len(favourites)::INT, {_origin("users", "user_id")}
FROM winners LEFT JOIN users USING (user_id)
"""

MERGED_GRIDS = f"""
WITH {GRID_CELLS}, {EXPORTED_CELLS}
SELECT business_id, list(coalesce(cell, 0) ORDER BY d, h) AS counts, 'kept' AS origin
FROM grid_cells ANTI JOIN winners USING (business_id) GROUP BY business_id
UNION ALL
SELECT business_id, list(cell ORDER BY d, h), {_origin("checkin_grids", "business_id")}
FROM exported_cells GROUP BY business_id
"""
