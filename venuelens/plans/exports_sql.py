"""DuckDB SQL equivalents of the export jobs."""

from venuelens.plans.common_sql import JSON_LEAVES, JSON_OBJECTS, json_value

FLAT_JSON_CELLS = f"""
WITH {JSON_LEAVES}
SELECT line_id, dataset, path, column_name,
       CASE WHEN kind <> 'number' THEN translate(node ->> '$', chr(13) || chr(10), '  ') END AS text_value,
       CASE WHEN kind = 'number' THEN (node ->> '$')::DOUBLE END AS number_value
FROM leaves WHERE kind <> 'null'
"""

JSON_COLUMNS = f"""
WITH {JSON_LEAVES}
SELECT dataset, path, column_name, count(*) AS n_lines, string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds,
       count(*) OVER (PARTITION BY dataset, lower(column_name)) > 1 AS collides
FROM leaves GROUP BY dataset, path, column_name
"""

BUSINESS_ATTRIBUTES = f"""
WITH {JSON_OBJECTS}
SELECT line_id, {json_value("business_id")} AS business_id,
       {json_value('attributes."Price Range"', "INT")} AS price_range,
       {json_value('attributes."Good For Kids"', "BOOLEAN")} AS good_for_kids,
       {json_value("attributes.Parking.lot", "BOOLEAN")} AS parking_lot,
       {json_value("attributes.Diet.menu.dishes", "INT")} AS diet_dishes,
       {json_value("hours.Monday.open")} AS monday_opens,
       CASE WHEN json_type(record, '$.categories') = 'ARRAY' THEN json_array_length(record, '$.categories')::INT END
           AS n_categories
FROM objects WHERE dataset = 'business'
"""

EXPORTED_BUSINESSES = """
SELECT business_id,
       coalesce(translate(COLUMNS(['name', 'full_address', 'city', 'state']), chr(13) || chr(10), '  '), ''),
       coalesce(is_open::VARCHAR, '') AS open_text, latitude, longitude, stars, review_count
FROM businesses
"""
