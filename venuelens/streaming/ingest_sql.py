"""DuckDB SQL for the expected output of the ingestion streams after all input is processed."""

from venuelens.plans.common_sql import JSON_LEAVES, STATE_SIZES
from venuelens.plans.upserts_sql import EXPORTED_CELLS, EXPORTED_REVIEWS

INGESTED_REVIEWS = f"""
WITH {EXPORTED_REVIEWS}
SELECT * FROM exported_reviews
"""

INGESTED_CHECKINS = f"""
WITH {EXPORTED_CELLS}, {STATE_SIZES}
SELECT business_id, ((d + floor((h + hour_offset) / 24)::INT) % 7 + 7) % 7 AS day,
       ((h + hour_offset) % 24 + 24) % 24 AS hour, cell AS checkin
FROM exported_cells JOIN businesses USING (business_id) JOIN state_zones USING (state) JOIN state_sizes USING (state)
WHERE state_size > 100
"""

KNOWN_COLUMNS = f"""
WITH {JSON_LEAVES}
SELECT dataset, path, count(*) AS n_lines, min(line_id) AS first_line_id, min(exported_at) AS first_exported_at,
       max(exported_at) AS last_exported_at
FROM leaves GROUP BY ALL
"""
