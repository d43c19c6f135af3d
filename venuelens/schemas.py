"""Expected schemas of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from venuelens.functions.week import GRID_COLUMNS

SCHEMAS = {
    "reviews": (
        "review_id string, user_id string, business_id string, stars int, review_date string, "
        "votes_cool int, votes_funny int, votes_useful int, loaded_at timestamp_ntz"
    ),
    "businesses": (
        "business_id string, name string, full_address string, city string, state string, "
        "latitude double, longitude double, stars double, review_count int, is_open boolean"
    ),
    "users": (
        "user_id string, name string, member_since string, "
        "favourites array<struct<name: string, address: string, latitude: double, longitude: double>>"
    ),
    "checkin_grids": "business_id string, "
    + ", ".join(f"{column} int" for column in GRID_COLUMNS),
    "stored_scores": "user_id string, business_id string, score decimal(10,2)",
    "json_lines": "line_id bigint, dataset string, exported_at timestamp_ntz, line string",
    "csv_lines": "line_id bigint, dataset string, file_name string, header string, line string",
    "pings": (
        "ping_id bigint, user_id string, ts timestamp_ntz, received_at timestamp_ntz, latitude double, longitude double"
    ),
    "page_requests": "request_id bigint, requested_at timestamp_ntz, user_id string, state string, business_id string",
    "map_documents": "map_id bigint, body string",
    "state_zones": "state string, hour_offset int, centre_latitude double, centre_longitude double",
    "scoring_users": "user_id string",
}

# Columns that only some jobs read and that are absent from tables loaded from CSV deliveries.
OPTIONAL_COLUMNS = {"loaded_at", "favourites", "centre_latitude", "centre_longitude"}


def find_schema_errors(table_name: str, df: DataFrame) -> list[str]:
    """Validate ``df`` against the table's schema and return a message per missing required column or type mismatch."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in StructType.fromDDL(SCHEMAS[table_name]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types and field.name not in OPTIONAL_COLUMNS:
            errors.append(f"{table_name}.{field.name} is missing")
        elif actual_types.get(field.name, expected_type) != expected_type:
            errors.append(
                f"{table_name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return errors
