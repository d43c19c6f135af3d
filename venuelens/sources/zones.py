"""Per-state reference data: hour offsets from the check-in export time zone, and map centres."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.schemas import SCHEMAS
from venuelens.sources.literals import create_literal_df
from venuelens.sources.tables import Database

# Hours from US Pacific time to each state's local time, without daylight saving.
HOUR_OFFSETS = {
    "NV": 0,
    "AZ": 1,
    "IL": 2,
    "WI": 2,
    "NC": 3,
    "ON": 3,
    "PA": 3,
    "QC": 3,
    "SC": 3,
    "EDH": 8,
    "MLN": 8,
    "BW": 9,
}

# Initial map centre (latitude, longitude) for each state.
MAP_CENTRES = {
    "AZ": (33.6392, -111.88148),
    "BW": (48.9917, 8.37562),
    "EDH": (55.9497942, -3.1905734),
    "IL": (40.124499, -88.187988),
    "NC": (35.1517973, -80.9507926),
    "NV": (36.047815, -115.244075),
    "ON": (43.463111971, -80.526572458),
    "PA": (40.404148, -79.918819),
    "QC": (45.5364653, -73.6146713),
    "SC": (35.0959529, -80.9340765),
    "WI": (43.0390563, -89.4610552),
}


def read_zones(db: Database) -> DataFrame:
    """Read the ``state_zones`` table, falling back to the built-in zones."""
    return db.read("state_zones") if db.has("state_zones") else built_in_zones(db.spark)


def built_in_zones(spark: SparkSession) -> DataFrame:
    zones = [
        (state, offset, *MAP_CENTRES.get(state, (None, None)))
        for state, offset in HOUR_OFFSETS.items()
    ]
    return create_literal_df(spark, zones, SCHEMAS["state_zones"])
