"""Map jobs: point files, geo-XML documents, marker clustering and proximity matching of user pings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.geo import (
    NEARBY_RADIUS_M,
    INITIAL_ZOOM,
    bounding_box,
    box_corners,
    is_valid_position,
)
from venuelens.operators.clusters import cluster_by_grid, cluster_by_leader
from venuelens.operators.csv_records import validate_points
from venuelens.operators.proximity import (
    explode_favourites,
    match_pings_to_user_places,
    join_within_radius,
)
from venuelens.session import cached, checkpointed, run_concurrently
from venuelens.sources import geo_xml
from venuelens.sources.deliveries import read_deliveries
from venuelens.sources.tables import Database

_POSITION_COLUMNS = ("latitude", "longitude")


def load_map_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load quoted CSV point files into ``map_points``, with per-file loaded and dropped counts in ``map_point_files``.

    Only malformed and empty records are dropped; they are written to ``map_points_rejected``. Unparseable numbers
    become null.
    """
    out = Database(spark, out_dir)
    with cached(
        validate_points(read_deliveries(spark, data_dir, ["points"]))
    ) as validated:
        file_counts = validated.groupBy("file_name").agg(
            F.count_if(~F.col("dropped")).alias("n_points"),
            F.count_if("dropped").alias("n_dropped"),
        )
        points = validated.filter(~F.col("dropped")).drop("dropped", "line")
        rejected = validated.filter("dropped").select("line_id", "file_name", "line")
        tables = {
            "map_points": points,
            "map_point_files": file_counts,
            "map_points_rejected": rejected,
        }
        return run_concurrently(
            spark, *[partial(out.write, name, df) for name, df in tables.items()]
        )[0]


def map_point_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of the valid coordinates in each point file, as NE, SE, SW and NW corners."""
    points = validate_points(read_deliveries(spark, data_dir, ["points"])).filter(
        is_valid_position()
    )
    bounds = points.groupBy("file_name").agg(
        F.count("*").alias("n_points"), *bounding_box()
    )
    return bounds.select("file_name", F.inline(box_corners()), "n_points")


def map_point_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each point file's markers on a 50-pixel grid at every zoom level up to 20."""
    points = validate_points(read_deliveries(spark, data_dir, ["points"]))
    return cluster_by_grid(points, ["file_name"]).withColumnRenamed(
        "n_markers", "n_points"
    )


def business_grid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the business markers on a 50-pixel grid at every zoom level up to 20."""
    return cluster_by_grid(
        Database(spark, data_dir).read("businesses")
    ).withColumnRenamed("n_markers", "n_businesses")


def marker_clusters(
    spark: SparkSession, data_dir: str, zoom: int = INITIAL_ZOOM
) -> DataFrame:
    """Apply leader clustering to the business markers so that clusters don't overlap at the given zoom level."""
    return cluster_by_leader(
        Database(spark, data_dir).read("businesses"), "business_id", zoom
    )


def read_placemarks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read point placemarks from geo-XML documents, and record unparseable documents in ``unparsed_documents``."""
    return geo_xml.extract_placemarks(_parse_and_report(spark, data_dir, out_dir))


def read_overlays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read ground overlays from geo-XML documents, and record unparseable documents in ``unparsed_documents``."""
    return geo_xml.extract_overlays(_parse_and_report(spark, data_dir, out_dir))


def map_document_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of placemarks and overlay corners, per document and across all documents."""
    parsed = checkpointed(
        geo_xml.parse_documents(geo_xml.read_documents(spark, data_dir))
    )
    corners = geo_xml.extract_overlays(parsed).selectExpr(
        "map_id", "stack(2, south, west, north, east)"
    )
    points = (
        geo_xml.extract_placemarks(parsed)
        .select("map_id", *_POSITION_COLUMNS)
        .union(corners)
    )
    bounds = checkpointed(
        points.groupBy("map_id")
        .agg(F.count_if(is_valid_position()).alias("n_points"), *bounding_box())
        .filter("n_points > 0")
    )
    edge_aggs = {"south": F.min, "north": F.max, "west": F.min, "east": F.max}
    overall_bounds = bounds.agg(
        F.struct(
            *[agg_fn(edge).alias(f"all_{edge}") for edge, agg_fn in edge_aggs.items()]
        )
    )
    return bounds.withColumn("overall", overall_bounds.scalar()).select(
        *bounds.columns, "overall.*"
    )


def nearby_businesses(
    spark: SparkSession, data_dir: str, radius_m: float = NEARBY_RADIUS_M
) -> DataFrame:
    """Join each distinct ping to all businesses less than ``radius_m`` metres away (1 km by default)."""
    db = Database(spark, data_dir)
    pings = checkpointed(
        db.read("pings").select("ping_id", "user_id", *_POSITION_COLUMNS).distinct()
    )
    businesses = db.read("businesses").select("business_id", *_POSITION_COLUMNS)
    pairs = join_within_radius(pings, "ping_id", businesses, "business_id", radius_m)
    return pairs.select("ping_id", "business_id", "user_id", "distance_m")


def favourite_passes(
    spark: SparkSession, data_dir: str, radius_m: float = NEARBY_RADIUS_M
) -> DataFrame:
    """Return the count, time range and minimum distance of nearby pings per favourite, including those with none."""
    db = Database(spark, data_dir)
    favourites = explode_favourites(db.read("users"))
    # Deduplicate pings after matching, when few rows remain.
    matches = match_pings_to_user_places(db.read("pings"), favourites, radius_m)
    ping_stats = (
        matches.select("user_id", "fav_idx", "ping_id", "ts", "distance_m")
        .distinct()
        .groupBy("user_id", "fav_idx")
        .agg(
            F.count("*").alias("n_pings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("distance_m").alias("closest_m"),
        )
    )
    all_favourites = favourites.select("user_id", "fav_idx", "name")
    return all_favourites.join(ping_stats, ["user_id", "fav_idx"], "left").fillna(
        {"n_pings": 0}
    )


def _parse_and_report(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    parsed = checkpointed(
        geo_xml.parse_documents(geo_xml.read_documents(spark, data_dir))
    )
    Database(spark, out_dir).write(
        "unparsed_documents", parsed.filter(F.col("features").isNull()).drop("features")
    )
    return parsed
