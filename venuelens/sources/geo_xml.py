"""Extract placemarks and ground overlays from Geo-XML (KML) documents.

Spark's XML functions require a fixed nesting structure and fail the job on a malformed document, so a small Python UDF
extracts the elements. All further processing uses native Spark functions.
"""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from venuelens.functions.numbers import parse_decimal
from venuelens.operators.columns import with_columns_evaluated_once
from venuelens.session import register_module_by_value, repartition_if_small
from venuelens.sources.lines import read_whole_files
from venuelens.sources.tables import Database

register_module_by_value(__name__)

EDGES = ("north", "east", "south", "west")

# Maps each feature tag to the descendant tags whose text is extracted.
_FIELDS_BY_TAG = {
    "Placemark": ("name", "description", "styleUrl", "coordinates"),
    "GroundOverlay": ("name", "description", "href", *EDGES),
}
_FEATURES_TYPE = pa.struct(
    {
        tag: pa.list_(pa.struct(dict.fromkeys(fields, pa.string())))
        for tag, fields in _FIELDS_BY_TAG.items()
    }
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``map_id, body`` from the ``map_documents`` table, falling back to .kml and .xml files.

    For files, the result also includes ``file_name``, whose hash is the ``map_id``, and ``body`` holds raw bytes in the
    document's declared encoding.
    """
    db = Database(spark, data_dir)
    if db.has("map_documents"):
        return repartition_if_small(db.read("map_documents"), "map_id")
    raw_files = read_whole_files(spark, db.path, "*.{kml,xml}")
    return raw_files.select(
        F.xxhash64("file_name").alias("map_id"),
        "file_name",
        F.col("content").alias("body"),
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with parsed ``features``, which is null for a missing or malformed document."""
    parse_udf = F.arrow_udf(_parse_batch, from_arrow_type(_FEATURES_TYPE))
    body = (
        F.col("body")
        if dict(documents.dtypes)["body"] == "binary"
        else F.try_validate_utf8("body")
    )
    return with_columns_evaluated_once(documents, features=parse_udf(body)).drop("body")


def extract_placemarks(parsed_df: DataFrame) -> DataFrame:
    """Return point placemarks, numbered in document order. Lines and polygons are filtered out after numbering."""
    placemarks = parsed_df.select(
        "map_id", F.posexplode("features.Placemark").alias("position", "mark")
    )
    coordinates = F.regexp_replace(
        F.regexp_replace("mark.coordinates", r"(?U)\s+", " "), ", ", ","
    )
    components = F.split(coordinates, ",")
    return placemarks.where(~coordinates.contains(" ")).select(
        "map_id",
        (F.col("position") + 1).alias("placemark_no"),
        "mark.name",
        "mark.description",
        F.col("mark.styleUrl").alias("style_url"),
        *[
            parse_decimal(F.get(components, i)).alias(name)
            for i, name in enumerate(("longitude", "latitude", "altitude"))
        ],
    )


def extract_overlays(parsed_df: DataFrame) -> DataFrame:
    """Return ground overlays with their image link and bounding box, numbered in document order."""
    return parsed_df.select(
        "map_id", F.posexplode("features.GroundOverlay").alias("position", "overlay")
    ).select(
        "map_id",
        (F.col("position") + 1).alias("overlay_no"),
        "overlay.name",
        "overlay.description",
        "overlay.href",
        *[parse_decimal(F.col("overlay")[edge]).alias(edge) for edge in EDGES],
    )


def _parse_batch(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_features(body) for body in bodies.to_pylist()], _FEATURES_TYPE
    )


def _parse_features(body: str | bytes | None) -> dict | None:
    try:
        root = ElementTree.fromstring(body or "")
    except (ElementTree.ParseError, LookupError, ValueError):
        return None
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    return {
        tag: [
            {field: _first_text(element, field) for field in fields}
            for element in root.iter(tag)
        ]
        for tag, fields in _FIELDS_BY_TAG.items()
    }


def _first_text(element: ElementTree.Element, tag: str) -> str:
    return next(("".join(node.itertext()).strip() for node in element.iter(tag)), "")
