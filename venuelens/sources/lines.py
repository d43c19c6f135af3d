"""Read raw text files and assign sequential line IDs."""

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.functions.time import to_utc_ntz
from venuelens.operators.joins import broadcast_if_small
from venuelens.session import checkpointed
from venuelens.sources import files
from venuelens.sources.tables import Database


def read_text_lines(
    spark: SparkSession, path: str, name_pattern: str, stream: bool = False, **options
) -> DataFrame:
    """Read the lines of all matching files at or below ``path``, with source file metadata.

    ``file_name`` is relative to ``path``. ``dataset`` is its prefix before the first '/', '.' or '-', so 'review.json',
    'review-0042.json' and 'review/june.json' all belong to 'review'.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    reader = (spark.readStream if stream else spark.read).options(
        recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    text_df = reader.load(files.literal(path), "text", lineSep="\n", **options)
    file_name = _relative_name(spark, path)
    return text_df.select(
        F.regexp_extract(file_name, r"^[^/.-]*", 0).alias("dataset"),
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias("written_at"),
        F.col("value").alias("line"),
    )


def read_whole_files(spark: SparkSession, path: str, name_pattern: str) -> DataFrame:
    """Read each matching file at or below ``path`` as a row with its ``file_name`` and binary ``content``."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    raw_files = spark.read.load(
        files.literal(path),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=name_pattern,
    )
    return raw_files.select(_relative_name(spark, path).alias("file_name"), "content")


def with_line_ids(lines: DataFrame, first_id: int = 0) -> DataFrame:
    """Add a sequential ``line_id``, ordered by file name and then by position in the file.

    File splits are read in parallel. To avoid shuffling the lines, each split's ID offset is computed from the row
    counts of preceding splits, using a window over one row per split. The lines are materialised once so that both
    passes see the same splits.
    """
    staged_df = Database(lines.sparkSession).write(
        "lines", lines.withColumn("_read_no", F.monotonically_increasing_id())
    )
    split_keys = ["file_name", "split_start"]
    preceding_splits = Window.orderBy(*split_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = checkpointed(
        staged_df.groupBy(*split_keys)
        .agg(F.count("*").alias("size"), F.min("_read_no").alias("start"))
        .select(
            *split_keys,
            (F.zeroifnull(F.sum("size").over(preceding_splits)) - F.col("start")).alias(
                "_shift"
            ),
        )
    )
    joined_df = staged_df.join(broadcast_if_small(offsets, offsets.count()), split_keys)
    return joined_df.withColumn(
        "line_id", F.col("_read_no") + F.col("_shift") + first_id
    ).drop("_read_no", "_shift")


def _relative_name(spark: SparkSession, path: str) -> Column:
    qualified_path = files.glob_paths(spark, files.literal(path))[0]
    depth = urlparse(qualified_path, allow_fragments=False).path.rstrip("/").count("/")
    encoded_path = F.col("_metadata.file_path")
    relative_path = F.regexp_extract(
        encoded_path, rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.*)$", 1
    )
    name = F.when(relative_path == "", F.col("_metadata.file_name")).otherwise(
        relative_path
    )
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
