"""File listing utilities for any Hadoop-compatible file system."""

import re
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    path = path_class(pattern)
    statuses = path.getFileSystem(hadoop_conf).globStatus(path)
    return sorted(status.getPath().toString() for status in statuses or [])


def exists(spark: SparkSession, path: str) -> bool:
    return bool(glob_paths(spark, literal(path)))


def version(spark: SparkSession, path: str, name_pattern: str = "*") -> str:
    """Hash the paths, sizes and modification times of the files at or below ``path``. Return '' if it is missing."""
    if not exists(spark, path):
        return ""
    listing = spark.read.load(
        literal(path),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=name_pattern,
    )
    return str(
        listing.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[
            0
        ]
    )


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple:
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
