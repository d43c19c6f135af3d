"""Directory-based tables with append-only storage.

Each write creates a numbered subdirectory, called a *part*, which is committed once Spark writes its ``_SUCCESS`` file.
A table consists of its latest full snapshot plus subsequent appends and upserts. Readers therefore never see partial
writes, an interrupted job leaves the table intact, and a job can read the table it is overwriting. Nothing is renamed
or deleted, so the layout works on both object stores and HDFS.

DataFrames that contain ``FOLDER_COLUMN`` are partitioned by it on write. The column is hidden from readers, who can
prune partitions by passing ``folders``.
"""

import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from venuelens.schemas import SCHEMAS, find_schema_errors
from venuelens.session import configure, new_temp_path, get_task_count
from venuelens.sources import files

FULL, APPENDED = "full", "appended"
FOLDER_COLUMN = "_folder"
COMPACT_EVERY = 50

_DELETING_CHANGE_KIND = "revised"
_PART_AND_FOLDER_PATTERN = rf"/([0-9]+)\.[^/]*/(?:{FOLDER_COLUMN}=([^/]*)/)?[^/]*$"

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved. On read,
# each file's header must match the requested columns.
CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def upsert_kind(*keys: str, version: Sequence[str] = (), deleting: bool = False) -> str:
    """Build the ``kind`` of an upsert part, whose rows replace all earlier rows with the same non-null ``keys``.

    Conflicts between upserts are resolved by highest ``version``, then by latest part. If ``deleting`` is set, a row
    whose non-key columns are all null is a tombstone: it deletes earlier rows and is not returned to readers.
    """
    return "+".join(
        ["-".join([_DELETING_CHANGE_KIND if deleting else "changed", *keys]), *version]
    )


class Part(NamedTuple):
    """A committed write. ``label`` identifies its source so that a restarted job can recognise it."""

    number: int
    kind: str
    label: str
    folder: str

    @property
    def keys(self) -> list[str]:
        return self.kind.split("+")[0].split("-")[1:]

    @property
    def version(self) -> list[str]:
        return self.kind.split("+")[1:]

    @property
    def first(self) -> int:
        """The first part number covered: 0 for a snapshot, the start of a compacted range, or this part's number."""
        compaction_match = re.fullmatch(r"from([0-9]+)", self.label)
        return (
            0
            if self.kind == FULL
            else int(compaction_match[1]) if compaction_match else self.number
        )


class Table:
    """A directory of parts in one file format. Supports a single writer and any number of concurrent readers.

    Long-running writers, such as streams, can set ``remember`` to cache the part list and avoid repeated file listings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        remember: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.options = CSV_OPTIONS if file_format == "csv" else {}
        self._remembered = _get_active_parts(self._newest_first()) if remember else None

    def parts(self) -> list[Part]:
        """Return all committed parts, oldest first."""
        return sorted(self._newest_first())

    def live_parts(self) -> list[Part]:
        """Return the parts that have not been superseded. A retention policy can safely expire the others."""
        return (
            _get_active_parts(self._newest_first())
            if self._remembered is None
            else self._remembered
        )

    def exists(self) -> bool:
        return bool(self.live_parts())

    def version(self) -> str:
        return " ".join(part.folder.rsplit("/", 1)[1] for part in self.live_parts())

    def read(
        self,
        schema: StructType | str | None = None,
        folders: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table's current rows. If ``folders`` is given, only those partitions are scanned."""
        parts = self.live_parts()
        if not parts:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        base_parts = [part for part in parts if not part.keys]
        upsert_parts = [part for part in parts if part.keys]
        if not upsert_parts:
            return self.read_parts(base_parts, schema, folders)
        keys = upsert_parts[0].keys
        upserts_df = self.read_parts(upsert_parts, schema, folders)
        latest_df = _get_latest_versions(upserts_df, upsert_parts)
        if upsert_parts[0].kind.startswith(_DELETING_CHANGE_KIND):
            latest_df = latest_df.dropna("all", subset=latest_df.drop(*keys).columns)
        if not base_parts:
            return latest_df
        return latest_df.unionByName(
            self.read_parts(base_parts, schema, folders).join(
                upserts_df, keys, "left_anti"
            )
        )

    def read_parts(
        self,
        parts: Sequence[Part],
        schema: StructType | str | None = None,
        folders: Collection[str] | None = None,
    ) -> DataFrame:
        paths = [part.folder for part in parts]
        if folders is not None:
            paths = [
                path
                for part in parts
                for name, path in self._folders(part).items()
                if name in folders
            ]
            if not (paths or schema):
                schema = self.read_parts(parts[-1:]).schema
        options = self.options | {"recursiveFileLookup": len(paths) > 1}
        return self.spark.read.load(
            list(map(files.literal, paths)), self.file_format, schema, **options
        ).drop(FOLDER_COLUMN)

    def folders(self) -> set[str]:
        return {name for part in self.live_parts() for name in self._folders(part)}

    def write(
        self,
        df: DataFrame,
        kind: str = FULL,
        label: str = "job",
        partition_by: Sequence[str] = (),
        **options,
    ) -> DataFrame:
        """Write a new part and read it back. By default, the part is a full snapshot that replaces the table."""
        partition_by = [FOLDER_COLUMN] if FOLDER_COLUMN in df.columns else partition_by
        part_number = max((part.number for part in self.live_parts()), default=0) + 1
        attempt_id = uuid.uuid4().hex[:8]
        part = Part(
            part_number,
            kind,
            label,
            f"{self.path}/{part_number:09d}.{kind}.{label}.{attempt_id}.{self.file_format}",
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*partition_by).save(
            part.folder, self.file_format, **self.options | options
        )
        df = df.drop(FOLDER_COLUMN)
        if partition_by and not files.glob_paths(
            self.spark, f"{files.literal(part.folder)}/*=*"
        ):
            # An empty partitioned write produces no data files, so add an empty file to preserve the schema.
            df.limit(0).write.save(
                part.folder, self.file_format, "append", **self.options
            )
        if self._remembered is not None:
            self._remembered = _get_active_parts(reversed([*self._remembered, part]))
        written_df = self.read_parts([part], df.schema)
        return (
            written_df.select(*df.columns)
            if written_df.columns != df.columns
            else written_df
        )

    def compact(self, every: int = COMPACT_EVERY, schema: str | None = None) -> None:
        """Merge the last ``every`` parts while they have the same kind and cover the same number of writes.

        This tiered compaction keeps the part count low while rewriting each row only a few times.
        """
        while len(parts := self.live_parts()[-every:]) == every > 1:
            if len({(part.kind, part.number - part.first) for part in parts}) > 1:
                return
            df = self.read_parts(parts, schema)
            if any(map(self._folders, parts)):
                df = df.withColumn(
                    FOLDER_COLUMN,
                    F.regexp_extract(
                        "_metadata.file_path", _PART_AND_FOLDER_PATTERN, 2
                    ),
                )
            df = _get_latest_versions(df, parts) if parts[0].keys else df
            self.write(
                df.hint("rebalance", *{FOLDER_COLUMN} & set(df.columns)),
                parts[0].kind,
                f"from{parts[0].first}",
            )

    def _newest_first(self) -> Iterator[Part]:
        pattern = f"{files.literal(self.path)}/[0-9]*.*.*.*.{self.file_format}"
        for part_dir in reversed(files.glob_paths(self.spark, pattern)):
            if files.exists(self.spark, f"{part_dir}/_SUCCESS"):
                part_number, kind, label, *_ = part_dir.rsplit("/", 1)[1].split(".")
                yield Part(int(part_number), kind, label, part_dir)

    def _folders(self, part: Part) -> dict[str, str]:
        paths = files.glob_paths(
            self.spark, f"{files.literal(part.folder)}/{FOLDER_COLUMN}=*"
        )
        return {path.rpartition("=")[2]: path for path in paths}


def _get_active_parts(parts_newest_first: Iterator[Part]) -> list[Part]:
    active_parts = []
    for part in parts_newest_first:
        if not active_parts or part.number < active_parts[-1].first:
            active_parts.append(part)
            if part.first <= 1:
                break
    return active_parts[::-1]


def _get_latest_versions(
    upserts_df: DataFrame, upsert_parts: Sequence[Part]
) -> DataFrame:
    """Return the latest rows for each key. ``upserts_df`` must be read directly from ``upsert_parts``."""
    if len(upsert_parts) == 1:
        return upserts_df
    with_part_df = upserts_df.withColumn(
        "_part", F.regexp_extract("_metadata.file_path", _PART_AND_FOLDER_PATTERN, 1)
    )
    window = Window.partitionBy(*upsert_parts[0].keys).orderBy(
        *map(F.desc, [*upsert_parts[0].version, "_part"])
    )
    return (
        with_part_df.withColumn("_age", F.rank().over(window))
        .filter("_age = 1")
        .drop("_part", "_age")
    )


def partition_for_lookup(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` into one partition per ``write_for_lookup`` hash bucket, and sort each by ``key``."""
    return df.repartition(get_task_count(df.sparkSession), key).sortWithinPartitions(
        key
    )


def _bucket_column(label: str) -> Column | None:
    """Return the hash bucket expression encoded in a snapshot's label, or None if the table is not bucketed."""
    bucket_spec = re.fullmatch(r"by-(\w+)-([0-9]+)", label)
    return (
        F.pmod(F.hash(bucket_spec[1]), F.lit(int(bucket_spec[2]))).cast("string")
        if bucket_spec
        else None
    )


class Database:
    """A directory of tables, each stored as a ``Table`` or as a plain ``<name>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Without a path, the database is a fresh folder under ``spark.checkpoint.dir``."""
        self.spark = configure(spark)
        self.path = str(path).rstrip("/") if path else new_temp_path(spark)

    def table(
        self, name: str, file_format: str = "parquet", remember: bool = False
    ) -> Table:
        return Table(self.spark, f"{self.path}/{name}", file_format, remember)

    def plain_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def names(self) -> list[str]:
        """Return the sorted names of the Parquet tables."""
        entries = files.glob_paths(self.spark, f"{files.literal(self.path)}/*")
        return sorted(
            filter(
                self.has,
                {path.split("/")[-1].removesuffix(".parquet") for path in entries},
            )
        )

    def has(self, name: str) -> bool:
        return (
            files.exists(self.spark, self.plain_path(name)) or self.table(name).exists()
        )

    def read(self, name: str, as_stored: bool = False) -> DataFrame:
        """Read a table with its declared schema, if any. Set ``as_stored`` to read all stored columns instead."""
        table = self.table(name)
        schema = None if as_stored else SCHEMAS.get(name)
        if table.exists():
            return table.read(schema)
        if not files.exists(self.spark, self.plain_path(name)):
            raise FileNotFoundError(f"{self.path} has no table {name}")
        return self.spark.read.load(
            files.literal(self.plain_path(name)), "parquet", schema
        )

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        return self.table(name).write(df, partition_by=partition_by)

    def write_for_lookup(
        self, name: str, df: DataFrame, key: str, arranged: bool = False, **options
    ) -> DataFrame:
        """Overwrite a table, hash-bucketed and sorted by ``key`` for use with ``look_up``.

        The bucket count equals the session's task count. Set ``arranged`` to skip the shuffle if ``df`` is already
        partitioned and sorted.
        """
        df = df if arranged else partition_for_lookup(df, key)
        label = f"by-{key}-{get_task_count(self.spark)}"
        return self.table(name).write(
            df.withColumn(FOLDER_COLUMN, _bucket_column(label)), label=label, **options
        )

    def look_up(self, name: str, keys: DataFrame) -> DataFrame:
        """Read the buckets that may contain the values in the single-column ``keys`` DataFrame.

        Falls back to a full scan if the table is not bucketed by that column.
        """
        table = self.table(name)
        bucket = self._bucket_of(name, keys.columns[0])
        if bucket is None:
            return self.read(name, as_stored=True)
        return table.read(
            folders={
                bucket_id for (bucket_id,) in keys.select(bucket).distinct().collect()
            }
        )

    def replace_keys(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        """Replace all rows for the given distinct keys in an existing ``Table``. Files for other keys stay in place."""
        (key,), table = keys.columns, self.table(name)
        upserts_df = partition_for_lookup(
            df.unionByName(keys, allowMissingColumns=True), key
        )
        bucket = self._bucket_of(name, key)
        table.compact()
        table.write(
            (
                upserts_df
                if bucket is None
                else upserts_df.withColumn(FOLDER_COLUMN, bucket)
            ),
            upsert_kind(key, deleting=True),
        )

    def version(self, name: str) -> str:
        """Return a version string that changes whenever the table may have changed, or '' if it does not exist."""
        return self.table(name).version() or files.version(
            self.spark, self.plain_path(name)
        )

    def check_schemas(self, *names: str) -> None:
        """Validate that the tables exist with the expected columns, raising a ValueError that lists all errors."""
        errors = []
        for name in names:
            if self.has(name):
                errors += find_schema_errors(name, self.read(name, as_stored=True))
            else:
                errors.append(f"{name} is missing")
        if errors:
            raise ValueError(f"unusable input in {self.path}: " + "; ".join(errors))

    def _bucket_of(self, name: str, key: str) -> Column | None:
        label = next((part.label for part in self.table(name).live_parts()), "")
        return _bucket_column(label) if label.startswith(f"by-{key}-") else None
