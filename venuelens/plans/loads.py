"""Load CSV deliveries into typed tables.

Fields are resolved by name from each file's header. A record is rejected if it is malformed or has the wrong number
of fields ('shape'), lacks an id ('key'), or has a missing or invalid number ('number').
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.time import utc_now
from venuelens.operators.csv_records import (
    LAYOUTS,
    validate_mixed_records,
    validate_records,
    get_rejected_records,
    to_table_rows,
)
from venuelens.session import cached, run_concurrently
from venuelens.sources.deliveries import read_csv_files, read_deliveries
from venuelens.sources.merging import merge_into
from venuelens.sources.tables import Database


class RejectedRecordError(ValueError):
    """Raised when a strict load encounters an invalid record."""


def load_table(
    spark: SparkSession,
    input_path: str,
    database: str,
    table: str,
    strict: bool = False,
    merge: bool = False,
) -> DataFrame:
    """Load a CSV file with a header, or a directory of them, into 'reviews', 'businesses', 'users' or 'checkins'.

    Overwrites the table by default; with ``merge``, upserts by id. Rejected records are written to
    ``<table>_rejected``. With ``strict``, the load instead fails on the first rejected record and writes nothing.
    """
    if table not in LAYOUTS:
        raise ValueError(f"unknown table {table!r}; choose from {', '.join(LAYOUTS)}")
    if merge and LAYOUTS[table].key is None:
        raise ValueError(f"the records of {table} have no id to merge by")
    out = Database(spark, database)
    existing_db = out if merge and out.has(table) else None
    return _load(
        read_csv_files(spark, input_path, LAYOUTS[table].dataset),
        out,
        table,
        strict,
        existing_db,
    )


def load_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the review deliveries into ``reviews``, keeping the last valid record for each review."""
    return _load(
        read_deliveries(spark, data_dir, ["review"]),
        Database(spark, out_dir),
        "reviews",
        strict,
    )


def load_businesses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the business deliveries into ``businesses``, keeping the last valid record for each business."""
    return _load(
        read_deliveries(spark, data_dir, ["business"]),
        Database(spark, out_dir),
        "businesses",
        strict,
    )


def load_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the user deliveries into ``users``, marked as demo accounts. Passwords are not stored."""
    return _load(
        read_deliveries(spark, data_dir, ["user"]),
        Database(spark, out_dir),
        "users",
        strict,
    )


def load_checkins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the hourly check-in deliveries into ``checkins``. Every valid record is kept and given a surrogate key."""
    return _load(
        read_deliveries(spark, data_dir, ["checkin"]),
        Database(spark, out_dir),
        "checkins",
        strict,
    )


def merge_review_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the review deliveries into ``reviews``; ``origin`` is 'kept', 'updated' or 'inserted'."""
    return _merge_deliveries(spark, data_dir, out_dir, "reviews").drop("loaded_at")


def merge_business_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the business deliveries into ``businesses``; ``origin`` is 'kept', 'updated' or 'inserted'."""
    return _merge_deliveries(spark, data_dir, out_dir, "businesses")


def quarantine_csv_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all four delivery datasets without loading them, and return each rejected record with its reason.

    Writes ``csv_quarantine``, partitioned by dataset, and per-file accepted and rejected counts to ``csv_file_counts``.
    """
    records = read_deliveries(
        spark, data_dir, [layout.dataset for layout in LAYOUTS.values()]
    )
    out = Database(spark, out_dir)
    with cached(validate_mixed_records(records)) as validated:
        counts = validated.groupBy("dataset", "file_name").agg(
            F.count_if(F.col("reason").isNull()).alias("n_accepted"),
            F.count("reason").alias("n_rejected"),
        )
        quarantine, _ = run_concurrently(
            spark,
            partial(
                out.write,
                "csv_quarantine",
                get_rejected_records(validated),
                partition_by=["dataset"],
            ),
            partial(out.write, "csv_file_counts", counts),
        )
    return quarantine


def _merge_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: str
) -> DataFrame:
    records = read_deliveries(spark, data_dir, [LAYOUTS[table].dataset])
    return _load(
        records, Database(spark, out_dir), table, False, Database(spark, data_dir)
    )


def _load(
    records: DataFrame,
    out: Database,
    table: str,
    strict: bool,
    existing_db: Database | None = None,
) -> DataFrame:
    layout = LAYOUTS[table]
    with cached(validate_records(records, layout)) as validated:
        rejected = get_rejected_records(validated)
        if strict and (first := rejected.orderBy("line_id").first()):
            raise RejectedRecordError(
                f"record {first.line_id}, in {first.file_name}, has a bad {first.reason}"
            )
        accepted = to_table_rows(validated, layout)
        write = partial(out.write, table, accepted)
        if existing_db is not None:
            existing = existing_db.read(table, as_stored=True)
            incoming = accepted.withColumn("loaded_at", utc_now())
            write = partial(
                merge_into, existing_db, out, table, existing, incoming, layout.key
            )
        return run_concurrently(
            out.spark, write, partial(out.write, f"{table}_rejected", rejected)
        )[0]
