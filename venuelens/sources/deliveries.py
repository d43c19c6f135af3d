"""Read CSV input from raw files with headers or from records already ingested into a ``csv_lines`` table."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from venuelens.functions.csv import has_malformed_closing_quote, ends_inside_quotes
from venuelens.operators.joins import join_skewed
from venuelens.operators.running import with_running_max, with_running_sum
from venuelens.session import checkpointed, repartition_if_small
from venuelens.sources import files
from venuelens.sources.lines import with_line_ids, read_text_lines
from venuelens.sources.tables import CSV_OPTIONS, Database, Table

CSV_GLOB = "*.csv*"


def read_deliveries(
    spark: SparkSession, data_dir: str, datasets: Sequence[str]
) -> DataFrame:
    """Read ``line_id, dataset, file_name, header, line`` from the ``csv_lines`` table, falling back to CSV files."""
    db = Database(spark, data_dir)
    dataset_filter = F.col("dataset").isin(*datasets)
    if db.has("csv_lines"):
        return repartition_if_small(
            db.read("csv_lines").filter(dataset_filter), "line_id"
        )
    return _parse_delivery_lines(
        read_text_lines(spark, db.path, CSV_GLOB).filter(dataset_filter)
    )


def read_csv_files(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read a CSV file, directory or ``Table`` into the same schema as ``read_deliveries``.

    All records are assigned to ``dataset``, regardless of file name.
    """
    lines = _read_csv_lines(spark, path).withColumn("dataset", F.lit(dataset))
    return (
        _parse_table_lines(lines)
        if Table(spark, path, "csv").exists()
        else _parse_delivery_lines(lines)
    )


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a table, inferring its format from the path suffix.

    'csv' is read as CSV with a header and string columns, 'json' as JSON Lines, and anything else as Parquet.
    """
    file_format = next(
        (suffix for suffix in ("csv", "json") if path.rstrip("/").endswith(suffix)),
        "parquet",
    )
    if file_format == "csv":
        return _split_into_columns(read_csv_files(spark, path, ""), path)
    table = Table(spark, path, file_format)
    return (
        table.read()
        if table.exists()
        else spark.read.load(files.literal(path), file_format)
    )


def _split_into_columns(records: DataFrame, path: str) -> DataFrame:
    """Parse records into one string column per header field, skipping blank lines. All files must share a header."""
    header = _first_line(_read_csv_lines(records.sparkSession, path)).removesuffix("\r")
    names = [
        name or f"_c{position}"
        for position, name in enumerate(next(csv.reader([header])))
    ]
    schema = StructType([StructField(name, StringType()) for name in names])
    options = {key: str(value) for key, value in CSV_OPTIONS.items()} | {
        "maxColumns": str(2 * len(names) + 1024)
    }
    header_error = F.raise_error(
        F.concat(
            "file_name", F.lit(f" has another header than the other files in {path}")
        )
    )
    line = F.when(F.col("header") == header, F.col("line")).otherwise(header_error)
    fields = F.from_csv(line, F.lit(schema.json()), options).alias("fields")
    return records.filter(F.col("line") != "").select(fields).select("fields.*")


def _read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    active_parts = Table(spark, path, "csv").live_parts()
    return read_text_lines(
        spark, active_parts[-1].folder if active_parts else path, CSV_GLOB
    )


def _first_line(raw_lines: DataFrame) -> str:
    (line,) = raw_lines.filter(F.col("split_start") == 0).select("line").first() or (
        "",
    )
    return line


def _parse_table_lines(raw_lines: DataFrame) -> DataFrame:
    """Extract records from a CSV ``Table``.

    No preprocessing is needed: the table has a single header, one line per record and no row order.
    """
    header = _first_line(raw_lines)
    records = raw_lines.filter(F.col("line") != header).withColumn(
        "header", F.lit(header)
    )
    return records.select(
        F.monotonically_increasing_id().alias("line_id"),
        "dataset",
        "file_name",
        "header",
        "line",
    )


def _parse_delivery_lines(raw_lines: DataFrame) -> DataFrame:
    records = _merge_multiline_records(with_line_ids(raw_lines)).withColumn(
        "line", F.regexp_replace("line", r"\r\z", "")
    )
    headers = records.groupBy("file_name").agg(
        F.min(F.struct("line_id", "line")).alias("first")
    )
    return (
        join_skewed(records, headers, "file_name")
        .filter(F.col("line_id") > F.col("first.line_id"))
        .select(
            "line_id",
            "dataset",
            "file_name",
            F.col("first.line").alias("header"),
            "line",
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records split by newlines inside quoted fields. Each record keeps the ID of its first line.

    Spark's multiline CSV reader uses one task per file. To stay parallel, each line is evaluated independently for both
    possible start states (inside or outside quotes). A line either preserves, toggles or resets the quote state, so the
    state at any line can be derived from the last reset and the number of toggles since.

    Lines are merged only up to a valid closing quote. A line with an unclosed quote stays separate, so that only that
    line is rejected.
    """
    columns = ["line_id", "dataset", "file_name", "line"]
    opens_quote, stays_quoted = (
        ends_inside_quotes(F.col("line"), starts_inside)
        for starts_inside in (False, True)
    )
    if lines.filter(opens_quote).isEmpty():
        return lines.select(*columns)

    # A line with a malformed closing quote cannot continue a record, so it always starts outside quotes.
    has_bad_close = has_malformed_closing_quote(F.col("line"))
    stays_quoted = F.when(has_bad_close, opens_quote).otherwise(stays_quoted)
    window_args = (["file_name"], F.col("split_start"), ["line_id"])
    lines = checkpointed(
        with_running_sum(
            lines, "flips", (opens_quote & ~stays_quoted).cast("int"), *window_args
        )
    )
    state_reset = F.when(
        opens_quote == stays_quoted,
        F.struct("line_id", (opens_quote.cast("int") + F.col("flips")).alias("parity")),
    )
    lines = checkpointed(with_running_max(lines, "settled", state_reset, *window_args))
    is_record_start = has_bad_close | (
        (F.zeroifnull("settled.parity") + F.col("flips")) % 2 == 0
    )
    lines = with_running_max(
        lines, "earlier_start", F.when(is_record_start, F.col("line_id")), *window_args
    )
    lines = checkpointed(
        lines.select(
            *columns, F.when(~is_record_start, F.col("earlier_start")).alias("start_id")
        )
    )
    continuations = lines.filter(F.isnotnull("start_id"))
    closed_records = continuations.filter(~stays_quoted).select(
        "start_id", F.col("start_id").alias("record_id")
    )
    lines = continuations.join(closed_records, "start_id", "left").unionByName(
        lines.filter(F.isnull("start_id")), True
    )
    records = lines.groupBy(
        "dataset", "file_name", F.coalesce("record_id", "line_id").alias("first_id")
    ).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("line_id", "line")))["line"], "\n"
        ).alias("line")
    )
    return checkpointed(
        records.withColumnRenamed("first_id", "line_id").select(*columns)
    )
