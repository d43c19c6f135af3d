"""Flatten nested JSON exports into columns and write them as CSV."""

import hashlib
from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.functions.csv import escape_field
from venuelens.functions.json import boolean_at, int_at, list_length_at, string_at
from venuelens.functions.maps import values_at
from venuelens.functions.text import (
    path_to_column_name,
    null_to_empty,
    replace_line_breaks,
)
from venuelens.operators.columns import to_csv_columns, with_columns_evaluated_once
from venuelens.operators.json_leaves import describe_columns, with_leaves
from venuelens.operators.json_records import parse_lines
from venuelens.session import checkpointed, run_concurrently, get_task_count
from venuelens.sources.deliveries import read_path
from venuelens.sources.exports import read_exports
from venuelens.sources.tables import FOLDER_COLUMN, Database, Table

# Datasets with more columns than this are written as concatenated text, because Spark is slow to plan wide schemas.
WIDE_COLUMNS = 2000

_QUARANTINE_PARTITION = "quarantine"


def flatten_json_to_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten each dataset's nested JSON lines into CSV whose header is the union of all keys.

    Writes ``<dataset>_csv``, ``json_quarantine`` and ``column_collisions``. Returns the cells in long format: one row
    per line and non-null leaf, with numbers in ``number_value`` and all other values in ``text_value``.
    """
    flattened = write_flat_csv(read_exports(spark, data_dir), Database(spark, out_dir))
    is_number = F.col("kind") == "number"
    return (
        flattened.select("line_id", "dataset", F.inline("leaves"))
        .filter(F.col("kind") != "null")
        .select(
            "line_id",
            "dataset",
            "path",
            path_to_column_name("path").alias("column_name"),
            F.when(~is_number, replace_line_breaks("text")).alias("text_value"),
            F.when(is_number, F.col("text").cast("double")).alias("number_value"),
        )
    )


def write_flat_csv(lines: DataFrame, out: Database) -> DataFrame:
    """Write each dataset's CSV, the quarantined lines and the name collisions; return the lines with their leaves."""
    is_object = F.col("leaves").isNotNull()
    flattened = with_leaves(lines).select(
        "line_id", "dataset", "leaves", F.when(~is_object, F.col("line")).alias("line")
    )
    staging = Database(out.spark).table("leaves", remember=True)
    flattened = staging.write(
        flattened.withColumn(
            FOLDER_COLUMN,
            F.when(is_object, F.md5("dataset")).otherwise(_QUARANTINE_PARTITION),
        )
    )
    columns = checkpointed(_with_headers(describe_columns(flattened)))

    def write_dataset(dataset: str, width: int, first_columns: list[Row]) -> None:
        objects = staging.read(
            flattened.schema, {hashlib.md5(dataset.encode()).hexdigest()}
        )
        if width <= WIDE_COLUMNS:
            _write_columns(
                objects, sorted(first_columns), get_flat_csv_table(out, dataset)
            )
        else:
            _write_joined_text(
                objects,
                columns.filter(F.col("dataset") == dataset),
                width,
                get_flat_csv_table(out, dataset),
            )

    first_columns = F.collect_list(
        F.when(F.col("position") < WIDE_COLUMNS, F.struct("position", "path", "header"))
    )
    datasets = columns.groupBy("dataset").agg(F.count("*"), first_columns).collect()
    collisions = columns.filter("collides").select(
        "dataset", "path", "column_name", "header"
    )
    run_concurrently(
        out.spark,
        *[partial(write_dataset, *dataset) for dataset in datasets],
        partial(
            out.write,
            "json_quarantine",
            staging.read(flattened.schema, {_QUARANTINE_PARTITION}).drop("leaves"),
        ),
        partial(out.write, "column_collisions", collisions),
    )
    return flattened


def get_flat_csv_table(database: Database, dataset: str) -> Table:
    return database.table(f"{quote(dataset, safe='')}_csv", "csv")


def discover_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all flattened columns in each JSON dataset, with their JSON types and name collisions."""
    return describe_columns(with_leaves(read_exports(spark, data_dir), with_text=False))


def business_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed values from the sparse, nested attributes of each business line. Invalid values become null."""
    record = F.col("record")
    return (
        parse_lines(read_exports(spark, data_dir), "business")
        .filter(record.isNotNull())
        .select(
            "line_id",
            string_at(record, "business_id").alias("business_id"),
            int_at(record, "attributes", "Price Range").alias("price_range"),
            boolean_at(record, "attributes", "Good For Kids").alias("good_for_kids"),
            boolean_at(record, "attributes", "Parking", "lot").alias("parking_lot"),
            int_at(record, "attributes", "Diet", "menu", "dishes").alias("diet_dishes"),
            string_at(record, "hours", "Monday", "open").alias("monday_opens"),
            list_length_at(record, "categories").alias("n_categories"),
        )
    )


def export_businesses_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export businesses to ``businesses_csv``, one line per record, and return the rows read back from it.

    Line breaks become spaces. Ids must round-trip unchanged, so their CR, LF and '%' are encoded as %0D, %0A and %25.
    """
    text_columns = ("name", "full_address", "city", "state", "open_text")
    numeric_columns = {
        "latitude": "double",
        "longitude": "double",
        "stars": "double",
        "review_count": "int",
    }
    businesses = (
        Database(spark, data_dir)
        .read("businesses")
        .withColumnRenamed("is_open", "open_text")
    )
    table = Database(spark, out_dir).table("businesses_csv", "csv")
    escaped_id = F.col("business_id")
    for character in "%\r\n":
        escaped_id = F.replace(escaped_id, F.lit(character), F.lit(quote(character)))
    exported = table.write(
        to_csv_columns(
            businesses.select(
                escaped_id.alias("business_id"), *text_columns, *numeric_columns
            )
        )
    )
    expected_count, actual_count = run_concurrently(
        spark, businesses.count, exported.count
    )
    if actual_count != expected_count:
        raise RuntimeError(
            f"wrote {expected_count} businesses to {table.path} but read back {actual_count}"
        )
    return exported.select(
        F.url_decode(
            F.replace(null_to_empty("business_id"), F.lit("+"), F.lit("%2B"))
        ).alias("business_id"),
        *[null_to_empty(name).alias(name) for name in text_columns],
        *[F.col(name).cast(data_type) for name, data_type in numeric_columns.items()],
    )


def export_csv(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Export a Parquet table, or JSON lines sharing one schema, as flat CSV with a header and one line per record."""
    return Table(spark, output_path, "csv").write(
        to_csv_columns(read_path(spark, input_path))
    )


def _with_headers(columns: DataFrame) -> DataFrame:
    """Add each column's zero-based ``position`` and its CSV ``header``.

    On a name collision, the path with the fewest spaces keeps the name. The others get the suffix _2, _3, ... or,
    if that would collide with another column, .2, .3, ...
    """
    sanitised = columns.withColumn(
        "name", F.regexp_replace("column_name", r"[\r\n]|\A\z", "_")
    ).repartition("dataset")
    is_renamed = F.col("name") != F.col("column_name")
    sort_keys = ("column_name", F.length("path"), "path")
    numbered = sanitised.withColumns(
        {
            "position": F.row_number().over(
                Window.partitionBy("dataset").orderBy(*sort_keys)
            )
            - 1,
            "copy": F.row_number().over(
                Window.partitionBy("dataset", F.lower("name")).orderBy(
                    is_renamed, *sort_keys
                )
            ),
        }
    )
    suffix = F.nullif("copy", F.lit(1)).cast("string")
    name_count = F.count("*").over(
        Window.partitionBy("dataset", F.lower(F.concat_ws("_", "name", suffix)))
    )
    header = F.when(name_count == 1, F.concat_ws("_", "name", suffix)).otherwise(
        F.concat_ws(".", "name", suffix)
    )
    return numbered.withColumn("header", header)


def _write_columns(objects: DataFrame, columns: Sequence[Row], table: Table) -> None:
    text_by_path = F.map_from_arrays(
        "leaves.path",
        F.transform("leaves.text", lambda text: replace_line_breaks(text)),
    )
    records = with_columns_evaluated_once(
        objects, cells=values_at(text_by_path, [column.path for column in columns])
    )
    # In a single-column CSV, write an empty cell as "", because a blank line would not be read as a record.
    cell_exprs = (
        [f"cells[{i}]" for i in range(len(columns))]
        if len(columns) > 1
        else ["coalesce(cells[0], '')"]
    )
    table.write(
        records.selectExpr(*cell_exprs).toDF(*[column.header for column in columns])
    )


def _write_joined_text(
    objects: DataFrame, columns: DataFrame, width: int, table: Table
) -> None:
    """Write the same CSV as ``_write_columns`` from one string per line, with the header first in every file."""

    def collect_cells(text: Column) -> Column:
        cell = F.struct(
            F.zeroifnull("position").alias("at"), escape_field(text).alias("field")
        )
        return F.sort_array(F.collect_list(cell)).alias("cells")

    def prepend_commas(cell: Column, index: Column) -> Column:
        return F.concat_ws(
            "",
            F.repeat(F.lit(","), cell.at - F.zeroifnull(F.get("cells", index - 1).at)),
            cell.field,
        )

    n_files = get_task_count(table.spark)
    leaves = objects.select("line_id", F.inline_outer("leaves"))
    leaves = leaves.join(columns.select("path", "position"), "path", "left")
    records = leaves.groupBy("line_id").agg(collect_cells(replace_line_breaks("text")))
    records = records.select(
        F.pmod(F.hash("line_id"), F.lit(n_files)).alias("file"), "line_id", "cells"
    )
    headers = columns.agg(collect_cells(F.col("header")))
    headers = headers.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_files - 1))), F.lit(None), "cells"
    )
    ordered = (
        records.union(headers)
        .repartitionById(n_files, "file")
        .sortWithinPartitions("line_id")
    )
    trailing_commas = F.repeat(F.lit(","), width - 1 - F.element_at("cells", -1).at)
    lines = ordered.select(
        F.concat_ws("", F.transform("cells", prepend_commas), trailing_commas).alias(
            "line"
        )
    )
    table.write(lines, header=False, quote="", escapeQuotes=False, sep="\r\r")
