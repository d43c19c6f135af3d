"""Flatten JSON with an unknown schema into leaf values.

A leaf is any non-object value. Its path is the dot-separated keys from the root; lists are not traversed. Spark SQL
cannot recurse to an unknown depth, and schema inference cannot distinguish keys that differ only in case or that hold
an object in one line and a leaf in another, so a small Python UDF traverses each line.
"""

import json
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions.text import ascii_lower, path_to_column_name
from venuelens.operators.columns import with_columns_evaluated_once
from venuelens.session import register_module_by_value, repartition_if_small

register_module_by_value(__name__)

_KINDS = {
    bool: "boolean",
    list: "list",
    type(None): "null",
    int: "number",
    float: "number",
    str: "string",
}


def with_leaves(lines: DataFrame, with_text: bool = True) -> DataFrame:
    """Add ``leaves``, an array of (path, kind, text) that is null unless ``line`` is a single JSON object in UTF-8.

    ``kind`` is 'boolean', 'list', 'null', 'number' or 'string'. ``text`` is the string itself or compact JSON for other
    values. It is null for JSON nulls, and for every leaf if ``with_text`` is false.
    """

    @F.arrow_udf("array<struct<path: string, kind: string, text: string>>")
    def flatten_json(batch: pa.Array) -> pa.Array:
        return _parse_batch(batch.to_pylist(), with_text)

    return with_columns_evaluated_once(
        repartition_if_small(lines, "line_id"),
        leaves=flatten_json(F.try_validate_utf8("line")),
    )


def describe_columns(flattened_df: DataFrame) -> DataFrame:
    """Return the CSV column name, line count, value kinds and a name-collision flag for each dataset and path."""
    observed_kinds = [
        F.when(F.bool_or(F.col("kind") == kind), kind)
        for kind in sorted(set(_KINDS.values()))
    ]
    path_stats = (
        flattened_df.select("dataset", F.inline("leaves"))
        .groupBy("dataset", "path")
        .agg(
            F.count("*").alias("n_lines"),
            F.concat_ws(",", *observed_kinds).alias("kinds"),
        )
    )
    column_window = Window.partitionBy(
        "dataset", ascii_lower(path_to_column_name("path"))
    )
    collides = (F.count("*").over(column_window) > 1).alias("collides")
    return path_stats.select(
        "dataset",
        "path",
        path_to_column_name("path").alias("column_name"),
        "n_lines",
        "kinds",
        collides,
    )


def _parse_batch(lines: list[str | None], with_text: bool) -> pa.Array:
    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    records = [_extract_leaves(line, decoder) for line in lines]
    paths = [path for leaves in records if leaves for path in leaves]
    values = [value for leaves in records if leaves for value in leaves.values()]
    columns = {
        "path": paths,
        "kind": [_KINDS[type(value)] for value in values],
        "text": _format_values(values) if with_text else [None] * len(values),
    }
    structs = pa.StructArray.from_arrays(
        [_to_string_array(column) for column in columns.values()], list(columns)
    )
    offsets = pa.array(
        accumulate((len(leaves or ()) for leaves in records), initial=0), pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets,
        structs,
        mask=pa.array([leaves is None for leaves in records], pa.bool_()),
    )


def _extract_leaves(line: str | None, decoder: json.JSONDecoder) -> dict | None:
    """Return the line's leaves by path, or None if it is not a JSON object. Duplicate paths keep their last value."""
    leaves = {}

    def visit(node: dict, prefix: str) -> None:
        for key, value in node.items():
            if type(value) is dict:
                visit(value, f"{prefix}{key}.")
            else:
                leaves[prefix + key] = value

    try:
        record = decoder.decode(line or "")
        if not isinstance(record, dict):
            return None
        visit(record, "")
    except (ValueError, RecursionError):
        return None
    return leaves


def _format_values(values: list) -> list[str | None]:
    format_literal = {True: "true", False: "false", None: None}.get
    encode_json = json.JSONEncoder(separators=(",", ":"), ensure_ascii=False).encode
    formatters = {
        bool: format_literal,
        list: encode_json,
        type(None): format_literal,
        int: repr,
        float: repr,
        str: str,
    }
    return [formatters[type(value)](value) for value in values]


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _to_string_array(texts: list[str | None]) -> pa.Array:
    """Build an Arrow string array. Lone surrogates, allowed in JSON but not UTF-8, become '?' as in Spark's parser."""
    try:
        return pa.array(texts, pa.string())
    except UnicodeEncodeError:
        return pa.array(
            [text and text.encode(errors="replace").decode() for text in texts],
            pa.string(),
        )
