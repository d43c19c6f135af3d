"""Helpers for building small inputs and comparing results."""

import itertools
import math
from collections.abc import Callable
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from venuelens.schemas import SCHEMAS
from venuelens.sources.literals import create_literal_df
from venuelens.sources.tables import Table


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(
        map(tuple, (frame.select(*columns) if columns else frame).collect())
    )


def sort_rows(records) -> list[tuple]:
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def write_table(
    folder, name: str, records: list[dict], file_name: str | None = None
) -> str:
    """Write an input table as Parquet, or add a file to it. Columns missing from a record are null."""
    path = Path(folder, f"{name}.parquet", file_name or "")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        ),
        path,
    )
    return str(folder)


def read_pandas(folder, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(folder, f"{name}.parquet"))


def pandas_ratings(folder) -> pd.DataFrame:
    return (
        read_pandas(folder, "reviews")
        .drop_duplicates("review_id")
        .dropna(subset="stars")
    )


def run_sql(folder, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(frame: DataFrame, folder, sql: str) -> None:
    columns, expected = run_sql(folder, sql)
    assert frame.columns == columns
    assert expected, "the input gives this statement nothing to find"
    assert_same_rows(rows(frame), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding differences."""

    def sort_key(row):
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


@contextmanager
def settings(spark, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_df(spark, schema: str, records) -> DataFrame:
    """Create a small DataFrame with multiple partitions."""
    return create_literal_df(spark, list(records), schema).repartition(3)


def evaluate_column_function(
    spark,
    function: Callable[[Column], Column],
    values: list,
    value_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = create_literal_df(
        spark, list(enumerate(values)), f"position int, value {value_type}"
    )
    return [
        result
        for _, result in rows(input_df.select("position", function(F.col("value"))))
    ]


def factor_matrix(vectors: DataFrame, kind: str) -> pd.DataFrame:
    """Return the factor matrix for one entity kind, indexed and sorted by id."""
    factor_rows = vectors.where(F.col("kind") == kind).select("id", "factors").collect()
    return pd.DataFrame(
        [row.factors for row in factor_rows], [row.id for row in factor_rows]
    ).sort_index()


def get_shuffle_file_sizes(spark) -> dict[str, int]:
    """Return the size in bytes of each shuffle file in a local Spark session."""
    sizes = {}
    for folder in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in Path(folder).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path.name] = path.stat().st_size
    return sizes


def root_mean_square(errors) -> float:
    return math.sqrt(np.mean(np.square(np.asarray(errors, dtype=float))))


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_write(table_name: str, after: int = 0, written: bool = False):
    """Allow ``after`` writes to a table, then fail the job before the next write, or just after it if ``written``."""
    original_write = Table.write
    write_counter = itertools.count()

    def write_or_fail(table, *args, **kwargs):
        if not (table.path.endswith(f"/{table_name}") and next(write_counter) >= after):
            return original_write(table, *args, **kwargs)
        if written:
            original_write(table, *args, **kwargs)
        raise SimulatedJobFailure(f"stopped at {table_name}")

    with mock.patch.object(Table, "write", write_or_fail), pytest.raises(
        Exception, match=f"stopped at {table_name}"
    ):
        yield
