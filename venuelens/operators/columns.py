"""Helpers for reshaping DataFrame columns."""

import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from venuelens.functions.text import replace_line_breaks


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots and spaces are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, so that each is evaluated once per row.

    Predicate pushdown inlines a regular column's expression into every filter that uses it. Spark does not inline the
    output of a generator.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten nested structs to one column per leaf field, named by its dotted path. Arrays and maps stay intact."""

    def iter_leaves(column: Column, path: str, data_type) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaves(
                    column.getField(field.name), f"{path}.{field.name}", field.dataType
                )
        else:
            yield column.alias(path)

    return df.select(
        *[
            leaf
            for root_field in df.schema
            for leaf in iter_leaves(
                quoted_col(root_field.name), root_field.name, root_field.dataType
            )
        ]
    )


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Replace dots in column names with underscores and remove spaces. Raises ValueError if the new names collide."""
    names = [name.replace(".", "_").replace(" ", "") for name in df.columns]
    duplicates = sorted(
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    )
    if duplicates:
        raise ValueError(f"several columns would be called {', '.join(duplicates)}")
    return df.toDF(*names)


def drop_matching_columns(df: DataFrame, pattern: str) -> DataFrame:
    """Drop the columns whose name contains a match of the pattern."""
    return df.drop(*[name for name in df.columns if re.search(pattern, name)])


def to_csv_columns(df: DataFrame) -> DataFrame:
    """Flatten a DataFrame to single-line string columns for CSV. Arrays and maps become JSON; nulls are preserved."""
    flattened = normalise_column_names(flatten_structs(df))
    string_columns = []
    for field in flattened.schema:
        column = quoted_col(field.name)
        if isinstance(field.dataType, (ArrayType, MapType)):
            column = F.to_json(column)
        elif isinstance(field.dataType, StringType):
            column = replace_line_breaks(column)
        string_columns.append(column.cast("string").alias(field.name))
    return flattened.select(*string_columns)
