"""Validate raw CSV records and parse them into typed columns."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.csv import field_by_name, split_record
from venuelens.functions.numbers import (
    parse_boolean,
    parse_decimal,
    parse_int,
    parse_whole_part,
)
from venuelens.functions.text import marker_title, null_to_empty, row_id
from venuelens.operators.columns import with_columns_evaluated_once
from venuelens.operators.ranking import get_latest_records

_NUMBER_PARSERS = (parse_int, parse_decimal, parse_whole_part)
QUARANTINE_COLUMNS = ("line_id", "dataset", "file_name", "reason", "line")


def text(value: Column) -> Column:
    """Return the value unchanged (the identity parser for string columns)."""
    return value


@dataclass(frozen=True)
class RecordLayout:
    """Mapping from a dataset's CSV fields to table columns. Only id and numeric columns are required."""

    dataset: str
    ids: tuple[str, ...]
    columns: Mapping[str, Callable[[Column], Column]]
    key: str | None
    header_names: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, str] = field(default_factory=dict)

    @property
    def numbers(self) -> list[str]:
        return [
            name for name, parser in self.columns.items() if parser in _NUMBER_PARSERS
        ]


LAYOUTS = {
    "reviews": RecordLayout(
        dataset="review",
        ids=("review_id", "user_id", "business_id"),
        columns={
            "review_id": text,
            "user_id": text,
            "business_id": text,
            "stars": parse_int,
            "review_date": text,
            "votes_cool": parse_int,
            "votes_funny": parse_int,
            "votes_useful": parse_int,
        },
        key="review_id",
        header_names={"review_date": "date"},
    ),
    "businesses": RecordLayout(
        dataset="business",
        ids=("business_id",),
        columns={
            "business_id": text,
            "name": text,
            "review_count": parse_int,
            "state": text,
            "full_address": text,
            "is_open": parse_boolean,
            "city": text,
            "latitude": parse_decimal,
            "longitude": parse_decimal,
            "stars": parse_decimal,
        },
        key="business_id",
        header_names={"is_open": "open"},
    ),
    "users": RecordLayout(
        dataset="user",
        ids=("user_id",),
        columns={"user_id": text, "name": text, "member_since": text},
        key="user_id",
        constants={"account_kind": "demo"},
    ),
    "checkins": RecordLayout(
        dataset="checkin",
        ids=("business_id",),
        columns={
            "business_id": text,
            "day": parse_int,
            "hour": parse_int,
            "checkin": parse_whole_part,
        },
        key=None,
    ),
}


def validate_records(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return each record's typed columns and its rejection ``reason``: 'shape', 'key', 'number' or null if valid.

    The raw ``line`` is kept only for rejected records.
    """
    fields_df = with_columns_evaluated_once(
        _with_fields(records), misshapen=_is_malformed(), **_extract_text_fields(layout)
    )
    typed_df = fields_df.withColumns(
        {name: parser(F.col(name)) for name, parser in layout.columns.items()}
    )
    invalid_reason = _invalid_value_reason(
        layout, {name: F.col(name) for name in layout.columns}
    )
    return _with_rejection_reason(typed_df, F.col("misshapen"), invalid_reason).select(
        *QUARANTINE_COLUMNS, *layout.columns
    )


def validate_mixed_records(records: DataFrame) -> DataFrame:
    """Validate records of all layouts in one pass. Like ``validate_records``, but without the typed columns."""
    invalid_reasons = []
    for layout in LAYOUTS.values():
        values = {
            name: layout.columns[name](raw_value)
            for name, raw_value in _extract_text_fields(layout).items()
        }
        invalid_reasons.append(
            F.when(
                F.col("dataset") == layout.dataset,
                _invalid_value_reason(layout, values),
            )
        )
    return _with_rejection_reason(
        _with_fields(records), _is_malformed(), F.coalesce(*invalid_reasons)
    ).select(*QUARANTINE_COLUMNS)


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def to_table_rows(validated_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return the latest valid record per key or, if the layout has no key, all valid records with a surrogate id."""
    valid_df = validated_df.filter(F.col("reason").isNull())
    constants = [F.lit(value).alias(name) for name, value in layout.constants.items()]
    if layout.key is None:
        return valid_df.select(
            "line_id", row_id("line_id").alias("id"), *layout.columns, *constants
        )
    return get_latest_records(valid_df, [layout.key], ["line_id"]).select(
        *layout.columns, *constants
    )


def validate_points(records: DataFrame) -> DataFrame:
    """Parse place records into labelled points. Malformed and empty ones are flagged ``dropped`` and keep their line.

    These files are written by hand, so fields are trimmed, missing fields are read as empty and extras are ignored.
    """
    fields_df = _with_fields(records).withColumn(
        "names", F.transform("names", lambda name: F.trim(name))
    )
    named_fields = F.slice("fields", 1, F.array_size("names"))
    has_content = F.coalesce(F.trim(F.array_join(named_fields, "")) != "", F.lit(False))
    text_fields = {
        name: F.trim(null_to_empty(_field(name)))
        for name in ("id", "stars", "lat", "lon")
    }
    name = _empty_to_null(F.regexp_replace("id", r"""\\(['"])""", "$1"))
    return with_columns_evaluated_once(
        fields_df, dropped=~has_content, **text_fields
    ).select(
        "line_id",
        "file_name",
        name.alias("name"),
        parse_decimal(F.col("stars")).alias("stars"),
        parse_decimal(F.col("lat")).alias("latitude"),
        parse_decimal(F.col("lon")).alias("longitude"),
        marker_title(name, "stars").alias("title"),
        "dropped",
        F.when(F.col("dropped"), F.col("line")).alias("line"),
    )


def _with_fields(records: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        records, fields=split_record(F.col("line")), names=split_record(F.col("header"))
    )


def _field(name: str) -> Column:
    return field_by_name(F.col("fields"), F.col("names"), name)


def _empty_to_null(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def _extract_text_fields(layout: RecordLayout) -> dict[str, Column]:
    return {
        name: _empty_to_null(_field(layout.header_names.get(name, name)))
        for name in layout.columns
    }


def _is_malformed() -> Column:
    return F.col("fields").isNull() | ~F.array_size("fields").eqNullSafe(
        F.array_size("names")
    )


def _invalid_value_reason(layout: RecordLayout, values: Mapping[str, Column]) -> Column:
    def any_null(names: Sequence[str]) -> Column:
        return reduce(or_, [values[name].isNull() for name in names], F.lit(False))

    return F.when(any_null(layout.ids), "key").when(any_null(layout.numbers), "number")


def _with_rejection_reason(
    records: DataFrame, is_malformed: Column, invalid_reason: Column
) -> DataFrame:
    validated_df = records.withColumn(
        "reason", F.when(is_malformed, "shape").otherwise(invalid_reason)
    )
    return validated_df.withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )
