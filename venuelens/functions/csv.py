"""Parsing and escaping of RFC 4180 records stored in a string column.

Spark's built-in CSV parser silently repairs malformed quoting and assumes one column order per read. Ingesting
deliveries requires per-record validation and a separate header for each file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Only a leading quote opens a quoted field; a stray quote later in the field is treated as a (malformed) literal.
_FIELD_AND_COMMA_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:{_FIELD_AND_COMMA_PATTERN})*+"{_QUOTED_CONTENT_PATTERN}\z'
)


def split_record(record: Column) -> Column:
    """Split a record into unquoted fields. Malformed quoting returns null; an empty record has one empty field."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    return F.when(is_plain, F.split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )


def field_by_name(fields: Column, header: Column, name: str) -> Column:
    """Look up a field by column name. Return null if the name is not in the header or the record is too short."""
    return F.get(fields, (F.array_position(header, name) - 1).cast("int"))


def ends_inside_quotes(line: Column, starts_inside_quotes: bool) -> Column:
    """Check whether a physical line ends inside a quoted field, meaning the record continues on the next line."""
    return (F.concat(F.lit('"'), line) if starts_inside_quotes else line).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )


def has_malformed_closing_quote(line: Column) -> Column:
    """Check for a closing quote not followed by a comma or line end, assuming the line starts inside a quoted field."""
    return line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"(?!,|\r?\z)')


def escape_field(text: Column) -> Column:
    """Escape a single-line string as a CSV field, quoting it if needed."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\x00]|\A\z'), quoted).otherwise(text)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
