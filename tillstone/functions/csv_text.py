"""Split CSV text into records and fields with built-in string functions.

Spark's CSV reader applies one header to all files and can't distinguish a short record from one
with empty fields. Each landed file has its own header, and malformed records must be retained with
a rejection reason, so records stay as raw text until they are mapped to their file's header.

Fields are comma-delimited. A field that starts with a double quote extends to the closing quote,
and embedded quotes are escaped by doubling. Backslashes are literal. Records end in LF or CRLF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on large fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,]*+'
# Matches plain text, a quoted section at the start of a field, a quote elsewhere, or a bare CR.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_TEXT}"?+|"|\r(?!\n))*+'


def split_records(text: Column, multiline: bool) -> Column:
    """Split text into non-empty records. With `multiline`, quoted fields may contain newlines."""
    if multiline:
        return array_remove(
            regexp_extract_all(text, lit(rf"({_RECORD})(?:\r?\n|\z)")), ""
        )
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        inner = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?+', "$1")
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    plain_fields = split(record, ",")
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        plain_fields
    )


def split_header(record: Column) -> Column:
    """Split a header record into column names, stripping any leading byte order mark (BOM)."""
    return split_fields(regexp_replace(record, r"\A\x{FEFF}", ""))


def ends_inside_quotes(lines: Column) -> Column:
    """Check whether complete lines, starting at a record boundary, end inside a quoted field."""
    return ~lines.rlike(rf"\A(?:{_RECORD}\r?\n)*+\z")


def first_record_length(lines: Column) -> Column:
    """Return the length of the first record in characters, including its line ending."""
    return length(regexp_extract(lines, rf"\A{_RECORD}(?:\r?\n)?", 0))


def find_column_position(names: Column, candidates: Sequence[str]) -> Column:
    """Return the 1-based position in `names` of the first matching candidate, or null."""
    positions = [nullif(array_position(names, name), lit(0)) for name in candidates]
    return coalesce(*positions).cast("int")


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if the position is null or out of bounds."""
    return get(fields, position - 1)
