"""Parsers for string values and headers. Unparseable values become null.

Spark's built-in casts accept padding, `NaN`, type suffixes and partial dates, so each parser
validates the format before casting.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

# Tokens that represent a missing value in CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")

# Matches the boundary between a lowercase letter and a following uppercase letter.
CAMEL_BOUNDARY = "(?<=[a-z])(?=[A-Z])"

_INTEGER = r"[+-]?+[0-9]++"
_DECIMAL = _INTEGER + r"(?:\.[0-9]++)?+"
_SCIENTIFIC = rf"{_DECIMAL}(?:[eE]{_INTEGER})?+"
_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + r"-[0-9]{2}-[0-9]{2}"
_US_DATE = r"([0-9]{1,2})/([0-9]{1,2})/" + f"({_YEAR})"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_missing(text: Column) -> Column:
    # Building the array in SQL takes one JVM call instead of several per token.
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return array_contains(expr(f"array({tokens})"), text)


def null_if_missing(text: Column) -> Column:
    return when(~is_missing(text), text)


def parse_integer(text: Column, checked: Column | bool = False) -> Column:
    """Parse ASCII digits with an optional sign as a bigint, returning null on overflow.

    Where `checked` is true, the format is assumed to be valid already.
    """
    return when(lit(checked) | _full_match(text, _INTEGER), text.try_cast("bigint"))


def parse_decimal(
    text: Column, exponent: bool = False, checked: Column | bool = False
) -> Column:
    """Parse a double such as `-4.2`; `exponent` also allows `1.25E7`. Overflow returns infinity."""
    is_valid = lit(checked) | _full_match(text, _SCIENTIFIC if exponent else _DECIMAL)
    return when(is_valid, text.try_cast("double"))


def all_safe_numbers(integers: Sequence[Column], decimals: Sequence[Column]) -> Column:
    """Check with one regex that all values are strictly formatted numbers that can't overflow."""
    patterns = ["-?[0-9]{1,18}"] * len(integers)
    patterns += [r"-?[0-9]+(?:\.[0-9]+)?(?:E-?[0-9][0-9]?)?"] * len(decimals)
    joined = concat_ws(",", *integers, *decimals)
    # Numbers with fewer than 200 digits and an exponent below 100 are within double range.
    return _full_match(joined, ",".join(patterns) + "(?<!.{200})")


def mend_integer(text: Column) -> Column:
    """Strip padding and a trailing `.0` from an integer string. Other text is unchanged."""
    return regexp_replace(text, rf"\A *({_INTEGER})(?:\.0)? *\z", "$1")


def mend_decimal(text: Column) -> Column:
    """Normalize padded numbers and forms like `.5`, `5.` or `1,250.00`. Other text is unchanged."""
    digits = r"(?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]*+)(?:\.[0-9]*+)?+"
    pattern = rf" *+[+-]?+(?=\.?[0-9]){digits}(?:[eE]{_INTEGER})?+ *+"
    cleaned = regexp_replace(text, r"[ ,]|\.(?![0-9])", "")
    return when(
        _full_match(text, pattern), regexp_replace(cleaned, r"(?<![0-9])\.", "0.")
    ).otherwise(text)


def repair_date(text: Column) -> Column:
    """Strip padding and a trailing time from a date string. Other text is unchanged."""
    date_pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
    time_pattern = r"[ T](?:[01][0-9]|2[0-3])(?::[0-5][0-9]){1,2}"
    return regexp_replace(text, rf"\A *({date_pattern})(?:{time_pattern})? *\z", "$1")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` or `M/d/yyyy` format."""
    iso = when(_full_match(text, _ISO_DATE), text).when(
        _full_match(text, _US_DATE), regexp_replace(text, _US_DATE, "$3-$1-$2")
    )
    return iso.try_cast("date")


def parse_identifier(text: Column) -> Column:
    """Parse an ID of up to 18 digits, allowing the padding or `.0` suffix that spreadsheets add."""
    return regexp_extract(text, r"\A *([0-9]{1,18})(?:\.0)? *\z", 1).try_cast("bigint")


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of the terms (case-insensitive for ASCII only)."""
    return text.rlike("(?i)" + "|".join(rf"\Q{term}\E" for term in terms))


def snake_case(header: Column) -> Column:
    """Convert e.g. `oldbalanceOrg` to `oldbalance_org`. Digits and uppercase runs are not split."""
    return lower(regexp_replace(header, CAMEL_BOUNDARY, "_"))


def normalize_header(header: Column) -> Column:
    """Trim whitespace, lowercase, and replace each remaining space with an underscore."""
    return translate(lower(regexp_replace(header, r"(?U)\A\s+|\s+\z", "")), " ", "_")
