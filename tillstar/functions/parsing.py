"""Strict parsing of raw strings into typed values. Malformed input returns null.

Spark's built-in casts are lenient: they trim whitespace, accept exponents and truncate decimals.
Each parser therefore validates the format first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schema import AMOUNT_TYPE, Field

# Strings that represent a missing value.
NULL_MARKERS = ("", "NULL")

# Reject the invalid year 0000, which Spark would otherwise accept.
YEAR_PATTERN = r"(?!0000)\d{4}"
ISO_DATE_FORMAT = "yyyy-MM-dd"

# Supported date formats, each mapped to the regex a value must match before it is parsed.
DATE_FORMATS = {
    "yyyy-MM-dd": rf"{YEAR_PATTERN}-\d\d-\d\d",
    "yyyyMMdd": rf"{YEAR_PATTERN}\d\d\d\d",
    "M/d/yyyy": rf"\d\d?/\d\d?/{YEAR_PATTERN}",
    "yyyy/M/d": rf"{YEAR_PATTERN}/\d\d?/\d\d?",
    "d-MMM-yyyy": rf"\d\d?-[A-Za-z]{{3}}-{YEAR_PATTERN}",
    "yyyy-MM-dd HH:mm:ss": rf"{YEAR_PATTERN}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}

NUMBER_PATTERNS = {"bigint": r"-?\d+", AMOUNT_TYPE: r"-?\d{1,8}(\.\d\d?)?"}


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def nullify_markers(text: Column) -> Column:
    return F.when(~text.isin(*NULL_MARKERS), text)


def parse_date(text: Column, formats: Mapping[str, str] = DATE_FORMATS) -> Column:
    """Parse a date in any of ``formats``, returning null if it is not a valid calendar date."""
    parsed_dates = (
        F.when(matches_pattern(text, pattern), _try_parse_date(text, date_format))
        for date_format, pattern in formats.items()
    )
    return F.coalesce(*parsed_dates)


def parse_field(text: Column, field: Field) -> Column:
    """Parse a string as the field's data type, returning null if it is malformed or too long."""
    if field.data_type == "date":
        return parse_date(text)
    if field.data_type == "string":
        return (
            F.when(F.length(text) <= field.max_length, text)
            if field.max_length
            else text
        )
    return F.when(
        matches_pattern(text, NUMBER_PATTERNS[field.data_type]),
        text.try_cast(field.data_type),
    )


def _try_parse_date(text: Column, date_format: str) -> Column:
    # Casting ISO strings is several times faster than parsing them with a formatter.
    if date_format.partition(" ")[0] == ISO_DATE_FORMAT:
        return text.try_cast("date")
    return F.try_to_date(text, date_format)
