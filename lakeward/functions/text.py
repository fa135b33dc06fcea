"""Strict string parsers that return null where Spark's casts would trim or leniently coerce the input."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    make_valid_utf8,
    substring,
    translate,
    try_validate_utf8,
    when,
)

# Anchor with "\z" because Java's "$" also matches before a trailing newline.
_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{6})?\z"
)
_INTEGER_PATTERN = r"^[+-]?\d++\z"
_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_BOOLEAN_PATTERN = r"(?i)^(?:true|false)\z"


def parse_time(text: Column) -> Column:
    """Parse a valid UTC timestamp in the format ``YYYY-MM-DDTHH:MM:SS[.ffffff]``."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def parse_date(text: Column) -> Column:
    """Parse the date part of a timestamp string accepted by :func:`parse_time`."""
    return when(text.rlike(_TIMESTAMP_PATTERN), substring(text, 1, 10).try_cast("date"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent as a double."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, case-insensitively."""
    return when(text.rlike(_BOOLEAN_PATTERN), text.try_cast("boolean"))


# Ordered from the narrowest type to the widest.
PARSERS = {
    "bigint": parse_integer,
    "double": parse_number,
    "boolean": parse_boolean,
    "timestamp": parse_time,
    "string": lambda text: text,
}


def utf8_or_null(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def utf8_repaired(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
