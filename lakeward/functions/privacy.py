"""Hashing, tokenization, masking and pseudonymization of sensitive values.

Inputs are not trimmed or case-folded, so values that differ in whitespace or case are treated as distinct.
Without a secret salt, hashes of values from a small domain can be reversed by brute force.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    octet_length,
    repeat,
    replace,
    sha2,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import BooleanType, DataType, TimestampNTZType, TimestampType

from lakeward.functions.times import format_timestamp_ntz, to_utc_timestamp_ntz

TOKEN_DIGITS = 16
PSEUDONYM_DIGITS = 8
DEFAULT_MASK = "X"


def digest(value: Column, salt: str = "") -> Column:
    """Return the hex SHA-256 of the salt followed by the value's text or bytes. Nulls are preserved."""
    text = value.cast("string")
    return sha2(concat(lit(salt), text) if salt else text, 256)


def token(value: Column) -> Column:
    """Return a short deterministic token that is consistent across columns, tables and runs."""
    return substring(digest(value), 1, TOKEN_DIGITS)


def format_token_input(value: Column, data_type: DataType) -> Column:
    """Format a value as the canonical string used for tokenization.

    Booleans and timestamps use Python's string format, so that programs outside Spark can compute
    the same tokens. Timestamps are in UTC, with six fractional digits unless the fraction is zero.
    """
    if isinstance(data_type, BooleanType):
        return when(value, "True").when(~value, "False")
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return format_timestamp_ntz(
            (
                to_utc_timestamp_ntz(value)
                if isinstance(data_type, TimestampType)
                else value
            ),
            " ",
        )
    return value.cast("string")


def mask(value: Column, mask_char: str = DEFAULT_MASK) -> Column:
    """Replace each code point with ``mask_char``. Null and empty strings return null."""
    return repeat(lit(mask_char), nullif(length(value.cast("string")), lit(0)))


def is_email(text: Column) -> Column:
    """Check whether the text contains exactly one ``@``. The local part and domain may be empty."""
    return octet_length(text) - octet_length(replace(text, lit("@"))) == 1


def email_domain(email: Column) -> Column:
    return substring_index(email, "@", -1)


def pseudonymize_email(email: Column, keep_malformed: bool = True) -> Column:
    """Replace the local part with a truncated hash and keep the domain.

    Null and empty strings return null. Malformed addresses pass through in plaintext, or become null
    if ``keep_malformed`` is false. Expect collisions at around 10^5 addresses, so don't use pseudonyms as keys.
    """
    local_part_hash = substring(
        digest(substring_index(email, "@", 1)), 1, PSEUDONYM_DIGITS
    )
    pseudonym = when(
        is_email(email), concat(local_part_hash, lit("@"), email_domain(email))
    )
    return pseudonym.when(email != "", email) if keep_malformed else pseudonym
