"""Concatenation, hashing and case folding of string columns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksieve.functions.columns import ColumnOrName, as_column


def concat_columns(
    *columns: ColumnOrName, skip_nulls: bool = False, sep: str = ""
) -> Column:
    """Cast columns of any type to strings and concatenate them.

    Returns null if any input is null, unless ``skip_nulls`` is set.
    """
    # Unlike cast, try_cast formats decimals without scientific notation regardless of ANSI mode.
    string_columns = [as_column(column).try_cast("string") for column in columns]
    if skip_nulls:
        return F.concat_ws(sep, *string_columns)
    return F.concat(
        *[part for text in string_columns for part in (F.lit(sep), text)][1:]
    )


def sha256_hex(column: ColumnOrName) -> Column:
    """Return the SHA-256 digest of a value's UTF-8 bytes as 64 lowercase hex digits."""
    return F.sha2(column, 256)


def sha256_bytes(column: ColumnOrName) -> Column:
    """Return the SHA-256 digest of a value's UTF-8 bytes as 32 raw bytes."""
    return F.unhex(sha256_hex(column))


def fingerprint_fields(*columns: ColumnOrName) -> Column:
    """Compute a SHA-256 fingerprint that matches only when all fields are equal.

    Plain concatenation cannot distinguish null from the empty string, or ``ab, c`` from ``a, bc``.
    Nulls are therefore encoded as ``-`` and other values are length-prefixed as ``<byte length>:<text>``.
    """
    string_columns = [as_column(column).try_cast("string") for column in columns]
    encoded_fields = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in string_columns
    ]
    return sha256_hex(
        F.concat(*[F.coalesce(field, F.lit("-")) for field in encoded_fields])
    )


def ascii_lower(column: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def lower_hex(column: ColumnOrName) -> Column:
    """Encode bytes as a lowercase hex string."""
    return F.lower(F.hex(column))


def java_string_hash(column: ColumnOrName) -> Column:
    """Compute Java's ``String.hashCode``: ``31 * h + unit`` over UTF-16 code units, wrapped to signed 32 bits."""

    def update_hash(acc: Column, char: Column) -> Column:
        code_point = F.ascii(char)
        high_surrogate = 0xD800 + F.shiftright(code_point - 0x10000, 10)
        low_surrogate = 0xDC00 + code_point.bitwiseAND(0x3FF)
        hash64 = F.when(code_point < 0x10000, acc * 31 + code_point).otherwise(
            (acc * 31 + high_surrogate) * 31 + low_surrogate
        )
        return F.shiftright(F.shiftleft(hash64, 32), 32)

    return F.aggregate(F.split(column, ""), F.lit(0).cast("long"), update_hash)
