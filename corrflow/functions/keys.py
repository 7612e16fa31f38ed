"""Record key conversions, as column expressions.

Request and reply logs are keyed by a request id written as UUID text; the
rate changelog is keyed by the segment code as a 4-byte big-endian signed
integer. All conversions are built-in expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hexadecimal digits, either case, nothing around it.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_uuid_text(text) -> Column:
    """True when the text is a UUID in canonical 8-4-4-4-12 form (either case)."""
    return _col(text).rlike(UUID_PATTERN)


def uuid_key_ok(key) -> Column:
    """A UUID-keyed record is acceptable when its key is null or UUID text."""
    key = _col(key)
    return key.isNull() | F.coalesce(is_uuid_text(key.cast("string")), F.lit(False))


def uuid_key_text(key) -> Column:
    """The key as lower-case UUID text; null for a null or malformed key."""
    key = _col(key)
    text = key.cast("string")
    return F.when(is_uuid_text(text), F.lower(text))


def int_key_ok(key) -> Column:
    """An integer-keyed record is acceptable when its key is null or 4 bytes."""
    key = _col(key)
    return key.isNull() | (F.octet_length(key) == 4)


def int_key_value(key) -> Column:
    """A 4-byte key read as a big-endian signed 32-bit integer, else null."""
    key = _col(key)
    unsigned = F.conv(F.hex(key), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2147483648), unsigned - F.lit(4294967296)).otherwise(unsigned)
    return F.when(F.octet_length(key) == 4, signed.cast("int"))


def encode_int_key(value) -> Column:
    """A 32-bit integer as 4 big-endian bytes (two's complement); null stays null."""
    value = _col(value)
    return F.unhex(F.substring(F.lpad(F.hex(value.cast("bigint")), 16, "0"), 9, 8))


def encode_text_key(text) -> Column:
    """Text as UTF-8 key bytes; null stays null."""
    return F.encode(_col(text), "UTF-8")
