"""The message wire format: a zero magic byte, a big-endian unsigned 32-bit schema id, then the Avro payload."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5


def frame_header(schema_id: int) -> bytes:
    return MAGIC_BYTE + schema_id.to_bytes(4, "big")


def is_tombstone(message: Column) -> Column:
    """Check for a null or empty value, which marks a deleted key and is not an error."""
    return F.coalesce(F.octet_length(message), F.lit(0)) == 0


def frame_status(message: Column) -> Column:
    """Classify a message as ``tombstone``, ``too_short``, ``bad_magic`` or ``framed``, checked in that order."""
    return (
        F.when(is_tombstone(message), "tombstone")
        .when(F.octet_length(message) < HEADER_BYTES, "too_short")
        .when(F.substring(message, 1, 1) != MAGIC_BYTE, "bad_magic")
        .otherwise("framed")
    )


def frame_magic(message: Column) -> Column:
    """Return the first byte as an integer from 0 to 255, or null for a tombstone."""
    return _to_unsigned_long(F.substring(message, 1, 1)).cast("int")


def frame_schema_id(message: Column) -> Column:
    """Return the schema id, or null if the message has no valid header."""
    return F.when(_is_framed(message), _to_unsigned_long(F.substring(message, 2, 4)))


def frame_payload(message: Column) -> Column:
    """Return the bytes after the header, or null if the message has no valid header."""
    return F.when(_is_framed(message), F.substr(message, F.lit(HEADER_BYTES + 1)))


def key_text(key: Column) -> Column:
    """Decode an unframed key as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(key.cast("string"))


def to_lower_hex(data: Column | str) -> Column:
    return F.lower(F.hex(data))


def hex_columns() -> list[Column]:
    """Return the hex-encoded message key and value as ``key_hex`` and ``value_hex``."""
    return [
        to_lower_hex("msg_key").alias("key_hex"),
        to_lower_hex("msg_value").alias("value_hex"),
    ]


def _is_framed(message: Column) -> Column:
    return (F.octet_length(message) >= HEADER_BYTES) & (
        F.substring(message, 1, 1) == MAGIC_BYTE
    )


def _to_unsigned_long(data: Column) -> Column:
    return F.conv(F.hex(data), 16, 10).cast("long")
