"""Serialization and deserialization of record keys and values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, lpad, octet_length, to_json, unhex, when

COUNT_BYTES = 8

# Some producers write JSON by hand, so topics contain single quotes and unquoted field names.
LENIENT_JSON = {"allowSingleQuotes": "true", "allowUnquotedFieldNames": "true"}
# Write timestamps in UTC at full precision, regardless of the session configuration.
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def long_to_bytes(number: Column) -> Column:
    """Encode a 64-bit integer as eight big-endian two's-complement bytes."""
    return unhex(lpad(F.hex(number.cast("long")), 2 * COUNT_BYTES, "0"))


def bytes_to_long(raw: Column) -> Column:
    """Decode the output of :func:`long_to_bytes`. Return null unless the input is eight bytes."""
    return when(
        octet_length(raw) == COUNT_BYTES, conv(F.hex(raw), 16, -10).cast("long")
    )


def json_text(value: Column) -> Column:
    """Serialize a struct, array or map to JSON, omitting null struct fields. Null stays null."""
    return to_json(value, _JSON_WRITE_OPTIONS)


def json_bytes(value: Column) -> Column:
    """Return the output of :func:`json_text` as UTF-8 bytes."""
    return json_text(value).cast("binary")
