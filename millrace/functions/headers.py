"""Helpers for reading and building the ``headers`` column of the record envelope."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, nullif, struct, try_element_at

from millrace.functions.text import utf8
from millrace.protocol import CORRELATION_HEADER, NO_REPLY, RETURN_TOPIC_HEADER


def last_header(name: str) -> Column:
    """Return the text of the last header with this exact name, or null if it is missing or null."""
    matching_headers = F.filter("headers", lambda header: header.hdr_key == name)
    return utf8(try_element_at(matching_headers, lit(-1)).hdr_value)


def correlation_id() -> Column:
    """Return the correlation id that links a reply to its request."""
    return last_header(CORRELATION_HEADER)


def destination() -> Column:
    """Return the request's reply topic, or null if no reply is expected."""
    return nullif(last_header(RETURN_TOPIC_HEADER), lit(NO_REPLY))


def header_list(values: dict[str, Column]) -> Column:
    """Build a headers array from string columns, omitting null values."""
    entries = [
        struct(lit(name).alias("hdr_key"), value.cast("binary").alias("hdr_value"))
        for name, value in values.items()
    ]
    return F.filter(array(*entries), lambda header: header.hdr_value.isNotNull())
