"""Text decoding and tokenization."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    translate,
)

_WORD = r"\w+"
# Zero-width match at the start of a string that is empty or has separators before its first word.
_LEADING_EMPTY_WORD = r"\A(?=\z|\W++\w)"


def utf8(raw: Column | str) -> Column:
    """Decode UTF-8, replacing invalid bytes with U+FFFD, without trimming or normalizing."""
    column = col(raw) if isinstance(raw, str) else raw
    return make_valid_utf8(column.cast("string"))


def words(text: Column) -> Column:
    """Lowercase the text and extract runs of ASCII letters, digits and underscores."""
    return regexp_extract_all(_lower(text), lit(_WORD), 0)


def tokens(text: Column) -> Column:
    """Lowercase the text and split it into tokens on separators.

    The result is :func:`words`, plus a leading empty token if the text is empty or has a separator
    before its first word. Count topics have always included the empty token, so jobs that write to
    them count tokens for compatibility. Vocabulary reports count words.
    """
    return regexp_extract_all(_lower(text), lit(f"{_WORD}|{_LEADING_EMPTY_WORD}"), 0)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def byte_length(raw: Column | str) -> Column:
    """Return the length of a value in bytes, or 0 for null."""
    return coalesce(octet_length(raw), lit(0))


def _lower(text: Column) -> Column:
    """Lowercase regardless of locale; plain ``lower`` makes I a separator in a Turkish locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
