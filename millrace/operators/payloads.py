"""Decode JSON keys and values using a caller-supplied schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from millrace.functions.arrays import let
from millrace.functions.codecs import LENIENT_JSON
from millrace.functions.text import utf8
from millrace.operators.projection import evaluate_once
from millrace.schemas import string_struct

# Validation results for a JSON payload.
DECODED = "ok"
NULL_PAYLOAD = "null"
MALFORMED = "malformed"

_CORRUPT_RECORD_COLUMN = "_unparsed"
_JSON_NULL = r"\A[ \t\r\n]*null[ \t\r\n]*\z"


def decode_json(
    records: DataFrame,
    schema: DataType | str,
    source: str = "msg_value",
    into: str = "payload",
) -> DataFrame:
    """Add the decoded value and a ``verdict`` column. Supports batch and streaming input.

    Null, empty input and the JSON literal ``null`` are null payloads. Anything else that isn't JSON
    of the schema's type is malformed. In both cases the value is null. Field names are
    case-sensitive, unknown fields are ignored, and duplicate fields take the last value.

    A struct schema accepts any JSON object, so the verdict doesn't depend on the requested fields;
    a field with a type mismatch is null. Arrays and maps must match the schema in full, except that
    a single object is treated as a one-element array.
    """
    kind = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    parse = _parse_object if isinstance(kind, StructType) else _parse_value
    text = utf8(source)
    verdict = (
        when(isnotnull("_value"), DECODED)
        .when(text.isNull() | (text == "") | text.rlike(_JSON_NULL), NULL_PAYLOAD)
        .otherwise(MALFORMED)
    )
    parsed = evaluate_once(records, _value=parse(text, kind))
    return parsed.withColumns({into: col("_value"), "verdict": verdict}).drop("_value")


def parse_valid_json(records: DataFrame, schema: DataType | str) -> DataFrame:
    """Parse each value into ``payload``, dropping records with null or malformed payloads."""
    return decode_json(records, schema).filter(isnotnull("payload")).drop("verdict")


def is_json_list(raw: Column | str) -> Column:
    """Check whether a value starts with a JSON array bracket, ignoring leading whitespace."""
    return utf8(raw).rlike(r"\A\s*\[")


def _parse_object(text: Column, schema: StructType) -> Column:
    parsed = _parse_fields(text, *schema)
    # String fields accept any JSON value.
    if all(isinstance(field.dataType, StringType) for field in schema):
        return parsed
    # Fall back to per-field parsing only for the few values that fail the full parse.
    fields = [
        _parse_fields(text, field)[field.name].alias(field.name) for field in schema
    ]
    is_object = _parse_fields(text, *string_struct("_any")).isNotNull()
    return coalesce(parsed, when(is_object, struct(*fields)))


def _parse_value(text: Column, kind: DataType) -> Column:
    """Parse a value in a wrapper object, since Spark only reports type mismatches in objects."""
    if isinstance(kind, ArrayType):
        array_text = concat(lit("["), text, lit("]"))
        text = when(text.rlike(r"\A\s*\{"), array_text).otherwise(text)
    wrapped = concat(lit('{"value":'), text, lit("}"))
    return _parse_fields(wrapped, StructField("value", kind))["value"]


def _parse_fields(text: Column, *fields: StructField) -> Column:
    """Parse the given fields. Return null unless the text is a JSON object and all types match."""
    options = {**LENIENT_JSON, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    parsed = from_json(
        text, StructType([*fields, *string_struct(_CORRUPT_RECORD_COLUMN)]), options
    )
    return let(
        parsed,
        lambda obj: when(
            obj[_CORRUPT_RECORD_COLUMN].isNull(), obj.dropFields(_CORRUPT_RECORD_COLUMN)
        ),
    )
