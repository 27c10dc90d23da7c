"""Strict JSON parsing: a value of the wrong type becomes null without affecting other values.

Spark's parsers stop after the first value, so they would accept ``{}{}`` or ``{} junk``. To detect trailing content,
the text is parsed as the first element of an array, followed by a sentinel. The sentinel is a hash of the text, so the
input cannot forge it. For duplicate keys, the last value is used regardless of session configuration.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    schema_of_variant,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tremorlake.functions.binding import let
from tremorlake.schemas import DOUBLE, LONG, TEXT, record

_SENTINEL_FIELD = "end_of_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "irregular",
}

# Prefixes of the schema_of_variant output accepted for each target column type.
_ACCEPTED_TYPES = {
    TEXT: ("STRING",),
    LONG: ("BIGINT",),
    DOUBLE: ("BIGINT", "DECIMA", "DOUBLE"),
}


def _parse_with_sentinel(text: Column, fields: list[StructField]) -> Column:
    items_type = ArrayType(StructType([*fields, StructField(_SENTINEL_FIELD, TEXT)]))
    object_text = when(text.rlike(r"\A\s*\{"), text)
    envelope = concat(
        lit('{"items":['),
        object_text,
        lit(f',{{"{_SENTINEL_FIELD}":"'),
        _sentinel_value(text),
        lit('"}]}'),
    )
    return from_json(
        envelope, record(items=items_type, irregular=TEXT), _STRICT_JSON_OPTIONS
    )


def _sentinel_value(text: Column) -> Column:
    return F.hex(xxhash64(text))


def _is_fully_parsed(parsed: Column, text: Column) -> Column:
    return parsed["irregular"].isNull() & get(parsed["items"], 1)[
        _SENTINEL_FIELD
    ].eqNullSafe(_sentinel_value(text))


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object."""
    return let(
        _parse_with_sentinel(text, []), lambda parsed: _is_fully_parsed(parsed, text)
    )


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse the fields in ``schema``, returning null unless the text is exactly one well-formed JSON object.

    Spark coerces any value to a string, and nulls an entire array if one element has the wrong type. To avoid this,
    declare strings and array elements as variants and read them with ``cast_json_scalar``.
    """

    def extract_if_valid(parsed: Column) -> Column:
        # Spark reports type mismatches and syntax errors the same way, so a second parse is needed to distinguish them.
        is_well_formed = when(
            parsed["irregular"].isNull(), _is_fully_parsed(parsed, text)
        ).otherwise(is_json_object(text))
        return when(is_well_formed, get(parsed["items"], 0))

    return let(_parse_with_sentinel(text, schema.fields), extract_if_valid)


def cast_json_scalar(value: Column, data_type: DataType) -> Column:
    """Cast a variant to a string, long or double, returning null if its JSON type does not match."""
    return when(
        substring(schema_of_variant(value), 1, 6).isin(*_ACCEPTED_TYPES[data_type]),
        value.try_cast(data_type),
    )


def parse_json_string(text: Column) -> Column:
    """Decode a single well-formed JSON value as a string, returning null for any other JSON type."""
    decoded = from_json(concat(lit("["), text, lit("]")), ArrayType(TEXT))[0]
    unquoted = when(text.contains("\\"), decoded).otherwise(
        substring(text, 2, length(text) - 2)
    )
    return when(text.startswith('"'), unquoted)


def parse_json_integer(text: Column) -> Column:
    """Parse a JSON value as a 64-bit integer with no fraction or exponent, returning null otherwise."""
    return when(text.rlike(r"\A-?\d+\z"), text.try_cast(LONG))


def to_json_line(value: Column) -> Column:
    """Serialize a struct as a single line of JSON, preserving null fields."""
    return coalesce(to_json(value, {"ignoreNullFields": "false"}), lit("null"))
