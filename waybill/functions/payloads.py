"""Strict parsing of JSON payloads and their field values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, TimestampNTZType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Without this check, Spark would accept a bare year as a timestamp and ignore a time zone offset.
_TIME_PATTERN = r"^\s*\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d(:\d\d(\.\d+)?)?Z?)?\s*$"

# Captures everything before the next unquoted number (group 1) and the number itself (group 2).
_NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def parse_json_object(payload: Column) -> Column:
    """Parse the payload into a string map; return null unless it is exactly one JSON object.

    A map, unlike a struct, distinguishes a missing key from an explicit null. Spark's parser ignores
    anything after the first value, so the payload is wrapped in an array with its checksum as a
    sentinel: any trailing content prevents the checksum from being parsed as the second element.
    Numbers are quoted first, since the parser would otherwise round them to the nearest double.
    """
    checksum = xxhash64(payload).cast("string")
    quoted = regexp_replace(payload, _NEXT_NUMBER, '$1"$2"')
    wrapped = concat(lit("["), quoted, lit(',{"checksum":'), checksum, lit("}]"))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(items: Column) -> Column:
        return when(get(items, 1)["checksum"] == checksum, get(items, 0))

    # Bind the parsed array to a lambda variable so it can be referenced twice but is parsed once.
    return transform(array(parsed), unwrap_if_valid)[0]


def is_nested(payload: Column, key: str, text: Column) -> Column:
    """Return whether a key's ``text`` from :func:`parse_json_object` is a JSON array or object."""
    value = try_variant_get(try_parse_json(payload), f"$.{key}", "variant")
    return text.rlike(r"^[\[{]") & ~schema_of_variant(value).eqNullSafe("STRING")


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``; return null if the cast fails. Decimals round half up."""
    value = text.try_cast(data_type)
    if isinstance(data_type, TimestampNTZType):
        return when(text.rlike(_TIME_PATTERN), value)
    return value


def to_json_image(row_image: Column) -> Column:
    """Serialize a struct to JSON, preserving null fields and microsecond precision."""
    return to_json(
        row_image,
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        },
    )
