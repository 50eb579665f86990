"""Parse JSON objects into maps of canonicalized values that can be compared as strings.

Spark's variant type sorts keys and unescapes strings, but it rounds long numbers and those with an
exponent. Numbers are therefore encoded as strings before parsing, with a type tag prefix to
distinguish them: ``n`` for numbers and ``s`` for strings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    format_string,
    length,
    lit,
    lpad,
    ltrim,
    map_entries,
    map_from_entries,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rpad,
    rtrim,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
)

from waybill.functions.payloads import parse_json_object

_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_NUMBER = r"(-?)(\d++)\.?+(\d*+)(?:[eE]([+-]?\d++))?"
_TOKEN = rf'"{_STRING_REST}|{_NUMBER}|[^"\d-]++'
_TAGGED_TOKEN = rf'"n([^"]*+)"|(")s({_STRING_REST})'

# Use exponent notation when the decimal point is more than this many places from the first
# significant digit.
_MAX_PLAIN_PLACES = 40


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _normalize_number(token: Column) -> Column:
    """Normalize a JSON number to its canonical decimal form without losing precision."""
    sign, integer, fraction, exponent = (
        regexp_extract(token, _NUMBER, n) for n in range(1, 5)
    )
    unscaled = ltrim(concat(integer, fraction), lit("0"))
    shift = coalesce(exponent.try_cast("bigint"), lit(0)) - length(fraction)
    parts = rtrim(unscaled, lit("0")).alias("digits"), (length(unscaled) + shift).alias(
        "point"
    )

    def format_number(number: Column) -> Column:
        digits, point = number["digits"], number["point"]
        num_digits = length(digits)
        unsigned = (
            when(
                F.abs(point) > _MAX_PLAIN_PLACES,
                format_string("0.%se%d", digits, point),
            )
            .when(point <= 0, concat(lit("0."), lpad(digits, num_digits - point, "0")))
            .when(point >= num_digits, rpad(digits, point, "0"))
            .otherwise(overlay(digits, lit("."), point + 1, 0))
        )
        return when(num_digits == 0, "0").otherwise(concat(sign, unsigned))

    return _evaluate_once(struct(*parts), format_number)


def _tag_token(token: Column) -> Column:
    return (
        when(token.startswith('"'), overlay(token, lit("s"), 2, 0))
        .when(token.rlike(r"^[\d-]"), format_string('"n%s"', _normalize_number(token)))
        .otherwise(token)
    )


def parse_json_fields(payload: Column) -> Column:
    """Map each top-level key to its value as canonical JSON text.

    JSON nulls become SQL nulls. The result is null unless the payload is exactly one JSON object.

    Two values have the same text if and only if they are equal: numbers by exact value, strings
    after unescaping, arrays in element order, and objects regardless of key order.
    """
    tokens = regexp_extract_all(payload, lit(_TOKEN), 0)
    parsed = try_parse_json(array_join(transform(tokens, _tag_token), ""))

    def strip_type_tags(entry: Column) -> Column:
        text = regexp_replace(to_json(entry["value"]), _TAGGED_TOKEN, "$1$2$3")
        value = _evaluate_once(
            text, lambda json_text: when(json_text != "null", json_text)
        )
        return struct(substr(entry["key"], lit(2)), value)

    entries = transform(
        map_entries(parsed.try_cast("map<string,variant>")), strip_type_tags
    )
    return when(parse_json_object(payload).isNotNull(), map_from_entries(entries))
