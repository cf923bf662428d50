"""Strict parsing of JSON documents and numbers from untrusted producers. Malformed input never raises."""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    inline,
    lit,
    schema_of_variant,
    struct,
    try_validate_utf8,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_SENTINEL = secrets.token_hex(12)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once.

    Spark inlines a projected expression into every filter that uses it, but does not inline generator output.
    """
    return rows.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes to a string, or null if they are not valid UTF-8."""
    return try_validate_utf8(data.cast("string"))


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse one JSON object; read the result with :func:`get_parsed_object` and :func:`has_mistyped_field`."""
    return _parse_with_sentinels(
        text, f"struct<{fields}, _seal: string>", f'{{"_seal":"{_SENTINEL}"}}'
    )


def get_parsed_object(parsed: Column) -> Column:
    """Return the parsed object with mistyped fields set to null, or null if the input was not exactly one object."""
    return _extract_between_sentinels(parsed, lambda element: element["_seal"])


def parse_json_array(text: Column) -> Column:
    """Parse one JSON array of objects as maps; read it with :func:`get_parsed_array` and :func:`has_mistyped_field`."""
    return _parse_with_sentinels(
        text, "array<map<string, string>>", f'[{{"_seal":"{_SENTINEL}"}}]'
    )


def get_parsed_array(parsed: Column) -> Column:
    """Return the parsed array, or null if the input was not exactly one array."""
    return _extract_between_sentinels(parsed, lambda element: get(element, 0)["_seal"])


def _parse_with_sentinels(text: Column, schema: str, sentinel_json: str) -> Column:
    """Parse ``text`` as the middle element of a three-element array, between two sentinels.

    ``from_json`` ignores anything after the first value and reports a truncated object like one with missing fields.
    Producers cannot know the sentinel, so input that closes the array early or opens another fails the sentinel check.
    """
    envelope = concat(
        lit(f'{{"body":[{sentinel_json},'), text, lit(f",{sentinel_json}]}}")
    )
    return from_json(
        envelope, f"body array<{schema}>, flaw string", _STRICT_JSON_OPTIONS
    )


def _extract_between_sentinels(
    parsed: Column, get_sentinel: Callable[[Column], Column]
) -> Column:
    first, payload, last = (get(parsed["body"], index) for index in range(3))
    return when(
        (get_sentinel(first) == _SENTINEL) & (get_sentinel(last) == _SENTINEL), payload
    )


def has_mistyped_field(parsed: Column) -> Column:
    """Check whether any field's value did not match its type in the schema."""
    return parsed["flaw"].isNotNull()


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation; null for padding, separators, suffixes and words."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from digits with an optional sign; null for any other input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
