"""Strict JSON parsing with Spark's variant type, which distinguishes ``1``, ``"1"`` and ``true``."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from costloom.functions.numeric import as_column

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"


def numeric_object_pattern(keys: Iterable[str]) -> str:
    """Build a regex that matches an object with exactly these keys, in order, and captures its numbers."""
    members = (
        _WHITESPACE_PATTERN.join(
            ["", re.escape(json.dumps(key)), ":", _NUMBER_PATTERN, ""]
        )
        for key in keys
    )
    return rf"\A{_WHITESPACE_PATTERN}\{{{','.join(members)}\}}{_WHITESPACE_PATTERN}\z"


def parse_json_object(text: Column | str) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON object."""
    text = as_column(text)
    # The parser stops after the first value and ignores trailing content. To detect it, wrap the
    # text in an array with its own hash as a sentinel: the hash is parsed as the second element
    # only if nothing else follows the first value.
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    validated = F.filter(
        array(wrapped), lambda x: try_variant_get(x, "$[1]", "string") == sentinel
    )
    return when(
        text.rlike(r"\A\s*\{"), try_variant_get(get(validated, 0), "$[0]", "variant")
    )


def get_json_field(document: Column, *keys: str) -> Column:
    """Extract the variant at a nested key path. A missing key returns SQL null; a JSON null does not."""
    return try_variant_get(
        document, "$" + "".join(f'["{key}"]' for key in keys), "variant"
    )


def is_object(value: Column) -> Column:
    """Check whether the variant is a JSON object. Never returns null."""
    return value.isNotNull() & schema_of_variant(value).startswith("OBJECT")


def as_number(value: Column) -> Column:
    """Cast a JSON number to double (infinite on overflow). Other types return null."""
    is_number = schema_of_variant(value).rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Cast a JSON integer to bigint. Other types return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_double_array(value: Column) -> Column:
    """Cast a JSON array to an array of doubles. Non-numeric elements become null."""
    return transform(value.try_cast("array<variant>"), as_number)
