"""Strict parsers for timestamp and numeric strings. Invalid input becomes null.

Spark's casts accept far more than an export should contain (``2025``, ``1.5d``, ``NaN``), so
the format is validated with a regex and the cast only does the conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    when,
)

from costloom.functions.numeric import as_column

_TIMESTAMP_PATTERN = (
    r"\A *\d{4}-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)? *\z"
)
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_UUID_PATTERN = r"\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
_ASCII_WHITESPACE = " \t\n\v\f\r"


def read_time(text: Column | str) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, in UTC unless it has an offset."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def read_number(text: Column | str) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    text = as_column(text)
    number = text.try_cast("double")
    # Adding zero normalises -0.0 to 0.0.
    return when(
        text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number + 0.0
    )


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are kept."""
    text = as_column(text)
    return when(text != "", text)


def non_empty_strings(*texts: Column) -> Column:
    """Return an array of the strings that are neither null nor empty.

    Unlike ``array_compact``, this does not disable whole-stage codegen.
    """
    return array_remove(array(*[coalesce(text, lit("")) for text in texts]), "")


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(_ASCII_WHITESPACE))


def is_uuid(text: Column | str) -> Column:
    """Check whether the text is exactly a lowercase UUID. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(_UUID_PATTERN)


def name_based_uuid(*parts: Column) -> Column:
    """Derive a deterministic version 8 UUID from ``parts``, so retries produce the same IDs."""
    digest = sha2(concat_ws("\x1f", *[part.cast("string") for part in parts]), 256)
    return regexp_replace(
        digest, r"\A(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )
