"""Helpers for RFC 4180 quoting in CSV text when only plain names and numbers are needed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

_OPENING_QUOTE = r'(?<![^,\n])"'
_QUOTED_FIELD = _OPENING_QUOTE + r'(?:[^"]++|"")*+"'
# Group 1 captures the content of a field that needs no quoting. For any other quoted field,
# group 2 captures only the closing quote.
_QUOTED_TEXT = _OPENING_QUOTE + r'(?:(?! *+")([^",\r\n]++)"(?!")|(?:[^"]++|"")*+("))'


def simplify_quoted_fields(text: Column | str) -> Column:
    """Normalize quoted fields so that the text can be split safely on line breaks and commas.

    A field containing a comma, quote or line break cannot be a plain name or number, so it is
    replaced with a placeholder. Other quoted fields are unquoted.
    """
    return regexp_replace(text, _QUOTED_TEXT, "$1$2")


def has_unclosed_quote(text: Column | str) -> Column:
    """Return whether the text contains an unterminated quoted field."""
    return regexp_replace(text, _QUOTED_FIELD, "-").rlike(_OPENING_QUOTE)
