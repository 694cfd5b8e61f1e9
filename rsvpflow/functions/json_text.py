"""Strict JSON checks and UTF-8 decoding as Spark column expressions.

Spark's JSON readers are lenient: they accept single quotes, ``NaN`` and, like most streaming
parsers, stop after the first complete value so ``{"a": 1} x`` parses. A log record or feed line
counts as JSON only when it is exactly one RFC 8259 JSON text, optionally surrounded by spaces,
tabs, CR or LF. The check below stays inside the JVM (no Python per row):

1. ``[`` + text + ``\\n,0]`` is parsed strictly as an array of raw elements. A single JSON value
   gives exactly two elements; empty text, several values or any syntax error do not.
2. Text that closes the wrapping array itself (``1,2]``) would make the parser ignore the suffix,
   so the element count is checked again with a second, longer suffix: only a text that leaves
   the suffix in play gains the extra element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options that turn off the lenient extensions Spark's JSON reader enables by default.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Whitespace that JSON allows around a value.
JSON_WHITESPACE = " \t\r\n"


def decode_utf8(binary: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD. Null stays null."""
    return F.make_valid_utf8(binary.cast("string"))


def is_valid_utf8(binary: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(binary.cast("string"))


def is_json_text(text: Column) -> Column:
    """True when ``text`` is exactly one strict JSON value with optional surrounding whitespace.

    Null text gives null.
    """
    first = F.from_json(
        F.concat(F.lit("["), text, F.lit("\n,0]")), "array<string>", STRICT_JSON_OPTIONS
    )
    second = F.json_array_length(F.concat(F.lit("["), text, F.lit("\n,0,0]")))
    return F.when(
        text.isNotNull(),
        F.coalesce((F.size(first) == 2) & (second == 3), F.lit(False)),
    )


def first_json_char(text: Column) -> Column:
    """The first character after leading JSON whitespace ('' when there is none)."""
    return F.substring(F.ltrim(text, F.lit(JSON_WHITESPACE)), 1, 1)


def is_json_object_text(text: Column) -> Column:
    """True when ``text`` is exactly one strict JSON object (``{}`` included)."""
    return is_json_text(text) & (first_json_char(text) == F.lit("{"))


def log_value_status(value: Column) -> Column:
    """Classify a log record's bytes: 'empty', 'rejected', 'not_object' or 'valid'.

    'empty' is a null or zero-byte value; 'rejected' is invalid UTF-8 or text that is not one
    JSON text; 'not_object' is JSON other than an object (``null``, ``[]``, ``42``, a string).
    """
    text = decode_utf8(value)
    return (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit("empty"))
        .when(~is_valid_utf8(value) | ~is_json_text(text), F.lit("rejected"))
        .when(first_json_char(text) != F.lit("{"), F.lit("not_object"))
        .otherwise(F.lit("valid"))
    )


def feed_line_status(line: Column) -> Column:
    """Classify a captured feed line: 'skipped' (exactly ''), 'valid' (any JSON value) or
    'rejected' (everything else, including lines of only spaces and tabs)."""
    return (
        F.when(line == F.lit(""), F.lit("skipped"))
        .when(is_json_text(line), F.lit("valid"))
        .otherwise(F.lit("rejected"))
    )


def strip_json_whitespace(text: Column) -> Column:
    """Remove the JSON whitespace around a value (spaces, tabs, CR, LF)."""
    return F.btrim(text, F.lit(JSON_WHITESPACE))
