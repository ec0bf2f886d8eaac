"""Decoding, splitting, trimming and measuring text columns.

Patterns end in `\\z`, not `$`: in Java regexes `$` also matches before a final
line terminator, which would treat a trailing carriage return as the end.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts, as one regex class; "white space" in parsing rules.
WHITESPACE_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# A line is blank when nothing but characters U+0000 to U+0020 remains after trimming.
_NOT_CONTROL_OR_SPACE = r"[^\x00-\x20]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text as UTF-8; invalid byte sequences become U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def split_keep_empty(c: Column | str, sep: str, limit: int = -1) -> Column:
    """Split on a literal separator keeping every empty field; the empty string has no fields.

    `limit` > 0 caps the array length, the last element holding the rest of the
    line, so a parser that needs only the first fields does not build the others.
    """
    c = _col(c)
    parts = F.split(c, re.escape(sep), limit)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(parts)


def split_drop_trailing(c: Column | str, sep: str = " ") -> Column:
    """Split on one literal character, keeping leading and inner empty tokens but dropping trailing ones.

    This is the classic JVM `String.split(sep)` rule: an empty string gives one
    empty token and a string made only of separators gives none.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, re.escape(sep) + r"+\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, re.escape(sep), -1)))


def strip_whitespace(c: Column | str) -> Column:
    """Remove white space (in the Unicode sense) from both ends."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")


def remove_whitespace(c: Column | str) -> Column:
    """Remove every white-space character."""
    return F.regexp_replace(_col(c), WHITESPACE_CLASS, "")


def whitespace_fields(c: Column | str) -> Column:
    """Fields separated by runs of white space, ignoring it at both ends; a blank line has none."""
    stripped = strip_whitespace(c)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, WHITESPACE_CLASS + "+", -1))


def trim_control(c: Column | str) -> Column:
    """Strip characters U+0000 to U+0020 from both ends (the JVM `String.trim` set)."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def is_blank(c: Column | str) -> Column:
    """True when the line holds only characters U+0000 to U+0020 (or nothing)."""
    return ~_col(c).rlike(_NOT_CONTROL_OR_SPACE)


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))


def utf16_units(c: Column | str) -> Column:
    """Length in UTF-16 code units: characters above U+FFFF count two."""
    c = _col(c)
    return (F.char_length(c)
            + F.char_length(F.regexp_replace(c, r"[^\x{10000}-\x{10FFFF}]", ""))).cast("int")


def is_integer_text(c: Column | str) -> Column:
    """Optional sign followed by ASCII digits."""
    return _col(c).rlike(r"^[+-]?[0-9]+\z")


def is_decimal_text(c: Column | str) -> Column:
    """A decimal number: optional sign, digits with an optional point, optional exponent."""
    return _col(c).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
