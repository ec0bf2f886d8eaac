"""JSON message fields, typed the way the message producers write them.

Values are parsed once into a VARIANT (`try_parse_json`), which keeps each
member's JSON type.  That lets a rule say "user must be a JSON string" or
"age is a JSON integer or a string holding one" without a Python UDF, and
keeps numbers exact (a JSON decimal stays a decimal, not a double).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigflow.functions.text import is_integer_text

_END = "end of the json text"
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_json_object(text: Column | str) -> Column:
    """VARIANT of a text that is one JSON object and nothing else; null for anything else.

    The parser stops after the first value and would accept text behind it.  So
    the text is parsed as the first of two elements of an array, and the second
    one must follow right behind it.  An object that repeats a member is malformed.
    """
    text = _col(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))

    def first_of_two(pair: Column) -> Column:
        whole = (F.try_variant_get(pair, "$[1]", "string") == _END) & F.try_variant_get(pair, "$[2]", "variant").isNull()
        return F.when(whole, F.variant_get(pair, "$[0]", "variant"))

    # A one-element array holds the parsed pair, so that it is parsed once for all three looks at it.
    return F.when(text.rlike(r"^[ \t\r\n]*\{"), F.get(F.transform(F.array(parsed), first_of_two), F.lit(0)))


def member(obj: Column, name: str) -> Column:
    """One member of a JSON object as a VARIANT; SQL null when missing, VARIANT null for JSON null."""
    escaped = name.replace("'", "\\'")
    return F.variant_get(obj, f"$['{escaped}']", "variant")


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT member: STRING, BIGINT, DECIMAL(p,s), DOUBLE, OBJECT<...>, VOID ..."""
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    """True when the member is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_json_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == "STRING", F.lit(False))


def is_json_integer(value: Column) -> Column:
    return F.coalesce(json_type(value).isin(_INTEGER_TYPES), F.lit(False))


def is_json_number(value: Column) -> Column:
    t = json_type(value)
    return F.coalesce(t.isin(_INTEGER_TYPES) | t.startswith("DECIMAL") | (t.isin("FLOAT", "DOUBLE")),
                      F.lit(False))


def as_text(value: Column) -> Column:
    """A member as text: strings unquoted, numbers in decimal, objects and arrays as JSON."""
    return F.when(~F.is_variant_null(value), F.variant_get(value, "$", "string"))


def exact_text(value: Column, name: str, line: Column) -> Column:
    """The member `name` of the object in `line` as text, a number in all its digits.

    Numbers with an exponent, or with more digits than a decimal holds, are
    parsed to doubles.  Their digits are taken from the line: the first number
    there under this name that rounds to the same double.
    """
    found = F.regexp_extract_all(line, F.lit(rf'"{re.escape(name)}"\s*:\s*(-?[0-9][0-9.eE+-]*)'))
    same = F.filter(found, lambda digits: digits.try_cast("double") == F.try_variant_get(value, "$", "double"))
    return F.when(json_type(value).isin("FLOAT", "DOUBLE"), F.coalesce(F.get(same, F.lit(0)), as_text(value))).otherwise(as_text(value))


def as_integer(value: Column, allow_string: bool = False) -> Column:
    """A JSON integer as bigint (or a string of digits when allowed); anything else is null."""
    text = as_text(value)
    ok = is_json_integer(value)
    if allow_string:
        ok = ok | (is_json_string(value) & is_integer_text(text))
    return F.when(ok, text.try_cast("bigint"))
