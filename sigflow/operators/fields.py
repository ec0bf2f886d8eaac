"""Lines of delimited fields, read to a schema that the caller gives."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from sigflow.functions.arrays import length_or_zero
from sigflow.functions.text import is_integer_text, trim_control, whitespace_fields
from sigflow.operators.common import compute_once


def _typed(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return text
    value = text.try_cast(field.dataType)
    return F.when(is_integer_text(text), value) if isinstance(field.dataType, IntegralType) else value


def split_to_schema(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Each line as `value`, one column per field of `schema`, and whether the line is `good`.

    A good line has a field for every column, and each reads as the column's
    type; whole numbers are an optional sign and digits.  Fields beyond the
    schema are ignored.  `schema` may be written as `"id int, name string"`.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    found = lines.select("value", whitespace_fields("value").alias("_fields"))
    columns = [_typed(F.get("_fields", F.lit(i)), field).alias(field.name) for i, field in enumerate(schema)]
    good = length_or_zero(F.col("_fields")) >= len(schema)
    for i, field in enumerate(schema):
        good &= _typed(F.get("_fields", F.lit(i)), field).isNotNull()
    return found.select("value", *columns, good.alias("good"))


def split_delimited(lines: DataFrame, separator: str, schema: StructType | str) -> DataFrame:
    """Each line as `value`, one column per field of `schema`, and the `reason` why it is bad, null for a good line.

    Fields lie between every two separators, empty ones included, and lose
    characters up to U+0020 at both ends; quotes are ordinary characters.  Fields
    beyond the schema are ignored.  A line is bad if it is null, has too few
    fields, or one that doesn't read as its column's type; text always does.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    found = compute_once(lines, ["value"], "_fields", F.split("value", re.escape(separator), len(schema) + 1))
    typed = [_typed(trim_control(F.get("_fields", F.lit(i))), field) for i, field in enumerate(schema)]
    reason = F.when(F.col("value").isNull(), F.lit("null line")).when(F.size("_fields") < len(schema), F.lit("too few fields"))
    for column, field in zip(typed, schema):
        reason = reason.when(column.isNull(), F.lit(f"{field.name} is not {field.dataType.simpleString()}"))
    return found.select("value", *(column.alias(field.name) for column, field in zip(typed, schema)), reason.alias("reason"))


@dataclass(frozen=True)
class Feed:
    """Delimited lines of one source, in the column `value`."""
    name: str
    lines: DataFrame
    separator: str
    schema: str


def load_feeds(feeds: list[Feed]) -> DataFrame:
    """The good lines of all feeds as typed rows: `feed` and the columns of all schemas by name, null where a feed lacks one."""
    good = [split_delimited(feed.lines, feed.separator, feed.schema).where("reason IS NULL").drop("value", "reason")
            .select(F.lit(feed.name).alias("feed"), "*") for feed in feeds]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), good)


def reject_feed_lines(feeds: list[Feed]) -> DataFrame:
    """The bad lines of all feeds: `feed, value, reason`."""
    return reduce(DataFrame.union, [split_delimited(feed.lines, feed.separator, feed.schema).where("reason IS NOT NULL")
                                    .select(F.lit(feed.name).alias("feed"), "value", "reason") for feed in feeds])
