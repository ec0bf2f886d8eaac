"""People messages: comma-delimited `name,phone,age,sex` lines.

Nothing is trimmed and quotes are ordinary characters (a quoted name holding
a comma really is two fields).  Only the age is read with surrounding white
space removed.  Fields after the fourth are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigflow.functions.arrays import length_or_zero
from sigflow.functions.format import format_row
from sigflow.functions.text import decode_utf8, is_integer_text, strip_whitespace
from sigflow.operators.common import compute_once

PEOPLE_TOPIC = "people_feed"
PEOPLE_FIELDS = ["name", "phone", "age", "sex"]
TOO_FEW_FIELDS = "too few fields"
BAD_AGE = "bad age"


def split_people(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Decode and split each line; adds `line`, the four fields, `age` (int or null) and `reason`."""
    line = decode_utf8("value")
    age_text = strip_whitespace(F.get(F.col("_parts"), 2))
    age = F.when(is_integer_text(age_text), age_text.try_cast("int"))
    n = length_or_zero("_parts")
    parts = F.split(F.col("line"), ",", len(PEOPLE_FIELDS) + 1)
    return (compute_once(messages.withColumn("line", line), [*keep, "line"], "_parts", parts)
            .select(*keep, "line",
                    F.get(F.col("_parts"), 0).alias("name"), F.get(F.col("_parts"), 1).alias("phone"),
                    age.alias("age"), F.get(F.col("_parts"), 3).alias("sex"),
                    F.when(n < len(PEOPLE_FIELDS), F.lit(TOO_FEW_FIELDS))
                    .when(age.isNull(), F.lit(BAD_AGE)).alias("reason")))


def parse_people(messages: DataFrame, keep: list[str] | None = None, on_error: str = "drop") -> DataFrame:
    """Good people records with the kept columns (default partition and offset).

    Bad lines are left out (`on_error="drop"`, see `people_quarantine`) or
    fail the job with their reason (`on_error="fail"`).
    """
    keep = keep if keep is not None else ["partition", "offset"]
    split = split_people(messages, keep)
    if on_error == "fail":
        split = split.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("bad people record: "), F.col("reason")))))
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return split.where(F.col("reason").isNull()).select(*keep, *PEOPLE_FIELDS)


def people_quarantine(messages: DataFrame) -> DataFrame:
    """Lines that cannot be parsed, with the reason ('too few fields' or 'bad age')."""
    return (split_people(messages, ["partition", "offset"]).where(F.col("reason").isNotNull())
            .select("partition", "offset", F.col("line").alias("value"), "reason"))


def filter_people(people: DataFrame, phone_fragment: str = "183111",
                  min_age: int = 20, max_age: int = 30) -> DataFrame:
    """People whose phone contains the fragment and whose age is within the inclusive range."""
    return people.where(F.col("phone").contains(phone_fragment) & F.col("age").between(min_age, max_age))


def people_lines(people: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """`[name,phone,age]` lines in `value`, after the kept columns."""
    keep = keep if keep is not None else ["name", "phone", "age"]
    return people.select(*keep, format_row("name", "phone", "age").alias("value"))
