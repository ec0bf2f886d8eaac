"""Student records: space-separated lines to append, keyed JSON messages, and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigflow.functions import json as J
from sigflow.functions.format import format_label
from sigflow.functions.text import decode_utf8
from sigflow.operators.common import compute_once
from sigflow.operators.fields import split_to_schema

STUDENT_TOPIC = "student_info"
STUDENT_KEY = "student"
STUDENT_SCHEMA = "id int, name string, gender string, age int"
STUDENT_COLUMNS = ["id", "name", "gender", "age"]


def split_student_lines(lines: DataFrame) -> DataFrame:
    """Each line's fields (runs of white space separate them) with the parsed row and `good` flag.

    A line is good with at least 4 fields whose first and fourth are integers
    in int range; later fields are ignored.
    """
    return split_to_schema(lines, STUDENT_SCHEMA)


def parse_student_lines(lines: DataFrame) -> DataFrame:
    """Good lines as (id, name, gender, age) rows, repeated lines kept."""
    return split_student_lines(lines).where("good").select(*STUDENT_COLUMNS)


def bad_student_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, for reporting."""
    return split_student_lines(lines).where(~F.col("good")).select("value")


def append_students(table: DataFrame, lines: DataFrame) -> DataFrame:
    """The table's contents after appending the good lines (no key, so no de-duplication)."""
    return table.select(*STUDENT_COLUMNS).unionByName(parse_student_lines(lines))


def student_messages(messages: DataFrame) -> DataFrame:
    """Decode keyed JSON student messages: key, id (as text), name and `student:<id>: <name>!`.

    Values that are not a JSON object give no row.
    """
    decoded = (compute_once(messages.withColumn("key", decode_utf8("key")), ["key"], "_obj",
                            J.parse_json_object(decode_utf8("value")))
               .where(F.col("_obj").isNotNull())
               .select("key", J.as_text(J.member(F.col("_obj"), "id")).alias("id"),
                       J.as_text(J.member(F.col("_obj"), "name")).alias("name")))
    return decoded.withColumn("label", format_label("student:", F.col("id"), ": ", F.col("name"), "!"))


def raw_labels(messages: DataFrame) -> DataFrame:
    """`student:<value>!` for every message with a value, whatever the value holds."""
    return (messages.where(F.col("value").isNotNull())
            .select(format_label("student:", decode_utf8("value"), "!").alias("label")))


def encode_students(table: DataFrame, key: str = STUDENT_KEY) -> DataFrame:
    """Each row as a keyed message: value `{"id":"<id>","name":"<name>"}`, null members left out."""
    body = F.struct(F.col("id").cast("string").alias("id"), F.col("name").alias("name"))
    return table.select(F.lit(key).alias("key"),
                        F.to_json(body, {"ignoreNullFields": "true"}).alias("value"))


def read_student_updates(messages: DataFrame) -> DataFrame:
    """Every message with its position, `id`, `name` and the `reason` why it can't be used, null for a good one.

    A good message is a JSON object whose id is a text or number of digits only,
    within 32 bits, and whose name is a text.
    """
    place = ["partition", "offset", "timestamp"]
    parsed = compute_once(messages.withColumn("line", decode_utf8("value")), [*place, "line"], "_obj", J.parse_json_object("line"))
    id_member, name = J.member(F.col("_obj"), "id"), J.member(F.col("_obj"), "name")
    digits = F.when((J.is_json_string(id_member) | J.is_json_integer(id_member)) & J.as_text(id_member).rlike(r"^[0-9]+\z"), J.as_text(id_member).try_cast("int"))
    reason = (F.when(F.col("_obj").isNull(), F.lit("malformed json")).when(digits.isNull(), F.lit("bad id"))
              .when(~J.is_json_string(name), F.lit("bad name")))
    return parsed.select(*place, "line", digits.alias("id"), J.as_text(name).alias("name"), reason.alias("reason"))


def sync_students(table: DataFrame, messages: DataFrame) -> DataFrame:
    """The student table with the newest name that the messages give for each id; ids without a row get one.

    Rows that share an id all take the name.  Repeated messages change nothing,
    nor does a second run over the result.
    """
    newest = F.max(F.struct("timestamp", "partition", "offset", "name"))
    latest = (read_student_updates(messages).where("reason IS NULL").groupBy(F.col("id").alias("new_id"))
              .agg(newest.getField("name").alias("new_name")))
    return table.join(latest, F.col("id") == F.col("new_id"), "full").select(
        F.coalesce("id", "new_id").alias("id"), F.coalesce("new_name", "name").alias("name"), "gender", "age")
