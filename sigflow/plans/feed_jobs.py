"""Jobs over delimited feeds whose separator and schema are given at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigflow.functions.text import decode_utf8
from sigflow.operators.fields import Feed, load_feeds, reject_feed_lines
from sigflow.sources.tables import read_table

_FEED_FIELDS_SQL = """
WITH lines AS (
  SELECT 'students' AS feed, value, string_split(value, ' ') AS f, 4 AS width, [1, 4] AS numbers FROM student_lines
  UNION ALL
  SELECT 'people', decode(value), string_split(decode(value), ','), 4, [3] FROM message_log WHERE topic = 'people_feed'
), trimmed AS (
  SELECT feed, value, width, numbers, list_transform(f, lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS f FROM lines
), judged AS (
  SELECT *, list_filter(numbers, lambda i: NOT coalesce(regexp_full_match(f[i], '[+-]?[0-9]+') AND TRY_CAST(f[i] AS INTEGER) IS NOT NULL, false)) AS bad
  FROM trimmed
)
"""

SCHEMA_DRIVEN_LOAD_SQL = _FEED_FIELDS_SQL + """
SELECT feed, CASE WHEN feed = 'students' THEN CAST(f[1] AS INTEGER) END AS id, CASE WHEN feed = 'students' THEN f[2] ELSE f[1] END AS name,
       CASE WHEN feed = 'people' THEN f[2] END AS phone, CASE WHEN feed = 'students' THEN f[3] END AS gender,
       CASE WHEN feed = 'people' THEN f[4] END AS sex, CAST(f[numbers[-1]] AS INTEGER) AS age
FROM judged WHERE value IS NOT NULL AND len(f) >= width AND len(bad) = 0
"""

SCHEMA_DRIVEN_REJECTS_SQL = _FEED_FIELDS_SQL + """
SELECT feed, value, CASE WHEN value IS NULL THEN 'null line' WHEN len(f) < width THEN 'too few fields'
                         WHEN bad[1] = 1 THEN 'id is not int' ELSE 'age is not int' END AS reason
FROM judged WHERE value IS NULL OR len(f) < width OR len(bad) > 0
"""


def _feeds(spark: SparkSession, tables_dir: str) -> list[Feed]:
    people = read_table(spark, tables_dir, "message_log").where("topic = 'people_feed'").select(decode_utf8("value").alias("value"))
    return [Feed("students", read_table(spark, tables_dir, "student_lines"), " ", "id int, name string, gender string, age int"),
            Feed("people", people, ",", "name string, phone string, age int, sex string")]


def schema_driven_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student lines and people messages as typed rows, each feed by its own separator and schema."""
    return load_feeds(_feeds(spark, tables_dir)).select("feed", "id", "name", "phone", "gender", "sex", "age")


def schema_driven_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of both feeds that don't fit their schema, with the reason."""
    return reject_feed_lines(_feeds(spark, tables_dir))
