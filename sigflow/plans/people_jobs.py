"""Jobs over people messages: parsing, quarantine and the phone/age filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigflow.operators import offsets, people
from sigflow.sources.tables import read_table

_PEOPLE_SPLIT_SQL = """
WITH raw AS (
  SELECT topic, "partition", "offset", decode(value) AS line FROM message_log WHERE topic = 'people_feed'
), f AS (
  SELECT *, CASE WHEN line IS NULL THEN [] ELSE string_split(line, ',') END AS p FROM raw
), typed AS (
  SELECT *, p[1] AS name, p[2] AS phone,
         CASE WHEN regexp_full_match(trim(p[3], E' \\t\\n\\r\\x0B\\x0C'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(p[3], E' \\t\\n\\r\\x0B\\x0C') AS INTEGER) END AS age,
         p[4] AS sex, len(p) AS n
  FROM f
)
"""

PEOPLE_FILTER_TOPIC_FILES_SQL = _PEOPLE_SPLIT_SQL + """
, s AS (SELECT topic, "partition", max(next_offset) AS stored FROM offset_store
        WHERE group_id = 'people_filter' GROUP BY ALL)
SELECT typed.topic, typed."partition", typed."offset",
       '[' || name || ',' || phone || ',' || CAST(age AS VARCHAR) || ']' AS value
FROM typed LEFT JOIN s ON typed.topic = s.topic AND typed."partition" = s."partition"
WHERE n >= 4 AND age IS NOT NULL AND contains(phone, '183111') AND age BETWEEN 20 AND 30
  AND (s.stored IS NULL OR typed."offset" >= s.stored)
"""

PEOPLE_PARSE_SQL = _PEOPLE_SPLIT_SQL + """
SELECT "partition", "offset", name, phone, age, sex FROM typed WHERE n >= 4 AND age IS NOT NULL
"""

PEOPLE_QUARANTINE_SQL = _PEOPLE_SPLIT_SQL + """
SELECT "partition", "offset", line AS value, CASE WHEN n < 4 THEN 'too few fields' ELSE 'bad age' END AS reason
FROM typed WHERE n < 4 OR age IS NULL
"""

PEOPLE_FILTER_SQL = _PEOPLE_SPLIT_SQL + """
SELECT name, phone, age, '[' || name || ',' || phone || ',' || CAST(age AS VARCHAR) || ']' AS value
FROM typed WHERE n >= 4 AND age IS NOT NULL AND contains(phone, '183111') AND age BETWEEN 20 AND 30
"""


def _people_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "message_log")
    return log.where(F.col("topic") == people.PEOPLE_TOPIC)


def people_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-delimited people messages as typed records."""
    return people.parse_people(_people_messages(spark, tables_dir))


def people_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People messages that cannot be parsed, with the reason."""
    return people.people_quarantine(_people_messages(spark, tables_dir))


def people_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept people as `[name,phone,age]` lines, with the three fields alongside."""
    parsed = people.parse_people(_people_messages(spark, tables_dir), keep=[])
    return people.people_lines(people.filter_people(parsed))


def people_filter_topic_files(spark: SparkSession, tables_dir: str, group_id: str = "people_filter",
                              reset_policy: str = "earliest") -> DataFrame:
    """Kept people lines read from the group's stored offsets, with topic and position."""
    log = _people_messages(spark, tables_dir)
    resumed = offsets.resume_from_offsets(log, read_table(spark, tables_dir, "offset_store"),
                                          group_id, reset_policy)
    parsed = people.parse_people(resumed, keep=["topic", "partition", "offset"])
    return people.people_lines(people.filter_people(parsed), keep=["topic", "partition", "offset"])
