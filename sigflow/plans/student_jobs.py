"""Jobs over the student table, student lines and student messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigflow.operators import students
from sigflow.sources.tables import read_table

STUDENT_LOAD_SQL = r"""
WITH f AS (
  SELECT regexp_split_to_array(regexp_replace(value, '^\s+|\s+$', '', 'g'), '\s+') AS f FROM student_lines
)
SELECT id, name, gender, age FROM student_table
UNION ALL
SELECT TRY_CAST(f[1] AS INTEGER), f[2], f[3], TRY_CAST(f[4] AS INTEGER) FROM f
WHERE len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
"""

STUDENT_MESSAGES_SQL = """
WITH m AS (SELECT decode(key) AS key, decode(value) AS v FROM message_log WHERE topic = 'student_info'),
o AS (SELECT key, json_extract_string(v, '$.id') AS id, json_extract_string(v, '$.name') AS name
      FROM m WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT')
SELECT key, id, name, 'student:' || id || ': ' || name || '!' AS label FROM o
"""

STUDENT_JSON_ENCODE_SQL = """
SELECT 'student' AS key,
       CASE WHEN id IS NOT NULL AND name IS NOT NULL
              THEN '{"id":' || to_json(CAST(id AS VARCHAR)) || ',"name":' || to_json(name) || '}'
            WHEN id IS NOT NULL THEN '{"id":' || to_json(CAST(id AS VARCHAR)) || '}'
            WHEN name IS NOT NULL THEN '{"name":' || to_json(name) || '}'
            ELSE '{}' END AS value
FROM student_table
"""

STUDENT_RAW_LABELS_SQL = """
SELECT 'student:' || decode(value) || '!' AS label FROM message_log
WHERE topic = 'student_info' AND value IS NOT NULL
"""

_STUDENT_UPDATES_SQL = """
WITH m AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS line FROM message_log WHERE topic = 'student_info'
), o AS (SELECT *, CASE WHEN line IS NOT NULL AND json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj FROM m),
u AS (
  SELECT *, json_extract_string(obj, '$.name') AS name,
         CASE WHEN json_type(obj, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND regexp_full_match(json_extract_string(obj, '$.id'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(obj, '$.id') AS INTEGER) END AS id
  FROM o
), updates AS (
  SELECT *, CASE WHEN obj IS NULL THEN 'malformed json' WHEN id IS NULL THEN 'bad id'
                 WHEN json_type(obj, '$.name') IS DISTINCT FROM 'VARCHAR' THEN 'bad name' END AS reason
  FROM u
)
"""

STUDENT_SYNC_SQL = _STUDENT_UPDATES_SQL + """
, latest AS (SELECT id, arg_max(name, ("timestamp", "partition", "offset")) AS name FROM updates WHERE reason IS NULL GROUP BY id)
SELECT coalesce(t.id, l.id) AS id, coalesce(l.name, t.name) AS name, t.gender, t.age FROM student_table t FULL JOIN latest l ON t.id = l.id
"""

STUDENT_SYNC_REJECTS_SQL = _STUDENT_UPDATES_SQL + """
SELECT "partition", "offset", line AS value, reason FROM updates WHERE reason IS NOT NULL
"""


def _student_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "message_log")
    return log.where(F.col("topic") == students.STUDENT_TOPIC)


def student_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student table's contents after appending the good student lines."""
    return students.append_students(read_table(spark, tables_dir, "student_table"),
                                    read_table(spark, tables_dir, "student_lines"))


def student_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed JSON student messages decoded and labelled."""
    return students.student_messages(_student_messages(spark, tables_dir))


def student_raw_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw student message value labelled as student:<value>!."""
    return students.raw_labels(_student_messages(spark, tables_dir))


def student_json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student row as a keyed JSON message."""
    return students.encode_students(read_table(spark, tables_dir, "student_table"))


def student_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student table brought up to date with the newest name of each id in the student messages."""
    return students.sync_students(read_table(spark, tables_dir, "student_table"), _student_messages(spark, tables_dir))


def student_sync_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student messages that cannot update the table, with the reason."""
    rejected = students.read_student_updates(_student_messages(spark, tables_dir)).where("reason IS NOT NULL")
    return rejected.select("partition", "offset", F.col("line").alias("value"), "reason")
