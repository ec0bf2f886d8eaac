"""Jobs over the message logs: decoding, counts, repeats, de-duplication and consumer offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigflow.functions.text import is_blank
from sigflow.operators import messages, offsets
from sigflow.sources.tables import read_table

DEFAULT_OUTPUT_TOPIC = "cepUserPhone"

MESSAGE_COUNTS_SQL = """
SELECT topic, count(*) AS messages, count(value) AS with_value, count(*) = 0 AS is_empty
FROM (SELECT topic, value FROM signal_log UNION ALL SELECT topic, value FROM message_log)
GROUP BY topic
"""

DUPLICATE_MESSAGE_REPORT_SQL = """
WITH logs AS (SELECT * FROM signal_log UNION ALL SELECT * FROM message_log),
pos AS (SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value, count(*) AS n
        FROM logs GROUP BY ALL),
per_topic AS (
  SELECT topic, sum(n) AS rows, count(*) AS positions,
         count(DISTINCT (coalesce(hex(key), '~null'), coalesce(hex(value), '~null'))) AS payloads
  FROM pos GROUP BY topic)
SELECT topic, rows::BIGINT AS rows, positions, payloads,
       (rows - positions)::BIGINT AS repeated_rows, positions - payloads AS redelivered
FROM per_topic
"""

SIGNAL_DEDUP_SQL = """
SELECT topic, m.p AS "partition", m.o AS "offset", m.t AS "timestamp", key, value
FROM (SELECT topic, key, value, min({'p': "partition", 'o': "offset", 't': "timestamp"}) AS m
      FROM signal_log GROUP BY topic, key, value)
"""

BATCH_OFFSET_RANGES_SQL = """
SELECT topic, "partition", max("offset") + 1 AS "offset", min("offset") AS from_offset,
       max("offset") + 1 AS until_offset, count(DISTINCT "offset") AS messages
FROM (SELECT topic, "partition", "offset" FROM signal_log UNION ALL
      SELECT topic, "partition", "offset" FROM message_log)
GROUP BY topic, "partition"
"""

OFFSET_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM
             (SELECT topic, "partition", "offset" FROM signal_log UNION ALL
              SELECT topic, "partition", "offset" FROM message_log)),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM d)
SELECT topic, "partition", "offset" + 1 AS "offset", "offset" + 1 AS gap_start, nxt - 1 AS gap_end,
       nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

RESUME_FROM_OFFSETS_SQL = """
WITH b AS (SELECT topic, "partition", min("offset") AS first_o FROM signal_log GROUP BY ALL),
s AS (SELECT topic, "partition", max(next_offset) AS stored FROM offset_store
      WHERE group_id = 'cep_watch' GROUP BY ALL),
st AS (SELECT b.topic, b."partition",
              CASE WHEN s.stored IS NULL THEN b.first_o ELSE greatest(s.stored, b.first_o) END AS start_o
       FROM b LEFT JOIN s USING (topic, "partition"))
SELECT l.topic, l."partition", l."offset", l."timestamp"
FROM signal_log l JOIN st USING (topic, "partition") WHERE l."offset" >= st.start_o
"""

DECODE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value FROM message_log
"""

FILES_TO_TOPIC_SQL = r"""
SELECT 'cepUserPhone' AS topic, CAST(NULL AS BLOB) AS key, encode(value) AS value
FROM text_files WHERE regexp_matches(value, '[^\x00-\x20]')
"""

TOPIC_ARCHIVE_SQL = """
SELECT topic, decode(value) AS value FROM message_log WHERE value IS NOT NULL
"""

CONSUMER_LAG_SQL = """
WITH log AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (SELECT topic, "partition", "offset" FROM signal_log
                                                     UNION ALL SELECT topic, "partition", "offset" FROM message_log)
), bounds AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset FROM log GROUP BY ALL),
wanted AS (
  SELECT DISTINCT s.group_id, s.topic, b."partition" FROM offset_store s JOIN bounds b ON b.topic = s.topic
  UNION SELECT group_id, topic, "partition" FROM offset_store
)
SELECT w.group_id, w.topic, w."partition", s.next_offset, b.first_offset, b.end_offset,
       (SELECT count(*) FROM log l WHERE l.topic = w.topic AND l."partition" = w."partition"
                                     AND l."offset" >= coalesce(s.next_offset, l."offset")) AS unread,
       CASE WHEN s.next_offset IS NULL THEN 'never committed' WHEN b.first_offset IS NULL THEN 'no log'
            WHEN s.next_offset < b.first_offset THEN 'stale' WHEN s.next_offset > b.end_offset THEN 'past end'
            WHEN s.next_offset = b.end_offset THEN 'caught up' ELSE 'behind' END AS state
FROM wanted w LEFT JOIN (SELECT DISTINCT group_id, topic, "partition", next_offset FROM offset_store) s
       ON s.group_id = w.group_id AND s.topic = w.topic AND s."partition" = w."partition"
     LEFT JOIN bounds b ON b.topic = w.topic AND b."partition" = w."partition"
"""


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.union_logs(read_table(spark, tables_dir, "signal_log"),
                               read_table(spark, tables_dir, "message_log"))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message keys and values as UTF-8 text, with topic and position."""
    return messages.decode_messages(read_table(spark, tables_dir, "message_log"))


def message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: messages, messages with a value, and whether it is empty."""
    return messages.message_counts(_logs(spark, tables_dir))


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: rows, positions, payloads, repeated rows and redeliveries."""
    return messages.duplicate_report(_logs(spark, tables_dir))


def signal_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signalling log with each message once, at its earliest position."""
    return messages.dedup_messages(read_table(spark, tables_dir, "signal_log"))


def resume_from_offsets(spark: SparkSession, tables_dir: str, group_id: str = "cep_watch",
                        reset_policy: str = "earliest") -> DataFrame:
    """Signal log rows from the consumer group's stored offsets onward."""
    log = read_table(spark, tables_dir, "signal_log")
    store = read_table(spark, tables_dir, "offset_store")
    return (offsets.resume_from_offsets(log, store, group_id, reset_policy)
            .select("topic", "partition", "offset", "timestamp"))


def batch_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and partition of both logs: first offset, exclusive end offset, distinct offsets."""
    return offsets.batch_offset_ranges(_logs(spark, tables_dir))


def offset_commit(spark: SparkSession, tables_dir: str, group_id: str = "cep_watch",
                  committed_at=None) -> DataFrame:
    """The offset store after committing all of signal_log as one batch for the group."""
    store = read_table(spark, tables_dir, "offset_store")
    batch = read_table(spark, tables_dir, "signal_log")
    when = F.current_timestamp() if committed_at is None else committed_at
    return offsets.commit_offsets(store, batch, group_id, when)


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing offsets inside each partition of both logs."""
    return offsets.offset_gaps(_logs(spark, tables_dir))


def topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic and decoded value of every message with a value (the archive's content)."""
    return messages.topic_values(read_table(spark, tables_dir, "message_log"))


def files_to_topic(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_OUTPUT_TOPIC) -> DataFrame:
    """Every non-blank line as a message (topic, null key, UTF-8 value) ready for a Kafka sink."""
    lines = read_table(spark, tables_dir, "text_files")
    return (lines.where(~is_blank("value"))
            .select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                    # Spark strings are UTF-8 already: the cast hands over their bytes.
                    F.col("value").cast("binary").alias("value")))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition it reads: unread messages, and whether the stored offset can be used."""
    return offsets.consumer_lag(_logs(spark, tables_dir), read_table(spark, tables_dir, "offset_store"))
