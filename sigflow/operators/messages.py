"""Message-log housekeeping: decoding, per-topic counts, repeat measurement and de-duplication."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigflow.functions.text import decode_utf8
from sigflow.functions.time import floor_to


def union_logs(*logs: DataFrame) -> DataFrame:
    """Stack message logs with the same columns (by name)."""
    return reduce(lambda a, b: a.unionByName(b), logs)


def decode_messages(log: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid bytes as U+FFFD), with topic and position."""
    return log.select("topic", "partition", "offset",
                      decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


def topic_values(log: DataFrame) -> DataFrame:
    """Topic and decoded value of every message with a value, keys dropped (the archive's content)."""
    return log.where(F.col("value").isNotNull()).select("topic", decode_utf8("value").alias("value"))


def message_counts(log: DataFrame) -> DataFrame:
    """Per topic: messages, those with a value, and whether the topic is empty (to gate writes)."""
    return (log.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"), F.count("value").alias("with_value"))
            .withColumn("is_empty", F.col("messages") == 0))


def _payload_digest(key: str, value: str) -> Column:
    """32 bytes that stand for a key and value; the length of the key keeps the two apart, and null differs from empty."""
    parts = [F.coalesce(F.length(key), F.lit(-1)).cast("string").cast("binary"),
             F.when(F.col(value).isNull(), F.lit("/")).otherwise(F.lit(":")).cast("binary"),
             F.coalesce(F.col(key), F.lit(b"")), F.coalesce(F.col(value), F.lit(b""))]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def duplicate_report(log: DataFrame) -> DataFrame:
    """Per topic: rows, distinct positions, distinct payloads among them, repeated rows, redeliveries.

    Rows at the same (topic, partition, offset) are copies, so the distinct
    payloads of the positions are the distinct (key, value) pairs of the rows.
    The log is read once; positions and 32-byte digests of the payloads are
    shuffled, not the messages.
    """
    rows = log.select("topic", F.struct("partition", "offset").alias("_position"), _payload_digest("key", "value").alias("_payload"))
    return (rows.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_position").alias("positions"),
                 F.count_distinct("_payload").alias("payloads"))
            .select("*", (F.col("rows") - F.col("positions")).alias("repeated_rows"),
                    (F.col("positions") - F.col("payloads")).alias("redelivered")))


def dedup_messages(log: DataFrame) -> DataFrame:
    """One row per distinct (topic, key, value): the copy at the least (partition, offset).

    Both numbers make one decimal, as the least of plain numbers is kept in hash
    tables: repeats collapse before the shuffle, and no message is ever sorted.
    """
    position = F.col("partition").cast("decimal(10,0)") * F.lit(Decimal(10 ** 19)) + F.col("offset").cast("decimal(19,0)")
    first = [F.min_by(name, position).alias(name) for name in ("partition", "offset", "timestamp")]
    return log.groupBy("topic", "key", "value").agg(*first).select("topic", "partition", "offset", "timestamp", "key", "value")


def window_counts(log: DataFrame, seconds: int = 60) -> DataFrame:
    """Per epoch-aligned window of arrival time: messages and distinct non-null keys."""
    return (log.groupBy(floor_to("timestamp", seconds * 1_000_000).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("key").alias("subscribers")))
