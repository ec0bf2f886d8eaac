"""Activity sessions per subscriber: records by event time with no gap above a limit.

A plain window over each subscriber would sort the hot subscriber (a tenth of
all records) in one task.  Time is cut into blocks no longer than the limit
instead, so the records of one subscriber and block always belong together:

1. Each (subscriber, block) becomes one row (start, end, records), combined
   before the shuffle.
2. Ordered by time, such a row opens a session if the gap from the previous
   one's end is above the limit.  This ordering is bounded by the time covered,
   not by the number of records.
3. A running count of openings numbers the sessions; summing blocks per number
   gives the sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def subscriber_sessions(events: DataFrame, gap_minutes: int = 30, block_minutes: int | None = None) -> DataFrame:
    """One row per session: msisdn, session_start, session_end (event times) and records.

    Blocks are as long as the gap unless `block_minutes` gives a shorter length.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    block = (block_minutes or gap_minutes) * MICROS_PER_MINUTE
    if block > gap:
        raise ValueError("a block must not be longer than the gap")
    blocks = (events.where(F.col("msisdn") != "")
              .select("msisdn", F.unix_micros("event_time").alias("t"))
              .groupBy("msisdn", F.floor(F.col("t") / F.lit(block)).alias("blk"))
              .agg(F.min("t").alias("lo"), F.max("t").alias("hi"), F.count(F.lit(1)).alias("records")))
    in_time = Window.partitionBy("msisdn").orderBy("blk")
    prev_hi = F.lag("hi").over(in_time)
    opens = (prev_hi.isNull() | (F.col("lo") - prev_hi > gap)).cast("int")
    numbered = blocks.withColumn("_opens", opens).withColumn(
        "session", F.sum("_opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("msisdn", "session")
            .agg(F.min("lo").alias("_s"), F.max("hi").alias("_e"), F.sum("records").alias("records"))
            .select("msisdn", F.timestamp_micros("_s").alias("session_start"),
                    F.timestamp_micros("_e").alias("session_end"), "records"))


def cell_changes(events: DataFrame, block_minutes: int = 60) -> DataFrame:
    """Per subscriber and UTC day of event time: records and the number of cell changes between
    consecutive records (ordered by event time, then partition and offset).

    Records are ordered only within (subscriber, block), where a window counts
    the changes inside the block.  One summary row per block keeps its first
    and last cell; a window over those rows adds a change wherever a block
    starts in another cell than the previous block of the same day ended in.
    The records are shuffled once and never joined back.
    """
    if (24 * 60) % block_minutes:
        raise ValueError("block_minutes must divide a day")
    block = block_minutes * MICROS_PER_MINUTE
    order = ["t", "partition", "offset"]
    rec = (events.where(F.col("msisdn") != "")
           .select("msisdn", F.unix_micros("event_time").alias("t"), "partition", "offset",
                   F.struct("tac", "eci").alias("cell"))
           .withColumn("blk", F.floor(F.col("t") / F.lit(block))))
    prev = F.lag("cell").over(Window.partitionBy("msisdn", "blk").orderBy(*order))
    rec = rec.withColumn("_changed", (prev.isNotNull() & (prev != F.col("cell"))).cast("long"))
    blocks = (rec.groupBy("msisdn", "blk")
              .agg(F.count(F.lit(1)).alias("records"), F.sum("_changed").alias("inner"),
                   F.min(F.struct(*order, "cell")).alias("_first"), F.max(F.struct(*order, "cell")).alias("_last"))
              .withColumn("day", F.floor(F.col("blk") * F.lit(block_minutes) / F.lit(24 * 60))))
    before = F.lag("_last.cell").over(Window.partitionBy("msisdn", "day").orderBy("blk"))
    blocks = blocks.withColumn("edge", (before.isNotNull() & (before != F.col("_first.cell"))).cast("long"))
    return (blocks.groupBy("msisdn", "day")
            .agg(F.sum("records").alias("records"), (F.sum("inner") + F.sum("edge")).alias("cell_changes"))
            .select("msisdn", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "records",
                    "cell_changes"))
