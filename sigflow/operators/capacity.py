"""How busy access points and cells are over time: records open at once, and silences.

Both reports order events in time.  That is done within blocks of time, and what
crosses an edge between blocks is carried by one or two rows for each block, so
a busy access point or cell is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigflow.functions.time import MICROS_PER_MINUTE

POSITION = ["topic", "partition", "offset"]
_DAY_MS = 24 * 60 * 60 * 1000


def apn_peak_load(events: DataFrame, block_minutes: int = 10) -> DataFrame:
    """Per lower-cased access point name and UTC day: records `started`, the most open at one of their starts, and the first such start.

    `events` needs `event_time` and `end_time` and the log position, at which
    repeated rows count once.  A record is open from its start to its end, both
    included; records without an end, or with one before the start, are left out.
    """
    if (24 * 60) % block_minutes:
        raise ValueError("block_minutes must divide a day")
    start, end = F.unix_millis("event_time"), F.unix_millis("end_time")
    records = (events.where(F.col("end_time") >= F.col("event_time"))
               .select(*POSITION, F.lower("apn").alias("apn"), start.alias("start"), end.alias("end")).distinct())
    opens, closes = ((F.col("start"), 1, 1), (F.col("end") + 1, -1, 0))
    steps = F.explode(F.array(*(F.struct(t.alias("t"), F.lit(step).alias("step"), F.lit(started).alias("started")) for t, step, started in (opens, closes))))
    steps = (records.select("apn", steps.alias("s")).select("apn", "s.*")
             .groupBy("apn", F.expr(f"t div {block_minutes * 60_000}").alias("block"), "t")
             .agg(F.sum("step").alias("step"), F.sum("started").alias("started")))

    # Within a block, records open more than at its beginning; then one row a block, with what it hands on.
    in_block = Window.partitionBy("apn", "block").orderBy("t")
    peak = F.max(F.when(F.col("started") > 0, F.struct("open", (-F.col("t")).alias("at"))))
    blocks = (steps.withColumn("open", F.sum("step").over(in_block)).groupBy("apn", "block")
              .agg(F.sum("step").alias("step"), F.sum("started").alias("started"), peak.alias("peak")))
    before = Window.partitionBy("apn").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    peaks = blocks.withColumn("open", F.coalesce(F.sum("step").over(before), F.lit(0)) + F.col("peak.open")).where("started > 0")
    return (peaks.groupBy("apn", F.expr(f"block div {24 * 60 // block_minutes}").alias("day"))
            .agg(F.sum("started").alias("started"), F.max(F.struct("open", "peak.at")).alias("peak"))
            .select("apn", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "started", F.col("peak.open").alias("peak_open"),
                    F.timestamp_millis(-F.col("peak.at")).alias("peak_at")))


def cell_silences(signals: DataFrame, log_span: DataFrame, times: float = 5, block_minutes: int = 60) -> DataFrame:
    """Gaps between a cell's arrivals that are longer than `times` the gap its traffic leads one to expect.

    The expected gap is the log's length over the cell's records.  A cell's last
    gap reaches to the end of the log; if it is reported, `silent_until` is null.
    `signals` needs the log position, at which repeated rows count once, and
    `log_span` one row with the log's `first_arrival` and `last_arrival`.
    """
    cell = ["tac", "eci"]
    arrivals = signals.select(*POSITION, *cell, F.unix_micros("timestamp").alias("t")).distinct()
    span = F.unix_micros("last_arrival") - F.unix_micros("first_arrival")
    expected = (arrivals.groupBy(*cell).agg(F.count(F.lit(1)).alias("records")).join(F.broadcast(log_span))
                .select(*cell, F.unix_micros("last_arrival").alias("end"), (span / 1e6 / F.col("records")).alias("expected_gap_s")))
    timed = (arrivals.select(*cell, "t").join(expected, cell)
             .withColumn("block", F.floor(F.col("t") / F.lit(block_minutes * MICROS_PER_MINUTE))))

    long = (F.col("until") - F.col("t")) / 1e6 > times * F.col("expected_gap_s")
    in_block = Window.partitionBy(*cell, "block").orderBy("t")
    # Of a block, only long gaps and its first and last arrival go on; these two meet those of other blocks.
    edge = F.col("before").isNull() | F.col("until").isNull()
    kept = (timed.withColumn("before", F.lag("t").over(in_block)).withColumn("until", F.lead("t").over(in_block))
            .where(edge | long).withColumn("inner", F.when(~edge, F.col("block"))))
    across = Window.partitionBy(*cell, "inner").orderBy("t", F.col("until").isNull())
    gaps = kept.withColumn("back", F.coalesce("until", F.lead("t").over(across))).withColumn("until", F.coalesce("back", "end")).where(long)
    return gaps.select(*cell, F.timestamp_micros("t").alias("silent_from"), F.timestamp_micros("back").alias("silent_until"),
                       ((F.col("until") - F.col("t")) / 1e6).alias("gap_s"), "expected_gap_s")
