"""Where subscribers stay and how they move: unbroken runs of records in one cell.

Ordering all records of a subscriber at once would sort a busy one in a single
task.  Records are ordered within short blocks of time instead.  A block's runs
end where the next one begins, but for the last, and begin with a move, but for
the first.  Only these two, at most, of each block are ordered per subscriber to
see what they join on to; all others stay in their block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigflow.functions.time import MICROS_PER_MINUTE, utc_date

CELL = ["tac", "eci"]
_ORDER = ["t", "topic", "partition", "offset"]


def cell_stays(events: DataFrame, block_minutes: int = 10) -> DataFrame:
    """One row per stay: `msisdn, tac, eci, entered, left, from_tac, from_eci`.

    A subscriber's records are taken in order of event time, then topic,
    partition and offset.  A stay lasts from the first record in a cell to the
    next one in another cell (`left`, null for the last stay).  `from_tac` and
    `from_eci` name the cell before, null for the first stay.  Records without a
    subscriber are left out; repeated rows change nothing.
    """
    block = F.floor(F.col("t") / F.lit(block_minutes * MICROS_PER_MINUTE))
    records = (events.where(F.col("msisdn") != "")
               .select("msisdn", F.unix_micros("event_time").alias("t"), "topic", "partition", "offset", F.struct(*CELL).alias("cell"))
               .withColumn("block", block))
    in_block = Window.partitionBy("msisdn", "block").orderBy(*_ORDER)
    runs = (records.withColumn("before", F.lag("cell").over(in_block))
            .where(F.col("before").isNull() | (F.col("before") != F.col("cell")))
            .withColumn("after", F.lead("t").over(in_block)))

    # Runs at an edge of their block share a key per subscriber; others keep the block's.
    inner = F.when(F.col("before").isNotNull() & F.col("after").isNotNull(), F.col("block"))
    edges = Window.partitionBy("msisdn", "inner")
    onward = edges.orderBy(*_ORDER)
    backward = edges.orderBy(*(F.desc(c) for c in _ORDER)).rowsBetween(Window.unboundedPreceding, -1)
    joined = runs.withColumn("inner", inner).withColumn("before", F.coalesce("before", F.lag("cell").over(onward)))
    enters = F.col("before").isNull() | (F.col("before") != F.col("cell"))
    # The next move that a run's block shows: into the run, or out of it where it only goes on from the block before.
    joined = joined.withColumn("enters", enters).withColumn("moved", F.when(F.col("enters"), F.col("t")).otherwise(F.col("after")))
    left = F.coalesce("after", F.last("moved", ignorenulls=True).over(backward))
    return joined.withColumn("left", left).where("enters").select(
        "msisdn", "cell.*", F.timestamp_micros("t").alias("entered"), F.timestamp_micros("left").alias("left"),
        F.col("before.tac").alias("from_tac"), F.col("before.eci").alias("from_eci"))


def dwell_per_cell(stays: DataFrame) -> DataFrame:
    """Per subscriber, UTC day on which stays began, and cell: the stays and their total length in milliseconds.

    `dwell_ms` is null where no stay of the row has ended.
    """
    length = F.unix_millis("left") - F.unix_millis("entered")
    return (stays.groupBy("msisdn", utc_date("entered").alias("day"), *CELL)
            .agg(F.count(F.lit(1)).alias("stays"), F.sum(length).alias("dwell_ms")))


def cell_neighbours(stays: DataFrame) -> DataFrame:
    """Per ordered pair of cells with a move from the first to the second: moves, subscribers who made them, and moves back."""
    pair = ["from_tac", "from_eci", "to_tac", "to_eci"]
    moves = (stays.where(F.col("from_tac").isNotNull())
             .groupBy("from_tac", "from_eci", F.col("tac").alias("to_tac"), F.col("eci").alias("to_eci"))
             .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("msisdn").alias("subscribers")))
    # Moves one way are the moves back of the pair's mirror image.
    back = moves.select(*(F.col(a).alias(b) for a, b in zip(pair, pair[2:] + pair[:2])), F.col("moves").alias("moves_back"))
    return moves.join(back, pair, "left").select(*pair, "moves", "subscribers", F.coalesce("moves_back", F.lit(0)).alias("moves_back"))
