"""Consumer offsets over a message log: where to resume, what a batch covered, what to commit.

A stored offset is the next offset to read.  The log's retained range per
partition comes from the log itself (least and greatest offset present), and
the offset store holds one row per (group, topic, partition).  Both are small
(one row per partition), so joins against them broadcast with a bound that
does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


PARTITION_KEYS = ["topic", "partition"]


def partition_bounds(log: DataFrame) -> DataFrame:
    """Per (topic, partition): least and greatest offset present."""
    return log.groupBy(*PARTITION_KEYS).agg(F.min("offset").alias("first_offset"),
                                            F.max("offset").alias("last_offset"))


def start_offsets(log: DataFrame, offset_store: DataFrame, group_id: str,
                  reset_policy: str = "earliest") -> DataFrame:
    """Per (topic, partition) of the log: the offset to start reading at for a consumer group.

    A stored offset below the earliest retained one is raised to it.  A
    partition with no stored offset starts at its first offset under
    `earliest` and after its last under `latest`.
    """
    if reset_policy not in ("earliest", "latest"):
        raise ValueError(f"reset_policy must be 'earliest' or 'latest', not {reset_policy!r}")
    stored = (offset_store.where(F.col("group_id") == group_id)
              .groupBy(*PARTITION_KEYS).agg(F.max("next_offset").alias("stored")))
    bounds = partition_bounds(log)
    no_stored = F.col("first_offset") if reset_policy == "earliest" else F.col("last_offset") + 1
    return (bounds.join(F.broadcast(stored), PARTITION_KEYS, "left")
            .select(*PARTITION_KEYS,
                    F.when(F.col("stored").isNull(), no_stored)
                    .otherwise(F.greatest("stored", "first_offset")).alias("start_offset")))


def resume_from_offsets(log: DataFrame, offset_store: DataFrame, group_id: str,
                        reset_policy: str = "earliest") -> DataFrame:
    """Log rows at or after their partition's start offset for the group (repeats included).

    Raising a stale offset to the earliest retained one never changes which
    rows qualify (every present row is at or after the earliest), so the
    filter needs only the stored offset: rows at or after it, or every row
    of a partition with none under `earliest` and none under `latest`.  The
    log is scanned once, joined to one broadcast row per stored partition.
    """
    if reset_policy not in ("earliest", "latest"):
        raise ValueError(f"reset_policy must be 'earliest' or 'latest', not {reset_policy!r}")
    stored = (offset_store.where(F.col("group_id") == group_id)
              .groupBy(*PARTITION_KEYS).agg(F.max("next_offset").alias("_stored")))
    without = F.lit(reset_policy == "earliest")
    return (log.join(F.broadcast(stored), PARTITION_KEYS, "left")
            .where(F.when(F.col("_stored").isNull(), without).otherwise(F.col("offset") >= F.col("_stored")))
            .drop("_stored"))


def batch_offset_ranges(batch: DataFrame) -> DataFrame:
    """Per (topic, partition) in a batch: first offset, exclusive end offset and distinct offsets.

    `offset` repeats the exclusive end: the position a consumer commits after the batch.
    """
    ranges = (batch.groupBy(*PARTITION_KEYS)
              .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
                   F.count_distinct("offset").alias("messages")))
    return ranges.select(*PARTITION_KEYS, F.col("until_offset").alias("offset"),
                         "from_offset", "until_offset", "messages")


def commit_offsets(offset_store: DataFrame, batch: DataFrame, group_id: str, committed_at) -> DataFrame:
    """The offset store after committing a batch for a group: one row per (group, topic, partition).

    Partitions in the batch get next_offset = greatest offset + 1 and the
    commit time; other rows stay as they were.
    """
    new = (batch.groupBy(*PARTITION_KEYS).agg((F.max("offset") + 1).alias("next_offset"))
           .select(F.lit(group_id).alias("group_id"), *PARTITION_KEYS, "next_offset",
                   F.lit(committed_at).cast("timestamp").alias("committed_at")))
    kept = offset_store.join(F.broadcast(new.select(*PARTITION_KEYS, F.lit(True).alias("_new"))),
                             PARTITION_KEYS, "left")
    kept = kept.where(~((F.col("group_id") == group_id) & F.coalesce(F.col("_new"), F.lit(False)))).drop("_new")
    return kept.select("group_id", *PARTITION_KEYS, "next_offset", "committed_at").unionByName(new)


# Offsets per ordering group when scanning for gaps, as a power of two: a hot log
# partition is cut into blocks of 2**20 offsets, so no single task sorts a whole partition.
GAP_BLOCK_BITS = 20


def offset_gaps(log: DataFrame, block_bits: int = GAP_BLOCK_BITS) -> DataFrame:
    """Runs of missing offsets between consecutive present offsets of each partition.

    Offsets are grouped into fixed blocks per (topic, partition).  Inside a
    block, `lead` over the sorted offsets finds gaps (repeated rows give a
    successor equal to the offset, which is no gap).  Gaps that cross block
    edges are found from one (min, max) row per block, made from the same
    shuffled rows.  Every sort is bounded by the block size, however hot the
    partition.  `offset` repeats the first
    missing offset of the run.
    """
    rows = log.select(*PARTITION_KEYS, "offset").withColumn("_block", F.shiftright("offset", block_bits))
    rows = rows.repartition(*PARTITION_KEYS, "_block")
    within = (rows.withColumn("_next", F.lead("offset").over(
        Window.partitionBy(*PARTITION_KEYS, "_block").orderBy("offset")))
        .select(*PARTITION_KEYS, F.col("offset").alias("_a"), F.col("_next").alias("_b")))
    blocks = rows.groupBy(*PARTITION_KEYS, "_block").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    across = (blocks.withColumn("_b", F.lead("_lo").over(Window.partitionBy(*PARTITION_KEYS).orderBy("_block")))
              .select(*PARTITION_KEYS, F.col("_hi").alias("_a"), "_b"))
    gaps = within.unionByName(across).where(F.col("_b") > F.col("_a") + 1)
    return gaps.select(*PARTITION_KEYS, (F.col("_a") + 1).alias("offset"),
                       (F.col("_a") + 1).alias("gap_start"), (F.col("_b") - 1).alias("gap_end"),
                       (F.col("_b") - F.col("_a") - 1).alias("missing"))


def _unread_from(log: DataFrame, positions: DataFrame, block_bits: int) -> DataFrame:
    """`topic, partition, offset, unread`: how many distinct offsets the log has at or after each of the positions.

    The positions are sorted in among the offsets, so any number of them costs
    one running count.  It runs within blocks of offsets; the lowest row of each
    block carries the block's whole count to the blocks before it.
    """
    block = F.shiftright("offset", block_bits).alias("_block")
    rows = (log.select(*PARTITION_KEYS, "offset", F.lit(1).alias("_in_log"), F.lit(0).alias("_asked"))
            .union(positions.select(*PARTITION_KEYS, "offset", F.lit(0), F.lit(1)))
            .select("*", block).repartition(*PARTITION_KEYS, "_block")
            .groupBy(*PARTITION_KEYS, "_block", "offset").agg(F.max("_in_log").alias("_in_log"), F.max("_asked").alias("_asked")))
    falling = Window.partitionBy(*PARTITION_KEYS, "_block").orderBy(F.desc("offset"))
    counted = (rows.withColumn("_above", F.sum("_in_log").over(falling)).withColumn("_lowest", F.lead("offset").over(falling).isNull())
               .where((F.col("_asked") == 1) | F.col("_lowest")))
    later = Window.partitionBy(*PARTITION_KEYS).orderBy(F.desc("_block")).rangeBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum(F.when(F.col("_lowest"), F.col("_above"))).over(later), F.lit(0))
    return counted.withColumn("unread", F.col("_above") + carried).where("_asked = 1").select(*PARTITION_KEYS, "offset", "unread")


def consumer_lag(log: DataFrame, offset_store: DataFrame, block_bits: int = GAP_BLOCK_BITS) -> DataFrame:
    """How far each consumer group is behind in every partition of the topics that it reads, and what state its offset is in.

    A group reads a topic if it has stored an offset for any partition of it.
    `unread` counts the distinct offsets from the stored one on, or all where
    none is stored.  Partitions that only the store knows are listed too.
    """
    stored = offset_store.groupBy("group_id", *PARTITION_KEYS).agg(F.max("next_offset").alias("next_offset"))
    bounds = partition_bounds(log).select(*PARTITION_KEYS, "first_offset", (F.col("last_offset") + 1).alias("end_offset"))
    # One row per group and partition: as many as the groups have positions to keep.
    read = stored.select("group_id", "topic").distinct().join(bounds.select(*PARTITION_KEYS), "topic").select("group_id", *PARTITION_KEYS)
    lag = (read.union(stored.select("group_id", *PARTITION_KEYS)).distinct()
           .join(stored, ["group_id", *PARTITION_KEYS], "left").join(bounds, PARTITION_KEYS, "left")
           .withColumn("offset", F.coalesce("next_offset", "first_offset")))
    unread = _unread_from(log, lag.select(*PARTITION_KEYS, "offset").distinct(), block_bits)
    state = (F.when(F.col("next_offset").isNull(), "never committed").when(F.col("first_offset").isNull(), "no log")
             .when(F.col("next_offset") < F.col("first_offset"), "stale").when(F.col("next_offset") > F.col("end_offset"), "past end")
             .when(F.col("next_offset") == F.col("end_offset"), "caught up").otherwise("behind"))
    return lag.join(unread, [*PARTITION_KEYS, "offset"]).select(
        "group_id", *PARTITION_KEYS, "next_offset", "first_offset", "end_offset", "unread", state.alias("state"))
