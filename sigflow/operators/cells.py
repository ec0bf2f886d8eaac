"""Subscriber and cell activity reports over parsed signalling records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigflow.functions.time import hour_start, utc_date
from sigflow.operators.ranking import top_n

# Base-2 logarithm of the sketch's size: 4096 registers keep the usual error under 2%.
SKETCH_SIZE = 12


def _with_subscriber(events: DataFrame) -> DataFrame:
    return events.where(F.col("msisdn") != "")


def cell_hourly_activity(events: DataFrame) -> DataFrame:
    """Per cell (tac, eci) and UTC hour of the event start: records and distinct non-empty msisdn."""
    return (events.groupBy("tac", "eci", hour_start("event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(F.when(F.col("msisdn") != "", F.col("msisdn"))).alias("subscribers")))


def cell_distinct_subscribers(events: DataFrame) -> DataFrame:
    """Per cell and UTC day of the event start: exact distinct subscribers (empty msisdn skipped)."""
    return (_with_subscriber(events)
            .groupBy("tac", "eci", utc_date("event_time").alias("day"))
            .agg(F.count_distinct("msisdn").alias("subscribers")))


def cell_distinct_subscribers_approx(events: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Per cell and UTC day: HyperLogLog estimate of distinct subscribers.

    The sketch has a bounded size, so this runs as one partial and one final
    aggregate with no per-subscriber shuffle.  It starts as a list of the hashes
    met, which makes small counts exact.
    """
    return (_with_subscriber(events)
            .groupBy("tac", "eci", utc_date("event_time").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("msisdn", sketch_size)).cast("double").alias("subscribers_est")))


def apn_usage_daily(events: DataFrame) -> DataFrame:
    """Per lower-cased access point name and UTC day: records and distinct non-empty msisdn."""
    return (events.groupBy(F.lower("apn").alias("apn"), utc_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(F.when(F.col("msisdn") != "", F.col("msisdn"))).alias("subscribers")))


def subscriber_last_location(events: DataFrame) -> DataFrame:
    """Per msisdn: the latest event start and the cell and access point of that record.

    Ties on the start go to the greatest (partition, offset).  `max` over a
    struct is a plain aggregate with map-side combining, so a hot subscriber
    reduces to one row per task before the shuffle.
    """
    latest = F.max(F.struct("event_time", "partition", "offset", "tac", "eci", "apn")).alias("_last")
    return (_with_subscriber(events).groupBy("msisdn").agg(latest)
            .select("msisdn", "_last.event_time", "_last.tac", "_last.eci", "_last.apn"))


def top_subscribers(signals: DataFrame, n: int = 10) -> DataFrame:
    """The n subscribers with most records, with their share of all records that have a subscriber."""
    with_sub = _with_subscriber(signals)
    counts = with_sub.groupBy("msisdn").agg(F.count(F.lit(1)).alias("records"))
    # Summing the per-subscriber counts reuses their shuffle instead of scanning the log again.
    total = counts.agg(F.sum("records")).scalar()
    ranked = top_n(counts, n, [F.desc("records"), F.asc("msisdn")])
    return ranked.select("rank", "msisdn", "records", (F.col("records") / total).alias("share"))


def late_signal_report(events: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per UTC arrival hour: records, those whose event start lags arrival by more than the limit, max lag."""
    lag_s = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / 1_000_000.0
    return (events.withColumn("_lag", lag_s)
            .groupBy(hour_start("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("_lag") > late_after_seconds, True)).alias("late"),
                 F.max("_lag").alias("max_lag_s")))


def subscriber_daily_activity(events: DataFrame) -> DataFrame:
    """Per subscriber and UTC day of event time: records, distinct cells visited, first and last event.

    The distinct-cell count shuffles on (subscriber, day, cell) first, so a hot
    subscriber is spread over the cells it visits.
    """
    return (_with_subscriber(events)
            .groupBy("msisdn", utc_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("tac", "eci").alias("cells"),
                 F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")))


def signal_durations_by_apn(events: DataFrame) -> DataFrame:
    """Per lower-cased access point name: records with a usable end time, how many end before they start,
    and the mean and greatest duration in seconds of the others.

    `events` needs `event_time` and `end_time`; records whose end (field 10)
    is not epoch milliseconds are left out.
    """
    seconds = (F.unix_micros("end_time") - F.unix_micros("event_time")) / 1_000_000.0
    ok = F.col("_d") >= 0
    return (events.where(F.col("end_time").isNotNull()).withColumn("_d", seconds)
            .groupBy(F.lower("apn").alias("apn"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(~ok, True)).alias("end_before_start"),
                 F.avg(F.when(ok, F.col("_d"))).alias("mean_duration_s"),
                 F.max(F.when(ok, F.col("_d"))).alias("max_duration_s")))


def subscriber_retention(events: DataFrame) -> DataFrame:
    """Per first day of activity and number of days later: subscribers active then, all of that first day, and their share.

    A subscriber is active on the UTC dates of its events.  Its set of dates is
    built before the shuffle, so a busy one is one row per task, and is as long as
    the time covered at most.
    """
    days = (_with_subscriber(events).groupBy("msisdn").agg(F.collect_set(utc_date("event_time")).alias("days"))
            .select(F.array_min("days").alias("first_day"), F.explode("days").alias("day")))
    active = days.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("active"))
    # All subscribers are active on their first day, and never more later.
    return (active.withColumn("cohort", F.max("active").over(Window.partitionBy("first_day")))
            .withColumn("share", F.col("active") / F.col("cohort")))
