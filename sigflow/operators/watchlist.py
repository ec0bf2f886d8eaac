"""Matching signalling records against the subscriber watch list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigflow.functions.format import format_delimited
from sigflow.operators.signals import SIGNAL_COLUMNS
from sigflow.functions.time import hour_start


def watch_numbers(watch: DataFrame, distinct: bool = False) -> DataFrame:
    """Listed numbers as `product_no`, verbatim; nulls dropped; optionally each number once."""
    numbers = watch.select(F.col("product_no").cast("string").alias("product_no")).where(F.col("product_no").isNotNull())
    return numbers.distinct() if distinct else numbers


def match_watchlist(signals: DataFrame, watch: DataFrame) -> DataFrame:
    """Signals whose msisdn equals a listed number exactly, one row per pair.

    This is an inner join, not a semi join: a number listed twice doubles its
    rows.  Spark broadcasts the list while its size in bytes is within
    `spark.sql.autoBroadcastJoinThreshold`, so the signal side (with its hot
    subscriber) is not shuffled; a longer list meets it in a shuffle join whose
    busy partitions adaptive execution splits.
    """
    numbers = watch_numbers(watch)
    return signals.join(numbers, signals["msisdn"] == numbers["product_no"], "inner").drop("product_no")


def watchlist_lines(matches: DataFrame) -> DataFrame:
    """Render matches as `imsi,msisdn,tac,eci,apn` text lines in column `value`."""
    return matches.select(format_delimited(*SIGNAL_COLUMNS).alias("value"))


def hits_per_subscriber(signals: DataFrame, watch: DataFrame) -> DataFrame:
    """Per watched number: hits, first and last arrival (0 and nulls for numbers never seen).

    Signals are first narrowed to watched numbers by a semi join, then
    reduced to one row per msisdn (a partial aggregate, so the hot subscriber
    costs one row per task), then right-joined to the distinct watched numbers.
    """
    numbers = watch_numbers(watch, distinct=True)
    matched = signals.join(numbers, signals["msisdn"] == numbers["product_no"], "left_semi")
    per_number = (matched.groupBy("msisdn")
                  .agg(F.count(F.lit(1)).alias("hits"),
                       F.min("timestamp").alias("first_seen"),
                       F.max("timestamp").alias("last_seen")))
    joined = per_number.join(numbers, per_number["msisdn"] == numbers["product_no"], "right")
    return joined.select(F.col("product_no").alias("msisdn"),
                         F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"),
                         "first_seen", "last_seen")


def hits_hourly(signals: DataFrame, watch: DataFrame) -> DataFrame:
    """Per watched msisdn and UTC hour of arrival: matching rows (numbers counted once each)."""
    numbers = watch_numbers(watch, distinct=True)
    matched = signals.join(numbers, signals["msisdn"] == numbers["product_no"], "left_semi")
    return (matched.groupBy("msisdn", hour_start("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("hits")))


def plain_number(number: Column | str) -> Column:
    """A phone number as digits alone, without the country code 86 that `+86` or `0086` puts in front."""
    kept = F.regexp_replace(number, "[^0-9+]", "")
    return F.regexp_replace(F.regexp_replace(kept, r"^(\+86|0086)", ""), r"\+", "")


def near_misses(signals: DataFrame, watch: DataFrame) -> DataFrame:
    """`product_no, msisdn, missed, matched`: listed numbers that the log only writes differently, and how many records that costs.

    The two differ as written but have the same plain form, and no listing equals
    the msisdn.  `missed` counts the records with that msisdn, `matched` those
    that equal the listing.  `signals` needs the log position, at which repeated
    rows count once.  Records of numbers with no listed form are left out before
    anything is shuffled, as long as Spark broadcasts the list.
    """
    listed = watch.where(F.col("product_no").isNotNull()).select("product_no", plain_number("product_no").alias("plain")).distinct().where("plain != ''")
    records = (signals.select("topic", "partition", "offset", "msisdn", plain_number("msisdn").alias("plain"))
               .join(listed.select("plain").distinct(), "plain", "leftsemi").distinct().groupBy("plain", "msisdn").agg(F.count(F.lit(1)).alias("missed")))
    exact = records.select(F.col("msisdn").alias("product_no"), F.col("missed").alias("matched"))
    unlisted = records.join(listed.select(F.col("product_no").alias("msisdn")), "msisdn", "leftanti")
    return (listed.join(unlisted, "plain").join(exact, "product_no", "left")
            .select("product_no", "msisdn", "missed", F.coalesce("matched", F.lit(0)).alias("matched")))
