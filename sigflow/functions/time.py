"""Time bucketing that does not depend on the session time zone.

Timestamps are instants; buckets are computed on epoch microseconds, so an
hour or a day is the UTC one whatever `spark.sql.session.timeZone` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts: Column | str, micros: int) -> Column:
    """Start of the epoch-aligned bucket of `micros` microseconds holding `ts`."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def hour_start(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def epoch_millis_to_timestamp(text: Column | str) -> Column:
    """Epoch milliseconds written as digits to a timestamp; anything else gives null."""
    t = _col(text)
    millis = t.try_cast("bigint")
    # A timestamp holds 2^63 - 1 microseconds; a later start is unusable too.
    return F.when(t.rlike(r"^[0-9]+\z") & (millis < F.lit(((1 << 63) - 1) // 1000 + 1)),
                  F.timestamp_millis(millis))
