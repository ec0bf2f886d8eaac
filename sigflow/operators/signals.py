"""Signalling records: pipe-delimited lines of about 189 fields, carried in a message log.

Only five fields matter to the reports (subscriber identity and number, tracking
area, cell and access point) plus the event start time.  Splitting stops after
field 45, so a record is never cut into all of its fields.  Identifiers stay
text: the cell id keeps its leading zeros and some fields exceed 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigflow.functions.arrays import length_or_zero
from sigflow.functions.text import decode_utf8, split_keep_empty
from sigflow.operators.common import compute_once
from sigflow.functions.time import epoch_millis_to_timestamp

# Zero-based positions of the named fields in a signalling line.
SIGNAL_FIELDS = {"imsi": 5, "msisdn": 7, "tac": 41, "eci": 42, "apn": 45}
EVENT_START_FIELD = 9
EVENT_END_FIELD = 10
MIN_FIELDS = 46
FIELD_SEPARATOR = "|"
# Split into at most this many pieces: fields 0..45, then the unsplit rest.
_SPLIT_LIMIT = MIN_FIELDS + 1

POSITION_COLUMNS = ["topic", "partition", "offset", "timestamp"]
SIGNAL_COLUMNS = list(SIGNAL_FIELDS)

NULL_VALUE = "null value"
TOO_FEW_FIELDS = "too few fields"


def _fields(value: Column) -> Column:
    return split_keep_empty(decode_utf8(value), FIELD_SEPARATOR, _SPLIT_LIMIT)


def split_signals(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add `_fields` (first 46 fields and the rest) and `field_count` (exact below 46)."""
    keep = keep if keep is not None else [c for c in log.columns if c != "value"]
    # Every line is split once, however many filters and fields use the pieces.
    split = compute_once(log.withColumn("_null", F.col("value").isNull()), [*keep, "_null"], "_fields",
                         _fields(F.col("value")))
    return split.withColumn("field_count", length_or_zero("_fields").cast("int"))


def _pick(extra: dict[str, int] | None) -> list[Column]:
    fields = {**SIGNAL_FIELDS, **(extra or {})}
    return [F.get(F.col("_fields"), pos).alias(name) for name, pos in fields.items()]


def parse_signals(log: DataFrame, keep: list[str] | None = None,
                  extra_fields: dict[str, int] | None = None, on_error: str = "drop") -> DataFrame:
    """Good records: the kept log columns (default: position and arrival time) plus the named fields.

    A record is good when its value is not null and has at least 46 fields;
    every good row is kept, repeated rows included.  Bad records are left
    out (`on_error="drop"`, see `signal_quarantine`) or fail the job
    (`on_error="fail"`).
    """
    keep = keep if keep is not None else POSITION_COLUMNS
    split = split_signals(log, keep)
    good = F.col("field_count") >= MIN_FIELDS
    if on_error == "fail":
        split = split.where(F.when(good, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("bad signalling record: "), F.col("field_count").cast("string"),
                                   F.lit(" fields")))))
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return split.where(good).select(*keep, *_pick(extra_fields))


def signal_quarantine(log: DataFrame) -> DataFrame:
    """Bad records with the reason: a null value, or fewer than 46 fields."""
    return (split_signals(log, ["topic", "partition", "offset"])
            .where(F.col("field_count") < MIN_FIELDS)
            .select("topic", "partition", "offset", "field_count",
                    F.when(F.col("_null"), F.lit(NULL_VALUE)).otherwise(F.lit(TOO_FEW_FIELDS)).alias("reason")))


def parse_signal_events(log: DataFrame, keep: list[str] | None = None,
                        extra_fields: dict[str, int] | None = None) -> DataFrame:
    """Good records that carry a usable event start (field 9, epoch milliseconds) as `event_time`."""
    parsed = parse_signals(log, keep, extra_fields={"_start": EVENT_START_FIELD, **(extra_fields or {})})
    return (parsed.withColumn("event_time", epoch_millis_to_timestamp(F.col("_start")))
            .where(F.col("event_time").isNotNull())
            .drop("_start"))
