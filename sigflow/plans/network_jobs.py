"""Jobs over the signalling log for network planning: stays and moves, load, silences and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigflow.functions.time import epoch_millis_to_timestamp
from sigflow.operators import capacity, cells, stays
from sigflow.operators.signals import EVENT_END_FIELD, POSITION_COLUMNS, parse_signal_events, parse_signals
from sigflow.plans.signal_jobs import SIGNAL_EVENTS_SQL, SIGNAL_SPLIT_SQL
from sigflow.sources.tables import read_table

# Each record with the cell before it; stays begin where the two differ.
_STAYS_SQL = SIGNAL_EVENTS_SQL + """
, ordered AS (
  SELECT msisdn, event_time, {'tac': tac, 'eci': eci} AS cell, topic, "partition", "offset",
         lag({'tac': tac, 'eci': eci}) OVER (PARTITION BY msisdn ORDER BY event_time, topic, "partition", "offset") AS before
  FROM ev WHERE msisdn <> ''
), stays AS (
  SELECT msisdn, cell, before, event_time,
         lead(event_time) OVER (PARTITION BY msisdn ORDER BY event_time, topic, "partition", "offset") AS left_at
  FROM ordered WHERE before IS DISTINCT FROM cell
)
"""

SUBSCRIBER_DWELL_PER_CELL_SQL = _STAYS_SQL + """
SELECT msisdn, CAST(event_time AS DATE) AS day, cell.tac AS tac, cell.eci AS eci, count(*) AS stays,
       CAST(sum(epoch_ms(left_at) - epoch_ms(event_time)) AS BIGINT) AS dwell_ms
FROM stays GROUP BY ALL
"""

CELL_NEIGHBOURS_SQL = _STAYS_SQL + """
, moves AS (
  SELECT before AS a, cell AS b, count(*) AS moves, count(DISTINCT msisdn) AS subscribers
  FROM stays WHERE before IS NOT NULL GROUP BY ALL
)
SELECT m.a.tac AS from_tac, m.a.eci AS from_eci, m.b.tac AS to_tac, m.b.eci AS to_eci, m.moves, m.subscribers,
       coalesce(back.moves, 0) AS moves_back
FROM moves m LEFT JOIN moves back ON back.a = m.b AND back.b = m.a
"""

APN_PEAK_LOAD_SQL = SIGNAL_EVENTS_SQL + """
, records AS (
  SELECT DISTINCT topic, "partition", "offset", lower(apn) AS apn, CAST(start_text AS BIGINT) AS s, CAST(end_text AS BIGINT) AS e
  FROM ev WHERE regexp_full_match(end_text, '[0-9]+') AND CAST(end_text AS BIGINT) >= CAST(start_text AS BIGINT)
), steps AS (
  SELECT apn, s AS t, 1 AS step, 1 AS started FROM records UNION ALL SELECT apn, e + 1, -1, 0 FROM records
), load AS (
  SELECT apn, t, sum(started) AS started, sum(sum(step)) OVER (PARTITION BY apn ORDER BY t) AS open FROM steps GROUP BY apn, t
)
SELECT apn, CAST(make_timestamp(t * 1000) AS DATE) AS day, CAST(sum(started) AS BIGINT) AS started,
       CAST(max(open) AS BIGINT) AS peak_open, make_timestamp(arg_max(t, (open, -t)) * 1000) AS peak_at
FROM load WHERE started > 0 GROUP BY apn, day
"""

CELL_SILENCES_SQL = SIGNAL_SPLIT_SQL + """
, span AS (SELECT max(epoch_us("timestamp")) AS last_us, max(epoch_us("timestamp")) - min(epoch_us("timestamp")) AS us FROM signal_log),
arrivals AS (SELECT DISTINCT topic, "partition", "offset", tac, eci, epoch_us("timestamp") AS t FROM good),
gaps AS (
  SELECT tac, eci, t, lead(t) OVER (PARTITION BY tac, eci ORDER BY t) AS until, count(*) OVER (PARTITION BY tac, eci) AS records
  FROM arrivals
)
SELECT tac, eci, make_timestamp(t) AS silent_from, make_timestamp(until) AS silent_until,
       (coalesce(until, last_us) - t) / 1e6 AS gap_s, us / 1e6 / records AS expected_gap_s
FROM gaps, span WHERE (coalesce(until, last_us) - t) / 1e6 > 5 * (us / 1e6 / records)
"""

SUBSCRIBER_RETENTION_SQL = SIGNAL_EVENTS_SQL + """
, days AS (SELECT DISTINCT msisdn, CAST(event_time AS DATE) AS day FROM ev WHERE msisdn <> ''),
firsts AS (SELECT day, min(day) OVER (PARTITION BY msisdn) AS first_day FROM days),
active AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS active FROM firsts GROUP BY ALL)
SELECT a.first_day, a.days_later, a.active, c.active AS cohort, a.active / c.active AS share
FROM active a JOIN active c ON c.first_day = a.first_day AND c.days_later = 0
"""


def _stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stays.cell_stays(parse_signal_events(read_table(spark, tables_dir, "signal_log"), keep=["topic", "partition", "offset"]))


def subscriber_dwell_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber, day and cell: stays begun and their total length, each until the next record in another cell."""
    return stays.dwell_per_cell(_stays(spark, tables_dir)).select("msisdn", "day", "tac", "eci", "stays", "dwell_ms")


def cell_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of cells between which subscribers move, with moves each way: one-way neighbours have none back."""
    return stays.cell_neighbours(_stays(spark, tables_dir))


def apn_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per access point name and day: the most records open at the same time, and when that was first so."""
    events = parse_signal_events(read_table(spark, tables_dir, "signal_log"), keep=["topic", "partition", "offset"],
                                 extra_fields={"_end": EVENT_END_FIELD})
    return capacity.apn_peak_load(events.withColumn("end_time", epoch_millis_to_timestamp("_end")))


def cell_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in a cell's signalling over five times as long as its own traffic leads one to expect."""
    log = read_table(spark, tables_dir, "signal_log")
    span = log.agg(F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"))
    return capacity.cell_silences(parse_signals(log, keep=POSITION_COLUMNS), span)


def subscriber_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers by the day they first appear, and how many of them are active on each later day."""
    return cells.subscriber_retention(parse_signal_events(read_table(spark, tables_dir, "signal_log"), keep=[]))
