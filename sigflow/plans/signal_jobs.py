"""Jobs over the signalling log: parsing, watch-list matching and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigflow.functions.time import epoch_millis_to_timestamp, utc_date
from sigflow.operators import cells, sessions, watchlist
from sigflow.operators.messages import window_counts
from sigflow.operators.signals import EVENT_END_FIELD, parse_signal_events, parse_signals, signal_quarantine
from sigflow.sources.tables import read_table

# Signal field extraction in SQL: positions are 1-based there, so field k is element k + 1.
# The BLOB-to-VARCHAR cast escapes non-ASCII bytes, which is exact for the ASCII fields picked.
SIGNAL_SPLIT_SQL = """
WITH raw AS (
  SELECT topic, "partition", "offset", "timestamp", key, value,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN [] ELSE string_split(CAST(value AS VARCHAR), '|') END AS f
  FROM signal_log
), good AS (
  SELECT topic, "partition", "offset", "timestamp", key,
         f[6] AS imsi, f[8] AS msisdn, f[42] AS tac, f[43] AS eci, f[46] AS apn, f[10] AS start_text,
         f[11] AS end_text
  FROM raw WHERE len(f) >= 46
)
"""

# Good records with a usable event start; hours and days are taken on epoch microseconds,
# so the statements do not depend on the session time zone.
SIGNAL_EVENTS_SQL = SIGNAL_SPLIT_SQL + """
, ev AS (
  SELECT *, make_timestamp(CAST(start_text AS BIGINT) * 1000) AS event_time
  FROM good WHERE regexp_full_match(start_text, '[0-9]+')
)
"""

SIGNAL_QUARANTINE_SQL = SIGNAL_SPLIT_SQL + """
SELECT topic, "partition", "offset", CAST(len(f) AS INTEGER) AS field_count,
       CASE WHEN value IS NULL THEN 'null value' ELSE 'too few fields' END AS reason
FROM raw WHERE len(f) < 46
"""

PARSED_SIGNAL_STORE_SQL = SIGNAL_SPLIT_SQL + """
SELECT DISTINCT topic, "partition", "offset", "timestamp", imsi, msisdn, tac, eci, apn,
       CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS day
FROM good
"""

WATCHLIST_HITS_PER_SUBSCRIBER_SQL = SIGNAL_SPLIT_SQL + """
, w AS (SELECT DISTINCT product_no FROM subscriber_watch WHERE product_no IS NOT NULL)
SELECT w.product_no AS msisdn, count(good.msisdn) AS hits, min(good."timestamp") AS first_seen,
       max(good."timestamp") AS last_seen
FROM w LEFT JOIN good ON good.msisdn = w.product_no GROUP BY w.product_no
"""

WATCHLIST_HITS_HOURLY_SQL = SIGNAL_SPLIT_SQL + """
, w AS (SELECT DISTINCT product_no FROM subscriber_watch WHERE product_no IS NOT NULL)
SELECT msisdn, make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS hour_start, count(*) AS hits
FROM good JOIN w ON good.msisdn = w.product_no GROUP BY ALL
"""

WATCHLIST_NEAR_MISSES_SQL = SIGNAL_SPLIT_SQL + r"""
, numbers AS (
  SELECT msisdn AS number, count(DISTINCT (topic, "partition", "offset")) AS records, false AS listed FROM good GROUP BY msisdn
  UNION ALL SELECT DISTINCT product_no, 0, true FROM subscriber_watch WHERE product_no IS NOT NULL
), plain AS (
  SELECT *, replace(regexp_replace(regexp_replace(number, '[^0-9+]', '', 'g'), '^(\+86|0086)', ''), '+', '') AS plain FROM numbers
)
SELECT w.number AS product_no, s.number AS msisdn, s.records AS missed,
       coalesce((SELECT records FROM plain e WHERE NOT e.listed AND e.number = w.number), 0) AS matched
FROM plain w JOIN plain s ON w.listed AND NOT s.listed AND w.plain = s.plain AND w.plain <> '' AND w.number <> s.number
WHERE s.number NOT IN (SELECT number FROM plain WHERE listed)
"""

CELL_HOURLY_ACTIVITY_SQL = SIGNAL_EVENTS_SQL + """
SELECT tac, eci, make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS records, count(DISTINCT CASE WHEN msisdn <> '' THEN msisdn END) AS subscribers
FROM ev GROUP BY ALL
"""

CELL_DISTINCT_SUBSCRIBERS_SQL = SIGNAL_EVENTS_SQL + """
SELECT tac, eci, CAST(event_time AS DATE) AS day, count(DISTINCT msisdn) AS subscribers
FROM ev WHERE msisdn <> '' GROUP BY ALL
"""

APN_USAGE_DAILY_SQL = SIGNAL_EVENTS_SQL + """
SELECT lower(apn) AS apn, CAST(event_time AS DATE) AS day, count(*) AS records,
       count(DISTINCT CASE WHEN msisdn <> '' THEN msisdn END) AS subscribers
FROM ev GROUP BY ALL
"""

SUBSCRIBER_LAST_LOCATION_SQL = SIGNAL_EVENTS_SQL + """
SELECT msisdn, m.t AS event_time, m.tac AS tac, m.eci AS eci, m.apn AS apn
FROM (SELECT msisdn, max({'t': event_time, 'p': "partition", 'o': "offset", 'tac': tac, 'eci': eci, 'apn': apn}) AS m
      FROM ev WHERE msisdn <> '' GROUP BY msisdn)
"""

TOP_SUBSCRIBERS_SQL = SIGNAL_SPLIT_SQL + """
, c AS (SELECT msisdn, count(*) AS records FROM good WHERE msisdn <> '' GROUP BY msisdn)
SELECT CAST(row_number() OVER (ORDER BY records DESC, msisdn) AS INTEGER) AS rank, msisdn, records,
       records / (SELECT sum(records) FROM c) AS share
FROM c ORDER BY rank LIMIT 10
"""

LATE_SIGNAL_REPORT_SQL = SIGNAL_EVENTS_SQL + """
SELECT make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS hour_start, count(*) AS records,
       count(*) FILTER (WHERE (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 > 600) AS late,
       max((epoch_us("timestamp") - epoch_us(event_time)) / 1e6) AS max_lag_s
FROM ev GROUP BY ALL
"""

SIGNAL_WINDOW_COUNTS_SQL = """
SELECT make_timestamp(epoch_us("timestamp") // 60000000 * 60000000) AS window_start, count(*) AS messages,
       count(DISTINCT key) AS subscribers
FROM signal_log GROUP BY ALL
"""

SUBSCRIBER_DAILY_ACTIVITY_SQL = SIGNAL_EVENTS_SQL + """
SELECT msisdn, CAST(event_time AS DATE) AS day, count(*) AS records, count(DISTINCT (tac, eci)) AS cells,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM ev WHERE msisdn <> '' GROUP BY ALL
"""

SUBSCRIBER_SESSIONS_SQL = SIGNAL_EVENTS_SQL + """
, o AS (SELECT msisdn, event_time, lag(event_time) OVER (PARTITION BY msisdn ORDER BY event_time) AS prev
        FROM ev WHERE msisdn <> ''),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY msisdn ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid
      FROM o)
SELECT msisdn, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS records
FROM s GROUP BY msisdn, sid
"""

CELL_CHANGES_SQL = SIGNAL_EVENTS_SQL + """
, o AS (SELECT msisdn, CAST(event_time AS DATE) AS day, (tac, eci) AS cell,
               lag((tac, eci)) OVER (PARTITION BY msisdn, CAST(event_time AS DATE)
                                     ORDER BY event_time, "partition", "offset") AS prev
        FROM ev WHERE msisdn <> '')
SELECT msisdn, day, count(*) AS records, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> cell) AS cell_changes
FROM o GROUP BY ALL
"""

SIGNAL_DURATIONS_BY_APN_SQL = SIGNAL_EVENTS_SQL + """
, d AS (SELECT lower(apn) AS apn, (CAST(end_text AS BIGINT) - CAST(start_text AS BIGINT)) / 1000.0 AS secs
        FROM ev WHERE regexp_full_match(end_text, '[0-9]+'))
SELECT apn, count(*) AS records, count(*) FILTER (WHERE secs < 0) AS end_before_start,
       avg(secs) FILTER (WHERE secs >= 0) AS mean_duration_s, max(secs) FILTER (WHERE secs >= 0) AS max_duration_s
FROM d GROUP BY apn
"""

WATCHLIST_MATCH_SQL = SIGNAL_SPLIT_SQL + """
SELECT concat_ws(',', imsi, msisdn, tac, eci, apn) AS value
FROM good JOIN subscriber_watch w ON good.msisdn = w.product_no
"""

SIGNAL_PARSE_SQL = SIGNAL_SPLIT_SQL + """
SELECT topic, "partition", "offset", "timestamp", imsi, msisdn, tac, eci, apn FROM good
"""


def watchlist_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal lines of watched subscribers as `imsi,msisdn,tac,eci,apn` text (the flagship job)."""
    signals = parse_signals(read_table(spark, tables_dir, "signal_log"), keep=[])
    watch = read_table(spark, tables_dir, "subscriber_watch")
    return watchlist.watchlist_lines(watchlist.match_watchlist(signals, watch))


def signal_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed signalling records with their log position."""
    return parse_signals(read_table(spark, tables_dir, "signal_log"))


def signal_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signalling messages that cannot be parsed, with field count and reason."""
    return signal_quarantine(read_table(spark, tables_dir, "signal_log"))


def parsed_signal_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records once per log position, with the UTC arrival day used to partition storage."""
    parsed = parse_signals(read_table(spark, tables_dir, "signal_log"))
    return (parsed.distinct()
            .withColumn("day", utc_date("timestamp")))


def watchlist_hits_per_subscriber(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watched number: matching records and first and last arrival."""
    signals = parse_signals(read_table(spark, tables_dir, "signal_log"), keep=["timestamp"])
    return watchlist.hits_per_subscriber(signals, read_table(spark, tables_dir, "subscriber_watch"))


def watchlist_hits_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watched number and UTC hour of arrival: matching records."""
    signals = parse_signals(read_table(spark, tables_dir, "signal_log"), keep=["timestamp"])
    return watchlist.hits_hourly(signals, read_table(spark, tables_dir, "subscriber_watch"))


def _events(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    return parse_signal_events(read_table(spark, tables_dir, "signal_log"), keep=keep)


def watchlist_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed numbers that the log writes differently, so that the watch-list match misses their records."""
    signals = parse_signals(read_table(spark, tables_dir, "signal_log"), keep=["topic", "partition", "offset"])
    return watchlist.near_misses(signals, read_table(spark, tables_dir, "subscriber_watch"))


def cell_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell and UTC hour of event time: records and distinct subscribers."""
    return cells.cell_hourly_activity(_events(spark, tables_dir, []))


def cell_distinct_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell and UTC day of event time: exact distinct subscribers."""
    return cells.cell_distinct_subscribers(_events(spark, tables_dir, []))


def cell_distinct_subscribers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell and UTC day of event time: estimated distinct subscribers (2% error)."""
    return cells.cell_distinct_subscribers_approx(_events(spark, tables_dir, []))


def apn_usage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lower-cased access point name and UTC day of event time: records and distinct subscribers."""
    return cells.apn_usage_daily(_events(spark, tables_dir, []))


def subscriber_last_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscriber's latest cell and access point by event time."""
    return cells.subscriber_last_location(_events(spark, tables_dir, ["partition", "offset"]))


def top_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten subscribers with most records and their share of all records."""
    return cells.top_subscribers(parse_signals(read_table(spark, tables_dir, "signal_log"), keep=[]))


def late_signal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: records, records whose event start lags by over ten minutes, greatest lag."""
    return cells.late_signal_report(_events(spark, tables_dir, ["timestamp"]))


def signal_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-minute window of arrival: all messages (bad ones included) and distinct keys."""
    return window_counts(read_table(spark, tables_dir, "signal_log"))


def subscriber_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber and day of event time: records, distinct cells, first and last event."""
    return cells.subscriber_daily_activity(_events(spark, tables_dir, []))


def signal_durations_by_apn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per access point name: event durations (field 10 minus field 9) and records ending before they start."""
    log = read_table(spark, tables_dir, "signal_log")
    events = parse_signal_events(log, keep=[], extra_fields={"_end": EVENT_END_FIELD})
    return cells.signal_durations_by_apn(events.withColumn("end_time", epoch_millis_to_timestamp("_end")))


def subscriber_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber: sessions of records by event time separated by gaps of more than 30 minutes."""
    return sessions.subscriber_sessions(_events(spark, tables_dir, []))


def cell_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber and day of event time: records and changes of cell between consecutive records."""
    return sessions.cell_changes(_events(spark, tables_dir, ["partition", "offset"]))
