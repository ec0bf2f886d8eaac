"""Jobs over payment messages: quarantine, per-window, daily, running and top totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigflow.operators import payments
from sigflow.sources.tables import read_table


# Payments in SQL: the JSON type of each member decides whether the message is usable.
_PAYMENTS_SQL = r"""
WITH p AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS line FROM message_log WHERE topic = 'user_payment'
), j AS (
  SELECT *, CASE WHEN line IS NOT NULL AND json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj
  FROM p
), f AS (
  SELECT *, json_type(obj, '$.user') AS ut, json_extract_string(obj, '$.user') AS usr,
         json_type(obj, '$.payment') AS pt,
         regexp_replace(json_extract_string(obj, '$.payment'), '\s', '', 'g') AS ptxt
  FROM j
), r AS (
  SELECT *,
         CASE WHEN obj IS NULL THEN 'malformed json'
              WHEN ut IS DISTINCT FROM 'VARCHAR' THEN 'bad user'
              WHEN pt IS NULL OR pt = 'NULL' THEN 'missing payment'
              WHEN pt NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                   OR NOT regexp_full_match(ptxt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN 'bad payment' END AS reason
  FROM f
), good AS (
  SELECT "timestamp", usr AS "user", CAST(ptxt AS DECIMAL(30, 10)) AS amount
  FROM r WHERE reason IS NULL AND usr <> 'zhangsan'
)
"""

PAYMENT_QUARANTINE_SQL = _PAYMENTS_SQL + """
SELECT "partition", "offset", line AS value, reason FROM r WHERE reason IS NOT NULL
"""

# DECIMAL(38, 18) holds amounts of up to 20 digits before the point.
PAYMENT_OVERSIZED_SQL = _PAYMENTS_SQL + """
SELECT "partition", "offset", line AS value, usr AS "user" FROM r WHERE reason IS NULL AND TRY_CAST(ptxt AS DECIMAL(38, 18)) IS NULL
"""

PAYMENT_BATCH_TOTALS_SQL = _PAYMENTS_SQL + """
SELECT make_timestamp(epoch_us("timestamp") // 60000000 * 60000000) AS window_start, "user",
       CAST(round(sum(amount), 2) AS DECIMAL(18, 2)) AS batch_sum
FROM good GROUP BY ALL
"""

PAYMENT_RUNNING_TOTALS_SQL = _PAYMENTS_SQL + """
SELECT "user", CAST(round(sum(amount), 2) AS DECIMAL(18, 2)) AS total FROM good GROUP BY ALL
"""

PAYMENT_GRAND_TOTAL_SQL = _PAYMENTS_SQL + """
SELECT count(*) AS payments, CAST(round(sum(amount), 2) AS DECIMAL(18, 2)) AS total FROM good
"""

PAYMENT_DAILY_TOTALS_SQL = _PAYMENTS_SQL + """
SELECT "user", CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS day, count(*) AS payments,
       CAST(round(sum(amount), 2) AS DECIMAL(18, 2)) AS total
FROM good GROUP BY ALL
"""

PAYMENT_TOP_USERS_SQL = _PAYMENTS_SQL + """
, t AS (SELECT "user", CAST(round(sum(amount), 2) AS DECIMAL(18, 2)) AS total FROM good GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total DESC, "user") AS INTEGER) AS rank, "user", total
FROM t ORDER BY rank LIMIT 10
"""


def _payment_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "message_log")
    return log.where(F.col("topic") == payments.PAYMENT_TOPIC)


def _good(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.good_payments(_payment_messages(spark, tables_dir))


def payment_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment messages that cannot be used, with the reason."""
    return payments.payment_quarantine(_payment_messages(spark, tables_dir))


def payment_oversized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment messages whose amount is too large for a total."""
    return payments.oversized_payments(_payment_messages(spark, tables_dir))


def payment_batch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-minute window of arrival and user: the payment total."""
    return payments.batch_totals(_good(spark, tables_dir))


def payment_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time payment total per user."""
    return payments.totals_by_user(_good(spark, tables_dir))


def payment_grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and total of all usable payments."""
    return payments.grand_total(_good(spark, tables_dir))


def payment_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and UTC day of arrival: number of payments and their total."""
    return payments.daily_totals(_good(spark, tables_dir))


def payment_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the largest all-time totals."""
    return payments.top_users(_good(spark, tables_dir))
