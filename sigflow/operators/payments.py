"""Payment messages: JSON objects `{"user": ..., "payment": ...}` with exact decimal amounts.

The amount may arrive as a quoted string or a bare JSON number, padded with
spaces or written with an exponent.  It is read as text and cast to a
decimal, never through a double, so totals are exact and independent of
summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigflow.functions import json as J
from sigflow.functions.text import decode_utf8, is_decimal_text, remove_whitespace
from sigflow.functions.time import floor_to, utc_date
from sigflow.operators.common import compute_once
from sigflow.operators.ranking import top_n

PAYMENT_TOPIC = "user_payment"
EXCLUDED_USER = "zhangsan"
# Amounts are held with 18 decimal places; totals are reported with 2.
AMOUNT_TYPE = "decimal(38,18)"
TOTAL_TYPE = "decimal(18,2)"

MALFORMED = "malformed json"
BAD_USER = "bad user"
MISSING_PAYMENT = "missing payment"
BAD_PAYMENT = "bad payment"


def read_payments(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every message with `user`, `amount` and `reason` (null for a usable payment)."""
    keep = keep if keep is not None else ["partition", "offset", "timestamp"]
    text = decode_utf8("value")
    obj = F.col("_obj")
    user_v = J.member(obj, "user")
    parsed = compute_once(messages.withColumn("line", text), [*keep, "line"], "_obj",
                          J.parse_json_object(F.col("line")))
    return (parsed
            .select(*keep, "line",
                    F.when(J.is_json_string(user_v), J.as_text(user_v)).alias("user"),
                    _amount(obj).alias("amount"),
                    _reason(obj).alias("reason")))


def _amount_text(obj):
    return remove_whitespace(J.exact_text(J.member(obj, "payment"), "payment", F.col("line")))


def _amount(obj):
    """The exact amount; null for one that no total could hold (over 20 digits before the point)."""
    text = _amount_text(obj)
    return F.when(is_decimal_text(text), text.try_cast(AMOUNT_TYPE))


def _reason(obj):
    user_v = J.member(obj, "user")
    pay_v = J.member(obj, "payment")
    usable = (J.is_json_string(pay_v) | J.is_json_number(pay_v)) & is_decimal_text(_amount_text(obj))
    return (F.when(obj.isNull(), F.lit(MALFORMED))
            .when(~J.is_json_string(user_v), F.lit(BAD_USER))
            .when(J.is_json_null(pay_v), F.lit(MISSING_PAYMENT))
            .when(~F.coalesce(usable, F.lit(False)), F.lit(BAD_PAYMENT)))


def good_payments(messages: DataFrame, keep: list[str] | None = None,
                  excluded_user: str | None = EXCLUDED_USER, on_error: str = "drop") -> DataFrame:
    """Usable payments (user, amount and the kept columns), less the excluded user (exact match).

    Unusable messages are left out (`on_error="drop"`, see `payment_quarantine`)
    or fail the job with their reason (`on_error="fail"`).
    """
    keep = keep if keep is not None else ["timestamp"]
    read = read_payments(messages, keep)
    if on_error == "fail":
        read = read.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unusable payment message: "), F.col("reason")))))
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    good = read.where(F.col("reason").isNull())
    if excluded_user is not None:
        good = good.where(F.col("user") != excluded_user)
    return good.select(*keep, "user", "amount")


def payment_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be used, with the first reason that applies."""
    return (read_payments(messages, ["partition", "offset"]).where(F.col("reason").isNotNull())
            .select("partition", "offset", F.col("line").alias("value"), "reason"))


def oversized_payments(messages: DataFrame) -> DataFrame:
    """Usable messages whose amount no total could hold; each makes the totals that it belongs to null."""
    return (read_payments(messages, ["partition", "offset"]).where(F.col("reason").isNull() & F.col("amount").isNull())
            .select("partition", "offset", F.col("line").alias("value"), "user"))


def _sum():
    """The exact sum of the amounts; null if it is too large, or one of them is."""
    return F.when(F.count("amount") == F.count(F.lit(1)), F.try_sum("amount"))


def _total():
    return F.round(_sum(), 2).try_cast(TOTAL_TYPE)


def totals_by_user(payments: DataFrame) -> DataFrame:
    """All-time total per user."""
    return payments.groupBy("user").agg(_total().alias("total"))


def batch_sums(payments: DataFrame, batch_seconds: int = 60) -> DataFrame:
    """Unrounded sums per user and tumbling window, to be added up further."""
    return (payments.groupBy(floor_to("timestamp", batch_seconds * 1_000_000).alias("window_start"), "user")
            .agg(_sum().try_cast(AMOUNT_TYPE).alias("amount")))


def batch_totals(payments: DataFrame, batch_seconds: int = 60) -> DataFrame:
    """Total per user within each tumbling window of arrival time (epoch aligned)."""
    return (payments.groupBy(floor_to("timestamp", batch_seconds * 1_000_000).alias("window_start"), "user")
            .agg(_total().alias("batch_sum")))


def daily_totals(payments: DataFrame) -> DataFrame:
    """Per user and UTC day of arrival: number of payments and their total."""
    return (payments.groupBy("user", utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("payments"), _total().alias("total")))


def grand_total(payments: DataFrame) -> DataFrame:
    """One row: number of payments and their total (null when there are none)."""
    return payments.agg(F.count(F.lit(1)).alias("payments"), _total().alias("total"))


def top_users(payments: DataFrame, n: int = 10) -> DataFrame:
    """The n users with the largest totals; ties by user name."""
    ranked = top_n(totals_by_user(payments), n, [F.desc("total"), F.asc("user")])
    return ranked.select("rank", "user", "total")

