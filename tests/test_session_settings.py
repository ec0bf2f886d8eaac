"""Results do not depend on ANSI mode, the session time zone or adaptive execution."""

from __future__ import annotations

import contextlib

import pytest

from sigflow.plans import payment_jobs, signal_jobs
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import duck

SETTINGS = {"spark.sql.ansi.enabled": "false", "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.adaptive.enabled": "false"}


@contextlib.contextmanager
def settings(spark, values):
    old = {k: spark.conf.get(k) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("job,sql", [
    (signal_jobs.signal_quarantine_report, signal_jobs.SIGNAL_QUARANTINE_SQL),
    (signal_jobs.cell_distinct_subscribers, signal_jobs.CELL_DISTINCT_SUBSCRIBERS_SQL),
    (signal_jobs.late_signal_report, signal_jobs.LATE_SIGNAL_REPORT_SQL),
    (payment_jobs.payment_daily_totals, payment_jobs.PAYMENT_DAILY_TOTALS_SQL),
])
def test_same_rows_under_other_settings(spark, odd, job, sql):
    with settings(spark, SETTINGS):
        got = job(spark, odd).collect()
    assert_same_rows(got, duck(odd).execute(sql).fetchall(), job.__name__)


def test_sessions_under_other_settings(spark, odd):
    with settings(spark, SETTINGS):
        got = signal_jobs.subscriber_sessions(spark, odd).collect()
    assert_same_rows(got, brute.subscriber_sessions(odd), "sessions")
