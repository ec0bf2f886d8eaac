"""Physical plans: no Python but for word vectors, pruned scans, broadcast lookups, bounded top-k, row-local sheets."""

from __future__ import annotations

import contextlib
import io

import pytest

from sigflow.jobs import all_jobs
from sigflow.plans import employee_jobs, message_jobs, payment_jobs, people_jobs, signal_jobs

JOBS = {f"{f.__module__.rsplit('.', 1)[1]}.{n}": f for n, f in all_jobs().items()}


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


# Word vectors are summed up and compared as arrays in Python tasks.
@pytest.mark.parametrize("name", sorted(set(JOBS) - {"text_jobs.similar_words"}))
def test_no_python_in_plan(spark, sf0001, name):
    text = plan(JOBS[name](spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text and "InPandas" not in text and "InArrow" not in text


def test_flagship_broadcasts_the_watch_list_and_prunes_the_scan(spark, sf0001):
    text = plan(signal_jobs.watchlist_match(spark, sf0001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "ReadSchema: struct<value:binary>" in text
    assert "PushedFilters: [IsNotNull(product_no)]" in text


def test_topic_filter_reaches_the_scan(spark, sf0001):
    assert "EqualTo(topic,people_feed)" in plan(people_jobs.people_parse(spark, sf0001))
    assert "EqualTo(topic,user_payment)" in plan(payment_jobs.payment_grand_total(spark, sf0001))


def test_employee_join_does_not_shuffle_employees(spark, sf0001):
    text = plan(employee_jobs.employee_department_join(spark, sf0001))
    assert "BroadcastHashJoin" in text and "FullOuter" not in text


def test_sheet_jobs_do_not_shuffle(spark, sf0001):
    for name, job in JOBS.items():
        if name.startswith("sheet_jobs."):
            assert "Exchange" not in plan(job(spark, sf0001)), name


def test_signal_lines_split_once(spark, sf0001):
    text = plan(signal_jobs.signal_parse(spark, sf0001))
    assert text.count("split(") == 1


def test_messages_are_parsed_once(spark, sf0001):
    people_plan = plan(people_jobs.people_filter(spark, sf0001))
    assert people_plan.count("split(") == 1
    for df in (payment_jobs.payment_running_totals(spark, sf0001), employee_jobs.department_report(spark, sf0001)):
        text = plan(df)
        assert text.count("parseJson") == 1, text


def test_messages_are_not_sorted_to_drop_repeats(spark, sf0001):
    text = plan(message_jobs.signal_dedup(spark, sf0001))
    assert "HashAggregate" in text and "Sort" not in text
