"""Every job without a SQL statement is checked against a plain-Python statement of its result."""

from __future__ import annotations

import json

import pytest
from sigflow.plans import (employee_jobs, message_jobs, people_jobs,
                           signal_jobs, student_jobs)
from tests import brute
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_offset_commit(spark, tables):
    got = message_jobs.offset_commit(spark, tables).drop("committed_at").collect()
    assert_same_rows(got, brute.offset_commit(tables), "offset_commit")


def test_student_json_encode(spark, tables):
    rows = student_jobs.student_json_encode(spark, tables).collect()
    got = [(r.key, json.loads(r.value)) for r in rows]
    assert_same_rows(got, brute.student_json_encode(tables), "student_json_encode")
    # Compact form: re-serialising without white space (keeping member order) gives the same text.
    assert all(json.dumps(json.loads(r.value), separators=(",", ":"), ensure_ascii=False) == r.value
               for r in rows)


def test_approx_distinct_within_error(spark, tables):
    exact = {(r[0], r[1], r[2]): r[3] for r in brute.cell_distinct_subscribers(tables)}
    est = {(r.tac, r.eci, r.day): r.subscribers_est
           for r in signal_jobs.cell_distinct_subscribers_approx(spark, tables).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(est[k] == v for k, v in exact.items() if v <= 10)


def test_name_export_is_one_line_per_record(spark, tables):
    names = employee_jobs.employee_name_export(spark, tables).collect()
    assert_same_rows(names, [(r[0],) for r in brute.employee_records(tables)], "employee_name_export")


def test_department_table_rows(spark, tables):
    got = employee_jobs.department_table(spark, tables).collect()
    assert_same_rows(got, [(d["depId"], d["name"]) for d in brute.load(tables, "departments")], "department_table")


def test_people_filter_value_format(spark, tables):
    rows = people_jobs.people_filter(spark, tables).collect()
    assert all(r.value == f"[{r.name},{r.phone},{r.age}]" for r in rows)
    assert all("183111" in r.phone and 20 <= r.age <= 30 for r in rows)


def test_resume_latest_policy_reads_nothing_without_stored_offsets(spark, tables):
    df = message_jobs.resume_from_offsets(spark, tables, group_id="no-such-group", reset_policy="latest")
    assert df.count() == 0
    df = message_jobs.resume_from_offsets(spark, tables, group_id="no-such-group", reset_policy="earliest")
    assert df.count() == len(brute.load(tables, "signal_log"))
