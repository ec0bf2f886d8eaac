"""Small hand-made inputs, including odd rows, with results worked out by hand.

All names, numbers and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from sigflow.functions import arrays as A
from sigflow.functions import json as J
from sigflow.functions import maps as M
from sigflow.functions import text as T
from sigflow.functions.time import epoch_millis_to_timestamp
from sigflow.operators import cells, employees, messages, offsets, payments, people, signals, students, watchlist
from sigflow.operators.fields import split_to_schema
from sigflow.sources.files import read_lines
from sigflow.sources.tables import ENVELOPE_SCHEMA
from tests.compare import assert_same_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)

LINES = ["tram", "bus tram", "ferry", "tram", "bus tram", "walk slowly home"]


def lines_df(spark, values):
    return spark.createDataFrame([(f"f{i % 2}", i, T0, v) for i, v in enumerate(values)],
                                 "file_name string, line_no long, file_time timestamp, value string")


def envelope(spark, rows):
    """rows: (key bytes|None, value bytes|None, topic, partition, offset, seconds after T0)."""
    return spark.createDataFrame(
        [(k, v, t, p, o, T0 + dt.timedelta(seconds=s)) for k, v, t, p, o, s in rows], ENVELOPE_SCHEMA)


@pytest.mark.parametrize("value,drop_trailing,keep_empty", [
    (",a,,b,,", ["", "a", "", "b"], ["", "a", "", "b", "", ""]),
    (",,", [], ["", "", ""]),
    ("", [""], []),
])
def test_split_rules(spark, value, drop_trailing, keep_empty):
    row = spark.createDataFrame([(value,)], "v string").select(
        T.split_drop_trailing("v", ",").alias("a"), T.split_keep_empty("v", ",").alias("b")).first()
    assert row.a == drop_trailing and row.b == keep_empty


def test_lengths_and_blank_lines(spark):
    df = spark.createDataFrame([("a\U0001F600b",), ("\t \x0b",), ("é",), (" x ",)], "v string")
    got = df.select(T.code_points("v").alias("cp"), T.utf16_units("v").alias("u"), T.is_blank("v").alias("b"),
                    T.trim_control("v").alias("t")).collect()
    assert [(r.cp, r.u, r.b, r.t) for r in got] == [(3, 4, False, "a\U0001F600b"), (3, 3, True, ""),
                                                     (1, 1, False, "é"), (3, 3, False, "x")]


def _signal(fields: dict[int, str], n: int = 189) -> bytes:
    parts = ["0"] * n
    parts[0] = ""
    for i, v in fields.items():
        if i < n:
            parts[i] = v
    return "|".join(parts).encode("utf-8")


GOOD = {5: "001010000000001", 7: "55500000001", 41: "42", 42: "000000007", 45: "net.example",
        9: "1772409600000"}


def test_signal_parsing_and_watchlist(spark):
    log = envelope(spark, [
        (b"55500000001", _signal(GOOD), "s", 0, 10, 0),
        (b"55500000001", _signal(GOOD, 46), "s", 0, 11, 1),
        (None, _signal(GOOD, 45), "s", 0, 12, 2),
        (None, None, "s", 0, 13, 3),
        (None, b"", "s", 0, 14, 4),
        (b"55500000002", _signal({**GOOD, 7: "55500000002", 6: "\xff"})[:-5] + b"\xff|0|0", "s", 1, 3, 5),
    ])
    parsed = signals.parse_signals(log).collect()
    assert [r.offset for r in parsed] == [10, 11, 3]
    assert parsed[0].eci == "000000007" and parsed[0].apn == "net.example"
    bad = signals.signal_quarantine(log).collect()
    assert sorted((r.offset, r.field_count, r.reason) for r in bad) == [
        (12, 45, "too few fields"), (13, 0, "null value"), (14, 0, "too few fields")]
    watch = spark.createDataFrame([("55500000001",), ("55500000001",), (None,), ("+8655500000002",)],
                                  "product_no string")
    lines = watchlist.watchlist_lines(watchlist.match_watchlist(signals.parse_signals(log, keep=[]), watch))
    expected = "001010000000001,55500000001,42,000000007,net.example"
    assert sorted(r.value for r in lines.collect()) == [expected] * 4
    hits = watchlist.hits_per_subscriber(signals.parse_signals(log, keep=["timestamp"]), watch).collect()
    assert_same_rows(hits, [("55500000001", 2, T0, T0 + dt.timedelta(seconds=1)),
                            ("+8655500000002", 0, None, None)])


def test_people_rules(spark):
    log = envelope(spark, [(None, v.encode("utf-8"), "people_feed", 0, i, i) for i, v in enumerate([
        "a,18311100,20,F", "b,00183111,30,M,extra", "c,18311100, 25 ,", "d,18311100,19,F", "e,18311100,31,M",
        "f,55500000,25,F", "g,18311100,x,M", "h,18311100,25", '"i, j",18311100,22,F'])])
    kept = people.people_lines(people.filter_people(people.parse_people(log, keep=[]))).collect()
    assert sorted(r.value for r in kept) == ["[a,18311100,20]", "[b,00183111,30]", "[c,18311100,25]"]
    bad = people.people_quarantine(log).collect()
    # Quotes are ordinary characters: the quoted name is two fields, so the age read is the phone.
    assert sorted((r.value, r.reason) for r in bad) == [("g,18311100,x,M", "bad age"),
                                                         ("h,18311100,25", "too few fields")]


def test_payment_rules(spark):
    vals = ['{"user":"a","payment":"1.50"}', '{"user":"a","payment":"2.50"}', '{"user":"b","payment":"2"}',
            '{"user":"zhangsan","payment":"9"}', '{"user":"a","payment":" -1 "}', '{"user":"c","payment":3}',
            '{"user":"c","payment":"1.2e1"}', '{"payment":"5","user":"Zhangsan"}', '{bad', '{"user":"a"}',
            '{"user":"a","payment":"x"}', '{"user":5,"payment":"1"}', '[1,2]', '{"user":"d","payment":true}']
    log = envelope(spark, [(None, v.encode(), "user_payment", 0, i, 30 * i) for i, v in enumerate(vals)])
    good = payments.good_payments(log)
    assert_same_rows(payments.totals_by_user(good).collect(), [
        ("a", decimal.Decimal("3.00")), ("b", decimal.Decimal("2.00")), ("c", decimal.Decimal("15.00")),
        ("Zhangsan", decimal.Decimal("5.00"))])
    assert sorted((r.offset, r.reason) for r in payments.payment_quarantine(log).collect()) == [
        (8, "malformed json"), (9, "missing payment"), (10, "bad payment"), (11, "bad user"),
        (12, "malformed json"), (13, "bad payment")]
    windows = payments.batch_totals(good).collect()
    assert sorted((r.window_start.minute if r.window_start.tzinfo else r.window_start.minute, r.user,
                   str(r.batch_sum)) for r in windows)[:2] == [(0, "a", "4.00"), (1, "b", "2.00")]


def test_department_report_cases(spark):
    emps = spark.createDataFrame([
        ('{"name":"p","job number":"E1","age":33,"gender":"M","depId":1}',),
        ('{"name":"q","job number":"E2","age":"28","gender":"F","depId":1}',),
        ('{"name":"r","job number":"E3","age":30,"gender":null,"depId":2}',),
        ('{"name":"s","job number":"E4","age":40,"gender":"F"}',),
        ('{"name":"t","job number":"E5","age":41,"gender":"F","depId":9}',),
        ('{"name":"u","job number":"E6","age":44,"gender":"F","depId":"1"}',),
        ('{"name":"v"',), ("",), ('{"name":"p","job number":"E1","age":33,"gender":"M","depId":1}',),
    ], "value string")
    depts = spark.createDataFrame([(1, "Dev"), (2, "Ops"), (3, "Dev"), (4, "Empty")], "depId long, name string")
    parsed = employees.parse_employees(emps)
    assert parsed.count() == 7
    assert_same_rows(employees.department_report(parsed, depts).collect(),
                     [("Dev", 33, 3), ("Ops", 30, 0), ("Empty", None, 0), (None, 44, 3)])
    oldest = employees.oldest_per_department(parsed).collect()
    assert_same_rows(oldest, [(1, "p", "E1", 33), (2, "r", "E3", 30), (9, "t", "E5", 41)])
    joined = employees.join_departments(parsed, depts).collect()
    assert len(joined) == 7 + 2


def test_student_rules(spark):
    table = spark.createDataFrame([(1, "Xa", "F", 23), (2, "Yb", "M", 24)], "id int, name string, gender string, age int")
    lines = spark.createDataFrame([(v,) for v in ["3 Rc M 26", "  4\tGd  M 27 extra", "5 Ee F x", "6 Ff F",
                                                  "", "99999999999 Gg M 20", "3 Rc M 26"]], "value string")
    got = students.append_students(table, lines).collect()
    assert_same_rows(got, [(1, "Xa", "F", 23), (2, "Yb", "M", 24), (3, "Rc", "M", 26), (4, "Gd", "M", 27),
                           (3, "Rc", "M", 26)])
    msgs = envelope(spark, [(b"student", b'{"id":"1212","name":"zs"}', "student_info", 0, 0, 0),
                            (b"student", b'{"id":7,"name":"n"}', "student_info", 0, 1, 0),
                            (None, b"not json", "student_info", 0, 2, 0),
                            (b"student", b'{"id":"8"}', "student_info", 0, 3, 0)])
    assert_same_rows(students.student_messages(msgs).collect(), [
        ("student", "1212", "zs", "student:1212: zs!"), ("student", "7", "n", "student:7: n!"),
        ("student", "8", None, None)])
    assert sorted(r.label for r in students.raw_labels(msgs).collect())[0] == 'student:not json!'
    enc = students.encode_students(spark.createDataFrame([(1212, "zs"), (None, "a"), (3, None)],
                                                         "id int, name string")).collect()
    assert [r.value for r in enc] == ['{"id":"1212","name":"zs"}', '{"name":"a"}', '{"id":"3"}']


def test_offsets_rules(spark):
    log = envelope(spark, [(None, b"x", "t", 0, o, o) for o in [10, 11, 12, 13, 14, 14, 17]])
    store = spark.createDataFrame([("g1", "t", 0, 12, T0), ("g2", "t", 0, 3, T0), ("g3", "t", 0, 99, T0)],
                                  "group_id string, topic string, partition int, next_offset long, "
                                  "committed_at timestamp")
    read = {g: sorted(r.offset for r in offsets.resume_from_offsets(log, store, g).collect())
            for g in ["g1", "g2", "g3", "none"]}
    assert read == {"g1": [12, 13, 14, 14, 17], "g2": [10, 11, 12, 13, 14, 14, 17], "g3": [], "none":
                    [10, 11, 12, 13, 14, 14, 17]}
    assert offsets.resume_from_offsets(log, store, "none", "latest").count() == 0
    rng = offsets.batch_offset_ranges(log).first()
    assert (rng.from_offset, rng.until_offset, rng.messages) == (10, 18, 6)
    gaps = offsets.offset_gaps(log, block_bits=2).collect()
    assert [(r.gap_start, r.gap_end, r.missing) for r in gaps] == [(15, 16, 2)]
    gaps = offsets.offset_gaps(envelope(spark, [(None, b"x", "t", 0, o, 0) for o in [1, 2, 9, 10, 20]]),
                               block_bits=3).collect()
    assert sorted((r.gap_start, r.gap_end) for r in gaps) == [(3, 8), (11, 19)]
    committed = offsets.commit_offsets(store, log, "g1", T0).collect()
    assert sorted((r.group_id, r.next_offset) for r in committed) == [("g1", 18), ("g2", 3), ("g3", 99)]


def test_duplicates_and_dedup(spark):
    log = envelope(spark, [(b"k", b"v", "t", 0, 1, 0), (b"k", b"v", "t", 0, 1, 0), (b"k", b"v", "t", 0, 5, 9),
                           (None, None, "t", 1, 2, 1), (None, None, "t", 1, 3, 2), (b"k", b"w", "t", 0, 6, 3)])
    rep = messages.duplicate_report(log).first().asDict()
    assert rep == {"topic": "t", "rows": 6, "positions": 5, "payloads": 3, "repeated_rows": 1, "redelivered": 2}
    dedup = sorted((r.partition, r.offset) for r in messages.dedup_messages(log).collect())
    assert dedup == [(0, 1), (0, 6), (1, 2)]


def test_array_fixtures(spark):
    df = spark.createDataFrame([([6, 5, 8],), ([4, -1, 7, -2],), ([-5, 3],), ([8, 3, 5],),
                                ([1, None, -3, None, 4],), ([],), (None,)], "a array<int>")
    got = df.select(A.double_all("a").alias("d"), A.double_evens("a").alias("e"),
                    A.keep_first_negative("a").alias("k"), A.non_null_sum("a").alias("s"),
                    A.sort_nulls_last("a").alias("up"), A.sort_nulls_last("a", False).alias("down"),
                    A.join_elements("a", " and ").alias("j"), A.join_elements("a", ",", "{", "}").alias("b")).collect()
    assert got[0].d == [12, 10, 16] and got[0].e == [12, 16]
    assert got[1].k == [4, -1, 7] and got[2].k == [-5, 3]
    assert got[3].s == 16 and got[3].up == [3, 5, 8] and got[3].down == [8, 5, 3]
    assert got[4].k == [1, None, -3, 4] and got[4].up == [-3, 1, 4, None, None] and got[4].down == [4, 1, -3, None, None]
    assert got[4].j == "1 and -3 and 4" and got[4].b == "{1,-3,4}"
    assert (got[5].s, got[5].j, got[5].b, got[5].k) == (None, "", "{}", [])
    assert all(v is None for v in got[6])
    grid = spark.createDataFrame([(2, 3)], "r int, c int").select(
        A.set_cell(A.zero_grid("r", "c"), 1, 2, 42).alias("g"), A.triangle("r").alias("t"),
        A.zero_grid(F.lit(0), F.lit(3)).alias("z")).first()
    assert grid.g == [[0, 0, 0], [0, 0, 42]] and grid.t == [[0], [0, 0]] and grid.z == []


def test_map_fixtures(spark):
    df = spark.createDataFrame([({"Ada": 10, "Ben": 3, "Cleo": 8}, {"Ben": 10, "Finn": 7}, ["Ada"]),
                                ({"x": 1, "y": 1, "z": None}, None, ["x", None, "x"]),
                                (None, {"a": 1}, None)],
                               "m map<string,int>, u map<string,int>, r array<string>")
    got = df.select(M.lookup("m", F.lit("Ben")).alias("bob"), M.has_key("m", F.lit("z")).alias("hz"),
                    M.lookup_or("m", F.lit("nobody"), 0).alias("d"),
                    M.remove_then_upsert("m", "r", "u").alias("up"), M.invert("m").alias("inv"),
                    M.sorted_entries("m").alias("se")).collect()
    assert got[0].bob == 3 and got[0].up == {"Ben": 10, "Cleo": 8, "Finn": 7}
    assert [tuple(e) for e in got[0].inv] == [(3, "Ben"), (8, "Cleo"), (10, "Ada")]
    assert [e.key for e in got[0].se] == ["Ada", "Ben", "Cleo"]
    assert got[1].hz is True and got[1].up == {"y": 1, "z": None} and [tuple(e) for e in got[1].inv] == [(1, "y")]
    assert got[2].up == {"a": 1} and got[2].hz is False and got[2].d == 0 and got[2].inv is None


def test_sum_one_to_hundred(spark):
    assert spark.range(1, 101).agg(F.sum("id")).first()[0] == 5050


def test_sessions_cross_block_edges(spark):
    from sigflow.operators.sessions import subscriber_sessions
    minutes = [0, 4, 9, 14, 19, 24, 29, 34, 39, 69, 69, 100, 131, 200]
    df = spark.createDataFrame([("a", T0 + dt.timedelta(minutes=m)) for m in minutes] +
                               [("b", T0), ("b", T0 + dt.timedelta(minutes=31)), ("", T0)],
                               "msisdn string, event_time timestamp")
    got = subscriber_sessions(df, gap_minutes=30, block_minutes=5).collect()
    def at(m):
        return T0 + dt.timedelta(minutes=m)
    # A gap of exactly 30 minutes (39 -> 69) stays in the session; 31 minutes (69 -> 100) opens one.
    assert_same_rows(got, [("a", at(0), at(69), 11), ("a", at(100), at(100), 1), ("a", at(131), at(131), 1),
                           ("a", at(200), at(200), 1),
                           ("b", at(0), at(0), 1), ("b", at(31), at(31), 1)], "sessions")


def test_cell_changes_across_blocks_and_ties(spark):
    from sigflow.operators.sessions import cell_changes
    rows = [("a", 0, 0, 1, "1", "A"), ("a", 50, 0, 2, "1", "A"), ("a", 50, 0, 3, "1", "B"),
            ("a", 130, 0, 4, "1", "B"), ("a", 250, 0, 5, "1", "A"), ("a", 24 * 60 + 5, 0, 6, "1", "C"),
            ("b", 10, 1, 1, "1", "A")]
    df = spark.createDataFrame([(m, T0 + dt.timedelta(minutes=t), p, o, tac, eci) for m, t, p, o, tac, eci in rows],
                               "msisdn string, event_time timestamp, partition int, offset long, tac string, eci string")
    got = cell_changes(df, block_minutes=60).collect()
    # Day one for a: A, A, B (tie on time, later offset), B, A -> two changes; day two starts afresh.
    assert_same_rows(got, [("a", T0.date(), 5, 2), ("a", (T0 + dt.timedelta(days=1)).date(), 1, 0),
                           ("b", T0.date(), 1, 0)], "cell changes")


def test_sessions_and_cell_changes_with_a_hot_subscriber(spark):
    import random
    from sigflow.operators.sessions import cell_changes, subscriber_sessions
    rnd = random.Random(7)
    rows, t = [], 0.0
    for i in range(3000):
        # Made-up activity: the hot number has a third of all records, with gaps from seconds to hours.
        t += rnd.choice([5, 30, 300, 1700, 1800, 1801, 4000])
        rows.append(("hot", T0 + dt.timedelta(seconds=t), 0, i, "1", rnd.choice("ABC")))
    for i in range(6000):
        rows.append((f"n{i % 400}", T0 + dt.timedelta(seconds=rnd.randrange(0, 3 * 86400)), 1, i, "1",
                     rnd.choice("AB")))
    df = spark.createDataFrame(rows, "msisdn string, event_time timestamp, partition int, offset long, "
                                     "tac string, eci string")
    by_number = {}
    for m, ts, p, o, tac, eci in rows:
        by_number.setdefault(m, []).append(((ts, p, o), (tac, eci)))
    expected_sessions, expected_changes = [], {}
    for m, recs in by_number.items():
        recs.sort()
        start = last = recs[0][0][0]
        n = 0
        for (ts, _, _), _cell in recs:
            if (ts - last).total_seconds() > 1800:
                expected_sessions.append((m, start, last, n))
                start, n = ts, 0
            last, n = ts, n + 1
        expected_sessions.append((m, start, last, n))
        for (a, ca), (b, cb) in zip(recs, recs[1:]):
            if a[0].date() == b[0].date():
                key = (m, b[0].date())
                expected_changes[key] = expected_changes.get(key, 0) + (ca != cb)
        for (ts, _, _), _cell in recs:
            expected_changes.setdefault((m, ts.date()), 0)
    assert_same_rows(subscriber_sessions(df).collect(), expected_sessions, "hot sessions")
    got = {(r.msisdn, r.day): r.cell_changes for r in cell_changes(df).collect()}
    assert got == expected_changes


def test_strict_parsing_fails_on_bad_records(spark):
    # Made-up messages: one good and one bad of each kind.
    sig = envelope(spark, [(None, _signal(GOOD), "s", 0, 1, 0), (None, b"short|line", "s", 0, 2, 0)])
    ppl = envelope(spark, [(None, b"a,18311100,20,F", "people_feed", 0, 1, 0),
                           (None, b"b,1", "people_feed", 0, 2, 0)])
    pay = envelope(spark, [(None, b'{"user":"a","payment":"1"}', "user_payment", 0, 1, 0),
                           (None, b"{bad", "user_payment", 0, 2, 0)])
    assert signals.parse_signals(sig).count() == 1
    assert people.parse_people(ppl).count() == 1
    assert payments.good_payments(pay).count() == 1
    for df in (signals.parse_signals(sig, on_error="fail"), people.parse_people(ppl, on_error="fail"),
               payments.good_payments(pay, on_error="fail")):
        with pytest.raises(Exception, match="bad|unusable"):
            df.collect()
    good_only = envelope(spark, [(None, _signal(GOOD), "s", 0, 1, 0)])
    assert signals.parse_signals(good_only, on_error="fail").count() == 1


def test_student_message_round_trip(spark, sf001):
    from sigflow.sinks.kafka import to_messages
    from sigflow.sources.tables import read_table
    table = read_table(spark, sf001, "student_table")
    sent = to_messages(students.encode_students(table), "student_info", "value", "key")
    envelope_rows = sent.select("key", "value", "topic", F.lit(0).alias("partition"),
                                F.monotonically_increasing_id().alias("offset"),
                                F.current_timestamp().alias("timestamp"))
    back = students.student_messages(envelope_rows).collect()
    expected = [("student", None if r.id is None else str(r.id), r.name) for r in table.collect()]
    assert_same_rows([(r.key, r.id, r.name) for r in back], expected, "round trip")


def test_shuffled_joins_match_broadcast_joins(spark, sf001):
    from sigflow.sources.tables import read_table
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]

    def shuffled(df_of):
        before = {name: spark.conf.get(name, None) for name in limits}
        for name in limits:
            spark.conf.set(name, "-1")
        try:
            df = df_of()
            assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
            return df.collect()
        finally:
            for name, value in before.items():
                spark.conf.set(name, value) if value else spark.conf.unset(name)

    sig = signals.parse_signals(read_table(spark, sf001, "signal_log"), keep=["timestamp"])
    watch = read_table(spark, sf001, "subscriber_watch")
    for fn in (watchlist.match_watchlist, watchlist.hits_per_subscriber, watchlist.hits_hourly):
        assert_same_rows(shuffled(lambda: fn(sig, watch)), fn(sig, watch).collect(), fn.__name__)
    emps = employees.parse_employees(read_table(spark, sf001, "employee_json"))
    depts = read_table(spark, sf001, "departments")
    assert_same_rows(shuffled(lambda: employees.join_departments(emps, depts)),
                     employees.join_departments(emps, depts).collect(), "department join")


@pytest.mark.parametrize("text, whole", [
    ('{"a": 1}', True), (' {"a": {"b": []}} \n', True), ('{"a": 1} trailing', False), ('{"a": 1}, "x"', False), ('{"a": 1}]', False),
    ('{"a": 1}{"a": 1}', False), ('[{"a": 1}]', False), ('{"a": 1', False), ("", False), (None, False), ('{"a": 1, "a": 2}', False)])
def test_only_a_whole_json_object_counts(spark, text, whole):
    row = spark.createDataFrame([(text,)], "v string").select(J.member(J.parse_json_object("v"), "a").isNotNull().alias("ok")).first()
    assert row.ok == whole


def test_large_and_long_payment_amounts(spark):
    amounts = ["12345678901234.005", "0.000000000000000001", "99999999999999999999"]
    rows = [(None, f'{{"user": "u{i}", "payment": "{a}"}}'.encode(), "user_payment", 0, i, 0) for i, a in enumerate(amounts)]
    got = payments.read_payments(envelope(spark, rows)).collect()
    assert [(r.amount, r.reason) for r in got] == [(decimal.Decimal(a), None) for a in amounts]
    huge = envelope(spark, [(None, b'{"user": "u", "payment": 1e25}', "user_payment", 0, 0, 0)])
    assert payments.payment_quarantine(huge).count() == 0
    assert [r.user for r in payments.oversized_payments(huge).collect()] == ["u"]


def test_one_oversized_amount_leaves_other_totals_whole(spark):
    amounts = [("a", '"1e25"'), ("a", "1"), ("b", "2.5"), ("c", '"99999999999999999999"'), ("c", "99999999999999999999")]
    rows = [(None, f'{{"user": "{user}", "payment": {amount}}}'.encode(), "user_payment", 0, i, 0) for i, (user, amount) in enumerate(amounts)]
    good = payments.good_payments(envelope(spark, rows))
    assert_same_rows(payments.totals_by_user(good).collect(), [("a", None), ("b", decimal.Decimal("2.5")), ("c", None)])
    assert payments.grand_total(good).first().total is None
    assert payments.top_users(good).first().user == "b"


def test_numbers_with_an_exponent_keep_every_digit(spark):
    lines = ['{"user": "u", "payment": 1234567890123456.78e0}', '{"old": {"payment": 7e0}, "user": "u", "payment" : -2.50E+1}',
             '{"payment":0.1234567890123456789012345678901234567890e1, "user": "u"}', '{"user": "u", "p\\u0061yment": 5e-1}']
    got = payments.read_payments(envelope(spark, [(None, line.encode(), "user_payment", 0, i, 0) for i, line in enumerate(lines)])).orderBy("offset").collect()
    assert [(r.amount, r.reason) for r in got] == [(decimal.Decimal(a), None) for a in ("1234567890123456.78", "-25", "1.234567890123456789", "0.5")]


def test_event_start_at_the_edge_of_timestamps(spark):
    df = spark.createDataFrame([("9223372036854775",), ("9223372036854776",), ("1x",)], "v string")
    got = [r.us for r in df.select(F.unix_micros(epoch_millis_to_timestamp("v")).alias("us")).collect()]
    assert got == [9223372036854775000, None, None]


def test_small_approximate_counts_are_exact(spark):
    events = spark.range(20_000).select(
        F.lit("t").alias("tac"), (F.col("id") % 2000).cast("string").alias("eci"), F.lit(T0).alias("event_time"), F.col("id").cast("string").alias("msisdn"))
    assert cells.cell_distinct_subscribers_approx(events).where("subscribers_est != 10").count() == 0


def test_text_readers_keep_carriage_returns(spark, tmp_path):
    (tmp_path / "lines.txt").write_bytes(b"a b\r\nc\rd\n")
    assert [r.value for r in read_lines(spark, str(tmp_path)).collect()] == ["a b\r", "c\rd"]


def test_lines_read_to_a_given_schema(spark):
    lines = spark.createDataFrame([("7  anna 1.5 more",), ("x bert 2",), (" 8 carl",), (None,), ("",)], "value string")
    got = split_to_schema(lines, "id long, name string, score double").collect()
    assert [tuple(r)[1:] for r in got] == [
        (7, "anna", 1.5, True), (None, "bert", 2.0, False), (8, "carl", None, False), (None, None, None, False), (None, None, None, False)]


def test_strict_lookup_fails_on_a_missing_key(spark):
    df = spark.sql("select map('a', 1, 'b', null) as m")
    assert df.select(M.lookup_strict("m", F.lit("a")), M.lookup_strict("m", F.lit("b"))).first()[:] == (1, None)
    with pytest.raises(Exception, match="key not found: c"):
        df.select(M.lookup_strict("m", F.lit("c"))).collect()


def test_duplicate_report_tells_null_from_empty_payloads(spark):
    payloads = [(b"a", b"b"), (b"ab", b""), (None, b"ab"), (b"ab", None), (None, None), (b"", b""), (b"a", b"b")]
    log = spark.createDataFrame([("t", 0, i, bytearray(k) if k is not None else None, bytearray(v) if v is not None else None)
                                 for i, (k, v) in enumerate(payloads)],
                                "topic string, partition int, offset long, key binary, value binary")
    assert messages.duplicate_report(log.union(log.limit(1))).first()[:] == ("t", 8, 7, 6, 1, 1)
