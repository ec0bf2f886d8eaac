"""Splitting, measuring, array and map rules hold for generated inputs, checked against plain Python."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from sigflow.functions import text as T

ALPHABET = st.sampled_from(["a", "b", " ", ",", "|", "\t", "\r", "é", "\U0001F600", "\x0b", "　"])
LINES = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=60)


def drop_trailing(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def keep_empty(s: str, sep: str) -> list[str]:
    return [] if s == "" else s.split(sep)


@settings(max_examples=8, deadline=None)
@given(LINES)
def test_split_rules_match_python(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "v string")
    rows = df.select("v", T.split_drop_trailing("v", " ").alias("a"), T.split_keep_empty("v", ",").alias("b"),
                     T.split_keep_empty("v", "|", 3).alias("c"), T.whitespace_fields("v").alias("w"),
                     T.code_points("v").alias("cp"), T.utf16_units("v").alias("u"),
                     T.is_blank("v").alias("blank")).collect()
    for r in rows:
        s = r.v
        assert r.a == drop_trailing(s, " ")
        assert r.b == keep_empty(s, ",")
        assert r.c == ([] if s == "" else s.split("|", 2))
        assert r.w == s.split()
        assert r.cp == len(s) and r.u == len(s.encode("utf-16-le")) // 2
        assert r.blank == (s.strip("".join(chr(i) for i in range(0x21))) == "")


NUMS = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(-50, 50)), max_size=8))
NAMES = st.sampled_from(["Al", "Bo", "Cy", "al", ""])
SCORES = st.one_of(st.none(), st.dictionaries(NAMES, st.one_of(st.none(), st.integers(0, 5)), max_size=4))
REMOVALS = st.one_of(st.none(), st.lists(st.one_of(st.none(), NAMES), max_size=3))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(NUMS, SCORES, SCORES, REMOVALS), min_size=1, max_size=40))
def test_array_and_map_rules_match_python(spark, sheets):
    from sigflow.functions import arrays as A
    from sigflow.functions import maps as M
    df = spark.createDataFrame(sheets, "nums array<int>, scores map<string,int>, updates map<string,int>, "
                                       "removals array<string>")
    rows = df.select("nums", "scores", "updates", "removals",
                     A.keep_first_negative("nums").alias("k"), A.non_null_sum("nums").alias("s"),
                     A.sort_nulls_last("nums").alias("up"), A.sort_nulls_last("nums", False).alias("down"),
                     A.join_elements("nums", ",", "{", "}").alias("j"),
                     M.remove_then_upsert("scores", "removals", "updates").alias("m"),
                     M.invert("scores").alias("inv")).collect()
    for r in rows:
        a = r.nums
        if a is None:
            assert (r.k, r.s, r.up, r.down, r.j) == (None, None, None, None, None)
        else:
            neg = next((i for i, x in enumerate(a) if x is not None and x < 0), None)
            kept = a if neg is None else a[:neg + 1] + [x for x in a[neg + 1:] if x is not None and x > 0]
            xs = [x for x in a if x is not None]
            nulls = [None] * (len(a) - len(xs))
            assert r.k == kept
            assert r.s == (sum(xs) if xs else None)
            assert r.up == sorted(xs) + nulls and r.down == sorted(xs, reverse=True) + nulls
            assert r.j == "{" + ",".join(str(x) for x in xs) + "}"
        expected = dict(r.scores or {})
        for name in r.removals or []:
            expected.pop(name, None)
        expected.update(r.updates or {})
        assert r.m == expected
        if r.scores is None:
            assert r.inv is None
        else:
            inverted = {}
            for k, v in r.scores.items():
                if v is not None and (v not in inverted or k.encode() > inverted[v].encode()):
                    inverted[v] = k
            assert [(e.score, e.name) for e in r.inv] == sorted(inverted.items())


def _payment_reason(text):
    import decimal
    import json
    import re
    try:
        obj = json.loads(text, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
    except ValueError:
        return None, None, "malformed json"
    if not isinstance(obj, dict):
        return None, None, "malformed json"
    user, pay = obj.get("user"), obj.get("payment")
    if not isinstance(user, str):
        return None, None, "bad user"
    if pay is None:
        return user, None, "missing payment"
    if isinstance(pay, (str, decimal.Decimal)):
        t = "".join(str(pay).split())
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            return user, decimal.Decimal(t), None
    return user, None, "bad payment"


USERS = st.sampled_from(['"a"', '"zhangsan"', '"Zhangsan "', "7", "null", None])
AMOUNTS = st.sampled_from(['"1.50"', '" 2.25 "', '"-3"', '"1.2e1"', "4.75", "10", "2E0", '"x"', "null", "true",
                           '"1,5"', '".5"', None])
JUNK = st.sampled_from(["{bad", "[1,2]", "", '"s"', "not json"])  # made-up malformed messages


@st.composite
def payment_messages(draw):
    if draw(st.booleans()) and draw(st.booleans()):
        return draw(JUNK)
    members = []
    user, amount = draw(USERS), draw(AMOUNTS)
    if user is not None:
        members.append(f'"user":{user}')
    if amount is not None:
        members.append(f'"payment":{amount}')
    if draw(st.booleans()):
        members.reverse()
    return "{" + ",".join(members) + "}"


@settings(max_examples=6, deadline=None)
@given(st.lists(payment_messages(), min_size=1, max_size=50))
def test_payment_rules_match_python(spark, texts):
    import datetime as dt
    import decimal
    from sigflow.operators import payments
    from sigflow.sources.tables import ENVELOPE_SCHEMA
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(None, t.encode(), "user_payment", 0, i, t0) for i, t in enumerate(texts)],
                                ENVELOPE_SCHEMA)
    got = {r.offset: r for r in payments.read_payments(log, ["offset"]).collect()}
    for i, text in enumerate(texts):
        user, amount, reason = _payment_reason(text)
        r = got[i]
        assert r.reason == reason, text
        if reason is None:
            assert r.user == user and r.amount == amount.quantize(decimal.Decimal("1e-10")), text


FIELD = st.sampled_from(["", "0", "001", "55500000001", "net.EXAMPLE", " x", "é", "a\r"])


@st.composite
def signal_values(draw):
    kind = draw(st.sampled_from(["null", "empty", "fields"]))
    if kind == "null":
        return None
    if kind == "empty":
        return b""
    n = draw(st.integers(1, 50))
    raw = "|".join(draw(FIELD) for _ in range(n)).encode("utf-8")
    if draw(st.booleans()):
        raw += b"\xff\xfe"  # made-up invalid bytes at the end of the line
    return raw


@settings(max_examples=6, deadline=None)
@given(st.lists(signal_values(), min_size=1, max_size=60))
def test_signal_rules_match_python(spark, values):
    import datetime as dt
    from sigflow.operators import signals
    from sigflow.sources.tables import ENVELOPE_SCHEMA
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(None, v, "s", 0, i, t0) for i, v in enumerate(values)], ENVELOPE_SCHEMA)
    good = {r.offset: r for r in signals.parse_signals(log, keep=["offset"]).collect()}
    bad = {r.offset: r for r in signals.signal_quarantine(log).collect()}
    for i, v in enumerate(values):
        fields = None if v is None else ([] if v == b"" else v.decode("utf-8", "replace").split("|"))
        if fields is not None and len(fields) >= 46:
            r = good[i]
            assert (r.imsi, r.msisdn, r.tac, r.eci, r.apn) == (fields[5], fields[7], fields[41], fields[42], fields[45])
            assert i not in bad
        else:
            r = bad[i]
            assert r.field_count == (0 if fields is None else len(fields))
            assert r.reason == ("null value" if v is None else "too few fields")
            assert i not in good


PEOPLE_PART = st.sampled_from(["Ann", '"Lo', ' Bo"', "18311100", "555", " 25 ", "20", "x", "", "99999999999", "-3",
                               "+21", "F"])
STUDENT_PART = st.sampled_from(["1", "22", "x", "Ann", "F", "2147483648", "-7", "+3", "é"])
SPACES = st.sampled_from([" ", "  ", "\t", " \t "])


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(PEOPLE_PART, max_size=6), min_size=1, max_size=40),
       st.lists(st.tuples(st.lists(STUDENT_PART, max_size=6), SPACES, st.booleans()), min_size=1, max_size=40))
def test_people_and_student_lines_match_python(spark, people_rows, student_rows):
    import datetime as dt
    import re
    from sigflow.operators import people, students
    from sigflow.sources.tables import ENVELOPE_SCHEMA
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    lines = [",".join(p) for p in people_rows]
    log = spark.createDataFrame([(None, s.encode(), "people_feed", 0, i, t0) for i, s in enumerate(lines)],
                                ENVELOPE_SCHEMA)
    split = {r.offset: r for r in people.split_people(log, ["offset"]).collect()}

    def as_int(text):
        text = text.strip()
        return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and -2**31 <= int(text) < 2**31 else None
    for i, s in enumerate(lines):
        f = s.split(",")
        reason = "too few fields" if len(f) < 4 else ("bad age" if as_int(f[2]) is None else None)
        assert split[i].reason == reason, s
        if reason is None:
            assert (split[i].name, split[i].phone, split[i].age, split[i].sex) == (f[0], f[1], as_int(f[2]), f[3])
    texts = [(sp if lead else "") + sp.join(parts) for parts, sp, lead in student_rows]
    got = students.split_student_lines(spark.createDataFrame([(t,) for t in texts], "value string")).collect()
    for r in got:
        f = r.value.split()
        ok = len(f) >= 4 and as_int(f[0]) is not None and as_int(f[3]) is not None
        assert r.good == ok, r.value
        if ok:
            assert (r.id, r.name, r.gender, r.age) == (as_int(f[0]), f[1], f[2], as_int(f[3]))


AGE = st.sampled_from(["30", '"41"', '" 41"', "30.5", "true", "null", '"x"', "-2", None])
DEP = st.sampled_from(["1", '"1"', "2.0", "null", "7", None])
GENDER = st.sampled_from(['"F"', '"M"', "null", None])


@st.composite
def employee_lines(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from(["", '{"name":"x"', "[]", "plain text"]))  # made-up broken lines
    members = ['"name":"E"', '"job number":"J1"']
    for key, value in (("age", draw(AGE)), ("depId", draw(DEP)), ("gender", draw(GENDER))):
        if value is not None:
            members.append(f'"{key}":{value}')
    return "{" + ", ".join(members) + "}"


@settings(max_examples=6, deadline=None)
@given(st.lists(employee_lines(), min_size=1, max_size=40))
def test_employee_rules_match_python(spark, lines):
    import json
    import re
    from sigflow.operators import employees
    got = employees.parse_employees(spark.createDataFrame([(s,) for s in lines], "value string")).collect()
    expected = []
    for s in lines:
        try:
            obj = json.loads(s) if s else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            continue
        age, dep = obj.get("age"), obj.get("depId")
        age = (age if isinstance(age, int) and not isinstance(age, bool)
               else int(age) if isinstance(age, str) and re.fullmatch(r"[+-]?[0-9]+", age) else None)
        dep = dep if isinstance(dep, int) and not isinstance(dep, bool) else None
        expected.append((obj.get("name"), obj.get("job number"), age, obj.get("gender"), dep))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
