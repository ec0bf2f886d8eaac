"""Plain-Python statements of what each job returns, row by row, for small tables.

These are deliberately naive (lists and dicts, no Spark) so that they can be
checked by reading; tests compare every job against them.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json
import math
import os
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
DIGITS = re.compile(r"[0-9]+")
INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TWO = decimal.Decimal("0.01")


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def floor_time(ts: dt.datetime, seconds: int) -> dt.datetime:
    us = (ts - EPOCH) // dt.timedelta(microseconds=1)
    step = seconds * 1_000_000
    return EPOCH + dt.timedelta(microseconds=us - us % step)


def utc_day(ts: dt.datetime) -> dt.date:
    return ts.astimezone(UTC).date()


def round2(x: decimal.Decimal) -> decimal.Decimal:
    return x.quantize(TWO, rounding=decimal.ROUND_HALF_UP)


# ---------------------------------------------------------------- signals

def signal_rows(tables_dir):
    """Every signal_log row with its fields (None for a null value)."""
    out = []
    for r in load(tables_dir, "signal_log"):
        text = decode(r["value"])
        fields = None if text is None else ([] if text == "" else text.split("|"))
        out.append((r, fields))
    return out


def good_signals(tables_dir):
    for r, f in signal_rows(tables_dir):
        if f is not None and len(f) >= 46:
            yield dict(topic=r["topic"], partition=r["partition"], offset=r["offset"], timestamp=r["timestamp"],
                       key=r["key"], imsi=f[5], msisdn=f[7], tac=f[41], eci=f[42], apn=f[45], start=f[9])


def signal_events(tables_dir):
    for s in good_signals(tables_dir):
        if DIGITS.fullmatch(s["start"]):
            s["event_time"] = EPOCH + dt.timedelta(milliseconds=int(s["start"]))
            yield s


def signal_quarantine(tables_dir):
    out = []
    for r, f in signal_rows(tables_dir):
        if f is None:
            out.append((r["topic"], r["partition"], r["offset"], 0, "null value"))
        elif len(f) < 46:
            out.append((r["topic"], r["partition"], r["offset"], len(f), "too few fields"))
    return out


def parsed_signal_store(tables_dir):
    seen = {}
    for s in good_signals(tables_dir):
        seen[(s["topic"], s["partition"], s["offset"])] = (
            s["topic"], s["partition"], s["offset"], s["timestamp"], s["imsi"], s["msisdn"], s["tac"], s["eci"],
            s["apn"], utc_day(s["timestamp"]))
    return list(seen.values())


def watched(tables_dir):
    return {w["product_no"] for w in load(tables_dir, "subscriber_watch") if w["product_no"] is not None}


def watchlist_hits_per_subscriber(tables_dir):
    stats = {n: [0, None, None] for n in watched(tables_dir)}
    for s in good_signals(tables_dir):
        if s["msisdn"] in stats:
            st = stats[s["msisdn"]]
            st[0] += 1
            st[1] = s["timestamp"] if st[1] is None else min(st[1], s["timestamp"])
            st[2] = s["timestamp"] if st[2] is None else max(st[2], s["timestamp"])
    return [(n, *v) for n, v in stats.items()]


def watchlist_hits_hourly(tables_dir):
    nums = watched(tables_dir)
    c = collections.Counter((s["msisdn"], floor_time(s["timestamp"], 3600))
                            for s in good_signals(tables_dir) if s["msisdn"] in nums)
    return [(m, h, n) for (m, h), n in c.items()]


def cell_hourly_activity(tables_dir):
    recs, subs = collections.Counter(), collections.defaultdict(set)
    for s in signal_events(tables_dir):
        k = (s["tac"], s["eci"], floor_time(s["event_time"], 3600))
        recs[k] += 1
        if s["msisdn"] != "":
            subs[k].add(s["msisdn"])
    return [(*k, n, len(subs[k])) for k, n in recs.items()]


def cell_distinct_subscribers(tables_dir):
    subs = collections.defaultdict(set)
    for s in signal_events(tables_dir):
        if s["msisdn"] != "":
            subs[(s["tac"], s["eci"], utc_day(s["event_time"]))].add(s["msisdn"])
    return [(*k, len(v)) for k, v in subs.items()]


def apn_usage_daily(tables_dir):
    recs, subs = collections.Counter(), collections.defaultdict(set)
    for s in signal_events(tables_dir):
        k = (s["apn"].lower(), utc_day(s["event_time"]))
        recs[k] += 1
        if s["msisdn"] != "":
            subs[k].add(s["msisdn"])
    return [(*k, n, len(subs[k])) for k, n in recs.items()]


def subscriber_last_location(tables_dir):
    best = {}
    for s in signal_events(tables_dir):
        if s["msisdn"] == "":
            continue
        key = (s["event_time"], s["partition"], s["offset"])
        if s["msisdn"] not in best or key > best[s["msisdn"]][0]:
            best[s["msisdn"]] = (key, s)
    return [(m, s["event_time"], s["tac"], s["eci"], s["apn"]) for m, (_, s) in best.items()]


def top_subscribers(tables_dir, n=10):
    c = collections.Counter(s["msisdn"] for s in good_signals(tables_dir) if s["msisdn"] != "")
    total = sum(c.values())
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:n]
    return [(i + 1, m, k, k / total) for i, (m, k) in enumerate(ranked)]


def late_signal_report(tables_dir):
    agg = {}
    for s in signal_events(tables_dir):
        lag = (s["timestamp"] - s["event_time"]).total_seconds()
        h = floor_time(s["timestamp"], 3600)
        a = agg.setdefault(h, [0, 0, None])
        a[0] += 1
        a[1] += lag > 600
        a[2] = lag if a[2] is None else max(a[2], lag)
    return [(h, *a) for h, a in agg.items()]


def signal_window_counts(tables_dir):
    msgs, keys = collections.Counter(), collections.defaultdict(set)
    for r in load(tables_dir, "signal_log"):
        w = floor_time(r["timestamp"], 60)
        msgs[w] += 1
        if r["key"] is not None:
            keys[w].add(bytes(r["key"]))
    return [(w, n, len(keys[w])) for w, n in msgs.items()]


def offset_commit(tables_dir, group="cep_watch"):
    """Rows of the new store, without committed_at (the commit time is the caller's)."""
    batch = {}
    for r in load(tables_dir, "signal_log"):
        k = (r["topic"], r["partition"])
        batch[k] = max(batch.get(k, r["offset"]), r["offset"])
    out = [(s["group_id"], s["topic"], s["partition"], s["next_offset"]) for s in load(tables_dir, "offset_store")
           if not (s["group_id"] == group and (s["topic"], s["partition"]) in batch)]
    return out + [(group, t, p, o + 1) for (t, p), o in batch.items()]


def files_to_topic(tables_dir, topic="cepUserPhone"):
    return [(topic, None, r["value"].encode("utf-8")) for r in load(tables_dir, "text_files")
            if r["value"].strip("".join(chr(i) for i in range(0x21))) != ""]


def decode_messages(tables_dir):
    return [(r["topic"], r["partition"], r["offset"], decode(r["key"]), decode(r["value"]))
            for r in load(tables_dir, "message_log")]


def people_filter_topic_files(tables_dir, group="people_filter"):
    rows = [r for r in load(tables_dir, "message_log") if r["topic"] == "people_feed"]
    first = {}
    for r in rows:
        k = (r["topic"], r["partition"])
        first[k] = min(first.get(k, r["offset"]), r["offset"])
    stored = {}
    for s in load(tables_dir, "offset_store"):
        if s["group_id"] == group:
            stored[(s["topic"], s["partition"])] = s["next_offset"]
    out = []
    for r in rows:
        k = (r["topic"], r["partition"])
        start = max(stored[k], first[k]) if k in stored else first[k]
        if r["offset"] < start:
            continue
        p = person(decode(r["value"]))
        if p and "183111" in p[1] and 20 <= p[2] <= 30:
            out.append((r["topic"], r["partition"], r["offset"], f"[{p[0]},{p[1]},{p[2]}]"))
    return out


def person(line):
    if line is None:
        return None
    f = line.split(",")
    if len(f) < 4:
        return None
    age = f[2].strip()
    if not INTEGER.fullmatch(age) or not -2**31 <= int(age) < 2**31:
        return None
    return f[0], f[1], int(age), f[3]


# ---------------------------------------------------------------- payments

def payment_reasons(tables_dir):
    """(row, user, amount, reason) for every user_payment message."""
    out = []
    for r in load(tables_dir, "message_log"):
        if r["topic"] != "user_payment":
            continue
        text = decode(r["value"])
        try:
            obj = json.loads(text, parse_float=decimal.Decimal, parse_int=decimal.Decimal) if text else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            out.append((r, None, None, "malformed json"))
            continue
        user, pay = obj.get("user"), obj.get("payment")
        if not isinstance(user, str):
            out.append((r, None, None, "bad user"))
            continue
        if pay is None:
            out.append((r, user, None, "missing payment"))
            continue
        if isinstance(pay, (str, decimal.Decimal)) and not isinstance(pay, bool):
            t = "".join(str(pay).split())
            if DECIMAL.fullmatch(t):
                out.append((r, user, decimal.Decimal(t), None))
                continue
        out.append((r, user, None, "bad payment"))
    return out


def good_payments(tables_dir):
    return [(r, u, a) for r, u, a, why in payment_reasons(tables_dir) if why is None and u != "zhangsan"]


def payment_quarantine(tables_dir):
    return [(r["partition"], r["offset"], decode(r["value"]), why)
            for r, _, _, why in payment_reasons(tables_dir) if why is not None]


def _sum_by(rows, key):
    acc, cnt = {}, collections.Counter()
    for r, u, a in rows:
        k = key(r, u)
        acc[k] = acc.get(k, decimal.Decimal(0)) + a
        cnt[k] += 1
    return acc, cnt


def payment_batch_totals(tables_dir):
    acc, _ = _sum_by(good_payments(tables_dir), lambda r, u: (floor_time(r["timestamp"], 60), u))
    return [(w, u, round2(v)) for (w, u), v in acc.items()]


def payment_running_totals(tables_dir):
    acc, _ = _sum_by(good_payments(tables_dir), lambda r, u: u)
    return [(u, round2(v)) for u, v in acc.items()]


def payment_daily_totals(tables_dir):
    acc, cnt = _sum_by(good_payments(tables_dir), lambda r, u: (u, utc_day(r["timestamp"])))
    return [(u, d, cnt[(u, d)], round2(v)) for (u, d), v in acc.items()]


def payment_grand_total(tables_dir):
    rows = good_payments(tables_dir)
    return [(len(rows), round2(sum(a for _, _, a in rows)) if rows else None)]


def payment_top_users(tables_dir, n=10):
    totals = sorted(payment_running_totals(tables_dir), key=lambda ut: (-ut[1], ut[0].encode("utf-8")))[:n]
    return [(i + 1, u, t) for i, (u, t) in enumerate(totals)]


# ---------------------------------------------------------------- employees and students

def employees(tables_dir):
    out = []
    for r in load(tables_dir, "employee_json"):
        line = r["value"]
        if not line:
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue

        def text(v):
            return None if v is None else (v if isinstance(v, str) else json.dumps(v))
        age = obj.get("age")
        if isinstance(age, bool) or not (isinstance(age, int) or (isinstance(age, str) and INTEGER.fullmatch(age))):
            age = None
        dep = obj.get("depId")
        dep = dep if isinstance(dep, int) and not isinstance(dep, bool) else None
        out.append(dict(name=text(obj.get("name")), job=text(obj.get("job number")),
                        age=None if age is None else int(age), gender=text(obj.get("gender")), depId=dep))
    return out


def employee_records(tables_dir):
    return [(e["name"], e["job"], e["age"], e["gender"], e["depId"]) for e in employees(tables_dir)]


def employee_department_join(tables_dir):
    depts = load(tables_dir, "departments")
    emps = employees(tables_dir)
    out, staffed = [], set()
    for e in emps:
        hits = [d for d in depts if e["depId"] is not None and d["depId"] == e["depId"]]
        for d in hits:
            out.append((e["name"], e["job"], e["age"], e["gender"], e["depId"], d["depId"], d["name"]))
            staffed.add(d["depId"])
        if not hits:
            out.append((e["name"], e["job"], e["age"], e["gender"], e["depId"], None, None))
    for d in depts:
        if d["depId"] not in staffed:
            out.append((None, None, None, None, None, d["depId"], d["name"]))
    return out


def department_report(tables_dir):
    groups = {}
    for name, _, age, gender, *_ in [(r[6], r[0], r[2], r[3]) for r in employee_department_join(tables_dir)]:
        g = groups.setdefault(name, [None, 0])
        if age is not None:
            g[0] = age if g[0] is None else max(g[0], age)
        g[1] += gender is not None
    return [(n, a, c) for n, (a, c) in groups.items()]


def oldest_employee_per_department(tables_dir):
    def k(s):
        return (-1, b"") if s is None else (0, s.encode("utf-8"))
    best = {}
    for e in employees(tables_dir):
        if e["depId"] is None or e["age"] is None:
            continue
        key = (e["age"], k(e["job"]), k(e["name"]))
        if e["depId"] not in best or key > best[e["depId"]][0]:
            best[e["depId"]] = (key, e)
    return [(d, e["name"], e["job"], e["age"]) for d, (_, e) in best.items()]


def student_load(tables_dir):
    rows = [(r["id"], r["name"], r["gender"], r["age"]) for r in load(tables_dir, "student_table")]
    for r in load(tables_dir, "student_lines"):
        f = r["value"].split()
        if len(f) >= 4 and INTEGER.fullmatch(f[0]) and INTEGER.fullmatch(f[3]) \
                and all(-2**31 <= int(x) < 2**31 for x in (f[0], f[3])):
            rows.append((int(f[0]), f[1], f[2], int(f[3])))
    return rows


def student_messages(tables_dir):
    out = []
    for r in load(tables_dir, "message_log"):
        if r["topic"] != "student_info":
            continue
        text = decode(r["value"])
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        i, n = obj.get("id"), obj.get("name")
        i = None if i is None else (i if isinstance(i, str) else json.dumps(i))
        n = None if n is None else (n if isinstance(n, str) else json.dumps(n))
        label = None if i is None or n is None else f"student:{i}: {n}!"
        out.append((decode(r["key"]), i, n, label))
    return out


def student_json_encode(tables_dir):
    out = []
    for r in load(tables_dir, "student_table"):
        body = {}
        if r["id"] is not None:
            body["id"] = str(r["id"])
        if r["name"] is not None:
            body["name"] = r["name"]
        out.append(("student", body))
    return out


# ---------------------------------------------------------------- sheets

def sheets(tables_dir):
    rows = load(tables_dir, "number_sheets")
    for r in rows:
        for m in ("scores", "updates"):
            if r[m] is not None:
                r[m] = dict(r[m])
    return rows


def array_positions(d):
    return [(s["sheet_id"], i, len(s["nums"]) - 1 - i, v) for s in sheets(d) for i, v in enumerate(s["nums"] or [])]


def array_filter_map(d):
    out = []
    for s in sheets(d):
        a = s["nums"]
        out.append((s["sheet_id"], None if a is None else [None if x is None else 2 * x for x in a],
                    None if a is None else [2 * x for x in a if x is not None and x % 2 == 0]))
    return out


def array_keep_first_negative(d):
    out = []
    for s in sheets(d):
        a = s["nums"]
        if a is None:
            out.append((s["sheet_id"], None))
            continue
        neg = next((i for i, x in enumerate(a) if x is not None and x < 0), None)
        kept = a if neg is None else a[:neg + 1] + [x for x in a[neg + 1:] if x is not None and x > 0]
        out.append((s["sheet_id"], kept))
    return out


def array_stats(d):
    out = []
    for s in sheets(d):
        xs = [x for x in (s["nums"] or []) if x is not None]
        ws = [w for w in (s["words"] or []) if w is not None]
        out.append((s["sheet_id"], sum(xs) if xs else None, max(xs) if xs else None, min(xs) if xs else None,
                    max(ws, key=lambda w: w.encode("utf-8")) if ws else None))
    return out


def array_sorted(d):
    out = []
    for s in sheets(d):
        a = s["nums"]
        if a is None:
            out.append((s["sheet_id"], None, None))
            continue
        xs, nulls = [x for x in a if x is not None], [x for x in a if x is None]
        out.append((s["sheet_id"], sorted(xs) + nulls, sorted(xs, reverse=True) + nulls))
    return out


def array_to_string(d):
    out = []
    for s in sheets(d):
        a = s["nums"]
        if a is None:
            out.append((s["sheet_id"], None, None))
            continue
        xs = [str(x) for x in a if x is not None]
        out.append((s["sheet_id"], " and ".join(xs), "{" + ",".join(xs) + "}"))
    return out


def nested_grid(d):
    out = []
    for s in sheets(d):
        for r in range(s["grid_rows"]):
            for c in range(s["grid_cols"]):
                out.append((s["sheet_id"], "grid", r, c, 42 if (r, c) == (1, 2) else 0))
            for c in range(r + 1):
                out.append((s["sheet_id"], "triangle", r, c, 0))
    return out


def map_lookup(d):
    out = []
    for s in sheets(d):
        m = s["scores"] or {}
        for i, name in enumerate(s["removals"] or []):
            present = name in m
            score = m.get(name)
            out.append((s["sheet_id"], i, name, present, score, score if present else 0))
    return out


def map_update(d):
    out = []
    for s in sheets(d):
        m = dict(s["scores"] or {})
        for k in s["removals"] or []:
            m.pop(k, None)
        m.update(s["updates"] or {})
        out.append((s["sheet_id"], m))
    return out


def map_sorted_entries(d):
    return [(s["sheet_id"], i, k, v) for s in sheets(d)
            for i, (k, v) in enumerate(sorted((s["scores"] or {}).items(), key=lambda kv: kv[0].encode("utf-8")))]


def map_invert(d):
    out = []
    for s in sheets(d):
        inv = {}
        for k, v in (s["scores"] or {}).items():
            if v is not None and (v not in inv or k.encode("utf-8") > inv[v].encode("utf-8")):
                inv[v] = k
        out.extend((s["sheet_id"], v, k) for v, k in inv.items())
    return out


def subscriber_daily_activity(tables_dir):
    acc = {}
    for s in signal_events(tables_dir):
        if s["msisdn"] == "":
            continue
        a = acc.setdefault((s["msisdn"], utc_day(s["event_time"])), [0, set(), None, None])
        a[0] += 1
        a[1].add((s["tac"], s["eci"]))
        a[2] = s["event_time"] if a[2] is None else min(a[2], s["event_time"])
        a[3] = s["event_time"] if a[3] is None else max(a[3], s["event_time"])
    return [(m, d, a[0], len(a[1]), a[2], a[3]) for (m, d), a in acc.items()]


def signal_durations_by_apn(tables_dir):
    acc = {}
    for r, f in signal_rows(tables_dir):
        if f is None or len(f) < 46 or not DIGITS.fullmatch(f[9]) or not DIGITS.fullmatch(f[10]):
            continue
        d = (int(f[10]) - int(f[9])) / 1000.0
        a = acc.setdefault(f[45].lower(), [0, 0, []])
        a[0] += 1
        if d < 0:
            a[1] += 1
        else:
            a[2].append(d)
    return [(k, a[0], a[1], sum(a[2]) / len(a[2]) if a[2] else None, max(a[2]) if a[2] else None)
            for k, a in acc.items()]


def subscriber_sessions(tables_dir, gap_s=1800):
    times = collections.defaultdict(list)
    for s in signal_events(tables_dir):
        if s["msisdn"] != "":
            times[s["msisdn"]].append(s["event_time"])
    out = []
    for m, ts in times.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if (t - last).total_seconds() > gap_s:
                out.append((m, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        out.append((m, start, last, n))
    return out


def cell_changes(tables_dir):
    days = collections.defaultdict(list)
    for s in signal_events(tables_dir):
        if s["msisdn"] != "":
            days[(s["msisdn"], utc_day(s["event_time"]))].append(
                ((s["event_time"], s["partition"], s["offset"]), (s["tac"], s["eci"])))
    out = []
    for (m, d), recs in days.items():
        recs.sort()
        changes = sum(1 for a, b in zip(recs, recs[1:]) if a[1] != b[1])
        out.append((m, d, len(recs), changes))
    return out


# ---------------------------------------------------------------- stays, load, silences, retention

def positioned(rows):
    """One row per log position."""
    return {(s["topic"], s["partition"], s["offset"]): s for s in rows}.values()


def stays(tables_dir):
    """`(msisdn, cell, entered, left, cell before)` in milliseconds, by walking through each subscriber's records."""
    by_subscriber = collections.defaultdict(list)
    for s in positioned(signal_events(tables_dir)):
        if s["msisdn"] != "":
            by_subscriber[s["msisdn"]].append((int(s["start"]), s["topic"], s["partition"], s["offset"], (s["tac"], s["eci"])))
    for msisdn, records in by_subscriber.items():
        entered, here, before = None, None, None
        for start, *_, cell in sorted(records):
            if cell != here:
                if here is not None:
                    yield msisdn, here, entered, start, before
                entered, here, before = start, cell, here
        yield msisdn, here, entered, None, before


def day_of(millis):
    return (EPOCH + dt.timedelta(milliseconds=millis)).date()


def subscriber_dwell_per_cell(tables_dir):
    rows = collections.defaultdict(lambda: [0, None])
    for msisdn, cell, entered, left, _ in stays(tables_dir):
        row = rows[(msisdn, day_of(entered), *cell)]
        row[0] += 1
        if left is not None:
            row[1] = (row[1] or 0) + left - entered
    return [(*k, *v) for k, v in rows.items()]


def cell_neighbours(tables_dir):
    moves = collections.defaultdict(list)
    for msisdn, cell, _, _, before in stays(tables_dir):
        if before is not None:
            moves[before, cell].append(msisdn)
    return [(*a, *b, len(who), len(set(who)), len(moves.get((b, a), []))) for (a, b), who in list(moves.items())]


def apn_peak_load(tables_dir):
    """Counts, at every start, the records around it."""
    ends = {(r["topic"], r["partition"], r["offset"]): f[10] for r, f in signal_rows(tables_dir) if f is not None and len(f) >= 46}
    spans = collections.defaultdict(list)
    for s in positioned(signal_events(tables_dir)):
        end = ends[s["topic"], s["partition"], s["offset"]]
        if DIGITS.fullmatch(end) and int(end) >= int(s["start"]):
            spans[s["apn"].lower()].append((int(s["start"]), int(end)))
    out = []
    for apn, records in spans.items():
        days = collections.defaultdict(list)
        for start, _ in records:
            days[day_of(start)].append(start)
        for day, starts in days.items():
            count, at = max((sum(a <= t <= b for a, b in records), -t) for t in set(starts))
            out.append((apn, day, len(starts), count, EPOCH + dt.timedelta(milliseconds=-at)))
    return out


def cell_silences(tables_dir, times=5):
    every = [r["timestamp"] for r in load(tables_dir, "signal_log")]
    length, last = (max(every) - min(every)).total_seconds(), max(every)
    arrivals = collections.defaultdict(list)
    for s in positioned(good_signals(tables_dir)):
        arrivals[s["tac"], s["eci"]].append(s["timestamp"])
    out = []
    for cell, seen in arrivals.items():
        seen.sort()
        for a, b in zip(seen, [*seen[1:], None]):
            gap = ((b or last) - a).total_seconds()
            if gap > times * (length / len(seen)):
                out.append((*cell, a, b, gap, length / len(seen)))
    return out


def subscriber_retention(tables_dir):
    days = collections.defaultdict(set)
    for s in signal_events(tables_dir):
        if s["msisdn"] != "":
            days[s["msisdn"]].add(utc_day(s["event_time"]))
    cohorts = collections.Counter(min(d) for d in days.values())
    active = collections.Counter((min(d), (day - min(d)).days) for d in days.values() for day in d)
    return [(first, later, n, cohorts[first], n / cohorts[first]) for (first, later), n in active.items()]


def consumer_lag(tables_dir):
    log = collections.defaultdict(set)
    for name in ("signal_log", "message_log"):
        for r in load(tables_dir, name):
            log[r["topic"], r["partition"]].add(r["offset"])
    stored = {(r["group_id"], r["topic"], r["partition"]): r["next_offset"] for r in load(tables_dir, "offset_store")}
    read = {(group, topic) for group, topic, _ in stored}
    out = []
    for group, topic, partition in set(stored) | {(g, t, p) for g, t in read for topic, p in log if topic == t}:
        at, offsets = stored.get((group, topic, partition)), log.get((topic, partition))
        first, end = (min(offsets), max(offsets) + 1) if offsets else (None, None)
        if at is None:
            state = "never committed"
        elif not offsets:
            state = "no log"
        else:
            state = ("stale" if at < first else "behind") if at < end else "caught up" if at == end else "past end"
        out.append((group, topic, partition, at, first, end, sum(at is None or o >= at for o in offsets or ()), state))
    return out


# ---------------------------------------------------------------- words, feeds, strict lookup

def file_keywords(tables_dir, n=10):
    counts, files = collections.defaultdict(collections.Counter), set()
    for r in load(tables_dir, "text_files"):
        files.add(r["file_name"])
        counts[r["file_name"]].update(w for w in r["value"].split(" ") if w)
    holding = collections.Counter(w for c in counts.values() for w in c)
    out = []
    for name, words in counts.items():
        scored = sorted((-round(k * math.log((len(files) + 1) / (holding[w] + 1)), 6), w.encode(), k) for w, k in words.items())
        out += [(name, i, w.decode(), k, -score) for i, (score, w, k) in enumerate(scored[:n], 1)]
    return out


def feed_lines(tables_dir):
    """`(feed, line, fields by name, reason)`; the fields are None for a bad line."""
    control = "".join(map(chr, range(0x21)))
    people = [decode(r["value"]) for r in load(tables_dir, "message_log") if r["topic"] == "people_feed"]
    for feed, lines, separator, names in (("students", [r["value"] for r in load(tables_dir, "student_lines")], " ", ["id", "name", "gender", "age"]),
                                          ("people", people, ",", ["name", "phone", "age", "sex"])):
        for line in lines:
            fields = [] if line is None else [f.strip(control) for f in line.split(separator)]
            reason = "null line" if line is None else "too few fields" if len(fields) < 4 else None
            row = dict(zip(names, fields))
            for name in names if reason is None else ():
                if name in ("id", "age"):
                    if INTEGER.fullmatch(row[name]) and -2 ** 31 <= int(row[name]) < 2 ** 31:
                        row[name] = int(row[name])
                    else:
                        reason = reason or f"{name} is not int"
            yield feed, line, row, reason


def schema_driven_load(tables_dir):
    return [(feed, *(row.get(name) for name in ("id", "name", "phone", "gender", "sex", "age")))
            for feed, _, row, reason in feed_lines(tables_dir) if reason is None]


def schema_driven_rejects(tables_dir):
    return [(feed, line, reason) for feed, line, _, reason in feed_lines(tables_dir) if reason]


def map_lookup_strict(tables_dir):
    return [(r["sheet_id"], name, {**dict(r["scores"]), **dict(r["updates"] or [])}[name])
            for r in load(tables_dir, "number_sheets") for name, _ in r["scores"] or []]


# ---------------------------------------------------------------- near misses, student updates

def watchlist_near_misses(tables_dir):
    def plain(number):
        kept = re.sub("[^0-9+]", "", number)
        kept = next((kept[len(code):] for code in ("+86", "0086") if kept.startswith(code)), kept)
        return kept.replace("+", "")

    listed = watched(tables_dir)
    records = collections.Counter(s["msisdn"] for s in positioned(good_signals(tables_dir)))
    return [(w, m, n, records.get(w, 0)) for w in listed if plain(w) for m, n in list(records.items()) if m not in listed and plain(m) == plain(w)]


def student_sync(tables_dir):
    newest = {}
    for r in load(tables_dir, "message_log"):
        try:
            obj = json.loads(decode(r["value"]) or "", parse_float=str) if r["topic"] == "student_info" else None
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("name"), str) and (isinstance(obj.get("id"), str) or type(obj.get("id")) is int):
            if DIGITS.fullmatch(str(obj["id"])) and int(obj["id"]) < 2 ** 31:
                place = (r["timestamp"], r["partition"], r["offset"])
                newest[int(obj["id"])] = max(newest.get(int(obj["id"]), (place, obj["name"])), (place, obj["name"]))
    table = load(tables_dir, "student_table")
    known = {t["id"] for t in table}
    return ([(t["id"], newest[t["id"]][1] if t["id"] in newest else t["name"], t["gender"], t["age"]) for t in table]
            + [(i, name, None, None) for i, (_, name) in newest.items() if i not in known])
