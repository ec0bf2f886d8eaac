"""Operators that order events in blocks of time or offsets, on random rows with very short blocks, and word vectors.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sigflow.operators import capacity, cells, offsets, sheets, stays
from sigflow.operators.fields import Feed, load_feeds, reject_feed_lines
from tests.compare import assert_same_rows

EVENTS = "msisdn string, event_time timestamp, topic string, partition int, offset long, tac string, eci string, apn string, end_time timestamp"
START = dt.datetime(2026, 3, 2, 23, tzinfo=dt.timezone.utc)


def minutes(n):
    return START + dt.timedelta(minutes=n)


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    rows = [(rng.choice(["", "s1", "s1", "s2", "s3"]), minutes(rng.choice([0, 1, rng.randrange(200), 3000])), "t", rng.randrange(2), i, "1", rng.choice("aaab"),
             rng.choice(["Net", "net", ""]), minutes(rng.randrange(400)) if rng.random() < .9 else None) for i in range(150)]
    return rows + rows[:20]


@pytest.mark.parametrize("block_minutes", [1, 7, 100_000])
def test_stays_do_not_depend_on_blocks(spark, events, block_minutes):
    got = stays.cell_stays(spark.createDataFrame(events, EVENTS), block_minutes).collect()
    expected = []
    for who in ("s1", "s2", "s3"):
        own = sorted({(r[1], *r[2:7]) for r in events if r[0] == who})
        moves = [r for before, r in zip([None, *own], own) if before is None or before[4:] != r[4:]]
        for before, r, after in zip([None, *moves], moves, [*moves[1:], None]):
            expected.append((who, *r[4:], r[0], after and after[0], *(before[4:] if before else (None, None))))
    assert_same_rows(got, expected)


def test_dwell_times_sum_to_the_last_stay(spark, events):
    df = stays.cell_stays(spark.createDataFrame(events, EVENTS))
    total = {r.msisdn: r.t for r in stays.dwell_per_cell(df).groupBy("msisdn").agg(F.sum("dwell_ms").alias("t")).collect()}
    span = df.groupBy("msisdn").agg(((F.unix_millis(F.max("entered")) - F.unix_millis(F.min("entered")))).alias("t"))
    assert total == {r.msisdn: r.t for r in span.collect()}


@pytest.mark.parametrize("block_minutes", [1, 10, 1440])
def test_peak_load_does_not_depend_on_blocks(spark, events, block_minutes):
    got = capacity.apn_peak_load(spark.createDataFrame(events, EVENTS), block_minutes).collect()
    spans = [(r[7].lower(), r[1], r[8]) for r in dict.fromkeys(events) if r[8] and r[8] >= r[1]]
    expected = []
    for apn, day in {(a, s.date()) for a, s, _ in spans}:
        starts = [s for a, s, _ in spans if a == apn and s.date() == day]
        most, at = max((sum(a == apn and s <= t <= e for a, s, e in spans), START - t, t) for t in starts)[::2]
        expected.append((apn, day, len(starts), most, at))
    assert_same_rows(got, expected)


@pytest.mark.parametrize("block_minutes", [1, 15, 100_000])
def test_silences_do_not_depend_on_blocks(spark, block_minutes):
    rng = random.Random(5)
    seen = {cell: sorted(rng.choice([rng.randrange(60), rng.randrange(500, 520), 700]) for _ in range(n)) for cell, n in (("a", 80), ("b", 9), ("c", 1))}
    rows = [("t", 0, i, "1", cell, minutes(m)) for i, (cell, m) in enumerate((c, m) for c, ms in seen.items() for m in ms)]
    signals = spark.createDataFrame(rows + rows[:5], "topic string, partition int, offset long, tac string, eci string, timestamp timestamp")
    span = spark.createDataFrame([(minutes(-10), minutes(900))], "first_arrival timestamp, last_arrival timestamp")
    expected = [("1", cell, minutes(a), b and minutes(b), 60.0 * ((b or 900) - a), 910 * 60 / len(ms)) for cell, ms in seen.items()
                for a, b in zip(ms, [*ms[1:], None]) if (b or 900) - a > 2 * 910 / len(ms)]
    assert expected
    assert_same_rows(capacity.cell_silences(signals, span, times=2, block_minutes=block_minutes).collect(), expected)


@pytest.mark.parametrize("block_bits", [0, 3, 40])
def test_unread_messages_do_not_depend_on_blocks(spark, block_bits):
    rng = random.Random(7)
    log = [("t", p, rng.randrange(20, 90)) for p in range(3) for _ in range(60)]
    store = [(f"g{i}", "t", i % 5, rng.randrange(0, 100)) for i in range(40)]
    got = offsets.consumer_lag(spark.createDataFrame(log, "topic string, partition int, offset long"),
                               spark.createDataFrame(store, "group_id string, topic string, partition int, next_offset long"), block_bits).collect()
    stored = {(g, p): n for g, _, p, n in store}
    assert {(r.group_id, r.partition): r.unread for r in got} == {
        (g, p): len({o for _, q, o in log if q == p and o >= stored.get((g, p), 0)})
        for g, p in set(stored) | {(g, p) for g, _ in stored for p in range(3)}}


def test_retention_of_an_empty_log(spark):
    none = spark.createDataFrame([], EVENTS)
    assert cells.subscriber_retention(none).count() == 0
    assert stays.cell_neighbours(stays.cell_stays(none)).count() == 0
    assert capacity.apn_peak_load(none).count() == 0


def test_a_missing_name_is_named(spark):
    rows = spark.createDataFrame([(1, {"ann": 3, "bo": None}, {"bo": 5, "cy": 1})], "sheet_id long, scores map<string,int>, updates map<string,int>")
    assert_same_rows(sheets.map_lookup_strict(rows).collect(), [(1, "ann", 3), (1, "bo", 5)])
    assert_same_rows(sheets.map_lookup_strict(rows, F.array(F.lit("cy"))).collect(), [(1, "cy", 1)])
    with pytest.raises(SparkRuntimeException, match="key not found: Ann"):
        sheets.map_lookup_strict(rows, F.array(F.lit("ann"), F.lit("Ann"))).collect()


def test_feeds_keep_their_own_separator_and_types(spark):
    lines = lambda *values: spark.createDataFrame([(v,) for v in values], "value string")
    feeds = [Feed("a", lines("1||x", " 2 | 3.50 |y|more", "3|4", None, "x|1|z", "99999999999|1|z"), "|", "n int, price decimal(9,2), name string"),
             Feed("b", lines("", "one.two", '"q"'), "..", "name string"),
             Feed("c", lines("2026-03-02\t7", "soon\t7"), "\t", "day date, n long")]
    got = load_feeds(feeds)
    assert got.columns == ["feed", "n", "price", "name", "day"]
    assert_same_rows(got.select("feed", "n", F.col("price").cast("string"), "name", "day").collect(), [
        ("a", 2, "3.50", "y", None), ("b", None, None, "", None), ("b", None, None, "one.two", None), ("b", None, None, '"q"', None),
        ("c", 7, None, None, dt.date(2026, 3, 2))])
    assert_same_rows(reject_feed_lines(feeds).collect(), [
        ("a", "1||x", "price is not decimal(9,2)"), ("a", "3|4", "too few fields"), ("a", None, "null line"), ("a", "x|1|z", "n is not int"),
        ("a", "99999999999|1|z", "n is not int"), ("c", "soon\t7", "day is not date")])


def two_kinds(sizes, words, seed=0):
    """Lines of two kinds that share no words."""
    rng = random.Random(seed)
    return [(" ".join(f"{kind}{rng.randrange(words[i])}" for _ in range(5 + 10 * i)),) for i, kind in enumerate("ab") for _ in range(sizes[i])]
