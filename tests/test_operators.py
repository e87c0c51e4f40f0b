"""Operators against brute-force versions on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from pyspark.sql import functions as F

from fieldline.operators.cogroup import cogroup, union_totals
from fieldline.operators.merge import add_when_new, latest_per_key, merge_latest
from fieldline.operators.sequences import ordered_pattern_count, segment_summaries
from fieldline.operators.sessions import sessionize


def test_cogroup_keeps_duplicates_nulls_and_never_multiplies(spark):
    schema = "key1 string, key2 string, value bigint"
    first = spark.createDataFrame([("kiln", "red", 8), ("kiln", None, -3), ("loom", "red", 41), ("kiln", "red", 8), (None, None, None)], schema)
    second = spark.createDataFrame([("loom", "red", None), ("loom", "red", 2), ("mill", "red", 6), (None, None, 9)], schema)
    third = spark.createDataFrame([("kiln", "red", 100), ("mill", "red", -6), ("kiln", "red", 70)], schema)
    rows = cogroup({"first": first, "second": second, "third": third}, ["key1", "key2"], "value").collect()
    got = {(r.key1, r.key2): (r.first_values, r.second_values, r.third_values, r.total_value) for r in rows}
    assert got == {
        ("kiln", "red"): ([8, 8], [], [70, 100], 186), ("kiln", None): ([-3], [], [], -3),
        ("loom", "red"): ([41], [None, 2], [], 43), ("mill", "red"): ([], [6], [-6], 0), (None, None): ([None], [9], [], 9),
    }
    totals = {(r.key1, r.key2): r.total_value for r in union_totals([first, second, third], ["key1", "key2"], "value").collect()}
    assert totals == {k: v[3] for k, v in got.items()}


def test_segments_are_summed_on_their_sort(spark):
    """A table of all segments in memory would grow with the events of a task."""
    events = spark.createDataFrame([("a", 1, n, "xyyx"[n]) for n in range(4)], "user string, hour int, n int, symbol string")
    found = segment_summaries(events, "user", "hour", ["n"], "symbol", ["x", "y"])
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(map(int, r[2:])) for r in found.collect()] == [(2, 2, 2)]


def _brute_pattern(rows, pattern):
    seq = [a for _, a in sorted(rows)]
    n = 0
    for idx in combinations(range(len(seq)), len(pattern)):
        if all(seq[i] == p for i, p in zip(idx, pattern)):
            n += 1
    return n


def test_ordered_pattern_count_matches_brute_force_across_segments(spark):
    random.seed(5)
    base = dt.datetime(2026, 9, 1)
    rows = []
    for user in ["u1", "u2", "u3"]:
        for i in range(random.randint(0, 25)):
            ts = base + dt.timedelta(minutes=random.randint(0, 600))
            rows.append((user, ts, i, random.choice(["view", "click", "purchase", "cart", None, "View"])))
    rows.append(("u4", base, 1, "view"))
    df = spark.createDataFrame(rows, "user string, ts timestamp, eid int, action string")
    # Duplicate every fifth row: repeated rows must count once.
    df = df.unionByName(df.where(F.col("eid") % 5 == 0))
    pattern = ["view", "click", "purchase"]
    got = {r.user: r.matches for r in ordered_pattern_count(
        df, "user", ["ts", "eid"], "action", pattern, segment=F.date_trunc("hour", "ts")).collect()}
    for user in {r[0] for r in rows}:
        want = _brute_pattern([((ts, e), a) for u, ts, e, a in rows if u == user], pattern)
        assert got.get(user, 0) == want, user


def _brute_sessions(events, gap):
    out = []
    for user in sorted({e[0] for e in events}):
        evs = sorted(((ts, v) for u, ts, v in events if u == user), key=lambda e: e[0])
        cur = [evs[0]]
        for ts, v in evs[1:]:
            if ts - cur[-1][0] > gap:
                out.append((user, cur))
                cur = []
            cur.append((ts, v))
        out.append((user, cur))
    result = set()
    for user, evs in out:
        vals = [v for _, v in evs if v is not None]
        result.add((user, evs[0][0], evs[-1][0], len(evs), round(sum(vals), 6) if vals else None))
    return result


def test_sessionize_matches_brute_force_across_days(spark):
    random.seed(9)
    base = dt.datetime(2026, 9, 1, 22, 0)
    events = []
    for user in ["a", "b", "c"]:
        t = base
        for _ in range(random.randint(1, 40)):
            t = t + dt.timedelta(minutes=random.choice([0, 5, 29, 30, 31, 45, 200]), seconds=random.choice([0, 1]))
            events.append((user, t, random.choice([None, 1.5, -2.0, 3.25])))
    df = spark.createDataFrame(events, "user string, ts timestamp, v double")
    rows = sessionize(df, "user", "ts", "30 minutes", "v").collect()
    got = {(r.user, r.session_start, r.session_end, r.events, None if r.v is None else round(r.v, 6)) for r in rows}
    assert got == _brute_sessions(events, dt.timedelta(minutes=30))


def test_latest_per_key_and_merges_are_idempotent(spark, tmp_dir):
    schema = "k string, t int, s int, v string"
    a = spark.createDataFrame([("x", 1, 1, "old"), ("y", 5, 1, "y5")], schema)
    b = spark.createDataFrame([("x", 2, 1, "new"), ("x", 2, 0, "tie-lower"), ("y", 4, 9, "late")], schema)
    expect = {("x", "new"), ("y", "y5")}
    assert {(r.k, r.v) for r in latest_per_key(a.unionByName(b), ["k"], ["t", "s"]).collect()} == expect
    state = f"{tmp_dir}/state"
    merge_latest(spark, b, state, ["k"], ["t", "s"], batch_id="b")
    merge_latest(spark, a, state, ["k"], ["t", "s"], batch_id="a")
    final = merge_latest(spark, a, state, ["k"], ["t", "s"], batch_id="a")
    assert {(r.k, r.v) for r in final.collect()} == expect
    totals = f"{tmp_dir}/totals"
    sums = {"total": F.sum("t"), "rows": F.count(F.lit(1))}
    add_when_new(spark, a, totals, ["k"], sums, "a")
    add_when_new(spark, a, totals, ["k"], sums, "a")
    out = add_when_new(spark, b, totals, ["k"], sums, "b")
    assert {(r.k, r.total, r.rows) for r in out.collect()} == {("x", 5, 3), ("y", 9, 2)}
