"""As-of joins, overlapping intervals and similar names against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest

from fieldline.functions.text import strip_whitespace
from fieldline.operators.asof import asof_join
from fieldline.operators.intervals import peak_overlap
from fieldline.operators.patterns import pattern_runs
from fieldline.operators.similar import closest_names
from fieldline.plans import sheets, teams

START = dt.datetime(2026, 9, 1, 21)


def test_asof_join_finds_the_row_current_at_each_time(spark):
    rng = random.Random(1)
    hours = lambda: rng.choice([None, *(START + dt.timedelta(hours=h) for h in range(0, 200, rng.choice([1, 7])))])
    left = [(i, rng.choice(["a", "a", "b", "c", None]), hours()) for i in range(150)]
    right = [(rng.choice(["a", "b", None, "d"]), hours(), rng.randrange(4), rng.choice([None, "x", "y"])) for _ in range(80)]
    right = list({r[:3]: r for r in right}.values())
    found = asof_join(
        spark.createDataFrame(left, "id int, k string, at timestamp"),
        spark.createDataFrame(right + right[::4], "k string, since timestamp, version int, note string"), "k", "at", "since", ["version"],
    )
    assert found.columns == ["id", "k", "at", "since", "version", "note"]
    wanted = []
    for row in left:
        known = [r for r in right if None not in (row[1], row[2], r[1]) and r[0] == row[1] and r[1] <= row[2]]
        wanted.append(row + (max(known, key=lambda r: r[1:3])[1:] if known else (None,) * 3))
    assert Counter(map(tuple, found.collect())) == Counter(wanted)


def test_feed_lines_stand_beside_the_sheet_of_their_time(spark, sf001):
    lines = teams.team_feed_parse(spark, sf001).where("NOT corrupt").select("feed_id", "team_name", "team_score").collect()
    arrived = {r.feed_id: r.received_at for r in teams.feed(spark, sf001).select("feed_id", "received_at").collect()}
    issued = {}
    for r in sheets.sheets(spark, sf001).select("team_name", "updated_at", "sheet_id", "team_score").collect():
        issued.setdefault(r.team_name, []).append((r.updated_at, r.sheet_id, r.team_score))
    wanted = Counter()
    for r in lines:
        known = [s for s in issued.get(r.team_name, []) if s[0] <= arrived[r.feed_id]]
        at, sheet, score = max(known, key=lambda s: s[:2]) if known else (None,) * 3
        wanted[r.feed_id, r.team_name, arrived[r.feed_id], r.team_score, sheet, at, score] += 1
    assert Counter(map(tuple, sheets.team_feed_sheet_asof(spark, sf001).collect())) == wanted


def test_peak_overlap_counts_every_instant(spark):
    rng = random.Random(2)
    rows = [(START, START + dt.timedelta(hours=30)), (None, START), (START, None), (START, START - dt.timedelta(1))]
    for _ in range(150):
        start = START + dt.timedelta(minutes=rng.choice([0, 30, 59, 60]) + 60 * rng.randrange(9), seconds=rng.randrange(3))
        rows.append((start, start + dt.timedelta(seconds=rng.choice([0, 0, 1, 2, 59, 3600, 9000]))))
    found = peak_overlap(spark.createDataFrame(rows, "a timestamp, b timestamp"), "a", "b").collect()
    real = [r for r in rows if None not in r and r[0] <= r[1]]
    hours = [START + dt.timedelta(hours=h) for h in range(31)]
    for hour, r in zip(hours, sorted(found), strict=True):
        inside = [(a, b) for a, b in real if a < hour + dt.timedelta(hours=1) and b >= hour]
        running = {t: sum(a <= t <= b for a, b in inside) for t in {max(a, hour) for a, _ in inside}}
        peak = max(running.values())
        assert tuple(r) == (hour, peak, min(t for t, n in running.items() if n == peak), len(inside))


@pytest.mark.parametrize("pattern", ["a+ b? c+ d", "a? b* c d", "a b d", "d", "b* a? d"])
def test_pattern_runs_equal_a_plain_matcher(spark, pattern):
    rng, limit = random.Random(pattern), 3 * 3600
    rows = [(1, "u", None, "a"), (2, None, START, "a"), (None, "u", START, "a"), (3, "u", START, None)]
    for user in "uvw":
        at, symbol = START, "a"
        for i in range(250):
            at += dt.timedelta(seconds=rng.choice([0, 0, 60, 1800, 3600, 3600, 5400]))
            symbol = rng.choice([symbol, *"abcdx", chr(min(ord(symbol) + 1, ord("d")))])
            rows.append((1000 * ord(user) + rng.randrange(500) * 1000 + i, user, at, symbol))
    found = pattern_runs(
        spark.createDataFrame(rows + rows[::3], "id long, user string, at timestamp, symbol string").repartition(7),
        "user", "at", "id", "symbol", [(s[0], s[1:]) for s in pattern.split()], limit,
    )
    names, wanted = [s[0] for s in pattern.split()], []
    for user in "uvw":
        own = sorted((r[2], r[0], r[3]) for r in rows if r[1] == user and None not in r and r[3] in names)
        for end in range(len(own)):
            starts = [s for s in range(end + 1) if (own[end][0] - own[s][0]).total_seconds() <= limit]
            texts = {s: "".join(r[2] for r in own[s : end + 1]) for s in starts if own[end][2] == names[-1]}
            fits = [s for s, text in texts.items() if re.fullmatch(pattern.replace(" ", ""), text)]
            if fits:
                wanted.append((user, own[end][1], own[fits[0]][0], own[end][0], *[texts[fits[0]].count(n) for n in names]))
    assert wanted and sorted(map(tuple, found.collect())) == sorted(wanted)


def test_pattern_steps_are_checked(spark):
    rows = spark.createDataFrame([], "id long, user string, at timestamp, symbol string")
    for steps in ([], [("a", "+")], [("a", ""), ("a", "")], [("a", "{2}"), ("b", "")]):
        with pytest.raises(ValueError, match="step"):
            pattern_runs(rows, "user", "at", "id", "symbol", steps, 60)
    assert pattern_runs(rows, "user", "at", "id", "symbol", [("a", "+"), ("b", "")], 60).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_closest_names_lose_no_pair_within_two_edits(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abé🙂 ", k=rng.choice([0, 1, 2, 3, 13, 14, 15, 16, 40])))
    known = [word() for _ in range(60)] + ["Terns", "terns ", "TERNS", None]
    names = ["ternz", "　Terns\t", "terrrns", "trn", None, "x" * 3000]
    for k in known[:60]:
        t = list(k)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(t) + 1)
            t[at : at + rng.randrange(2)] = rng.choice(["", "a", "Z"])
        names.append("".join(t))
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "team string")
    found = {r.team: (r.edits, r.suggestion) for r in closest_names(frame(names), frame(known), "team").collect()}
    fold = {r[0]: r[1].lower() for r in frame(names + known).select("team", strip_whitespace("team")).collect() if r[0] is not None}
    for name in set(names) - {None}:
        best = min((edits(fold[name], fold[k]) if len(name) < 100 else 99, k) for k in known if k is not None)
        assert found.get(name) == (best if best[0] <= 2 else None), name


def test_misspelt_teams_get_a_suggestion(spark, sf001):
    misses = {r.team_name: r.lines for r in teams.team_slogan_misses(spark, sf001).collect()}
    found = teams.team_name_suggestions(spark, sf001).collect()
    assert {r.team_name: r.lines for r in found} == misses and len(found) == len(misses)
    known = [r.team_name for r in teams.slogans(spark, sf001).collect()]
    for r in found:
        best = min((edits(r.team_name.strip().lower(), k.strip().lower()), k) for k in known)
        assert (r.edits, r.suggestion) == (best if best[0] <= 2 else (None, None))
