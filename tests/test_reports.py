"""Reports without reference SQL, recomputed here in plain Python from the rows they build on."""

from __future__ import annotations

import io
import json
import logging
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldline.operators.enrich import fetch_distinct, http_fetcher
from fieldline.plans import customers, keyed, sheets, teams, words
from fieldline.sinks.tables import log_rows


@pytest.fixture(scope="module")
def accepted(spark, sf001):
    return customers.accepted_customers(spark, sf001, with_keys=True).collect()


@pytest.fixture(scope="module")
def lines(spark, sf001):
    """Feed lines accepted by the team rules, as rows."""
    return teams.judged_feed(spark, sf001).where("error IS NULL").select("feed_id", "team_name", "scorers", "team_total_goals").collect()


def test_customers_by_email(spark, sf001, accepted):
    groups = defaultdict(list)
    for r in accepted:
        groups[r.email].append(r)
    twice = {(e, len(g), len({str(r.yearly_amount_spent) for r in g})) for e, g in groups.items() if len(g) > 1}
    assert {tuple(r) for r in customers.customer_duplicate_emails(spark, sf001).collect()} == twice
    latest = [max(g, key=lambda r: (r.file_name, r.line_no, r.line_id)) for g in groups.values()]
    found = customers.customer_upsert_by_email(spark, sf001)
    assert sorted(str(tuple(r)) for r in found.collect()) == sorted(str(tuple(r[c] for c in found.columns)) for r in latest)


def test_spend_models(spark, sf001, accepted):
    figures = np.array([[r[c] for c in customers.NUMERIC_FIELDS] for r in accepted])
    spend = np.sort(figures[~np.isnan(figures[:, 4]), 4])
    for q, value in customers.approx_spend_quantiles(spark, sf001).collect():
        assert np.searchsorted(spend, value) - 1 <= q * len(spend) <= np.searchsorted(spend, value, "right") + 1
    figures = figures[np.isfinite(figures).all(1)]
    left = np.column_stack([np.ones(len(figures)), figures[:, :4]])
    wanted = np.linalg.lstsq(left, figures[:, 4], rcond=None)[0]
    assert np.allclose([r.coefficient for r in customers.spend_regression(spark, sf001).collect()], wanted, rtol=1e-5)
    differences = figures[:, 4] - left @ wanted
    far = np.flatnonzero(np.abs(differences) > 3 * np.sqrt((differences**2).mean()))
    outliers = customers.customer_spend_outliers(spark, sf001).collect()
    assert len(far) and np.allclose(sorted(r.difference for r in outliers), sorted(differences[far]), rtol=1e-6)
    assert all(np.isclose(r.expected + r.difference, r.yearly_amount_spent) for r in outliers)
    segments = customers.customer_segments(spark, sf001).collect()
    assert len(segments) == 4 and sum(r.customers for r in segments) >= len(figures)


def test_spend_outliers_of_made_up_customers(spark):
    rng = np.random.default_rng(4)
    usage = rng.uniform(1, 50, (200, 4))
    spend = 7.1 + usage @ [25.7, 38.6, 0.3, 61.2]
    schema = "email string, " + ", ".join(f"{c} double" for c in customers.NUMERIC_FIELDS)
    frame = lambda y: spark.createDataFrame([(f"c{i}@x.org", *map(float, u), float(v)) for i, (u, v) in enumerate(zip(usage, y))], schema)
    assert customers.spend_outliers(frame(spend)).count() == 0
    assert customers.spend_outliers(frame(spend).limit(0)).count() == 0
    spend[[3, 8, 9]] += [900, -900, np.nan]
    rows = frame(spend)
    found = customers.spend_outliers(rows.union(rows.where("email = 'c3@x.org'"))).collect()
    assert sorted(r.email for r in found) == ["c3@x.org", "c3@x.org", "c8@x.org"]


def test_team_and_player_totals(spark, sf001, lines):
    goals, players = defaultdict(list), defaultdict(list)
    for r in lines:
        goals[r.team_name].append(r.team_total_goals)
        for s in r.scorers:
            players[r.team_name, s.scorer_first_name, s.scorer_last_name].append((s.goals, s.goal_assists))
    assert {tuple(r) for r in teams.team_goal_totals(spark, sf001).collect()} == {
        (t, len(g), sum(g), max(g)) for t, g in goals.items()}
    assert {tuple(r) for r in teams.player_career_totals(spark, sf001).collect()} == {
        (*p, len(v), sum(g for g, _ in v), sum(a for _, a in v)) for p, v in players.items()}


def test_replayed_rejects_reach_the_table_once(spark, sf001, lines):
    found = {r.feed_id: r for r in teams.team_reject_replay(spark, sf001).collect()}
    assert len(found) == teams.feed(spark, sf001).count() == teams.team_reject_replay(spark, sf001).count()
    assert {i for i, r in found.items() if r.status == "loaded"} == {r.feed_id for r in lines}
    missing = {r.team_name for r in teams.team_slogan_misses(spark, sf001).collect()}
    known = {r.team_name for r in teams.slogans(spark, sf001).collect()}
    typed = teams.team_feed_parse(spark, sf001).where("NOT corrupt").collect()
    assert missing == {r.team_name for r in typed if r.team_name} - known
    recovered = {r.feed_id for r in typed if r.team_name in missing and r.scorers}
    assert {i for i, r in found.items() if r.status == "replayed"} == recovered and recovered
    assert all((r.team_slogan == "Slogan pending") == (r.status == "replayed") for r in found.values())


def test_user_replies(spark, sf001):
    stored = {r.user_id: r for r in teams.replies(spark, sf001).collect()}

    def data(body):
        try:
            found = json.loads(body)
        except ValueError:
            return None
        return found.get("data") if isinstance(found, dict) and isinstance(found.get("data"), dict) else None

    for r in teams.api_reply_decode(spark, sf001).collect():
        own = data(stored[r.user_id].body)
        assert r.has_data == (own is not None)
        assert (r.id, r.email, r.last_name) == tuple((own or {}).get(k) for k in ("id", "email", "last_name"))
    for r in teams.api_user_enrichment(spark, sf001).collect():
        assert r.ok and r.email == data(stored[r.api_id].body)["email"]


def test_http_replies_with_a_given_opener(spark):
    def answer(url, timeout):  # stands in for a user service
        if url.endswith("/3"):
            raise OSError("no route")
        reply = io.BytesIO(f"user {url[-1]}".encode())
        reply.status = 200
        return reply

    keys = spark.createDataFrame([(1,), (2,), (1,), (3,), (None,)], "id int")
    found = fetch_distinct(keys, "id", http_fetcher("http://users.example/{key}", open_url=answer)).collect()
    assert {tuple(r) for r in found} == {(1, 200, "user 1"), (2, 200, "user 2"), (3, 0, "no route")}


def test_every_row_is_logged(spark, tmp_dir):
    log_rows(spark.range(50).repartition(3), handler=lambda: logging.FileHandler(f"{tmp_dir}/rows.log"))
    with open(f"{tmp_dir}/rows.log") as file:
        assert sorted(file) == sorted(f"{{'id': {i}}}\n" for i in range(50))


def test_sheet_history_does_not_depend_on_batches(spark, sf001, tmp_dir):
    every = sheets.sheets(spark, sf001)
    late, early = every.where("matchday < 10"), every.where("matchday >= 10 OR matchday IS NULL")
    for batch in (early, late, early):
        history = sheets.merge_history(spark, batch, f"{tmp_dir}/history")
    assert Counter(history.collect()) == Counter(sheets.team_sheet_history(spark, sf001).collect())
    current = {(r.team_name, r.sheet_id) for r in sheets.team_sheet_upsert(spark, sf001).collect()}
    assert {(r.team_name, r.sheet_id) for r in history.where("valid_to IS NULL").collect()} == current


def test_players_of_both_sources(spark):
    # Teams and players made up for the test.
    def line(team, *players):
        return json.dumps({"team_name": team, "team_score": 1, "scorers": [
            {"scorer_first_name": f, "scorer_last_name": "Reed", "goals": g, "goal_assists": 0, "games": 1} for f, g in players]})

    feed = spark.createDataFrame(
        [(1, 5, line("Terns", ("Ada", 9))), (2, 5, line("Terns", ("Ada", 2), ("Ada", 1), ("Bo", 4), ("Cy", 1))), (3, 6, "{}"), (4, 1, line("Terns"))],
        "feed_id bigint, at bigint, value string").withColumn("received_at", F.timestamp_seconds("at"))
    players = "array<struct<scorer_first_name: string, scorer_last_name: string, goals: bigint>>"
    own = spark.createDataFrame(
        [(1, "Terns", 1, [("Ada", "Reed", 7)]), (2, "Terns", 2, [("Ada", "Reed", 3), ("Bo", "Reed", 5), ("Di", "Reed", 0), (None, "Reed", 1), ("Cy", "Reed", None)])],
        f"sheet_id bigint, team_name string, at bigint, scorers {players}").withColumn("updated_at", F.timestamp_seconds("at"))
    found = {r.scorer_first_name: (r.feed_goals, r.sheet_goals, r.status) for r in sheets.reconcile_players(feed, own).collect()}
    assert found == {"Ada": (3, 3, "equal"), "Bo": (4, 5, "different"), "Cy": (1, None, "feed_only"), "Di": (None, 0, "sheet_only")}


def test_remaining_reports(spark, sf001):
    plain = keyed.multi_source_cogroup(spark, sf001).collect()
    assert Counter(str((r.key1, r.key1, *r[2:])) for r in plain) == Counter(
        str(tuple(r)) for r in keyed.multi_source_cogroup_compat(spark, sf001).collect())
    stats = sheets.team_sheet_stats(spark, sf001).collect()
    exported = [json.loads(r.json) for r in sheets.team_stats_json_export(spark, sf001).collect()]
    assert Counter(map(str, exported)) == Counter(str(r.asDict(recursive=True)) for r in stats)
    counts = {r.token: r["count"] for r in words.token_counts(spark, sf001).collect()}
    total = sum(counts.values())
    assert words.approx_distinct_tokens(spark, sf001).first()[0] == pytest.approx(len(counts), rel=0.03)
    assert {r.token for r in words.approx_top_tokens(spark, sf001).collect()} >= {t for t, n in counts.items() if n >= total / 1000}
