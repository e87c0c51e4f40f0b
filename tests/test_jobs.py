"""End-to-end jobs through real files in a scratch folder, reading every sink back."""

from __future__ import annotations

import glob
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from fieldline.operators.enrich import stored_fetcher
from fieldline.operators.quality import RuleViolation
from fieldline.plans import customers, events, keyed, teams, words
from fieldline.sources.files import read_csv_lines

SCHEMA_JSON = json.dumps([{"name": n, "type": "STRING"} for n in [
    "email", "address", "avatar", "avg_session_length", "time_on_app", "time_on_website",
    "length_of_membership", "yearly_amount_spent"]])
HEADER = "email,address,avatar,avg_session_length,time_on_app,time_on_website,length_of_membership,yearly_amount_spent"
# Customer lines made up for the test.
GOOD = 'wren@mill.example,"7 Quarry Steps",Teal,21.1875,8.0625,40.25,1.4375,300.8125'
BAD_EMAIL = 'no-at-sign.example,"88 Kiln Row",Umber,20.5,9.25,39.75,2.5,275.25'
TWO_AT = 'two@signs@mill.example,"5 Weir End",Ochre,22.5,7.75,41.5,0.5,260.75'
NULL_TOKEN = 'finch@mill.example,NULL,Slate,9,8,7,6,5'


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")


def test_customer_quality_job_routes_email_rejects(spark, tmp_dir):
    write_files(f"{tmp_dir}/in", {"a.csv": [HEADER, GOOD, BAD_EMAIL], "b.csv": [HEADER, TWO_AT, GOOD]})
    with open(f"{tmp_dir}/schema.json", "w") as fh:
        fh.write(SCHEMA_JSON)
    good_dir, bad_dir = customers.customer_quality_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/schema.json", f"{tmp_dir}/out")
    good, bad = customers.read_outputs(spark, good_dir, bad_dir, json.loads(SCHEMA_JSON) and [
        f["name"] for f in json.loads(SCHEMA_JSON)])
    g = good.collect()
    assert len(g) == 2 and all(r.email == "wren@mill.example" for r in g)
    assert (g[0].avg_session_length, g[0].time_on_app, g[0].time_on_website, g[0].length_of_membership,
            g[0].yearly_amount_spent) == tuple(round(v, 3) for v in (21.1875, 8.0625, 40.25, 1.4375, 300.8125))
    b = bad.collect()
    assert sorted(r.email for r in b) == ["no-at-sign.example", "two@signs@mill.example"]
    assert {r.error for r in b} == {"email id is not correct"} and all(r.date_inserted for r in b)


def test_customer_quality_job_fails_and_writes_nothing(spark, tmp_dir):
    write_files(f"{tmp_dir}/in", {"a.csv": [HEADER, GOOD, NULL_TOKEN]})
    with open(f"{tmp_dir}/schema.json", "w") as fh:
        fh.write(SCHEMA_JSON)
    with pytest.raises(RuleViolation):
        customers.customer_quality_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/schema.json", f"{tmp_dir}/out")
    assert not glob.glob(f"{tmp_dir}/out/*outputs*")


def test_customer_routes_add_up_to_data_lines(spark, sf001):
    lines = customers.customer_lines(spark, sf001)
    names = customers.schema_names(spark, sf001)
    records = customers.customer_records(lines, names)
    data = customers.data_lines(lines).count()
    accepted = records.where(F.col("error").isNull()).count()
    rejected = records.where(F.col("error").isNotNull()).count()
    assert accepted + rejected == data
    reasons = customers.customer_reject_reasons(spark, sf001).agg(F.sum("lines")).first()[0]
    assert reasons == rejected


def test_incremental_load_survives_a_stop(spark, sf001):
    out = customers.customer_incremental_load(spark, sf001).collect()
    recon = {r.file_name: r for r in customers.customer_load_reconcile(spark, sf001).collect()}
    for r in out:
        assert (r.accepted, r.rejected, r.loads) == (recon[r.file_name].accepted, recon[r.file_name].rejected, 1)


def test_incremental_load_takes_each_file_once(spark, tmp_dir):
    names = [f["name"] for f in json.loads(SCHEMA_JSON)]

    def lines(files):
        rows = [(1, name, i + 1, v) for name, values in files.items() for i, v in enumerate([HEADER, *values])]
        return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, value string")

    def load(files, **how):
        return customers.incremental_customer_load(spark, lines(files), names, f"{tmp_dir}/out", **how)

    first = {"a.csv": [GOOD, BAD_EMAIL, GOOD], "b.csv": []}
    with pytest.raises(customers.LoadStopped):
        load(first, stop_before_commit=True)
    assert not os.listdir(f"{tmp_dir}/out/loads") and not os.path.exists(f"{tmp_dir}/out/completed")
    assert [load(first), load(first)] == [2, 0]
    # A load that was killed before its marker, at any of its files, leaves a part of such a folder.
    done = glob.glob(f"{tmp_dir}/out/loads/*")[0]
    for kept in range(1, 4):
        for path in sorted(glob.glob(f"{done}/*/*"))[:kept]:
            left = path.replace(done, f"{tmp_dir}/out/loads/killed-{kept}")
            os.makedirs(os.path.dirname(left), exist_ok=True)
            shutil.copy(path, left)
    assert [load(first | {"c.csv": [TWO_AT]}), load(first)] == [1, 0]
    found = {tuple(r) for r in customers.load_counts(spark, f"{tmp_dir}/out").collect()}
    assert found == {("a.csv", 2, 1, 1), ("b.csv", 0, 0, 1), ("c.csv", 0, 1, 1)}


def test_word_count_job_writes_tokens_and_one_counts_file(spark, tmp_dir):
    lines = spark.createDataFrame([("kettle on",), ("",), ("kettle\toff  kettle",), ("on the hob",)], "value string")
    tokens_dir, target = words.word_count_job(spark, lines, f"{tmp_dir}/out", prefix="counts", suffix=".json")
    assert os.path.basename(target) == "counts-00000-of-00001.json"
    assert len(glob.glob(f"{tmp_dir}/out/counts*")) == 1
    with open(target) as fh:
        counts = {d["token"]: d["count"] for d in map(json.loads, fh)}
    assert counts == {"kettle": 3, "on": 2, "off": 1, "the": 1, "hob": 1}
    assert spark.read.text(tokens_dir).count() == 8


def team_line(name, scorers, score=10):
    return json.dumps({"team_name": name, "team_score": score, "scorers": [
        {"scorer_first_name": f, "scorer_last_name": l, "goals": g, "goal_assists": a, "games": m}
        for f, l, g, a, m in scorers]})


# Players made up for the test: first name, last name, goals, assists, games.
HERONS = [("Odo", "Tarn", 2, 9, 20), ("Isla", "Fenwick", 7, 1, 18), ("Bram", "Sedge", 7, 4, 5)]


def team_inputs(spark, values):
    feed = spark.createDataFrame(
        [(i + 1, "f.jsonl", i + 1, None, v) for i, v in enumerate(values)],
        "feed_id bigint, file_name string, line_no bigint, received_at timestamp, value string",
    )
    slogan = spark.createDataFrame([("Herons", "Long legs, long balls"), ("Otters", "Slip by")], "team_name string, team_slogan string")
    body = json.dumps({"data": {"id": 1, "email": "a@x.test", "first_name": "A", "last_name": "B", "avatar": "u"}})
    replies = spark.createDataFrame([(i, 200, body) for i in range(1, 11)], "user_id bigint, status int, body string")
    return feed, slogan, stored_fetcher(replies)


def test_team_stats_compute_and_compat(spark):
    feed, slogan, fetch = team_inputs(spark, [team_line("Herons", HERONS, 30)])
    row = teams.judge_feed(feed, slogan, fetch).first()
    assert row.error is None and row.team_total_goals == 16 and row.team_slogan == "Long legs, long balls"
    assert (row.team_scorer_stats.last_name, row.team_scorer_stats.goals, row.team_scorer_stats.games) == ("Fenwick", 7, 18)
    assert (row.best_passer_stats.scorer_last_name, row.best_passer_stats.goals) == ("Tarn", 2)
    compat = teams.judge_feed(feed, slogan, fetch, compat=True).first()
    assert compat.best_passer_stats.goals == 20
    assert row.api_out.email == "a@x.test"


def test_team_job_holds_only_what_its_outputs_read(spark):
    broken = "{bad"  # made up for the test
    feed, slogan, fetch = team_inputs(spark, [team_line("Herons", HERONS), broken])
    held = teams.needed_by_outputs(teams.judge_feed(feed, slogan, fetch))
    assert "scorers" not in held.columns
    assert [r.value for r in held.sort("feed_id").collect()] == [None, broken]


def test_team_job_fail_fast_and_quarantine(spark, tmp_dir):
    values = [team_line("Herons", HERONS), team_line("Nobody", HERONS), team_line("", HERONS), team_line("Otters", []), "{bad",
              team_line("Herons", [("A", "B", 2, 2, 2), ("C", "D", 2, 3, 1)])]
    feed, slogan, fetch = team_inputs(spark, values)
    with pytest.raises(RuleViolation):
        teams.team_stats_job(spark, feed, slogan, fetch, "t_fail", table_path=f"{tmp_dir}/fail")
    assert not os.path.exists(f"{tmp_dir}/fail")
    teams.team_stats_job(spark, feed, slogan, fetch, "t_ok", dead_letter_dir=f"{tmp_dir}/dead", table_path=f"{tmp_dir}/ok")
    accepted = spark.table("t_ok").collect()
    rejected = spark.read.json(f"{tmp_dir}/dead").collect()
    assert len(accepted) == 2 and len(rejected) == 4
    second = [r for r in accepted if r.team_total_goals == 4][0]
    assert second.team_scorer_stats.first_name == "A" and second.best_passer_stats.scorer_first_name == "C"


def test_team_file_job_appends_and_stops_at_a_broken_line(spark, tmp_dir):
    _, slogan, fetch = team_inputs(spark, [])
    write_files(f"{tmp_dir}/in", {"a.jsonl": [team_line("Herons", HERONS)], "b.jsonl": [team_line("Otters", HERONS)] * 2})
    table = f"t_{os.path.basename(tmp_dir).replace('-', '_')}".lower()
    for runs in (1, 2):
        teams.team_stats_file_job(spark, f"{tmp_dir}/in", table, slogan, fetch)
        assert spark.table(table).count() == 3 * runs
    write_files(f"{tmp_dir}/in", {"c.jsonl": ["{"]})
    with pytest.raises(RuleViolation):
        teams.team_stats_file_job(spark, f"{tmp_dir}/in", table, slogan, fetch)
    assert spark.table(table).count() == 6


def test_rejects_of_every_run_can_be_replayed(spark, tmp_dir):
    _, slogan, fetch = team_inputs(spark, [])
    late = team_line("Voles", HERONS)
    split = team_line("Herons", HERONS).replace(", ", ",\r ", 1)  # JSON allows a carriage return between tokens
    write_files(f"{tmp_dir}/in", {"a.jsonl": [split, late, "{"], "b.jsonl": [late, team_line("Otters", HERONS)]})
    table, dead = f"t_{os.path.basename(tmp_dir).replace('-', '_')}".lower(), f"{tmp_dir}/dead"
    for _ in range(2):
        teams.team_stats_file_job(spark, f"{tmp_dir}/in", table, slogan, fetch, "quarantine", dead)
    assert spark.table(table).count() == 4
    mended = slogan.union(spark.createDataFrame([("Voles", "Dig in")], slogan.schema))
    for n in (1, 2):  # the second time, nothing is left to append
        teams.replay_rejects(spark, table, dead, f"{tmp_dir}/left{n}", mended, fetch)
        names = sorted(r.team_name for r in spark.table(table).collect())
        assert names == ["Herons"] * 2 + ["Otters"] * 2 + ["Voles"] * 4
        assert [r.value for r in teams.read_rejects(spark, f"{tmp_dir}/left{n}", with_run=True).collect()] == ["{"] * 2


def test_null_or_empty_team_names_stop_the_job(spark):
    def names(*lines):
        rows = [(i, line) for i, line in enumerate(lines)]
        return [r.team_name for r in teams.validated_names(spark.createDataFrame(rows, "feed_id bigint, value string")).collect()]

    good, blank = team_line("Herons", HERONS), team_line("  ", HERONS)
    assert names(good, blank, "{", team_line(7, HERONS), team_line(None, HERONS, "many"), '{"team_score": 1, "scorers": []}') == ["Herons", "  "]
    for bad in (None, ""):
        with pytest.raises(Exception, match="Team name must not be empty or NULL"):
            names(good, team_line(bad, HERONS))


def test_csv_lines_lose_only_one_header_per_file(spark, tmp_dir):
    body = ["", "a\u0001b", HEADER, "x,y\r", ""] + [f"{i},row" for i in range(3000)]
    write_files(f"{tmp_dir}/in", {"a.csv": [HEADER, *body], "b.csv": [HEADER], "c.csv": [HEADER, "only"]})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_csv_lines(spark, f"{tmp_dir}/in").select("value").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r.value for r in lines) == sorted([*body, "only"])


def test_lines_are_decoded_once(spark, sf001):
    plans = [q(spark, sf001)._jdf.queryExecution().optimizedPlan().toString() for q in (
        teams.team_feed_conformance, teams.top_scorer, teams.team_slogan_misses)]
    assert len({p.count("parse_json") for p in plans}) == 1, [p.count("parse_json") for p in plans]


def test_user_functions_compose_with_operators(spark):
    lines = spark.createDataFrame([("a b",), ("b",)], "value string")

    def doubled(df, times):  # one row to many
        return df.select(F.explode(F.array_repeat("value", times)).alias("value"))

    shout = F.udf(lambda v: v.upper())  # one row to one
    counts = lines.transform(doubled, 2).withColumn("value", shout("value")).transform(words.token_occurrences)
    assert {r.token: r["count"] for r in words.count_tokens(counts).collect()} == {"A": 2, "B": 4}


def test_jobs_that_stop_at_broken_rows_pass_checked_input(spark, sf001):
    n = teams.checked_feed(spark, sf001).count()
    for query in (teams.team_slogan_lookup, teams.team_name_validation, teams.team_stats_load):
        assert query(spark, sf001).count() == n
    assert customers.customer_quality(spark, sf001).count() > 0


def test_both_multi_source_routes_agree(spark, sf001):
    co = {(r.key1, r.key2): r.total_value for r in keyed.multi_source_cogroup(spark, sf001).collect()}
    un = {(r.key1, r.key2): r.total_value for r in keyed.multi_source_union_totals(spark, sf001).collect()}
    assert co == un


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    return path


def test_laws_on_odd_tables(spark, odd_dir):
    judged = teams.judged_feed(spark, odd_dir)
    assert judged.count() == teams.feed(spark, odd_dir).count()
    per_file = teams.team_feed_file_summary(spark, odd_dir).collect()
    assert all(r.accepted + r.rejected == r.lines and r.conforming <= r.lines for r in per_file)
    recon = customers.customer_load_reconcile(spark, odd_dir).collect()
    assert all(r.accepted + r.rejected == r.data_lines == r.lines - r.header_lines for r in recon)
    counts = words.token_counts(spark, odd_dir).agg(F.sum("count")).first()[0]
    assert counts == words.token_rows(spark, odd_dir).count()
    action_total = sum(r.events for r in events.action_counts(spark, odd_dir).collect())
    assert action_total == spark.read.parquet(os.path.join(odd_dir, "app_events.parquet")).count()
