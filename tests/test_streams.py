"""Event streams over small landing files, stopped midway and resumed, against batch results."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from fieldline.plans import events
from fieldline.streaming import jobs
from fieldline.streaming.follow_ups import FollowUps

SCHEMA = "event_id BIGINT, user_key STRING, ts TIMESTAMP, arrived_at TIMESTAMP, action STRING, channel STRING, seconds DOUBLE"
START = dt.datetime(2026, 9, 1, 22, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def deliveries():
    """Events made up for the test in order of arrival: late, early and repeated ones among them."""
    rng, rows = random.Random(11), []
    for i in range(240):
        ts = START + dt.timedelta(minutes=rng.choice([0, 10, 29, 30, 31]) + 30 * rng.randrange(12), seconds=rng.randrange(2))
        lag = rng.choice([-60, 0, 5, 5, 5, 4000, 20_000, 500_000])
        action = rng.choice(["view", "click", "purchase", "cart", "View", None])
        rows.append((i, rng.choice("abc"), ts, ts + dt.timedelta(seconds=lag), action, "app", rng.choice([None, 1.5, -2.0])))
    rows.append((999, "quiet", START, START, "cart", None, None))
    return sorted(rows + rows[::7], key=lambda r: r[3])


@pytest.fixture()
def landing(spark, tmp_dir, deliveries):
    """A stream that reads the deliveries in five batches."""
    for n in range(5):
        part = deliveries[n * len(deliveries) // 5 : (n + 1) * len(deliveries) // 5]
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/landing/part={n}")
        for folder, _, files in os.walk(f"{tmp_dir}/landing/part={n}"):
            for name in files:
                os.utime(os.path.join(folder, name), (1_600_000_000 + n, 1_600_000_000 + n))
    return lambda: spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_dir}/landing/*")


def resumed(job, landing, tmp_dir):
    """Run a job, stop it while its third batch is written but not recorded, and run it to the end."""
    job(landing(), f"{tmp_dir}/state", f"{tmp_dir}/out", stop_after_batches=2)
    return job(landing(), f"{tmp_dir}/state", f"{tmp_dir}/out")


def rows(df):
    return sorted(map(str, df.collect()))


def test_sessions_and_paths_equal_the_batch_results(spark, tmp_dir, landing, deliveries):
    batch = spark.createDataFrame(deliveries, SCHEMA)
    log = resumed(jobs.app_sessions_stream_job, landing, f"{tmp_dir}/sessions")
    assert rows(jobs.current_sessions(spark, log)) == rows(events.app_session_rows(batch))
    log = resumed(jobs.purchase_path_stream_job, landing, f"{tmp_dir}/paths")
    assert rows(jobs.current_purchase_paths(spark, log)) == rows(events.purchase_path_rows(batch))


@pytest.mark.parametrize("job", [jobs.app_sessions_stream_job, jobs.purchase_path_stream_job])
def test_copies_need_no_state_of_their_own(landing, tmp_dir, job):
    job(landing(), f"{tmp_dir}/state", f"{tmp_dir}/out")
    assert os.listdir(f"{tmp_dir}/state/state") == ["0"]  # one folder for each step that keeps state


def test_each_window_is_appended_once_when_final(spark, tmp_dir, landing, deliveries):
    log = resumed(jobs.app_action_windows_job, landing, tmp_dir)
    before = log.read(spark).count()
    found = jobs.flush_windows(spark, f"{tmp_dir}/out").read(spark).collect()
    wanted = {}
    for event_id, _, ts, arrived, action, *_ in deliveries:
        hour = ts.replace(minute=0, second=0)
        if action in events.FUNNEL_ACTIONS and arrived < hour + dt.timedelta(hours=3):
            wanted.setdefault((hour.replace(tzinfo=None), action), set()).add(event_id)
    assert 0 < before < len(found) == len(wanted)
    assert {(r.window_start, r.action): r.events for r in found} == {k: len(v) for k, v in wanted.items()}


def test_each_event_is_written_once(spark, tmp_dir, landing, deliveries):
    jobs.event_dedup_stream_job(landing(), f"{tmp_dir}/state", f"{tmp_dir}/out")
    found = [r.event_id for r in spark.read.parquet(f"{tmp_dir}/out").collect()]
    assert sorted(found) == sorted({d[0] for d in deliveries})


def test_clicks_meet_later_purchases(spark, tmp_dir, landing, deliveries):
    found = resumed(jobs.click_purchase_stream_job, landing, tmp_dir).read(spark).drop("batch_id").collect()
    events = {d[0]: d for d in deliveries if d[3] <= d[2] + dt.timedelta(days=4)}.values()
    wanted = {
        (c[0], p[0]) for c in events if c[4] == "click" for p in events
        if p[4] == "purchase" and p[1] == c[1] and c[2] < p[2] <= c[2] + dt.timedelta(hours=1)
    }
    assert sorted((r.click_id, r.purchase_id) for r in found) == sorted(wanted) and wanted


def test_abandoned_carts_are_reported_once(spark, tmp_dir, landing, deliveries):
    found = resumed(jobs.abandoned_carts_stream_job, landing, tmp_dir).read(spark).drop("batch_id").collect()
    events = {d[0]: d for d in deliveries if d[3] <= d[2] + dt.timedelta(days=4)}.values()
    wanted, limit = {}, dt.timedelta(hours=2)
    for c in events:
        due = max(c[2] + limit, c[3])
        settled = any(p[4] == "purchase" and p[1] == c[1] and c[2] <= p[2] <= c[2] + limit and p[3] <= due for p in events)
        if c[4] == "cart" and due <= deliveries[-1][3] and not settled:
            wanted[c[0]] = due.replace(tzinfo=None)
    assert sorted((r.cart_id, r.due_at) for r in found) == sorted(wanted.items()) and wanted


def test_cart_due_just_after_the_last_arrival_is_pending(spark, tmp_dir):
    after, two_hours = dt.timedelta(microseconds=400), dt.timedelta(hours=2)
    made_up = [(i, user, ts, arrived, action, None, None) for i, user, ts, arrived, action in (
        (1, "a", START, START, "cart"), (2, "b", START + after, START + after, "cart"), (3, "c", START, START + two_hours, "view"))]
    spark.createDataFrame(made_up, SCHEMA).write.parquet(f"{tmp_dir}/landing")
    events = spark.readStream.schema(SCHEMA).parquet(f"{tmp_dir}/landing")
    log = jobs.abandoned_carts_stream_job(events, f"{tmp_dir}/state", f"{tmp_dir}/out")
    assert [r.cart_id for r in log.read(spark).collect()] == [1]


def test_clicks_are_matched_by_a_join_and_old_events_forgotten(spark, tmp_dir):
    """Handing every user and hour to Python one by one takes far too long on many users."""
    found, clicks = [], FollowUps(tmp_dir, "click", "purchase", 3600)
    for batch, (day, action) in enumerate([(0, "click"), (3, "purchase"), (9, "view"), (9, "click")]):
        ts, arrived = START + dt.timedelta(minutes=batch), START + dt.timedelta(days=day)
        rows = [(batch, "a", ts if day < 9 else arrived, arrived, action, None, None)]
        pairs = clicks.pairs(spark.createDataFrame(rows, SCHEMA).coalesce(1), batch)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert "Join" in plan and "Python" not in plan and "Pandas" not in plan
        found += [(r.open_id, r.close_id) for r in pairs.collect()]
    assert found == [(0, 1)]
    assert [r.event_id for r in clicks.kept.batch(spark, 3).where("ts IS NOT NULL").collect()] == [3]


def test_a_batch_is_read_once(spark, tmp_dir, deliveries):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    clicks = FollowUps(tmp_dir, "click", "purchase", 3600)
    assert clicks.pairs(spark.createDataFrame(deliveries, SCHEMA).mapInArrow(counted, SCHEMA), 0).count() > 0
    assert reads.value == len(deliveries)
