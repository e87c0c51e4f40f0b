"""App usage events: counts, de-duplication, lateness, funnel paths and sessions.

``app_events`` has one row per delivery; redelivered copies share an ``event_id`` and are
identical. One user holds a large share of the rows, so nothing here sorts a whole
user's events in one task: per-user work is split into time buckets first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.operators.intervals import peak_overlap
from fieldline.operators.patterns import pattern_runs
from fieldline.operators.sequences import ordered_pattern_count
from fieldline.operators.sessions import sessionize
from fieldline.session import materialize, work_path
from fieldline.sources.tables import read_table

EVENT_COLUMNS = ["event_id", "user_key", "ts", "arrived_at", "action", "channel", "seconds"]
# The funnel actions, exact text.
FUNNEL_ACTIONS = ("view", "click", "cart", "purchase")
# The purchase path counted per user.
PURCHASE_PATH = ("view", "click", "purchase")
# A purchase's journey, event by event, and the longest time it may take.
JOURNEY_STEPS = (("view", "+"), ("click", "?"), ("cart", "+"), ("purchase", ""))
JOURNEY_SECONDS = 7 * 86_400
# Events arriving later than this after their time count as late.
LATE_AFTER_SECONDS = 3600
SESSION_GAP_SECONDS = 1800
# Binary logarithm of a user sketch's size: a standard error of about 0.6 %.
USER_SKETCH_SIZE = 15
# A purchase within so long follows a click, or settles a cart.
CLICK_TO_PURCHASE_SECONDS, CART_TO_PURCHASE_SECONDS = 3600, 7200
SESSION_GAP = f"{SESSION_GAP_SECONDS} seconds"


def app_events(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, "app_events", list(columns or EVENT_COLUMNS))


def dedup_events(df: DataFrame) -> DataFrame:
    """One row per event_id (copies are identical, so any copy will do)."""
    return df.dropDuplicates(["event_id"])


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_events(spark, data_dir, ["action"]).groupBy("action").agg(F.count(F.lit(1)).alias("events"))


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_events(app_events(spark, data_dir))


def _funnel(df: DataFrame) -> DataFrame:
    return df.where(F.col("action").isin(*FUNNEL_ACTIONS))


def daily_action_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and funnel action: distinct events and distinct users."""
    df = _funnel(app_events(spark, data_dir, ["event_id", "user_key", "ts", "action"]))
    return df.groupBy(F.to_date("ts").alias("day"), "action").agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("user_key").alias("users")
    )


def lag_seconds(arrived: Column | str = "arrived_at", ts: Column | str = "ts") -> Column:
    """Delivery delay in seconds (negative when an event arrives before its time)."""
    a = F.col(arrived) if isinstance(arrived, str) else arrived
    t = F.col(ts) if isinstance(ts, str) else ts
    return (F.unix_micros(a) - F.unix_micros(t)) / F.lit(1_000_000.0)


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    df = dedup_events(app_events(spark, data_dir, ["event_id", "ts", "arrived_at"]))
    lag = lag_seconds()
    return df.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag > LATE_AFTER_SECONDS).alias("late"),
        F.count_if(lag < 0).alias("early"),
        F.max(lag).alias("max_lag_seconds"),
    )


def purchase_path_rows(events: DataFrame, key: str = "user_key") -> DataFrame:
    """Per ``key``: ways view, click, purchase occur in order of (ts, event_id); 0 when none.

    Copies of an event are dropped on the window sort. Every key of the input gets a
    row, so keys with no path events are added from a distinct pass over the keys.
    """
    counted = ordered_pattern_count(
        events, key, ["ts", "event_id"], "action", list(PURCHASE_PATH),
        segment=F.date_trunc("hour", "ts"),
    )
    keys = events.select(key).distinct()
    return keys.join(counted, key, "left").select(
        key, F.coalesce("matches", F.lit(0).cast("decimal(38,0)")).alias("matches")
    )


def purchase_path_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_path_rows(app_events(spark, data_dir, ["event_id", "user_key", "ts", "action"]))


def purchase_path_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase path per user and channel, to compare app and web funnels.

    A null channel is one of its own; a path never mixes channels.
    """
    events = app_events(spark, data_dir, ["event_id", "user_key", "ts", "action", "channel"])
    keyed = events.withColumn("who", F.struct("user_key", "channel")).drop("user_key", "channel")
    return purchase_path_rows(keyed, "who").select("who.user_key", "who.channel", "matches")


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The views, click and carts that led straight to each purchase, within seven days."""
    events = app_events(spark, data_dir, ["event_id", "user_key", "ts", "action"])
    runs = pattern_runs(events, "user_key", "ts", "event_id", "action", JOURNEY_STEPS, JOURNEY_SECONDS)
    return runs.select(
        F.col("end_id").alias("purchase_id"), "user_key", "started_at", F.col("ended_at").alias("purchased_at"),
        F.col("n_view").alias("views"), F.col("n_click").alias("clicks"), F.col("n_cart").alias("carts"),
    )


def approx_distinct_users_by_action(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    df = _funnel(app_events(spark, data_dir, ["user_key", "action"]))
    return df.groupBy("action").agg(F.approx_count_distinct("user_key", rsd).cast("bigint").alias("users"))


def app_session_rows(events: DataFrame) -> DataFrame:
    """Sessions per user over de-duplicated events with a 30-minute inactivity gap."""
    return sessionize(events, "user_key", "ts", SESSION_GAP, "seconds", copies_of="event_id")


def session_slot() -> Column:
    """The half hour of an event's time. Events of one half hour never lie a session gap apart."""
    return F.floor(F.unix_micros("ts") / F.lit(SESSION_GAP_SECONDS * 1_000_000)).alias("slot")


def activity_spans(events: DataFrame, **sums: Column) -> DataFrame:
    """First and last time, number of events and ``sums`` per user and half hour.

    Sessions can be read from these spans alone (``span_sessions``).
    """
    return events.groupBy("user_key", session_slot()).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("events"),
        *[total.alias(name) for name, total in sums.items()],
    )


def span_sessions(spans: DataFrame, value: str | None = None) -> DataFrame:
    """Sessions per user from ``activity_spans``, with the sum of ``value``."""
    return sessionize(spans, "user_key", "first_ts", SESSION_GAP, value, until="last_ts", count="events")


def usage_figures(events: DataFrame) -> DataFrame:
    """The usage figures of the customer file for every user, from raw events.

    Minutes per session (mean length, time on app, time on website) and years since the
    user's first event, counted back from the latest event of all. Seconds that are null or
    not finite add nothing.
    """
    def minutes(channel: str) -> Column:
        usable = (F.col("channel") == channel) & (F.abs("seconds") < float("inf"))  # NaN is above infinity
        return F.sum(F.when(usable, F.col("seconds")).otherwise(0.0)) / 60

    spans = materialize(activity_spans(dedup_events(events), app=minutes("app"), web=minutes("web")))
    length = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 60e6
    sessions = span_sessions(spans).groupBy("user_key").agg(F.count(F.lit(1)).alias("sessions"), F.avg(length).alias("avg_session_length"))
    totals = spans.groupBy("user_key").agg(F.sum("app").alias("app"), F.sum("web").alias("web"), F.min("first_ts").alias("first"))
    latest = spans.agg(F.max(F.unix_micros("last_ts"))).scalar()
    return sessions.join(totals, "user_key").select(
        "user_key", "sessions", "avg_session_length",
        (F.col("app") / F.col("sessions")).alias("time_on_app"),
        (F.col("web") / F.col("sessions")).alias("time_on_website"),
        ((latest - F.unix_micros("first")) / (365 * 86_400e6)).alias("length_of_membership"),
    )


def customer_usage_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_figures(app_events(spark, data_dir, ["event_id", "user_key", "ts", "channel", "seconds"]))


def app_sessions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_session_rows(app_events(spark, data_dir, ["event_id", "user_key", "ts", "seconds"]))


def save_daily_users(events: DataFrame, path: str) -> None:
    """Save one small sketch of the distinct users of each UTC day."""
    users = F.hll_sketch_agg("user_key", F.lit(USER_SKETCH_SIZE))
    events.groupBy(F.to_date("ts").alias("day")).agg(users.alias("users")).write.mode("append").parquet(path)


def trailing_users(saved: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Estimated distinct users in the days up to each saved day, from the saved sketches alone."""
    reach = F.sequence("day", F.date_add("day", max(spans) - 1))
    reached = saved.select(F.explode(reach).alias("to"), "day", "users").join(saved.select(F.col("day").alias("to")).distinct(), "to")
    back = F.date_diff("to", "day")
    return reached.groupBy(F.col("to").alias("day")).agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(F.when(back < n, F.col("users")))).alias(f"users_{n}d") for n in spans]
    )


def active_users_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users of every day."""
    path = work_path(spark, "daily-users")
    save_daily_users(app_events(spark, data_dir, ["user_key", "ts"]), path)
    return trailing_users(spark.read.parquet(path))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users first seen in one week are active in each later week.

    Events are reduced to one row per user and week first, so a busy user weighs no more
    than any other.
    """
    week = F.to_date(F.date_trunc("week", "ts"))
    weeks = materialize(app_events(spark, data_dir, ["user_key", "ts"]).select("user_key", week.alias("week")).distinct())
    cohorts = weeks.groupBy("user_key").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    after = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = weeks.join(cohorts, "user_key").groupBy("cohort_week", after.alias("weeks_after")).agg(F.count(F.lit(1)).alias("active_users"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_after", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak of sessions running at the same time in every hour, for sizing the service."""
    sessions = app_session_rows(app_events(spark, data_dir, ["event_id", "user_key", "ts", "seconds"]))
    return peak_overlap(sessions, "session_start", "session_end").select(
        F.col("period_start").alias("hour_start"), "peak", "peak_at", F.col("intervals").alias("sessions")
    )


# Reference SQL (DuckDB, tables registered as views under their names).

ACTION_COUNTS_SQL = """
SELECT action, count(*) AS events FROM app_events GROUP BY action
"""

EVENT_DEDUP_SQL = """
SELECT DISTINCT event_id, user_key, ts, arrived_at, action, channel, seconds FROM app_events
"""

DAILY_ACTION_USERS_SQL = """
SELECT CAST(ts AS DATE) AS day, action,
       count(DISTINCT event_id) AS events, count(DISTINCT user_key) AS users
FROM app_events
WHERE action IN ('view', 'click', 'cart', 'purchase')
GROUP BY 1, 2
"""

LATE_EVENT_REPORT_SQL = """
WITH d AS (SELECT DISTINCT event_id, ts, arrived_at FROM app_events),
l AS (SELECT ts, (epoch_us(arrived_at) - epoch_us(ts)) / 1000000.0 AS lag FROM d)
SELECT CAST(ts AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE lag > 3600) AS late,
       count(*) FILTER (WHERE lag < 0) AS early,
       max(lag) AS max_lag_seconds
FROM l GROUP BY 1
"""

# Running counts per user: views before each click, then view-click pairs before each purchase.
PURCHASE_PATH_COUNT_SQL = """
WITH d AS (SELECT DISTINCT event_id, user_key, ts, action FROM app_events),
v AS (
  SELECT *, coalesce(sum(CASE WHEN action = 'view' THEN 1 ELSE 0 END) OVER (
      PARTITION BY user_key ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS views_before
  FROM d),
c AS (
  SELECT *, coalesce(sum(CASE WHEN action = 'click' THEN CAST(views_before AS HUGEINT) ELSE 0 END) OVER (
      PARTITION BY user_key ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pairs_before
  FROM v)
SELECT user_key, CAST(sum(CASE WHEN action = 'purchase' THEN pairs_before ELSE 0 END) AS DECIMAL(38,0)) AS matches
FROM c GROUP BY user_key
"""

PURCHASE_PATH_BY_CHANNEL_SQL = """
WITH d AS (SELECT DISTINCT event_id, user_key, channel, ts, action FROM app_events),
v AS (
  SELECT *, coalesce(sum(CASE WHEN action = 'view' THEN 1 ELSE 0 END) OVER (
      PARTITION BY user_key, channel ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS views_before
  FROM d),
c AS (
  SELECT *, coalesce(sum(CASE WHEN action = 'click' THEN CAST(views_before AS HUGEINT) ELSE 0 END) OVER (
      PARTITION BY user_key, channel ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pairs_before
  FROM v)
SELECT user_key, channel, CAST(sum(CASE WHEN action = 'purchase' THEN pairs_before ELSE 0 END) AS DECIMAL(38,0)) AS matches
FROM c GROUP BY user_key, channel
"""

# The actions of the seven days up to each purchase as one letter each, matched as text.
PURCHASE_JOURNEYS_SQL = """
WITH d AS (
  SELECT DISTINCT event_id, user_key, ts, action, CASE action WHEN 'view' THEN 'v' WHEN 'click' THEN 'c' WHEN 'cart' THEN 'k' ELSE 'p' END AS letter
  FROM app_events WHERE action IN ('view', 'click', 'cart', 'purchase')),
b AS (
  SELECT p.event_id, p.user_key, p.ts, string_agg(e.letter, '' ORDER BY e.ts, e.event_id) AS letters, list(e.ts ORDER BY e.ts, e.event_id) AS times
  FROM d p JOIN d e ON e.user_key = p.user_key AND e.ts >= p.ts - INTERVAL 168 HOUR AND (e.ts < p.ts OR (e.ts = p.ts AND e.event_id <= p.event_id))
  WHERE p.action = 'purchase' GROUP BY ALL),
j AS (SELECT *, regexp_extract(letters, 'v+c?k+p$') AS run FROM b)
SELECT event_id AS purchase_id, user_key, times[len(times) - len(run) + 1] AS started_at, ts AS purchased_at,
       len(run) - len(replace(run, 'v', '')) AS views, len(run) - len(replace(run, 'c', '')) AS clicks, len(run) - len(replace(run, 'k', '')) AS carts
FROM j WHERE run <> ''
"""

APP_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT event_id, user_key, ts, seconds FROM app_events),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_key ORDER BY ts) IS NULL
                   OR ts > lag(ts) OVER (PARTITION BY user_key ORDER BY ts) + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM d),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_key ORDER BY ts
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, sum(seconds) AS seconds
FROM s GROUP BY user_key, sid
"""

CUSTOMER_USAGE_FIGURES_SQL = """
WITH d AS (SELECT DISTINCT event_id, user_key, ts, channel, seconds FROM app_events),
g AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY user_key ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new_session
  FROM d),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_key ORDER BY ts
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
l AS (SELECT user_key, sid, (epoch_us(max(ts)) - epoch_us(min(ts))) / 60e6 AS minutes FROM s GROUP BY user_key, sid),
u AS (SELECT user_key, count(*) AS sessions, avg(minutes) AS avg_session_length FROM l GROUP BY user_key),
t AS (
  SELECT user_key, min(ts) AS first,
         sum(CASE WHEN channel = 'app' AND isfinite(seconds) THEN seconds ELSE 0 END) / 60 AS app,
         sum(CASE WHEN channel = 'web' AND isfinite(seconds) THEN seconds ELSE 0 END) / 60 AS web
  FROM d GROUP BY user_key)
SELECT user_key, sessions, avg_session_length, app / sessions AS time_on_app, web / sessions AS time_on_website,
       (epoch_us((SELECT max(ts) FROM app_events)) - epoch_us(first)) / (365 * 86400e6) AS length_of_membership
FROM u JOIN t USING (user_key)
"""

# Sessions running at the start of each hour and at every session start within it.
CONCURRENT_SESSIONS_SQL = f"""
WITH s AS ({APP_SESSIONS_SQL}),
h AS (SELECT session_start, session_end,
             unnest(generate_series(date_trunc('hour', session_start), date_trunc('hour', session_end), INTERVAL 1 HOUR)) AS hour_start FROM s),
i AS (SELECT hour_start, hour_start AS instant FROM h UNION SELECT date_trunc('hour', session_start), session_start FROM s),
c AS (SELECT hour_start, instant, count(*) AS n FROM i JOIN s ON session_start <= instant AND session_end >= instant GROUP BY 1, 2),
p AS (SELECT hour_start, max(n) AS peak, arg_min(instant, (-n, instant)) AS peak_at FROM c GROUP BY 1)
SELECT p.*, n AS sessions FROM p JOIN (SELECT hour_start, count(*) AS n FROM h GROUP BY 1) USING (hour_start)
"""

CLICK_PURCHASE_SQL = """
WITH d AS (SELECT DISTINCT event_id, user_key, ts, action FROM app_events WHERE arrived_at <= ts + INTERVAL 4 DAY)
SELECT c.event_id AS click_id, p.event_id AS purchase_id, c.user_key, c.ts AS clicked_at, p.ts AS purchased_at
FROM d c JOIN d p ON c.user_key = p.user_key AND p.ts > c.ts AND p.ts <= c.ts + INTERVAL 1 HOUR
WHERE c.action = 'click' AND p.action = 'purchase'
"""

ABANDONED_CARTS_SQL = """
WITH d AS (SELECT DISTINCT event_id, user_key, ts, arrived_at, action FROM app_events WHERE arrived_at <= ts + INTERVAL 4 DAY),
c AS (SELECT *, greatest(ts + INTERVAL 2 HOUR, arrived_at) AS due_at FROM d WHERE action = 'cart')
SELECT event_id AS cart_id, user_key, ts, due_at FROM c
WHERE due_at <= (SELECT max(arrived_at) FROM app_events) AND NOT EXISTS (
  SELECT 1 FROM d p WHERE p.action = 'purchase' AND p.user_key = c.user_key
    AND p.ts >= c.ts AND p.ts <= c.ts + INTERVAL 2 HOUR AND p.arrived_at <= c.due_at)
"""

USER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_key, CAST(date_trunc('week', ts) AS DATE) AS week FROM app_events),
c AS (SELECT *, min(week) OVER (PARTITION BY user_key) AS cohort_week FROM w),
s AS (SELECT cohort_week, count(DISTINCT user_key) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_after, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM c JOIN s USING (cohort_week) GROUP BY cohort_week, week, cohort_users
"""

ACTIVE_USERS_SQL = """
WITH u AS (SELECT DISTINCT CAST(ts AS DATE) AS day, user_key FROM app_events),
d AS (SELECT DISTINCT day FROM u)
SELECT d.day, count(DISTINCT user_key) FILTER (WHERE u.day = d.day) AS users_1d,
       count(DISTINCT user_key) FILTER (WHERE u.day > d.day - 7) AS users_7d, count(DISTINCT user_key) AS users_28d
FROM d JOIN u ON u.day <= d.day AND u.day > d.day - 28 GROUP BY d.day
"""
