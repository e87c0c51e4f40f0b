"""Streaming jobs over landing folders read with ``readStream``.

Each job takes a streaming DataFrame (any file or message source) and a checkpoint
folder, and keeps its progress and state there so it can stop and resume. Results go to
batch logs (``fieldline.streaming.batches.BatchLog``) or exactly-once file sinks.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.operators.sequences import array_summary, fold_segments
from fieldline.plans import customers as customer_plan
from fieldline.plans import events as event_plan
from fieldline.plans import teams as team_plan
from fieldline.plans import words as word_plan
from fieldline.sinks.files import json_line
from fieldline.streaming.batches import BatchLog, run_to_end
from fieldline.streaming.follow_ups import FollowUps

# ---------------------------------------------------------------------------------------
# Running aggregates kept in Spark's state store.


def token_count_stream_job(lines: DataFrame, checkpoint: str, output: str, **run) -> BatchLog:
    """Running token counts; each batch's updated counts are logged under its batch id."""
    counts = word_plan.count_tokens(word_plan.token_occurrences(lines))
    log = BatchLog(output)
    run_to_end(counts, checkpoint, handler=log.write, output_mode="update", **run)
    return log


def keyed_totals_stream_job(values: DataFrame, checkpoint: str, output: str, **run) -> BatchLog:
    """Running (key1, key2) totals and row counts; updated keys are logged per batch."""
    totals = values.groupBy("key1", "key2").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total_value"),
        F.count(F.lit(1)).alias("rows"),
    )
    log = BatchLog(output)
    run_to_end(totals, checkpoint, handler=log.write, output_mode="update", **run)
    return log


def first_deliveries(events: DataFrame, horizon: str | None) -> DataFrame:
    """One row per event id. All ids seen stay in the state store, so nothing is lost or
    repeated. A ``horizon`` of arrival time bounds that state where deliveries are known
    never to lie further apart: rows that arrive behind it would be dropped."""
    if horizon is None:
        return events.dropDuplicates(["event_id"])
    return events.withWatermark("arrived_at", horizon).dropDuplicatesWithinWatermark(["event_id"])


def event_dedup_stream_job(events: DataFrame, checkpoint: str, output: str, horizon: str | None = None, **run) -> None:
    """Append each event id once, however late a row or its copy arrives."""
    deduped = first_deliveries(events, horizon)
    run_to_end(deduped, checkpoint, sink_path=output, **run)


# ---------------------------------------------------------------------------------------
# Stateless per-line jobs: every batch is judged and routed on its own.


def customer_stream_job(lines: DataFrame, names: Sequence[str], checkpoint: str, output_dir: str, **run) -> None:
    """Customer quality per micro-batch: ``route=accepted|rejected/batch_id=<n>`` JSON lines."""
    output_dir = output_dir.rstrip("/")

    def handle(df: DataFrame, batch_id: int) -> None:
        records = customer_plan.customer_records(df, names)
        day = _dt.datetime.now(_dt.timezone.utc).date()
        good = json_line({n: F.col(n) for n in names})
        bad = json_line({**{n: F.col(n) for n in names}, "error": F.col("error"),
                         "date_inserted": F.lit(day).cast("date")})
        ok = F.col("error").isNull()
        records.select(
            F.when(ok, good).otherwise(bad).alias("value"),
            F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("route"),
            F.lit(batch_id).alias("batch_id"),
        ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "route", "batch_id"
        ).text(output_dir)

    run_to_end(lines, checkpoint, handler=handle, **run)


def team_feed_stream_job(
    feed: DataFrame,
    slogans: DataFrame,
    fetch,
    checkpoint: str,
    table_dir: str,
    dead_letter_dir: str,
    **run,
) -> None:
    """Team statistics per micro-batch: accepted rows to ``table_dir``, rejects to the
    dead-letter folder, both partitioned by batch id so a retried batch replaces itself.
    ``feed_id`` is kept in the table to trace each row to its line."""

    def handle(df: DataFrame, batch_id: int) -> None:
        judged = team_plan.needed_by_outputs(team_plan.judge_feed(df, slogans, fetch)).persist()
        try:
            accepted = judged.where(F.col("error").isNull()).select(*team_plan.OUTPUT_COLUMNS, "feed_id")
            rejected = judged.where(F.col("error").isNotNull()).select(
                "feed_id", "file_name", "line_no", "value", "error"
            )
            for frame, path in ((accepted, table_dir), (rejected, dead_letter_dir)):
                frame.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
                    "partitionOverwriteMode", "dynamic"
                ).partitionBy("batch_id").parquet(path)
        finally:
            judged.unpersist()

    run_to_end(feed, checkpoint, handler=handle, **run)


# ---------------------------------------------------------------------------------------
# Event-time results. Copies are dropped and small summaries kept in the state store, so a
# batch touches only the summaries that its own rows belong to, however late they come.


def app_action_windows_job(
    events: DataFrame,
    checkpoint: str,
    output: str,
    lateness: str = "2 hours",
    horizon: str | None = None,
    **run,
) -> BatchLog:
    """Hourly funnel counts; a row counts only if it arrived before its window's end plus
    ``lateness``. A window is appended to the output once the latest arrival seen has passed
    its end plus ``lateness``. Call ``flush_windows`` at the end of the input to append the
    windows still open."""
    output = output.rstrip("/")
    counted = (
        events.where(F.col("action").isin(*event_plan.FUNNEL_ACTIONS))
        .withColumn("_w", F.window("ts", "1 hour"))
        .where(F.col("arrived_at") < F.col("_w.end") + F.expr(f"INTERVAL {lateness}"))
    )
    counts = first_deliveries(counted, horizon).groupBy(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "action"
    ).agg(F.count(F.lit(1)).alias("events"), F.max("arrived_at").alias("last_arrival"))
    updates, waiting, windows = (BatchLog(f"{output}/{name}") for name in ("updates", "open", "windows"))

    def handle(df: DataFrame, batch_id: int) -> None:
        updates.write(df, batch_id)
        _close_windows(df.sparkSession, updates, waiting, windows, lateness, batch_id)

    run_to_end(counts, checkpoint, handler=handle, output_mode="update", **run)
    return windows


def _close_windows(
    spark: SparkSession, updates: BatchLog, waiting: BatchLog, windows: BatchLog, lateness: str, batch_id: int
) -> None:
    """Append the windows that are final now and keep the others, with the clock, for the next batch.

    Only this batch's counts and the windows left open by the one before are read. The clock is
    the latest arrival so far; it has a row of its own, without a window.
    """
    window = ["window_start", "action"]
    counts, before = updates.batch(spark, batch_id), waiting.batch(spark, batch_id - 1)
    due = F.unix_micros(F.col("window_end") + F.expr(f"INTERVAL {lateness}"))
    latest = F.max(F.unix_micros("last_arrival"))
    clock = counts.agg(latest).scalar()
    if before is not None:
        passed = before.agg(latest).scalar()
        if not counts.where(due <= passed).isEmpty():  # perhaps more rows of a window appended already
            appended = windows.read(spark).where(F.col("batch_id") != batch_id)  # a batch that runs again appends its own again
            counts = counts.join(appended.select(*window), window, "left_anti")
        clock = F.greatest(clock, passed)
        counts = counts.unionByName(before.where("action IS NOT NULL").join(counts.select(*window), window, "left_anti"))
    final = F.coalesce(due <= clock, F.lit(False))
    windows.write(counts.where(final).select("window_start", "window_end", "action", "events"), batch_id)
    now = spark.range(1).select(F.timestamp_micros(clock).alias("last_arrival"))
    waiting.write(counts.where(~final).unionByName(now, allowMissingColumns=True), batch_id)


def flush_windows(spark: SparkSession, output: str) -> BatchLog:
    """End of input: append every window not yet appended."""
    output = output.rstrip("/")
    waiting, windows = BatchLog(f"{output}/open"), BatchLog(f"{output}/windows")
    log = waiting.read(spark)
    if log is not None:
        last = log.agg(F.max("batch_id")).first()[0]
        still_open = waiting.batch(spark, last).where("action IS NOT NULL")
        windows.write(still_open.select("window_start", "window_end", "action", "events"), last + 1)
    return windows


def app_sessions_stream_job(events: DataFrame, checkpoint: str, output: str, **run) -> BatchLog:
    """Spans of activity per user and half hour, from which ``current_sessions`` reads sessions.

    The state holds a half hour's events as a set, so a copy adds nothing to it and no other
    store of event ids is needed; a late event widens its own half hour.
    """
    event = F.struct("ts", "event_id", "seconds")
    slots = events.groupBy("user_key", event_plan.session_slot()).agg(F.collect_set(event).alias("seen"))
    log = BatchLog(output)

    def handle(df: DataFrame, batch_id: int) -> None:
        seconds = F.aggregate("seen", F.lit(None).cast("double"), lambda total, e: F.coalesce(total + e["seconds"], total, e["seconds"]))
        log.write(df.select(
            "user_key", "slot", F.array_min("seen")["ts"].alias("first_ts"), F.array_max("seen")["ts"].alias("last_ts"),
            F.size("seen").cast("bigint").alias("events"), seconds.alias("seconds"),
        ), batch_id)

    run_to_end(slots, checkpoint, handler=handle, output_mode="update", **run)
    return log


def current_sessions(spark: SparkSession, log: BatchLog) -> DataFrame:
    """Sessions per user from all events streamed so far; late events have merged theirs."""
    return event_plan.span_sessions(log.latest(spark, ["user_key", "slot"]), "seconds")


def purchase_path_stream_job(events: DataFrame, checkpoint: str, output: str, **run) -> BatchLog:
    """Path summaries per user and hour, from which ``current_purchase_paths`` reads the counts.

    The state holds an hour's path events, since a late one takes its place among them. They
    are a set, so a copy adds nothing and no other store of event ids is needed.
    """
    path = list(event_plan.PURCHASE_PATH)
    step = F.when(F.col("action").isin(*path), F.struct("ts", "event_id", "action"))
    hours = events.groupBy("user_key", F.date_trunc("hour", "ts").alias("hour")).agg(F.collect_set(step).alias("steps"))
    log = BatchLog(output)

    def handle(df: DataFrame, batch_id: int) -> None:
        actions = F.transform(F.array_sort("steps"), lambda s: s["action"])
        log.write(df.select("user_key", "hour", array_summary(actions, path).alias("s")).select("user_key", "hour", "s.*"), batch_id)

    run_to_end(hours, checkpoint, handler=handle, output_mode="update", **run)
    return log


def current_purchase_paths(spark: SparkSession, log: BatchLog) -> DataFrame:
    """Per user seen so far: ways view, click, purchase occur in order of time; 0 when none."""
    return fold_segments(log.latest(spark, ["user_key", "hour"]), "user_key", "hour", len(event_plan.PURCHASE_PATH))


def click_purchase_stream_job(events: DataFrame, checkpoint: str, output: str, **run) -> BatchLog:
    """Append each click with each purchase of the user within the following hour, once."""
    clicks = FollowUps(checkpoint, "click", "purchase", event_plan.CLICK_TO_PURCHASE_SECONDS)
    log = BatchLog(output)

    def handle(df: DataFrame, batch_id: int) -> None:
        pairs = clicks.pairs(df, batch_id)
        log.write(pairs.toDF("click_id", "purchase_id", "user_key", "clicked_at", "purchased_at"), batch_id)

    run_to_end(events, checkpoint, handler=handle, **run)
    return log


def abandoned_carts_stream_job(events: DataFrame, checkpoint: str, output: str, **run) -> BatchLog:
    """Append each cart that no purchase followed within two hours, when it falls due."""
    carts = FollowUps(checkpoint, "cart", "purchase", event_plan.CART_TO_PURCHASE_SECONDS)
    log = BatchLog(output)

    def handle(df: DataFrame, batch_id: int) -> None:
        log.write(carts.unanswered(df, batch_id).toDF("cart_id", "user_key", "ts", "due_at"), batch_id)

    run_to_end(events, checkpoint, handler=handle, **run)
    return log


def read_latest(spark: SparkSession, log: BatchLog, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    rows = log.latest(spark, keys)
    return rows.select(*columns)
