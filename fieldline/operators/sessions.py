"""Sessionisation with an inactivity gap, split by time buckets so a hot key stays parallel.

A new session starts when the time since the key's previous event exceeds ``gap``
(equal times never split). Steps:

1. Within each (key, bucket), sorted by time, consecutive events form local sessions.
   A hot key's events are spread over many (key, bucket) tasks.
2. Only the first local session of a bucket can continue the previous bucket's last
   session. Per key, one or two boundary entries per bucket are scanned in time order to
   find each entry's session anchor (the start time of the session it belongs to).
3. Local sessions are grouped by (key, anchor) into the final sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldline.session import materialize


def sessionize(
    events: DataFrame,
    key: str,
    ts: str,
    gap: str,
    value: str | None = None,
    bucket: str = "day",
    copies_of: str | None = None,
    checkpoint: bool = True,
    until: str | None = None,
    count: str | None = None,
) -> DataFrame:
    """Sessions per key: ``session_start``, ``session_end``, ``events`` and the sum of ``value``.

    The sum skips nulls and is null when every value of the session is null. With
    ``copies_of`` (an id column whose equal values mark identical copies) the copies are
    dropped on the same sort the sessions need, instead of in a separate shuffle.
    A row may also stand for a span of several events: ``until`` names its last time and
    ``count`` its number of events. Spans of one key must not overlap.
    With ``checkpoint`` the local sessions are written to the session's checkpoint folder
    (``spark.checkpoint.dir``) once, as the lineage cut between the two passes.
    """
    gap_us = F.expr(f"INTERVAL {gap}")
    val = F.col(value) if value else F.lit(None).cast("double")
    ids = [F.col(copies_of).alias("_id")] if copies_of else []
    last, number = F.col(until or ts).alias("_until"), (F.col(count) if count else F.lit(1)).alias("_n")
    rows = events.select(key, ts, last, number, val.alias("_val"), *ids).withColumn("_bucket", F.date_trunc(bucket, ts))

    # 1. Local sessions inside each (key, bucket).
    order = [ts, "_id"] if copies_of else [ts]
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    if copies_of:
        rows = rows.withColumn("_copy", F.coalesce(F.lag("_id").over(w) == F.col("_id"), F.lit(False)))
        rows = rows.where(~F.col("_copy")).drop("_copy")
    before = F.lag("_until").over(w)
    starts = F.when(before.isNull() | (F.col(ts) > before + gap_us), 1).otherwise(0)
    local = rows.withColumn("_new", starts).withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = local.groupBy(key, "_bucket", "_local").agg(
        F.min(ts).alias("_start"), F.max("_until").alias("_end"),
        F.sum("_n").alias("_events"), F.sum("_val").alias("_sum"),
    )

    # Both steps below read the local sessions; writing them once to the checkpoint
    # folder keeps the event-level sort from running twice (and survives lost executors).
    if checkpoint:
        local = materialize(local)

    # 2. Boundary entries per bucket: its first local session and, if different, its last.
    local_row = F.struct("_start", "_end", "_events", "_sum")
    per_bucket = local.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(local_row, "_local").alias("_first"),
        F.max_by(local_row, "_local").alias("_last"),
    )
    wb = Window.partitionBy(key).orderBy("_bucket")
    prev_end = F.lag(F.col("_last._end")).over(wb)
    continues = prev_end.isNotNull() & (F.col("_first._start") <= prev_end + gap_us)
    bounds = per_bucket.withColumn("_continues", continues)
    entries = bounds.select(
        key, "_bucket",
        F.explode(F.array(
            F.struct(F.lit(0).alias("_pos"), F.col("_first._start").alias("_start"),
                     (~F.col("_continues")).alias("_starts_new")),
            F.struct(F.lit(1).alias("_pos"), F.col("_last._start").alias("_start"),
                     (F.col("_n") > 1).alias("_starts_new")),
        )).alias("_e"),
    ).select(key, "_bucket", "_e.*")
    we = Window.partitionBy(key).orderBy("_bucket", "_pos").rowsBetween(Window.unboundedPreceding, 0)
    anchors = entries.withColumn(
        "_anchor", F.last(F.when(F.col("_starts_new"), F.col("_start")), ignorenulls=True).over(we)
    ).where(F.col("_pos") == 0).select(key, "_bucket", F.col("_start").alias("_first_start"), "_anchor")

    # 3. Give each local session its anchor and merge.
    joined = local.join(anchors, [key, "_bucket"], "left")
    anchor = F.when(F.col("_start") == F.col("_first_start"), F.col("_anchor")).otherwise(F.col("_start"))
    return joined.withColumn("_session", anchor).groupBy(key, "_session").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_events").alias("events"),
        F.sum("_sum").alias(value or "value"),
    ).drop("_session")
