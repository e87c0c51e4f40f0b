"""How many intervals run at once: a sweep over starts and ends, split into short slices.

Intervals are cut at the borders of the periods reported. Within a period, the changes of
each slice are added up first; a slice then starts its own sweep from the sum of those
before it. So neither a busy period nor the whole time line is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_overlap(intervals: DataFrame, start: str, end: str, period: str = "hour", slice: str = "minute") -> DataFrame:
    """Per period in which any interval runs: the most running at one instant, and when first.

    Gives period_start, peak, peak_at (the earliest instant with so many) and intervals (all
    that run at any time in the period). Start and end belong to an interval. Rows without
    a start or end, or with an end before their start, are left out.
    """
    whole = intervals.where(F.col(start) <= F.col(end)).select(F.col(start).alias("start"), F.col(end).alias("end"))
    periods = F.sequence(F.date_trunc(period, "start"), F.date_trunc(period, "end"), F.expr(f"INTERVAL 1 {period}"))
    pieces = whole.select("start", "end", F.explode(periods).alias("period_start"))
    # An end in a later period changes nothing here; up and down count what starts and ends at an instant.
    ends_here = F.date_trunc(period, "end") == F.col("period_start")
    up = F.struct(F.greatest("start", "period_start").alias("at"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    down = F.struct(F.col("end").alias("at"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    marks = pieces.select("period_start", F.inline(F.when(ends_here, F.array(up, down)).otherwise(F.array(up))))
    changes = marks.groupBy("period_start", F.date_trunc(slice, "at").alias("slice"), "at").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))

    earlier = Window.partitionBy("period_start").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = changes.groupBy("period_start", "slice").agg(F.sum(F.col("up") - F.col("down")).alias("net"))
    carried = slices.select("period_start", "slice", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))

    sweep = Window.partitionBy("period_start", "slice").orderBy("at")
    started = F.sum("up").over(sweep.rowsBetween(Window.unboundedPreceding, 0))
    ended = F.coalesce(F.sum("down").over(sweep.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    running = changes.select("period_start", "slice", "at", "up", (started - ended).alias("own")).join(carried, ["period_start", "slice"])
    now = F.col("own") + F.col("carried")
    return running.groupBy("period_start").agg(
        F.max(now).alias("peak"), F.min_by("at", F.struct(-now, F.col("at"))).alias("peak_at"), F.sum("up").alias("intervals")
    )
