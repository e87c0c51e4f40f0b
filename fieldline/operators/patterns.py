"""Runs of neighbouring rows that follow a pattern of repeated and optional steps.

Every step names another symbol, so two neighbours alone decide whether a run goes on. Rows
are cut into pieces inside (key, bucket) groups; what joins a bucket's first piece to the
pieces before it is found on one small row per bucket. A key with very many rows therefore
stays in many tasks, and only pieces of runs that reach the last step are looked at again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldline.session import materialize

#: How often a step may occur: once, once or not at all, at least once, any number of times.
QUANTIFIERS = ("", "?", "+", "*")


def _successions(steps: Sequence[tuple[str, str]]) -> list[tuple[int, int]]:
    """Pairs of step numbers that may stand next to each other."""
    optional = [q in ("?", "*") for _, q in steps]
    return [
        (a, b) for a in range(len(steps)) for b in range(a, len(steps))
        if (steps[a][1] in ("+", "*") if a == b else all(optional[a + 1 : b]))
    ]


def pattern_runs(
    df: DataFrame, key: str, time: str, id_col: str, symbol: str, steps: Sequence[tuple[str, str]],
    within_seconds: int, bucket: str = "hour",
) -> DataFrame:
    """One row for each run that ends with the last step: the longest that keeps the time limit.

    ``steps`` are (symbol, quantifier) pairs, each symbol once, the last without quantifier.
    Rows with other symbols, or without key, time or id, are left out first. The rest is
    ordered by ``time``, then ``id_col``; copies that share both count once. From a run's first
    row to its last at most ``within_seconds`` pass. Gives the key, end_id, started_at,
    ended_at and ``n_<symbol>`` for every step.
    """
    symbols = [s for s, _ in steps]
    if len(set(symbols)) < len(steps) or any(q not in QUANTIFIERS for _, q in steps) or not steps or steps[-1][1]:
        raise ValueError("each step needs a symbol of its own and a known quantifier, the last step none")
    last_step = len(steps) - 1
    # A run may start with any step up to the first that must occur.
    latest_start = next(i for i, (_, q) in enumerate(steps) if q in ("", "+"))
    allowed = [a * len(steps) + b for a, b in _successions(steps)]

    def follows(before: Column, step: Column) -> Column:
        return F.coalesce((before * len(steps) + step).isin(allowed), F.lit(False))

    at = F.struct(F.col(time).alias("time"), F.col(id_col).alias("id"))
    step = F.array_position(F.array(*map(F.lit, symbols)), F.col(symbol)).cast("int") - 1
    whole = F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(id_col).isNotNull()
    rows = df.where(F.col(symbol).isin(symbols) & whole).select(
        F.col(key).alias("key"), F.date_trunc(bucket, time).alias("bucket"), at.alias("at"), step.alias("step")
    )

    # 1. Pieces inside each bucket, named by their first row.
    order = Window.partitionBy("key", "bucket").orderBy("at")
    rows = rows.withColumn("copy", F.coalesce(F.lag("at").over(order) == F.col("at"), F.lit(False))).where("NOT copy").drop("copy")
    begins = F.when(~follows(F.lag("step").over(order), F.col("step")), F.col("at"))
    rows = rows.withColumn("begins", begins)
    piece = F.last("begins", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = materialize(rows.select("key", "bucket", "at", "step", piece.alias("piece")))
    pieces = rows.groupBy("key", "bucket", "piece").agg(
        F.min("step").alias("first_step"), F.max("step").alias("last_step"), F.max("at").alias("end")  # steps never fall in a run
    )

    # 2. The run that each bucket's first piece goes on with, if any.
    borders = pieces.groupBy("key", "bucket").agg(
        F.count(F.lit(1)).alias("pieces"), F.min("piece").alias("piece"), F.max("piece").alias("last_piece"),
        F.min_by("first_step", "piece").alias("first_step"), F.max_by("last_step", "piece").alias("last_step"),
    )
    by_time = Window.partitionBy("key").orderBy("bucket")
    borders = borders.withColumn("goes_on", follows(F.lag("last_step").over(by_time), F.col("first_step")))
    begun = F.when(~F.col("goes_on") | (F.col("pieces") > 1), F.col("last_piece"))
    borders = borders.withColumn("begun", begun)
    earlier = F.last("begun", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    joined_on = borders.withColumn("run", earlier).where("goes_on").select("key", "piece", "run")
    pieces = pieces.join(joined_on, ["key", "piece"], "left").withColumn("run", F.coalesce("run", "piece"))

    # 3. Rows of the runs that reach the last step, which is always a run's last row.
    ends = pieces.where(F.col("last_step") == last_step).select("key", "run", F.col("end").alias("run_end"))
    complete = pieces.join(ends, ["key", "run"]).select("key", "piece", "run_end")
    in_time = F.unix_micros("at.time") >= F.unix_micros("run_end.time") - within_seconds * 1_000_000
    counts = [F.count_if(F.col("step") == i).alias(f"n_{s}") for i, s in enumerate(symbols)]
    runs = rows.join(complete, ["key", "piece"]).where(in_time).groupBy("key", "run_end").agg(
        F.min("at.time").alias("started_at"), F.min("step").alias("first_step"), *counts
    )
    return runs.where(F.col("first_step") <= latest_start).select(
        F.col("key").alias(key), F.col("run_end.id").alias("end_id"), "started_at", F.col("run_end.time").alias("ended_at"),
        *[f"n_{s}" for s in symbols],
    )
