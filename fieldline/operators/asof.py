"""As-of join: beside each row, the row of another table that was current at its time.

Both inputs are sorted together once, within time buckets, and the latest row of the right
side is carried forward. What a bucket inherits from earlier ones is found on one small row
per key and bucket, so a key with very many rows stays in many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, ties: Sequence[str] = (), bucket: str = "day"
) -> DataFrame:
    """Every left row with the other columns of the latest right row of its key.

    That is the one with the greatest ``right_time`` no later than ``left_time``, then the
    greatest ``ties``; nulls where there is none. Copies of right rows make no difference.
    Rows without a key or a time match nothing. Column names must not clash but for the key.
    """
    brought = [c for c in right.columns if c != key]
    known = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    at = F.struct(F.col(right_time).alias("time"), *ties)
    rows = left.select(
        key, F.col(left_time).alias("_time"), F.lit(True).alias("_asks"), F.struct(*left.columns).alias("_left"),
        F.lit(None).cast(known.select(at).schema[0].dataType).alias("_at"),
        F.lit(None).cast(known.select(F.struct(*brought)).schema[0].dataType).alias("_right"),
    ).unionByName(
        known.select(key, F.col(right_time).alias("_time"), F.lit(False).alias("_asks"), at.alias("_at"), F.struct(*brought).alias("_right")),
        allowMissingColumns=True,
    ).withColumn("_bucket", F.date_trunc(bucket, "_time"))

    # false sorts before true: a right row of the same instant is current already.
    order = Window.partitionBy(key, "_bucket").orderBy("_time", "_asks", "_at")
    within = F.last("_right", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    asked = rows.withColumn("_within", within).where("_asks")

    latest = rows.groupBy(key, "_bucket").agg(F.max_by("_right", "_at").alias("_latest"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    inherited = latest.select(key, "_bucket", F.last("_latest", ignorenulls=True).over(before).alias("_before")).where("_before IS NOT NULL")
    found = asked.join(inherited, [key, "_bucket"], "left").withColumn("_found", F.coalesce("_within", "_before"))
    return found.select("_left.*", *[F.col(f"_found.{c}").alias(c) for c in brought])
