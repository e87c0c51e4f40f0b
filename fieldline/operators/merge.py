"""Current-state merges: keep the latest row per key, idempotently, in versioned folders.

A state table is a folder of numbered versions named ``v<number>-<batch id>``. A merge
reads the newest version, combines it with the batch and writes the next version; a
version counts only once its ``_SUCCESS`` file exists, so a job stopped mid-write leaves
nothing visible and its partial folder is overwritten by the retry. The batch ids of
the committed versions are the batches already merged. Because "latest per key" is associative,
commutative and idempotent, batches may come in any order or twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (a partial aggregate).

    ``max_by`` combines on the map side, so a hot key sends one partial row per task to
    the shuffle rather than all of its rows.
    """
    cols = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), ordering).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*df.columns)


def _versions(spark: SparkSession, state_dir: str) -> list[str]:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def current_version(spark: SparkSession, state_dir: str) -> str | None:
    versions = _versions(spark, state_dir)
    return f"{state_dir.rstrip('/')}/{versions[-1]}" if versions else None


def merged_batches(spark: SparkSession, state_dir: str) -> set[str]:
    """Ids of the batches whose merge committed."""
    return {name.split("-", 1)[1] for name in _versions(spark, state_dir) if "-" in name}


def _next_version(spark: SparkSession, state_dir: str, batch_id: str) -> str:
    number = len(_versions(spark, state_dir)) + 1
    return f"{state_dir}/v{number:08d}-{batch_id}"


def merge_latest(
    spark: SparkSession,
    batch: DataFrame,
    state_dir: str,
    keys: Sequence[str],
    order: Sequence[str],
    batch_id: str | None = None,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge ``batch`` into the state table at ``state_dir``; return the new current table.

    ``derive`` adds columns that depend on other rows; every merge computes them anew.

    With a ``batch_id`` a batch already merged is skipped, so a retried batch is a no-op
    (merging it again would give the same table anyway).
    """
    state_dir = state_dir.rstrip("/")
    current = current_version(spark, state_dir)
    if batch_id and current and batch_id in merged_batches(spark, state_dir):
        return spark.read.parquet(current)
    combined = batch
    if current:
        combined = spark.read.parquet(current).select(*batch.columns).unionByName(batch)
    merged = latest_per_key(combined, keys, order)
    if derive:
        merged = derive(merged)
    target = _next_version(spark, state_dir, batch_id or uuid.uuid4().hex)
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def add_when_new(
    spark: SparkSession,
    batch: DataFrame,
    state_dir: str,
    keys: Sequence[str],
    sums: dict[str, Column],
    batch_id: str,
) -> DataFrame:
    """Add a batch's per-key sums into a totals table, at most once per ``batch_id``.

    Sums are not idempotent, so the batch id in the committed version's name is what
    makes a retry safe: a batch already committed is skipped.
    """
    state_dir = state_dir.rstrip("/")
    current = current_version(spark, state_dir)
    if current and batch_id in merged_batches(spark, state_dir):
        return spark.read.parquet(current)
    part = batch.groupBy(*keys).agg(*[expr.alias(name) for name, expr in sums.items()])
    combined = part
    if current:
        combined = spark.read.parquet(current).unionByName(part)
    totals = combined.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums])
    target = _next_version(spark, state_dir, batch_id)
    totals.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
