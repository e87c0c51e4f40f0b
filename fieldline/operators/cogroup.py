"""Co-group, union totals and grouped lists over keyed inputs.

A co-group gives one row per key seen in any input, with one list of values per input
(empty where absent). It is built as a tagged union and a single grouping, not as
joins, so repeated keys never multiply rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldline.operators.ranks import global_rank
from fieldline.session import materialize


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """N-way union keeping duplicates, matching columns by name."""
    return reduce(DataFrame.unionByName, frames)


def cogroup(
    inputs: Mapping[str, DataFrame],
    keys: Sequence[str],
    value: str,
    total: str | None = "total_value",
) -> DataFrame:
    """Co-group keyed inputs: ``<tag>_values`` lists (sorted, nulls first) and their total.

    Values are collected as structs so that null values are kept in the lists. The
    grouping is one shuffle; ``collect_list`` combines map-side partial lists. A key's
    lists are as long as its rows, so a hot key's output row is as large as its data.
    """
    tagged = union_all(
        [df.select(*keys, F.lit(tag).alias("_tag"), F.col(value).alias("_v")) for tag, df in inputs.items()]
    )
    return cogroup_tagged(tagged, "_tag", list(inputs), keys, "_v", total)


def cogroup_tagged(
    df: DataFrame,
    tag: str,
    tags: Sequence[str],
    keys: Sequence[str],
    value: str,
    total: str | None = "total_value",
) -> DataFrame:
    """Co-group inputs stored in one DataFrame and told apart by ``tag`` (one scan).

    Rows whose tag is not in ``tags`` are ignored.
    """
    tagged = df.where(F.col(tag).isin(*tags)).select(*keys, F.col(tag).alias("_tag"), F.col(value).alias("_v"))
    aggs = []
    for name in tags:
        wrapped = F.collect_list(F.when(F.col("_tag") == name, F.struct(F.col("_v").alias("v"))))
        aggs.append(F.transform(F.array_sort(wrapped), lambda s: s.getField("v")).alias(f"{name}_values"))
    if total:
        aggs.append(F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias(total))
    return tagged.groupBy(*keys).agg(*aggs)


def cogroup_chunks(
    df: DataFrame, tag: str, tags: Sequence[str], keys: Sequence[str], value: str, length: int, total: str = "total_value"
) -> DataFrame:
    """``cogroup_tagged`` with each list cut into chunks of ``length``, one row for each chunk.

    Chunk n, from 1, holds the n-th piece of every list that reaches so far. Positions come
    from a global sort, so a hot key's lists are never held or sorted in one task.
    """
    rows = df.where(F.col(tag).isin(*tags)).select(F.struct(*keys).alias("_key"), F.col(tag).alias("_tag"), F.col(value).alias("_v"))
    ranked = materialize(global_rank(rows, [F.col("_key"), F.col("_tag"), F.col("_v").asc_nulls_first()], "_rank"))
    firsts = ranked.groupBy("_key", "_tag").agg(F.min("_rank").alias("_first"))
    chunk = F.floor((F.col("_rank") - F.col("_first")) / F.lit(length)) + 1
    placed = ranked.join(firsts, ["_key", "_tag"]).withColumn("chunk", chunk)

    def part(name: str) -> Column:
        held = F.array_sort(F.collect_list(F.when(F.col("_tag") == name, F.struct("_rank", "_v"))))
        return F.transform(held, lambda s: s["_v"]).alias(f"{name}_values")

    chunks = placed.groupBy("_key", "chunk").agg(*map(part, tags))
    totals = ranked.groupBy("_key").agg(F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias(total))
    return chunks.join(totals, "_key").select("_key.*", "chunk", *[f"{t}_values" for t in tags], total)


def union_totals(inputs: Sequence[DataFrame], keys: Sequence[str], value: str, total: str = "total_value") -> DataFrame:
    """Union the inputs and total the non-null values per key (0 when none)."""
    return (
        union_all([df.select(*keys, value) for df in inputs])
        .groupBy(*keys)
        .agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(total))
    )


def values_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """One sorted list (nulls first, repeats kept) per key, with its length."""
    wrapped = F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"))))
    return df.groupBy(key).agg(F.transform(wrapped, lambda s: s.getField("v")).alias("values")).withColumn(
        "n", F.size("values").cast("bigint")
    )
