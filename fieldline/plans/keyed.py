"""Multi-source totals: three keyed inputs co-grouped, or unioned and totalled.

``keyed_values`` holds the inputs in one table, told apart by ``source``. Keys compare as
exact text and null keys form their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.functions.text import composite_key
from fieldline.operators.cogroup import cogroup_chunks, cogroup_tagged, union_totals, values_by_key
from fieldline.operators.merge import add_when_new, current_version
from fieldline.session import materialize, work_path
from fieldline.sinks.tables import log_rows
from fieldline.sources.tables import read_table

SOURCES = ("first", "second", "third")
KEYS = ("key1", "key2")


def keyed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_values", ["source", "key1", "key2", "value"])


def inputs(df: DataFrame) -> dict[str, DataFrame]:
    return {s: df.where(F.col("source") == s) for s in SOURCES}


def multi_source_cogroup_rows(df: DataFrame, compat: bool = False) -> DataFrame:
    """Co-grouped lists per (key1, key2) with total and ``key12``.

    ``compat`` repeats key1 in the key2 column, as readers of the older output expect; the real
    key2 then only shows inside key12.
    """
    grouped = cogroup_tagged(df, "source", SOURCES, list(KEYS), "value")
    out = grouped.withColumn("key12", composite_key("key1", "key2"))
    if compat:
        out = out.withColumn("key2", F.col("key1"))
    return out.select("key1", "key2", "first_values", "second_values", "third_values", "total_value", "key12")


def multi_source_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_source_cogroup_rows(keyed_values(spark, data_dir))


def multi_source_cogroup_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_source_cogroup_rows(keyed_values(spark, data_dir), compat=True)


def multi_source_cogroup_chunks(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """The co-grouped lists in chunks, so that no row grows with a hot key."""
    return cogroup_chunks(keyed_values(spark, data_dir), "source", SOURCES, KEYS, "value", length)


def multi_source_union_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    # The three inputs share one table, so their union is one filtered scan.
    df = keyed_values(spark, data_dir).where(F.col("source").isin(*SOURCES))
    totals = union_totals([df], list(KEYS), "value")
    return totals.select("key1", "key2", composite_key("key1", "key2").alias("key12"), "total_value")


def route_totals(df: DataFrame) -> DataFrame:
    """Totals of the three inputs by co-group of (key1, key2) and by union on the joined key."""
    per_input = [F.coalesce(F.sum(F.when(F.col("source") == s, F.col("value"))), F.lit(0)) for s in SOURCES]
    tagged = df.where(F.col("source").isin(*SOURCES))
    none = F.lit(None).cast("string")
    by_pair = tagged.groupBy(*KEYS).agg(sum(per_input[1:], per_input[0]).cast("bigint").alias("total_value"))
    joined = [rows.select(composite_key(*KEYS).alias("key12"), "value") for rows in inputs(df).values()]
    by_text = union_totals(joined, ["key12"], "value")
    return by_pair.select(F.lit("cogroup").alias("route"), *KEYS, none.alias("key12"), "total_value").unionByName(
        by_text.select(F.lit("union").alias("route"), *[none.alias(k) for k in KEYS], "key12", "total_value")
    )


def multi_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the inputs by both routes and log every result row where it was computed."""
    totals = materialize(route_totals(keyed_values(spark, data_dir)))
    log_rows(totals)
    return totals


def composite_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key1-key2`` texts produced by two or more distinct key pairs.

    Pairs are first reduced to distinct (key1, key2) with their row counts, so the
    second grouping only sees one row per pair.
    """
    pairs = keyed_values(spark, data_dir).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows"))
    keyed = pairs.withColumn("key12", composite_key("key1", "key2"))
    return (
        keyed.groupBy("key12")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("rows").alias("rows"))
        .where(F.col("pairs") >= 2)
    )


def values_by_key1(spark: SparkSession, data_dir: str) -> DataFrame:
    return values_by_key(keyed_values(spark, data_dir), "key1", "value").select("key1", "values", "n")


def key_totals(df: DataFrame) -> DataFrame:
    """Per (key1, key2): total of non-null values (0 if none) and row count."""
    return df.groupBy(*KEYS).agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total_value"),
        F.count(F.lit(1)).alias("rows"),
    )


def merge_key_totals(spark: SparkSession, batch: DataFrame, state_dir: str, batch_id: str) -> DataFrame:
    """Add one batch into the totals table at ``state_dir``; a retried batch counts once."""
    return add_when_new(
        spark, batch, state_dir, list(KEYS),
        {"total_value": F.coalesce(F.sum("value"), F.lit(0)).cast("bigint"), "rows": F.count(F.lit(1))},
        batch_id,
    )


def keyed_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge keyed_values in batches by source, retrying the first once.

    The retry is a no-op because the batch is recorded as merged; the final table equals
    the totals of the whole table.
    """
    df = keyed_values(spark, data_dir)
    state = work_path(spark, "keyed-totals")
    for tag in SOURCES:
        merge_key_totals(spark, df.where(F.col("source") == tag), state, f"source-{tag}")
    merge_key_totals(spark, df.where(F.col("source") == SOURCES[0]), state, f"source-{SOURCES[0]}")
    rest = df.where(~F.col("source").isin(*SOURCES))
    merge_key_totals(spark, rest, state, "source-other")
    return spark.read.parquet(current_version(spark, state)).select("key1", "key2", "total_value", "rows")


# Reference SQL (DuckDB, tables registered as views under their names).

MULTI_SOURCE_UNION_TOTALS_SQL = """
SELECT key1, key2, coalesce(key1, 'None') || '-' || coalesce(key2, 'None') AS key12,
       CAST(coalesce(sum(value), 0) AS BIGINT) AS total_value
FROM keyed_values WHERE source IN ('first', 'second', 'third')
GROUP BY key1, key2
"""

MULTI_SOURCE_COGROUP_SQL = """
SELECT key1, key2,
  coalesce(list_sort(list(value) FILTER (WHERE source = 'first'), 'ASC', 'NULLS FIRST'), []) AS first_values,
  coalesce(list_sort(list(value) FILTER (WHERE source = 'second'), 'ASC', 'NULLS FIRST'), []) AS second_values,
  coalesce(list_sort(list(value) FILTER (WHERE source = 'third'), 'ASC', 'NULLS FIRST'), []) AS third_values,
  CAST(coalesce(sum(value), 0) AS BIGINT) AS total_value,
  coalesce(key1, 'None') || '-' || coalesce(key2, 'None') AS key12
FROM keyed_values WHERE source IN ('first', 'second', 'third')
GROUP BY key1, key2
"""

MULTI_SOURCE_COGROUP_CHUNKS_SQL = f"""
WITH g AS ({MULTI_SOURCE_COGROUP_SQL}),
c AS (SELECT *, unnest(range(1, 1 + CAST(ceil(greatest(len(first_values), len(second_values), len(third_values)) / 10.0) AS BIGINT))) AS chunk FROM g)
SELECT key1, key2, chunk, first_values[10 * chunk - 9 : 10 * chunk] AS first_values, second_values[10 * chunk - 9 : 10 * chunk] AS second_values,
       third_values[10 * chunk - 9 : 10 * chunk] AS third_values, total_value
FROM c
"""

MULTI_SOURCE_TOTALS_SQL = """
WITH k AS (SELECT *, coalesce(key1, 'None') || '-' || coalesce(key2, 'None') AS joined
           FROM keyed_values WHERE source IN ('first', 'second', 'third'))
SELECT 'cogroup' AS route, key1, key2, NULL AS key12, CAST(coalesce(sum(value), 0) AS BIGINT) AS total_value
FROM k GROUP BY key1, key2
UNION ALL
SELECT 'union', NULL, NULL, joined, CAST(coalesce(sum(value), 0) AS BIGINT) FROM k GROUP BY joined
"""

COMPOSITE_KEY_COLLISIONS_SQL = """
WITH p AS (SELECT key1, key2, count(*) AS n FROM keyed_values GROUP BY key1, key2)
SELECT coalesce(key1, 'None') || '-' || coalesce(key2, 'None') AS key12,
       count(*) AS pairs, CAST(sum(n) AS BIGINT) AS rows
FROM p GROUP BY 1 HAVING count(*) >= 2
"""

VALUES_BY_KEY_SQL = """
SELECT key1, list_sort(list(value), 'ASC', 'NULLS FIRST') AS "values", count(*) AS n
FROM keyed_values GROUP BY key1
"""

KEY_TOTALS_SQL = """
SELECT key1, key2, CAST(coalesce(sum(value), 0) AS BIGINT) AS total_value, count(*) AS rows
FROM keyed_values GROUP BY key1, key2
"""
