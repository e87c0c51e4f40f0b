"""Word count over text lines: whitespace tokens, saved tokens, counts and token reports.

A token is a maximal run of non-whitespace characters (Unicode White_Space plus
U+001C..U+001F); case and punctuation are kept. Counting is a map-side partial
aggregate followed by one shuffle on the token, so the most frequent token (a tenth of
all tokens) reaches the final aggregate as one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldline.functions.text import tokens
from fieldline.operators.sequences import subsequence_count
from fieldline.session import materialize, work_path
from fieldline.sinks.files import json_line, write_single_file
from fieldline.sources.tables import read_table


def text_lines(spark: SparkSession, data_dir: str, columns=("line_id", "source", "value")) -> DataFrame:
    return read_table(spark, data_dir, "text_lines", list(columns))


def token_occurrences(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``position`` (1-based, counting tokens) and ``token``."""
    return lines.select(*keep, F.posexplode(tokens(value)).alias("pos", "token")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("position"), "token"
    )


def count_tokens(tok: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return tok.groupBy(*by, "token").agg(F.count(F.lit(1)).alias("count"))


def word_count_job(
    spark: SparkSession,
    lines: DataFrame,
    output_dir: str,
    prefix: str = "tokens_out_analytics",
    suffix: str = ".json",
    value: str = "value",
) -> tuple[str, str]:
    """Save every token (one per line) to ``<output_dir>/flatten_tokens``, then write the
    per-token counts as JSON lines into one file ``<prefix>-00000-of-00001<suffix>``.

    The saved tokens are the tee: the counts are computed from the written token files,
    so the lines are tokenised once and the count stage starts from a short lineage.
    """
    output_dir = output_dir.rstrip("/")
    tokens_dir = f"{output_dir}/flatten_tokens"
    token_occurrences(lines, value).select("token").write.mode("errorifexists").text(tokens_dir)
    saved = spark.read.text(tokens_dir).select(F.col("value").alias("token"))
    counts = count_tokens(saved)
    target = write_single_file(
        spark, counts.select(json_line([F.col("token"), F.col("count")]).alias("line")), "line", output_dir, prefix, suffix
    )
    return tokens_dir, target


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the word count job into a fresh folder and returns the counts file read back."""
    out = work_path(spark, "word-count")
    _, target = word_count_job(spark, text_lines(spark, data_dir, ("value",)), out)
    return spark.read.schema("token STRING, count BIGINT").json(target)


def token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_occurrences(text_lines(spark, data_dir, ("line_id", "value")), keep=("line_id",))


def token_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    tok = token_occurrences(text_lines(spark, data_dir, ("source", "value")), keep=("source",))
    return count_tokens(tok, by=("source",))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count per distinct token (no file output)."""
    return count_tokens(token_occurrences(text_lines(spark, data_dir, ("value",))))


def top_tokens(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent tokens, ties by token; a top-k over the exact counts."""
    order = [F.col("count").desc(), F.col("token")]
    top = token_counts(spark, data_dir).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "token", "count")


def token_weights(lines: DataFrame) -> DataFrame:
    """How characteristic each token is of its line: count x ln(all lines / lines with it).

    The counts are written first: lines are split into tokens once, and the join reads both
    sides as they are, so that the lines of a very frequent token can be split over many tasks.
    """
    counts = materialize(token_occurrences(lines, keep=("line_id",)).groupBy("line_id", "token").agg(F.count(F.lit(1)).alias("count")))
    spread = counts.groupBy("token").agg(F.count(F.lit(1)).alias("lines"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    weight = F.col("count") * F.ln(total / F.col("lines"))
    return counts.join(spread, "token").select("line_id", "token", "count", "lines", weight.alias("weight"))


def line_token_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_weights(text_lines(spark, data_dir, ("line_id", "value")))


def approx_distinct_tokens(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens (relative error ``rsd``)."""
    tok = token_occurrences(text_lines(spark, data_dir, ("value",)))
    return tok.agg(F.approx_count_distinct("token", rsd).cast("bigint").alias("distinct_tokens"))


def approx_top_tokens(spark: SparkSession, data_dir: str, support: float = 0.00075) -> DataFrame:
    """Heavy hitters: tokens whose share of all tokens reaches ``support``.

    Counts are combined map-side, so the shuffle carries one partial count per token and
    task; the total is a scalar subquery over the same counts. The default support lies
    between the "must report" (0.1%) and "must not report" (0.05%) shares.
    """
    counts = token_counts(spark, data_dir)
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= total * F.lit(support)).select("token", "count")


# Pattern counted in every text line.
LINE_PATTERN = "kal"


def subsequence_count_lines(spark: SparkSession, data_dir: str, pattern: str = LINE_PATTERN) -> DataFrame:
    """Per line: the number of ways ``pattern`` occurs as a subsequence of its characters."""
    lines = text_lines(spark, data_dir, ("line_id", "value"))
    return lines.select("line_id", subsequence_count("value", pattern).alias("ways"))


# Reference SQL (DuckDB). Tokens are runs of characters outside Unicode White_Space and
# U+001C..U+001F, written in RE2 syntax.
TOKEN_PATTERN_RE2 = r"[^\s\x0b\x1c-\x1f\x85\pZ]+"

WORD_COUNT_SQL = f"""
SELECT token, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '{TOKEN_PATTERN_RE2}')) AS token FROM text_lines)
GROUP BY token
"""

TOKEN_ROWS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT line_id, regexp_extract_all(value, '{TOKEN_PATTERN_RE2}') AS t FROM text_lines)
"""

TOKEN_COUNTS_BY_SOURCE_SQL = f"""
SELECT source, token, count(*) AS count
FROM (SELECT source, unnest(regexp_extract_all(value, '{TOKEN_PATTERN_RE2}')) AS token FROM text_lines)
GROUP BY source, token
"""

TOP_TOKENS_SQL = f"""
WITH c AS (
  SELECT token, count(*) AS count
  FROM (SELECT unnest(regexp_extract_all(value, '{TOKEN_PATTERN_RE2}')) AS token FROM text_lines)
  GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY count DESC, token) AS INTEGER) AS rank, token, count
FROM c ORDER BY count DESC, token LIMIT 100
"""

LINE_TOKEN_WEIGHTS_SQL = f"""
WITH t AS (SELECT line_id, unnest(regexp_extract_all(value, '{TOKEN_PATTERN_RE2}')) AS token FROM text_lines),
c AS (SELECT line_id, token, count(*) AS count FROM t GROUP BY line_id, token),
l AS (SELECT token, count(*) AS lines FROM c GROUP BY token)
SELECT line_id, token, count, lines, count * ln((SELECT count(*) FROM text_lines) / lines) AS weight
FROM c JOIN l USING (token)
"""
