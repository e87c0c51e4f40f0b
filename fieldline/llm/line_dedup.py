"""Removal of long lines that stand in many documents, such as notices and navigation.

An index holds one pair of line hash and document for every long line, in sorted runs. Each
new batch of documents is anti-joined with the runs by a merge, so pairs already known add
nothing when a document or a whole batch comes again; what is left becomes a run of its own.
When a level holds several runs, they are merged into one of the next level, so that a pair
is rewritten only a few times however many batches arrive.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.session import materialize, work_path
from fieldline.sinks.files import remove_own_path

MIN_CHARS, MIN_DOCS = 40, 5
#: Runs of one level that are merged into one of the next.
RUNS_A_LEVEL = 3
PAIRS_A_BUCKET = 5_000_000
#: Lines that hold more than one in so many pairs are hot; there are fewer of them than this.
HOT_LINES = 10_000

_BLANK = b" \t\n\x0b\x0c\r"


def line_hash(line: bytes) -> bytes | None:
    """128-bit hash of a line without outer blanks, A-Z lower-cased; None for short lines."""
    key = line.strip(_BLANK).lower()  # of bytes, only A-Z change
    if len(key) < MIN_CHARS or (len(key) < 4 * MIN_CHARS and len(key.decode("utf-8", "replace")) < MIN_CHARS):
        return None
    return xxhash.xxh3_128_digest(key)


def line_pairs(docs: DataFrame, doc_id: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(line, doc) for each different long line of every document that has an id."""
    rows = docs.where(F.col(f"`{doc_id}`").isNotNull()).select(
        F.col(f"`{doc_id}`").cast("long").alias("doc"), F.col(f"`{text_col}`").cast("string").cast("binary").alias("text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, owners = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = {h for line in (text.as_py() or b"").split(b"\n") if (h := line_hash(line))}
                lines += found
                owners += [doc] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), pa.array(owners, pa.int64())], names=["line", "doc"])

    return rows.mapInArrow(run, "line BINARY, doc BIGINT")


class LineRuns:
    """Levelled runs of (line, doc) pairs, each a table bucketed and sorted by both columns.

    Bucketing by the pair spreads a line that stands in very many documents over all buckets.
    Runs that this index wrote itself are removed once they are merged.
    """

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.levels: list[list[str]] = []
        self.folders: dict[str, str] = {}

    def add(self, pairs: DataFrame) -> None:
        """Add the pairs that no run holds yet."""
        fresh = pairs.dropDuplicates(["line", "doc"]).repartition(self.buckets, "line", "doc")
        for name in (run for level in self.levels for run in level):
            fresh = fresh.join(self.spark.table(name).hint("merge"), ["line", "doc"], "left_anti")
        self._write(fresh, 0)
        level = 0
        while len(self.levels[level]) >= RUNS_A_LEVEL:
            merged, self.levels[level] = self.levels[level], []
            self._write(reduce(DataFrame.union, map(self.spark.table, merged)).repartition(self.buckets, "line", "doc"), level + 1)
            for name in merged:
                self.spark.sql(f"DROP TABLE {name}")
                remove_own_path(self.spark, self.folders.pop(name))
            level += 1

    def _write(self, pairs: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        self.folders[name] = work_path(self.spark, "line-runs")
        pairs.write.bucketBy(self.buckets, "line", "doc").sortBy("line", "doc").saveAsTable(name, path=self.folders[name])
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def pairs(self) -> DataFrame:
        """All pairs, each once."""
        return reduce(DataFrame.union, [self.spark.table(run) for level in self.levels for run in level])


def surplus_lines(pairs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Per document, the lines found in ``min_docs`` documents or more, unless it is their largest.

    Hot lines are told apart by their share of all pairs, so their number has a bound and they
    can be sent to every task; the pairs of all others are joined by line.
    """
    counts = pairs.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("last"))
    repeated = materialize(counts.where(F.col("n") >= min_docs))
    hot = F.col("n") > pairs.count() / HOT_LINES
    rest = pairs.join(F.broadcast(repeated.where(hot).select("line")), "line", "left_anti")
    found = pairs.join(F.broadcast(repeated.where(hot)), "line").unionByName(rest.join(repeated.where(~hot), "line"))
    return found.where("doc != last").groupBy("doc").agg(F.collect_list("line").alias("surplus"))


def drop_repeated_lines(
    docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), doc_id: str = "doc_id", text_col: str = "text",
    min_docs: int = MIN_DOCS, batches: int = 6,
) -> DataFrame:
    """``keep`` plus text without surplus lines, n_lines (before) and n_dropped of every row.

    Lines count as equal by their text without outer blanks, A-Z lower-cased. One of 40
    characters or more that stands in at least ``min_docs`` documents stays only in the one
    with the largest id, there as often as it occurs. All other lines stay as they are.
    Null and empty texts are one empty line. Rows of one id count as one document; rows
    without an id count for no line and keep theirs. Other columns are ignored.
    """
    spark = docs.sparkSession
    staged = work_path(spark, "line-pairs")
    batch = F.pmod(F.xxhash64("doc"), F.lit(batches)).alias("batch")
    line_pairs(docs, doc_id, text_col).select("*", batch).write.partitionBy("batch").parquet(staged)
    pairs = spark.read.schema("line BINARY, doc BIGINT, batch INT").parquet(staged)
    runs = LineRuns(spark, max(8, -(-pairs.count() // PAIRS_A_BUCKET)))
    for n in range(batches):
        runs.add(pairs.where(F.col("batch") == n).select("line", "doc"))
    remove_own_path(spark, staged)
    surplus = surplus_lines(runs.pairs(), min_docs)

    fields = [docs.select(F.col(f"`{c}`")).schema[0] for c in keep]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), F.col(f"`{doc_id}`").cast("long").alias("doc"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
    ).join(surplus, "doc", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, dropped = [], [], []
            for text, surplus in zip(batch.column(1), batch.column(2), strict=True):
                lines = text.as_py().split(b"\n")
                unwanted = set(surplus.as_py() or ())
                left = [x for x in lines if line_hash(x) not in unwanted] if unwanted else lines
                texts.append(b"\n".join(left))
                sizes.append(len(lines))
                dropped.append(len(lines) - len(left))
            results = [pa.array(texts, pa.binary()), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *results], names=["kept", "text", "n_lines", "n_dropped"])

    head = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in fields)
    found = rows.select("kept", F.col("text").cast("binary"), "surplus").mapInArrow(
        run, f"kept STRUCT<{head}>, text BINARY, n_lines BIGINT, n_dropped BIGINT"
    )
    return found.select(
        *[F.col(f"kept.`{c}`") for c in keep], F.col("text").cast("string").alias(text_col), "n_lines", "n_dropped"
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that many others share: line counts and the digest of what stays."""
    kept = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
