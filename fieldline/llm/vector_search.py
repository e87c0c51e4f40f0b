"""Exact top-k search by inner product over vectors grouped into buckets of similar length.

A bucket's longest vector turns the score that a query still has to beat into a local cosine
threshold. Above one, the whole bucket is passed over. A high threshold is tested coordinate
by coordinate: a vector can only reach it if its share along the query's largest coordinates
lies in a narrow range. A low one only shortens the bucket to its long enough vectors. What
is left is verified by exact integer products.

Queries that need vectors of similar length share a block, and a block only meets the buckets
that hold any so long.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldline.session import materialize

SCALE = 64
TOP_K = 20
BUCKET_VECTORS, BLOCK_QUERIES = 4096, 512
#: From this local cosine threshold on, single coordinates exclude enough vectors to pay.
COORDINATE_COSINE = 0.8
#: Coordinates of a query that are tested.
FOCUS = 3

#: Lengths are compared by steps of a sixteenth of a doubling: some thousand for all 64-bit vectors.
LEVELS_A_DOUBLING = 16

_PACKED = "place BIGINT, ids BINARY, vectors BINARY, width BIGINT, bars BINARY, shortest DOUBLE, longest DOUBLE"


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """id and components floor(scale * x); vectors that are null or hold null or non-finite x go."""
    x = F.col(vector_col).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & ~F.coalesce(bad, F.lit(False)))
    return usable.select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("v"))


def _pack(rows: DataFrame, most: int) -> DataFrame:
    """The rows (id, v, bar, length) of each partition as matrices of up to ``most`` vectors, by width."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId()
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            bars, lengths = (batch.column(i).to_numpy() for i in (2, 3))
            widths = np.diff(lists.offsets.to_numpy())
            values, ends = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(widths)])
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                for part in np.array_split(own, math.ceil(len(own) / most)):
                    matrix = values[ends[part][:, None] + np.arange(width)]
                    packed = {"ids": ids[part], "vectors": matrix.astype("<i8"), "bars": bars[part]}
                    sizes = {"shortest": float(lengths[part].min()), "longest": float(lengths[part].max())}
                    row = {name: array.tobytes() for name, array in packed.items()} | sizes
                    yield pa.RecordBatch.from_pylist([row | {"place": place, "width": int(width)}], schema)

    schema = pa.schema(
        [("place", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary()), ("width", pa.int64()),
         ("bars", pa.binary()), ("shortest", pa.float64()), ("longest", pa.float64())]
    )
    return rows.select("id", "v", "bar", "length").mapInArrow(run, _PACKED)


def _level(length: str) -> Column:
    return F.when(F.col(length) > 0, F.greatest(F.lit(-1), F.floor(F.log2(length) * LEVELS_A_DOUBLING))).otherwise(-1)


def blocks_with_places(blocks: DataFrame, buckets: DataFrame) -> DataFrame:
    """Each block of queries once for every place whose vectors are long enough for any of them.

    Places hold vectors in falling order of length, so that these are the first ones up to the
    last that reaches the block's ``shortest`` useful length.
    """
    reached = buckets.groupBy(_level("longest").alias("level")).agg(F.max("place").alias("last"))
    # One row for each level of length, however many buckets there are.
    needs = blocks.withColumn("need", _level("shortest"))
    last = reached.select("level", F.max("last").over(Window.orderBy(F.col("level").desc())).alias("last"))
    known = needs.select("need").distinct().join(F.broadcast(last), F.col("level") >= F.col("need")).groupBy("need").agg(F.max("last").alias("last"))
    return needs.join(F.broadcast(known), "need").withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).drop("need", "last")


class Bucket:
    """Vectors in falling order of length, with each coordinate's share of the length sorted."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
        order = np.lexsort((ids, -lengths))
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.values = self.vectors.astype(float)
        self.shares = self.values / np.maximum(self.lengths, 1e-300)[:, None]
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _near(self, query: np.ndarray, cosine: float) -> np.ndarray:
        """Positions whose angle to ``query`` may be small enough, by its largest coordinates."""
        angle, left = math.acos(min(1.0, cosine)) + 1e-7, None
        for axis in np.argsort(-np.abs(query), kind="stable")[:FOCUS].tolist():
            if axis not in self.sorted:
                order = np.argsort(self.shares[:, axis], kind="stable")
                self.sorted[axis] = order, self.shares[order, axis]
            order, shares = self.sorted[axis]
            own = math.acos(max(-1.0, min(1.0, query[axis])))
            low, high = math.cos(min(math.pi, own + angle)), math.cos(max(0.0, own - angle))
            found = order[np.searchsorted(shares, low - 1e-9) : np.searchsorted(shares, high + 1e-9, "right")]
            left = found if left is None else np.intersect1d(left, found, assume_unique=True)
        return left

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple]:
        """(query position, ids, scores) of each query's best k here that reach ``least``."""
        values = queries.astype(float)
        lengths = np.sqrt((values**2).sum(1))
        reach = lengths * self.lengths[0]
        cosine = np.where(np.isfinite(least), least / np.maximum(reach, 1e-300), -np.inf)
        open_ = (cosine <= 1 + 1e-9) | (least <= 0)
        narrow = open_ & (cosine >= COORDINATE_COSINE)
        for q in np.flatnonzero(narrow):
            yield q, *self._best(ids[q], queries[q], self._near(values[q] / lengths[q], cosine[q]), least[q], k)
        wide = np.flatnonzero(open_ & ~narrow)
        if len(wide):
            needed = np.where(least[wide] > 0, least[wide] / np.maximum(lengths[wide], 1e-300), 0).min()
            upto = int(np.searchsorted(-self.lengths, -needed * (1 - 1e-9), "right"))
            rough = values[wide] @ self.values[:upto].T
            slack = 1e-9 * (1 + reach[wide])  # floating products only choose what is verified
            for q, row, s in zip(wide, rough, slack, strict=True):
                bar = least[q]
                if len(row) > k + 1:
                    bar = max(bar, np.partition(row, len(row) - k - 1)[len(row) - k - 1])
                yield q, *self._best(ids[q], queries[q], np.flatnonzero(row >= bar - s), least[q], k)

    def _best(self, own: int, query: np.ndarray, at: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        at = at[self.ids[at] != own]
        scores = self.vectors[at] @ query
        at, scores = at[scores >= least], scores[scores >= least]
        best = np.lexsort((self.ids[at], -scores))[:k]
        return self.ids[at][best], scores[best]


def _matrices(batch: pa.RecordBatch, row: int, prefix: str) -> tuple[np.ndarray, np.ndarray]:
    read = lambda name: np.frombuffer(batch.column(prefix + name)[row].as_py(), "<i8")
    ids = read("ids")
    return ids, read("vectors").reshape(len(ids), -1)


def top_products(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = TOP_K
) -> DataFrame:
    """query_id, rank, id_col and score of each query's ``k`` highest inner products.

    Components are floor(64 * x) and scores exact while they fit 64 bits. A vector is no
    candidate for the query of the same id, nor for one of another width. Ties go to smaller
    ids, and fewer candidates than ``k`` are all returned. Unusable vectors take no part.
    Queries of one id are answered once; a candidate that occurs twice counts twice.
    Vectors meet queries in blocks: one bucket and one block of queries at a time.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    unknown = F.lit(float("-inf"))
    base = materialize(whole_vectors(vectors, id_col, vector_col).withColumns({"bar": unknown, "length": length}))
    asked = whole_vectors(queries, id_col, vector_col).dropDuplicates(["id"])
    asked = materialize(asked.withColumns({"bar": unknown, "length": length}))
    n_buckets, n_blocks = (math.ceil(max(1, df.count()) / n) for df, n in ((base, BUCKET_VECTORS), (asked, BLOCK_QUERIES)))
    falling = [F.col("length").desc(), F.col("id")]
    buckets = materialize(_pack(base.repartitionByRange(n_buckets, *falling).sortWithinPartitions(*falling), BUCKET_VECTORS))
    first = buckets.agg(F.min("place")).scalar()
    names = ["q_ids", "q_vectors", "q_bars"]

    def meet(blocks: DataFrame, places: DataFrame) -> DataFrame:
        """Blocks beside the vectors of their places, where they have as many components."""
        questions = blocks.select("place", F.col("width").alias("q_width"), *[F.col(n[2:]).alias(n) for n in names])
        return questions.join(places, "place").where("width = q_width").select(*names, "ids", "vectors")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, matrix = _matrices(batch, row, "q_")
                bars = np.frombuffer(batch.column("q_bars")[row].as_py())
                found = list(Bucket(*_matrices(batch, row, "")).search(ids, matrix, bars, k))
                if found:
                    asked_by = np.repeat(ids[[f[0] for f in found]], [len(f[1]) for f in found])
                    columns = [asked_by, *(np.concatenate([f[i] for f in found]) for i in (1, 2))]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    # A query's k-th best score among the longest vectors is what others have to reach. One
    # matrix of those for each width is enough, and small enough for every task.
    found_schema = "query_id BIGINT, id BIGINT, score BIGINT"
    seeds = _pack(asked.repartition(n_blocks), BLOCK_QUERIES).withColumn("place", F.lit(first))
    longest = F.broadcast(buckets.where(F.col("place") == first).dropDuplicates(["width"]))
    early = meet(seeds, longest).mapInArrow(best, found_schema).withColumn(
        "nth", F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc())))
    bars = early.where(F.col("nth") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    # The length below which no vector can reach that score; a little less, for rounding.
    useful = F.when((F.col("least") > 0) & (F.col("length") > 0), F.col("least") / F.col("length") * (1 - 1e-9)).otherwise(0.0)
    ready = asked.join(bars, "id", "left").select("id", "v", F.coalesce("least", "bar").alias("bar"), useful.alias("length"))
    blocks = materialize(_pack(ready.repartitionByRange(n_blocks, "length", "id"), BLOCK_QUERIES))
    found = meet(blocks_with_places(blocks, buckets), buckets).mapInArrow(best, found_schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors most similar to every twentieth embedding, among all embeddings."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_products(vectors, vectors.where("vec_id % 20 = 0"))
