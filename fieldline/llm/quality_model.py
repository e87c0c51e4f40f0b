"""A byte-level convolutional network that scores the quality of whole texts, in numpy.

Each byte becomes a small learned vector plus one fixed channel that marks runs repeating
what stands up to 24 bytes before. Learned filters slide over overlapping chunks until the
whole text is covered; each filter's largest answer anywhere in the text is kept, and one
logistic unit combines them into a probability. The network sees nothing but the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.llm.arrow_text import filter_texts, map_texts, text_bytes

#: Labelled texts to learn from, at most, and their largest size in bytes.
SAMPLE_ROWS, SAMPLE_BYTES = 3000, 12_000
ACCEPT_SCORE = 0.7
WIDTH, STRIDE, DEPTH, FILTERS = 8, 2, 7, 24
#: Bytes of a chunk; the next one starts WIDTH bytes before its end.
CHUNK = 1 << 16
#: Repeats are sought up to so many bytes back, and count from RUN equal bytes on.
MOST_LAG, RUN = 24, 16
EPOCHS, BATCH, RATE = 14, 32, 0.02


def _repeats(data: np.ndarray) -> np.ndarray:
    """1 where a run of equal bytes at one distance begins, else 0."""
    found = np.zeros(len(data), bool)
    for lag in range(1, MOST_LAG + 1):
        run = data[lag:] == data[:-lag]
        run &= data[lag:] != 0  # the gaps between texts
        step = 1
        while step < RUN:
            run = run[:-step] & run[step:]
            step *= 2
        found[lag : lag + len(run)] |= run
    return found


@dataclass
class ByteNetwork:
    vectors: np.ndarray  # 256 x DEPTH
    filters: np.ndarray  # WIDTH * (DEPTH + 1) x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @staticmethod
    def start(seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: (scale * rng.standard_normal(shape)).astype(np.float32)
        return ByteNetwork(
            draw(0.5, 256, DEPTH), draw(0.15, WIDTH * (DEPTH + 1), FILTERS), np.zeros(FILTERS, np.float32),
            draw(0.3, FILTERS), np.zeros(1, np.float32),
        )

    def _windows(self, data: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """What the filters see: a row for every STRIDE-th place of ``data``."""
        seen = np.empty((len(data), DEPTH + 1), np.float32)
        seen[:, :DEPTH] = self.vectors[data]
        seen[:, DEPTH] = repeats
        flat = np.lib.stride_tricks.sliding_window_view(seen.ravel(), WIDTH * (DEPTH + 1))
        return flat[:: STRIDE * (DEPTH + 1)]

    def pool(self, data: np.ndarray, repeats: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest answer in every text, and the place where it stands.

        The texts begin at ``starts`` in ``data``, each at an even place and followed by
        WIDTH zeros at least. A filter never looks beyond them into the next text.
        """
        lasts = np.append(starts[1:], len(data)) - WIDTH
        best = np.full((len(starts), FILTERS), -np.inf, np.float32)
        place = np.zeros((len(starts), FILTERS), np.int64)
        for at in range(0, len(data) - WIDTH + 1, CHUNK):
            part = slice(at, at + CHUNK + WIDTH - STRIDE)
            answers = self._windows(data[part], repeats[part]) @ self.filters
            low, high = np.searchsorted(starts, [at, at + STRIDE * len(answers)])
            first = low - 1 if low == len(starts) or starts[low] > at else low
            edges = np.maximum(0, (starts[first:high] - at) // STRIDE)
            for i, a in enumerate(edges, first):
                b = min(len(answers), (lasts[i] - at) // STRIDE + 1)
                if a >= b:
                    continue
                where = answers[a:b].argmax(0)
                top = answers[a:b][where, np.arange(FILTERS)]
                better = top > best[i]
                best[i][better] = top[better]
                place[i][better] = at + STRIDE * (a + where[better])
        return best, place

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality for each text; nulls count as empty."""
        data, starts = _lay_out(texts)
        best, _ = self.pool(data, _repeats(data), starts)
        return self._combine(np.maximum(best + self.bias, 0))

    def _combine(self, signals: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(signals @ self.weights + self.offset, -30, 30).astype(np.float64)))


def _lay_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one buffer with zeros between them, and where each starts."""
    data, ends = text_bytes(texts)
    sizes = np.diff(ends)
    room = (sizes + MOST_LAG + STRIDE - 1) // STRIDE * STRIDE
    starts = np.concatenate([[0], np.cumsum(room)])
    out = np.zeros(starts[-1], np.uint8)
    out[np.arange(len(data)) + np.repeat(starts[:-1] - ends[:-1], sizes)] = data
    return out, starts[:-1]


def train(texts: list[str], labels: list[int], seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on texts labelled 1 (good) or 0; both classes weigh alike."""
    net, rng = ByteNetwork.start(seed), np.random.default_rng(seed)
    goal = np.array(labels, np.float32)
    share = goal.mean() if len(goal) else 0.5
    weight = np.where(goal == 1, 0.5 / max(share, 1e-6), 0.5 / max(1 - share, 1e-6))
    parts = [net.vectors, net.filters, net.bias, net.weights, net.offset]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    laid = [(d, _repeats(d)) for d in (_lay_out(pa.array([t], pa.string()))[0] for t in texts)]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            data, repeats = (np.concatenate([laid[i][k] for i in rows]) for k in (0, 1))
            starts = np.concatenate([[0], np.cumsum([len(laid[i][0]) for i in rows])])[:-1]
            best, place = net.pool(data, repeats, starts)
            signals = np.maximum(best + net.bias, 0)
            error = ((net._combine(signals) - goal[rows]) * weight[rows] / len(rows)).astype(np.float32)
            inner = error[:, None] * net.weights * (signals > 0)
            bytes_at = data[place[:, :, None] + np.arange(WIDTH)]
            seen = np.concatenate([net.vectors[bytes_at], repeats[place[:, :, None] + np.arange(WIDTH)][..., None]], -1)
            to_filters = np.einsum("bf,bfx->xf", inner, seen.reshape(len(rows), FILTERS, -1))
            back = np.einsum("bf,xf->bfx", inner, net.filters).reshape(*seen.shape)[..., :DEPTH]
            to_vectors = np.zeros_like(net.vectors)
            np.add.at(to_vectors, bytes_at.ravel(), back.reshape(-1, DEPTH))
            slopes = [to_vectors, to_filters, inner.sum(0), error @ signals + 1e-3 * net.weights, error.sum(keepdims=True)]
            step += 1
            rate = RATE * (1 - epoch / EPOCHS)
            for p, g, (m, v) in zip(parts, slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: one id in four, by its checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, most_bytes: int = SAMPLE_BYTES) -> ByteNetwork:
    """Learn from at most ``rows`` labelled, different texts of at most ``most_bytes`` bytes.

    The sample is the same on every run: the texts with the smallest hashes. Copies count
    once. Without labelled texts every text scores one half.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marks = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("label"))
    known = docs.where(~held_out() & (F.octet_length(text) <= most_bytes)).select("doc_id", F.xxhash64(text).alias("hash"))
    different = known.join(marks, F.col("doc_id") == F.col("_id")).groupBy("hash").agg(F.min_by(F.struct("doc_id", "label"), "doc_id").alias("r"))
    chosen = different.orderBy("hash").limit(rows).select("hash", "r.*").withColumnRenamed("doc_id", "_id")
    sample = docs.select("doc_id", text.alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    found = sorted({(r["hash"], r["text"], r["label"]) for r in sample.select("hash", "text", "label").collect()})
    return train([r[1] for r in found], [r[2] for r in found])


def score_quality(docs: DataFrame, net: ByteNetwork, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """``keep`` plus score (0 to 1, higher for better texts) of every row's whole text.

    Null and empty texts score alike; repeated rows score each; other columns are ignored.
    """
    return map_texts(docs, keep, text_col, lambda: lambda texts: [pa.array(net.score(texts))], "score DOUBLE")


def keep_good(docs: DataFrame, net: ByteNetwork, text_col: str = "text", least: float = ACCEPT_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score ``least`` or more."""
    return filter_texts(docs, text_col, lambda: lambda texts: net.score(texts) >= least)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    net = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    predicted = (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted")
    return score_quality(docs, net).select("doc_id", held_out().alias("held_out"), "score", predicted)
