"""Removal of benchmark passages from training documents.

The word windows of the benchmark form a hash set that every task holds. Each task hashes
all word windows of its documents at once over the bytes of a whole batch, looks them up,
and compares the words of every hit, so a hash collision never counts. A benchmark too large
for a task is split by item, and the documents pass by each part in turn.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.llm.arrow_text import filter_texts, map_texts, text_bytes
from fieldline.session import materialize

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in so many is hit.
HIT_SHARE = 20
#: Benchmark texts up to this many bytes are held by every task, in about six times the space.
MAX_BENCHMARK_BYTES = 64 << 20
#: A text too large for a part is split into pieces of which so many fill one.
PIECES_A_PART = 32
#: Windows found in documents whose items a task remembers.
REMEMBERED = 1 << 16

_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_FACTOR, _WORD_FACTOR, _MIX = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


class Words:
    """The words of a batch of texts: where they lie in its bytes, and whose they are."""

    def __init__(self, texts: pa.Array):
        data, self.ends = text_bytes(texts)
        self.data = _LOWER[data]
        inside = _WORD[self.data]
        before = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        before[self.ends[:-1][self.ends[:-1] < len(inside)]] = False  # texts touch in the buffer
        after = np.zeros(len(inside), bool)
        after[:-1] = inside[1:] & before[1:]
        self.start = np.flatnonzero(inside & ~before)
        self.stop = np.flatnonzero(inside & ~after) + 1
        #: Words before each text; text i has the words first[i] to first[i + 1].
        self.first = np.searchsorted(self.start, self.ends)

    def hashes(self) -> np.ndarray:
        """A hash of each word, the same wherever it stands."""
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data + np.uint64(1)) * _powers(_BYTE_FACTOR, n), out=total[1:])
        h = (total[self.stop] - total[self.start]) * _powers(_inverse(_BYTE_FACTOR), n + 1)[self.start]
        h ^= h >> np.uint64(29)
        return h * _MIX

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        n = len(hashes)
        if n < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * _powers(_WORD_FACTOR, n), out=total[1:])
        h = (total[size:] - total[:-size]) * _powers(_inverse(_WORD_FACTOR), n + 1)[: n - size + 1]
        whole = np.ones(n - size + 1, bool)
        for edge in np.unique(self.first[1:-1]):  # runs that reach over the end of a text
            whole[max(0, edge - size + 1) : edge] = False
        h ^= h >> np.uint64(31)
        return np.flatnonzero(whole), h[whole] * _MIX

    def text(self, first: int, size: int) -> bytes:
        """``size`` words from word ``first`` on, joined by single spaces."""
        words = zip(self.start[first : first + size], self.stop[first : first + size], strict=True)
        return b" ".join(self.data[a:b].tobytes() for a, b in words)


class BenchmarkIndex:
    """Word windows of the benchmark, by length in the order of their hashes, over its text."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW_WORDS):
        self.names = [name for name, _ in items]
        self.words = words = Words(pa.array([text for _, text in items], pa.string()))
        sizes, hashes, self.known = np.diff(words.first), words.hashes(), {}
        for size in sorted({int(min(n, window)) for n in sizes if n}):
            starts, found = words.windows(hashes, size)
            owner = np.searchsorted(words.first, starts, "right") - 1
            own = (sizes[owner] == size) | (sizes[owner] > window) & (size == window)
            starts, found = starts[own], found[own]
            order = np.argsort(found, kind="stable")
            marks = np.zeros(1 << 20, bool)
            marks[(found >> np.uint64(44)).astype(np.int64)] = True
            self.known[size] = found[order], starts[order], marks
        self.met: dict[tuple[int, int], dict[bytes, set[str]]] = {}

    def _holders(self, size: int, low: int, high: int) -> dict[bytes, set[str]]:
        """Items by window, for the windows of one hash; those met before are remembered."""
        if (size, low) not in self.met:
            if len(self.met) >= REMEMBERED:
                self.met.clear()
            held = self.met[size, low] = {}
            places = self.known[size][1][low:high]
            for at, item in zip(places, np.searchsorted(self.words.first, places, "right") - 1, strict=True):
                held.setdefault(self.words.text(at, size), set()).add(self.names[item])
        return self.met[size, low]

    def hits(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in a window of the benchmark; the items found, by text."""
        hit, found, hashes = np.zeros(len(words.start) + 1, np.int32), {}, words.hashes()
        for size, (known, _, marks) in self.known.items():
            starts, seen = words.windows(hashes, size)
            maybe = np.flatnonzero(marks[(seen >> np.uint64(44)).astype(np.int64)])
            low, high = (np.searchsorted(known, seen[maybe], side) for side in ("left", "right"))
            maybe, low, high = (x[low < high] for x in (maybe, low, high))
            owners = np.searchsorted(words.first, starts[maybe], "right") - 1
            for at, text, a, b in zip(starts[maybe].tolist(), owners.tolist(), low.tolist(), high.tolist(), strict=True):
                if items := self._holders(size, a, b).get(words.text(at, size)):
                    hit[at] += 1
                    hit[at + size] -= 1
                    found.setdefault(text, set()).update(items)
        return np.cumsum(hit[:-1]) > 0, found


def _pieces(items: DataFrame, max_bytes: int) -> DataFrame:
    """Items, those of more than ``max_bytes`` as runs of words that overlap by a window less one."""
    most = max_bytes // PIECES_A_PART

    def split(text: str) -> list[str]:
        words = Words(pa.array([text], pa.string()))
        first, last, parts = 0, 0, []
        while last < len(words.start):
            within = int(np.searchsorted(words.stop, words.start[first] + most, "right"))
            last = min(len(words.start), max(first + WINDOW_WORDS, within))
            parts.append(words.data[words.start[first] : words.stop[last - 1]].tobytes().decode())
            first = last - WINDOW_WORDS + 1
        return parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                parts = split(text) if len(text.encode()) > max_bytes else [text]
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(parts), pa.string()), pa.array(parts, pa.string())], names=["item", "text"])

    return items.mapInArrow(run, "item STRING, text STRING")


def benchmark_parts(benchmark: DataFrame, max_bytes: int = MAX_BENCHMARK_BYTES) -> list[DataFrame]:
    """A benchmark (item_id, text) as one table, or as several that a task can hold each.

    For that, huge texts are split into pieces that hold the same windows, so the size of an
    item is no limit. Null and word-less texts have no windows. A null item_id is an item named ''. Repeated
    rows add nothing to find and are taken once.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    ).toDF("item", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= max_bytes:
        return [items]
    items = materialize(_pieces(items, max_bytes).distinct())
    n = math.ceil(2 * items.agg(F.sum(F.octet_length("text"))).first()[0] / max_bytes)
    if (longest := items.agg(F.max(F.octet_length("text"))).first()[0]) > max_bytes:
        raise ValueError(f"{WINDOW_WORDS} words of the benchmark have {longest} bytes, more than the {max_bytes} a task may hold")
    while True:
        part = F.pmod(F.xxhash64("item", "text"), F.lit(n))
        if items.groupBy(part).agg(F.sum(F.octet_length("text")).alias("size")).where(F.col("size") > max_bytes).isEmpty():
            break
        n *= 2  # too much fell together
    return [items.where(part == i) for i in range(n)]


def _shared(items: DataFrame):
    return items.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(row) for row in items.collect()]))


def _marked(docs: DataFrame, parts: list[DataFrame], text_col: str) -> DataFrame:
    """``docs`` with the places of hit words, the items found and the number of words.

    Each pass is written before the next, so that no task holds two parts of the benchmark.
    """
    columns = docs.columns
    for i, part in enumerate(parts):
        shared = _shared(part)

        def make(shared=shared):
            def step(texts: pa.Array) -> list[pa.Array]:
                words, hit, _, items = _shares(shared.value, texts)
                places = [np.flatnonzero(hit[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
                names = [sorted(items.get(i, ())) for i in range(len(texts))]
                return [pa.array(places, pa.list_(pa.int64())), pa.array(names, pa.list_(pa.string())), pa.array(np.diff(words.first))]

            return step

        added = f"`hit words {i}` ARRAY<BIGINT>, `found items {i}` ARRAY<STRING>, `all words {i}` BIGINT"
        docs = materialize(map_texts(docs, docs.columns, text_col, make, added))
    every = lambda name: F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"`{name} {i}`") for i in range(len(parts))]))))
    found = every("hit words").alias("hit words"), every("found items").alias("found items"), F.col("`all words 0`").alias("all words")
    return docs.select(*[F.col(f"`{c}`") for c in columns], *found)


def _shares(index: BenchmarkIndex, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, dict[int, set[str]]]:
    words = Words(texts)
    hit, items = index.hits(words)
    total = np.concatenate([[0], np.cumsum(hit)])
    return words, hit, total[words.first[1:]] - total[words.first[:-1]], items


def _bad() -> Column:
    """Whether a marked document is contaminated."""
    return (F.size("hit words") > 0) & (HIT_SHARE * F.size("hit words") >= F.col("all words"))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: tuple[str, ...] = ("doc_id",),
    text_col: str = "text",
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """``keep`` plus the contamination of every row's whole text by benchmark windows.

    A window is 13 consecutive words of an item, or all words of a shorter one. n_hit counts
    the document's words inside any window found; items lists the item ids as sorted text.
    A document is contaminated when n_hit > 0 and at least one word in twenty is hit. Null
    and empty texts have no words and are clean; repeated rows are judged each.
    """
    parts = benchmark_parts(benchmark, max_bytes)
    if len(parts) > 1:
        marked = _marked(docs.select(*dict.fromkeys([*keep, text_col])), parts, text_col)
        found = F.col("all words").alias("n_words"), F.size("hit words").cast("long").alias("n_hit"), F.col("found items").alias("items")
        return marked.select(*keep, *found, _bad().alias("contaminated"))
    shared = _shared(parts[0])

    def make():
        index = shared.value

        def step(texts: pa.Array) -> list[pa.Array]:
            words, _, n_hit, items = _shares(index, texts)
            n_words = np.diff(words.first)
            names = [sorted(items.get(i, ())) for i in range(len(texts))]
            bad = (n_hit > 0) & (HIT_SHARE * n_hit >= n_words)
            return [pa.array(n_words), pa.array(n_hit), pa.array(names, pa.list_(pa.string())), pa.array(bad)]

        return step

    added = "n_words BIGINT, n_hit BIGINT, items ARRAY<STRING>, contaminated BOOLEAN"
    return map_texts(docs, keep, text_col, make, added)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", max_bytes: int = MAX_BENCHMARK_BYTES
) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that are not contaminated."""
    parts = benchmark_parts(benchmark, max_bytes)
    if len(parts) > 1:
        return _marked(docs, parts, text_col).where(~_bad()).select(*[F.col(f"`{c}`") for c in docs.columns])
    shared = _shared(parts[0])

    def make() -> Callable[[pa.Array], np.ndarray]:
        def accepts(texts: pa.Array) -> np.ndarray:
            words, _, n_hit, _ = _shares(shared.value, texts)
            return (n_hit == 0) | (HIT_SHARE * n_hit < np.diff(words.first))

        return accepts

    return filter_texts(docs, text_col, make)


def remove_spans(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", max_bytes: int = MAX_BENCHMARK_BYTES
) -> DataFrame:
    """All rows, with every benchmark passage cut out of the text and a space in its place.

    A passage runs from its first hit word to its last. Null texts stay null.
    """
    place, names = docs.columns.index(text_col), docs.columns
    marked = _marked(docs, benchmark_parts(benchmark, max_bytes), text_col).select(*[F.col(f"`{c}`") for c in names], "hit words")

    def cut(texts: pa.Array, hits: pa.Array) -> list[str | None]:
        words, out = Words(texts), texts.to_pylist()
        for i, (first_word, hit) in enumerate(zip(words.first[:-1], hits, strict=True)):
            if len(hit):
                data, base, at, kept = out[i].encode(), words.ends[i], 0, []
                own = hit.values.to_numpy() + first_word
                for run in np.split(own, np.flatnonzero(np.diff(own) > 1) + 1):
                    kept.append(data[at : words.start[run[0]] - base])
                    at = words.stop[run[-1]] - base
                out[i] = b" ".join([*kept, data[at:]]).decode()
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns[:-1])
            columns[place] = pa.array(cut(columns[place], batch.column(len(names))), columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return marked.mapInArrow(run, docs.schema)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination report of every document against every benchmark item."""
    found = contamination(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
