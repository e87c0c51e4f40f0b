"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in at most three of 64 bits agree on all but three of the blocks
that these are parted into. The distinct fingerprints are therefore dealt once for every
choice of such blocks, by as many bits as make groups of about a thousand: by one of four
blocks at first, by two of five or three of six once there are hundreds of millions, so that
groups never grow with the corpus. Each group is sorted by Gray rank, which
puts fingerprints with common bit patterns side by side, and indexed in levels: a node
holds the bits on which all fingerprints below it agree and its parent does not yet have.
A search adds up differences on the way down and leaves a node once they exceed the limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.llm.arrow_text import map_texts
from fieldline.llm.components import connected_components
from fieldline.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Fingerprints of a group that one search covers; larger groups are searched in pairs of parts.
GROUP_SIZE = 1024
#: Fan-out of the index.
FAN_OUT = 16


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 without words.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words than
    ``size`` is one shingle. A bit is 1 if it is set in over half of the shingles' hashes.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    line, n = b" ".join(words), max(1, len(words) - size + 1)
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    shingles = [line[a:b] for a, b in zip(starts, stops, strict=True)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * counts > n, bitorder="little")
    return int(bits.view("<i8")[0])


class GrayIndex:
    """Fingerprints in Gray order below levels of nodes with the bits that they share."""

    def __init__(self, codes: np.ndarray):
        rank = codes.copy()
        for shift in (1, 2, 4, 8, 16, 32):  # the place of a code word in the Gray sequence
            rank ^= rank >> np.uint64(shift)
        self.order = np.argsort(rank, kind="stable")
        level = codes[self.order]
        shared = np.full(len(level), ~np.uint64(0))
        levels = [(level, shared)]
        while len(level) > FAN_OUT:
            edges = np.arange(0, len(level), FAN_OUT)
            ones = np.bitwise_and.reduceat(level | ~shared, edges)
            zeros = np.bitwise_and.reduceat(~level | ~shared, edges)
            common = np.bitwise_and.reduceat(shared, edges) & (ones | zeros)
            level, shared = ones & common, common
            levels.append((level, shared))
        #: From the top: the pattern of each node and the bits that it adds to its parent's.
        self.levels = []
        above = np.zeros(1, np.uint64)
        for values, bits in reversed(levels):
            parent = np.arange(len(values)) // FAN_OUT if len(above) > 1 or self.levels else np.zeros(len(values), int)
            self.levels.append((values, bits & ~above[parent]))
            above = bits

    def search(self, queries: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, code) by position that differ in at most ``limit`` bits."""
        top = len(self.levels[0][0])
        query = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        differences = np.zeros(len(node), np.uint8)
        for depth, (values, bits) in enumerate(self.levels):
            if depth:
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                query, differences = np.repeat(query, FAN_OUT), np.repeat(differences, FAN_OUT)
                inside = node < len(values)
                node, query, differences = node[inside], query[inside], differences[inside]
            differences = differences + np.bitwise_count((queries[query] ^ values[node]) & bits[node])
            near = differences <= limit
            node, query, differences = node[near], query[near], differences[near]
        return query, self.order[node]


def link_roots(codes: np.ndarray, others: np.ndarray, limit: int) -> np.ndarray:
    """Links among ``codes``, and from them to ``others``, as a forest.

    Returns for every fingerprint of both arrays, end to end, the position of its root;
    what is connected within the group has one root.
    """
    every = np.concatenate([codes, others])
    root = np.arange(len(every))
    index = GrayIndex(every)

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return int(x)

    for at in range(0, len(codes), 128):
        query, found = index.search(codes[at : at + 128], limit)
        ends = np.unique(root[query + at] * len(every) + root[found])
        for a, b in zip(ends // len(every), ends % len(every), strict=True):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        while (root != root[root]).any():
            root = root[root]
    return root


def agreeing_bits(n: int) -> list[int]:
    """Masks of about log2(n / GROUP_SIZE) bits; two fingerprints at most three bits apart are
    equal under at least one of them."""
    bits = max(0, math.ceil(math.log2(max(n, 1) / GROUP_SIZE)))
    if not bits:
        return [0]
    for blocks in (4, 5, 6):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        chosen = [[p for b in kept for p in range(edges[b], edges[b + 1])] for kept in combinations(range(blocks), blocks - 3)]
        if min(map(len, chosen)) >= bits:
            break
    return [sum(1 << 63 - p for p in places[:bits]) for places in chosen]


def _groups(codes: DataFrame, n: int) -> DataFrame:
    """The fingerprints (code) dealt to groups (part, half) that hold every link."""
    masks = np.array(agreeing_bits(n), np.uint64).view(np.int64).tolist()
    keys = [F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)]
    dealt = codes.select("code", F.explode(F.array(*keys)).alias("key"))
    parts = F.ceil(F.col("count") / GROUP_SIZE).cast("int")
    large = materialize(dealt.groupBy("key").count().where(F.col("count") > GROUP_SIZE * 2).select("key", parts.alias("parts")))
    own = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    spread = F.when(F.col("parts").isNull(), F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda p: F.struct(F.least(own, p).alias("a"), F.greatest(own, p).alias("b")),
        )
    )
    pairs = dealt.join(large, "key", "left").select("code", "key", own.alias("own"), F.explode(spread).alias("pair"))
    return pairs.select("code", F.xxhash64("key", "pair").alias("part"), F.coalesce(F.col("own") == F.col("pair.a"), F.lit(True)).alias("half"))


def near_links(codes: DataFrame, n: int, limit: int = MAX_DISTANCE) -> DataFrame:
    """Links (code, root) that connect the distinct fingerprints within ``limit`` bits.

    ``n`` is their number. Within each group only a spanning forest is returned: as many
    links as fingerprints at most, never all pairs.
    """
    if limit > 3:
        raise ValueError("the groups hold fingerprints of up to three differing bits")
    dealt = _groups(codes, n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, codes, half = [], [], []

        def links(upto: int) -> pa.RecordBatch:
            p, c, h = (np.concatenate(x) for x in (part, codes, half))
            part[:], codes[:], half[:] = [p[upto:]], [c[upto:]], [h[upto:]]
            p, c, h = p[:upto], c[:upto], h[:upto]
            edges = np.flatnonzero(np.diff(p, prepend=p[0] - 1, append=p[-1] + 1))
            found = []
            for a, b in zip(edges, edges[1:], strict=False):
                if b - a > 1:
                    mine, rest = c[a:b][h[a:b]], c[a:b][~h[a:b]]
                    every, root = np.concatenate([mine, rest]), link_roots(mine, rest, limit)
                    linked = root != np.arange(len(root))
                    found.append((every[linked], every[root[linked]]))
            a, b = (np.concatenate([f[i] for f in found] or [c[:0]]).view(np.int64) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["code", "root"])

        for batch in batches:
            part.append(batch.column(0).to_numpy())
            codes.append(batch.column(1).to_numpy().view(np.uint64))
            half.append(batch.column(2).to_numpy(zero_copy_only=False))
            last = part[-1][-1] if len(part[-1]) else None
            if last is not None and part[0][0] != last:  # groups before the last one are whole
                yield links(sum(len(x) for x in part) - int((part[-1] == last).sum()) - sum(int((x == last).sum()) for x in part[:-1]))
        if sum(len(x) for x in part):
            yield links(sum(len(x) for x in part))

    sorted_parts = dealt.repartition("part").sortWithinPartitions("part").select("part", "code", "half")
    return sorted_parts.mapInArrow(run, "code BIGINT, root BIGINT")


def _grouped(docs: DataFrame, id_col: str, text_col: str, limit: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fingerprint (code) of every row; component of every code; smallest row of every component.

    The smallest row (id, hash of its text) is null where no row of the component has an id.
    """

    def make():
        def step(texts: pa.Array) -> list[pa.Array]:
            return [pa.array([fingerprint(t or "") for t in texts.to_pylist()], pa.int64())]

        return step

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    marked = materialize(map_texts(rows, ("id", "hash"), "text", make, "code BIGINT"))
    named = F.when(F.col("id").isNotNull(), F.struct("id", "hash"))
    codes = materialize(marked.groupBy("code").agg(F.min(named).alias("first")))
    roots = connected_components(near_links(codes.select("code"), codes.count(), limit), "code", "root")
    grouped = codes.join(roots, codes["code"] == roots["node"], "left").select(
        codes["code"], "first", F.coalesce("component", codes["code"]).alias("component")
    )
    smallest = materialize(grouped.groupBy("component").agg(F.min("first").alias("first")))
    return marked, grouped.select("code", "component"), smallest


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = MAX_DISTANCE
) -> DataFrame:
    """id_col, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    Rows belong together when a chain of fingerprints, each within ``limit`` bits of the
    next, leads from one to the other; component_id is the smallest id reachable. Null,
    empty and blank texts have fingerprint 0 and link like any other. Repeated rows appear
    each. A row without an id appears with its fingerprint, and counts only as a link.
    """
    marked, grouped, smallest = _grouped(docs, id_col, text_col, limit)
    ids = materialize(grouped.join(smallest, "component").select(F.col("code").alias("c"), F.col("first.id").alias("component_id")))
    return marked.join(ids, marked["code"] == ids["c"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, with one left of each near-duplicate group.

    The row with the group's smallest id stays, once even if it is repeated. Different texts
    under one id are told apart. Rows without an id stay, as nothing else names them.
    """
    _, _, smallest = _grouped(docs, id_col, text_col, MAX_DISTANCE)
    kept = smallest.where("first IS NOT NULL").select(F.col("first.id").alias("kept id"), F.col("first.hash").alias("kept hash"))
    same = (F.col(id_col) == kept["kept id"]) & (F.xxhash64(text_col) == kept["kept hash"])
    named = docs.join(kept, same).dropDuplicates(["kept id", "kept hash"]).drop("kept id", "kept hash")
    return named.unionByName(docs.where(docs[id_col].isNull()))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
