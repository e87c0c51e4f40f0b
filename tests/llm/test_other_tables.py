"""Vector search, reply trees and the page archive against plain versions."""

from __future__ import annotations

import base64
import hashlib
import math
import random

import numpy as np
import pytest

from fieldline.llm import page_archive, reply_trees, vector_search


def test_top_products(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) * (i % 7 + 1) for _ in range(6)], "x") for i in range(300)]
    rows += [(300 + i, rows[0][1], "copy") for i in range(40)]
    rows += [(400, None, ""), (401, [math.nan] * 6, ""), (402, [None] * 6, ""), (403, [math.inf] * 6, ""), (404, [1.0, 2.0], ""), (405, [0.0] * 6, "")]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, score STRING")
    monkeypatch.setattr(vector_search, "BUCKET_VECTORS", 50)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    queries = vectors.where("vec_id % 20 = 0")
    found = vector_search.top_products(vectors, queries.union(queries), k=5).collect()
    usable = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows if i not in (400, 401, 402, 403)}
    want = []
    for q in (i for i in usable if i % 20 == 0):
        scores = [(-int(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5])]
    assert sorted(tuple(r) for r in found) == sorted(want)
    assert vector_search.top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_blocks_only_meet_buckets_that_are_long_enough(spark, monkeypatch):
    rng, pairs = np.random.default_rng(6), []
    whole = rng.normal(size=(600, 5)) * np.exp(rng.uniform(0, 6, 600))[:, None]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    monkeypatch.setattr(vector_search, "BUCKET_VECTORS", 30)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 10)
    choose = vector_search.blocks_with_places

    def counted(blocks, buckets):
        chosen = choose(blocks, buckets)
        pairs.extend([chosen.count(), blocks.count() * buckets.select("place").distinct().count()])
        return chosen

    monkeypatch.setattr(vector_search, "blocks_with_places", counted)
    found = vector_search.top_products(vectors, vectors.where("vec_id % 20 = 0"), k=3).collect()
    x = np.floor(64 * whole).astype(int)
    want = []
    for q in range(0, 600, 20):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(600) if i != q)[:3]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == want
    assert 0 < pairs[0] < pairs[1] / 2


def test_reply_trees(spark):
    # Made-up threads: a tree with two branches, a circle, a reply to nothing, a long chain.
    rows = [(1, 1, None, "user", "hi", 1.0), (1, 2, 1, "assistant", "<|end|> a\\", 1.0), (1, 3, 1, "assistant", None, 9.0), (1, 4, 2, None, "bye <\\|x", 1.0)]
    rows += [(2, 1, 2, "user", "x", 0.0), (2, 2, 1, "user", "y", 0.0), (2, 3, 2, "user", "z", 0.0), (3, 7, 99, "user", "lost", None)]
    rows += [(4, i, i - 1 or None, "assistant", str(i), 0.0) for i in range(1, 38)] + [(1, 1, None, "user", "hi", 1.0), (None, 1, None, "user", "", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id INT, message_id INT, parent_id INT, role STRING, text STRING, score DOUBLE")
    done = reply_trees.format_branches(messages)
    done = done.withColumns({"turns": reply_trees.read_turns(done["formatted"]), "loss": reply_trees.learned_text(done["formatted"], done["learned"])})
    got = {(r.tree_id, r.branch_rank): ([tuple(t) for t in r.turns], r.loss) for r in done.collect()}
    chain = [str(i) for i in range(1, 38)]
    assert got == {
        (1, 1): ([("user", "hi"), ("assistant", "")], ""),
        (1, 2): ([("user", "hi"), ("assistant", "<|end|> a\\"), ("", "bye <\\|x")], "<|end|> a\\"),
        (3, 1): ([("user", "lost")], ""),
        (4, 1): ([("assistant", c) for c in chain], "".join(chain)),
    }
    assert reply_trees.format_branches(messages, branches=1).count() == 3
    assert reply_trees.format_branches(messages.limit(0)).count() == 0


def test_archive_gives_every_record_back(spark, tmp_dir):
    pages = [(5, "u\r\nx: y", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "v", None), (8, "w", ""), (4, "z", "a\r\n\r\nb"), (None, "n", "a\r\n\r\nb")]
    page_archive.write_archive(spark.createDataFrame(pages, "page_id INT, url STRING, html STRING"), tmp_dir + "/a")
    assert spark.read.parquet(tmp_dir + "/a/payloads").count() == 3
    records = page_archive.read_archive(spark, tmp_dir + "/a")
    found = {r.page_id: r for r in records.collect()}
    assert {k: bytes(r.payload) for k, r in found.items()} == {k: (h or "").encode() for k, _, h in pages}
    for k, r in found.items():
        assert f"sha1:{base64.b32encode(hashlib.sha1(r.payload).digest()).decode()}\r\n" in r.header
        assert ("WARC-Type: revisit" in r.header) == (k in (5, 9)) and r.header.endswith("\r\n\r\n")
        assert f"Content-Length: {len(r.payload)}\r\n" in r.header and "\r\nx: y" not in r.header
    page_archive.export_warc(records.where("page_id = 4"), tmp_dir + "/w")
    text = "".join(r.value for r in spark.read.text(tmp_dir + "/w", wholetext=True).collect())
    assert text.startswith("WARC/1.1\r\n") and text.endswith("\r\n\r\na\r\n\r\nb\r\n\r\n")


def test_a_damaged_payload_stops_the_reader(spark, tmp_dir):
    page_archive.write_archive(spark.createDataFrame([(1, "u", "x")], "page_id INT, url STRING, html STRING"), tmp_dir + "/a")
    damaged = spark.read.parquet(tmp_dir + "/a/payloads").selectExpr("digest", "binary('y') AS payload")
    damaged.write.parquet(tmp_dir + "/b/payloads")
    spark.read.parquet(tmp_dir + "/a/records").write.parquet(tmp_dir + "/b/records")
    with pytest.raises(Exception, match="damaged payload"):
        page_archive.read_archive(spark, tmp_dir + "/b").collect()
