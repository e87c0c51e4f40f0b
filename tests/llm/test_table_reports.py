"""The reports over whole tables, and the corpus pipeline, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from plain import fingerprint, personal_data, words

import corpus_pipeline
from fieldline.llm import decontamination, license_scan, page_archive, pii, quality_model, reply_trees, simhash, token_counts, vector_search

PASSAGE = " ".join(f"w{i}" for i in range(20))
SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string(), "source": pa.string(), "n_chars": pa.int64()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()},
    "conversations": {"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(), "text": pa.string()},
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def texts():
    """Odd texts, and good ones, noise and near copies made of random words. All made up for the test."""
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randrange(2, 9))) for _ in range(900)]
    found = {
        1: None, 2: "", 3: " \n\t ", 4: f"Before {PASSAGE.upper()} after", 6: "Under the MIT License; or CC BY NC.",
        5: "Write to a.b@c.example, call +1 (234) 555-1234, see 10.0.0.1, pay by 4111 1111 1111 1111.",
        7: "word " * 40_000, 8: "é日🙂 \x00 </s> <|endoftext|>", 9: "one short item",
    }
    for i in range(100, 300):
        found[i] = " ".join(rng.choices(vocabulary, k=rng.randrange(30, 90))).capitalize() + "."
    for i in range(300, 400):
        found[i] = rng.choice(["$$ ", "click!! ", "@# "]) * rng.randrange(20, 60)
    for i in range(400, 420):
        found[i] = found[i - 300].upper()  # a near copy
    return found


TEXTS = texts()
ITEMS = [(1, PASSAGE), (2, "One SHORT item"), (3, None), (10, PASSAGE[3:]), (4, "...")]
PAGES = [(5, "u", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "v", None), (8, "w", ""), (4, "z", "a" * 300_000), (7, "z", "b\r\n\r\nc"), (7, "z", "b\r\n\r\nc")]


def write(folder, name, rows):
    fields = SCHEMAS[name]
    columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
    table = {n: pa.array(c, t) for (n, t), c in zip(fields.items(), columns, strict=True)}
    pq.write_table(pa.table(table), os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def tables():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(folder, "documents", [(i, t, None, "s", None) for i, t in TEXTS.items()])
    write(folder, "labels", [(i, int(not 300 <= i < 400), None) for i in TEXTS if i >= 100])
    write(folder, "benchmark", ITEMS)
    write(folder, "pages", PAGES)
    return folder


@pytest.fixture(scope="module")
def no_tables():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SCHEMAS:
        write(folder, name, [])
    return folder


def test_token_counts(spark, tables):
    whole = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    sizes = {i: len(whole.encode(t or "")) for i, t in TEXTS.items()}
    found = token_counts.document_token_counts(spark, tables).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert Counter(map(tuple, found)) == Counter((i, len((t or "").encode()), sizes[i], sizes[i] > 4096) for i, t in TEXTS.items())


def test_quality(spark, tables):
    found = {r.doc_id: r for r in quality_model.document_quality(spark, tables).collect()}
    assert found.keys() == TEXTS.keys()
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    judged = [r.predicted == (not 300 <= i < 400) for i, r in found.items() if r.held_out and i >= 100]
    assert sum(judged) >= 0.95 * len(judged)


def test_contamination(spark, tables):
    windows = defaultdict(set)
    for item, text in ITEMS:
        own = words(text)
        n = min(13, len(own))
        for k in range(len(own) - n + 1 if n else 0):
            windows[tuple(own[k : k + n])].add(str(item))
    want = set()
    for i, text in TEXTS.items():
        w, hit, items = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for at in range(len(w) - n + 1):
                if own := windows.get(tuple(w[at : at + n])):
                    hit.update(range(at, at + n))
                    items |= own
        want.add((i, len(w), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(w)))
    assert {r[-1] for r in want} == {True, False}
    assert set(map(tuple, decontamination.benchmark_contamination(spark, tables).collect())) == want


def test_near_duplicates(spark, tables):
    ids = sorted(TEXTS)
    codes = np.array([fingerprint(TEXTS[i]) for i in ids], np.uint64)
    near, group = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3, np.array(ids)
    while (group != (smaller := np.where(near, group, max(ids)).min(1))).any():
        group = smaller
    found = simhash.document_near_duplicates(spark, tables).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, found)) == [(i, f"{int(c):016x}", int(g)) for i, c, g in zip(ids, codes, group, strict=True)]


def test_licenses(spark, tables):
    found = {r.doc_id: r for r in license_scan.document_licenses(spark, tables).collect()}
    assert found.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        w, r = words(text), found[i]
        places = [(k, x) for p, x in license_scan.PHRASES.items() for k in range(len(w)) if w[k : k + len(p.split())] == p.split()]
        starts, base = [k for k, _ in places], {x for _, x in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(base)) and base <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
    assert found[6].base_labels == "cc-by-nc,mit"


def test_personal_data(spark, tables):
    found = {r.doc_id: r for r in pii.document_personal_data(spark, tables).collect()}
    assert found.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        spans, r = personal_data(text), found[i]
        count = Counter(kind for kind, _, _ in spans)
        written = ",".join(":".join(map(str, s)) for s in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(count[k] for k in ("email", "ip", "card", "phone"))
        assert r.base_sha256 == sha256(written) and r.spans.startswith(written)
    assert found[5].n_email == found[5].n_card == 1


def test_archived_pages(spark, tables, no_tables):
    payloads = [(i, (html or "").encode()) for i, _, html in PAGES]
    want = Counter()
    for i, payload in payloads:
        first = min(k for k, other in payloads if other == payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want[i, len(payload), digest, "response" if i == first else "revisit", None if i == first else first] += 1
    assert Counter(map(tuple, page_archive.archived_pages(spark, tables).collect())) == want
    assert page_archive.archived_pages(spark, no_tables).count() == 0


def test_neighbours(spark, tables, no_tables):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(130, 6)).astype(np.float32)
    vectors[30:60] = vectors[0]  # ties
    write(tables, "embeddings", [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(200, None, 0), (220, [None] * 6, 0)])
    x, want = np.floor(64 * vectors.astype(float)).astype(int), []
    for q in range(0, 130, 20):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(130) if i != q)[:20]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, vector_search.embedding_neighbours(spark, tables).collect())) == want
    assert vector_search.embedding_neighbours(spark, no_tables).count() == 0


def test_chats(spark):
    # Made-up turns, one of them very long, one with control strings of the template.
    chats = {1: [("user", "hi"), ("assistant", None), ("assistant", "<|end|>\\<|says|>")], 2: [("assistant", "é🙂" * 150_000)], 3: [("system", ""), ("user", "</s>[INST]")]}
    rows = [(c, n, role, text) for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    given = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    want = set()
    for c, turns in chats.items():
        learned = "".join(t or "" for role, t in turns if role == "assistant")
        want.add((c, len(turns), sha256("".join(f"{role}\n{t or ''}\n" for role, t in turns)), len(learned), sha256(learned)))
    report = reply_trees.chat_report(given)
    assert {tuple(r)[:5] for r in report.collect()} == want
    assert reply_trees.chat_report(given.limit(0)).count() == 0


def test_pipeline(spark, tables, no_tables):
    pieces = defaultdict(list)
    for p in corpus_pipeline.run(spark, tables).collect():
        pieces[p.doc_id].append((p.start, p.length, p.doc_tokens))
    for own in pieces.values():
        own.sort()
        assert [s for s, _, _ in own] == [sum(n for _, n, _ in own[:i]) for i in range(len(own))]
        assert sum(n for _, n, _ in own) == own[0][2]
    assert not pieces.keys() & {4, 9, *range(300, 400), *range(400, 420)}  # benchmark passages, noise, copies
    assert len(pieces.keys() & set(range(100, 300))) >= 190
    assert corpus_pipeline.run(spark, no_tables).count() == 0
