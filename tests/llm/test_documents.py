"""Operators on documents against plain versions of the same rules."""

from __future__ import annotations

import json
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from plain import fingerprint, personal_data, words

from fieldline.llm import decontamination, license_scan, packing, pii, quality_model, simhash, token_counts
from fieldline.llm.byte_pairs import ByteEncoder
from fieldline.llm.components import connected_components

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_spliced_chunks_give_the_ids_of_the_whole_text():
    with open(PIECES, "rb") as file:
        model = file.read()
    rng = random.Random(4)
    texts = ["a" * 5000, "ab " * 2000, " " * 2000, "日本語テキスト" * 500, "x▁y é\n\n" * 500, "word" * 900]
    texts += ["".join(rng.choice("abé \n日🙂▁,") for _ in range(5000)) for _ in range(3)]
    texts += ["end.\n" + "#" * 5000, "日\n" + "=" * 3000 + "é\n" + "-" * 3000]  # runs of several chunks after other text
    for chunk, overlap in ((700, 20), (90, 3)):
        encoder = token_counts.SplicingEncoder(model, chunk, overlap)
        for text in texts:
            assert encoder.encode_long(text).tolist() == encoder.pieces.encode(text)


def test_token_counts(odd_docs, no_docs):
    whole = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = token_counts.count_tokens(odd_docs, PIECES, keep=("doc_id", "text")).collect()
    assert len(found) == odd_docs.count()
    for r in found:
        text = r.text or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(whole.encode(text)))
        assert r.over_limit == (r.n_tokens > 4096)
    assert token_counts.count_tokens(no_docs, PIECES).count() == 0


def test_ranked_merging_equals_the_tokenizer():
    with open(BYTES, encoding="utf-8") as file:
        encode = ByteEncoder(file.read())
    assert encode.fast is not None
    rng, pool = random.Random(2), [chr(i) for i in range(0x250)] + list("  \n\t'stre’–…日٣") * 12
    for _ in range(2000):
        text = "".join(rng.choice(pool) for _ in range(50))
        assert encode(text).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_other_byte_tokenizers_are_followed():
    with open(BYTES, encoding="utf-8") as file:
        settings = json.load(file)
    byte_level = settings["pre_tokenizer"]
    texts = ["Two Words, it's 12345", " Ünder  way\n", "", "x"]
    for change in (
        {"normalizer": {"type": "Lowercase"}}, {"pre_tokenizer": {**byte_level, "add_prefix_space": True}},
        {"pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "Digits", "individual_digits": True}, byte_level]}},
    ):
        tokenizer = json.dumps(settings | change)
        encode, whole = ByteEncoder(tokenizer), Tokenizer.from_str(tokenizer)
        assert encode.fast is None
        assert [encode(t).tolist() for t in texts] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_long_runs_of_spaces_are_encoded():
    with open(BYTES, encoding="utf-8") as file:
        encode = ByteEncoder(file.read())
    text = " " * 2_000_000 + "x"
    assert encode(text).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_id_once(odd_docs, no_docs):
    single = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    pieces = packing.pack_report(single).collect()
    tokenizer, sequences = Tokenizer.from_file(BYTES), {}
    for doc in single.collect():
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == doc.doc_id), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    assert packing.pack_report(odd_docs).where("start = 0").count() == odd_docs.count()
    assert packing.pack_report(no_docs).count() == 0


def test_cuts_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(200):
        n, size = rng.randint(1, 40), rng.randint(4, 12)
        places = sorted({0, n, *rng.sample(range(n + 1), rng.randint(0, n)), *range(0, n, 4)})
        penalties = [rng.randint(0, 5) for _ in places]
        best = {0: 0}
        for j in range(1, len(places)):
            reach = [i for i in range(j) if places[j] - places[i] <= size]
            best[j] = min(best[i] + size - places[j] + places[i] for i in reach) + penalties[j]
        cuts = packing.choose_cuts(np.array(places), np.array(penalties), size)
        cost = sum(size - b + a + penalties[places.index(b)] for a, b in zip(cuts, cuts[1:], strict=False))
        assert cost == best[len(places) - 1]


def test_benchmark_passages_are_found_and_cut(spark, odd_docs, no_docs):
    long = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(1, long), (2, "One two, three"), (3, None), (None, "..."), (4, "one two three")], "item_id BIGINT, text STRING")
    docs = spark.createDataFrame([(10, f"x {long[4:60].upper()} y"), (11, long[4:30])], "doc_id BIGINT, text STRING")
    found = {r.doc_id: r for r in decontamination.contamination(docs.unionByName(odd_docs.select("doc_id", "text")), items).collect()}
    for r in docs.union(odd_docs.select("doc_id", "text")).collect():
        w, hit, names = words(r.text), set(), set()
        for item in items.collect():
            own = words(item.text)
            n = min(13, len(own))
            for k in range(len(own) - n + 1 if n else 0):
                places = [i for i in range(len(w) - n + 1) if w[i : i + n] == own[k : k + n]]
                hit |= {i + d for i in places for d in range(n)}
                names |= {str(item.item_id)} if places else set()
        got = found[r.doc_id]
        assert (got.n_words, got.n_hit, got["items"]) == (len(w), len(hit), sorted(names)), r.doc_id
        assert got.contaminated == (bool(hit) and 20 * len(hit) >= len(w))
    kept = decontamination.drop_contaminated(odd_docs, items)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 6, 7, 8, None}
    assert {r.text for r in decontamination.remove_spans(odd_docs.where("doc_id = 4"), items).collect()} == {"  four five."}
    assert decontamination.contamination(no_docs, items).count() == 0
    # A benchmark too large for one pass gives the same results.
    assert len(decontamination.benchmark_parts(items, 95)) > 1
    whole = docs.unionByName(odd_docs.select("doc_id", "text"))
    for step in (decontamination.contamination, decontamination.drop_contaminated, decontamination.remove_spans):
        assert sorted(map(str, step(whole, items, max_bytes=95).collect())) == sorted(map(str, step(whole, items).collect()))
    # So does one item that is larger than a task may hold.
    huge = spark.createDataFrame([(9, " ".join(f"w{i % 900}" for i in range(2000))), (8, "w5 w6")], "item_id BIGINT, text STRING")
    assert sorted(map(str, decontamination.contamination(whole, huge, max_bytes=6000).collect())) == sorted(
        map(str, decontamination.contamination(whole, huge).collect()))
    # Copies of a row that outgrow a task together do so too.
    copies = decontamination.contamination(whole, items.union(items).union(items), max_bytes=95)
    assert sorted(map(str, copies.collect())) == sorted(map(str, decontamination.contamination(whole, items).collect()))


def test_near_duplicates(spark, odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert len(found) == odd_docs.count()
    assert all(r.fingerprint == f"{fingerprint(texts[r.doc_id]):016x}" for r in found)
    assert {r.doc_id: r.component_id for r in found if r.doc_id in (1, 2, 3, 4, 5, 9)} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 9: 4}
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 6, 7, 8]
    assert simhash.near_duplicates(no_docs).count() == 0
    twice = [(5, "red blue green grey"), (5, "one two three four"), (7, "RED blue green grey"), (9, "one two three four")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(twice, "doc_id BIGINT, text STRING"))
    assert sorted(map(tuple, kept.collect())) == sorted(twice[:2])  # different texts may share an id


def test_gray_index_and_split_groups_find_all_links(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 30, dtype=np.uint64)[rng.integers(0, 30, 900)]
    for _ in range(2):
        base = base ^ np.where(rng.random(900) < 0.7, np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64), np.uint64(0))
    codes = np.unique(base)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3
    got = np.zeros_like(near)
    got[simhash.GrayIndex(codes).search(codes, 3)] = True
    assert (got == near).all()
    signed = np.sort(codes.view(np.int64))
    close = np.bitwise_count(signed.view(np.uint64)[:, None] ^ signed.view(np.uint64)[None, :]) <= 3
    label = np.arange(len(signed))
    for _ in range(len(signed)):
        label = np.where(close, label, len(signed)).min(1)
    monkeypatch.setattr(simhash, "GROUP_SIZE", 16)
    frame = spark.createDataFrame([(int(c),) for c in signed], "code BIGINT")
    links = connected_components(simhash.near_links(frame, len(signed)), "code", "root")
    found = {r.node: r.component for r in links.collect()}
    assert [found.get(int(c), int(c)) for c in signed] == signed[label].tolist()


def test_near_fingerprints_share_a_group_at_every_size():
    rng = random.Random(8)
    for n, masks in ((1000, 1), (10**6, 4), (5 * 10**7, 4), (10**10, 10), (10**12, 20)):
        found = simhash.agreeing_bits(n)
        assert len(found) == masks and {m.bit_count() for m in found} == {max(0, math.ceil(math.log2(n / simhash.GROUP_SIZE)))}
        for _ in range(3000):
            change = sum(1 << b for b in rng.sample(range(64), 3))
            assert any(not change & m for m in found)


def test_license_notices(spark, odd_docs, no_docs):
    texts = {
        1: "Released UNDER the (MIT) license; under the mit license.", 2: "Licenced under the Apache Licence, Version 2.0",
        3: "under the mitt license", 4: "CC BY-NC cc by nc", 5: "licensed under the gnu general public license, version 3",
    }
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING")).collect()}
    for i, text in texts.items():
        w = words(text)
        places = sorted((k, x) for p, x in license_scan.PHRASES.items() for k in range(len(w)) if w[k : k + len(p.split())] == p.split())
        assert [(p.word, p.label) for p in found[i].places] == places and found[i].n_words == len(w)
    assert [(n.label, n.word, n.edits) for n in found[2].notices] == [("apache-2", 1, 1)]
    assert [(n.label, n.edits) for n in found[5].notices] == [("gpl-3", 0)]
    many = license_scan.NoticeFinder(license_scan.NOTICES).fuzzy("a licensed under cc by nc 4 0 " * 20_000)  # soon done, however many
    assert [n[1] for n in many if n[0] == "cc-by-nc"] == list(range(2, 160_000, 8))
    assert license_scan.scan_licenses(odd_docs).count() == odd_docs.count() and license_scan.scan_licenses(no_docs).count() == 0


def test_similar_licenses_are_told_apart():
    finder = license_scan.NoticeFinder(license_scan.NOTICES)
    cases = {
        "licensed under cc by sa 4 0": ["cc-by-sa"], "under cc by nd 4 0": ["cc-by-nd"], "under cc by nc sa 3 0": ["cc-by-nc-sa"],
        "licensed under cc by 4 0": ["cc-by"], "licensed under cc bi nc 4 0": ["cc-by-nc"], "under the isc license": ["isc"],
        "licensed under the gnu general public license version 2": ["gpl-2"], "licensed under the apache license version 1 1": [],
        "under the gnu lesser general public license version 2 1": ["lgpl-2.1"], "terms of the mozila public license v 1 1": ["mpl-1.1"],
        "the bsd 3 clause license": [], "released under the bsd 3 clase license": ["bsd-3"], "under the gnu general public license v30": [],
    }
    assert {text: sorted({n[0] for n in finder.fuzzy(text)}) for text in cases} == cases


def _edits(notice, line):
    """Least edits that turn the notice into any part of the line."""
    row = [0] * (len(line) + 1)
    for i, a in enumerate(notice, 1):
        above, row = row, [i]
        for j, b in enumerate(line, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


def test_notices_match_a_plain_edit_distance_search():
    rng = random.Random(3)
    notices = {"under the harbour license": "a", "terms of the open kettle agreement": "b"}  # made up for the test
    finder = license_scan.NoticeFinder(notices)
    for _ in range(400):
        text = list(rng.choice(["", "some words "]) + rng.choice(list(notices)) + rng.choice(["", " and more"]))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(2)] = rng.choice(["", "x", " ", "e"])
        line = " ".join("".join(text).split())
        assert {n[0] for n in finder.fuzzy(line)} == {x for n, x in notices.items() if _edits(n, line) <= 2}, line


def test_a_score_depends_on_its_own_text_alone():
    rng, net = random.Random(5), quality_model.ByteNetwork.start()
    texts = ["", "a", "héllo wörld"] + ["".join(rng.choices("abcd efg\n", k=rng.choice([5, 7, 8, 60, 3000, 70_000]))) for _ in range(25)]
    alone = [net.score(pa.array([t]))[0] for t in texts]
    for _ in range(3):
        order = rng.sample(range(len(texts)), len(texts))
        assert np.allclose(net.score(pa.array([texts[i] for i in order])), [alone[i] for i in order], atol=1e-6)
    for text, score in zip(texts, alone, strict=True):  # every window of the text and of the zeros behind it
        raw = text.encode()
        data = np.frombuffer(raw + bytes(24 + len(raw) % 2), np.uint8)
        seen = np.column_stack([net.vectors[data], quality_model._repeats(data)])
        windows = np.stack([seen[i : i + 8].ravel() for i in range(0, len(data) - 7, 2)])
        signal = np.maximum((windows @ net.filters).max(0) + net.bias, 0)
        assert abs(1 / (1 + np.exp(-(signal @ net.weights + net.offset[0]))) - score) < 1e-5


def test_quality_network_on_held_out_labels(spark, data_root, odd_docs, no_docs):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    docs, labels = read("documents"), read("labels")
    net = quality_model.fit_quality(docs, labels)
    scored = quality_model.score_quality(docs.where(quality_model.held_out()), net).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.7) == (r.quality == 1) for r in scored) >= 0.95 * len(scored)
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(odd_docs, net).collect())
    assert quality_model.keep_good(odd_docs, net).columns == odd_docs.columns
    assert quality_model.score_quality(no_docs, net).count() == 0
    blank = quality_model.fit_quality(no_docs, labels)
    assert np.isfinite(blank.score(pa.array(["", "text"]))).all()


def test_personal_data(spark, odd_docs, no_docs):
    # Addresses and numbers made up for the test; 4111... passes the card checksum.
    texts = {
        1: "🙂 a.b@c.de_d@e.fg, 1.2.3.4 and 1.2.3.456", 2: "4111 1111-1111 1111 or 4111111111111112", 3: "+1 (234) 555-1234.",
        4: "1" * 60_000 + "@" + "a." * 30_000 + "b", 5: None, 6: "nothing",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r._found] for r in pii.find_personal_data(docs).collect()}
    assert spans == {
        1: [("email", 2, 10), ("email", 10, 17), ("ip", 19, 26)], 2: [("card", 0, 19)], 3: [("phone", 0, 17)],
        4: [("email", 0, 120_002)], 5: [], 6: [],
    }
    cleaned = {r.doc_id: r.text for r in pii.remove_personal_data(docs).collect()}
    assert cleaned == {1: "🙂 [EMAIL][EMAIL], [IP] and 1.2.3.456", 2: "[CARD] or 4111111111111112", 3: "[PHONE].", 4: "[EMAIL]", 5: None, 6: "nothing"}
    same = pii.remove_personal_data(odd_docs)
    assert same.schema == odd_docs.schema and sorted(map(str, same.collect())) == sorted(map(str, odd_docs.collect()))
    assert pii.remove_personal_data(no_docs).count() == 0
    own = pii.find_personal_data(docs.withColumn("_passages", docs.doc_id))
    assert all(r._passages == r.doc_id for r in own.collect())


def test_personal_data_across_the_passages_of_long_texts(spark):
    rng = random.Random(6)  # made-up texts, full of near misses
    texts = ["".join(rng.choices(signs, k=15_000)) for signs in ("a1.@ -+()é🙂,", "a0123456789.. @-", "ab@. \n", "+12 ", "é日@a.1")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r._found] for r in pii.find_personal_data(docs).collect()}
    cleaned = {r.doc_id: r.text for r in pii.remove_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        expected = personal_data(text)
        assert found[i] == expected
        assert expected or cleaned[i] == text
    assert {kind for spans in found.values() for kind, _, _ in spans} == {"email", "ip", "card", "phone"}


def test_terms_that_give_a_person_away(spark):
    # One made-up address beside the same rare word in three contexts; "office" is everywhere.
    rows = [(i, f"ask {n} zanderley office a@b.example {n} today") for i, n in enumerate(("monday", "tuesday", "friday"))]
    rows += [(10 + i, f"office hours number {i}") for i in range(9)]
    cleaned = {r.doc_id: r.text for r in pii.remove_personal_data(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    assert cleaned[0] == " monday  office [EMAIL] monday " and cleaned[10] == "office hours number 0"


def test_short_names_give_a_person_away(spark):
    # Made-up names and addresses. "Lee" also stands in two texts without the address, "at" and "is" are everywhere.
    rows = [(i, f"{n} Kim is at k.7@b.example or lee@c.example, k.7@b.example {n}") for i, n in enumerate(("monday", "tuesday", "friday"))]
    rows += [(10 + i, f"lunch is at {i}, or later") for i in range(9)] + [(30 + i, f"Lee is at lunch {i}") for i in range(2)]
    rows += [(40 + i, f"{n} 7 k") for i, n in enumerate(("monday", "tuesday", "friday"))]
    cleaned = {r.doc_id: r.text for r in pii.remove_personal_data(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    assert cleaned[0] == "monday  is at [EMAIL] or [EMAIL], [EMAIL] monday"
    assert all(cleaned[i] == text for i, text in rows if i >= 10)
