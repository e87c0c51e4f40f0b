"""Differences between sources against exact arithmetic in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from fieldline.llm.source_divergence import source_divergence, split_terms

SCHEMA = "lang STRING, source STRING, text STRING, part STRING, term INT"


def terms(text):
    found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in x) for x in found]


def plain(rows):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        counts[lang or "", source or ""].update(terms(text))
        docs[lang or ""].update(set(terms(text)))
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    out = []
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in docs[lang].items() if n >= 10]
        own = {source: c for (x, source), c in counts.items() if x == lang}

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in own if o != s]
            typical = [(-apart(p[s][t], q[t]), t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", sorted(typical)[:10])):
                out += [(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(sorted(found), 1)]
    return Counter(out)


def test_terms_are_split_within_each_text():
    texts = ["Ab c", None, "", "d", "É1é__Zz", "  ", "ab\x00日 x", "end"]
    assert split_terms(pa.array(texts)).to_pylist() == [[*terms(t), ""] for t in texts]
    assert split_terms(pa.array(texts)[3:7]).to_pylist() == [[*terms(t), ""] for t in texts[3:7]]
    assert split_terms(pa.array([None, ""], pa.string())).to_pylist() == [[""], [""]]


def test_sources_are_compared_exactly(spark):
    rng = random.Random(6)
    vocabulary = [f"w{a}{b}" for a in "abcdef" for b in "ghij"] + ["É", "é", "日", "rare"]
    rows = []
    for i in range(260):
        lang, source = rng.choice(["en", "en", "de", None, ""]), rng.choice(["s1", "s1", "s2", "S2", None, "é"])
        words = rng.choices(vocabulary, range(1, len(vocabulary) + 1), k=rng.randrange(9))
        rows.append((lang, source, rng.choice([" ", "-1", "\n"]).join(words).title()))
    rows += [("fr", "only", "few words"), ("fr", "none", None), ("it", "alone", "x y")] + [("no", s, "12 34") for s in "ab" * 8] + rows[:20]
    docs = spark.createDataFrame([(*r, "p", 1) for r in rows], SCHEMA).repartition(4)
    assert Counter(map(tuple, source_divergence(docs).collect())) == plain(rows)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
