"""Line removal against a plain version, and the index of line runs."""

from __future__ import annotations

import random
from collections import defaultdict

from fieldline.llm.line_dedup import LineRuns, drop_repeated_lines, line_pairs

BLANK = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def plain(rows, min_docs=5):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 40:
                holders[key(line)].add(doc)
    found = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        surplus = lambda x: doc is not None and len(holders.get(key(x), ())) >= min_docs and max(holders[key(x)]) != doc
        kept = [x for x in lines if not surplus(x)]
        found.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=str)


def test_lines_of_many_documents_stay_in_the_largest(spark):
    rng = random.Random(2)
    pool = [c * n for c in ("Ab ", "é", "日本", "x") for n in (13, 14, 20, 39, 40, 41)]
    pool += ["", " \t", " " + "n" * 39, "n" * 39, "q" * 200]
    rows = []
    for doc in range(60):
        lines = [rng.choice(BLANK.replace("\n", "") + "z") + rng.choice([str, str.upper])(rng.choice(pool)) + rng.choice(["", "\r", " "]) for _ in range(rng.randrange(12))]
        rows.append((doc, "\n".join(lines)))
    rows += [(3, "x" * 40), (None, "x" * 40), (61, None), (62, "\n\n"), (63, "x" * 40 + "\n" + "X" * 40), rows[5]]
    docs = spark.createDataFrame([(d, t, "a", 1) for d, t in rows], "doc_id BIGINT, text STRING, n_lines STRING, surplus INT")
    assert sorted(map(tuple, drop_repeated_lines(docs.repartition(4)).collect()), key=str) == plain(rows)


def test_odd_and_missing_documents(spark, odd_docs, no_docs):
    assert drop_repeated_lines(no_docs).collect() == []
    assert sorted(map(tuple, drop_repeated_lines(odd_docs).collect()), key=str) == plain([(r.doc_id, r.text) for r in odd_docs.collect()])


def test_batches_that_come_again_add_nothing(spark):
    docs = spark.createDataFrame([(i, "\n".join(f"line {k} of a text that is long enough to count" for k in range(i))) for i in range(14)], "doc_id BIGINT, text STRING")
    runs = LineRuns(spark, 8)
    for start in (0, 4, 4, 8, 0, 12, 2):
        runs.add(line_pairs(docs.where(f"doc_id BETWEEN {start} AND {start + 3}")))
    found = runs.pairs().collect()
    assert len(found) == len(set(found)) == sum(range(14))
    assert max(map(len, runs.levels)) < 3 and len(runs.levels) > 1


def test_runs_are_merged_without_being_dealt_again(spark):
    runs = LineRuns(spark, 8)
    pairs = line_pairs(spark.createDataFrame([(1, "a" * 50)], "doc_id BIGINT, text STRING"))
    runs.add(pairs)
    fresh = pairs.repartition(8, "line", "doc").join(spark.table(runs.levels[0][0]).hint("merge"), ["line", "doc"], "left_anti")
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "SortMergeJoin" in plan
