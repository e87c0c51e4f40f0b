"""Global ranks, table differences and saved user sketches against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from fieldline.operators import ranks
from fieldline.operators.difference import changed_rows
from fieldline.plans import customers, events


def test_global_rank_equals_row_number(spark, monkeypatch):
    monkeypatch.setattr(ranks, "ROWS_A_PARTITION", 40)
    rng = random.Random(4)
    rows = [(i, rng.choice([None, 1.5, 1.5, 1.5, float("nan"), *range(-3, 3)])) for i in range(300)]
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in rows], "id int, v double").repartition(5)
    found = ranks.global_rank(df, [F.col("v").desc(), F.col("id").asc()]).collect()
    key = lambda r: (r.v is None, not (r.v is not None and math.isnan(r.v)), -(r.v or 0), r.id)
    assert [r.id for r in sorted(found, key=key)] == [r.id for r in sorted(found, key=lambda r: r["rank"])]
    assert sorted(r["rank"] for r in found) == list(range(1, 301))
    assert ranks.global_rank(df.limit(0), [F.col("v").asc()]).count() == 0


def test_customers_are_ranked_by_spend(spark, sf001):
    table = customers.customer_upsert_by_email(spark, sf001).select("email", "yearly_amount_spent").collect()
    wanted = sorted(table, key=lambda r: (math.isnan(r[1]), 0 if math.isnan(r[1]) else -r[1], r[0]))
    found = sorted(customers.customer_spend_rank(spark, sf001).collect(), key=lambda r: r.spend_rank)
    assert [(r.email, r.spend_rank, r.top_share) for r in found] == [(r.email, i, i / len(table)) for i, r in enumerate(wanted, 1)]


@pytest.mark.parametrize("buckets", [1, 7, 1 << 16])
def test_changed_rows_turn_one_version_into_the_other(spark, buckets):
    rng = random.Random(buckets)
    row = lambda: (rng.choice([None, *"abcdefgh"]), rng.choice([None, 1.0, float("nan")]))
    old = [row() for _ in range(40)]
    new = old[5:] + old[7:9] + [row() for _ in range(4)] + [("new", 1.0)]
    frame = lambda rows: spark.createDataFrame(rows, "k string, v double")
    text = lambda rows: Counter(str(tuple(r)) for r in rows)
    found = changed_rows(frame(old), frame(new), "k", ["k", "v"], buckets).collect()
    before, after = text(old), text(new)
    assert {str((r.k, r.v)): (r.copies_before, r.copies_after) for r in found} == {
        k: (before[k], after[k]) for k in before | after if before[k] != after[k]}
    for r in found:
        had, has = r.k in {k for k, _ in old}, r.k in {k for k, _ in new}
        assert r.change == ("changed" if had and has else "removed" if had else "added")
    assert changed_rows(frame(old), frame(old[::-1]), "k", ["k", "v"], buckets).count() == 0


def test_deliveries_differ_by_the_changes(spark, sf001):
    names = customers.schema_names(spark, sf001)
    text = lambda r: str(tuple(v + 0.0 if isinstance(v, float) else v for v in r))

    def accepted(table):
        rows = customers.customer_records(customers.customer_lines(spark, sf001, table), names).where("error IS NULL")
        return Counter(map(text, rows.select(*names).collect()))

    before, after = accepted("customer_csv"), accepted("customer_csv_next")
    found = customers.customer_delivery_changes(spark, sf001).collect()
    assert {text(r[: len(names)]): (r.copies_before, r.copies_after) for r in found} == {
        k: (before[k], after[k]) for k in before | after if before[k] != after[k]}
    assert {r.change for r in found} == {"added", "removed", "changed"}


def test_trailing_users_are_near_the_exact_counts(spark, sf001):
    exact = {row[0]: row[1:] for row in duckdb_rows(sf001, events.ACTIVE_USERS_SQL)[1]}
    found = {r.day: tuple(r)[1:] for r in events.active_users_trailing(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= 0.03 * b for day in exact for a, b in zip(found[day], exact[day], strict=True))
