"""Counting how often an ordered pattern occurs as a subsequence (gaps allowed).

For a pattern p_1..p_m, the count for a sequence is the number of index tuples
i_1 < ... < i_m whose symbols are p_1..p_m.

Two forms are provided:

- ``subsequence_count(text, pattern)`` for a text column: a fold over the text's
  characters inside the row's task (dynamic programming on m counters).
- ``ordered_pattern_count(df, ...)`` for rows ordered within a key (events per user).
  A single hot key may hold a large share of the rows, so the rows are first split into
  ordered segments (``segment`` column, e.g. the hour of the event time). Within each
  (key, segment) a chain of running-sum windows computes the segment's summary
  N[i][j] = occurrences of p_i..p_j inside the segment. Summaries combine associatively:
  (A then B)[i][j] = A[i][j] + B[i][j] + sum_{t=i}^{j-1} A[i][t] * B[t+1][j],
  so each key folds its segment summaries in segment order. The hot key's rows are
  spread over many (key, segment) tasks; only one small row per segment reaches the fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNT_TYPE = "decimal(38,0)"


def _zero() -> Column:
    return F.lit(0).cast(COUNT_TYPE)


def subsequence_count(text: Column | str, pattern: str) -> Column:
    """Number of ways ``pattern`` occurs as a subsequence of the text's characters.

    Characters not in the pattern never change the count, so they are removed first;
    the fold then runs over the remaining characters only.
    """
    if not pattern:
        raise ValueError("pattern must not be empty")
    text = F.col(text) if isinstance(text, str) else text
    keep = "".join(sorted(set(pattern)))
    keep_class = "".join("\\" + ch if ch in r"\^-[]" else ch for ch in keep)
    relevant = F.regexp_replace(text, f"[^{keep_class}]", "")
    chars = F.filter(F.split(relevant, ""), lambda ch: ch != "")
    m = len(pattern)
    names = [f"c{j}" for j in range(m)]
    init = F.struct(*[_zero().alias(n) for n in names])

    def step(acc: Column, ch: Column) -> Column:
        fields = []
        for j, n in enumerate(names):
            prev = F.lit(1).cast(COUNT_TYPE) if j == 0 else acc.getField(names[j - 1])
            add = F.when(ch == F.lit(pattern[j]), prev).otherwise(_zero())
            fields.append((acc.getField(n) + add).cast(COUNT_TYPE).alias(n))
        return F.struct(*fields)

    return F.aggregate(chars, init, step, lambda acc: acc.getField(names[-1]))


def _nname(i: int, j: int) -> str:
    return f"n{i}_{j}"


def segment_summaries(
    df: DataFrame,
    key: str,
    segment: str,
    order: Sequence[str],
    symbol: str,
    pattern: Sequence[str],
) -> DataFrame:
    """Per (key, segment): N[i][j] for 1 <= i <= j <= m, counted inside the segment.

    Rows are sorted once per (key, segment); each pattern length adds one window pass
    over the same sort. The sums run along with the rows, so the segment's last row holds
    its summary and no table of segments is built in memory.
    """
    m = len(pattern)
    sort = Window.partitionBy(key, segment).orderBy(*order)
    w = sort.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Rows repeating the previous row's order tuple are redelivered copies: drop them
    # here, on the sort the windows need anyway, instead of in a separate shuffle.
    previous = F.lag(F.struct(*order)).over(sort)
    df = df.withColumn("_new", F.coalesce(previous != F.struct(*order), F.lit(True))).where("_new")
    out = df.select(key, segment, *order, *[
        (F.col(symbol) == F.lit(p)).cast("int").alias(f"_e{j}") for j, p in enumerate(pattern, start=1)
    ])
    # W[i][i] = e_i; W[i][j] = e_j * (sum of W[i][j-1] over earlier rows of the segment).
    # N[i][j] is the sum of W[i][j] up to and with the row.
    for length in range(1, m + 1):
        spans = [(i, i + length - 1) for i in range(1, m - length + 2)]
        found = {}
        for i, j in spans:
            before = F.lit(1) if length == 1 else F.col(_nname(i, j - 1)) - F.col(f"_w{i}_{j - 1}")
            found[f"_w{i}_{j}"] = F.when(F.col(f"_e{j}") == 1, before).otherwise(_zero()).cast(COUNT_TYPE)
        out = out.withColumns(found)
        out = out.withColumns({_nname(i, j): F.sum(f"_w{i}_{j}").over(w).cast(COUNT_TYPE) for i, j in spans})
    names = [_nname(i, j) for i in range(1, m + 1) for j in range(i, m + 1)]
    last = F.lead(F.lit(True)).over(sort).isNull()
    return out.withColumn("_last", last).where("_last").select(key, segment, *names)


def _combine(a: Column, b: Column, m: int) -> Column:
    fields = []
    for i in range(1, m + 1):
        for j in range(i, m + 1):
            total = a.getField(_nname(i, j)) + b.getField(_nname(i, j))
            for t in range(i, j):
                total = total + a.getField(_nname(i, t)) * b.getField(_nname(t + 1, j))
            fields.append(total.cast(COUNT_TYPE).alias(_nname(i, j)))
    return F.struct(*fields)


def array_summary(symbols: Column, pattern: Sequence[str]) -> Column:
    """The summary N[i][j] of one segment whose symbols are an array in order."""
    m = len(pattern)
    spans = [(i, j) for i in range(1, m + 1) for j in range(i, m + 1)]

    def single(symbol: Column) -> Column:
        return F.struct(*[
            (F.when(symbol == F.lit(pattern[i - 1]), 1).otherwise(0) if i == j else F.lit(0)).cast(COUNT_TYPE).alias(_nname(i, j))
            for i, j in spans
        ])

    none = F.struct(*[_zero().alias(_nname(i, j)) for i, j in spans])
    return F.aggregate(symbols, none, lambda acc, x: _combine(acc, single(x), m))


def fold_segments(summaries: DataFrame, key: str, segment: str, m: int) -> DataFrame:
    """Combine each key's segment summaries in segment order; one row per key.

    Each key holds one small row per segment, so the list folded per key is bounded by
    the number of segments (time span / segment width), not by the key's row count.
    """
    names = [_nname(i, j) for i in range(1, m + 1) for j in range(i, m + 1)]
    parts = F.array_sort(F.collect_list(F.struct(F.col(segment).alias("_seg"), *[F.col(n) for n in names])))
    init = F.struct(*[_zero().alias(n) for n in names])
    folded = F.aggregate(parts, init, lambda acc, x: _combine(acc, x, m), lambda acc: acc.getField(_nname(1, m)))
    return summaries.groupBy(key).agg(folded.alias("matches"))


def ordered_pattern_count(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    symbol: str,
    pattern: Sequence[str],
    segment: Column | None = None,
) -> DataFrame:
    """Per key: the number of ways ``pattern`` occurs, in ``order``, among the key's rows.

    ``order`` must be unique within a key. ``segment`` must not decrease along ``order``
    (for time-ordered rows, a time bucket of the leading order column). Only keys with
    at least one row holding a pattern symbol are returned.
    """
    if not pattern:
        raise ValueError("pattern must not be empty")
    seg = segment if segment is not None else F.lit(0)
    rows = df.where(F.col(symbol).isin(*pattern)).withColumn("_segment", seg)
    summaries = segment_summaries(rows, key, "_segment", order, symbol, pattern)
    return fold_segments(summaries, key, "_segment", len(pattern))
