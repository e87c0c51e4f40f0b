"""Number parsing and exact decimal rounding of doubles, all as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or scientific notation: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent. Underscores, hex, type suffixes, thousands
# separators and inner spaces do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Infinity and not-a-number spellings, any case, with an optional sign.
SPECIAL_PATTERN = r"^(?i)[+-]?(inf|infinity|nan)\z"


def parse_number(c: Column | str) -> Column:
    """Text to the nearest double, or null when the text is null or not a number."""
    c = F.col(c) if isinstance(c, str) else c
    lowered = F.lower(c)
    special = (
        F.when(lowered.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
        .when(lowered.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
        .when(c.rlike(SPECIAL_PATTERN), special)
    )


# Beyond 2**43 a double's spacing exceeds 0.001, so rounding to three places gives the
# value back unchanged.
_EXACT_LIMIT = float(2**43)
# Veltkamp splitting constant 2**27 + 1 for error-free products.
_SPLITTER = 134217729.0


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (keeps the expression tree linear)."""
    return F.get(F.transform(F.array(value), body), 0)


def round_half_even(c: Column | str, places: int = 3) -> Column:
    """Round a double to ``places`` decimals, ties to even, judged on its exact binary value.

    This matches Python's ``round(x, places)``: 0.0625 gives 0.062 (an exact tie) while
    4.9965 gives 4.997 (its binary value lies above the tie). Spark's ``round`` and
    ``bround`` look at the decimal text instead and differ on such values.

    The integer part ``n`` and the fraction ``f`` of ``|x|`` are exact. ``f * 10**places``
    is computed with an error-free product (Dekker's algorithm), which gives the sign of
    the distance to the tie point exactly. Infinities and NaN pass through.

    Intermediate values are bound with lambda functions, which Spark interprets row by
    row; for bulk work prefer ``round_half_even_columns``, which compiles.
    """
    x = F.col(c) if isinstance(c, str) else c
    scale = F.lit(float(10**places))

    def from_parts(ax: Column) -> Column:
        return _let(F.floor(ax).cast("double"), lambda n: _let(ax - n, lambda f: from_fraction(n, f)))

    def from_fraction(n: Column, f: Column) -> Column:
        return _let(f * scale, lambda p: _let(f * F.lit(_SPLITTER), lambda hc: _let(
            hc - (hc - f), lambda hi: _let(
                (hi * scale - p) + (f - hi) * scale, lambda err: _let(
                    F.floor(p).cast("double"), lambda pf: _let(
                        ((p - pf) - F.lit(0.5)) + err, lambda side: (
                            n * scale + pf + F.when(side > 0, 1.0).when(side < 0, 0.0).otherwise(F.pmod(pf, F.lit(2.0)))
                        ) / scale))))))

    def rounded(v: Column) -> Column:
        return F.when(v.isNull() | F.isnan(v) | (F.abs(v) >= F.lit(_EXACT_LIMIT)), v).otherwise(
            F.when(v < 0, F.lit(-1.0)).otherwise(F.lit(1.0)) * from_parts(F.abs(v))
        )

    return _let(x, rounded)


def round_half_even_columns(df, columns, places: int = 3):
    """``round_half_even`` applied to several columns of ``df`` as staged projections.

    Same result as the column function, but each intermediate value is its own column in a
    chain of selects, so the arithmetic compiles into generated code instead of running
    as interpreted lambda functions. Intermediate columns are dropped at the end.
    """
    scale = F.lit(float(10**places))
    keep = [c for c in df.columns]

    def t(c: str, step: str) -> str:
        return f"_rnd_{step}_{c}"

    a = {c: F.abs(c) for c in columns}
    out = df.select(*keep, *[
        expr for c in columns for expr in (
            F.floor(a[c]).cast("double").alias(t(c, "n")),
            (a[c] - F.floor(a[c]).cast("double")).alias(t(c, "f")),
        )
    ])
    out = out.select("*", *[
        expr for c in columns for expr in (
            (F.col(t(c, "f")) * scale).alias(t(c, "p")),
            ((F.col(t(c, "f")) * F.lit(_SPLITTER)) - ((F.col(t(c, "f")) * F.lit(_SPLITTER)) - F.col(t(c, "f")))).alias(t(c, "hi")),
        )
    ])
    out = out.select("*", *[
        expr for c in columns for expr in (
            ((F.col(t(c, "hi")) * scale - F.col(t(c, "p"))) + (F.col(t(c, "f")) - F.col(t(c, "hi"))) * scale).alias(t(c, "err")),
            F.floor(t(c, "p")).cast("double").alias(t(c, "pf")),
        )
    ])

    def final(c: str):
        pf, n, x = F.col(t(c, "pf")), F.col(t(c, "n")), F.col(c)
        side = ((F.col(t(c, "p")) - pf) - F.lit(0.5)) + F.col(t(c, "err"))
        units = F.when(side > 0, 1.0).when(side < 0, 0.0).otherwise(F.pmod(pf, F.lit(2.0)))
        magnitude = (n * scale + pf + units) / scale
        signed = F.when(x < 0, F.lit(-1.0)).otherwise(F.lit(1.0)) * magnitude
        passthrough = x.isNull() | F.isnan(x) | (F.abs(x) >= F.lit(_EXACT_LIMIT))
        return F.when(passthrough, x).otherwise(signed).alias(c)

    return out.select(*[final(c) if c in columns else F.col(c) for c in keep])
