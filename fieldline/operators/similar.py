"""The closest known name within two edits, by a deletion-neighbourhood index.

If two edits turn one name into another, then deleting at most two characters of each leaves
a common text. Both sides are joined on such texts, and an edit distance verifies each pair
found, so no name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldline.functions.text import strip_whitespace

MAX_EDITS = 2
#: Only so many leading characters are indexed. The common text, cut to fit there, is still
#: reached from both sides by two deletions, so no pair is lost.
INDEXED = 14


def folded(name: Column | str) -> Column:
    """A name without outer white space, lower-cased."""
    return F.lower(strip_whitespace(name))


def deletions(text: Column, most: int = MAX_EDITS) -> Column:
    """All texts left after deleting up to ``most`` characters."""
    found = F.array(text)
    for _ in range(most):
        one_less = F.transform(
            found,
            lambda t: F.transform(
                F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))),
                lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))),
            ),
        )
        found = F.array_distinct(F.concat(found, F.flatten(one_less)))
    return found


def closest_names(names: DataFrame, known: DataFrame, name: str) -> DataFrame:
    """``suggestion`` and ``edits`` for each different name that is within two edits of a known one.

    Case and outer white space make no difference. The fewest edits win, then the first
    name in code-point order. Both inputs have the column ``name``; nulls match nothing.
    """
    def indexed(df: DataFrame, alias: str) -> DataFrame:
        rows = df.select(F.col(name).alias(alias)).where(F.col(alias).isNotNull()).distinct().withColumn(f"_{alias}", folded(alias))
        return rows.withColumn("_left", F.explode(deletions(F.substring(f"_{alias}", 1, INDEXED))))

    pairs = indexed(names, name).join(indexed(known, "suggestion"), "_left").drop("_left").distinct()
    edits = F.levenshtein(f"_{name}", "_suggestion", MAX_EDITS)
    best = F.min(F.struct(F.col("edits"), F.col("suggestion")))
    return pairs.withColumn("edits", edits).where("edits >= 0").groupBy(name).agg(best.alias("best")).select(name, "best.suggestion", "best.edits")
