"""The mandatory-lookup guard, and a barrier that keeps costly columns from being copied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_match(df: DataFrame, matched: Column, message: Column) -> DataFrame:
    """Fail evaluation on the first row whose lookup did not match.

    Placed right after the left join, so the guard runs on exactly the rows of the join.
    """
    return df.where(F.assert_true(matched, message).isNull())


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed before anything that follows.

    The planner copies the expression of a column into each filter that uses it; for decoded
    lines that means decoding them again. It cannot do so across a generator.
    """
    return df.select(F.struct(*df.columns).alias("row")).select(F.inline(F.array("row")))
