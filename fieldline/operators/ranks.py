"""Exact global ranks without a global window: range partitions plus the rows before each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldline.session import materialize

ROWS_A_PARTITION = 1_000_000
# monotonically_increasing_id holds the partition above, and the row within it below, this bit.
_ROW_BITS = 33


def global_rank(df: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """Add the position, from 1, of every row in ``order``, as ``row_number`` would give it.

    Rows are dealt to partitions by range and sorted there, so equal values may be split over
    several. Only the partitions' row counts, a few numbers each, are added up in one place.
    """
    parts = max(1, -(-df.count() // ROWS_A_PARTITION))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = materialize(ranged.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", _ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    row = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    joined = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")  # one row for each partition
    return joined.withColumn(rank, F.col("_before") + row + 1).drop("_part", "_place", "_before")
