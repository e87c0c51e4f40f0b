"""What changed between two versions of a table, comparing only the buckets that differ.

Each bucket of keys is reduced to a digest that neither order nor place of its rows affects.
Where the digests of both versions agree, so do the rows; only the other buckets are
compared row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldline.session import materialize

BUCKETS = 1 << 16


def changed_rows(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """Each different row whose number of copies changed: ``columns``, change and both numbers.

    change is added if no row of ``before`` has the key, removed if none of ``after`` has it, and
    changed otherwise. Nulls equal nulls and NaN equals NaN. Digests are sums of two
    64-bit hashes, so a differing bucket passes for equal once in 2^128 or so.
    """
    sides = before.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        after.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    sides = materialize(sides.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets))))
    sign = F.col("_new") - F.col("_old")
    digests = [(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)") * sign) for seed in (1, 2)]
    differing = sides.groupBy("_bucket").agg(*[F.sum(d).alias(f"_d{i}") for i, d in enumerate(digests)]).where("_d0 != 0 OR _d1 != 0")
    rows = sides.join(differing.select("_bucket"), "_bucket", "left_semi")
    copies = rows.groupBy("_bucket", *columns).agg(F.sum("_old").alias("copies_before"), F.sum("_new").alias("copies_after"))
    copies = materialize(copies)
    keys = copies.groupBy(F.col(key).alias("_key")).agg(F.sum("copies_before").alias("_before"), F.sum("copies_after").alias("_after"))
    change = F.when(F.col("_before") == 0, "added").when(F.col("_after") == 0, "removed").otherwise("changed")
    return copies.where("copies_before != copies_after").join(keys, F.col(key).eqNullSafe(F.col("_key"))).select(
        *columns, change.alias("change"), "copies_before", "copies_after"
    )
