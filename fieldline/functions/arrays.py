"""Per-row statistics over arrays of structs: field sums and first-maximum picks.

All are higher-order column expressions, evaluated inside the task that holds the row,
so they never shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_field(arr: Column | str, field: str, empty_as_zero: bool = True) -> Column:
    """Sum of ``field`` over the array elements, nulls skipped.

    With ``empty_as_zero`` an empty array gives 0; otherwise an empty array, or one with
    no non-null values, gives null. A null array gives null either way.
    """
    arr = _col(arr)
    values = F.filter(F.transform(arr, lambda e: e.getField(field)), lambda v: v.isNotNull())
    total = F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    if empty_as_zero:
        return total
    return F.when(F.size(values) > 0, total)


def first_max(arr: Column | str, field: str) -> Column:
    """The first element (in array order) whose ``field`` equals the highest non-null value.

    Ties go to the earliest element whatever its other fields; null when the array is
    null, empty or has no non-null value. (``array_max`` over whole structs would break
    ties on the later fields instead.)
    """
    arr = _col(arr)
    values = F.transform(arr, lambda e: e.getField(field))
    position = F.array_position(values, F.array_max(values))
    return F.get(arr, (position - 1).cast("int"))


def pick_fields(element: Column, mapping: Mapping[str, str]) -> Column:
    """A struct of the element's fields renamed: ``{output_name: element_field}``; null stays null."""
    return F.when(
        element.isNotNull(),
        F.struct(*[element.getField(src).alias(dst) for dst, src in mapping.items()]),
    )
