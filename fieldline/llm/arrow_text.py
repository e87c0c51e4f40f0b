"""Text columns of Arrow batches as byte buffers, and row-wise jobs over such batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows handed to a scoring step at once, so that its intermediate arrays stay small.
SLICE_BYTES = 4 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets between them.

    Nulls count as empty texts.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text; a longer text is a range of its own."""
    _, ends = text_bytes(column)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        yield start, stop
        start = stop


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    text_col: str,
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    added: str,
) -> DataFrame:
    """The columns ``keep`` of every row plus columns computed from its text.

    ``make`` runs once per task and returns the function that maps a text column to the
    columns of the schema text ``added``. Other columns of ``docs`` are not read.
    """
    fields = [docs.select(F.col(f"`{c}`")).schema[0] for c in keep]
    head = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for start, stop in slices(batch.column(len(keep))):
                part = batch.slice(start, stop - start)
                columns = step(part.column(len(keep)))
                yield pa.RecordBatch.from_arrays(part.columns[: len(keep)] + columns, names=names)

    schema = f"{head}, {added}"
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text_col}`").cast("string").alias("text to map"))
    names = rows.sparkSession.createDataFrame([], schema).columns
    return rows.mapInArrow(run, schema)


def filter_texts(
    docs: DataFrame, text_col: str, make: Callable[[], Callable[[pa.Array], np.ndarray]]
) -> DataFrame:
    """The rows, all columns unchanged, whose text the function made by ``make`` accepts."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accepts = make()
        for batch in batches:
            for start, stop in slices(batch.column(place)):
                part = batch.slice(start, stop - start)
                yield part.filter(pa.array(accepts(part.column(place)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
