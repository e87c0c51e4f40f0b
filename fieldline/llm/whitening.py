"""Whitening of embeddings along their leading principal components.

The covariance matrix is never formed. Executors hold the vectors and multiply their
covariance with a few columns at a time, centring each vector first. On those products a
block Jacobi-Davidson iteration finds the leading eigenvectors: Rayleigh-Ritz in a growing
subspace, corrections solved by a few MINRES steps against the projected covariance, and
locking of each vector once its residual is down at double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.session import materialize

SCALE = 1024
COMPONENTS = 8
BLOCK_VECTORS = 4096
#: A residual is final below so many times the largest eigenvalue, or where it stops falling.
FINAL, STALLED = 1e-13, 1e-10
#: MINRES steps of one correction, the reduction at which it stops early, and outer rounds at most.
INNER_STEPS, INNER_GOAL, OUTER_ROUNDS = 6, 0.05, 200
#: The subspace is cut back beyond so many columns for each wanted component.
BASIS_FACTOR = 8

Product = Callable[[np.ndarray], np.ndarray]


def _pack(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Blocks of usable vectors of one width, as whole numbers floor(scale * c)."""
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("v"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(1)))
            ids, lists = batch.column(0), batch.column(1)
            widths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(widths)])
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(float) * scale
            bad = np.concatenate([[0], np.cumsum(~(np.abs(values) < 2.0**62))])
            usable = (bad[ends[1:]] == bad[ends[:-1]]) & (widths > 0)
            for width in np.unique(widths[usable]):
                own = np.flatnonzero(usable & (widths == width))
                for part in np.array_split(own, -(-len(own) // BLOCK_VECTORS)):
                    cells = np.floor(values[ends[part][:, None] + np.arange(width)]).astype(np.int64)
                    most = np.abs(cells).max()
                    size = 2 if most < 1 << 15 else 4 if most < 1 << 31 else 8
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.ListArray.from_arrays([0, len(part)], ids.take(pa.array(part))),
                            pa.array([width], pa.int32()), pa.array([size], pa.int32()),
                            pa.array([cells.astype(f"<i{size}").tobytes()], pa.binary()),
                        ],
                        names=["ids", "width", "size", "cells"],
                    )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"ids ARRAY<{kind}>, width INT, size INT, cells BINARY")


def _cells(batch: pa.RecordBatch, row: int) -> np.ndarray:
    """The whole numbers of one block, a row for each vector."""
    read = lambda name: batch.column(name)[row].as_py()
    return np.frombuffer(read("cells"), f"<i{read('size')}").reshape(-1, read("width"))


def _exact(values: np.ndarray, most: int) -> np.ndarray:
    """64-bit whole numbers, or Python's where results as large as ``most`` would not fit."""
    return values.astype(np.int64 if most < 1 << 62 else object)


def _largest(values: np.ndarray) -> int:
    return max(abs(int(values.max())), abs(int(values.min())))


@dataclass
class Centre:
    """Number of vectors and the exact sum of each component."""

    n: int
    sums: list[int]

    def __post_init__(self) -> None:
        self.near = np.array([round(s / self.n) for s in self.sums])
        self.rest = np.array([(s - self.n * int(m)) / self.n for s, m in zip(self.sums, self.near, strict=True)])

    def centred(self, cells: np.ndarray) -> np.ndarray:
        """Vectors minus the mean, each entry right to the last bit or so."""
        return (cells.astype(np.int64) - self.near).astype(float) - self.rest

    def deviations(self, cells: np.ndarray) -> list[int | None]:
        """Sum of (n * x - sum)^2 for each vector, null where it exceeds 64 bits."""
        apart = _exact(cells, 2 * self.n * (_largest(cells) + 1) + max(map(abs, self.sums))) * self.n - np.array(self.sums)
        squares = _exact(apart, _largest(apart) ** 2 * apart.shape[1]) ** 2
        return [int(s) if s < 1 << 63 else None for s in squares.sum(1)]


def _centre(blocks: DataFrame, n: int) -> Centre:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cells = _cells(batch, row)
                sums = _exact(cells, _largest(cells) * len(cells)).sum(0)
                columns = [pa.array(range(len(sums)), pa.int32()), pa.array([Decimal(int(s)) for s in sums], pa.decimal128(38, 0))]
                yield pa.RecordBatch.from_arrays(columns, names=["axis", "total"])

    totals = blocks.mapInArrow(run, "axis INT, total DECIMAL(38,0)").groupBy("axis").agg(F.sum("total").alias("total"))
    return Centre(n, [int(r.total) for r in sorted(totals.collect())])


def _covariance_product(blocks: DataFrame, centre: Centre) -> Product:
    """Multiplies the covariance with a few columns: one pass over the vectors.

    Each task adds up its own vectors, so the driver receives as many numbers as the result has.
    """

    def product(columns: np.ndarray) -> np.ndarray:
        names = [f"c{i}" for i in range(columns.shape[1])]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(columns.shape)
            for batch in batches:
                for row in range(batch.num_rows):
                    z = centre.centred(_cells(batch, row))
                    total += z.T @ (z @ columns)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), *map(pa.array, total.T)], names=["axis", *names])

        schema = ", ".join(["axis INT", *(f"{c} DOUBLE" for c in names)])
        rows = blocks.mapInArrow(run, schema).groupBy("axis").agg(*[F.sum(c) for c in names]).collect()
        return np.array([r[1:] for r in sorted(rows)]) / centre.n

    return product


def _over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a / b by column, and 0 where b is."""
    return np.where(b > 0, a / np.where(b > 0, b, 1), 0)


def minres(apply: Product, right: np.ndarray, steps: int = INNER_STEPS, goal: float = INNER_GOAL) -> np.ndarray:
    """Approximate solutions of symmetric equations, one for each column of ``right``.

    ``apply`` multiplies all columns at once. Ends after ``steps`` or when every residual
    has fallen to ``goal`` times its start.
    """
    start = np.linalg.norm(right, axis=0)
    v_old, v = np.zeros_like(right), _over(right, start)
    w_old, w, x = (np.zeros_like(right) for _ in range(3))
    beta, left = np.zeros_like(start), start.copy()
    cos_old, cos, sin_old, sin = np.ones_like(start), np.ones_like(start), np.zeros_like(start), np.zeros_like(start)
    for _ in range(steps):
        p = apply(v)
        alpha = (v * p).sum(0)
        p = p - alpha * v - beta * v_old
        following = np.linalg.norm(p, axis=0)
        following[following < 1e-14 * np.abs(alpha)] = 0
        delta = cos * alpha - cos_old * sin * beta
        length = np.hypot(delta, following)
        w_old, w = w, _over(v - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w, length)
        cos_old, cos, sin_old, sin = cos, _over(delta, length), sin, _over(following, length)
        x += cos * left * w
        left = -sin * left
        v_old, v, beta = v, _over(p, following), following
        if (np.abs(left) <= goal * start).all():
            break
    return x


def _fresh(columns: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``known`` ones."""
    size = np.linalg.norm(columns, axis=0)
    columns = columns[:, size > 0] / size[size > 0]
    for _ in range(2):
        for base in known:
            columns = columns - base @ (base.T @ columns)
    basis, strength, _ = np.linalg.svd(columns, full_matrices=False)
    basis = basis[:, strength > 1e-10]
    for base in known:
        basis = basis - base @ (base.T @ basis)
    return np.linalg.qr(basis)[0]


def leading_eigenvectors(product: Product, width: int, k: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and unit eigenvectors of a symmetric operator."""
    rng = np.random.default_rng(seed)
    locked = np.zeros((width, 0))
    basis = _fresh(rng.standard_normal((width, min(width, 2 * k))))
    image, before = product(basis), np.inf
    for _ in range(OUTER_ROUNDS):
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        basis, image, values = basis @ turn[:, ::-1], image @ turn[:, ::-1], values[::-1]
        wanted = k - locked.shape[1]
        residual = image[:, :wanted] - basis[:, :wanted] * values[:wanted]
        residual -= locked @ (locked.T @ residual)
        size = np.linalg.norm(residual, axis=0)
        scale = max(abs(values[0]), 1e-300) if not locked.shape[1] else scale
        whole = locked.shape[1] + basis.shape[1] == width
        done = 0
        while done < len(size) and (whole or size[done] <= FINAL * scale or before / 2 <= size[done] <= STALLED * scale):
            done, before = done + 1, np.inf
        before = size[done] if done < len(size) else np.inf
        locked = np.column_stack([locked, _fresh(basis[:, :done], locked)]) if done else locked
        basis, image, values, residual = basis[:, done:], image[:, done:], values[done:], residual[:, done:]
        if locked.shape[1] == k or whole:
            break
        open_ = residual.shape[1]
        known = np.column_stack([locked, basis[:, :open_]])
        project = lambda columns: columns - known @ (known.T @ columns)
        step = minres(lambda v: project(product(project(v)) - values[:open_] * v), -project(residual))
        if basis.shape[1] > BASIS_FACTOR * k:
            basis, image = basis[:, : 2 * k], image[:, : 2 * k]
        added = _fresh(np.column_stack([step, residual]) if not step.any() else step, locked, basis)
        if not added.shape[1]:
            added = _fresh(rng.standard_normal((width, 1)), locked, basis)
        basis, image = np.column_stack([basis, added]), np.column_stack([image, product(added)])
    else:
        raise ArithmeticError(f"eigenvectors did not settle in {OUTER_ROUNDS} rounds")
    inner = locked.T @ product(locked)
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    vectors = locked @ turn[:, ::-1]
    return values[::-1], vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])])


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS, scale: int = SCALE
) -> DataFrame:
    """Every vector's coordinates along the leading components, scaled to unit variance.

    Gives id_col, component (from 1), n (vectors fitted), deviation (exact squared distance
    from the mean, times n^2; null beyond 64 bits), whitened, explained (share of the
    variance) and identity_error (how far the covariance of all results is from the identity).

    Entries c count as floor(scale * c). Vectors that are null or empty or hold null, NaN,
    infinite or absurdly large entries (scale * c from 2^62) are left out; so are those whose
    width is not the most frequent one. Repeated rows count each, a null id is kept.
    Directions without variance are no components: equal vectors, or none, give no rows.
    """
    blocks = materialize(_pack(vectors, id_col, vector_col, scale))
    id_type = vectors.select(F.col(f"`{id_col}`")).schema[0].dataType.simpleString()
    schema = (
        f"`{id_col}` {id_type}, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"
    )
    widths = blocks.groupBy("width").agg(F.sum(F.size("ids")).alias("n"))
    most = widths.orderBy(F.desc("n"), F.desc("width")).first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], schema)
    blocks = blocks.where(F.col("width") == most.width)
    centre = _centre(blocks, most.n)
    product = _covariance_product(blocks, centre)
    values, found = leading_eigenvectors(product, most.width, min(components, most.width))
    trace = _trace(blocks, centre)
    real = values > 1e-12 * trace
    if not real.any():
        return vectors.sparkSession.createDataFrame([], schema)
    values, axes = values[real], found[:, real] / np.sqrt(values[real])
    error = float(np.abs(axes.T @ product(axes) - np.eye(len(values))).max())
    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            for row in range(batch.num_rows):
                cells = _cells(batch, row)
                each = np.repeat(np.arange(len(cells)), k)
                columns = [
                    batch.column("ids")[row].values.take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1), len(cells)), pa.int32()),
                    pa.array(np.full(len(each), centre.n)),
                    pa.array(centre.deviations(cells), pa.int64()).take(pa.array(each)),
                    pa.array((centre.centred(cells) @ axes).ravel()),
                    pa.array(np.tile(values / trace, len(cells))),
                    pa.array(np.full(len(each), error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return blocks.mapInArrow(run, schema)


def _trace(blocks: DataFrame, centre: Centre) -> float:
    """The total variance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = sum(float((centre.centred(_cells(batch, row)) ** 2).sum()) for row in range(batch.num_rows))
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["total"])

    return blocks.mapInArrow(run, "total DOUBLE").agg(F.sum("total")).first()[0] / centre.n


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their eight leading components. An offset added to every entry would change nothing."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
