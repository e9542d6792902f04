"""Principal components of the filled aligned returns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.session import checkpoint_root, ship_package

COMPONENTS = "component int, symbol string, eigenvalue double, share double, loading double"
BLOCK = 32
MOST_BLOCKS = 8
PRECISION = 1e-11
SLAB = 4_000_000


def product_sums(rows: DataFrame, directions: np.ndarray) -> np.ndarray:
    """X'(XQ) for the stored rows X (arrays ``at`` and ``value`` of non-zero cells) and a few directions Q.

    Each task adds up its own rows, so what is shuffled and returned grows with the number of columns of X, not with its rows.
    """
    size, width = directions.shape
    names = [f"y{j}" for j in range(width)]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width))
        step = max(1, SLAB // size)
        for b in batches:
            for part in (b.slice(i, step) for i in range(0, len(b), step)):
                x = np.zeros((len(part), size))
                row = np.repeat(np.arange(len(part)), np.diff(part.column(0).offsets.to_numpy()))
                x[row, part.column(0).flatten().to_numpy()] = part.column(1).flatten().to_numpy()
                total += x.T @ (x @ directions)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), *map(pa.array, total.T)], ["at", *names])

    parts = rows.select("at", "value").mapInArrow(multiply, "at bigint, " + ", ".join(f"{n} double" for n in names))
    sums = parts.groupBy("at").agg(*[F.sum(n).alias(n) for n in names]).toPandas().set_index("at")
    return sums.reindex(range(size), fill_value=0.0)[names].to_numpy()


def new_directions(y: np.ndarray, basis: np.ndarray, scale: float) -> np.ndarray:
    """Orthonormal directions of ``y`` that ``basis`` lacks; none if only rounding errors are left."""
    for _ in range(2):  # the second pass removes what rounding left of the first
        y = y - basis @ (basis.T @ y)
    u, strength, _ = np.linalg.svd(y, full_matrices=False)
    u = u[:, strength > 1e-13 * scale]
    return np.linalg.qr(u - basis @ (basis.T @ u))[0]


def leading_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, and their eigenvectors as columns, of a symmetric matrix known by its products alone.

    Products of a block of directions are collected in a basis, within which the
    best eigenvectors are found, until these satisfy the matrix. A basis that has grown
    to ``MOST_BLOCKS`` blocks shrinks to its best directions, so at most that many vectors of ``size`` are held.
    """
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(BLOCK, size))))[0]
    basis = images = np.zeros((size, 0))
    while True:
        y = multiply(q)
        basis, images = np.hstack([basis, q]), np.hstack([images, y])
        inner = basis.T @ images
        values, mix = np.linalg.eigh((inner + inner.T) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        scale = max(abs(values[0]), abs(values[-1]))
        vectors = basis @ mix[:, :count]
        error = np.linalg.norm(images @ mix[:, :count] - vectors * values[:count], axis=0)
        q = new_directions(y, basis, scale)[:, :size - basis.shape[1]]
        if not q.shape[1] or (error <= PRECISION * scale).all():
            return values[:count], vectors
        if basis.shape[1] >= MOST_BLOCKS * BLOCK:
            best = mix[:, :2 * BLOCK]
            basis, images = basis @ best, images @ best


def principal_components(spark: SparkSession, values: DataFrame, timeline: DataFrame, symbols: list[str],
                         components: int = 3) -> DataFrame:
    """(component, symbol, eigenvalue, share, loading) of the covariance of the filled matrix.

    Rows are timeline times, columns the tickers, missing cells 0; the divisor is
    rows - 1. The covariance is never built: the rows are stored once, and every step
    multiplies them, in their tasks, by a few vectors with one entry per ticker. Each eigenvector is
    signed so that its entries sum to a positive number.
    """
    t, s = timeline.count(), len(symbols)
    if t < 2 or s == 0:
        return spark.createDataFrame([], COMPONENTS)
    ship_package(spark)
    checkpoint_root(spark)
    columns = spark.createDataFrame(list(zip(symbols, range(s))), "symbol string, at int")
    cells = values.where(F.col("value") != 0).join(F.broadcast(columns), "symbol")  # a zero adds nothing to any sum
    rows = cells.groupBy("time").agg(F.collect_list("at").alias("at"), F.collect_list("value").alias("value")).checkpoint()
    sums = rows.select(F.explode(F.arrays_zip("at", "value")).alias("c")).groupBy("c.at") \
               .agg(F.sum("c.value").alias("x"), F.sum(F.col("c.value") * F.col("c.value")).alias("xx")).toPandas()
    mean = np.zeros(s)
    mean[sums["at"]] = sums["x"] / t
    trace = (sums["xx"].sum() - t * (mean @ mean)) / (t - 1)

    def covariance(q: np.ndarray) -> np.ndarray:
        return (product_sums(rows, q) - t * np.outer(mean, mean @ q).reshape(s, -1)) / (t - 1)

    eigenvalues, vectors = leading_eigenpairs(covariance, s, min(components, s))
    vectors = np.where(vectors.sum(axis=0) < 0, -vectors, vectors)
    found = [(c + 1, symbol, float(e), float(e / trace) if trace > 0 else None, float(vectors[i, c]))
             for c, e in enumerate(eigenvalues) for i, symbol in enumerate(symbols)]
    return spark.createDataFrame(found, COMPONENTS)
