"""Whiten embeddings: uncorrelated components of unit variance.

Each entry counts as a whole number of small steps, so sums over all vectors are exact.
Tasks add up the products of centred entries; the driver holds only matrices of the
vectors' size.  The covariance is solved in 32-bit precision first, and the eigenvectors
are then corrected by matrix products in 64 bits, after T. Ogita and K. Aishima,
"Iterative refinement for symmetric eigenvalue decomposition" (I and II).  Eigenvalues too
close to tell apart form clusters, which are solved on their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table

#: Steps per unit, and what is added so that usual entries are positive.
STEPS, SHIFT = 1024, 100_000
#: Entries from this size on are treated like infinite ones.
TOO_LARGE = float(1 << 31)
COMPONENTS = 8
ROUNDS = 20
#: Eigenvalues below this share of the largest are zero within the precision of the sums.
LEAST_SHARE = 1e-12


def _vectors(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Ids, sizes and all entries of the usable vectors, in steps."""
    column = batch.column(1).cast(pa.large_list(pa.float64()))
    entries, rows = column.flatten(), pc.list_parent_indices(column).to_numpy()
    finite = np.abs(entries.fill_null(math.nan).to_numpy(zero_copy_only=False)) < TOO_LARGE
    bad = np.zeros(len(column), bool)
    bad[rows[~finite]] = True
    usable = column.is_valid().to_numpy(zero_copy_only=False) & ~bad
    column = column.filter(pa.array(usable))
    steps = np.floor(STEPS * column.flatten().to_numpy(zero_copy_only=False)).astype(np.int64)
    return (batch.column(0).filter(pa.array(usable)),
            pc.list_value_length(column).to_numpy(zero_copy_only=False), steps + SHIFT)


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and rows of the usable vectors with ``size`` entries."""
    for batch in batches:
        ids, sizes, steps = _vectors(batch)
        fits = sizes == size
        if fits.any():
            yield ids.filter(pa.array(fits)), steps[np.repeat(fits, sizes)].reshape(-1, size)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sums of the vectors of each size."""
    totals: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        _, sizes, steps = _vectors(batch)
        for size in np.unique(sizes[sizes > 0]):
            own = steps[np.repeat(sizes == size, sizes)].reshape(-1, size)
            n, total = totals.get(size, (0, 0))
            totals[size] = n + len(own), total + own.sum(axis=0)
    for size, (n, total) in totals.items():
        yield pa.RecordBatch.from_pydict({
            "size": pa.array(np.full(size, size)), "dimension": np.arange(size),
            "n": np.full(size, n), "total": total})


def _sizes_and_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and sums per dimension, for the most frequent size; the longer
    one if two are equally frequent."""
    sums = (vectors.mapInArrow(_sums, "size bigint, dimension bigint, n bigint, total bigint")
            .groupBy("size", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    best = sums.filter("dimension = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if best is None:
        return 0, np.zeros(0, np.int64)
    own = sums.filter(F.col("size") == best.size).orderBy("dimension").select("total").toArrow()
    return best.n, own.column(0).to_numpy()


def _covariance(vectors: DataFrame, n: int, total: np.ndarray,
                projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance of all vectors, or of their projections; the divisor is ``n``."""
    size, mean = len(total), total / n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summed = 0
        for _, rows in _matrices(batches, size):
            centred = rows - mean
            if projection is not None:
                centred = centred @ projection
            summed = summed + centred.T @ centred
        if isinstance(summed, np.ndarray):
            yield pa.RecordBatch.from_pydict({
                "line": np.arange(len(summed)), "products": list(summed)})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                lines[line] = lines.get(line, 0) + values.values.to_numpy()
        yield pa.RecordBatch.from_pydict({"line": pa.array(lines, pa.int64()),
                                          "products": pa.array(lines.values(), pa.list_(pa.float64()))})

    schema = "line bigint, products array<double>"
    summed = (vectors.mapInArrow(products, schema).repartition("line")
              .mapInArrow(added, schema).orderBy("line").toArrow())
    matrix = np.array([line.values.to_numpy() for line in summed.column(1)]) / n
    return (matrix + matrix.T) / 2


def _clusters(values: np.ndarray, near: float) -> Iterator[np.ndarray]:
    """Positions of eigenvalues with neighbours at most ``near`` apart."""
    order = np.argsort(-values)
    cuts = np.flatnonzero(-np.diff(values[order]) > near) + 1
    yield from (group for group in np.split(order, cuts) if len(group) > 1)


def _orthonormal(vectors: np.ndarray) -> np.ndarray:
    """Nearly orthonormal vectors made orthonormal in 64 bits."""
    for _ in range(2):
        vectors = vectors @ (3 * np.eye(len(vectors)) - vectors.T @ vectors) / 2
    return vectors


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors.

    Every round roughly squares the error of the 32-bit solution.  Within a cluster only
    the common space can be corrected that way; its own small problem, shifted to its
    middle and solved in 32 bits, then separates the vectors, and later rounds refine
    them like all others.  Equal eigenvalues keep any orthonormal vectors of their space.
    """
    scale = np.abs(matrix).max(initial=0.0)
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.float64)
    smallest = len(matrix) * np.finfo(np.float64).eps
    norm = np.linalg.norm(matrix, 2)
    for _ in range(ROUNDS):
        excess = np.eye(len(matrix)) - vectors.T @ vectors
        rotated = vectors.T @ matrix @ vectors
        rotated = (rotated + rotated.T) / 2
        values = np.diag(rotated) / (1 - np.diag(excess))
        near = 2 * (np.linalg.norm(rotated - np.diag(values), 2)
                    + norm * np.linalg.norm(excess, 2))
        gaps = values - values[:, None]
        apart = np.abs(gaps) > near
        change = np.where(apart, (rotated + values * excess) / np.where(apart, gaps, 1.0),
                          excess / 2)
        vectors = vectors + vectors @ change
        split = False
        for cluster in _clusters(values, near):
            own = vectors[:, cluster]
            middle = values[cluster].mean()
            block = own.T @ (matrix @ own - middle * own)
            size = np.abs(block).max()
            if size > smallest * norm:
                turn = np.linalg.eigh(((block + block.T) / (2 * size)).astype(np.float32))[1]
                vectors[:, cluster] = own @ _orthonormal(turn.astype(np.float64))
                split = True
        if not split and np.abs(change).max() < smallest:
            break
    vectors = _orthonormal(vectors)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]


def _squares(differences: np.ndarray) -> list[int]:
    """Exact sum of squares of every row; the numbers may exceed 64 bits."""
    high, low = differences >> 24, differences & ((1 << 24) - 1)
    sums = ((high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1))
    return [(int(a) << 48) + (int(b) << 25) + int(c) for a, b, c in zip(*sums, strict=True)]


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: the id, ``component`` (from 1, by falling
    variance), ``n`` (vectors), ``deviation`` (exact sum over dimensions of the squared
    differences between n times the entry and the sum of all), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (largest difference
    between the whitened vectors' measured covariance and the identity).

    Null vectors and those with null, non-finite or huge entries (2**31 or more) are left
    out, and so are vectors of another size than most.  Repeated rows count each time.
    Components without variance have no rows, so there are none for an empty table or a
    single vector.
    """
    vectors = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    schema = (f"id {vectors.schema['id'].dataType.simpleString()}, component int, n bigint, "
              "deviation decimal(38,0), whitened double, explained double, identity_error double")
    n, total = _sizes_and_sums(vectors)
    projection = np.zeros((len(total), 0))
    if n:
        matrix = _covariance(vectors, n, total)
        values, axes = refined_eigenvectors(matrix)
        values = values[:components]
        values = values[values > LEAST_SHARE * values.max(initial=0.0)]
        projection = axes[:, :len(values)] / np.sqrt(values)
    count = projection.shape[1]
    if not count:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    shares, mean = values / np.trace(matrix), total / n
    error = float(np.abs(_covariance(vectors, n, total, projection) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _matrices(batches, len(total)):
            whole = pa.array(_squares(n * rows - total), pa.decimal128(38, 0))
            each = np.repeat(np.arange(len(rows)), count)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), n)), whole.take(pa.array(each)),
                pa.array(((rows - mean) @ projection).ravel()),
                pa.array(np.tile(shares, len(rows))), pa.array(np.full(len(each), error))],
                names=["id", "component", "n", "deviation", "whitened", "explained",
                       "identity_error"])

    return vectors.mapInArrow(project, schema).withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding.  ``deviation`` is null
    where it exceeds 64 bits."""
    return whiten(read_table(spark, tables_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("bigint"))
