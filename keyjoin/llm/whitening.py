"""Embedding whitening by an incremental eigendecomposition.

The covariance matrix of the vectors is never decomposed from scratch. Each task
keeps the eigenvalues and eigenvectors of the rows it has seen and updates them
for one centred row after the other:

1. The row is expressed in the present eigenvectors. Directions that it does not
   touch, and all but one of several directions with equal eigenvalues, are left
   as they are (deflation).
2. The other new eigenvalues are the roots of the secular equation, one between
   each two neighbouring old ones; the new eigenvectors follow from them.

Before this, the rows of a block are folded into as many rows as a vector has
components; their products sum to the same matrix, so one update does the work of
many. The tasks' spectra are combined in a tree: each pair of eigenvalue and
eigenvector of one is a row that updates the other. A last pass over all rows
(Rayleigh-Ritz) measures the covariance in the directions found and turns them
into eigenvectors to double precision.

Components are rounded to 1/256, so sums are exact, and each distinct vector
counts once, however many rows repeat it.

Defined cases: vectors that are null, empty or hold null or non-finite components
have no result, and neither do those of another length than most. Ids may be null
or repeated. Directions in which the vectors do not vary can't be whitened and are
left out. ``deviation`` is null where it exceeds a long. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyjoin.llm.storage import stored
from keyjoin.llm.vectors import common_size, is_finite, matrix, summed
from keyjoin.sources.tables import read_table

STEPS = 256
FOLDED_ROWS = 4096
MERGED_SPECTRA = 16
EPS = np.finfo(float).eps
RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The roots of ``1 + sum(weights / (poles - t))``, as the matrix ``poles[i] - root[j]``.

    ``poles`` ascend and ``weights`` are positive; root j lies above pole j and
    below the next one. Each is searched as its distance from the nearer pole, so
    that differences from the poles keep their precision.
    """
    gap = np.diff(np.append(poles, poles[-1] + weights.sum()))
    nearest = np.arange(len(poles))
    apart = poles[:, None] - poles[None, :]
    above = 1 + (weights[:, None] / (apart - gap / 2)).sum(axis=0) < 0
    from_next = above & (nearest < len(poles) - 1)
    nearest = nearest + from_next
    low = np.where(from_next, -gap / 2, np.where(above, gap / 2, 0.0))
    high = np.where(from_next, 0.0, np.where(above, gap, gap / 2))
    apart = poles[:, None] - poles[nearest][None, :]
    while True:
        middle = (low + high) / 2
        open_ = (middle != low) & (middle != high) & (high - low > EPS * np.abs(middle))
        if not open_.any():
            return apart - middle
        below = 1 + (weights[:, None] / (apart - middle)).sum(axis=0) < 0
        low, high = np.where(open_ & below, middle, low), np.where(open_ & ~below, middle, high)


def updated(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors of ``vectors @ diag(values) @ vectors.T + outer(row, row)``."""
    part = row @ vectors
    length = np.linalg.norm(part)
    small = 8 * EPS * max(values[-1], length**2)
    vectors = vectors.copy()
    for i in np.flatnonzero(np.diff(values) <= small):
        # Equal eigenvalues: turn the two directions so that the row lies in the second alone.
        r = np.hypot(part[i], part[i + 1])
        if r > 0:
            c, s = part[i + 1] / r, part[i] / r
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            part[i], part[i + 1] = 0.0, r
    moved = np.flatnonzero(np.abs(part) * length > small)
    if not len(moved):
        return values, vectors
    poles, z = values[moved], part[moved]
    differences = secular_roots(poles, z**2)
    between = poles[:, None] - poles[None, :]
    np.fill_diagonal(between, 1.0)
    # The weights that have exactly these roots; with them the new eigenvectors are orthogonal.
    weight = np.sqrt(np.abs(differences / between).prod(axis=1)) * np.sign(z)
    turn = weight[:, None] / differences
    turn /= np.linalg.norm(turn, axis=0)
    values = values.copy()
    values[moved] = poles - np.diag(differences)
    vectors[:, moved] = vectors[:, moved] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def spectrum(rows: Iterable[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors of the sum of ``outer(row, row)``."""
    values, vectors = np.zeros(size), np.eye(size)
    for row in rows:
        if row.any():
            values, vectors = updated(values, vectors, row)
    return values, vectors


def _folded(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rows whose outer products have the same sum, at most as many a block as there are components."""
    for block in blocks:
        for start in range(0, len(block), FOLDED_ROWS):
            some = block[start : start + FOLDED_ROWS]
            yield from np.linalg.qr(some, mode="r") if len(some) > some.shape[1] else some


def _directions(fit: DataFrame, centre, size: int) -> np.ndarray:
    """Orthonormal columns close to the covariance matrix's eigenvectors, from spectra merged in a tree."""
    fields = "part long, eigenvalues array<double>, eigenvectors array<double>"

    def row(part: int, found: tuple[np.ndarray, np.ndarray]) -> dict:
        return {"part": [part], "eigenvalues": [found[0]], "eigenvectors": [found[1].reshape(-1)]}

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = spectrum(_folded(centre(matrix(b["x"], np.int64)) for b in batches if b.num_rows), size)
        yield pa.RecordBatch.from_pydict(row(TaskContext.get().partitionId(), found))

    def merge(some: pa.Table) -> pa.Table:
        values, vectors = matrix(some["eigenvalues"]), matrix(some["eigenvectors"]).reshape(-1, size, size)
        rows = (np.sqrt(max(e, 0.0)) * v for es, vs in zip(values, vectors) for e, v in zip(es, vs.T))
        return pa.table(row(some["part"][0].as_py() // MERGED_SPECTRA, spectrum(rows, size)))

    spectra = stored(fit.mapInArrow(decompose, fields), "spectra")
    last = spectra.agg(F.max("part")).first()[0]
    while last:
        spectra = spectra.groupBy(F.floor(F.col("part") / MERGED_SPECTRA)).applyInArrow(merge, fields)
        last //= MERGED_SPECTRA
    vectors = np.array(spectra.first()["eigenvectors"]).reshape(size, size)
    return np.linalg.qr(vectors)[0]


def _products(fit: DataFrame, centre, directions: np.ndarray) -> np.ndarray:
    """The sum over all rows of the products of their parts along ``directions``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((directions.shape[1],) * 2)
        for batch in batches:
            part = centre(matrix(batch["x"], np.int64)) @ directions if batch.num_rows else total[:0]
            total += part.T @ part
        yield pa.RecordBatch.from_pydict({"sums": [total.reshape(-1)]})

    k = directions.shape[1]
    return summed(fit.mapInArrow(multiply, "sums array<double>"), "sums", k * k).reshape(k, k)


def _deviations(scaled: np.ndarray) -> list[int | None]:
    """The exact sum of squares of each row, null beyond the range of a long."""
    if not len(scaled) or float(np.abs(scaled).max()) ** 2 * scaled.shape[1] < 2.0**62:
        return (scaled * scaled).sum(axis=1).tolist()
    exact = [sum(v * v for v in row) for row in scaled.tolist()]
    return [v if v < 2**63 else None for v in exact]


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Each row's parts along the leading eigenvectors, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``. One row for each vector and
    component: ``n`` and ``explained`` are the number of distinct vectors and the
    component's share of the variance, ``deviation`` is the squared distance from
    the mean times ``n`` squared, and ``identity_error`` is how far the covariance
    of all results is from the identity.
    """
    spark = vectors.sparkSession
    usable = vectors.where(is_finite(F.col("embedding"))).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS)).alias("x"),
    )
    size = common_size(usable, "x")
    if not size:
        return spark.createDataFrame([], RESULT)
    rows = usable.where(F.size("x") == size)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.append(matrix(batch["x"], np.int64).sum(axis=0), batch.num_rows)
        yield pa.RecordBatch.from_pydict({"sums": [total]})

    *sums, n = summed(fit.mapInArrow(add, "sums array<long>"), "sums", size + 1).tolist()
    sums = np.array(sums, np.int64)

    def centre(x: np.ndarray) -> np.ndarray:
        return (x * n - sums) / n

    directions = _directions(fit, centre, size)
    variances, turn = np.linalg.eigh(_products(fit, centre, directions) / n)
    leading = np.argsort(-variances)[:components]
    leading = leading[variances[leading] > EPS * size * max(variances.max(), 0.0)]
    if not len(leading):
        return spark.createDataFrame([], RESULT)
    scaled = directions @ turn[:, leading] / np.sqrt(variances[leading])
    explained = variances[leading] / variances.sum()
    error = float(np.abs(_products(fit, centre, scaled) / n - np.eye(len(leading))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(leading)
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["x"], np.int64)
                each = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": batch["vec_id"].take(each),
                        "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                        "n": pa.array(np.full(len(x) * k, n)),
                        "deviation": pa.array(_deviations(x * n - sums), pa.int64()).take(each),
                        "whitened": pa.array((centre(x) @ scaled).reshape(-1)),
                        "explained": pa.array(np.tile(explained, len(x))),
                        "identity_error": pa.array(np.full(len(x) * k, error)),
                    }
                )

    return rows.mapInArrow(project, RESULT)


def embedding_whitening(spark, base_dir: str) -> DataFrame:
    """All embeddings along the four leading components."""
    return whiten(read_table(spark, base_dir, "embeddings"))
