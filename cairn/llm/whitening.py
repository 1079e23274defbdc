"""Whitening: vectors turned and scaled so that their components are uncorrelated and of variance 1.

The covariance of the distinct vectors is summed up on the executors from whole numbers that are
centred first, so that it is the same in every run. Its pivoted Cholesky factor, a triangle but for the
order of its rows, has as many columns as the vectors have independent directions. One-sided Jacobi
rotations make these columns orthogonal: their squared norms are then the eigenvalues, and the columns
scaled to length 1 the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.top_k import matrix, usable
from cairn.session import StepTables
from cairn.sources.tables import read_table

SCALE, OFFSET = 64, 1_000_000  # an entry c counts as floor(SCALE * c) + OFFSET
MERGERS = 16  # tasks that add up what all others have summed; the driver adds up theirs
SWEEPS = 60  # Jacobi sweeps at most; about ten are needed


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """Columns l with l @ l.T = a, for a symmetric matrix without negative eigenvalues.

    The largest diagonal entry that is left comes next; where nothing but rounding is left, they end.
    """
    left, columns = a.diagonal().copy(), np.zeros((len(a), 0))
    least = len(a) * np.finfo(float).eps * left.max(initial=0)
    free = np.ones(len(a), dtype=bool)
    while free.any() and left[free].max() > least:
        pivot = int(np.argmax(np.where(free, left, -np.inf)))
        column = (a[:, pivot] - columns @ columns[pivot]) / np.sqrt(left[pivot])
        column[~free] = 0
        free[pivot] = False
        columns = np.column_stack([columns, column])
        left -= column**2
    return columns


def orthogonal(columns: np.ndarray) -> np.ndarray:
    """The columns rotated in pairs until all are orthogonal (one-sided Jacobi).

    A sweep is a tournament: in each round every column meets another one, and all pairs turn at once.
    """
    w = np.column_stack([columns, np.zeros((len(columns), columns.shape[1] % 2))])
    places, half = np.arange(w.shape[1]), w.shape[1] // 2
    for _ in range(SWEEPS):
        turned = False
        for _ in range(len(places) - 1):
            p, q = places[:half], places[half:][::-1]
            a, b, c = (w[:, p] ** 2).sum(axis=0), (w[:, q] ** 2).sum(axis=0), (w[:, p] * w[:, q]).sum(axis=0)
            turn = np.abs(c) > 1e-15 * np.sqrt(a * b)
            p, q, a, b, c = p[turn], q[turn], a[turn], b[turn], c[turn]
            ratio = (b - a) / (2 * c)
            tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.sqrt(1 + ratio**2))
            cosine = 1 / np.sqrt(1 + tangent**2)
            w[:, p], w[:, q] = cosine * (w[:, p] - tangent * w[:, q]), cosine * (w[:, q] + tangent * w[:, p])
            turned |= bool(turn.any())
            places[1:] = np.roll(places[1:], 1)
        if not turned:
            break
    return w[:, : columns.shape[1]]


def principal(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above 0 in falling order, and the unit eigenvectors as columns."""
    w = orthogonal(pivoted_cholesky(covariance))
    values = (w**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], w[:, order] / np.sqrt(values[order])


def summed(fit: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of part(x) over blocks x of all vectors, added up in tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(batch.column("x"), width)) for batch in batches if len(batch))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()] if np.ndim(total) else [], pa.binary())], names=["part"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(p.as_buffer()) for batch in batches for p in batch.column("part"))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()] if np.ndim(total) else [], pa.binary())], names=["part"])

    parts = fit.mapInArrow(add, "part binary").repartition(MERGERS).mapInArrow(merge, "part binary").collect()
    return sum(np.frombuffer(p["part"]) for p in parts)


def whitened(vectors: DataFrame, most: int = 16) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): up to `most` rows for each vector.

    `vectors` has vec_id and embedding, an array of numbers c that count as x = floor(64 c) + 1000000. The
    components are fitted to the distinct vectors, of which there are n, and numbered from 1 by falling
    variance; explained is a component's share of it. deviation is the sum over dimensions of
    (n x - sum of x)^2, NULL where it exceeds 64 bits. identity_error is the largest difference between the
    whitened vectors' covariance and the identity, the same in all rows.

    Rows whose vector is NULL or holds a NULL or a number that is not finite are left out; a shorter vector
    counts as if it ended in zeros. Repeated rows and rows without an id have rows of their own. Where
    vectors vary in fewer directions there are fewer components, and none for fewer than two distinct vectors.
    """
    steps = StepTables(vectors.sparkSession, "whitening")
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", whole.alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.concat("x", F.array_repeat(F.lit(OFFSET).cast("long"), F.lit(width) - F.size("x")))
    rows = rows.select("vec_id", filled.alias("x"))
    fit = steps.keep(rows.select("x").distinct())

    # Entries lie near OFFSET; less that, sums of all vectors are exact as doubles.
    first = summed(fit, width, lambda x: np.append((x - OFFSET).sum(axis=0), len(x)).astype(float)) if width else np.zeros(1)
    n = int(np.sum(first[-1:]))
    total = first[:-1].astype(np.int64) + n * OFFSET if n else np.zeros(width, dtype=np.int64)
    centre = np.rint(total / max(n, 1)).astype(np.int64)

    def scatter(x: np.ndarray) -> np.ndarray:
        y = (x - centre).astype(float)
        return (y.T @ y).ravel()

    beside = (total - n * centre) / max(n, 1)  # at most half, since centres are whole numbers
    covariance = summed(fit, width, scatter).reshape(width, width) / n - np.outer(beside, beside) if n else np.zeros((0, 0))
    values, components = principal(covariance)
    explained = values[:most] / covariance.trace()
    project = components[:, :most] / np.sqrt(values[:most])

    def white(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n @ project

    def moments(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([white(x), np.ones(len(x))])
        return (w.T @ w).ravel()

    k = len(explained)
    error = None
    if k:
        second = summed(fit, width, moments).reshape(k + 1, k + 1) / n
        error = float(np.abs(second[:k, :k] - np.outer(second[k, :k], second[k, :k]) - np.eye(k)).max())
    steps.drop(fit)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), width)
            apart = n * x - total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            each = lambda column: column.take(pa.array(np.repeat(np.arange(len(x)), k)))
            yield pa.RecordBatch.from_arrays(
                [each(batch.column("vec_id")), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(x) * k, n)), each(pa.array((apart**2).sum(axis=1), mask=~fits)),
                 pa.array(white(x).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * k, error, dtype=float))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                     "explained double, identity_error double")


def run_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen strongest components of every vector in the embeddings table."""
    return whitened(read_table(spark, data_dir, "embeddings"))
