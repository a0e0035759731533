"""Whitening embeddings: uncorrelated components of unit variance, from a few leading eigenvectors.

The eigenvectors of the covariance come from Chebyshev-filtered subspace
iteration.  The covariance itself is never formed.  Spark multiplies it with a
narrow block Q, one pass over the centred vectors for each product Xt(XQ):

1. A Chebyshev polynomial of the covariance, built by its three-term recurrence,
   is applied to Q.  It stays small on the unwanted end of the spectrum and
   grows fast above it, so Q turns towards the leading eigenvectors.
2. QR makes Q orthonormal, and a Rayleigh-Ritz step picks the best
   eigenvectors within it.
3. The residuals of the wanted ones certify them; until they are at the level
   of rounding, the next filter starts from bounds taken from this step.

Only blocks of (vector length x a few columns) reach the Spark driver.

Components become whole numbers, ``floor(256 * component)``, and each distinct
vector counts once, so copies do not pull the components towards themselves.
Vectors that are null, empty or hold a null or non-finite component are left
out.  Components without variance cannot be scaled and are not returned: an
empty table, or one distinct vector, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import staged
from quarry.llm.vectors import finite_vectors, vector_length, whole_vector

SCALE = 256
LARGEST = 1 << 53
COMPONENTS = 4
#: Columns iterated besides the wanted ones; they widen the gap that the filter works on.
SPARE = 12
DEGREE = 10
#: Most by which a filter may favour the first eigenvector over the last wanted one; beyond it, rounding would drown the latter.
FAVOUR = 1e7
#: Residual at which an eigenvector is certified, relative to the largest eigenvalue.
TOLERANCE = 1e-13
MAX_FILTERS = 100


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: distinct vectors ``n``, their exact ``sums``, ``total`` variance, and by falling eigenvalue ``values`` and ``vectors`` (columns)."""

    n: int
    sums: list[int]
    total: float
    values: np.ndarray
    vectors: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    @property
    def scaled(self) -> np.ndarray:
        """Eigenvectors over the root of their eigenvalue: centred vectors times this are white."""
        return self.vectors / np.sqrt(self.values)


def whole_vectors(vectors: DataFrame, vector_col: str = "embedding", keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The usable rows as ``kept``, a struct of the columns in ``keep``, and ``x``, the whole components."""
    return finite_vectors(vectors, vector_col).select(F.struct(*keep).alias("kept"), whole_vector(F.col(vector_col), SCALE, LARGEST).alias("x"))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def covariance_times(points: DataFrame, mean: np.ndarray, n: int, block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance of ``points.x`` times ``block``, and its trace, from one pass over the centred vectors."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, squares = np.zeros(block.shape), 0.0
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch) - mean
                product += x.T @ (x @ block)
                squares += np.einsum("ij,ij->", x, x)
        values = np.append(product.ravel(), squares)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["at", "value"])

    sums = points.select("x").mapInArrow(multiply, "at long, value double").groupBy("at").agg(F.sum("value")).collect()
    values = np.zeros(block.size + 1)
    for at, value in sums:
        values[at] = value / n
    return values[:-1].reshape(block.shape), float(values[-1])


def _filtered(times, block: np.ndarray, product: np.ndarray, high: float, last: float, top: float) -> np.ndarray:
    """``block`` under a Chebyshev polynomial that is small from 0 to ``high`` and near 1 at ``top``.

    ``product`` is the covariance times ``block``, known from the step before;
    ``last`` is the smallest eigenvalue wanted.
    """
    middle = half = high / 2
    growth = np.arccosh((top - middle) / half) - np.arccosh(max((last - middle) / half, 1))
    degree = int(np.clip(np.log(FAVOUR) / max(growth, 1e-9), 1, DEGREE))
    first = scale = half / (top - middle)
    before, now = block, (product - middle * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (times(now) - middle * now) - scale * following * before
        scale = following
    return now


def leading_eigenvectors(times, length: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and eigenvectors of a covariance known by its products ``times(block)``."""
    columns = min(length, wanted + SPARE)
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((length, columns)))[0]
    least = np.inf
    for _ in range(MAX_FILTERS):
        product = times(block)
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        missing = np.linalg.norm(product - block * values, axis=0)[:wanted].max()
        # Rounding sets a floor: once a filter improves nothing near it, the vectors are as exact as doubles allow.
        if missing <= TOLERANCE * values[0] or columns == length or (missing > least / 2 and missing <= 100 * TOLERANCE * values[0]):
            return values[:wanted], block[:, :wanted]
        least = min(least, missing)
        block = np.linalg.qr(_filtered(times, block, product, max(values[-1], 1e-12 * values[0]), values[wanted - 1], values[0]))[0]
    raise RuntimeError(f"eigenvectors are not certified after {MAX_FILTERS} filters; the largest residual is {missing}")


def fit_whitening(whole: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, float]:
    """The transform fitted to the distinct vectors in column ``x``, and its error.

    The error is the largest absolute entry of (covariance of the whitened
    vectors - identity).  Without any variance there is no transform.
    """
    points = staged(whole.select("x").distinct(), "distinct-vectors")
    length = vector_length(points)
    sums = {at: (total, n) for at, total, n in points.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")), F.count("*")).collect()}
    if not sums:
        return None, 0.0
    n, sums = sums[0][1], [int(sums[at][0]) for at in range(length)]
    mean = np.array([s / n for s in sums])
    _, total = covariance_times(points, mean, n, np.zeros((length, 1)))
    if not total:
        return None, 0.0
    values, vectors = leading_eigenvectors(lambda block: covariance_times(points, mean, n, block)[0], length, min(components, length))
    varied = values > 1e-12 * values[0]
    fitted = Whitening(n, sums, total, values[varied], vectors[:, varied])
    white = fitted.scaled.T @ covariance_times(points, mean, n, fitted.scaled)[0]
    return fitted, float(np.abs(white - np.eye(len(white))).max())


def whiten(whole: DataFrame, fitted: Whitening) -> DataFrame:
    """``kept``, ``whitened`` (a value per component) and ``deviation`` of every row.

    ``deviation`` is the exact sum of ``(n * x - sums)**2``, or null beyond 64 bits.
    """
    sums, widest = np.array(fitted.sums, object), max(map(abs, fitted.sums))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch) if batch.num_rows else np.empty((0, len(sums)), "i8")
            white = (x - fitted.mean) @ fitted.scaled
            reach = fitted.n * int(np.abs(x).max(initial=0)) + widest
            exact = "i8" if reach**2 * len(sums) < 1 << 63 else object  # Python integers have no limit
            away = ((fitted.n * x.astype(exact) - sums.astype(exact)) ** 2).sum(axis=1)
            offsets = np.arange(len(x) + 1, dtype="i4") * white.shape[1]
            deviation = pa.array([int(a) if a < 1 << 63 else None for a in away], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel())), deviation], names=["kept", "whitened", "deviation"])

    schema = whole.select("kept", F.lit(None).cast("array<double>").alias("whitened"), F.lit(None).cast("long").alias("deviation")).schema
    return whole.select("kept", "x").mapInArrow(transform, schema)
