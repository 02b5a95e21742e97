"""Whiten embeddings: uncorrelated components of unit variance, in exact sums.

Vectors become whole numbers in a fixed-point form, so every sum over the table
is exact and doesn't depend on how rows are dealt to tasks. Covariances come
from variances alone: ``(a + b)**2 - a**2 - b**2`` is ``2ab``. So one pass adds
up the squared centred values of each dimension and of each sum of two
dimensions, and their differences are the whole covariance matrix. Only these
sums, whose number depends on the length of a vector, come to the driver, which
finds the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A value c becomes floor(SCALE * c) + OFFSET.
SCALE = 64
OFFSET = 1_000_000
#: Sums of squares of whole numbers below this stay within 64 bits in a batch.
SMALL = 1 << 20
#: Values from here on have no fixed-point form.
LIMIT = float(1 << 40)
#: Entries whose squares are in memory at once.
ENTRIES = 1 << 20
#: A component whose variance is this share of the largest, or less, is rounding error.
NO_VARIANCE = 1e-12
COMPONENTS = 32

#: ``deviation``: squared distance from the mean, times the squared number of vectors.
ADDED = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learns: exact sums of the fixed-point vectors, and the
    components by falling variance."""

    n: int
    sums: list[int]
    #: One row for each component, and its variance.
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        """The whole numbers below the means."""
        return np.array([s // self.n for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """What the sums exceed ``n`` times ``centre`` by."""
        return np.array([s % self.n for s in self.sums], np.int64)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of fixed-point vectors (rows) along the components."""
        centred = (x - self.centre) - self.rest / self.n
        return centred @ self.components.T / np.sqrt(self.variances)


def usable(vector: str) -> Column:
    """Whether a vector has entries, none of them null, NaN, infinite or too
    large for the fixed-point form."""
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LIMIT, F.lit(False)))
    return F.coalesce(fits & (F.size(vector) > 0), F.lit(False))


def fixed_point(column: pa.ListArray, size: int) -> np.ndarray:
    """The vectors of a column as rows of whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, size) + OFFSET


def totals(vectors: DataFrame, partial, names: int) -> list[int]:
    """Exact totals of ``names`` numbers that ``partial`` finds for each batch
    of vectors. Each task sends one row for each number."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [0] * names
        for batch in batches:
            if batch.num_rows:
                found = [a + int(b) for a, b in zip(found, partial(batch.column(0)))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(names), pa.int32()), pa.array([str(v) for v in found])], ["at", "total"]
        )

    added = vectors.mapInArrow(sums, "at int, total string").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    found = dict(tuple(row) for row in added.collect())  # one row for each number
    return [int(found.get(k, 0)) for k in range(names)]


def squares(x: np.ndarray) -> list[int]:
    """The sum of squares of each column and of each sum of two columns: for
    each column itself, then with every later one."""
    if np.abs(x).max() >= SMALL:
        x = x.astype(object)  # unbounded integers
    rows, size = max(1, ENTRIES // x.shape[1]), x.shape[1]
    first = np.cumsum([0, *range(size, 0, -1)])
    found = np.zeros(first[-1], x.dtype)
    for part in (x[at : at + rows] for at in range(0, len(x), rows)):
        for k in range(size):
            pairs = part[:, k:] + part[:, k : k + 1]
            pairs[:, 0] = part[:, k]
            found[first[k] : first[k + 1]] += (pairs * pairs).sum(axis=0)
    return found.tolist()


def covariances(n: int, size: int, rest: list[int], found: list[int]) -> np.ndarray:
    """The covariance matrix from ``squares`` over all rows."""
    first, second = np.triu_indices(size)
    # Squares were taken around whole numbers; around the exact mean they are smaller by rest**2 / n.
    variances = {}
    for i, j, total in zip(first.tolist(), second.tolist(), found):
        off = rest[i] + (rest[j] if i != j else 0)
        variances[i, j] = n * total - off * off
    matrix = np.empty((size, size))
    for (i, j), both in variances.items():
        twice = both - variances[i, i] - variances[j, j] if i != j else 2 * both
        matrix[i, j] = matrix[j, i] = float(Fraction(twice, 2 * n * n))
    return matrix


def fit(vectors: DataFrame, vector: str, size: int, components: int) -> Whitening:
    """The components of all vectors, which have ``size`` entries each."""
    rows = vectors.select(vector)
    n, *sums = totals(rows, lambda c: [len(c), *fixed_point(c, size).sum(axis=0)], size + 1)
    centre = np.array([s // n for s in sums], np.int64)
    found = totals(rows, lambda c: squares(fixed_point(c, size) - centre), size * (size + 1) // 2)
    matrix = covariances(n, size, [s % n for s in sums], found)
    values, directions = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values.max(), 0) * NO_VARIANCE]
    return Whitening(n, sums, directions.T[order], values[order], values[order] / max(np.trace(matrix), np.finfo(float).tiny))


def identity_error(vectors: DataFrame, vector: str, model: Whitening) -> float:
    """How far the covariance of all whitened vectors is from the identity, at most."""
    size = len(model.variances)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            if batch.num_rows:
                values = model.whitened(fixed_point(batch.column(0), len(model.sums)))
                total += np.vstack([values.T @ values, values.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "total"])

    found = vectors.select(vector).mapInArrow(moments, "at int, total double").groupBy("at").agg(F.sum("total")).orderBy("at")
    total = np.array([row[1] for row in found.collect()]).reshape(size + 1, size) / model.n
    return float(np.abs(total[:size] - np.outer(total[size], total[size]) - np.eye(size)).max())


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component, numbered from 1 by falling
    variance: the other columns of ``vectors``, and ``ADDED``.

    Rows are left out if their vector is null or empty, holds a null, NaN or
    infinite entry or one of 2**40 or more, or is of another length than most
    vectors (of equally frequent lengths, the longest counts). Repeated rows
    all count and all return. There are fewer components where the vectors
    vary in fewer directions, and none for equal vectors or an empty table,
    which return no rows. Columns with an added column's name are replaced.
    """
    names = [c.split()[0] for c in ADDED.replace(",0)", "").split(", ")]
    others = [c for c in vectors.columns if c not in (*names, vector)]
    result = vectors.select(*[F.col(f"`{c}`") for c in others]).schema
    for field in vectors.sparkSession.createDataFrame([], ADDED).schema:
        result = result.add(field)

    sizes = vectors.where(usable(vector)).groupBy(F.size(vector).alias("size")).count()
    common = sizes.agg(F.max(F.struct("count", "size"))["size"]).first()[0]
    empty = vectors.sparkSession.createDataFrame([], result)
    if common is None:
        return empty
    used = vectors.where(usable(vector) & (F.size(vector) == common))
    model = fit(used, vector, common, components)
    if not len(model.variances):
        return empty
    error = identity_error(used, vector, model)
    kept = len(model.variances)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = model.rest.astype(object)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = fixed_point(batch.column(0), common)
            centred = x - model.centre
            if np.abs(centred).max() * model.n < 1 << 28:
                deviations = ((centred * model.n - model.rest) ** 2).sum(axis=1)
            else:
                deviations = ((centred.astype(object) * model.n - rest) ** 2).sum(axis=1)
            copies = pa.array(np.repeat(np.arange(len(x)), kept))
            n = len(copies)
            columns = [
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(n, model.n)),
                pa.array([str(d) for d in deviations.tolist()]).cast(pa.decimal128(38, 0)).take(copies),
                pa.array(model.whitened(x).ravel()),
                pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(n, error)),
            ]
            yield pa.RecordBatch.from_arrays([*[c.take(copies) for c in batch.columns[1:]], *columns], result.names)

    return used.select(vector, *[F.col(f"`{c}`") for c in others]).mapInArrow(rows, result)
