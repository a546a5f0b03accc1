"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never decomposed as a whole.  Each step multiplies them by a vector and
the result by their transpose, in one pass over the stored rows, and keeps all vectors
orthogonal to the earlier ones.  X then equals U B V' with a small upper bidiagonal B, whose
singular value decomposition gives the components and their deviations.

A left vector is as long as the table, but always is X w for a short w.  So only w is kept, and
the left vectors' products follow from X'u, which each step has anyway.

Entries are whole numbers, so sums are exact and rows are centred without rounding before they
are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.components import stored

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
LARGEST = 2**31  # of a scaled entry, so that sums stay exact
# Vectors shorter than this share of the longest one consist of rounding errors.
NOTHING = 1e-12


class Whitening(NamedTuple):
    """A fit: rows, sums of each dimension, components by column, eigenvalues, and the total variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def whole_vectors(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is there and finite, with ``x``: each entry c as floor(1024 c) + 100000.

    Rows with a null vector or with null or non-finite entries are dropped; repeated rows all count.
    Entries beyond 2,097,152 count as that.
    """
    within = lambda c: F.greatest(F.least(c.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    entry = lambda c: F.floor(within(c)).cast("long") + SHIFT
    # NaN is above every number, infinity included.
    finite = lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))
    usable = rows.filter(F.col(vector_col).isNotNull() & F.forall(vector_col, finite))
    return usable.withColumn("x", F.transform(vector_col, entry))


def _centred(batch: pa.RecordBatch, n: int, sums: np.ndarray) -> np.ndarray:
    """n times the centred vectors of a batch, as whole numbers; a shorter vector ends in zeros."""
    x = batch.column("x")
    lengths = np.diff(x.offsets.to_numpy())
    flat = x.flatten().to_numpy()
    if len(flat) != batch.num_rows * len(sums):
        full = np.zeros((batch.num_rows, len(sums)), dtype=np.int64)
        full[np.arange(len(sums)) < lengths[:, None]] = flat
        flat = full
    return n * flat.reshape(batch.num_rows, len(sums)) - sums


def _product(vectors: DataFrame, n: int, sums: np.ndarray, w: np.ndarray) -> np.ndarray:
    """X'(Xw): each task multiplies its rows both ways, and their sums are added up in Spark."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sums))
        for batch in batches:
            rows = _centred(batch, n, sums) / n
            total += (rows @ w) @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(total)], ["i", "part"])

    parts = vectors.select("x").mapInArrow(multiply, "i bigint, part double")
    result = np.zeros(len(sums))
    for i, total in parts.groupBy("i").agg(F.sum("part")).collect():
        result[i] = total
    return result


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """The part of a vector orthogonal to the basis; twice, since once leaves rounding errors."""
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def fit_whitening(vectors: DataFrame, n_components: int = COMPONENTS) -> Whitening | None:
    """Principal components of ``x``, by falling variance; None without rows.

    Takes as many passes over the rows as they have dimensions, which also finds components of
    equal variance.  The driver holds vectors of that length only.  Directions without variance
    are no components, so there may be fewer than ``n_components``.
    """
    one = vectors.select(F.posexplode("x").alias("i", "value"))
    wide = F.col("value").cast("decimal(38,0)")
    moments = one.groupBy("i").agg(F.sum("value"), F.sum(wide * wide)).orderBy("i").collect()
    if not moments:
        return None
    n, sums, squares = vectors.count(), [int(row[1]) for row in moments], [int(row[2]) for row in moments]
    total = sum(n * square - s * s for s, square in zip(sums, squares)) / n**2
    centre, size = np.array(sums), len(sums)

    random = np.random.default_rng(11)
    right: list[np.ndarray] = []  # v
    left: list[np.ndarray] = []  # w, where u = Xw
    back: list[np.ndarray] = []  # X'u
    bidiagonal = np.zeros((size, size))
    beta = 0.0
    for k in range(size):
        if beta == 0:  # At the start, and where the vectors so far span all that X does to them.
            following = _orthogonal(random.standard_normal(size), right)
            following /= np.linalg.norm(following)
        v = following
        right.append(v)
        if k:
            bidiagonal[k - 1, k] = beta
        # Xv without its parts along the earlier left vectors.
        w = v.copy()
        for u, image in [*zip(left, back)] * 2:
            w -= (image @ w) * u
        image = _product(vectors, n, centre, w)
        alpha = np.sqrt(max(w @ image, 0.0))
        if alpha <= NOTHING * np.sqrt(n * total):
            left.append(np.zeros(size))
            back.append(np.zeros(size))
            beta = 0.0
            continue
        bidiagonal[k, k] = alpha
        left.append(w / alpha)
        back.append(image / alpha)
        following = _orthogonal(back[-1], right)
        beta = float(np.linalg.norm(following))
        if beta <= NOTHING * np.sqrt(n * total):
            beta = 0.0
        else:
            following = following / beta
    _, deviations, across = np.linalg.svd(bidiagonal)
    some = deviations[:n_components] > NOTHING * deviations[0]
    components = (np.array(right).T @ across[:n_components].T)[:, some]
    return Whitening(n, sums, components, deviations[:n_components][some] ** 2 / n, total)


def whiten(vectors: DataFrame, fit: Whitening, id_col: str = "vec_id") -> DataFrame:
    """For each row its id, ``whitened`` (one value for each component) and ``deviation``.

    ``deviation`` is the exact sum of (n x - S)^2 over the dimensions, with S the sums of the fit.
    """
    sums = np.array(fit.sums)
    scaled = fit.components / np.sqrt(fit.variances)
    kind = vectors.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _centred(batch, fit.n, sums)
            # Squares beyond 64 bits are added up as Python's whole numbers.
            safe = len(rows) == 0 or int(np.abs(rows).max()) ** 2 * len(sums) < 2**63
            squares = np.square(rows if safe else rows.astype(object)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(id_col),
                    pa.array((rows / fit.n @ scaled).tolist(), pa.list_(pa.float64())),
                    pa.array([str(square) for square in squares.tolist()]),
                ],
                [id_col, "whitened", "deviation"],
            )

    whitened = vectors.select(id_col, "x").mapInArrow(run, f"{id_col} {kind}, whitened array<double>, deviation string")
    return whitened.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity; its mean is 0."""
    value = lambda i: F.get("whitened", F.lit(i))
    pairs = [(i, j) for i in range(n_components) for j in range(i + 1)]
    mean = whitened.agg(*(F.avg(value(i) * value(j)) - F.avg(value(i)) * F.avg(value(j)) for i, j in pairs)).first()
    return max((abs(entry - (i == j)) for entry, (i, j) in zip(mean, pairs)), default=0.0)


def whiten_embeddings(
    rows: DataFrame, n_components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row for each usable vector and component: where it lies on it, in standard deviations.

    Columns are the id, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error``.  Vectors shorter than the
    longest count as ending in x = 0.  Empty tables, and rows that are all alike, give no rows.
    """
    vectors = stored(whole_vectors(rows.select(id_col, vector_col), vector_col).select(id_col, "x"))
    fit = fit_whitening(vectors, n_components)
    if fit is None or not len(fit.variances):
        kind = rows.schema[id_col].dataType.simpleString()
        columns = "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return rows.sparkSession.createDataFrame([], f"{id_col} {kind}, {columns}")
    whitened = whiten(vectors, fit, id_col)
    error = identity_error(whitened, len(fit.variances))
    explained = F.array(*(F.lit(float(variance / fit.total)) for variance in fit.variances))
    placed = whitened.select(id_col, "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return placed.select(
        id_col,
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
