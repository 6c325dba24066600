"""Whitening of embeddings by their leading principal components.

The components are eigenvectors of the covariance ``V`` of all different vectors.
``V`` is never formed.  A block of directions ``Q`` is improved by products ``V Q``,
each of them one pass over the stored vectors that adds up ``Xc' (Xc Q)`` in every
task and sends no more than the sums on.

A Chebyshev polynomial of ``V``, built by its three-term recurrence, is small on the
unwanted part of the spectrum and grows fast above it.  After every filter the block is
made orthogonal again and rotated to the best approximations in its span
(Rayleigh-Ritz).  This is repeated until the residual of every wanted component shows
that it is an eigenvector to double precision.

Entries are rounded to whole numbers first, so sums and centring are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import stored

SCALE, SHIFT = 64, 1_000_000
TOLERANCE = 1e-13  # largest residual, as a share of the largest eigenvalue
MOST_ROUNDS = 200
LANCZOS_STEPS = 8
DYNAMIC_RANGE = np.log(1e8)  # a filter that stretches the block further loses its small directions


def whole_numbers(vector: Column) -> Column:
    """``floor(64 c) + 1000000`` of every entry, as long."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Covariance:
    """The covariance of the different vectors of ``x`` (long arrays of one length), as products."""

    def __init__(self, x: DataFrame):
        self.fit = stored(x.select("x").distinct(), "vectors")
        found = self.fit.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(
            F.sum("value").alias("total"), F.count("*").alias("n")
        )
        rows = sorted(found.collect())  # one row per dimension
        self.sums = np.array([r.total for r in rows], dtype=np.int64)
        self.n = int(rows[0].n) if rows else 0
        self.dims = len(rows)

    def add_up(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The mean over all vectors of what ``part`` makes of a block of centred ones."""
        n, sums = self.n, self.sums

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                if len(batch):
                    total = total + part((_matrix(batch.column(0)) * n - sums) / n)
            if not np.isscalar(total):
                cells = np.arange(total.size, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], ["cell", "value"])

        cells = self.fit.mapInArrow(partial, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
        return np.array([r.value for r in sorted(cells.collect())]) / n

    def times(self, block: np.ndarray) -> np.ndarray:
        return self.add_up(lambda x: x.T @ (x @ block)).reshape(block.shape)


def _least_eigenvalue(covariance: Covariance, random: np.random.Generator) -> float:
    """A lower bound of the spectrum from a few Lanczos steps."""
    basis, diagonal, beside = [], [], []
    q = random.standard_normal(covariance.dims)
    q /= np.linalg.norm(q)
    for _ in range(min(LANCZOS_STEPS, covariance.dims)):
        basis.append(q)
        r = covariance.times(q[:, None])[:, 0]
        diagonal.append(q @ r)
        for _ in range(2):
            r = r - np.array(basis).T @ (np.array(basis) @ r)
        beside.append(np.linalg.norm(r))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        q = r / beside[-1]
    steps = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(np.linalg.eigvalsh(steps)[0] - beside[-1], 0.0)


def _filtered(covariance: Covariance, block: np.ndarray, product: np.ndarray, low: float, values: np.ndarray, k: int):
    """A Chebyshev polynomial of the covariance, small on [low, last of ``values``], times the block."""
    centre, half = (values[-1] + low) / 2, (values[-1] - low) / 2
    height = lambda value: np.arccosh(max((value - centre) / half, 1.0))
    degree = int(np.clip(DYNAMIC_RANGE / max(height(values[0]) - height(values[k - 1]), 1e-9), 2, 24))
    grown = 1 / np.cosh(height(values[0]))  # keeps the largest direction near its size
    before, now, scale = block, (product - centre * block) / half * grown, grown
    for _ in range(degree - 1):
        following = 1 / (2 / grown - scale)
        step = (covariance.times(now) - centre * now) / half
        before, now, scale = now, 2 * following * step - scale * following * before, following
    return now


def leading_components(covariance: Covariance, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` largest eigenvalues of the covariance, falling, and their unit eigenvectors.

    Directions without variance are left out, so there can be fewer than ``k``.
    """
    if covariance.n < 2:
        return np.zeros(0), np.zeros((covariance.dims, 0))
    random = np.random.default_rng(seed)
    size = min(2 * k, covariance.dims)
    low = _least_eigenvalue(covariance, random) if size < covariance.dims else 0.0
    k = min(k, size)
    block = np.linalg.qr(covariance.times(random.standard_normal((covariance.dims, size))))[0]
    for _ in range(MOST_ROUNDS):
        product = covariance.times(block)
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm(product - block * values, axis=0)[:k]
        if residual.max() <= TOLERANCE * values[0]:
            solid = values[:k] > 1e-12 * values[0]
            return values[:k][solid], block[:, :k][:, solid]
        if values[-1] - low > 1e-9 * values[0]:
            product = _filtered(covariance, block, product, low, values, k)
        block = np.linalg.qr(product)[0]
    raise RuntimeError(f"residual {residual.max():.3g} after {MOST_ROUNDS} rounds")


def _deviations(scaled: np.ndarray) -> list[int | None]:
    """Exact sums of squares per row; null where one does not fit a long."""
    if float(np.abs(scaled).max(initial=0)) ** 2 * scaled.shape[1] < 2**63:
        return (scaled * scaled).sum(axis=1).tolist()
    totals = [sum(int(v) ** 2 for v in row) for row in scaled]
    return [t if t < 2**63 else None for t in totals]


def whiten(vectors: DataFrame, id_col: str, vector_col: str, k: int = 16) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) per vector and component.

    ``n``: different vectors that the components were fitted on.  ``deviation``: n^2 times the
    squared distance from the mean.  ``explained``: the component's share of all variance.
    ``identity_error``: how far the covariance of the whitened vectors is from the identity.

    Vectors that are null, empty or hold a null, infinite or undefined entry are left out, and so
    are those whose length is not the commonest one (of several, the largest).  Repeated vectors
    count once in the fit and get their rows all the same.  Directions without variance give no
    component; a table of fewer than two different vectors gives no rows.
    """
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(finite & (F.size(vector_col) > 0))
    sizes = usable.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    usable = usable.where(F.size("vector") == (sizes.dims if sizes else 0)).select("id", whole_numbers(F.col("vector")).alias("x"))
    covariance = Covariance(usable)
    values, components = leading_components(covariance, k)
    n, sums, found = covariance.n, covariance.sums, len(values)
    whitening = components / np.sqrt(values)
    error, explained = 0.0, values
    if found:
        spread = covariance.add_up(lambda x: (x @ whitening).T @ (x @ whitening)).reshape(found, found)
        error = float(np.abs(spread - np.eye(found)).max())
        explained = values / covariance.add_up(lambda x: np.array([np.sum(x * x)]))[0]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not found:
                continue
            scaled = _matrix(batch.column(1)) * n - sums
            size = len(batch) * found
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), found))),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(size, n)),
                    pa.array([d for d in _deviations(scaled) for _ in range(found)], pa.int64()),
                    pa.array(((scaled / n) @ whitening).ravel()),
                    pa.array(np.tile(explained, len(batch))),
                    pa.array(np.full(size, error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = usable.schema["id"].dataType.simpleString()
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    return usable.mapInArrow(apply, f"id {kind}, {columns}").withColumnRenamed("id", id_col)
