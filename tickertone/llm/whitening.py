"""Whiten embeddings along their leading principal components, found by Jacobi-Davidson.

The covariance matrix is never formed.  Each step multiplies it with a block of
vectors in one distributed pass over the centred embeddings.  A small subspace holds the
best approximations so far.  It grows by corrections, one for each component that isn't
exact yet, which come from a few MINRES steps on the equation for that component's
error.  Components whose residual is down to rounding are locked and kept out of the
subspace from then on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.tables import written

Product = Callable[[np.ndarray], np.ndarray]

# Corrections come from so many MINRES steps, each one pass over the data.
INNER_STEPS = 6
MAX_ROUNDS = 200
# Components beyond the wanted ones that are carried along, which speeds up the last wanted ones.
GUARD = 4
# A residual counts as rounding up to so many units in the last place of the largest eigenvalue.
ROUNDING_UNITS = 64


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system for each column, after ``steps`` common steps."""

    def length(x: np.ndarray) -> np.ndarray:
        return np.sqrt((x * x).sum(axis=0))

    def per(x: np.ndarray, by: np.ndarray) -> np.ndarray:
        return np.divide(x, by, out=np.zeros(np.broadcast_shapes(np.shape(x), by.shape)), where=by > 0)

    solution, older, direction = (np.zeros_like(right) for _ in range(3))
    before, current = np.zeros_like(right), right
    beta = length(right)
    old_beta, d_bar, epsilon, phi_bar = np.zeros_like(beta), np.zeros_like(beta), np.zeros_like(beta), beta
    cosine, sine = -np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        basis = per(current, beta)
        following = product(basis) - per(beta, old_beta) * before
        alpha = (basis * following).sum(axis=0)
        following = following - per(alpha, beta) * current
        before, current, old_beta, beta = current, following, beta, length(following)
        old_epsilon, delta = epsilon, cosine * d_bar + sine * alpha
        g_bar, epsilon, d_bar = sine * d_bar - cosine * alpha, sine * beta, -cosine * beta
        gamma = np.hypot(g_bar, beta)
        cosine, sine = per(g_bar, gamma), per(beta, gamma)
        phi, phi_bar = cosine * phi_bar, sine * phi_bar
        older, direction = direction, per(basis - old_epsilon * older - delta * direction, gamma)
        solution = solution + phi * direction
    return solution


def _new_directions(candidates: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """Orthonormal vectors that span what ``candidates`` add to the ``known`` orthonormal ones."""
    lengths = np.linalg.norm(candidates, axis=0)
    rest = candidates[:, lengths > 0] / lengths[lengths > 0]
    for _ in range(3):
        for block in known:
            rest = rest - block @ (block.T @ rest)
        rest, sizes, _ = np.linalg.svd(rest, full_matrices=False)
        rest = rest[:, sizes > 1e-10]
    return rest


def leading_eigenpairs(product: Product, dimensions: int, wanted: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a positive semidefinite matrix.

    ``product`` multiplies the matrix with the columns of a block.  Raises an error if the
    residuals don't get down to rounding.
    """
    wanted = min(wanted, dimensions)
    block = min(wanted + GUARD, dimensions)
    random = np.random.default_rng(seed)
    locked, locked_values = np.empty((dimensions, 0)), np.empty(0)
    basis = _new_directions(random.standard_normal((dimensions, block)))
    largest = 0.0
    for _ in range(MAX_ROUNDS):
        image = product(basis)
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, images = basis @ turn, image @ turn
        largest = max(largest, values[0])
        residuals = images - vectors * values
        exact = np.linalg.norm(residuals, axis=0) <= ROUNDING_UNITS * np.finfo(float).eps * largest
        n_exact = int(np.argmin(np.append(exact, False)))
        locked = np.hstack([locked, vectors[:, :n_exact]])
        locked_values = np.append(locked_values, values[:n_exact])
        if len(locked_values) >= wanted:
            order = np.argsort(-locked_values, kind="stable")[:wanted]
            return locked_values[order], locked[:, order]
        vectors, values, residuals = vectors[:, n_exact:], values[n_exact:], residuals[:, n_exact:]
        some = slice(0, max(1, min(block - len(locked_values), vectors.shape[1])))
        near, shift = vectors[:, some], values[some]

        def outside(x: np.ndarray) -> np.ndarray:
            x = x - near * (near * x).sum(axis=0)
            return x - locked @ (locked.T @ x)

        def correction_equation(x: np.ndarray) -> np.ndarray:
            x = outside(x)
            return outside(product(x) - x * shift)

        corrections = minres(correction_equation, -outside(residuals[:, some]), INNER_STEPS)
        # The subspace is cut back to its best vectors before it gets too wide.
        kept = vectors[:, :2 * block]
        added = _new_directions(corrections, locked, kept)
        if not added.shape[1]:
            added = _new_directions(random.standard_normal((dimensions, block)), locked, kept)
        basis = np.hstack([kept, added])
        basis, _ = np.linalg.qr(basis - locked @ (locked.T @ basis))
    raise RuntimeError(f"only {len(locked_values)} of {wanted} components reached double precision")


def _rows(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _total(vectors: DataFrame, dimensions: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all blocks of rows.  Tasks send one array each, which is added up place by place."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_rows(batch.column(0), dimensions)) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = (vectors.select("vector").mapInArrow(partial, "at bigint, value double")
            .groupBy("at").agg(F.sum("value").alias("value")).toArrow().sort_by("at"))
    return sums["value"].to_numpy()


@dataclass(frozen=True)
class Whitening:
    """Centre and components of a table of vectors.  The centre is held in two parts, to lose no digits."""

    centre: np.ndarray
    centre_rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    rows: int

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) - self.centre_rest

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)

    def whitened(self, vector: Column) -> Column:
        """Column of whitened vectors for an array<double> column without nulls."""

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            out = self.project(_rows(vectors, len(self.centre)))
            return pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1], out.ravel())

        return project(vector)


def usable_vectors(rows: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose ``vector`` has the most common length and only finite values, stored, and that length."""
    common = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = common["n"] if common else 0
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return written(rows.where((F.size("vector") == dimensions) & (dimensions > 0) & finite), "vectors"), dimensions


def fit_whitening(vectors: DataFrame, dimensions: int, components: int) -> Whitening | None:
    """Find the leading components of ``vector`` (array<double>, all of one length, finite).

    Components without variance can't be whitened and are left out, so there may be fewer than
    asked for.  Returns None if no component has variance: for equal vectors, or none.  Repeated
    rows count as often as they occur.
    """
    rows = vectors.count()
    if not rows:
        return None
    centre = np.rint(_total(vectors, dimensions, lambda x: x.sum(axis=0)) / rows)
    rest = _total(vectors, dimensions, lambda x: (x - centre).sum(axis=0)) / rows

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - centre) - rest

    total = float(_total(vectors, dimensions, lambda x: np.array([(centred(x) ** 2).sum()]))[0]) / rows

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ block)

        return _total(vectors, dimensions, part).reshape(block.shape) / rows

    if total == 0:
        return None
    values, found = leading_eigenpairs(product, dimensions, components)
    real = values > ROUNDING_UNITS * dimensions * np.finfo(float).eps * values[0]
    return Whitening(centre, rest, found[:, real], values[real], total, rows)


def identity_error(vectors: DataFrame, dimensions: int, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    size = len(model.variances)
    mean = _total(vectors, dimensions, lambda x: model.project(x).sum(axis=0)) / model.rows

    def part(x: np.ndarray) -> np.ndarray:
        whitened = model.project(x) - mean
        return whitened.T @ whitened

    return float(np.abs(_total(vectors, dimensions, part).reshape(size, size) / model.rows - np.eye(size)).max())
