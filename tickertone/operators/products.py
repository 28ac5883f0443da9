"""Sums of products of term values, from which linear models are fitted without reading the rows again.

The gradient of least squares is X^T X w - X^T y.  Both sums are found in one pass, so that
a step of the descent takes a matrix as large as the vocabulary and not the rows.  Every task
adds up the products of its rows, the sums are added in pieces, and each model is
then fitted by one task.  What a task holds depends on the number of terms alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# More terms than this would need too large a matrix.
MAX_TERMS = 6000
# Products that a task finds at a time, sums that it holds, and sums that are added up in one piece.
PAIRS_AT_ONCE = 1 << 19
HELD_VALUES = 1 << 25
PIECE_VALUES = 1 << 18


@dataclass(frozen=True)
class Entries:
    """Terms of some rows: ``row`` ascends, ``scale`` (rows x models) is what a model multiplies a row's values by."""

    row: np.ndarray
    term: np.ndarray
    value: np.ndarray
    label: np.ndarray
    scale: np.ndarray


@dataclass(frozen=True)
class Space:
    """How a model sees the terms: the ones it uses, the weight each shares with others, and factors of those."""

    used: np.ndarray
    bucket: np.ndarray
    factor: np.ndarray


def _line(term: np.ndarray, n_terms: int) -> np.ndarray:
    """Where a term's products with itself and later terms lie, less its own number."""
    return term * (2 * n_terms - term - 1) // 2


def _pairs(entries: Entries, n_terms: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First and second entry of all pairs within a row, and where the pair's terms lie among all pairs."""
    row, term = entries.row.astype(np.int64), entries.term.astype(np.int64)
    partners = np.searchsorted(row, row, "right") - np.arange(len(row))
    done = np.append(0, np.cumsum(partners))
    start = 0
    while start < len(row):
        stop = max(start + 1, int(np.searchsorted(done, done[start] + PAIRS_AT_ONCE, "right")) - 1)
        first = np.repeat(np.arange(start, stop), partners[start:stop])
        second = first + np.arange(len(first)) - np.repeat(done[start:stop] - done[start], partners[start:stop])
        low, high = np.minimum(term[first], term[second]), np.maximum(term[first], term[second])
        yield first, second, _line(low, n_terms) + high
        start = stop


class Cells:
    """Numbers the pairs of terms that rows hold, so that sums are kept for no others."""

    def __init__(self, n_terms: int, occurs: np.ndarray) -> None:
        self.n_terms, self.places = n_terms, np.flatnonzero(occurs)
        self.number = np.cumsum(occurs, dtype=np.int32) - 1
        self.n_sums = len(self.places) + n_terms

    @staticmethod
    def occurring(blocks: Iterable[Entries], n_terms: int) -> np.ndarray:
        occurs = np.zeros(n_terms * (n_terms + 1) // 2, bool)
        for entries in blocks:
            for _, _, place in _pairs(entries, n_terms):
                occurs[place] = True
        return occurs

    @classmethod
    def of(cls, blocks: Iterable[Entries], n_terms: int) -> Cells:
        return cls(n_terms, cls.occurring(blocks, n_terms))


def add_products(total: np.ndarray, cells: Cells, entries: Entries) -> None:
    """Add to each model's row of ``total`` the products of all pairs of terms, then those with the label."""
    squares = (entries.scale ** 2).T.copy()
    for own, scale in zip(total, entries.scale.T):
        np.add.at(own, len(cells.places) + entries.term, entries.value * (entries.label * scale)[entries.row])
    for first, second, place in _pairs(entries, cells.n_terms):
        product = entries.value[first] * entries.value[second]
        product[(entries.term[first] == entries.term[second]) & (first != second)] *= 2
        number, row = cells.number[place], entries.row[first]
        for own, square in zip(total, squares):
            np.add.at(own, number, product * square[row])


def model_matrix(sums: np.ndarray, cells: Cells, space: Space) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets that a model uses, X^T X and X^T y."""
    chosen = np.flatnonzero(space.used)
    buckets, place = np.unique(space.bucket[chosen], return_inverse=True)
    matrix = np.zeros((len(buckets), len(buckets)))
    products = np.zeros(len(cells.number))
    products[cells.places] = sums[:len(cells.places)]
    for i, term in enumerate(chosen):
        line = products[_line(term, cells.n_terms) + chosen[i:]]
        line[0] /= 2
        np.add.at(matrix[place[i]], place[i:], line)
    matrix += matrix.T
    factor = space.factor[buckets]
    matrix *= factor[:, None]
    matrix *= factor
    return buckets, matrix, factor * np.bincount(place, sums[len(cells.places) + chosen], len(buckets))


def _pieces(models: list[int], total: np.ndarray) -> Iterator[pa.RecordBatch]:
    for model, sums in zip(models, total):
        for at in range(0, len(sums), PIECE_VALUES):
            part = sums[at:at + PIECE_VALUES]
            if part.any():
                yield pa.RecordBatch.from_pylist([{"model": model, "piece": at, "sums": part.tobytes()}])


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece with the pairs that any task found in it."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, pairs in zip(batch["piece"].to_pylist(), batch["pairs"]):
            part = np.frombuffer(pairs.as_buffer(), np.uint8)
            found[piece] = found[piece] | part if piece in found else part
    for piece, part in found.items():
        yield pa.RecordBatch.from_pylist([{"piece": piece, "pairs": part.tobytes()}])


def fit_from_products(data: DataFrame, entries: Callable, n_terms: int, n_models: int, space: Callable[[int], Space],
                      fit: Callable) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Fit models on stored rows: model, learner, steps, buckets and their weights.

    ``entries(batches, models)`` reads rows of ``data`` for some models.  ``fit(model, matrix, right)``
    returns a list of (weights, steps).  Models without any term in their rows are left out.
    """
    context = data.sparkSession.sparkContext
    schema = "model long, piece long, sums binary"
    # Each task sends sums for the whole vocabulary, so there are no more tasks than cores.
    data = data.coalesce(context.defaultParallelism)

    def occurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.packbits(Cells.occurring(entries(batches, [0]), n_terms))
        for at in range(0, len(found), PIECE_VALUES):
            yield pa.RecordBatch.from_pylist([{"piece": at, "pairs": found[at:at + PIECE_VALUES].tobytes()}])

    n_pairs = n_terms * (n_terms + 1) // 2
    bits = np.zeros((n_pairs + 7) // 8, np.uint8)
    pairs = data.mapInArrow(occurring, "piece long, pairs binary").repartition(1 + len(bits) // PIECE_VALUES, "piece")
    for row in pairs.mapInArrow(_united, "piece long, pairs binary").collect():
        bits[row["piece"]:row["piece"] + len(row["pairs"])] |= np.frombuffer(row["pairs"], np.uint8)
    bits_bc, size = context.broadcast(bits), int(np.unpackbits(bits).sum()) + n_terms
    together = max(1, HELD_VALUES // max(size, 1))

    def known_cells() -> Cells:
        return Cells(n_terms, np.unpackbits(bits_bc.value, count=n_pairs))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for model, piece, sums in zip(*(batch[c] for c in ("model", "piece", "sums"))):
                key, part = (model.as_py(), piece.as_py()), np.frombuffer(sums.as_buffer(), np.float64)
                totals[key] = totals[key] + part if key in totals else part.copy()
        for (model, piece), sums in totals.items():
            yield pa.RecordBatch.from_pylist([{"model": model, "piece": piece, "sums": sums.tobytes()}])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        cells = known_cells()
        for batch in batches:
            for model, piece, sums in zip(*(batch[c] for c in ("model", "piece", "sums"))):
                part = np.frombuffer(sums.as_buffer(), np.float64)
                total = totals.setdefault(model.as_py(), np.zeros(size))
                total[piece.as_py():piece.as_py() + len(part)] = part
        for model in list(totals):
            buckets, matrix, right = model_matrix(totals.pop(model), cells, space(model))
            for learner, (weights, steps) in enumerate(fit(model, matrix, right)):
                yield pa.RecordBatch.from_pylist([{"model": model, "learner": learner, "steps": steps,
                                                   "buckets": buckets.astype(np.int64).tobytes(), "weights": weights.tobytes()}])

    for start in range(0, n_models, together):
        models = list(range(start, min(start + together, n_models)))

        def products(batches: Iterator[pa.RecordBatch], models: list[int] = models) -> Iterator[pa.RecordBatch]:
            total, cells = np.zeros((len(models), size)), known_cells()
            for found in entries(batches, models):
                add_products(total, cells, found)
            yield from _pieces(models, total)

        n_pieces = len(models) * (1 + size // PIECE_VALUES)
        rows = (data.mapInArrow(products, schema).repartition(1 + n_pieces // 4, "model", "piece").mapInArrow(added, schema)
                .repartition(len(models), "model")
                .mapInArrow(fitted, "model long, learner long, steps long, buckets binary, weights binary").collect())
        for row in rows:
            yield (row["model"], row["learner"], row["steps"], np.frombuffer(row["buckets"], np.int64),
                   np.frombuffer(row["weights"], np.float64))
