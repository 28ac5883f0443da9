"""Fit linear learners for every fold and family combination over one stored copy of the rows.

A *model* leaves out one fold and uses the terms selected for it.  All models read
the same rows: each row keeps its distinct terms and their counts once, and a mask says
which terms a model uses.  Document frequencies, IDF weights and vector lengths of
all models follow from those counts, so a row isn't copied for each model.  The models are
fitted from sums of products (see ``products``).  With too many terms for that, every
step of the descent is one Spark job whose tasks work on terms x models matrices.

Masks, IDF weights and coefficients are as large as the selected vocabulary (bounded by the
term budgets) times the number of models, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.config import FAMILIES, NUM_FEATURES
from tickertone.functions.hashing import bucket_of
from tickertone.operators.descent import (
    Descent, Fitted, descend, descend_from_products, gradient_batch, shared_scaling, sized_for_steps, summed_gradients)
from tickertone.operators.features import add_buckets
from tickertone.operators.products import MAX_TERMS, Entries, Space
from tickertone.session import cut_lineage

# Terms of one block, which bounds the matrices that a task holds at a time.
BLOCK_TERMS = 1 << 15
_COLUMNS = {"label": np.float64, "fold": np.int32, "row": np.int32, "term": np.int32, "count": np.float64,
            "shrink": np.float64}


@dataclass(frozen=True)
class Models:
    """Which terms each model uses and which fold it leaves out.

    Terms are numbered by ascending bucket; buckets are numbered by place among those in use.
    """

    uses: np.ndarray
    bucket: np.ndarray
    fold: np.ndarray

    @property
    def n_buckets(self) -> int:
        return int(self.bucket[-1]) + 1 if len(self.bucket) else 0


def _sum_by(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows of ``values`` that share a key into a matrix of ``size`` rows."""
    out = np.zeros((size, values.shape[1]))
    if len(keys):
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        out[ordered[starts]] = np.add.reduceat(values[order], starts, axis=0, dtype=np.float64)
    return out


def _pack(n_terms: int):
    """Turn rows (label, fold, places) into blocks of distinct terms and their counts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            lengths = batch["places"].value_lengths().to_numpy(zero_copy_only=False)
            places = batch["places"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            keys, counts = np.unique(np.repeat(np.arange(len(batch)), lengths) * n_terms + places, return_counts=True)
            row, term = np.divmod(keys, max(n_terms, 1))
            block = np.cumsum(np.bincount(row, minlength=len(batch))) // BLOCK_TERMS
            for value in np.unique(block):
                first, last = np.searchsorted(block, value), np.searchsorted(block, value, "right")
                inside = slice(*np.searchsorted(row, (first, last)))
                arrays = {"label": batch["label"].to_numpy()[first:last], "fold": batch["fold"].to_numpy()[first:last],
                          "row": row[inside] - first, "term": term[inside], "count": counts[inside]}
                yield _block(arrays)

    return pack


def _block(arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([a.astype(_COLUMNS[c]).tobytes()], pa.binary()) for c, a in arrays.items()], names=list(arrays))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for block in batch.to_pylist():
            yield {c: np.frombuffer(data, _COLUMNS[c]) for c, data in block.items()}


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    changed = np.zeros(max(0, len(keys[0]) - 1), bool)
    for key in keys:
        changed |= key[1:] != key[:-1]
    return np.flatnonzero(np.r_[True, changed]) if len(keys[0]) else np.zeros(0, np.int64)


def _row_sums(block: dict[str, np.ndarray], values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Sum ``values`` of ascending ``row`` numbers; rows without any get zero."""
    out = np.zeros((len(block["label"]), values.shape[1]))
    if len(row):
        starts = _runs(row)
        out[row[starts]] = np.add.reduceat(values, starts, axis=0)
    return out


def _frequencies(models: Models):
    """Rows that hold each bucket: learner 0 counts the fold a model leaves out, learner 1 the others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, models.n_buckets, len(models.fold)))
        for block in _blocks(batches):
            bucket = models.bucket[block["term"]]
            starts = _runs(block["row"], bucket)
            if not len(starts):
                continue
            present = np.logical_or.reduceat(models.uses[block["term"]], starts, axis=0)
            own = block["fold"][block["row"][starts]][:, None] == models.fold
            for part, rows in enumerate((own, ~own)):
                seen[part] += _sum_by(bucket[starts], present & rows, models.n_buckets)
        found = [(part, m) for part in (0, 1) for m in range(len(models.fold))]
        yield gradient_batch(found, [seen[part, :, m] for part, m in found])

    return count


def _with_lengths(models: Models, idf: np.ndarray, unit_length: bool):
    """Add ``shrink``: what each row's vector is multiplied by in each model."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            shape = len(block["label"]), len(models.fold)
            shrink = np.ones(shape)
            if unit_length:
                bucket = models.bucket[block["term"]]
                starts = _runs(block["row"], bucket)
                squares = np.zeros((0, shape[1]))
                if len(starts):
                    counts = np.add.reduceat(block["count"][:, None] * models.uses[block["term"]], starts, axis=0)
                    own = block["fold"][block["row"][starts]][:, None] == models.fold
                    squares = (counts * np.where(own, idf[0][bucket[starts]], idf[1][bucket[starts]])) ** 2
                length = np.sqrt(_row_sums(block, squares, block["row"][starts]))
                shrink = np.divide(1.0, length, out=np.zeros(shape), where=length > 0)
            yield _block(block | {"shrink": shrink})

    return measure


def _scores(block: dict[str, np.ndarray], by_term: np.ndarray, model: np.ndarray, n_models: int) -> tuple:
    """Predictions of the given models for a block's rows, and the multipliers they used."""
    shrink = block["shrink"].reshape(-1, n_models)[:, model]
    raw = _row_sums(block, block["count"][:, None] * by_term[block["term"]], block["row"])
    return raw * shrink, shrink


def _gradient(shared_bc, weights_bc):
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (models, idf), (weights, found) = shared_bc.value, weights_bc.value
        idf = idf[1][:, found[:, 1]]
        uses, fold = models.uses[:, found[:, 1]], models.fold[found[:, 1]]
        by_term = uses * (idf * weights)[models.bucket]
        total = np.zeros(by_term.shape)
        for block in _blocks(batches):
            predicted, shrink = _scores(block, by_term, found[:, 1], len(models.fold))
            miss = (predicted - block["label"][:, None]) * shrink * (block["fold"][:, None] != fold)
            total += _sum_by(block["term"], block["count"][:, None] * miss[block["row"]], len(total))
        slopes = idf * _sum_by(models.bucket, total * uses, models.n_buckets)
        yield gradient_batch(found, list(slopes.T))

    return partial


def _entries(fold: np.ndarray):
    """Rows for fitting some models; a model's own fold counts nothing."""

    def entries(batches: Iterator[pa.RecordBatch], models: list[int]) -> Iterator[Entries]:
        for block in _blocks(batches):
            scale = block["shrink"].reshape(-1, len(fold))[:, models] * (block["fold"][:, None] != fold[models])
            yield Entries(block["row"], block["term"], block["count"], block["label"], scale)

    return entries


def _predict(shared_bc, weights_bc):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (models, idf), weights = shared_bc.value, weights_bc.value
        for block in _blocks(batches):
            for learner, of_learner in enumerate(weights):
                by_term = models.uses * (idf[0] * of_learner.T)[models.bucket]
                predicted, _ = _scores(block, by_term, np.arange(len(models.fold)), len(models.fold))
                row, model = np.nonzero(block["fold"][:, None] == models.fold)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), learner, np.int32)), pa.array(model.astype(np.int32)),
                     pa.array(models.fold[model].astype(np.int32)), pa.array(block["label"][row]),
                     pa.array(predicted[row, model])], names=["learner", "model", "fold", "gold", "predicted"])

    return predict


def _predictions(data: DataFrame, shared_bc, fitted: Fitted) -> DataFrame:
    weights_bc = data.sparkSession.sparkContext.broadcast(fitted.weights)
    return data.mapInArrow(_predict(shared_bc, weights_bc), "learner int, model int, fold int, gold double, predicted double")


def _models(selected: DataFrame, combinations: list[set[str]], k: int, num_features: int) -> tuple[Models, list]:
    """Masks of the models and the numbered terms; combination c without fold f is model c * k + f."""
    terms = (selected.groupBy("family", "term").agg(F.collect_set("fold").alias("folds"))
             .withColumn("bucket", bucket_of(F.col("term"), num_features)).orderBy("bucket", "family", "term").collect())
    chosen = np.zeros((len(terms), k), bool)
    for i, term in enumerate(terms):
        chosen[i, term["folds"]] = True
    active = np.array([[t["family"] in families for t in terms] for families in combinations], bool)
    uses = np.concatenate([chosen & a[:, None] for a in active], axis=1)
    bucket = np.unique(np.array([t["bucket"] for t in terms], np.int64), return_inverse=True)[1]
    return Models(uses, bucket, np.tile(np.arange(k), len(combinations))), terms


def fold_predictions(folded_df: DataFrame, selected: DataFrame, learners: list[Descent], k: int,
                     combinations: list[set[str]], num_features: int = NUM_FEATURES) -> DataFrame:
    """Predict every test row of every fold with each learner and family combination.

    ``folded_df`` is a prepared labelled table with ``fold``; ``selected`` holds the terms
    chosen for each fold (fold, family, term).  Returns ``learner`` and ``model``
    (combination * k + fold) as numbers, ``fold``, ``gold`` and ``predicted``.
    """
    context = folded_df.sparkSession.sparkContext
    unit_length = shared_scaling(learners)
    models, terms = _models(selected, combinations, k, num_features)
    numbers = folded_df.sparkSession.createDataFrame(
        [(t["family"], t["term"], i) for i, t in enumerate(terms)], "family string, term string, place int")
    rows = add_buckets(folded_df.select("seq", "fold", "sentiment_score", *FAMILIES), numbers, FAMILIES,
                       out_col="places", value_col="place")
    packed = cut_lineage(rows.select(F.col("sentiment_score").alias("label"), "fold", "places").mapInArrow(
        _pack(len(terms)), "label binary, fold binary, row binary, term binary, count binary"))

    in_fold = {r["fold"]: r["count"] for r in folded_df.groupBy("fold").count().collect()}
    n_test = np.array([in_fold.get(f, 0) for f in models.fold], float)
    n_train = sum(in_fold.values()) - n_test
    seen = summed_gradients(packed, packed.rdd.getNumPartitions(), _frequencies(models), 2 * len(models.fold))
    none = np.zeros(models.n_buckets)
    idf = np.stack([np.stack([np.log((n + 1) / (seen.get((part, m), none) + 1)) for m, n in enumerate(counts)], axis=1)
                    for part, counts in enumerate((n_test, n_train))])
    data = cut_lineage(packed.mapInArrow(
        _with_lengths(models, idf, unit_length),
        "label binary, fold binary, row binary, term binary, count binary, shrink binary"))
    shared_bc = context.broadcast((models, idf))
    if len(terms) <= MAX_TERMS:
        def space(model: int) -> Space:
            used, factors = shared_bc.value
            return Space(used.uses[:, model], used.bucket, factors[1][:, model])

        fitted = descend_from_products(data, _entries(models.fold), len(terms), space, learners, n_train, models.n_buckets)
        return _predictions(data, shared_bc, fitted)
    entries = data.agg(F.sum(F.octet_length("term"))).first()[0] or 0
    steps = sized_for_steps(data, entries // 4 * len(models.fold) * len(learners))
    n_parts = steps.rdd.getNumPartitions()

    def gradients(weights: np.ndarray, active: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        found = np.argwhere(active)
        weights_bc = context.broadcast((weights[active].T, found))
        slopes = summed_gradients(steps, n_parts, _gradient(shared_bc, weights_bc), len(found))
        weights_bc.unpersist()
        return slopes

    return _predictions(data, shared_bc, descend(learners, n_train, models.n_buckets, gradients))
