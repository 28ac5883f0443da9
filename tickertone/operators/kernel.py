"""Epsilon-insensitive kernel regression with an RBF kernel, for many models at a time.

Features and label are first scaled by their training range.  An exact kernel machine needs
all N x N kernel values, so the kernel is approximated with m landmark rows (Nystroem): the m
rows with the smallest hash of their key, so that a smaller set is part of a larger one.
phi(x) = K(x, Z) K(Z, Z)^(-1/2) (near-zero eigenvalues dropped), and a linear model (v, b)
on phi minimises

    1/2 ||v||^2 + C * sum_i max(0, |y_i - phi_i . v - b| - epsilon).

The corner of the loss is rounded off over a narrow band, and Newton steps, each from one
pass over all rows, find the minimum while the band gets narrower.  The slopes of the
loss also give a solution of the dual problem.  The two values enclose the best one, and
fitting ends when their gap is small.  Each pass works phi out anew, as it takes far more room
than the rows themselves.  The fitted model is
f(x) = b + sum_j a_j exp(-gamma ||x' - z_j||^2) with a = K^(-1/2) v; predictions are scaled
back to label units.  With every row a landmark the approximation is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.config import NUM_FEATURES

MICROBLOG = {"gamma": 0.04, "epsilon": 0.001}
HEADLINE = {"gamma": 0.012, "epsilon": 0.00005}
LANDMARKS = 256
# Fitting ends when the objective is proven to be within this share of the best value.
GAP = 0.01
# Steps that are tried in one pass; a Newton step is usually taken whole.
_STEPS = 0.5 ** np.arange(16)
_MAX_PASSES = 300
_LEAST_BAND = 0.01
_BLOCK_ROWS = 512


def model_ranges(examples: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """model, bucket, min, max, factor of the buckets that occur (absent = 0) and, as bucket -1, of the label."""
    rows = examples.groupBy("model").agg(F.count(F.lit(1)).alias("rows"), F.min("label").alias("lo"), F.max("label").alias("hi"))
    present = (examples.select("model", F.explode(F.arrays_zip("indices", "values")).alias("e"))
               .groupBy("model", F.col("e.indices").alias("bucket"))
               .agg(F.min("e.values").alias("lo"), F.max("e.values").alias("hi"), F.count(F.lit(1)).alias("n")))
    absent_somewhere = F.col("n") < F.col("rows")
    features = present.join(rows.select("model", "rows"), "model").select(
        "model", "bucket", F.when(absent_somewhere, F.least("lo", F.lit(0.0))).otherwise(F.col("lo")).alias("min"),
        F.when(absent_somewhere, F.greatest("hi", F.lit(0.0))).otherwise(F.col("hi")).alias("max"))
    both = features.unionByName(rows.select("model", F.lit(-1).alias("bucket"), F.col("lo").alias("min"), F.col("hi").alias("max")))
    return both.withColumn("factor", F.when(F.col("max") > F.col("min"), 1.0 / (F.col("max") - F.col("min"))).otherwise(0.0))


def range_scale(examples: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """bucket, min, max, factor per bucket (absent = 0) and, as bucket -1, for the label."""
    buckets = examples.sparkSession.range(-1, num_features).select(F.col("id").cast("int").alias("bucket"))
    known = model_ranges(examples.withColumn("model", F.lit(0)), num_features).drop("model")
    nothing = F.when(F.col("bucket") >= 0, 0.0)
    return buckets.join(known, "bucket", "left").select(
        "bucket", *[F.coalesce(c, nothing).alias(c) for c in ("min", "max")], F.coalesce("factor", F.lit(0.0)).alias("factor"))


@dataclass
class KernelModel:
    """Landmarks (scaled, over the ``columns`` they use), coefficients, intercept, feature factors and label range."""

    columns: np.ndarray
    landmarks: np.ndarray
    coef: np.ndarray
    intercept: float
    factor: np.ndarray
    ymin: float
    ymax: float
    gamma: float
    gap: float = field(default=np.inf)

    def kernel_rows(self, batch: pa.RecordBatch) -> np.ndarray:
        """exp(-gamma ||x' - z||^2) of every row of an Arrow batch against every landmark."""
        lengths = batch["indices"].value_lengths().to_numpy(zero_copy_only=False)
        column = batch["indices"].flatten().to_numpy(zero_copy_only=False)
        value = batch["values"].flatten().to_numpy(zero_copy_only=False) * self.factor[column]
        row = np.repeat(np.arange(len(batch)), lengths)
        x_sq, z_sq = np.bincount(row, value * value, len(batch)), (self.landmarks ** 2).sum(axis=1)
        place = np.full(len(self.factor), -1)
        place[self.columns] = np.arange(len(self.columns))
        column = place[column]
        row, column, value = (x[column >= 0] for x in (row, column, value))
        # Only the landmarks that share a feature with a row add to their product.
        held, landmark = np.nonzero(self.landmarks.T)
        point, starts = self.landmarks[landmark, held], np.searchsorted(held, np.arange(len(self.columns) + 1))
        cross = np.empty((len(batch), len(z_sq)))
        for start in range(0, len(batch), _BLOCK_ROWS):
            own = slice(*np.searchsorted(row, (start, start + _BLOCK_ROWS)))
            block = cross[start:start + _BLOCK_ROWS]
            first, n = starts[column[own]], np.diff(starts)[column[own]]
            pair = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            at = np.repeat((row[own] - start) * len(z_sq), n) + landmark[pair]
            block[:] = np.bincount(at, np.repeat(value[own], n) * point[pair], block.size).reshape(block.shape)
        return np.exp(-self.gamma * np.maximum(x_sq[:, None] + z_sq - 2 * cross, 0))


def _by_model(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        model = batch["model"].to_numpy()
        for m in np.unique(model):
            yield int(m), batch.filter(pa.array(model == m))


def _unfitted(examples: DataFrame, gamma: float, landmarks: int, num_features: int, key: str) -> dict[int, KernelModel]:
    """Models with scaling and landmarks, but zero coefficients."""
    ranges: dict[int, list] = {}
    for r in model_ranges(examples, num_features).collect():
        ranges.setdefault(r["model"], []).append(r)
    place = F.row_number().over(Window.partitionBy("model").orderBy(F.xxhash64(key), key))
    chosen: dict[int, list] = {m: [] for m in ranges}
    for r in examples.withColumn("place", place).where(F.col("place") <= landmarks).orderBy("model", "place").collect():
        chosen[r["model"]].append(r)
    models = {}
    for m, rows in chosen.items():
        factor = np.zeros(num_features)
        factor[[r["bucket"] for r in ranges[m] if r["bucket"] >= 0]] = [r["factor"] for r in ranges[m] if r["bucket"] >= 0]
        label = next(r for r in ranges[m] if r["bucket"] < 0)
        columns = np.unique([i for r in rows for i in r["indices"]]).astype(np.int64)
        points = np.zeros((len(rows), len(columns)))
        for at, r in enumerate(rows):
            points[at, np.searchsorted(columns, r["indices"])] = np.array(r["values"]) * factor[r["indices"]]
        models[m] = KernelModel(columns, points, np.zeros(len(rows)), 0.0, factor, label["min"], label["max"], gamma)
    return models


@dataclass
class _State:
    """Where the search for one model's (v, b) stands.

    ``bases`` holds earlier minima and their bands.  Slopes at one minimum shift the misses that the next
    one sees (the method of multipliers), so the band doesn't have to vanish.
    """

    at: np.ndarray
    step: np.ndarray
    band: float = 1.0
    value: float = np.inf
    gap: float = np.inf
    done: bool = False
    bases: list[tuple[np.ndarray, float]] = field(default_factory=list)

    def rebase(self) -> None:
        """Start the next round from this minimum."""
        self.bases.append((self.at, self.band))
        self.band, self.value, self.step = max(self.band / 4, _LEAST_BAND), np.inf, np.zeros_like(self.step)


def _slopes(miss: np.ndarray, epsilon: float, band: float) -> tuple[np.ndarray, np.ndarray]:
    excess = np.abs(miss) - epsilon
    return np.clip(excess / band, 0, 1) * np.sign(miss), np.where(excess > 0, np.minimum(excess, band) * (
        excess - np.minimum(excess, band) / 2) / band, 0)


def _sums(states: dict[int, _State], features_of, epsilon: float, c: float):
    """One pass: losses at all steps, and at the whole step also slopes, curvature and the dual's figures.

    ``features_of`` gives the scaled labels and phi of a model's rows.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for m, batch in _by_model(batches):
            if m not in states:
                continue
            state, (label, phi) = states[m], features_of(m, batch)
            features = np.column_stack([phi, np.ones(len(batch))])
            before, change = label - features @ state.at, features @ state.step
            known = np.zeros(len(label))
            for point, band in state.bases:
                known = _slopes(label - features @ point + band * known, epsilon, band)[0]
            shift = state.band * known
            losses = [c * _slopes(before - t * change + shift, epsilon, state.band)[1].sum() for t in _STEPS]
            miss = before - change
            share = _slopes(miss + shift, epsilon, state.band)[0]
            slope, near = c * share, features[(share != 0) & (np.abs(share) < 1)]
            sides = []
            for dual in (np.maximum(slope, 0), np.minimum(slope, 0)):
                sides.append(np.append(dual @ features, dual @ label - epsilon * np.abs(dual).sum()))
            hinge = c * np.maximum(np.abs(miss) - epsilon, 0).sum()
            part = np.concatenate([losses, [hinge], *sides, (c / state.band * (near.T @ near)).ravel()])
            totals[m] = totals.get(m, 0) + part
        for m, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([m], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["model", "sums"])

    return sums


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            totals[row["model"]] = totals.get(row["model"], 0) + np.frombuffer(row["sums"])
    for m, total in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([m], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["model", "sums"])


def _advance(state: _State, found: np.ndarray, wanted_gap: float) -> None:
    """Take the step (or a part of it), then choose the next one."""
    size = len(state.at)
    losses, hinge = found[:len(_STEPS)], found[len(_STEPS)]
    sides = found[len(_STEPS) + 1:len(_STEPS) + 1 + 2 * (size + 1)].reshape(2, size + 1)
    curvature = found[len(_STEPS) + 1 + 2 * (size + 1):].reshape(size, size)
    points = state.at + _STEPS[:, None] * state.step
    values = losses + 0.5 * (points[:, :-1] ** 2).sum(axis=1)
    best = int(np.argmin(values))
    if values[0] > state.value:
        # Slopes are known at the whole step only, so a shorter one gets a pass of its own.
        state.step = _STEPS[best] * state.step
        if values[best] >= state.value:
            state.rebase()
        return
    state.at, state.value = points[0], values[0]
    # Scale one side of the dual solution down, so that both sides cancel out as they must.
    up, down = sides[0][size - 1], -sides[1][size - 1]
    dual = min(1, down / up if up else 1) * sides[0] + min(1, up / down if down else 1) * sides[1]
    lower = dual[-1] - 0.5 * (dual[:size - 1] ** 2).sum()
    upper = hinge + 0.5 * (state.at[:-1] ** 2).sum()
    state.gap = (upper - lower) / upper if upper > 1e-12 else 0.0
    state.done = state.gap <= wanted_gap
    gradient = np.append(state.at[:-1], 0) - sides.sum(axis=0)[:size]
    # With no row in the band, the intercept would run away; it then moves as if there were one.
    own = 1 / state.band if not curvature[-1, -1] else 1e-9 * curvature[-1, -1]
    state.step = -np.linalg.solve(curvature + np.diag(np.append(np.ones(size - 1), own)), gradient)
    if -gradient @ state.step <= 0.01 * wanted_gap * upper:
        state.rebase()


def fit_kernels(examples: DataFrame, gamma: float, epsilon: float, c: float = 1.0, landmarks: int = LANDMARKS,
                gap: float = GAP, num_features: int = NUM_FEATURES, key: str = "seq") -> dict[int, KernelModel]:
    """Fit one regression for each ``model`` of (model, key, label, indices, values); see the module docstring.

    A model with fewer rows than ``landmarks`` uses them all.  Raises an error if the gap doesn't close.
    ``examples`` are read once for each pass, so they should be stored.
    """
    examples = examples.select("model", key, "label", F.col("indices").cast("array<int>").alias("indices"), "values")
    context = examples.sparkSession.sparkContext
    models = _unfitted(examples, gamma, landmarks, num_features, key)
    width = max((len(model.landmarks) for model in models.values()), default=0)
    turns = {}
    for m, model in models.items():
        squares = (model.landmarks ** 2).sum(axis=1)
        inner = np.exp(-gamma * np.maximum(squares[:, None] + squares - 2 * model.landmarks @ model.landmarks.T, 0))
        values, vectors = np.linalg.eigh(inner)
        kept = values > max(values.max(), 1e-12) * 1e-8
        turns[m] = np.zeros((len(inner), width))
        turns[m][:, :kept.sum()] = vectors[:, kept] / np.sqrt(values[kept])
    shared = context.broadcast((models, turns))

    def features_of(m: int, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        model, turn = (part[m] for part in shared.value)
        return (batch["label"].to_numpy() - model.ymin) / ((model.ymax - model.ymin) or 1.0), model.kernel_rows(batch) @ turn

    rows = examples.drop(key)
    states = {m: _State(np.zeros(width + 1), np.zeros(width + 1)) for m in models}
    for _ in range(_MAX_PASSES):
        active = {m: state for m, state in states.items() if not state.done}
        if not active:
            break
        found = (rows.where(F.col("model").isin(list(active))).mapInArrow(_sums(active, features_of, epsilon, c), "model int, sums binary")
                 .repartition(len(active), "model").mapInArrow(_add_up, "model int, sums binary").collect())
        for r in found:
            _advance(states[r["model"]], np.frombuffer(r["sums"]), gap)
    else:
        raise RuntimeError(f"kernel regression didn't settle: gaps {[round(s.gap, 5) for s in states.values()]}")
    shared.unpersist()
    for m, state in states.items():
        models[m].coef, models[m].intercept, models[m].gap = turns[m] @ state.at[:-1], float(state.at[-1]), float(state.gap)
    return models


def fit_kernel(examples: DataFrame, gamma: float, epsilon: float, **settings) -> KernelModel:
    """Fit a single regression on (seq, label, indices, values)."""
    return fit_kernels(examples.withColumn("model", F.lit(0)), gamma, epsilon, **settings)[0]


def predict_kernels(vectors: DataFrame, models: dict[int, KernelModel], keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """``keep`` columns and each row's prediction by its ``model``, in label units (not clipped)."""
    rows = vectors.select("model", F.struct(*keep).alias("kept"), F.col("indices").cast("array<int>").alias("indices"), "values")
    shared = vectors.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for m, batch in _by_model(batches):
            model = shared.value[m]
            scaled = model.intercept + model.kernel_rows(batch) @ model.coef
            yield pa.RecordBatch.from_arrays([batch["kept"], pa.array(model.ymin + (model.ymax - model.ymin) * scaled)],
                                             ["kept", "prediction"])

    return rows.mapInArrow(score, f"kept {rows.schema['kept'].dataType.simpleString()}, prediction double").select("kept.*", "prediction")


def predict_kernel(vectors: DataFrame, model: KernelModel, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """``keep`` columns and the prediction of a single model."""
    return predict_kernels(vectors.withColumn("model", F.lit(0)), {0: model}, keep)


def model_table(spark, model: KernelModel) -> DataFrame:
    """One row per landmark: landmark, coef, intercept, gamma, gap, and its nonzero scaled coordinates."""
    rows = []
    for j, point in enumerate(model.landmarks):
        used = np.flatnonzero(point)
        rows.append((j, float(model.coef[j]), float(model.intercept), float(model.gamma), float(model.gap),
                     model.columns[used].tolist(), point[used].tolist()))
    return spark.createDataFrame(rows, "landmark int, coef double, intercept double, gamma double, gap double, "
                                       "indices array<int>, values array<double>")
