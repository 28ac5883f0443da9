"""Least squares with an L2 or L1 penalty by full-batch gradient descent.

For step t = 1, 2, ... (at most ``iterations``): e = step / sqrt(t),
g = X^T (X w - y) / N over all N examples, then

    L2: w' = (1 - e * penalty) * w - e * g
    L1: w' = soft_threshold(w - e * g, e * penalty)

from zero weights with no intercept, stopping from t = 2 on once
||w' - w|| < tol * max(||w'||, 1).  Examples are optionally scaled to unit
length first.

Many models are fitted at once: every example carries a dense ``group`` id
(for example a cross-validation fold) and every learner is fitted on every
group.  X^T X and X^T y are added up in one pass over the rows (see ``products``),
after which a step needs no rows.  Where there are too many buckets or groups for that, each
step is one Spark job: tasks compute partial gradients of all
active models with NumPy over Arrow batches, other tasks add up the partial sums
of a model, and only one weight-sized vector per model reaches the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.config import NUM_FEATURES
from tickertone.functions.vectors import unit_length
from tickertone.operators.products import MAX_TERMS, Entries, Space, fit_from_products
from tickertone.session import cut_lineage


@dataclass(frozen=True)
class Descent:
    """Hyper-parameters of one gradient-descent learner."""

    name: str
    step: float
    penalty: float = 0.01
    kind: str = "l2"
    iterations: int = 1000
    tol: float = 0.001
    unit_length: bool = True


LINEAR = Descent("linear", 0.75, 0.01, "l2")
RIDGE = Descent("ridge", 0.7, 0.01, "l2")
LASSO = Descent("lasso", 0.7, 0.01, "l1")


@dataclass
class Fitted:
    """Weights (learners x groups x buckets) and steps taken per learner and group."""

    learners: list
    weights: np.ndarray
    steps: np.ndarray


def _pack_fn():
    """Stack each Arrow batch of examples into one block of raw buffers."""
    def pack(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            idx_arr = batch.column("indices")
            lengths = np.diff(idx_arr.offsets.to_numpy()).astype(np.int32)
            cols = idx_arr.values.to_numpy(zero_copy_only=False).astype(np.int32)
            vals = batch.column("values").values.to_numpy(zero_copy_only=False).astype(np.float64)
            grp = batch.column("group").to_numpy(zero_copy_only=False).astype(np.int32)
            label = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([a.tobytes()], pa.binary()) for a in (grp, label, lengths, cols, vals)],
                names=["grp", "label", "lengths", "cols", "vals"])
    return pack


def _gradient_fn(weights_bc, active_bc, n_features: int):
    def partial(blocks):
        w = weights_bc.value
        active = active_bc.value
        n_learners, n_groups, _ = w.shape
        grad = np.zeros((n_learners, n_groups, n_features))
        seen = np.zeros(n_groups, dtype=bool)
        for block in blocks:
            for b in range(block.num_rows):
                grp = np.frombuffer(block.column("grp")[b].as_py(), np.int32).astype(np.int64)
                label = np.frombuffer(block.column("label")[b].as_py(), np.float64)
                lengths = np.frombuffer(block.column("lengths")[b].as_py(), np.int32)
                cols = np.frombuffer(block.column("cols")[b].as_py(), np.int32).astype(np.int64)
                vals = np.frombuffer(block.column("vals")[b].as_py(), np.float64)
                n = grp.size
                seen[np.unique(grp)] = True
                rows = np.repeat(np.arange(n), lengths)
                row_grp = grp[rows]
                flat = row_grp * n_features + cols
                for li in range(n_learners):
                    if not active[li].any():
                        continue
                    pred = np.bincount(rows, weights=vals * w[li].reshape(-1)[flat], minlength=n)
                    resid = pred - label
                    grad[li] += np.bincount(flat, weights=vals * resid[rows],
                                            minlength=n_groups * n_features).reshape(n_groups, n_features)
        found = np.argwhere(active & seen)
        yield gradient_batch(found, [grad[li, gi] for li, gi in found])
    return partial


def gradient_batch(models: np.ndarray, grads: list[np.ndarray]) -> pa.RecordBatch:
    models = np.asarray(models, np.int32).reshape(-1, 2)
    return pa.RecordBatch.from_arrays(
        [pa.array(models[:, 0]), pa.array(models[:, 1]), pa.array([g.tobytes() for g in grads], pa.binary())],
        names=["learner", "grp", "g"])


def _sum_gradients(batches):
    """Add up the partial gradients of every model that a task receives."""
    totals: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for li, gi, g in zip(*(batch.column(c).to_pylist() for c in ("learner", "grp", "g"))):
            part = np.frombuffer(g, np.float64)
            totals[li, gi] = totals[li, gi] + part if (li, gi) in totals else part
    if totals:
        yield gradient_batch(list(totals), list(totals.values()))


def prepare_examples(examples: DataFrame, scale: bool) -> DataFrame:
    """group, label, indices, values (unit length when ``scale``)."""
    values = unit_length(F.col("values")) if scale else F.col("values")
    return examples.select(F.col("group").cast("int"), F.col("label").cast("double"),
                           F.col("indices").cast("array<int>"), values.alias("values"))


def descend(learners: list[Descent], n_rows: np.ndarray, width: int, gradients) -> Fitted:
    """Advance every learner on every group until it settles.

    ``n_rows`` counts each group's examples.  ``gradients(weights, active)`` returns the
    gradient sums of the active models, keyed by (learner, group); a missing one is zero.
    """
    w = np.zeros((len(learners), len(n_rows), width))
    steps = np.zeros((len(learners), len(n_rows)), dtype=np.int64)
    active = np.tile(n_rows > 0, (len(learners), 1))
    for t in range(1, max(lr.iterations for lr in learners) + 1):
        for li, lr in enumerate(learners):
            if t > lr.iterations:
                active[li] = False
        if not active.any():
            break
        grads = gradients(w, active)
        for li, lr in enumerate(learners):
            eta = lr.step / np.sqrt(t)
            for gi in np.nonzero(active[li])[0]:
                g = grads.get((li, gi), np.zeros(width)) / n_rows[gi]
                old = w[li, gi].copy()
                if lr.kind == "l1":
                    moved = old - eta * g
                    shrink = eta * lr.penalty
                    new = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0.0)
                else:
                    new = (1.0 - eta * lr.penalty) * old - eta * g
                if not np.all(np.isfinite(new)):
                    raise FloatingPointError(
                        f"{lr.name}: non-finite weight at step {t}; scale examples to unit length")
                w[li, gi] = new
                steps[li, gi] = t
                if t >= 2 and np.linalg.norm(new - old) < lr.tol * max(np.linalg.norm(new), 1.0):
                    active[li, gi] = False
    return Fitted(list(learners), w, steps)


def descend_from_products(data: DataFrame, entries, n_terms: int, space, learners: list[Descent], n_rows: np.ndarray,
                          width: int) -> Fitted:
    """As ``descend``, with each model's sums of products in place of its rows (see ``products``)."""

    def fit(model: int, matrix: np.ndarray, right: np.ndarray) -> list[tuple[np.ndarray, int]]:
        def gradients(w: np.ndarray, active: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
            return {(li, 0): matrix @ w[li, 0] - right for li in np.flatnonzero(active[:, 0])}

        found = []
        for learner in learners:
            try:
                one = descend([learner], n_rows[[model]], len(right), gradients)
                found.append((one.weights[0, 0], int(one.steps[0, 0])))
            except FloatingPointError:
                found.append((np.full(len(right), np.nan), 0))
        return found

    # Models whose rows hold no term at all keep zero weights.
    fitted = descend(learners, n_rows, width, lambda w, active: {})
    for model, learner, steps, buckets, weights in fit_from_products(data, entries, n_terms, len(n_rows), space, fit):
        if not np.all(np.isfinite(weights)):
            raise FloatingPointError(f"{learners[learner].name}: non-finite weight; scale examples to unit length")
        fitted.weights[learner, model, buckets], fitted.steps[learner, model] = weights, steps
    return fitted


def _block_sizes(batches):
    """Rows of each group in a block, and how many entries they have."""
    for batch in batches:
        for block in batch.to_pylist():
            grp, lengths = np.frombuffer(block["grp"], np.int32), np.frombuffer(block["lengths"], np.int32)
            found, group = np.unique(grp, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.bincount(group), pa.int64()),
                 pa.array(np.bincount(group, lengths).astype(np.int64))], names=["grp", "n", "work"])


def _buckets_in_use(batches):
    seen = np.zeros(0, np.int32)
    for batch in batches:
        for cols in batch.column("cols"):
            seen = np.union1d(seen, np.frombuffer(cols.as_py(), np.int32))
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32())], names=["bucket"])


def _packed_entries(buckets: np.ndarray):
    def entries(batches, models):
        for batch in batches:
            for block in batch.to_pylist():
                label, lengths = np.frombuffer(block["label"], np.float64), np.frombuffer(block["lengths"], np.int32)
                yield Entries(np.repeat(np.arange(len(label)), lengths),
                              np.searchsorted(buckets, np.frombuffer(block["cols"], np.int32)),
                              np.frombuffer(block["vals"], np.float64), label, np.ones((len(label), 1)))
    return entries


def shared_scaling(learners: list[Descent]) -> bool:
    """Whether the learners want unit-length examples; they must agree."""
    scale = {lr.unit_length for lr in learners}
    if len(scale) != 1:
        raise ValueError("learners fitted together must share unit_length")
    return scale.pop()


# Partial sums of a model that the Spark driver adds up itself; more go through another stage.
DIRECT_SUMS = 32
# Multiplications that one task should have per step, so that small tables don't pay for many tasks.
TASK_WORK = 4_000_000


def sized_for_steps(data: DataFrame, work: int) -> DataFrame:
    """Stored examples in as many partitions as ``work`` (multiplications in a step) is worth, never more than now."""
    return data.coalesce(1 + work // TASK_WORK)


def summed_gradients(data: DataFrame, n_parts: int, partial, n_models: int) -> dict[tuple[int, int], np.ndarray]:
    """Run ``partial`` over the stored examples and add up what its tasks return for each model."""
    schema = "learner int, grp int, g binary"
    found = data.mapInArrow(partial, schema)
    if n_parts > DIRECT_SUMS:
        # One task adds up a handful of models.
        found = found.repartition(1 + n_models // 8, "learner", "grp").mapInArrow(_sum_gradients, schema)
    totals: dict[tuple[int, int], np.ndarray] = {}
    for row in found.collect():
        key, part = (row["learner"], row["grp"]), np.frombuffer(row["g"], np.float64)
        totals[key] = totals[key] + part if key in totals else part
    return totals


def fit_descent(examples: DataFrame, learners: list[Descent], n_groups: int,
                num_features: int = NUM_FEATURES) -> Fitted:
    """Fit every learner on every group of ``examples`` (group, label, indices, values).

    All learners must share the ``unit_length`` setting.  Raises on any
    non-finite weight.
    """
    spark = examples.sparkSession
    prepared = prepare_examples(examples, shared_scaling(learners))
    # The packed blocks are written to the shared checkpoint folder: every
    # step then plans against a bare scan and a lost executor's blocks are
    # re-read, not recomputed.
    data = cut_lineage(prepared.mapInArrow(
        _pack_fn(), "grp binary, label binary, lengths binary, cols binary, vals binary"))
    # Counted in the blocks, so that the vectors are made once.
    sizes = data.mapInArrow(_block_sizes, "grp int, n bigint, work bigint").groupBy("grp").agg(
        F.sum("n").alias("n"), F.sum("work").alias("work")).collect()
    counts = {r["grp"]: r["n"] for r in sizes}
    n_rows = np.array([counts.get(g, 0) for g in range(n_groups)], dtype=np.float64)
    if n_groups == 1 and set(counts) <= {0}:
        used = data.mapInArrow(_buckets_in_use, "bucket int").distinct().collect()
        buckets = np.array(sorted(r["bucket"] for r in used), np.int64)
        if len(buckets) <= MAX_TERMS:
            space = Space(np.ones(len(buckets), bool), buckets, np.ones(num_features))
            return descend_from_products(data, _packed_entries(buckets), len(buckets), lambda model: space, learners, n_rows,
                                         num_features)
    data = sized_for_steps(data, len(learners) * sum(r["work"] for r in sizes))
    n_parts = data.rdd.getNumPartitions()

    def gradients(w: np.ndarray, active: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        w_bc = spark.sparkContext.broadcast(w)
        a_bc = spark.sparkContext.broadcast(active.copy())
        found = summed_gradients(data, n_parts, _gradient_fn(w_bc, a_bc, num_features), int(active.sum()))
        w_bc.unpersist()
        a_bc.unpersist()
        return found

    return descend(learners, n_rows, num_features, gradients)


def weights_table(spark, fitted: Fitted, learner: int = 0, group: int = 0) -> DataFrame:
    """bucket, weight, steps of one fitted model."""
    w = fitted.weights[learner, group]
    steps = int(fitted.steps[learner, group])
    table = pa.table({"bucket": pa.array(np.arange(w.size), pa.int32()), "weight": pa.array(w, pa.float64()),
                      "steps": pa.array(np.full(w.size, steps), pa.int32())})
    return spark.createDataFrame(table.to_pandas())


def _predict_fn(weights_bc, keep: list[str], group_col: str | None):
    def score(batches):
        w = weights_bc.value
        for batch in batches:
            n = batch.num_rows
            idx_arr = batch.column("indices")
            lengths = np.diff(idx_arr.offsets.to_numpy())
            cols = idx_arr.values.to_numpy(zero_copy_only=False).astype(np.int64)
            vals = batch.column("values").values.to_numpy(zero_copy_only=False).astype(np.float64)
            rows = np.repeat(np.arange(n), lengths)
            if group_col:
                grp = batch.column(group_col).to_numpy(zero_copy_only=False).astype(np.int64)
                coef = w[grp[rows], cols]
            else:
                coef = w[0, cols]
            pred = np.bincount(rows, weights=vals * coef, minlength=n) if n else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(pred, pa.float64())], names=keep + ["prediction"])
    return score


def predict(vectors: DataFrame, fitted: Fitted, learner: int = 0, group_col: str | None = None,
            keep: list[str] | None = None, scale: bool = True) -> DataFrame:
    """``keep`` columns and ``prediction`` = weights . vector (unit length when ``scale``).

    With ``group_col`` each row is scored by the model of its group.  The
    weights are broadcast once; rows are scored in Arrow batches.
    """
    keep = list(keep or ["seq"])
    values = unit_length(F.col("values")) if scale else F.col("values")
    extra = [group_col] if group_col and group_col not in keep else []
    rows = vectors.select(*keep, *extra, F.col("indices").cast("array<int>").alias("indices"),
                          values.alias("values"))
    w_bc = vectors.sparkSession.sparkContext.broadcast(fitted.weights[learner])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in keep)
    return rows.mapInArrow(_predict_fn(w_bc, keep, group_col), f"{schema}, prediction double")
