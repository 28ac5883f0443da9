import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickertone.operators import descent
from tickertone.operators.evaluation import cosine_score, weighted_cosine_score

X = [[1, 0, 1], [1, 1, 0], [0, 1, 1], [0, 0, 2]]
Y = [0.8, 0.4, -0.2, -0.6]


def examples(spark, group=0):
    rows = []
    for x, y in zip(X, Y):
        idx = [i for i, v in enumerate(x) if v]
        rows.append((group, y, idx, [float(x[i]) for i in idx]))
    return spark.createDataFrame(rows, "group int, label double, indices array<int>, values array<double>")


@pytest.mark.parametrize("spec,weights,steps", [
    (descent.LINEAR, [0.748357, -0.158636, -0.196923], 61),
    (descent.RIDGE, [0.745251, -0.155687, -0.196879], 65),
    (descent.LASSO, [0.726389, -0.132245, -0.192260], 64),
])
def test_descent_golden_weights(spark, spec, weights, steps):
    raw = descent.Descent(spec.name, spec.step, spec.penalty, spec.kind, unit_length=False)
    fitted = descent.fit_descent(examples(spark), [raw], 1, num_features=3)
    assert np.allclose(fitted.weights[0, 0], weights, atol=1e-6)
    assert fitted.steps[0, 0] == steps


def test_groups_and_learners_fit_independently(spark):
    both = examples(spark, 0).unionByName(examples(spark, 1))
    specs = [descent.Descent(s.name, s.step, s.penalty, s.kind, unit_length=False)
             for s in (descent.LINEAR, descent.LASSO)]
    fitted = descent.fit_descent(both, specs, 2, num_features=3)
    alone = descent.fit_descent(examples(spark), specs[:1], 1, num_features=3)
    assert np.allclose(fitted.weights[0, 0], fitted.weights[0, 1])
    assert np.allclose(fitted.weights[0, 0], alone.weights[0, 0])


def test_non_finite_weights_fail(spark):
    big = spark.createDataFrame([(0, 1.0, [0], [1e200])], "group int, label double, indices array<int>, values array<double>")
    with pytest.raises(FloatingPointError):
        descent.fit_descent(big, [descent.Descent("x", 0.75, unit_length=False)], 1, num_features=1)


def test_prediction_is_weighted_sum(spark):
    raw = descent.Descent("linear", 0.75, unit_length=False)
    fitted = descent.fit_descent(examples(spark), [raw], 1, num_features=3)
    vec = examples(spark).withColumn("seq", F.monotonically_increasing_id())
    preds = [r["prediction"] for r in descent.predict(vec, fitted, scale=False).orderBy("seq").collect()]
    expected = np.array(X, dtype=float) @ fitted.weights[0, 0]
    assert np.allclose(preds, expected)


def aligned(spark, gold, pred):
    rows = [(i, g, p) for i, (g, p) in enumerate(zip(gold, pred))]
    return spark.createDataFrame(rows, "seq long, gold double, predicted double")


def test_metric_golden_values(spark):
    full = weighted_cosine_score(aligned(spark, [0.8, 0.4, -0.6, -0.4], [0.5, 0.1, -0.3, 0.2])).first()
    assert math.isclose(full["score"], 0.752618, abs_tol=1e-6)
    part = weighted_cosine_score(aligned(spark, [0.8, 0.4, -0.6, -0.4], [0.5, 0.1, -0.3, None])).first()
    assert math.isclose(part["cosine"], 0.973035, abs_tol=1e-6)
    assert math.isclose(part["weight"], 0.75)
    assert math.isclose(part["score"], 0.729777, abs_tol=1e-6)


def test_metric_ignores_positive_scaling_and_nulls_zero_vectors(spark):
    a = cosine_score(aligned(spark, [0.8, -0.2], [0.3, 0.1])).first()["cosine"]
    b = cosine_score(aligned(spark, [0.8, -0.2], [3.0, 1.0])).first()["cosine"]
    assert math.isclose(a, b)
    assert cosine_score(aligned(spark, [0.8, -0.2], [0.0, 0.0])).first()["cosine"] is None


def test_kernel_regression_beats_constant_on_planted_signal(spark):
    from tickertone.operators.kernel import fit_kernel, predict_kernel
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        b = int(rng.integers(0, 2))
        rows.append((i, 0.8 if b else -0.6, [b, 2 + int(rng.integers(0, 3))], [1.0, 1.0]))
    df = spark.createDataFrame(rows, "seq long, label double, indices array<int>, values array<double>")
    model = fit_kernel(df, gamma=0.5, epsilon=0.001, landmarks=32, num_features=8)
    preds = {r["seq"]: r["prediction"] for r in predict_kernel(df, model).collect()}
    err = np.mean([abs(preds[i] - y) for i, y, _, _ in rows])
    base = np.mean([abs(y - np.mean([r[1] for r in rows])) for _, y, _, _ in rows])
    assert err < 0.5 * base


def test_kernel_models_of_both_corpora(spark, sf0001):
    from tickertone.operators.kernel import HEADLINE, MICROBLOG
    from tickertone.plans import jobs
    rows = jobs.svr_fit(spark, sf0001).collect()
    assert {(r.corpus, r.gamma) for r in rows} == {("microblog", MICROBLOG["gamma"]), ("headline", HEADLINE["gamma"])}
    assert len({(r.corpus, r.landmark) for r in rows}) == len(rows)
    assert all(any(r.coef for r in rows if r.corpus == c) for c in ("microblog", "headline"))


def exact_dual(kernel, label, epsilon, rounds=400):
    """Kernel regression (C = 1) by exact moves along pairs of dual variables; returns predictions without intercept."""
    alpha = np.zeros(len(label))
    for _ in range(rounds):
        for i in range(len(label)):
            slope = label - kernel @ alpha
            j = int(np.argmax(np.abs(slope - slope[i]))) if np.random.default_rng(_ + i).random() < 0.5 else (i * 7 + _) % len(label)
            curve = kernel[i, i] + kernel[j, j] - 2 * kernel[i, j]
            if i == j or curve < 1e-12:
                continue
            steps = [(slope[i] - slope[j] + epsilon * s) / curve for s in (-2, 0, 2)] + [-alpha[i], alpha[j]]
            low, high = max(-1 - alpha[i], alpha[j] - 1), min(1 - alpha[i], alpha[j] + 1)
            steps = np.clip([0, *steps], low, high)
            gains = [t * (slope[i] - slope[j]) - curve * t * t / 2 - epsilon * (abs(alpha[i] + t) + abs(alpha[j] - t)) for t in steps]
            t = steps[int(np.argmax(gains))]
            alpha[i], alpha[j] = alpha[i] + t, alpha[j] - t
    return kernel @ alpha


def test_kernel_regression_with_all_rows_as_landmarks_is_exact(spark):
    from tickertone.operators.kernel import fit_kernels, predict_kernels
    rng = np.random.default_rng(5)
    points = rng.choice([0.0, 0.5, 1.0], (40, 4))
    label = np.round(points[:, 0] * 0.7 - points[:, 1] * points[:, 2] + rng.standard_normal(40) * 0.1, 3)
    rows = [(m, i, float(y), [0, 1, 2, 3], x.tolist()) for i, (x, y) in enumerate(zip(points, label)) for m in (0, 1) if m or i]
    df = spark.createDataFrame(rows, "model int, seq long, label double, indices array<int>, values array<double>")
    models = fit_kernels(df, gamma=0.8, epsilon=0.01, landmarks=50, gap=1e-5, num_features=4)
    assert all(0 <= model.gap <= 1e-5 for model in models.values())
    found = [r.prediction for r in predict_kernels(df.where("model = 1"), models).orderBy("seq").collect()]
    scaled = (label - label.min()) / (label.max() - label.min())
    kernel = np.exp(-0.8 * ((points[:, None] - points) ** 2).sum(axis=2))
    shape = exact_dual(kernel, scaled, 0.01)
    expected = shape + np.median(scaled - shape)
    assert np.abs((np.array(found) - label.min()) / (label.max() - label.min()) - expected).max() < 0.02


def test_label_and_bucket_ranges(spark):
    from tickertone.operators.kernel import range_scale
    df = spark.createDataFrame([(1, -0.5, [0, 2], [2.0, 3.0]), (2, 0.7, [2], [5.0]), (3, 0.1, [2], [4.0])],
                               "seq long, label double, indices array<int>, values array<double>")
    found = {r.bucket: (r.min, r.max, round(r.factor, 9)) for r in range_scale(df, 4).collect()}
    assert found == {-1: (-0.5, 0.7, round(1 / 1.2, 9)), 0: (0, 2, 0.5), 1: (0, 0, 0), 2: (3, 5, 0.5), 3: (0, 0, 0)}
