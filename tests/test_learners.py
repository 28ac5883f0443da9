import numpy as np
import pytest
from pyspark.sql import functions as F

from tickertone.operators import products
from tickertone.operators.descent import Descent, fit_descent
from tickertone.plans.modeling import LEARNERS, fit_and_predict_vectors


@pytest.fixture(scope="module")
def vectors(spark):
    """Bucket 3 goes with good labels, bucket 8 with bad ones."""
    rows = [(i, 0.8 if i % 2 else -0.8, [3 if i % 2 else 8], [1.0], [3 if i % 2 else 8]) for i in range(40)]
    return spark.createDataFrame(
        rows, "seq long, label double, indices array<int>, values array<double>, buckets array<int>").cache()


@pytest.mark.parametrize("learner", LEARNERS)
def test_every_learner_tells_good_from_bad(vectors, learner):
    found = fit_and_predict_vectors(learner, vectors, vectors, ("seq", "label")).collect()
    assert len(found) == 40
    assert all((r["prediction"] > 0) == (r["label"] > 0) for r in found)


def test_unknown_learner_is_refused(vectors):
    with pytest.raises(ValueError):
        fit_and_predict_vectors("oracle", vectors, vectors)


def test_steps_of_a_descent_need_no_jobs_of_their_own(spark, vectors):
    context = spark.sparkContext
    context.setJobGroup("long-descent", "many small steps")
    fitted = fit_descent(vectors.withColumn("group", F.lit(0)), [Descent("slow", 0.01, iterations=60, tol=0.0)], 1, 10)
    context.setJobGroup("others", "")
    assert fitted.steps[0, 0] == 60
    assert len(context.statusTracker().getJobIdsForGroup("long-descent")) < 30


def test_sums_of_products_equal_a_plain_matrix():
    rng = np.random.default_rng(4)
    counts, label = rng.integers(0, 3, (20, 9)).astype(float), rng.normal(size=20)
    scale = rng.integers(0, 3, (20, 2)) / 2
    row, term = np.nonzero(counts)
    entries = products.Entries(row, term, counts[row, term], label, scale)
    used, bucket, factor = np.arange(9) != 4, np.arange(9) // 2, rng.normal(size=5)
    cells = products.Cells.of([entries], 9)
    total = np.zeros((2, cells.n_sums))
    products.add_products(total, cells, entries)
    for model, sums in enumerate(total):
        own = (counts * used) @ (np.arange(5) == bucket[:, None]) * factor * scale[:, [model]]
        buckets, matrix, right = products.model_matrix(sums, cells, products.Space(used, bucket, factor))
        assert buckets.tolist() == [0, 1, 2, 3, 4][:len(buckets)]
        assert matrix == pytest.approx((own.T @ own)[np.ix_(buckets, buckets)])
        assert right == pytest.approx((own.T @ label)[buckets])


def test_a_fit_takes_as_many_jobs_for_many_partitions_as_for_one(spark):
    from tickertone.plans.modeling import fit_linear
    rows = spark.createDataFrame([(i, (i % 5 - 2) / 2, [i % 7, 7 + i % 3], [1.0, 0.5]) for i in range(80)],
                                 "seq long, label double, indices array<int>, values array<double>")
    context, jobs, weights = spark.sparkContext, [], []
    for n in (1, 4):
        context.setJobGroup(f"fit-{n}", "")
        weights.append(fit_linear(rows.repartition(n)).weights[0, 0])
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"fit-{n}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert weights[0] == pytest.approx(weights[1])
    assert jobs[0] == jobs[1] > 0


def test_kernel_regression_stores_no_kernel_values(spark):
    from tickertone.operators.kernel import fit_kernel
    from tickertone.session import list_names
    rows = spark.createDataFrame([(i, i % 7 / 7, [i % 5, 5 + i % 3], [1.0, 0.5]) for i in range(60)],
                                 "seq long, label double, indices array<int>, values array<double>")
    kept = spark.sparkContext.getCheckpointDir()
    before = list_names(spark, kept)
    assert fit_kernel(rows, 0.1, 0.01, landmarks=8, num_features=8).gap <= 0.01
    assert list_names(spark, kept) == before
