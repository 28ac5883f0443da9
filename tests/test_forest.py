"""Sparse regression trees and forests against plain versions on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickertone.operators import forest
from tickertone.operators.trees import SIDE_CODES, TreeRules, bootstrap, grow_tree, offered


VALUES = (-2, 0, 1.5, 3, 4.5)
# Halfway between values.  Of splits that part the rows alike, the one farthest from zero counts.
EDGES = (-1, 3.75, 2.25, 0.75)


def plain_tree(rules, tree, matrix, label, drawn, node=1):
    """Grow a tree on dense values by trying every split; returns a function of one row."""
    mean = np.average(label, weights=drawn)
    best = (1e-9, None)
    if node.bit_length() - 1 < rules.max_depth:
        for feature in range(matrix.shape[1]):
            if not offered(rules, tree, np.array([node]), np.array([2 * feature * SIDE_CODES]))[0]:
                continue
            for edge in EDGES:
                left = matrix[:, feature] <= edge
                if left.any() and (~left).any():
                    gain = np.sum(drawn * (label - mean) ** 2)
                    for side in (left, ~left):
                        gain -= np.sum(drawn[side] * (label[side] - np.average(label[side], weights=drawn[side])) ** 2)
                    if gain > best[0] + 1e-10:
                        best = gain, (feature, edge)
    if best[1] is None:
        return lambda row: mean
    feature, edge = best[1]
    left = matrix[:, feature] <= edge
    # The side away from zero is the far child.
    children = {is_left: plain_tree(rules, tree, matrix[side], label[side], drawn[side], 2 * node + int(is_left == (edge < 0)))
                for is_left, side in ((True, left), (False, ~left))}
    return lambda row: children[row[feature] <= edge](row)


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(0)
    matrix = rng.choice([0, 0, 0, *VALUES], (160, 7))
    return matrix, np.round(matrix[:, 0] * 0.1 - (matrix[:, 1] > 0) * matrix[:, 2] * 0.2 + rng.standard_normal(160) * 0.1, 4)


@pytest.fixture(scope="module")
def table(spark, data):
    rows = [(m, i, float(y), [int(j) for j in np.flatnonzero(x)], [float(v) for v in x[x != 0]])
            for i, (x, y) in enumerate(zip(*data)) for m in (0, 3)]
    return spark.createDataFrame(rows, "model int, seq bigint, label double, indices array<int>, values array<double>")


@pytest.mark.parametrize("share, depth", [(1.0, 4), (0.5, 6)])
def test_forest_equals_trees_that_try_every_split(data, table, share, depth):
    matrix, label = data
    train, test = table.where("seq % 4 > 0"), table.where("seq % 4 = 0 and model = 3")
    found = forest.predict_forests(train, test, trees=3, max_depth=depth, feature_share=share, num_features=7).collect()
    rules, rows = TreeRules(42, depth, share), np.flatnonzero(np.arange(160) % 4 > 0)
    trees = []
    for tree in range(3):
        drawn = bootstrap(rules, tree, rows)
        trees.append(plain_tree(rules, tree, matrix[rows][drawn > 0], label[rows][drawn > 0], drawn[drawn > 0]))
    assert len(found) == 40
    for r in found:
        assert r.model == 3 and r.prediction == pytest.approx(np.mean([t(matrix[r.seq]) for t in trees]), abs=1e-9)


def test_trees_are_the_same_wherever_they_grow(table):
    train, test = table.where("seq % 4 > 0"), table.where("seq % 4 = 0")
    alone, together = ({(r.model, r.seq): r.prediction for r in forest.predict_forests(
        train, test, trees=4, num_features=7, local_entries=size).collect()} for size in (10_000, 60))
    assert alone.keys() == together.keys() and alone == pytest.approx(together, abs=1e-9)
    shares = [{(r["model"], r["index"]): r.importance for r in forest.forest_importance(
        train, trees=4, num_features=7, local_entries=size).collect()} for size in (10_000, 60)]
    assert shares[0] == pytest.approx(shares[1], abs=1e-9)
    assert sum(v for (m, _), v in shares[0].items() if m == 0) == pytest.approx(1)


def test_constant_labels_and_models_without_rows(table):
    train = table.where("model = 0").withColumn("label", F.lit(0.25))
    found = forest.predict_forests(train, table, ("seq", "label"), trees=2, num_features=7).collect()
    assert {(r.model, r.prediction) for r in found} == {(0, 0.25), (3, None)}
    assert forest.forest_importance(train, trees=2, num_features=7).count() == 0


def test_a_drawn_sample_is_as_large_as_the_table():
    drawn = bootstrap(TreeRules(), 1, np.arange(100_000))
    assert drawn.mean() == pytest.approx(1, abs=0.02) and (drawn == 0).mean() == pytest.approx(np.exp(-1), abs=0.01)


def test_rows_without_entries_stay_on_the_near_side():
    tree = grow_tree(TreeRules(feature_share=1), 0, 1, np.zeros(0, int), np.zeros(0, int), np.arange(9), np.arange(9.0))
    assert len(tree.value) == 1 and (tree.predict(2, np.zeros(0, int), np.zeros(0, int)) == tree.value[0]).all()
