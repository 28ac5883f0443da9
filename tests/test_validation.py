import numpy as np
import pytest

from tickertone.operators.descent import Descent
from tickertone.operators.foldfit import fold_predictions
from tickertone.operators.folds import contiguous_folds, fold_selection, row_index, with_folds

STEPS = 4


def string_bucket(term, width):
    h = 0
    for c in term:
        h = (31 * h + ord(c)) & 0xFFFFFFFF
    return (h - (1 << 32) if h >> 31 else h) % width


def expected_predictions(rows, selected, k, families, kind, width):
    """Each fold by itself, with dense vectors."""
    size, out = len(rows) // k, {}
    for fold in range(k):
        terms = {(f, t) for n, f, t in selected if n == fold and f in families}
        test = [i for i in range(len(rows)) if i // size == fold]
        train = [i for i in range(len(rows)) if i // size != fold]
        parts = []
        for part in (train, test):
            x = np.zeros((len(part), width))
            for place, i in enumerate(part):
                for family, words in (("lemmas", rows[i][1]), ("frames", rows[i][2])):
                    for word in words:
                        if (family, word) in terms:
                            x[place, string_bucket(word, width)] += 1
            x *= np.log((len(part) + 1) / ((x > 0).sum(axis=0) + 1))
            length = np.linalg.norm(x, axis=1, keepdims=True)
            parts.append(x / np.where(length > 0, length, 1))
        y, w = np.array([rows[i][3] for i in train]), np.zeros(width)
        for t in range(1, STEPS + 1):
            e = 0.7 / np.sqrt(t)
            slope = parts[0].T @ (parts[0] @ w - y) / len(y)
            moved = w - e * slope
            w = (np.sign(moved) * np.maximum(abs(moved) - e * 0.01, 0) if kind == "l1" else moved - e * 0.01 * w)
        out |= {(fold, rows[i][3]): p for i, p in zip(test, parts[1] @ w)}
    return out


@pytest.mark.parametrize("kind", ["l1", "l2"])
def test_all_folds_at_once_equal_each_fold_by_itself(spark, kind):
    rng = np.random.default_rng(3)
    words, frames = [f"w{i}" for i in range(12)], [f"F{i}" for i in range(5)]
    rows = [(i, [str(w) for w in rng.choice(words, rng.integers(0, 6))], [str(f) for f in rng.choice(frames, 2)],
             (int(rng.integers(-9, 10)) * 100 + i) / 1000) for i in range(31)]
    empty = [[] for _ in rows]
    df = spark.createDataFrame(
        [(i, a, e, e, e, b, y) for (i, a, b, y), e in zip(rows, empty)],
        "seq long, lemmas array<string>, bigrams array<string>, trigrams array<string>, bnsynsets array<string>, "
        "frames array<string>, sentiment_score double")
    k, width = 3, 7
    folded = with_folds(df, k)
    selected = fold_selection(folded, k, {"lemmas": 8, "frames": 3})
    combinations = [{"lemmas", "frames"}, {"frames"}]
    got = fold_predictions(folded, selected, [Descent(kind, 0.7, 0.01, kind, STEPS, 0.0)], k, combinations, width).collect()
    chosen = [(r["fold"], r["family"], r["term"]) for r in selected.collect()]
    assert len(got) == 2 * 30
    for c, families in enumerate(combinations):
        wanted = expected_predictions(rows, chosen, k, families, kind, width)
        found = {(r["fold"], r["gold"]): r["predicted"] for r in got if r["model"] // k == c}
        assert found == pytest.approx(wanted)


@pytest.mark.parametrize("n", [10, 23, 30])
def test_folds_from_boundaries_equal_folds_from_row_numbers(spark, n):
    df = spark.range(5, 5 + 3 * n, 3).withColumnRenamed("id", "seq")
    by_number = {r["seq"]: r["fold"] for r in contiguous_folds(row_index(df), 10).collect()}
    assert {r["seq"]: r["fold"] for r in with_folds(df, 10).collect()} == by_number
