"""Cross-validation, feature ablation and learner comparison.

Descent learners share one stored copy of the rows for all folds and family combinations
(see ``operators.foldfit``); the forest and kernel learners fit all folds of a combination together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.config import DEFAULT_BUDGETS, FAMILIES, NUM_FEATURES
from tickertone.operators.evaluation import cosine_aggregates, fold_scores, weighted_columns
from tickertone.operators.foldfit import fold_predictions
from tickertone.operators.folds import fold_selection, fold_vectors, with_folds
from tickertone.operators.kernel import MICROBLOG, fit_kernels, predict_kernels
from tickertone.plans.modeling import DESCENT_LEARNERS, LEARNERS, fit_and_predict_models
from tickertone.session import cut_lineage

LEXICAL = ("lemmas", "bigrams", "trigrams")


def combination_budgets(combination: int, budgets: dict | None = None) -> dict:
    """Budgets of family combination 0..6.

    Its three bits, high to low, switch the lexical families, senses and
    frames; a zero bit means the group is on (0 = everything, 6 = frames only).
    """
    if not 0 <= combination <= 6:
        raise ValueError("combination must be in 0..6")
    base = dict(DEFAULT_BUDGETS if budgets is None else budgets)
    lexical_on = not combination & 4
    synsets_on = not combination & 2
    frames_on = not combination & 1
    for f in LEXICAL:
        base[f] = base[f] if lexical_on else 0
    base["bnsynsets"] = base["bnsynsets"] if synsets_on else 0
    base["frames"] = base["frames"] if frames_on else 0
    return base


def feature_combinations() -> list[dict]:
    """Budgets of the seven combinations, in order."""
    return [combination_budgets(c) for c in range(7)]


def fold_examples(prepared: DataFrame, k: int = 10, budgets: dict | None = None,
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """vfold, part, seq, label, indices, values for every fold of a prepared labelled table."""
    f = with_folds(prepared, k)
    selected = fold_selection(f, k, budgets)
    return fold_vectors(f, selected, k, FAMILIES, num_features)


# Vectors, counted once for each fold, up to which several family combinations are fitted together.
# Small tables need fewer Spark jobs that way; large ones would only take more room.
VECTORS_AT_ONCE = 1_000_000


def model_vectors(rows: DataFrame, selected: DataFrame, k: int, families: list[list[str]]) -> tuple[DataFrame, DataFrame]:
    """Training and test vectors of all folds for each list of families: list i without fold f is model i * k + f."""
    parts = [fold_vectors(rows, selected.where(F.col("family").isin(own)), k)
             .select((F.col("vfold") + i * k).cast("int").alias("model"), "*") for i, own in enumerate(families)]
    vectors = cut_lineage(reduce(DataFrame.unionByName, parts))
    return vectors.where("part = 'train'"), vectors.where("part = 'test'")


def held_out_predictions(prepared: DataFrame, learners: tuple[str, ...], k: int = 10, combinations: tuple[int, ...] = (0,),
                     budgets: dict | None = None, kernel: dict = MICROBLOG) -> DataFrame:
    """learner, combination, fold, gold, predicted for every test row of every fold.

    Terms are ranked once per fold; a combination only switches families off.
    """
    rows = with_folds(prepared, k)
    selected = cut_lineage(fold_selection(rows, k, budgets))
    families = {c: [f for f, budget in combination_budgets(c, budgets).items() if budget > 0] for c in combinations}
    found = []
    linear = [DESCENT_LEARNERS[name] for name in learners if name in DESCENT_LEARNERS]
    if linear:
        names = F.array(*[F.lit(lr.name) for lr in linear])
        numbers = F.array(*map(F.lit, combinations))
        found.append(fold_predictions(rows, selected, linear, k, [set(families[c]) for c in combinations]).select(
            F.element_at(names, F.col("learner") + 1).alias("learner"),
            F.element_at(numbers, F.floor(F.col("model") / k).cast("int") + 1).alias("combination"),
            "fold", "gold", "predicted"))
    others = [name for name in learners if name not in DESCENT_LEARNERS]
    together = max(1, VECTORS_AT_ONCE // (k * rows.count())) if others else 1
    for first in range(0, len(combinations) if others else 0, together):
        some = combinations[first:first + together]
        train, test = model_vectors(rows, selected, k, [families[c] for c in some])
        number = F.array(*map(F.lit, some))[F.floor(F.col("model") / k).cast("int")]
        for name in others:
            found.append(cut_lineage(fit_and_predict_models(name, train, test, ("model", "label"), kernel).select(
                F.lit(name).alias("learner"), number.alias("combination"), (F.col("model") % k).alias("fold"),
                F.col("label").alias("gold"), F.col("prediction").alias("predicted"))))
    return reduce(DataFrame.unionByName, found)


def cross_validate(prepared: DataFrame, learner: str = "linear", k: int = 10, budgets: dict | None = None,
                   kernel: dict = MICROBLOG) -> DataFrame:
    """Cross-validated weighted cosine of one of ``LEARNERS``: fold, test_rows, score (fold -1 is the mean)."""
    return fold_scores(held_out_predictions(prepared, (learner,), k, budgets=budgets, kernel=kernel), k)


def landmark_sensitivity(prepared: DataFrame, landmarks: tuple[int, ...], k: int = 10, kernel: dict = MICROBLOG) -> DataFrame:
    """landmarks, fold, test_rows, score of kernel regression for growing numbers of landmarks."""
    rows = with_folds(prepared, k)
    train, test = model_vectors(rows, cut_lineage(fold_selection(rows, k)), k, [list(FAMILIES)])
    scores = []
    for count in landmarks:
        predicted = predict_kernels(test, fit_kernels(train, **kernel, landmarks=count), ("model", "label"))
        scores.append(fold_scores(predicted.select(
            F.col("model").alias("fold"), F.col("label").alias("gold"), F.col("prediction").alias("predicted")), k)
            .select(F.lit(count).alias("landmarks"), "*"))
    return reduce(DataFrame.unionByName, scores)


def constant_baseline(loaded: DataFrame, k: int = 10) -> DataFrame:
    """Cross-validated weighted cosine of predicting +1 for every test row (one row: score)."""
    f = with_folds(loaded.select("seq", "sentiment_score"), k)
    aligned = f.where(F.col("fold") >= 0).select(
        "fold", F.col("sentiment_score").alias("gold"), F.lit(1.0).alias("predicted"))
    return fold_scores(aligned, k).where(F.col("fold") == -1).select("score")


def compare_learners(prepared: DataFrame, learners: tuple[str, ...] = LEARNERS, k: int = 10,
                     combinations: tuple[int, ...] = tuple(range(7)), kernel: dict = MICROBLOG) -> DataFrame:
    """learner, combination, score: the mean fold score of every learner on every combination."""
    per_fold = (held_out_predictions(prepared, learners, k, combinations, kernel=kernel)
                .groupBy("learner", "combination", "fold").agg(*cosine_aggregates())
                .select("learner", "combination", *weighted_columns()))
    return per_fold.groupBy("learner", "combination").agg(
        F.when(F.count("score") == k, F.sum("score") / k).alias("score"))


def feature_ablation(prepared: DataFrame, learner: str = "linear", k: int = 10) -> DataFrame:
    """combination, score of one learner over the seven family combinations."""
    return compare_learners(prepared, (learner,), k).select("combination", "score")
