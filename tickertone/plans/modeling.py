"""Vectorise prepared corpora, fit learners and score unlabelled corpora.

Terms are selected on the labelled table; each table is hashed with the
selected vocabulary and weighted by IDF fitted on the table itself (a table's
IDF never sees another table), vectors are scaled to unit length for the
linear learners, and predictions are exported as JSON records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.config import DEFAULT_BUDGETS, FAMILIES, NUM_FEATURES
from tickertone.operators import descent
from tickertone.operators.features import (
    add_buckets, add_term_counts, select_terms, tfidf_fitted_on_self)
from tickertone.operators.forest import predict_forests
from tickertone.operators.kernel import MICROBLOG, fit_kernels, predict_kernels
from tickertone.session import cut_lineage
from tickertone.sources.export import write_predictions_json

DESCENT_LEARNERS = {lr.name: lr for lr in (descent.LINEAR, descent.RIDGE, descent.LASSO)}
LEARNERS = (*DESCENT_LEARNERS, "forest", "svr")


@dataclass
class Vectorised:
    """A table with ``indices`` and ``values`` and the selection it was built with."""

    rows: DataFrame
    selected: DataFrame


def vectorise(df: DataFrame, selected: DataFrame, families=FAMILIES,
              num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``indices``, ``counts`` and ``values`` (TF-IDF, IDF fitted on ``df``)."""
    counted = add_term_counts(add_buckets(df, selected, families, num_features))
    return tfidf_fitted_on_self(counted, num_features)


def examples(df: DataFrame, budgets: dict | None = None, num_features: int = NUM_FEATURES) -> Vectorised:
    """Selected terms of a labelled table and its vectors (seq, label, indices, values)."""
    # Kept, so that tables vectorised with it later don't rank all terms again.
    selected = cut_lineage(select_terms(df, budgets or DEFAULT_BUDGETS))
    rows = vectorise(df, selected, num_features=num_features)
    return Vectorised(rows.select("seq", F.col("sentiment_score").alias("label"), "indices", "values"), selected)


def fit_linear(train: DataFrame, learner: descent.Descent = descent.LINEAR,
               num_features: int = NUM_FEATURES) -> descent.Fitted:
    """Fit one descent learner on (seq, label, indices, values)."""
    return descent.fit_descent(train.withColumn("group", F.lit(0)), [learner], 1, num_features)


def fit_and_predict_models(learner: str, train: DataFrame, test: DataFrame, keep: tuple[str, ...] = ("seq",),
                           kernel: dict = MICROBLOG, seed: int = 42) -> DataFrame:
    """Fit a forest or kernel regression for each ``model`` of ``train`` and predict that model's test rows."""
    if learner == "forest":
        kept = predict_forests(train, test.withColumn("_kept", F.struct(*keep)), ("_kept",), seed)
        return kept.select("_kept.*", "prediction")
    return predict_kernels(test, fit_kernels(train, **kernel), keep)


def fit_and_predict_vectors(learner: str, train: DataFrame, test: DataFrame, keep: tuple[str, ...] = ("seq",),
                            kernel: dict = MICROBLOG, seed: int = 42) -> DataFrame:
    """Fit one of ``LEARNERS`` on vectors and predict others: ``keep`` columns and ``prediction``.

    Both tables have ``seq``, ``indices`` and ``values``; ``train`` has ``label``, too.
    ``kernel`` holds the settings of kernel regression, ``seed`` is the forest's.
    """
    if learner not in LEARNERS:
        raise ValueError(f"learner must be one of {LEARNERS}, not {learner!r}")
    if learner in DESCENT_LEARNERS:
        spec = DESCENT_LEARNERS[learner]
        return descent.predict(test, fit_linear(train, spec), keep=list(keep), scale=spec.unit_length)
    train, test = (rows.withColumn("model", F.lit(0)) for rows in (cut_lineage(train), test))
    return fit_and_predict_models(learner, train, test, keep, kernel, seed)


def fit_predict(train: DataFrame, test: DataFrame, learner: str = "linear", budgets: dict | None = None,
                keep: tuple[str, ...] = ("seq",), kernel: dict = MICROBLOG, seed: int = 42) -> DataFrame:
    """Fit on a prepared labelled table, predict a prepared table (``keep`` columns + prediction)."""
    ex = examples(train, budgets)
    return fit_and_predict_vectors(learner, ex.rows, vectorise(test, ex.selected), keep, kernel, seed)


def score_unlabelled(train: DataFrame, test: DataFrame, output: str, learner: str = "linear", clip: bool = False,
                     with_cashtag: bool = True, budgets: dict | None = None, kernel: dict = MICROBLOG) -> DataFrame:
    """Predict every test row, export id and score as JSON records, return the scored rows."""
    keep = ("seq", "id", "cashtag") if with_cashtag else ("seq", "id")
    scored = fit_predict(train, test, learner, budgets, keep, kernel)
    value = F.col("prediction")
    if clip:
        value = F.least(F.greatest(value, F.lit(-1.0)), F.lit(1.0))
    scored = scored.select(*keep, value.alias("sentiment_score"))
    write_predictions_json(scored, output)
    spark = test.sparkSession
    return spark.read.parquet(f"{output}/scored")


def weights_of(spark: SparkSession, train: DataFrame, learner: descent.Descent,
               unit_length: bool = True, num_features: int = NUM_FEATURES) -> DataFrame:
    """bucket, weight, steps of a descent learner fitted on a labelled table."""
    ex = examples(train, num_features=num_features)
    spec = descent.Descent(learner.name, learner.step, learner.penalty, learner.kind,
                           learner.iterations, learner.tol, unit_length)
    return descent.weights_table(spark, fit_linear(ex.rows, spec, num_features))
