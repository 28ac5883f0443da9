"""Cosine-based scores of predictions against gold labels, paired by row key.

cosine = sum(g*p) / (sqrt(sum g^2) * sqrt(sum p^2)) over rows with both a
gold label and a prediction; the weighted score multiplies it by the share
of gold rows that received a prediction.  Each is one aggregation; an
undefined cosine (no pairs, or an all-zero vector) is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def align_predictions(gold: DataFrame, predictions: DataFrame, key: str = "seq") -> DataFrame:
    """key, gold, predicted: every gold row with the prediction of the same key (or null)."""
    return gold.select(key, F.col("sentiment_score").alias("gold")).join(
        predictions.select(key, F.col("prediction").alias("predicted")), key, "left")


def _cosine(gp: Column, gg: Column, pp: Column) -> Column:
    denominator = F.sqrt(gg) * F.sqrt(pp)
    return F.when(denominator > 0, gp / denominator)


def cosine_aggregates(gold: str = "gold", predicted: str = "predicted") -> list[Column]:
    """gold_rows, pairs and the three sums of an aligned table (nulls are unmatched rows)."""
    g, p = F.col(gold), F.col(predicted)
    paired = p.isNotNull()
    return [
        F.count(F.lit(1)).alias("gold_rows"),
        F.count_if(paired).alias("pairs"),
        F.sum(F.when(paired, g * p)).alias("_gp"),
        F.sum(F.when(paired, g * g)).alias("_gg"),
        F.sum(F.when(paired, p * p)).alias("_pp"),
    ]


def cosine_score(aligned: DataFrame) -> DataFrame:
    """pairs, cosine over the matched rows of an aligned table."""
    agg = aligned.agg(*cosine_aggregates())
    return agg.select("pairs", _cosine(F.col("_gp"), F.col("_gg"), F.col("_pp")).alias("cosine"))


def weighted_columns() -> list[Column]:
    cosine = _cosine(F.col("_gp"), F.col("_gg"), F.col("_pp"))
    weight = F.when(F.col("gold_rows") > 0, F.col("pairs") / F.col("gold_rows"))
    return [F.col("gold_rows"), F.col("pairs").alias("matched"), cosine.alias("cosine"),
            weight.alias("weight"), (weight * cosine).alias("score")]


def weighted_cosine_score(aligned: DataFrame) -> DataFrame:
    """gold_rows, matched, cosine, weight, score of an aligned table."""
    return aligned.agg(*cosine_aggregates()).select(*weighted_columns())


def fold_scores(aligned: DataFrame, k: int, fold_col: str = "fold") -> DataFrame:
    """fold, test_rows, score per fold 0..k-1, plus fold -1: all test rows and the mean score.

    The mean is the sum of fold scores over k, null when any fold score is null.
    """
    spark = aligned.sparkSession
    per_fold = aligned.groupBy(fold_col).agg(*cosine_aggregates()).select(
        F.col(fold_col).cast("int").alias("fold"), *weighted_columns())
    folds = spark.range(k).select(F.col("id").cast("int").alias("fold"))
    per_fold = folds.join(per_fold, "fold", "left").select(
        "fold", F.coalesce("gold_rows", F.lit(0)).cast("bigint").alias("test_rows"), "score")
    summary = per_fold.agg(
        F.sum("test_rows").cast("bigint").alias("test_rows"),
        F.when(F.count_if(F.col("score").isNull()) == 0, F.sum("score") / F.lit(k)).alias("score"),
    ).select(F.lit(-1).alias("fold"), "test_rows", "score")
    return per_fold.unionByName(summary)
