"""Term scores against the sentiment label, and rankings built on them.

For a family, with N rows, label sum S, and for term w the number of rows
containing it n_w and their label sum S_w, the score is

    score(w) = 2 * (N * S_w - n_w * S) / N^2,

the mean over rows of (+1 if the row holds w else -1) * (label - mean label):
a covariance, computed in one aggregation.  Labels carry at most three
decimals, so sums are kept in thousandths as integers and the numerator is
exact; rankings sort on it, so ties are found exactly and broken by term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.config import DEFAULT_BUDGETS, FAMILIES
from tickertone.functions.text import label_thousandths
from tickertone.session import cut_lineage

_EXACT = "decimal(38,0)"


def label_milli(label: Column) -> Column:
    """Label in thousandths as an exact integer."""
    return label_thousandths(label)


def family_terms(df: DataFrame, families=FAMILIES, distinct: bool = True,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (row, family, term); with ``distinct`` a term counts once per row."""
    stacked = F.array(*[
        F.struct(F.lit(f).alias("family"),
                 (F.array_distinct(F.col(f)) if distinct else F.col(f)).alias("terms"))
        for f in families])
    return (df.select(*keep, F.explode(stacked).alias("_f"))
              .select(*keep, F.col("_f.family").alias("family"), F.explode("_f.terms").alias("term")))


def corpus_totals(df: DataFrame, label_col: str = "sentiment_score") -> tuple[int, int]:
    """(N, S in thousandths) of a labelled table, as exact integers."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(label_milli(F.col(label_col))).alias("s")).first()
    return int(row["n"]), int(row["s"] or 0)


def score_columns(n_total, s_total, n_docs: Column, s_docs: Column) -> list[Column]:
    """label_sum, exact numerator and score columns from totals and per-term sums.

    ``n_total`` and ``s_total`` may be Python integers or columns.
    """
    n_t = F.lit(n_total) if isinstance(n_total, int) else n_total
    s_t = F.lit(s_total) if isinstance(s_total, int) else s_total
    numerator = (n_t.cast(_EXACT) * s_docs.cast(_EXACT)) - (n_docs.cast(_EXACT) * s_t.cast(_EXACT))
    n_d = n_t.cast("double")
    score = F.when(n_t > 0, numerator.cast("double") * 2.0 / (F.lit(1000.0) * n_d * n_d))
    return [(s_docs / F.lit(1000.0)).alias("label_sum"), numerator.alias("numerator"), score.alias("score")]


def term_statistics(df: DataFrame, families=FAMILIES, label_col: str = "sentiment_score") -> DataFrame:
    """Per (family, term): n_docs and the label sum in thousandths (``s_docs``)."""
    rows = family_terms(df.withColumn("_y", label_milli(F.col(label_col))), families, keep=("_y",))
    return rows.groupBy("family", "term").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("_y").alias("s_docs"))


def term_scores(df: DataFrame, families=FAMILIES, label_col: str = "sentiment_score",
                with_numerator: bool = False) -> DataFrame:
    """family, term, n_docs, label_sum, score for every term present in some row."""
    n_total, s_total = corpus_totals(df, label_col)
    stats = term_statistics(df, families, label_col)
    out = stats.select("family", "term", "n_docs",
                       *score_columns(n_total, s_total, F.col("n_docs"), F.col("s_docs")))
    cols = ["family", "term", "n_docs", "label_sum", "score"] + (["numerator"] if with_numerator else [])
    return out.select(*cols)


def strength_order(numerator: str = "numerator", term: str = "term") -> list[Column]:
    """Strongest first (|numerator| descending, exact), ties by term in code-point order."""
    return [F.abs(F.col(numerator)).desc(), F.col(term).asc()]


def top_terms(scored: DataFrame, budgets: dict[str, int] | None = None,
              scope: tuple[str, ...] = ()) -> DataFrame:
    """The ``budgets[family]`` strongest terms of each family (within each ``scope``).

    ``scored`` needs family, term, numerator and score.  The rank filter runs as
    a per-partition top-k before the shuffle, so only k rows per group move.
    """
    budgets = DEFAULT_BUDGETS if budgets is None else budgets
    wanted = {f: int(k) for f, k in budgets.items() if int(k) > 0}
    if not wanted:
        return scored.select(*scope, "family", "term", F.lit(0).alias("rank"), "score").where(F.lit(False))
    limit = F.lit(None).cast("int")
    for family, k in wanted.items():
        limit = F.when(F.col("family") == family, F.lit(k)).otherwise(limit)
    window = Window.partitionBy(*scope, "family").orderBy(*strength_order())
    ranked = scored.where(F.col("family").isin(list(wanted))).withColumn(
        "rank", F.row_number().over(window))
    max_k = max(wanted.values())
    return (ranked.where(F.col("rank") <= max_k)
                  .where(F.col("rank") <= limit)
                  .select(*scope, "family", "term", "rank", "score", "numerator"))


def polar_terms(scored: DataFrame, n: int = 10, family: str = "lemmas") -> DataFrame:
    """The n strongest terms with score >= 0 ('positive') and with score <= 0 ('negative')."""
    own = scored.where(F.col("family") == family)
    positive = (own.where(F.col("numerator") >= 0)
                   .orderBy(F.col("numerator").desc(), F.col("term").asc()).limit(n)
                   .withColumn("polarity", F.lit("positive")))
    negative = (own.where(F.col("numerator") <= 0)
                   .orderBy(F.col("numerator").asc(), F.col("term").asc()).limit(n)
                   .withColumn("polarity", F.lit("negative")))
    both = positive.unionByName(negative)
    window = Window.partitionBy("polarity").orderBy(F.abs(F.col("numerator")).desc(), F.col("term").asc())
    return both.select("polarity", F.row_number().over(window).alias("rank"), "term", "score")


def vocabulary(df: DataFrame, families=FAMILIES) -> DataFrame:
    """Distinct terms of each family."""
    return family_terms(df, families).distinct()


def approx_vocabulary_size(df: DataFrame, families=FAMILIES, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of each family's number of distinct terms (0 when none).

    One pass with mergeable sketches, instead of a shuffle of every distinct term.
    """
    sketches = family_terms(df, families).groupBy("family").agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("terms"))
    spark = df.sparkSession
    names = spark.createDataFrame([(f,) for f in families], "family string")
    return names.join(sketches, "family", "left").select(
        "family", F.coalesce("terms", F.lit(0.0)).alias("terms"))


def one_pass_top_terms(df: DataFrame, family: str = "lemmas", k: int = 1000,
                       label_col: str = "sentiment_score") -> DataFrame:
    """term, score of the k strongest terms of one family from a single aggregation.

    Every row adds one extra entry under a reserved empty key, so the same
    aggregation yields N and S beside each term's n_docs and label sum; the
    scores are then exact (well within any error bound) and the top k is a
    per-partition top-k merge.
    """
    y = label_milli(F.col(label_col))
    entries = df.select(y.alias("_y"), F.explode(
        F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(F.col(family)))).alias("term"))
    stats = cut_lineage(
        entries.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("_y").alias("s_docs")))
    totals = stats.where(F.col("term").isNull()).first()
    n_total, s_total = (int(totals["n_docs"]), int(totals["s_docs"] or 0)) if totals else (0, 0)
    scored = stats.where(F.col("term").isNotNull()).select(
        "term", *score_columns(n_total, s_total, F.col("n_docs"), F.col("s_docs")))
    return scored.orderBy(*strength_order()).limit(k).select("term", "score")
