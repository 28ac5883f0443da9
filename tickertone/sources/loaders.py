"""Loaders: project each raw corpus to canonical columns and drop incomplete rows.

Canonical columns are ``seq`` (corpus order), ``id``, ``cashtag`` (microblogs),
``text`` and, for labelled corpora, ``sentiment_score``.  Projection happens
first so the Parquet scan reads only the needed columns; null filters are
pushed into the scan where Spark can.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions import text as tx

# Source column spellings and the canonical name each one takes.
RENAMES = {
    "message.body": "text",
    "title": "text",
    "sentiment score": "sentiment_score",
    "sentiment": "sentiment_score",
}


def _source(name: str) -> Column:
    if "." in name:
        head, *rest = name.split(".")
        return reduce(lambda c, field: c.getField(field), rest, F.col(f"`{head}`"))
    return F.col(f"`{name}`")


def select_rename(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep ``columns`` (nested paths allowed), renamed to their canonical names."""
    return df.select(*[_source(c).alias(RENAMES.get(c, c)) for c in columns])


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``columns`` (default: all); '' is kept."""
    return df.na.drop(how="any", subset=columns)


def cast_id(df: DataFrame, name: str = "id") -> Column:
    """Column ``name`` of ``df`` as a plain decimal string; long numeric ids keep every digit.

    Floating ids are written without exponent or fraction; text ids are unchanged.
    """
    dtype = df.schema[name].dataType.simpleString()
    if dtype in ("float", "double") or dtype.startswith("decimal"):
        return F.col(name).cast("decimal(38,0)").cast("string").alias(name)
    return F.col(name).cast("string").alias(name)


def with_row_copies_dropped(df: DataFrame) -> DataFrame:
    """One row per ``seq``: rows with the same seq are verbatim copies of one delivery."""
    return df.dropDuplicates(["seq"])


def load_microblogs_labelled(raw: DataFrame, spans_mode: bool = False) -> DataFrame:
    """Labelled microblogs as seq, id, cashtag, text, sentiment_score.

    In span mode the text is the span fragments joined by single spaces.  Rows
    missing id, cashtag or text, or whose label is absent or not a finite
    number after trimming blanks, are dropped; repeated deliveries count once.
    """
    text = tx.join_spans(F.col("spans")) if spans_mode else F.col("text")
    loaded = raw.select(
        "seq",
        F.col("id").cast("string").alias("id"),
        "cashtag",
        text.alias("text"),
        tx.parse_label(F.col("sentiment_score")).alias("sentiment_score"),
    )
    return with_row_copies_dropped(drop_incomplete(loaded, ["id", "cashtag", "text", "sentiment_score"]))


def load_microblogs_unlabelled(raw: DataFrame, spans_mode: bool = False) -> DataFrame:
    """Unlabelled microblogs as seq, id, cashtag, text (span mode: ';$;' becomes a space)."""
    text = tx.clean_delimited_spans(F.col("spans")) if spans_mode else F.col("text")
    loaded = raw.select("seq", F.col("id").cast("string").alias("id"), "cashtag", text.alias("text"))
    return drop_incomplete(loaded, ["id", "cashtag", "text"])


def load_headlines_labelled(raw: DataFrame) -> DataFrame:
    """Labelled headlines as seq, id, text (the title), sentiment_score."""
    loaded = raw.select(
        "seq",
        F.col("id").cast("string").alias("id"),
        F.col("title").alias("text"),
        F.when(tx.finite(F.col("sentiment")), F.col("sentiment")).alias("sentiment_score"),
    )
    return drop_incomplete(loaded, ["id", "text", "sentiment_score"])


def load_headlines_unlabelled(raw: DataFrame) -> DataFrame:
    """Unlabelled headlines as seq, id, text (the title)."""
    loaded = raw.select("seq", F.col("id").cast("string").alias("id"), F.col("title").alias("text"))
    return drop_incomplete(loaded, ["id", "text"])


def load_corpus(raw: DataFrame, corpus: str, spans_mode: bool = False) -> DataFrame:
    """Dispatch to the loader of raw table ``corpus``."""
    if corpus == "microblog_train":
        return load_microblogs_labelled(raw, spans_mode)
    if corpus == "microblog_test":
        return load_microblogs_unlabelled(raw, spans_mode)
    if corpus == "headline_train":
        return load_headlines_labelled(raw)
    if corpus == "headline_test":
        return load_headlines_unlabelled(raw)
    raise ValueError(f"unknown corpus {corpus!r}")


def reject_reason(raw: DataFrame, corpus: str) -> Column:
    """The first loader rule a stored row breaks (null when it is kept)."""
    microblog = corpus.startswith("microblog")
    text_col = "text" if microblog else "title"
    rules = [("missing_id", F.col("id").isNull())]
    if microblog:
        rules.append(("missing_cashtag", F.col("cashtag").isNull()))
    rules.append(("missing_text", F.col(text_col).isNull()))
    if corpus == "microblog_train":
        rules.append(("missing_label", F.col("sentiment_score").isNull()))
        rules.append(("bad_label", tx.parse_label(F.col("sentiment_score")).isNull()))
    elif corpus == "headline_train":
        rules.append(("missing_label", F.col("sentiment").isNull()))
        rules.append(("bad_label", ~tx.finite(F.col("sentiment"))))
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(broken, F.lit(name)).otherwise(reason)
    return reason


def load_rejects(raw: DataFrame, corpus: str, repeats_possible: bool) -> DataFrame:
    """Rows dropped or merged by the whole-message loader of ``corpus``, per reason.

    A repeated delivery is every stored copy of a seq after the first; the
    first copy is judged by the loader rules like any other row.
    """
    judged = raw.select("seq", reject_reason(raw, corpus).alias("reason"))
    if repeats_possible:
        per_seq = judged.groupBy("seq", "reason").agg(F.count(F.lit(1)).alias("copies"))
        judged = per_seq.select(
            F.explode(F.array(
                F.struct(F.col("reason"), F.lit(1).cast("bigint").alias("rows")),
                F.struct(F.lit("repeated_delivery").alias("reason"), (F.col("copies") - 1).alias("rows")),
            )).alias("r")).select("r.*")
    else:
        judged = judged.withColumn("rows", F.lit(1).cast("bigint"))
    return (judged.where(F.col("reason").isNotNull())
                  .groupBy("reason").agg(F.sum("rows").alias("rows"))
                  .where(F.col("rows") > 0)
                  .select(F.lit(corpus).alias("corpus"), "reason", "rows"))


def label_stats(loaded: DataFrame, corpus: str) -> DataFrame:
    """Row count, label sum and label mean of a loaded labelled corpus.

    Labels carry at most three decimals, so they are summed exactly in thousandths.
    """
    exact = tx.label_thousandths(F.col("sentiment_score"))
    return loaded.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum(exact) / 1000).alias("label_sum"),
    ).select(
        F.lit(corpus).alias("corpus"), "rows", F.coalesce("label_sum", F.lit(0.0)).alias("label_sum"),
        (F.col("label_sum") / F.col("rows")).alias("label_mean"),
    )
