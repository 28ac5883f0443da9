"""Lexical term families: tokens, lemmas without stop words, bigrams and trigrams.

Order of steps: lower-case and tokenise, replace each token by its lemma,
drop stop words, then form n-grams from what is left (so n-grams bridge
removed stop words).  All steps are projections over the message row; the
dictionaries are small side tables applied through ``lookup_elements``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions import text as tx
from tickertone.functions.lookup import lookup_elements


def tokenize(df: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """Add ``out_col``: the lower-cased word, number and cashtag tokens of ``text_col``."""
    return df.withColumn(out_col, tx.tokenize(F.col(text_col)))


def lemma_table(lemma_forms: DataFrame) -> DataFrame:
    """One lemma per form (the smallest, should a form be listed twice)."""
    return lemma_forms.where(F.col("form").isNotNull() & F.col("lemma").isNotNull()) \
        .groupBy("form").agg(F.min("lemma").alias("lemma"))


def stop_word_table(stop_words: DataFrame) -> DataFrame:
    """Distinct stop-word entries, compared exactly (no trimming or case folding)."""
    return stop_words.where(F.col("word").isNotNull()).select("word").distinct()


def lemmatize(df: DataFrame, lemma_forms: DataFrame, tokens_col: str = "tokens",
              out_col: str = "lemmas", row_key: str = "seq") -> DataFrame:
    """Add ``out_col``: each token replaced by its dictionary lemma (exact match), else kept."""
    return lookup_elements(df, tokens_col, out_col, lemma_table(lemma_forms), "form", "lemma",
                           "replace", row_key=row_key)


def remove_stopwords(df: DataFrame, stop_words: DataFrame, col: str = "lemmas",
                     out_col: str | None = None, row_key: str = "seq") -> DataFrame:
    """Drop elements of ``col`` equal to a stop word; order and repeats of the rest are kept."""
    return lookup_elements(df, col, out_col or col, stop_word_table(stop_words), "word", None,
                           "drop", row_key=row_key)


def add_ngrams(df: DataFrame, col: str = "lemmas") -> DataFrame:
    """Add ``bigrams`` and ``trigrams``: space-joined runs of consecutive elements of ``col``."""
    return (df.withColumn("bigrams", tx.ngrams(F.col(col), 2))
              .withColumn("trigrams", tx.ngrams(F.col(col), 3)))


def bag_of_words(df: DataFrame, lemma_forms: DataFrame, stop_words: DataFrame,
                 text_col: str = "text", row_key: str = "seq") -> DataFrame:
    """Add the lexical families ``lemmas``, ``bigrams`` and ``trigrams``.

    Rows that already carry a ``lemmas`` column keep their families unchanged.
    """
    if "lemmas" in df.columns:
        return df
    columns = df.columns
    out = tokenize(df, text_col, "_tokens")
    out = lemmatize(out, lemma_forms, "_tokens", "_lemmas", row_key=row_key)
    out = remove_stopwords(out, stop_words, "_lemmas", "lemmas", row_key=row_key)
    out = add_ngrams(out, "lemmas")
    return out.select(*columns, "lemmas", "bigrams", "trigrams")
