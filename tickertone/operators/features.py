"""Feature selection and hashed TF-IDF vectors.

Selection keeps each family's top terms (by exact term score) on a training
table.  Applying it filters each family's array to the selected terms and
concatenates the families in a fixed order.  Vectorising maps each kept term
to its hash bucket; because only the selected vocabulary is hashed (a few
thousand terms), the term-to-bucket table is tiny and whole Arrow batches are
looked up in it at a time.
IDF weights are one number per bucket and scope, so they travel as a literal.

A *scope* is an integer column that lets one pass build many vectorisations at
once (for example every fold and part of a cross-validation): selected terms
and IDF weights are looked up per scope.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.config import DEFAULT_BUDGETS, FAMILIES, NUM_FEATURES
from tickertone.functions.hashing import bucket_of
from tickertone.functions.lookup import find_terms, lookup_elements
from tickertone.functions.vectors import literal_doubles, sparse_counts, weigh
from tickertone.operators.ranking import term_scores, top_terms

_SEP = "\u0001"


def select_terms(train: DataFrame, budgets: dict[str, int] | None = None,
                 families=FAMILIES) -> DataFrame:
    """family, term, rank, score of the selected terms of a labelled training table."""
    budgets = DEFAULT_BUDGETS if budgets is None else budgets
    active = [f for f in families if budgets.get(f, 0) > 0]
    if not active:
        return top_terms(term_scores(train, families[:1], with_numerator=True), {})
    scored = term_scores(train, active, with_numerator=True)
    return top_terms(scored, budgets)


def _key(parts: list[Column]) -> Column:
    return F.concat_ws(_SEP, *parts)


def _keyed_terms(families, scope: Column | None) -> Column:
    """All family arrays concatenated in family order, each term prefixed by scope and family."""
    def prefixer(parts: list[Column]):
        return lambda x: _key(parts + [x])

    arrays = []
    for f in families:
        parts = ([scope.cast("string")] if scope is not None else []) + [F.lit(f)]
        arrays.append(F.transform(F.coalesce(F.col(f), F.array().cast("array<string>")), prefixer(parts)))
    return F.concat(*arrays) if len(arrays) > 1 else arrays[0]


def _selection_table(selected: DataFrame, value: Column, scope_col: str | None) -> DataFrame:
    prefix = [F.col(scope_col).cast("string")] if scope_col else []
    return selected.select(_key(prefix + [F.col("family"), F.col("term")]).alias("key"), value.alias("value"))


def apply_selection(df: DataFrame, selected: DataFrame, families=FAMILIES, out_col: str = "terms",
                    scope_col: str | None = None, row_key: str = "seq") -> DataFrame:
    """Add ``out_col``: each family filtered to its selected terms, concatenated in family order.

    Order and repeats are kept; a null family counts as [].
    """
    scope = F.col(scope_col) if scope_col else None
    out = df.withColumn("_keyed", _keyed_terms(families, scope))
    table = _selection_table(selected, F.col("term"), scope_col)
    out = lookup_elements(out, "_keyed", out_col, table, "key", "value", "map", row_key=row_key)
    return out.drop("_keyed")


def add_buckets(df: DataFrame, selected: DataFrame, families=FAMILIES, num_features: int = NUM_FEATURES,
                scope_col: str | None = None, row_key: str = "seq", out_col: str = "buckets",
                value_col: str | None = None) -> DataFrame:
    """Add ``out_col``: the hash bucket of every selected term occurrence of the row.

    With ``value_col`` the selection table's own column of integers is returned
    per occurrence instead of the bucket.
    """
    value = F.col(value_col) if value_col else bucket_of(F.col("term"), num_features)
    found = None if scope_col else find_terms(families, selected.select("family", "term", value.alias("value")))
    if found is not None:
        return df.withColumn(out_col, found)
    scope = F.col(scope_col) if scope_col else None
    out = df.withColumn("_keyed", _keyed_terms(families, scope))
    table = _selection_table(selected, value, scope_col)
    out = lookup_elements(out, "_keyed", out_col, table, "key", "value", "map", row_key=row_key, value_type="int")
    return out.drop("_keyed")


def add_term_counts(df: DataFrame, buckets_col: str = "buckets") -> DataFrame:
    """Add ``indices`` (ascending buckets) and ``counts`` (occurrences per bucket)."""
    packed = sparse_counts(F.col(buckets_col))
    return df.withColumn("_tf", packed).withColumn("indices", F.col("_tf.indices")) \
             .withColumn("counts", F.col("_tf.counts")).drop("_tf")


def document_frequencies(df: DataFrame, scope_col: str | None = None) -> tuple[dict, dict]:
    """({scope: rows}, {(scope, bucket): rows with the bucket}) of a table with ``indices``."""
    scope = F.col(scope_col) if scope_col else F.lit(0)
    rows = {r["s"]: r["n"] for r in df.groupBy(scope.alias("s")).agg(F.count(F.lit(1)).alias("n")).collect()}
    present = (df.select(scope.alias("s"), F.explode("indices").alias("bucket"))
                 .groupBy("s", "bucket").agg(F.count(F.lit(1)).alias("df")))
    table = present.toArrow() if hasattr(present, "toArrow") else None
    if table is not None:
        cols = table.to_pydict()
        counts = {(s, b): d for s, b, d in zip(cols["s"], cols["bucket"], cols["df"])}
    else:
        counts = {(r["s"], r["bucket"]): r["df"] for r in present.collect()}
    return rows, counts


def idf_vector(n_rows: int, counts: dict, scope: int, num_features: int = NUM_FEATURES) -> list[float]:
    """ln((N + 1) / (df + 1)) for every bucket of one scope."""
    return [math.log((n_rows + 1) / (counts.get((scope, b), 0) + 1)) for b in range(num_features)]


def idf_literal(rows: dict, counts: dict, n_scopes: int, num_features: int = NUM_FEATURES) -> Column:
    """IDF weights of scopes 0..n_scopes-1 laid end to end, as one literal array."""
    weights: list[float] = []
    for s in range(n_scopes):
        weights.extend(idf_vector(rows.get(s, 0), counts, s, num_features))
    return literal_doubles(weights)


def add_tfidf(df: DataFrame, idf: Column, scope_col: str | None = None,
              num_features: int = NUM_FEATURES, out_col: str = "values") -> DataFrame:
    """Add ``out_col``: counts times the IDF of their bucket (in the row's scope)."""
    offset = F.col(scope_col) * F.lit(num_features) if scope_col else None
    return df.withColumn(out_col, weigh(F.col("indices"), F.col("counts"), idf, offset))


def tfidf_fitted_on_self(df: DataFrame, num_features: int = NUM_FEATURES,
                         scope_col: str | None = None, n_scopes: int = 1) -> DataFrame:
    """Add ``values``: TF-IDF with IDF fitted on ``df`` itself (per scope)."""
    rows, counts = document_frequencies(df, scope_col)
    return add_tfidf(df, idf_literal(rows, counts, n_scopes, num_features), scope_col, num_features)


def idf_weights(df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """bucket, df, idf for every bucket 0..num_features-1 of a table with ``indices``."""
    spark = df.sparkSession
    n_rows = df.count()
    present = (df.select(F.explode("indices").alias("bucket"))
                 .groupBy("bucket").agg(F.count(F.lit(1)).alias("df")))
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    return buckets.join(present, "bucket", "left").select(
        "bucket", F.coalesce("df", F.lit(0)).cast("bigint").alias("df"),
        F.log((F.lit(n_rows) + 1.0) / (F.coalesce("df", F.lit(0)) + 1.0)).alias("idf"))
