"""Row numbering, contiguous folds and per-fold features for cross-validation.

Folds are unshuffled blocks of floor(N / k) rows in corpus order; the last
N mod k rows belong to no test fold and always train.  Term statistics are
additive, so a fold's training statistics are the corpus totals minus that
fold's own, and all folds are ranked in one aggregation.  All folds are then
vectorised in one pass: every row appears once per fold, as 'test' in its own
fold and as 'train' in the others.  A row's terms are looked up and sorted once;
each fold's copy keeps the terms selected for it and has the IDF of its part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.config import DEFAULT_BUDGETS, FAMILIES, NUM_FEATURES
from tickertone.functions.hashing import bucket_of
from tickertone.operators.descent import gradient_batch, summed_gradients
from tickertone.operators.features import add_buckets
from tickertone.operators.indexing import sequential_index
from tickertone.operators.ranking import family_terms, label_milli, score_columns, top_terms


def row_index(df: DataFrame, key: str = "seq") -> DataFrame:
    """Add ``idx``: the number of rows with a smaller ``key`` (0 .. N-1, no gaps)."""
    return sequential_index(df, [F.col(key).asc()], "idx")


def contiguous_folds(indexed: DataFrame, k: int = 10) -> DataFrame:
    """Add ``fold``: floor(idx / size) for idx < k * size, else -1, with size = floor(N / k)."""
    n_rows = indexed.count()
    if not 2 <= k <= n_rows:
        raise ValueError(f"need 2 <= k <= N, got k={k}, N={n_rows}")
    size = n_rows // k
    fold = F.when(F.col("idx") < F.lit(k * size), F.floor(F.col("idx") / F.lit(size))).otherwise(F.lit(-1))
    return indexed.withColumn("fold", fold.cast("int"))


def folded(df: DataFrame, k: int = 10, key: str = "seq") -> DataFrame:
    """``df`` with idx and fold columns."""
    return contiguous_folds(row_index(df, key), k)


def with_folds(df: DataFrame, k: int = 10, key: str = "seq") -> DataFrame:
    """Add ``fold`` as ``contiguous_folds`` numbers them, without moving the rows themselves.

    Folds are blocks of the key's order, so only the keys are numbered; the k keys at
    which a new block starts then tell every row's fold.
    """
    keys = row_index(df.select(key), key)
    n_rows = keys.count()
    if not 2 <= k <= n_rows:
        raise ValueError(f"need 2 <= k <= N, got k={k}, N={n_rows}")
    size = n_rows // k
    marks = [r[key] for r in keys.where((F.col("idx") % size == 0) & F.col("idx").between(size, k * size))
             .orderBy("idx").select(key).collect()]
    fold = F.lit(0)
    for number, mark in enumerate(marks, 1):
        fold = F.when(F.col(key) >= mark, F.lit(number if number < k else -1)).otherwise(fold)
    return df.withColumn("fold", fold.cast("int"))


def fold_totals(folded_df: DataFrame, k: int, label_col: str = "sentiment_score") -> list[tuple[int, int]]:
    """(N, S in thousandths) of each fold's training rows, for folds 0..k-1."""
    per_fold = {r["fold"]: (r["n"], r["s"] or 0) for r in folded_df.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum(label_milli(F.col(label_col))).alias("s")).collect()}
    n_all = sum(v[0] for v in per_fold.values())
    s_all = sum(v[1] for v in per_fold.values())
    return [(n_all - per_fold.get(f, (0, 0))[0], s_all - per_fold.get(f, (0, 0))[1]) for f in range(k)]


def fold_term_scores(folded_df: DataFrame, k: int = 10, families=FAMILIES,
                     label_col: str = "sentiment_score") -> DataFrame:
    """fold, family, term, n_docs, label_sum, score (and exact numerator) on each fold's training rows.

    One aggregation gives each term's totals and per-fold counts; a fold's
    training figures are the totals minus its own.  Terms absent from a
    fold's training rows are left out of that fold.
    """
    totals = fold_totals(folded_df, k, label_col)
    rows = family_terms(folded_df.withColumn("_y", label_milli(F.col(label_col))), families, keep=("_y", "fold"))
    per_fold_n = [F.count_if(F.col("fold") == f).alias(f"n{f}") for f in range(k)]
    per_fold_s = [F.sum(F.when(F.col("fold") == f, F.col("_y")).otherwise(F.lit(0))).alias(f"s{f}")
                  for f in range(k)]
    stats = rows.groupBy("family", "term").agg(
        F.count(F.lit(1)).alias("n_all"), F.sum("_y").alias("s_all"), *per_fold_n, *per_fold_s)
    stats = stats.select(
        "family", "term", "n_all", "s_all",
        F.array(*[F.col(f"n{f}") for f in range(k)]).alias("n_f"),
        F.array(*[F.col(f"s{f}") for f in range(k)]).alias("s_f"))
    n_train = F.from_json(F.lit(str([t[0] for t in totals])), "array<bigint>")
    s_train = F.from_json(F.lit(str([t[1] for t in totals])), "array<bigint>")
    exploded = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    n_docs = F.col("n_all") - F.element_at("n_f", F.col("fold") + 1)
    s_docs = F.col("s_all") - F.element_at("s_f", F.col("fold") + 1)
    scored = exploded.select(
        F.col("fold").cast("int").alias("fold"), "family", "term", n_docs.alias("n_docs"),
        *score_columns(F.element_at(n_train, F.col("fold") + 1), F.element_at(s_train, F.col("fold") + 1),
                       n_docs, s_docs))
    return scored.where(F.col("n_docs") > 0).select(
        "fold", "family", "term", "n_docs", "label_sum", "score", "numerator")


def fold_selection(folded_df: DataFrame, k: int = 10, budgets: dict | None = None,
                   families=FAMILIES) -> DataFrame:
    """fold, family, term, rank, score: each fold's selected terms, chosen on its training rows."""
    budgets = DEFAULT_BUDGETS if budgets is None else budgets
    active = tuple(f for f in families if budgets.get(f, 0) > 0) or families[:1]
    return top_terms(fold_term_scores(folded_df, k, active), budgets, scope=("fold",))


def _fold_counts(batch: pa.RecordBatch, chosen: np.ndarray, bucket: np.ndarray,
                 num_features: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Each fold's number, and row, bucket and count of what the batch's rows hold of its terms, in ascending order."""
    lengths = batch["places"].value_lengths().to_numpy(zero_copy_only=False)
    place = batch["places"].flatten().to_numpy(zero_copy_only=False)
    key = np.repeat(np.arange(len(batch)), lengths) * num_features + bucket[place]
    order = np.argsort(key)
    key, place = key[order], place[order]
    for fold, of_fold in enumerate(chosen.T):
        own = key[of_fold[place]]
        starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, np.int64)
        yield fold, *np.divmod(own[starts], num_features), np.diff(np.append(starts, len(own)))


def fold_vectors(folded_df: DataFrame, selected: DataFrame, k: int = 10, families=FAMILIES,
                 num_features: int = NUM_FEATURES, label_col: str | None = "sentiment_score") -> DataFrame:
    """vfold, part, seq, label, indices, values: every row vectorised once per fold.

    A row is 'test' in its own fold and 'train' in every other; tail rows
    (fold -1) are always 'train'.  IDF is fitted on each fold's part alone.
    """
    spark = folded_df.sparkSession
    terms = (selected.groupBy("family", "term").agg(F.collect_set("fold").alias("folds"))
             .withColumn("bucket", bucket_of(F.col("term"), num_features)).orderBy("family", "term").collect())
    chosen = np.zeros((len(terms), k), bool)
    for i, term in enumerate(terms):
        chosen[i, term["folds"]] = True
    shared = spark.sparkContext.broadcast((chosen, np.array([t["bucket"] for t in terms], np.int64)))
    numbers = spark.createDataFrame(
        [(t["family"], t["term"], i) for i, t in enumerate(terms)], "family string, term string, place int")
    rows = add_buckets(folded_df, numbers, families, out_col="places", value_col="place")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, k, num_features))
        for batch in batches:
            home = batch["fold"].to_numpy()
            for fold, row, bucket, _ in _fold_counts(batch, *shared.value, num_features):
                test = home[row] == fold
                for part, held in enumerate((~test, test)):
                    seen[part, fold] += np.bincount(bucket[held], minlength=num_features)
        found = [(part, fold) for part in (0, 1) for fold in range(k)]
        yield gradient_batch(found, [seen[pair] for pair in found])

    in_fold = {r["fold"]: r["count"] for r in folded_df.groupBy("fold").count().collect()}
    counted = rows.select("fold", "places")
    seen = summed_gradients(counted, counted.rdd.getNumPartitions(), frequencies, 2 * k)
    idf = np.zeros((2, k, num_features))
    for (part, fold), held in seen.items():
        n_test = in_fold.get(fold, 0)
        idf[part, fold] = np.log(((n_test if part else sum(in_fold.values()) - n_test) + 1) / (held + 1))
    weights = spark.sparkContext.broadcast(idf)
    kept = ["seq", "label"] if label_col else ["seq"]

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = batch["fold"].to_numpy()
            for fold, row, bucket, count in _fold_counts(batch, *shared.value, num_features):
                test = home == fold
                offsets = np.append(0, np.cumsum(np.bincount(row, minlength=len(batch)))).astype(np.int32)
                values = count * weights.value[test[row].astype(int), fold, bucket]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), fold, np.int32)), pc.if_else(pa.array(test), "test", "train"),
                     *(batch[c] for c in kept), pa.ListArray.from_arrays(offsets, bucket.astype(np.int32)),
                     pa.ListArray.from_arrays(offsets, values)], ["vfold", "part", *kept, "indices", "values"])

    label = [F.col(label_col).alias("label")] if label_col else []
    types = {c: folded_df.schema[source].dataType.simpleString() for c, source in (("seq", "seq"), ("label", label_col))
             if c in kept}
    return rows.select("seq", "fold", *label, "places").mapInArrow(
        vectors, ", ".join(["vfold int, part string", *(f"{c} {t}" for c, t in types.items()),
                            "indices array<int>, values array<double>"]))
