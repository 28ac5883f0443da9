import pytest
from pyspark.sql import functions as F

from tickertone.operators.folds import contiguous_folds, fold_term_scores, folded, row_index
from tickertone.operators.ranking import term_scores


def test_row_index_is_gap_free_whatever_the_split(spark):
    df = spark.range(0, 1000, 3).select(F.col("id").alias("seq")).repartition(7)
    got = sorted((r["seq"], r["idx"]) for r in row_index(df).collect())
    assert got == [(s, i) for i, s in enumerate(range(0, 1000, 3))]


def test_folds_of_23_rows(spark):
    df = spark.range(23).select(F.col("id").alias("seq"))
    folds = {r["idx"]: r["fold"] for r in folded(df, 10).collect()}
    for i in range(10):
        assert folds[2 * i] == i and folds[2 * i + 1] == i
    assert [folds[i] for i in (20, 21, 22)] == [-1, -1, -1]


def test_too_few_rows_fail(spark):
    df = spark.range(5).select(F.col("id").alias("seq"))
    with pytest.raises(ValueError):
        contiguous_folds(row_index(df), 10)


def test_total_minus_fold_equals_refitting_each_fold(spark):
    rows = [(i, [["a", "b", "c", "d"][i % 4], ["x", "a"][i % 2]], ((i * 37) % 200 - 100) / 100) for i in range(30)]
    df = spark.createDataFrame(rows, "seq long, lemmas array<string>, sentiment_score double")
    f = folded(df, 3)
    fast = {(r["fold"], r["term"]): r["score"] for r in fold_term_scores(f, 3, ("lemmas",)).collect()}
    for k in range(3):
        slow = {r["term"]: r["score"] for r in term_scores(f.where(F.col("fold") != k), ("lemmas",)).collect()}
        assert {t: v for (fk, t), v in fast.items() if fk == k} == pytest.approx(slow)


def test_changing_a_folds_labels_keeps_its_selection(spark):
    from tickertone.operators.folds import fold_selection
    rows = [(i, [["a", "b", "c", "d", "e"][i % 5]], ((i * 13) % 9 - 4) / 4) for i in range(40)]
    df = spark.createDataFrame(rows, "seq long, lemmas array<string>, sentiment_score double")
    f = folded(df, 4)
    base = fold_selection(f, 4, {"lemmas": 2}, ("lemmas",)).where("fold = 0").select("term").collect()
    flipped = f.withColumn("sentiment_score", F.when(F.col("fold") == 0, -F.col("sentiment_score"))
                           .otherwise(F.col("sentiment_score")))
    again = fold_selection(flipped, 4, {"lemmas": 2}, ("lemmas",)).where("fold = 0").select("term").collect()
    assert sorted(base) == sorted(again)


def test_fold_vectors_equal_direct_vectorisation_per_part(spark):
    from tickertone.operators.features import add_buckets, add_term_counts, tfidf_fitted_on_self
    from tickertone.operators.folds import fold_selection, fold_vectors
    words = ["a", "b", "c", "d", "e", "f", "g"]
    rows = [(i, [words[i % 7], words[(i * 3) % 7], words[(i * 5) % 7]], [words[(i + 1) % 7]],
             ((i * 29) % 17 - 8) / 8) for i in range(45)]
    df = spark.createDataFrame(rows, "seq long, lemmas array<string>, frames array<string>, sentiment_score double")
    fams = ("lemmas", "frames")
    budgets = {"lemmas": 3, "frames": 2}
    f = folded(df, 4)
    selected = fold_selection(f, 4, budgets, fams)
    got = {(r["vfold"], r["part"], r["seq"]): (r["indices"], [round(v, 9) for v in r["values"]])
           for r in fold_vectors(f, selected, 4, fams, num_features=3).collect()}
    for k in range(4):
        sel = selected.where(F.col("fold") == k)
        for part, cond in (("train", F.col("fold") != k), ("test", F.col("fold") == k)):
            direct = tfidf_fitted_on_self(add_term_counts(add_buckets(f.where(cond), sel, fams, 3)), 3)
            for r in direct.collect():
                assert got[(k, part, r["seq"])] == (r["indices"], [round(v, 9) for v in r["values"]])


def test_family_combinations_switch_groups_off():
    from tickertone.plans.validation import feature_combinations
    on = [{f for f, k in budgets.items() if k > 0} for budgets in feature_combinations()]
    lexical = {"lemmas", "bigrams", "trigrams"}
    assert on[0] == lexical | {"bnsynsets", "frames"}
    assert on[1] == lexical | {"bnsynsets"}
    assert on[2] == lexical | {"frames"}
    assert on[3] == lexical
    assert on[4] == {"bnsynsets", "frames"}
    assert on[5] == {"bnsynsets"}
    assert on[6] == {"frames"}


def test_many_folds_are_vectorised_like_few(spark):
    from tickertone.operators.folds import fold_selection, fold_vectors
    rows = [(i, [["a", "b", "c"][i % 3]] * (1 + i % 2), ((i * 29) % 17 - 8) / 8) for i in range(71)]
    df = spark.createDataFrame(rows, "seq long, lemmas array<string>, sentiment_score double")
    f = folded(df, 70)
    vectors = fold_vectors(f, fold_selection(f, 70, {"lemmas": 3}, ("lemmas",)), 70, ("lemmas",))
    own = {r["seq"]: r["vfold"] for r in vectors.where("part = 'test'").collect()}
    assert vectors.count() == 70 * 71
    assert own == {i: i for i in range(70)}
