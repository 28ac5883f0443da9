import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickertone.operators.features import idf_weights
from tickertone.operators.ranking import polar_terms, term_scores, top_terms
from tickertone.plans.corpora import Lexicons

GOLDEN = [(1, ["stock", "up", "up"], 0.8), (2, ["profit", "up"], 0.4), (3, ["stock", "down"], -0.6),
          (4, ["profit", "warning", "down"], -0.4), (5, [], 0.3)]


def golden(spark):
    return spark.createDataFrame(GOLDEN, "seq long, lemmas array<string>, sentiment_score double")


def test_golden_term_scores(spark):
    scores = {r["term"]: r["score"] for r in term_scores(golden(spark), ("lemmas",)).collect()}
    expected = {"down": -0.48, "up": 0.40, "warning": -0.20, "profit": -0.08, "stock": 0.0}
    assert scores.keys() == expected.keys()
    for term, value in expected.items():
        assert math.isclose(scores[term], value, abs_tol=1e-12)


def test_rank_order_and_zero_in_both_polar_lists(spark):
    scored = term_scores(golden(spark), ("lemmas",), with_numerator=True)
    ranked = top_terms(scored, {"lemmas": 10}).orderBy("rank").collect()
    assert [r["term"] for r in ranked] == ["down", "up", "warning", "profit", "stock"]
    polar = polar_terms(scored).collect()
    assert {r["polarity"] for r in polar if r["term"] == "stock"} == {"positive", "negative"}
    assert [r["term"] for r in sorted((r for r in polar if r["polarity"] == "negative"),
                                      key=lambda r: r["rank"])] == ["down", "warning", "profit", "stock"]


def test_budget_zero_gives_no_rows(spark):
    scored = term_scores(golden(spark), ("lemmas",), with_numerator=True)
    assert top_terms(scored, {"lemmas": 0}).count() == 0


def test_golden_idf(spark):
    from tickertone.functions.hashing import bucket_of
    df = golden(spark).withColumn("indices", F.array_sort(F.array_distinct(
        F.transform("lemmas", lambda t: bucket_of(t, 10000)))))
    idf = {r["bucket"]: r["idf"] for r in idf_weights(df).collect()}
    up = spark.range(1).select(bucket_of(F.lit("up"), 10000).alias("b")).first()["b"]
    warning = spark.range(1).select(bucket_of(F.lit("warning"), 10000).alias("b")).first()["b"]
    assert math.isclose(idf[up], math.log(2))
    assert math.isclose(idf[warning], math.log(3))
    unused = next(b for b in range(10000) if b not in (up, warning) and idf[b] == max(idf.values()))
    assert math.isclose(idf[unused], math.log(6))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from("abcde"), max_size=4),
                          st.integers(-1000, 1000)), min_size=1, max_size=12))
def test_closed_form_equals_mean_of_signed_deviations(spark, rows):
    data = [(i, terms, y / 1000) for i, (terms, y) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, lemmas array<string>, sentiment_score double")
    got = {r["term"]: r["score"] for r in term_scores(df, ("lemmas",)).collect()}
    n = len(data)
    mean = sum(y for _, _, y in data) / n
    for term, value in got.items():
        naive = sum((1 if term in t else -1) * (y - mean) for _, t, y in data) / n
        assert math.isclose(value, naive, abs_tol=1e-9)


def test_stop_word_entries_are_exact(spark, sf0001):
    from tickertone.operators.lexical import remove_stopwords
    lex = Lexicons.read(spark, sf0001)
    df = spark.createDataFrame([(1, ["return", "Return", "ours", "ours ", "up", "down", "not", "the", "the"])],
                               "seq long, lemmas array<string>")
    out = remove_stopwords(df, lex.stop_words).first()["lemmas"]
    assert out == ["return", "ours", "up", "down", "not"]
