"""Jobs on the real tables, checked against their SQL restatements and the laws they promise."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tickertone.plans import jobs

TABLES = ["microblog_train", "microblog_test", "headline_train", "headline_test", "annotator_responses",
          "stop_words", "lemma_forms", "sense_lexicon", "frame_lexicon"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def test_prepared_corpus_families_never_null(spark, sf001):
    rows = jobs.prepare_microblog_training_text(spark, sf001)
    nulls = rows.where(F.col("lemmas").isNull() | F.col("bigrams").isNull() | F.col("trigrams").isNull()
                       | F.col("bnsynsets").isNull() | F.col("frames").isNull()).count()
    assert nulls == 0
    assert rows.count() == jobs.load_microblogs_labelled(spark, sf001).count()


def test_span_and_text_copies_are_stored_apart(spark, sf001):
    text = jobs.prepare_microblog_training_text(spark, sf001)
    spans = jobs.prepare_microblog_training_spans(spark, sf001)
    assert text.inputFiles() and spans.inputFiles()
    assert not set(text.inputFiles()) & set(spans.inputFiles())


def test_rank_terms_gap_free_and_consistent_with_top_terms(spark, sf001):
    ranked = jobs.rank_terms(spark, sf001)
    per_family = ranked.groupBy("family").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi"),
                                              F.count(F.lit(1)).alias("n")).collect()
    for r in per_family:
        assert r["lo"] == 1 and r["hi"] == r["n"]
    top = {(r["family"], r["term"]): r["rank"] for r in jobs.top_terms(spark, sf001).collect()}
    full = {(r["family"], r["term"]): r["rank"] for r in ranked.where("rank <= 1000").collect()}
    assert all(full[key] == rank for key, rank in top.items())


def test_approx_vocabulary_within_five_percent(spark, sf001):
    exact = {r["family"]: r["n"] for r in jobs.vocabulary(spark, sf001).groupBy("family")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in jobs.approx_vocabulary_size(spark, sf001).collect():
        assert abs(r["terms"] - exact.get(r["family"], 0)) <= 0.05 * max(exact.get(r["family"], 0), 1)


def test_streamed_statistics_equal_batch_term_scores(spark, sf001):
    batch = {(r["family"], r["term"]): (r["n_docs"], round(r["score"], 12))
             for r in jobs.term_scores(spark, sf001).collect()}
    stream = {(r["family"], r["term"]): (r["n_docs"], round(r["score"], 12))
              for r in jobs.stream_term_statistics(spark, sf001).collect()}
    assert batch == stream


def test_streamed_enrichment_equals_prepared_corpus(spark, sf001):
    cols = ["seq", "lemmas", "bnsynsets", "frames"]
    batch = sorted(tuple(_norm(r[c]) for c in cols) for r in jobs.prepare_microblog_training_text(spark, sf001).collect())
    stream = sorted(tuple(_norm(r[c]) for c in cols) for r in jobs.stream_enrich_microblogs(spark, sf001).collect())
    assert batch == stream


def test_odd_tables_load_and_enrich(spark, data_root):
    odd = f"{data_root}/odd"
    loaded = jobs.load_microblogs_labelled(spark, odd)
    assert loaded.count() == loaded.select("seq").distinct().count()
    prepared = jobs.prepare_microblog_training_text(spark, odd)
    assert prepared.count() == loaded.count()
    report = jobs.load_rejects_report(spark, odd).collect()
    stored = spark.read.parquet(f"{odd}/microblog_train.parquet").count()
    counted = sum(r["rows"] for r in report if r["corpus"] == "microblog_train")
    assert stored == loaded.count() + counted


def test_headline_scores_are_exported_once_per_row(spark, sf0001, scratch):
    import re
    out = f"{scratch}/headline_scores"
    scored = jobs.score_headline_test(spark, sf0001, output=out)
    records = spark.read.json(f"{out}/json").collect()
    assert len(records) == scored.count() == jobs.load_headlines_unlabelled(spark, sf0001).count()
    assert all(re.fullmatch(r"-?\d+\.\d{3}", r["sentiment score"]) for r in records)
    by_id = {}
    for r in scored.collect():
        by_id.setdefault(r["id"], set()).add(f"{r['sentiment_score']:.3f}")
    assert all(r["sentiment score"] in by_id[r["id"]] or r["sentiment score"] == "-0.000" for r in records)
