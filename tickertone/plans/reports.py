"""Jobs that combine loading, fitting and scoring into answers for analysts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions import text as tx
from tickertone.functions.vectors import literal_doubles, unit_length
from tickertone.operators import semantics
from tickertone.operators.descent import LINEAR
from tickertone.operators.evaluation import cosine_aggregates, weighted_columns
from tickertone.operators.features import apply_selection
from tickertone.plans import jobs
from tickertone.plans.corpora import LABELLED, Lexicons, loaded, with_families
from tickertone.plans.modeling import examples, fit_and_predict_vectors, fit_linear, score_unlabelled, vectorise
from tickertone.session import cut_lineage, run_stamp, table_root
from tickertone.sources import loaders
from tickertone.sources.tables import json_lines, read_table


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a report table and return it as read back."""
    target = f"{table_root(df.sparkSession)}/reports/{name}/{run_stamp()}"
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)


def daily_symbol_sentiment(spark: SparkSession, data_dir: str, learner: str = "linear") -> DataFrame:
    """Mean predicted sentiment of each stock symbol per UTC day, over the unlabelled microblogs."""
    scored = jobs.score_microblog_test(spark, data_dir, learner=learner)
    posted = read_table(spark, data_dir, "microblog_test").select("seq", "created_at")
    # Whole days since 1970, so the session's time zone has no say.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    report = (scored.join(posted, "seq")
              .groupBy(F.upper(F.trim("cashtag")).alias("symbol"), day.alias("day"))
              .agg(F.count(F.lit(1)).alias("messages"), F.avg("sentiment_score").alias("mean_score")))
    return _stored(report, "daily_symbol_sentiment")


def cross_corpus_transfer(spark: SparkSession, data_dir: str, learner: str = "linear") -> DataFrame:
    """How well a model fitted on microblogs scores headlines, and the reverse."""
    corpora = {"microblog_text": jobs.prepare_microblog_training_text(spark, data_dir),
               "microblog_spans": jobs.prepare_microblog_training_spans(spark, data_dir),
               "headline": jobs.prepare_headline_training(spark, data_dir)}
    pairs = {"microblog_text": ["headline"], "microblog_spans": ["headline"],
             "headline": ["microblog_text", "microblog_spans"]}
    scores = []
    for source, targets in pairs.items():
        fitted = examples(corpora[source])
        vectors = [vectorise(corpora[t], fitted.selected).select(
            F.lit(t).alias("scored_on"), F.col("sentiment_score").alias("gold"), "seq", "indices", "values", "buckets")
            for t in targets]
        predicted = fit_and_predict_vectors(learner, fitted.rows, reduce(DataFrame.unionByName, vectors),
                                            ("scored_on", "gold"))
        scores.append(predicted.withColumnRenamed("prediction", "predicted")
                      .groupBy("scored_on").agg(*cosine_aggregates()).select("scored_on", *weighted_columns())
                      .select(F.lit(source).alias("fitted_on"), "scored_on", F.col("gold_rows").alias("scored_rows"), "score"))
    return reduce(DataFrame.unionByName, scores)


def explain_headline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each hash bucket adds to an unlabelled headline's score, and the headline's terms in it."""
    fitted = examples(jobs.prepare_headline_training(spark, data_dir))
    weights = literal_doubles(fit_linear(fitted.rows, LINEAR).weights[0, 0].tolist())
    # Terms and buckets list the same occurrences in the same order.
    rows = apply_selection(vectorise(jobs.prepare_headline_test(spark, data_dir), fitted.selected), fitted.selected)
    parts = rows.select("seq", F.arrays_zip("terms", "buckets").alias("hits"),
                        F.explode(F.arrays_zip("indices", unit_length(F.col("values")).alias("scaled"))).alias("at"))
    here = F.filter("hits", lambda h: h["buckets"] == F.col("at.indices"))
    return parts.select("seq", F.col("at.indices").alias("bucket"),
                        F.array_sort(F.array_distinct(F.transform(here, lambda h: h["terms"]))).alias("terms"),
                        (F.element_at(weights, F.col("at.indices") + 1) * F.col("at.scaled")).alias("contribution"))


def annotate_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senses and frames of every loaded message from the stored annotator replies.

    Texts without a usable reply are written, once each, to the report table ``annotation_requests``.
    """
    messages = reduce(DataFrame.unionByName, [
        loaded(spark, data_dir, corpus).select(F.lit(corpus).alias("corpus"), "seq", tx.sanitize(F.col("text")).alias("text"))
        for corpus in LABELLED])
    replies = (read_table(spark, data_dir, "annotator_responses")
               .where(F.col("response").startswith("[") & F.col("response").endswith("]"))
               .groupBy("text").agg(F.min("response").alias("response")))
    known = semantics.extract_stored_annotations(replies).drop("response").withColumn("answered", F.lit(True))
    _stored(messages.where("text <> ''").select("text").distinct().join(known, "text", "left_anti"), "annotation_requests")
    none = F.array().cast("array<string>")
    return messages.join(known, "text", "left").select(
        "corpus", "seq", F.coalesce("answered", F.lit(False)).alias("answered"),
        F.coalesce("bnsynsets", none).alias("bnsynsets"), F.coalesce("frames", none).alias("frames"))


def score_json_microblogs(spark: SparkSession, train_path: str, test_path: str, lexicons: Lexicons,
                          learner: str = "linear") -> DataFrame:
    """Score unlabelled microblogs delivered as JSON with a model fitted on labelled ones delivered alike.

    Scores are exported as JSON records.  Lines that can't be read are listed in the
    report table ``unreadable_lines``.  ``line`` is a message's number in its delivery.
    """
    train, bad_train = json_lines(spark, train_path, "microblog_train")
    test, bad_test = json_lines(spark, test_path, "microblog_test")
    _stored(bad_train.unionByName(bad_test), "unreadable_lines")
    prepared = [cut_lineage(with_families(rows, lexicons)) for rows in (
        loaders.load_microblogs_labelled(train, spans_mode=True), loaders.load_microblogs_unlabelled(test, spans_mode=True))]
    output = f"{table_root(spark)}/exports/json_microblogs/{run_stamp()}"
    return score_unlabelled(*prepared, output, learner).withColumnRenamed("seq", "line")


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of a message whose labels for the same symbol disagree, one row for each group of copies.

    Messages are copies if they have the same words in the same order, so case, blanks and
    punctuation don't matter.  Messages without words are left out.
    """
    rows = loaded(spark, data_dir, "microblog_train").select(
        "seq", "text", F.upper(F.trim("cashtag")).alias("symbol"), tx.tokenize(F.col("text")).alias("words"), "sentiment_score")
    return (rows.where(F.size("words") > 0).groupBy("symbol", "words").agg(
        F.min("seq").alias("first_seq"), F.min_by("text", "seq").alias("text"), F.sort_array(F.collect_list("seq")).alias("seqs"),
        F.min("sentiment_score").alias("lowest"), F.max("sentiment_score").alias("highest"))
        .where("lowest < highest").select("first_seq", "symbol", "text", "seqs", "lowest", "highest"))
