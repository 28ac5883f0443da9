"""Ready-to-run jobs, each taking a session and a folder of raw tables.

Every function reads the raw tables under ``data_dir`` (and the dictionaries
beside them), runs one job of the library end to end and returns a DataFrame.
Stored intermediate tables (enriched corpora, reports, exports) go under the
session's shared table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.config import DEFAULT_BUDGETS
from tickertone.functions import text as tx
from tickertone.operators import lexical, ranking, semantics
from tickertone.plans.corpora import Lexicons, loaded, materialize_enriched, prepare_corpus
from tickertone.session import cut_lineage, run_stamp, table_root
from tickertone.sources import loaders
from tickertone.sources.tables import corpus_scan as scan_table
from tickertone.sources.tables import read_table

# ---------------------------------------------------------------- sources


def corpus_scan(spark: SparkSession, data_dir: str, table: str = "microblog_train") -> DataFrame:
    """A raw corpus with its declared schema, every stored row and value unchanged."""
    return scan_table(spark, data_dir, table)


def load_microblogs_labelled(spark: SparkSession, data_dir: str, spans_mode: bool = False) -> DataFrame:
    return loaded(spark, data_dir, "microblog_train", spans_mode)


def load_microblogs_unlabelled(spark: SparkSession, data_dir: str, spans_mode: bool = False) -> DataFrame:
    return loaded(spark, data_dir, "microblog_test", spans_mode)


def load_headlines_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded(spark, data_dir, "headline_train")


def load_headlines_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded(spark, data_dir, "headline_test")


def select_rename(spark: SparkSession, data_dir: str,
                  columns: tuple[str, ...] = ("seq", "id", "cashtag", "message.body")) -> DataFrame:
    """Requested source columns of the labelled microblogs under canonical names."""
    return loaders.select_rename(read_table(spark, data_dir, "microblog_train"), list(columns))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled microblog rows with no null among seq, id, cashtag, text and the raw label."""
    raw = read_table(spark, data_dir, "microblog_train")
    cols = ["seq", "id", "cashtag", "text", "sentiment_score"]
    return loaders.drop_incomplete(raw.select(*cols), cols)


def cast_id(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "microblog_train")
    return raw.select("seq", loaders.cast_id(raw, "id"))


def cast_score(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "microblog_train")
    return raw.select("seq", F.col("sentiment_score").alias("raw_score"),
                      tx.parse_label(F.col("sentiment_score")).alias("sentiment_score"))


def join_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = loaders.with_row_copies_dropped(read_table(spark, data_dir, "microblog_train").select("seq", "spans"))
    return raw.select("seq", tx.join_spans(F.col("spans")).alias("text"))


def clean_delimited_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "microblog_test")
    return raw.select("seq", tx.clean_delimited_spans(F.col("spans")).alias("text"))


def sanitize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load_microblogs_labelled(spark, data_dir)
    return rows.select("seq", "text", tx.sanitize(F.col("text")).alias("clean_text"))


def load_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each whole-message loader drops or merges, per corpus and reason."""
    parts = [
        loaders.load_rejects(read_table(spark, data_dir, corpus), corpus, repeats_possible=(corpus == "microblog_train"))
        for corpus in ("microblog_train", "microblog_test", "headline_train", "headline_test")
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, label sum and mean of the labelled microblogs (text and span mode) and headlines."""
    parts = [
        loaders.label_stats(loaded(spark, data_dir, "microblog_train", False), "microblog_text"),
        loaders.label_stats(loaded(spark, data_dir, "microblog_train", True), "microblog_spans"),
        loaders.label_stats(loaded(spark, data_dir, "headline_train"), "headline"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages joined to their parsed scores on seq (inner join)."""
    raw = read_table(spark, data_dir, "microblog_train")
    messages = loaders.with_row_copies_dropped(
        raw.select("seq", "id", "cashtag", "text").na.drop(subset=["id", "cashtag", "text"]))
    scores = loaders.with_row_copies_dropped(
        raw.select("seq", tx.parse_label(F.col("sentiment_score")).alias("sentiment_score"))
           .na.drop(subset=["sentiment_score"]))
    return messages.join(scores, "seq", "inner")


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled message per distinct text: the row with the smallest seq."""
    rows = load_microblogs_labelled(spark, data_dir)
    first = F.min(F.struct("seq", "id", "cashtag", "sentiment_score"))
    return rows.groupBy("text").agg(first.alias("r")).select(
        "text", "r.seq", "r.id", "r.cashtag", "r.sentiment_score")


def cashtag_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled message and distinct stock symbol it mentions."""
    rows = load_microblogs_labelled(spark, data_dir)
    return rows.select("seq", F.explode(tx.cashtags(F.col("text"))).alias("target"))


# ---------------------------------------------------------------- lexical family


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load_microblogs_labelled(spark, data_dir)
    return lexical.tokenize(rows).select("seq", "tokens")


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = Lexicons.read(spark, data_dir)
    rows = lexical.tokenize(load_microblogs_labelled(spark, data_dir))
    return lexical.lemmatize(rows, lex.lemma_forms).select("seq", "lemmas")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = Lexicons.read(spark, data_dir)
    rows = lexical.lemmatize(lexical.tokenize(load_microblogs_labelled(spark, data_dir)), lex.lemma_forms)
    return lexical.remove_stopwords(rows, lex.stop_words).select("seq", "lemmas")


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = Lexicons.read(spark, data_dir)
    rows = lexical.bag_of_words(load_microblogs_labelled(spark, data_dir), lex.lemma_forms, lex.stop_words)
    return rows.select("seq", "bigrams", "trigrams")


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = Lexicons.read(spark, data_dir)
    return lexical.bag_of_words(load_microblogs_labelled(spark, data_dir), lex.lemma_forms, lex.stop_words)


# ---------------------------------------------------------------- semantic family


def annotate_synsets(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = Lexicons.read(spark, data_dir)
    rows = lexical.bag_of_words(load_microblogs_labelled(spark, data_dir), lex.lemma_forms, lex.stop_words)
    return semantics.annotate_synsets(rows, lex.sense_lexicon).select("seq", "bnsynsets")


def annotate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = Lexicons.read(spark, data_dir)
    rows = lexical.bag_of_words(load_microblogs_labelled(spark, data_dir), lex.lemma_forms, lex.stop_words)
    rows = semantics.annotate_synsets(rows, lex.sense_lexicon)
    return semantics.annotate_frames(rows, lex.frame_lexicon).select("seq", "frames")


def extract_stored_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return semantics.extract_stored_annotations(read_table(spark, data_dir, "annotator_responses"))


def enrich_semantics(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = Lexicons.read(spark, data_dir)
    return semantics.enrich_semantics(load_microblogs_labelled(spark, data_dir), lex.lemma_forms,
                                      lex.stop_words, lex.sense_lexicon, lex.frame_lexicon)


# ---------------------------------------------------------------- stored corpora


def materialize_enriched_microblogs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_enriched(spark, data_dir, "microblog_train", spans_mode=False)


def refresh_enriched_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored labelled-microblog senses table and serve the new copy."""
    return materialize_enriched(spark, data_dir, "microblog_train", spans_mode=False, refresh=True)


def prepare_microblog_training_text(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    return prepare_corpus(spark, data_dir, "microblog_train", False, refresh)


def prepare_microblog_training_spans(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    return prepare_corpus(spark, data_dir, "microblog_train", True, refresh)


def prepare_microblog_test_text(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    return prepare_corpus(spark, data_dir, "microblog_test", False, refresh)


def prepare_microblog_test_spans(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    return prepare_corpus(spark, data_dir, "microblog_test", True, refresh)


def prepare_headline_training(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    return prepare_corpus(spark, data_dir, "headline_train", False, refresh)


def prepare_headline_test(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    return prepare_corpus(spark, data_dir, "headline_test", False, refresh)


def message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = prepare_microblog_training_text(spark, data_dir)
    return rows.select("seq", "id", "text", "frames", "sentiment_score")


# ---------------------------------------------------------------- term ranking


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.vocabulary(prepare_microblog_training_text(spark, data_dir))


def term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.term_scores(prepare_microblog_training_text(spark, data_dir))


def rank_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term of every family with its gap-free strength rank."""
    from tickertone.operators.indexing import sequential_index
    scored = ranking.term_scores(prepare_microblog_training_text(spark, data_dir), with_numerator=True)
    ordered = sequential_index(scored, [F.col("family").asc(), *ranking.strength_order()], "_idx")
    firsts = ordered.groupBy("family").agg(F.min("_idx").alias("_first"))
    return ordered.join(firsts, "family").select(
        "family", "term", (F.col("_idx") - F.col("_first") + 1).cast("int").alias("rank"), "score")


def top_terms(spark: SparkSession, data_dir: str, budgets: dict | None = None) -> DataFrame:
    scored = ranking.term_scores(prepare_microblog_training_text(spark, data_dir), with_numerator=True)
    return ranking.top_terms(scored, budgets or DEFAULT_BUDGETS).select("family", "term", "rank", "score")


def polar_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten strongest positive and negative lemmas of the labelled headlines."""
    rows = prepare_headline_training(spark, data_dir)
    return ranking.polar_terms(ranking.term_scores(rows, ("lemmas",), with_numerator=True))


def polar_terms_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Which lemmas most signal positive and negative sentiment in the raw labelled microblogs.

    The report is also written as a Parquet table (under the shared table
    folder unless ``output`` is given) and returned as read back.
    """
    lex = Lexicons.read(spark, data_dir)
    rows = lexical.bag_of_words(load_microblogs_labelled(spark, data_dir), lex.lemma_forms, lex.stop_words)
    report = ranking.polar_terms(ranking.term_scores(rows, ("lemmas",), with_numerator=True))
    target = output or f"{table_root(spark)}/reports/polar_terms/{run_stamp()}"
    report.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.approx_vocabulary_size(prepare_microblog_training_text(spark, data_dir))


# ---------------------------------------------------------------- features


def keep_top_terms(spark: SparkSession, data_dir: str, budget: int = 1000) -> DataFrame:
    """Each message's lemmas filtered to the table's top lemmas, order and repeats kept."""
    from tickertone.functions.lookup import lookup_elements
    rows = prepare_microblog_training_text(spark, data_dir)
    top = ranking.top_terms(ranking.term_scores(rows, ("lemmas",), with_numerator=True), {"lemmas": budget})
    kept = lookup_elements(rows, "lemmas", "kept", top.select("term"), "term", None, "keep")
    return kept.select("seq", F.col("kept").alias("lemmas"))


def concat_families(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickertone.config import FAMILIES
    rows = prepare_microblog_training_text(spark, data_dir)
    arrays = [F.coalesce(F.col(f), F.array().cast("array<string>")) for f in FAMILIES]
    return rows.select("seq", F.concat(*arrays).alias("terms"))


def select_features(spark: SparkSession, data_dir: str, budgets: dict | None = None) -> DataFrame:
    """Top terms chosen on the labelled microblogs, applied to the unlabelled ones."""
    from tickertone.operators.features import apply_selection, select_terms
    selected = select_terms(prepare_microblog_training_text(spark, data_dir), budgets or DEFAULT_BUDGETS)
    return apply_selection(prepare_microblog_test_text(spark, data_dir), selected).select("seq", "terms")


def _training_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickertone.operators.features import add_buckets, add_term_counts, select_terms
    rows = prepare_microblog_training_text(spark, data_dir)
    return add_term_counts(add_buckets(rows, select_terms(rows)))


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, bucket, count of the selected terms of each labelled microblog."""
    counted = _training_counts(spark, data_dir)
    return counted.select("seq", F.explode(F.arrays_zip("indices", "counts")).alias("e")).select(
        "seq", F.col("e.indices").alias("bucket"), F.col("e.counts").alias("count"))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickertone.operators.features import idf_weights as weights
    return weights(_training_counts(spark, data_dir))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickertone.operators.features import tfidf_fitted_on_self
    weighted = tfidf_fitted_on_self(_training_counts(spark, data_dir))
    return weighted.select("seq", F.explode(F.arrays_zip("indices", "values")).alias("e")).select(
        "seq", F.col("e.indices").alias("bucket"), F.col("e.values").alias("value"))


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickertone.plans.modeling import examples
    return examples(prepare_microblog_training_text(spark, data_dir)).rows


# ---------------------------------------------------------------- folds


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickertone.operators.folds import row_index as index
    return index(load_microblogs_labelled(spark, data_dir).select("seq")).select("seq", "idx")


def contiguous_folds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    from tickertone.operators.folds import folded
    return folded(load_microblogs_labelled(spark, data_dir).select("seq"), k).select("seq", "idx", "fold")


def fold_term_scores(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    from tickertone.operators.folds import fold_term_scores as scores
    from tickertone.operators.folds import with_folds
    f = with_folds(prepare_microblog_training_text(spark, data_dir), k)
    return scores(f, k).drop("numerator")


def fold_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    from tickertone.plans.validation import fold_examples
    vec = fold_examples(prepare_microblog_training_text(spark, data_dir), k)
    return vec.select(F.col("vfold").alias("fold"), "part", "seq",
                      F.explode(F.arrays_zip("indices", "values")).alias("e")).select(
        "fold", "part", "seq", F.col("e.indices").alias("bucket"), F.col("e.values").alias("value"))


def constant_baseline_score(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    from tickertone.plans.validation import constant_baseline
    parts = [
        constant_baseline(loaded(spark, data_dir, "microblog_train", False), k).select(
            F.lit("microblog_text").alias("corpus"), "score"),
        constant_baseline(loaded(spark, data_dir, "microblog_train", True), k).select(
            F.lit("microblog_spans").alias("corpus"), "score"),
        constant_baseline(loaded(spark, data_dir, "headline_train"), k).select(
            F.lit("headline").alias("corpus"), "score"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- learners


def linear_regression(spark: SparkSession, data_dir: str, unit_length: bool = True) -> DataFrame:
    from tickertone.operators.descent import LINEAR
    from tickertone.plans.modeling import weights_of
    return weights_of(spark, prepare_microblog_training_text(spark, data_dir), LINEAR, unit_length)


def ridge_regression(spark: SparkSession, data_dir: str, unit_length: bool = True) -> DataFrame:
    from tickertone.operators.descent import RIDGE
    from tickertone.plans.modeling import weights_of
    return weights_of(spark, prepare_microblog_training_text(spark, data_dir), RIDGE, unit_length)


def lasso_regression(spark: SparkSession, data_dir: str, unit_length: bool = True) -> DataFrame:
    from tickertone.operators.descent import LASSO
    from tickertone.plans.modeling import weights_of
    return weights_of(spark, prepare_microblog_training_text(spark, data_dir), LASSO, unit_length)


def fit_predict(spark: SparkSession, data_dir: str, learner: str = "linear", seed: int = 42) -> DataFrame:
    """A learner fitted on the labelled microblogs, predicting the unlabelled ones."""
    from tickertone.plans.modeling import fit_predict as run
    return run(prepare_microblog_training_text(spark, data_dir), prepare_microblog_test_text(spark, data_dir), learner,
               seed=seed)


def _export_dir(spark: SparkSession, name: str) -> str:
    return f"{table_root(spark)}/exports/{name}/{run_stamp()}"


def score_unlabelled(spark: SparkSession, data_dir: str, output: str | None = None,
                     learner: str = "linear") -> DataFrame:
    """Whole-message microblogs scored by a learner, exported as JSON records."""
    from tickertone.plans.modeling import score_unlabelled as run
    return run(prepare_microblog_training_text(spark, data_dir), prepare_microblog_test_text(spark, data_dir),
               output or _export_dir(spark, "microblogs_text"), learner)


def score_microblog_test(spark: SparkSession, data_dir: str, output: str | None = None,
                         clip: bool = False, learner: str = "linear") -> DataFrame:
    """Span-mode microblogs scored per cashtag by a learner, exported as JSON records."""
    from tickertone.plans.modeling import score_unlabelled as run
    return run(prepare_microblog_training_spans(spark, data_dir), prepare_microblog_test_spans(spark, data_dir),
               output or _export_dir(spark, "microblogs_spans"), learner, clip)


def score_headline_test(spark: SparkSession, data_dir: str, output: str | None = None,
                        clip: bool = False, learner: str = "linear") -> DataFrame:
    """Headlines scored by a learner, exported as JSON records."""
    from tickertone.operators.kernel import HEADLINE
    from tickertone.plans.modeling import score_unlabelled as run
    return run(prepare_headline_training(spark, data_dir), prepare_headline_test(spark, data_dir),
               output or _export_dir(spark, "headlines"), learner, clip, with_cashtag=False, kernel=HEADLINE)


def export_labelled_csv(spark: SparkSession, data_dir: str, output: str | None = None,
                        single_file: bool = False) -> DataFrame:
    """Write the labelled headlines as CSV, in one file on request, and return the rows read back."""
    from tickertone.sources.export import export_labelled_csv as write, read_labelled_csv
    target = output or f"{table_root(spark)}/exports/{run_stamp()}/headline_train_csv"
    write(load_headlines_labelled(spark, data_dir), target, single_file)
    return read_labelled_csv(spark, target)


# ---------------------------------------------------------------- validation


def cross_validate(spark: SparkSession, data_dir: str, k: int = 10, learner: str = "linear") -> DataFrame:
    from tickertone.plans.validation import cross_validate as run
    return run(prepare_microblog_training_text(spark, data_dir), learner, k)


def cross_validate_distinct(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """As cross_validate, on the earliest row of each distinct message text only."""
    from tickertone.plans.validation import cross_validate as run
    prepared = prepare_microblog_training_text(spark, data_dir)
    firsts = distinct_messages(spark, data_dir).select("seq")
    return run(prepared.join(firsts, "seq", "left_semi"), k=k)


def random_forest_regression(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Thirty-tree forest fitted on the labelled microblogs, predicting the unlabelled ones."""
    return fit_predict(spark, data_dir, "forest", seed)


def range_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickertone.operators.kernel import range_scale as ranges
    return ranges(training_examples(spark, data_dir))


def _kernel_model(prepared: DataFrame, preset: dict):
    from tickertone.operators.kernel import fit_kernel
    from tickertone.plans.modeling import examples
    ex = examples(prepared)
    return ex, fit_kernel(cut_lineage(ex.rows), **preset)


def svr_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel regressions fitted on the labelled microblogs and headlines, by ``corpus``: landmarks and coefficients."""
    from tickertone.operators.kernel import HEADLINE, MICROBLOG, model_table
    _, microblog = _kernel_model(prepare_microblog_training_text(spark, data_dir), MICROBLOG)
    _, headline = _kernel_model(prepare_headline_training(spark, data_dir), HEADLINE)
    return (model_table(spark, microblog).select(F.lit("microblog").alias("corpus"), "*")
            .unionByName(model_table(spark, headline).select(F.lit("headline").alias("corpus"), "*")))


def svr_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel regression fitted on the labelled microblogs, scoring the unlabelled ones."""
    from tickertone.operators.kernel import MICROBLOG, predict_kernel
    from tickertone.plans.modeling import vectorise
    ex, model = _kernel_model(prepare_microblog_training_text(spark, data_dir), MICROBLOG)
    test = vectorise(prepare_microblog_test_text(spark, data_dir), ex.selected)
    return predict_kernel(test, model)


def feature_ablation(spark: SparkSession, data_dir: str, learner: str = "linear") -> DataFrame:
    from tickertone.plans.validation import feature_ablation as run
    return run(prepare_microblog_training_text(spark, data_dir), learner)


# ---------------------------------------------------------------- streams


def stream_enrich_microblogs(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickertone.streaming.jobs import stream_enrich_microblogs as run
    return run(spark, data_dir)


def stream_score_microblogs(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickertone.streaming.jobs import stream_score_microblogs as run
    return run(spark, data_dir, prepare_microblog_training_text(spark, data_dir))


def stream_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickertone.streaming.jobs import stream_term_statistics as run
    return run(spark, data_dir)


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    return ranking.one_pass_top_terms(prepare_microblog_training_text(spark, data_dir), "lemmas", k)
