"""Load a corpus, add its five term families and store the enriched table.

Each corpus and mode has its own stored location; a stored copy is reused
only if its build completed and its inputs (raw table, dictionaries, mode and
enrichment version) are unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickertone.config import ENRICHMENT_VERSION
from tickertone.operators.lexical import bag_of_words
from tickertone.operators.semantics import add_term_families, enrich_semantics
from tickertone.session import fingerprint, spread, table_root
from tickertone.sources.loaders import load_corpus
from tickertone.sources.store import stored_table
from tickertone.sources.tables import read_table, table_path

SIDE_TABLES = ("lemma_forms", "stop_words", "sense_lexicon", "frame_lexicon")
LABELLED = {"microblog_train": True, "microblog_test": False, "headline_train": True, "headline_test": False}


@dataclass
class Lexicons:
    """The dictionaries the term families are built from."""

    lemma_forms: DataFrame
    stop_words: DataFrame
    sense_lexicon: DataFrame
    frame_lexicon: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Lexicons":
        return cls(*(read_table(spark, data_dir, name) for name in SIDE_TABLES))


def loaded(spark: SparkSession, data_dir: str, corpus: str, spans_mode: bool = False) -> DataFrame:
    """Rows of ``corpus`` as its loader gives them."""
    return load_corpus(read_table(spark, data_dir, corpus), corpus, spans_mode)


def with_families(df: DataFrame, lex: Lexicons) -> DataFrame:
    """Add lemmas, bigrams, trigrams, bnsynsets and frames."""
    return add_term_families(spread(df), lex.lemma_forms, lex.stop_words, lex.sense_lexicon, lex.frame_lexicon)


def with_lexical(df: DataFrame, lex: Lexicons) -> DataFrame:
    """Add lemmas, bigrams and trigrams."""
    return bag_of_words(spread(df), lex.lemma_forms, lex.stop_words)


def with_semantics(df: DataFrame, lex: Lexicons) -> DataFrame:
    """Add bnsynsets and frames only."""
    return enrich_semantics(spread(df), lex.lemma_forms, lex.stop_words, lex.sense_lexicon, lex.frame_lexicon)


def location(spark: SparkSession, corpus: str, spans_mode: bool, kind: str = "enriched",
             root: str | None = None) -> str:
    """Stored location of a corpus in a mode; text and span copies never share one."""
    mode = "spans" if spans_mode else "text"
    return f"{root or table_root(spark)}/{kind}/{corpus}_{mode}"


def corpus_files(data_dir: str, corpus: str) -> list[str]:
    """The files that a prepared corpus is made from."""
    return [table_path(data_dir, corpus)] + [table_path(data_dir, t) for t in SIDE_TABLES]


def prepare_corpus(spark: SparkSession, data_dir: str, corpus: str, spans_mode: bool = False,
                   refresh: bool = False, root: str | None = None) -> DataFrame:
    """Loaded rows of ``corpus`` with all five families, stored and read back."""
    lex = Lexicons.read(spark, data_dir)
    digest = fingerprint(spark, corpus_files(data_dir, corpus), corpus, spans_mode, "families", ENRICHMENT_VERSION)
    return stored_table(
        spark, location(spark, corpus, spans_mode, "enriched", root),
        lambda: with_families(loaded(spark, data_dir, corpus, spans_mode), lex), digest, refresh)


def materialize_enriched(spark: SparkSession, data_dir: str, corpus: str = "microblog_train",
                         spans_mode: bool = False, refresh: bool = False, root: str | None = None) -> DataFrame:
    """Loaded rows of ``corpus`` with bnsynsets and frames, stored and read back."""
    lex = Lexicons.read(spark, data_dir)
    digest = fingerprint(spark, corpus_files(data_dir, corpus), corpus, spans_mode, "senses", ENRICHMENT_VERSION)
    return stored_table(
        spark, location(spark, corpus, spans_mode, "senses", root),
        lambda: with_semantics(loaded(spark, data_dir, corpus, spans_mode), lex), digest, refresh)
