"""Semantic term families: word-sense ids and the frames they evoke.

Senses come from a lexicon of terms (lemmas and two-word phrases) and frames
from a lexicon of senses, both applied as side-table lookups over each row's
own lemmas and bigrams.  A second path reads senses and frames out of stored
annotator replies with native string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.binding import let2
from tickertone.functions.lookup import lookup_elements
from tickertone.functions.text import tokenize
from tickertone.operators.families import find_families
from tickertone.operators.lexical import bag_of_words, lemma_table, stop_word_table

# Whole-fragment patterns of a stored annotator reply.
REPLY_SPLIT = r'",\s*"'
SYNSET_FRAGMENT = r"""^bnsynset: http://[^\s"',]+/rdf/([A-Za-z0-9]+)\z"""
FRAMES_FRAGMENT = r"(?s)^frames: \[(.*)\]\z"
FRAME_PIECE_SPLIT = r",\s*"
FRAME_PIECE = r"""^u'http://[^\s"',]+/frame/([A-Za-z0-9_]+)'\z"""


def sense_table(sense_lexicon: DataFrame) -> DataFrame:
    """Each term's most common sense: smallest sense_rank, then smallest synset id."""
    best = F.min(F.struct("sense_rank", "synset"))
    return (sense_lexicon.where(F.col("term").isNotNull() & F.col("synset").isNotNull())
            .groupBy("term").agg(best.getField("synset").alias("synset")))


def frame_table(frame_lexicon: DataFrame) -> DataFrame:
    """Each sense's distinct frames, sorted by code point."""
    return (frame_lexicon.where(F.col("synset").isNotNull() & F.col("frame").isNotNull())
            .groupBy("synset").agg(F.array_sort(F.collect_set("frame")).alias("frames")))


def sense_candidates(lemmas: Column, bigrams: Column) -> Column:
    """Lemma 0, bigram 0, lemma 1, bigram 1, ... (a bigram only where it exists)."""
    def body(lems: Column, bigs: Column) -> Column:
        pairs = F.transform(
            lems, lambda x, i: F.filter(F.array(x, F.try_element_at(bigs, i + 1)), lambda c: c.isNotNull()))
        return F.flatten(pairs)
    return let2(lemmas, bigrams, body)


def annotate_synsets(df: DataFrame, sense_lexicon: DataFrame, row_key: str = "seq") -> DataFrame:
    """Add ``bnsynsets``: the sense of each lemma or bigram found in the lexicon, in text order."""
    out = df.withColumn("_candidates", sense_candidates(F.col("lemmas"), F.col("bigrams")))
    out = lookup_elements(out, "_candidates", "bnsynsets", sense_table(sense_lexicon), "term", "synset",
                          "map", row_key=row_key)
    return out.drop("_candidates")


def annotate_frames(df: DataFrame, frame_lexicon: DataFrame, row_key: str = "seq") -> DataFrame:
    """Add ``frames``: for each sense in ``bnsynsets``, in order, its sorted distinct frames."""
    return lookup_elements(df, "bnsynsets", "frames", frame_table(frame_lexicon), "synset", "frames",
                           "map_flatten", row_key=row_key, value_type="array<string>")


def enrich_semantics(df: DataFrame, lemma_forms: DataFrame, stop_words: DataFrame,
                     sense_lexicon: DataFrame, frame_lexicon: DataFrame,
                     row_key: str = "seq") -> DataFrame:
    """Add ``bnsynsets`` and ``frames`` to every row ([] when nothing matches).

    Lexical families are derived for the lookup when the rows lack them and are
    not added to the output.
    """
    columns = df.columns
    out = bag_of_words(df, lemma_forms, stop_words, row_key=row_key)
    out = annotate_synsets(out, sense_lexicon, row_key=row_key)
    out = annotate_frames(out, frame_lexicon, row_key=row_key)
    return out.select(*columns, "bnsynsets", "frames")


def add_term_families(df: DataFrame, lemma_forms: DataFrame, stop_words: DataFrame,
                      sense_lexicon: DataFrame, frame_lexicon: DataFrame,
                      row_key: str = "seq") -> DataFrame:
    """Add all five families: lemmas, bigrams, trigrams, bnsynsets, frames.

    Rows that already carry a ``lemmas`` column keep their lexical families unchanged.
    """
    if "lemmas" not in df.columns:
        found = find_families(tokenize(F.col("text")), lemma_table(lemma_forms), stop_word_table(stop_words),
                              sense_table(sense_lexicon), frame_table(frame_lexicon))
        if found is not None:
            return df.withColumn("_families", found).select(*df.columns, "_families.*")
    out = bag_of_words(df, lemma_forms, stop_words, row_key=row_key)
    out = annotate_synsets(out, sense_lexicon, row_key=row_key)
    return annotate_frames(out, frame_lexicon, row_key=row_key)


def extract_stored_annotations(responses: DataFrame) -> DataFrame:
    """Add ``bnsynsets`` and ``frames`` read from each stored annotator reply.

    The reply is split into quoted fragments; only fragments that match a
    pattern in full count.  ``bnsynset: <url>`` yields the URL's sense id and
    ``frames: [...]`` yields the frame name of each full ``u'<url>'`` piece.
    Order and repeats are kept; a null or unreadable reply gives [] and [].
    """
    empty = F.array().cast("array<string>")
    fragments = F.coalesce(F.split(F.col("response"), REPLY_SPLIT), empty)
    synsets = F.filter(
        F.transform(fragments, lambda f: F.regexp_extract(f, SYNSET_FRAGMENT, 1)), lambda s: s != "")

    def frames_of(fragment: Column) -> Column:
        body = F.regexp_extract(fragment, FRAMES_FRAGMENT, 1)
        pieces = F.split(body, FRAME_PIECE_SPLIT)
        names = F.transform(pieces, lambda p: F.regexp_extract(p, FRAME_PIECE, 1))
        return F.when(fragment.rlike(FRAMES_FRAGMENT), F.filter(names, lambda n: n != "")).otherwise(empty)

    frames = F.flatten(F.transform(fragments, frames_of))
    return responses.select("text", "response", synsets.alias("bnsynsets"), frames.alias("frames"))
