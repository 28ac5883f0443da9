from pyspark.sql import functions as F

from tickertone.config import FAMILIES
from tickertone.functions.text import tokenize
from tickertone.operators.families import find_families
from tickertone.operators.lexical import bag_of_words, lemma_table, stop_word_table
from tickertone.operators.semantics import add_term_families, annotate_frames, annotate_synsets, frame_table, sense_table

TEXTS = ["Profits were up, profits WERE up", "the the", "", None, "up", "$ABC gains the day", "profits the up gains é"]


def test_all_families_at_once_equal_those_found_step_by_step(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "seq long, text string").coalesce(1)
    forms = spark.createDataFrame([("profits", "profit"), ("were", "be"), ("gains", "gain"), ("gains", "gains")], "form string, lemma string")
    stops = spark.createDataFrame([("the",), ("be",), ("the",), ("Up",)], "word string")
    senses = spark.createDataFrame([("profit", "s2", 2), ("profit", "s1", 1), ("profit up", "s3", 1), ("gain", "s4", 1)],
                                   "term string, synset string, sense_rank int")
    frames = spark.createDataFrame([("s1", "B"), ("s1", "A"), ("s1", "B"), ("s3", "C")], "synset string, frame string")
    steps = annotate_frames(annotate_synsets(bag_of_words(rows, forms, stops), senses), frames)
    side = (lemma_table(forms), stop_word_table(stops), sense_table(senses), frame_table(frames))
    found = rows.select("seq", "text", find_families(tokenize(F.col("text")), *side).alias("f")).select("seq", "text", "f.*")
    first = {r["seq"]: r for r in found.collect()}
    assert first == {r["seq"]: r for r in steps.select(*found.columns).collect()}
    assert [first[0][f] for f in FAMILIES] == [
        ["profit", "up", "profit", "up"], ["profit up", "up profit", "profit up"], ["profit up profit", "up profit up"],
        ["s1", "s3", "s1", "s3"], ["A", "B", "C", "A", "B", "C"]]
    assert first == {r["seq"]: r for r in add_term_families(rows, forms, stops, senses, frames).collect()}
    assert find_families(tokenize(F.col("text")), *side, max_entries=1) is None
