"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, but never more than a set
number of copies of itself.  Every document first gets the whole copies its source
calls for.  For the rest, documents are ordered by random odds divided by their odds
of inclusion, and taken in that order until the source's target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.tables import join_side_table, numbered, written

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
SEED = 17


def word_count(text: Column) -> Column:
    """Number of words divided by ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share the words of all sources by weight; what a source can't take goes to the others.

    ``sizes`` has one row for each source with its ``source_size``.  Sources in
    code point order, null last, get the given weights in turn.  Adds ``number``
    (that order) and ``target``.
    """
    ranked = numbered(sizes, [F.col("source").asc_nulls_last()], "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    offers = ranked.withColumn("weight", weight).withColumn("most", max_copies * F.col("source_size"))
    # Sources reach their limit in the order of limit to weight.
    order = [F.col("most") / F.col("weight"), F.col("number")]
    offers = numbered(numbered(offers, order, "most_before", F.col("most")), order, "weight_before", F.col("weight"))
    whole = offers.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    size, total = whole["size"] or 0, whole["weight"] or 0
    full = ((F.lit(size) - F.col("most_before")) * F.col("weight")
            >= F.col("most") * (F.lit(total) - F.col("weight_before")))
    offers = written(offers.withColumn("full", full), "offers")
    left = offers.agg(F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).alias("given"),
                      F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).alias("weight")).first()
    each = (size - (left["given"] or 0)) / (left["weight"] or 1)
    return offers.select("source", "source_size", "number", F.when(F.col("full"), F.col("most").cast("double"))
                         .otherwise(F.col("weight") * F.lit(float(each))).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = SEED) -> DataFrame:
    """Say how many copies of each document a mix takes.

    Reads ``doc_id``, ``text`` and ``source``.  Returns (row, size, source_size,
    target, copies): ``row`` holds the input's columns, ``size`` the text's words.
    Longer texts are somewhat likelier to get an extra copy.  The draw depends on
    doc_id, text and ``seed`` alone, so a rerun agrees; rows equal in both share
    one fate.  Null sources form a source of their own.  Texts without words have
    size 0 and get the whole copies of their source only.
    """
    size = word_count(F.col("text"))
    length = 1 + F.log1p(size)
    row = F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row")
    draw = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    marked = documents.select(row, "source", size.alias("size"), length.alias("length"), draw.alias("draw"))
    narrow = written(marked.drop("row"), "sizes")
    totals = narrow.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.sum(F.col("length") * F.col("size")).alias("length_size"))
    targets = source_targets(totals.select("source", "source_size"), weights, max_copies)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = written(
        totals.select(F.col("source").alias("of_source"), "length_size")
        .join(targets, F.col("of_source").eqNullSafe(F.col("source"))).drop("of_source")
        .withColumn("whole", copies.cast("bigint"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "plan")
    by_source = plan.withColumnRenamed("source", "of_source")
    same_source = F.col("source").eqNullSafe(F.col("of_source"))

    chance = F.least(F.lit(1.0), F.col("rest") * F.col("length") / F.col("length_size"))
    odds = F.when(chance > 0, F.col("draw") / (1 - F.col("draw")) * (1 - chance) / chance)
    ordered = numbered(
        join_side_table(narrow, by_source, same_source, "inner").withColumn("odds", odds)
        .where("size > 0 and odds is not null").select("number", "odds", "draw", "size", "rest"),
        [F.col("number"), F.col("odds"), F.col("draw")], "before", F.col("size"))
    starts = ordered.groupBy("number").agg(F.min("before").alias("start"))
    # A text is taken if at least half of it fits, which ends nearest to the target.
    taken = (join_side_table(ordered, starts, "number")
             .where(F.col("before") - F.col("start") + F.col("size") / 2 <= F.col("rest"))
             .groupBy("number").agg(F.max(F.struct("odds", "draw")).alias("cut")))
    by_source = written(by_source.join(taken, "number", "left"), "cuts")
    extra = F.when((F.col("size") > 0) & (F.struct(odds.alias("odds"), "draw") <= F.col("cut")), 1).otherwise(0)
    return join_side_table(marked, by_source, same_source, "inner").select(
        "row", "size", "source_size", "target", (F.col("whole") + extra).alias("copies"))
