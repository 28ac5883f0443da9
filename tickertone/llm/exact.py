"""Exact duplicates: find repeated fingerprints with counting quotient filters, then compare texts.

Every task packs the fingerprints of its rows into filters, one for each range of
fingerprints.  The filters of a range are merged, which tells which fingerprints
occur more than once anywhere.  Only texts with such a fingerprint are moved and
compared, byte by byte; of a text with very many copies, each task sends one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.quotient_filter import FILTER_FIELDS, QuotientFilter, merge, pack, unpack
from tickertone.llm.tables import BROADCAST_ROWS, join_side_table, written

# Fingerprints that a task holds before it packs them, and that a range holds on average at most.
FILTER_ROWS = 1 << 22
# Parts into which rows of one fingerprint are dealt for a join by shuffling.
_SALTS = 64


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters unchanged."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # The built-in function is faster, and the same where all characters are ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def repeated_fingerprints(fingerprints: DataFrame, filter_rows: int = FILTER_ROWS) -> DataFrame:
    """Which values of ``fp`` (bigint, not null) occur more than once: one row for each, with its count ``n``."""
    spark = fingerprints.sparkSession
    ranges = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), fingerprints.count() // filter_rows)
    prefix_bits = ranges.bit_length()

    def filters(values: np.ndarray) -> pa.RecordBatch:
        distinct, counts = np.unique(values.view(np.uint64), return_counts=True)
        part = (distinct >> np.uint64(64 - prefix_bits)).astype(np.int64)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        packed = [{"part": int(part[a]), **pack(distinct[a:b], counts[a:b], prefix_bits)._asdict()}
                  for a, b in zip(starts, np.append(starts[1:], len(part)))]
        return pa.RecordBatch.from_pylist(packed)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy())
            rows += len(batch)
            if rows >= filter_rows:
                yield filters(np.concatenate(held))
                held, rows = [], 0
        if rows:
            yield filters(np.concatenate(held))

    def repeated(group: pa.Table) -> pa.Table:
        values, counts = merge([unpack(QuotientFilter(*(row[f] for f in QuotientFilter._fields)), row["part"], prefix_bits)
                                for row in group.to_pylist()])
        return pa.table({"fp": values[counts > 1].view(np.int64), "n": counts[counts > 1]})

    return (fingerprints.select("fp").mapInArrow(build, f"part bigint, {FILTER_FIELDS}")
            .groupBy("part").applyInArrow(repeated, "fp bigint, n bigint"))


def _having(texts: DataFrame, wanted: DataFrame, broadcast_rows: int) -> DataFrame:
    """Rows of ``texts`` whose fp is in ``wanted``, also if very many rows share one fp."""
    if wanted.count() <= broadcast_rows:
        return texts.join(F.broadcast(wanted), "fp", "left_semi")
    salted = wanted.select("fp", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    # Spark takes ``salted`` for no larger than ``wanted`` and would send all of it to every executor.
    return (texts.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)).cast("int"))
            .join(salted.hint("merge"), ["fp", "salt"], "left_semi").drop("salt"))


def exact_duplicates(documents: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The group of equal texts that every document belongs to.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Texts are equal if they are the same
    after lower-casing A-Z; null counts as empty.  Returns one row for each row: ``doc_id``, ``keep_id``
    (largest doc_id of the group), ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text).
    Rows that repeat the kept doc_id are all marked as kept.  Rows without doc_id are kept only if no
    row of their group has one.  An empty table gives an empty result.
    """
    normal = ascii_lower(F.coalesce("text", F.lit("")))
    texts = documents.select("doc_id", normal.alias("text")).withColumn("fp", F.xxhash64("text"))
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    rows = written(texts.select("doc_id", "fp", digest), "text-digests")
    repeated = written(repeated_fingerprints(rows).select("fp"), "repeated-fingerprints")
    groups = written(
        _having(texts, repeated, broadcast_rows).groupBy("fp", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("fp", digest, "keep_id", "group_size"), "equal-texts")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return join_side_table(rows, groups, ["fp", "digest"]).select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
