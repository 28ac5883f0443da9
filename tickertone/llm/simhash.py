"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys.

Fingerprints are cut into three segments.  If two fingerprints differ in at most
four bits, then some two segments differ in at most two bits together.  Each
segment has one or six fuzzy keys (see ``golay``); pairing one segment's nearest
codeword with all keys of the other, and the reverse, gives at most eleven keys
for each pair of segments, and such fingerprints always share one.  Candidates
that share a key are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.components import connected_components
from tickertone.llm.golay import KEY_BITS, nearby_codewords
from tickertone.session import cut_lineage

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Rows of one key that are compared in one piece.  Larger keys are cut into
# chunks, and every pair of chunks is compared by itself.
CHUNK_ROWS = 20_000


def fingerprint_of(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles; 0 for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start:start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column (bigint holding the 64 bits) of a text column."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = (fingerprint_of(t.as_py(), shingle_words) for t in texts.cast(pa.binary()))
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return fingerprints(text)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row positions and keys; fingerprints within four bits of each other share a key."""
    bits = fingerprints.view(np.uint64)
    near = [nearby_codewords((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)) for at, width in SEGMENTS]
    rows, keys = [], []
    for pair, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        (left, n_left), (right, n_right) = near[a], near[b]
        for i, j in [(0, j) for j in range(right.shape[1])] + [(i, 0) for i in range(1, left.shape[1])]:
            valid = np.flatnonzero((i < n_left) & (j < n_right))
            rows.append(valid)
            keys.append((pair << 2 * KEY_BITS) + (left[valid, i] << KEY_BITS) + right[valid, j])
    return np.concatenate(rows), np.concatenate(keys).astype(np.int64)


def _keyed(fingerprints: DataFrame) -> DataFrame:
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                rows, keys = fuzzy_keys(part["fp"].to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), part["fp"].take(pa.array(rows)), part["rep"].take(pa.array(rows))],
                    names=["key", "fp", "rep"])

    return fingerprints.select("fp", "rep").mapInArrow(expand, "key bigint, fp bigint, rep bigint")


def link_group(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever fingerprints of a group are within ``max_bits``, one per newly reached member."""
    left = np.arange(len(fps))
    rest = fps
    sources, targets = [], []
    while len(left) > 1:
        queue = [left[0]]
        left, rest = left[1:], rest[1:]
        while queue and len(left):
            at = queue.pop()
            close = np.bitwise_count(rest ^ fps[at]) <= max_bits
            if close.any():
                found = left[close]
                sources.append(np.full(len(found), at))
                targets.append(found)
                queue.extend(found)
                left, rest = left[~close], rest[~close]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *sources]), np.concatenate([none, *targets])


def _links(keyed: DataFrame, max_bits: int) -> DataFrame:
    """Verified links among rows that share (key, part), read as sorted runs."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(ids: np.ndarray, fps: np.ndarray, reps: np.ndarray) -> Iterator[pa.RecordBatch]:
            edges = np.flatnonzero(np.any(ids[1:] != ids[:-1], axis=1)) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, len(ids)]
            shared = ends - starts > 1
            us, vs = [], []
            for start, end in zip(starts[shared].tolist(), ends[shared].tolist()):
                u, v = link_group(fps[start:end], max_bits)
                us.append(reps[start + u])
                vs.append(reps[start + v])
            if us:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(us)), pa.array(np.concatenate(vs))],
                                                 names=["u", "v"])

        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not len(batch):
                continue
            ids = np.stack([batch[c].to_numpy() for c in ("key", "part")], axis=1)
            fps, reps = batch["fp"].to_numpy().view(np.uint64), batch["rep"].to_numpy()
            # The last run may go on in the next batch, so it is held back.
            cut = int(np.flatnonzero(np.any(ids != ids[-1], axis=1))[-1]) + 1 if np.any(ids != ids[-1]) else 0
            if held and (cut or np.any(held[-1][0][-1] != ids[0])):
                yield from linked(*(np.concatenate(x) for x in zip(*held, (ids[:cut], fps[:cut], reps[:cut]))))
                held = []
            elif cut:
                yield from linked(ids[:cut], fps[:cut], reps[:cut])
            held.append((ids[cut:], fps[cut:], reps[cut:]))
        if held:
            yield from linked(*(np.concatenate(x) for x in zip(*held)))

    return (keyed.repartition("key", "part").sortWithinPartitions("key", "part")
            .select("key", "part", "fp", "rep").mapInArrow(scan, "u bigint, v bigint"))


def _in_parts(keyed: DataFrame, chunk_rows: int) -> DataFrame:
    """Add ``part``: 0 for most keys; rows of a large key go to every pair of chunks that holds theirs."""
    large = (keyed.groupBy("key").count().where(F.col("count") > chunk_rows)
             .select("key", F.ceil(F.col("count") / chunk_rows).alias("chunks")))
    own = F.pmod(F.xxhash64("fp"), F.col("chunks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1),
                        lambda other: F.least(own, other) * F.col("chunks") + F.greatest(own, other))
    return (keyed.join(large, "key", "left")
            .withColumn("part", F.explode(F.when(F.col("chunks").isNull(), F.array(F.lit(0).cast("bigint")))
                                          .otherwise(pairs)))
            .drop("chunks"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Fingerprint every document and name its group of near-duplicates.

    Reads ``doc_id`` and ``text``; returns one row per input row with ``doc_id``,
    ``fp`` (the 64 bits as a bigint) and ``component_id``, the least doc_id that
    links of at most ``max_bits`` (up to 4) differing bits lead to.

    Null, empty and blank texts have fingerprint 0 and link like any other.
    Rows that repeat a doc_id count as one document.  A row without doc_id gets
    a null component and links nothing.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    marked = cut_lineage(documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")))
    groups = cut_lineage(marked.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("rep")))
    repeated = (marked.groupBy("doc_id").agg(F.min("fp").alias("a"), F.max("fp").alias("b"))
                .where("a <> b").select("doc_id"))
    same_document = (marked.join(repeated, "doc_id", "left_semi").join(groups, "fp")
                     .select(F.col("doc_id").alias("u"), F.col("rep").alias("v")))
    links = _links(_in_parts(_keyed(groups), chunk_rows), max_bits)
    components = connected_components(links.unionByName(same_document)).select(F.col("node").alias("rep"), "component")
    named = groups.join(components, "rep", "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return marked.join(named, "fp", "left").select(
        "doc_id", "fp", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def fingerprint_text(fp: Column) -> Column:
    """The 64 bits as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
