"""Nearest neighbours by inner product, from randomly rotated one-bit codes.

Vectors are centred and rotated at random, and of every coordinate only the sign is
kept, with two correction scalars.  Codes estimate inner products together with an
error bound.  The vectors that look best are compared in full, in double precision.  Then
only those are compared, too, whose upper bound reaches the k-th best score found so far.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm import files
from tickertone.session import cut_lineage

INDEX_ROWS = 8_192
QUERY_ROWS = 4_096
MAX_TASKS = 10_000
# Width of the error bound in standard errors of the estimate.
BOUND_ERRORS = 3.0
_QUERIES_AT_ONCE = 64
# Of the best estimates, so many times k are compared first.
_FIRST_LOOK = 3


def usable(vector: Column, dimensions: int) -> Column:
    """True for vectors of the given length that are finite throughout and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, distance to the centre, and how well the signs match the direction."""
    turned = (vectors - centre) @ turn.T
    lengths = np.linalg.norm(turned, axis=1)
    fit = np.abs(turned).sum(axis=1) / np.where(lengths > 0, lengths, 1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), lengths, np.where(lengths > 0, fit, 1.0)


def estimate(queries: np.ndarray, codes: np.ndarray, lengths: np.ndarray, fit: np.ndarray,
             centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of queries with coded vectors, and their error bounds."""
    dimensions = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    along = (queries @ turn.T).astype(np.float32) @ signs.T
    middle = queries @ centre
    scale = (lengths / fit / np.sqrt(dimensions)).astype(np.float32)
    spread = lengths * np.sqrt(np.maximum(0, 1 - fit ** 2)) / fit * BOUND_ERRORS / np.sqrt(max(1, dimensions - 1))
    # The small addition covers rounding.
    bound = np.linalg.norm(queries, axis=1)[:, None] * (spread + 1e-5 * (lengths + np.linalg.norm(centre)))
    return middle[:, None] + along * scale, bound


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  codes: np.ndarray, lengths: np.ndarray, fit: np.ndarray, centre: np.ndarray, turn: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its position, and ids and scores of the k nearest in the block, nearest first."""
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        some = queries[start:start + _QUERIES_AT_ONCE]
        near, bound = estimate(some, codes, lengths, fit, centre, turn)
        own = ids[None, :] == query_ids[start:start + _QUERIES_AT_ONCE, None]
        near[own] = -np.inf
        first = min(len(ids), _FIRST_LOOK * k)
        likely = np.argpartition(near, len(ids) - first, axis=1)[:, len(ids) - first:]
        for i, query in enumerate(some):
            scores = np.full(len(ids), -np.inf)
            looked = likely[i][near[i, likely[i]] > -np.inf]
            scores[looked] = (vectors[looked].astype(np.float64) * query).sum(axis=1)
            least = np.partition(scores, -k)[-k] if len(ids) > k else -np.inf
            rest = np.flatnonzero((near[i] + bound[i] >= least) & (scores == -np.inf) & (near[i] > -np.inf))
            scores[rest] = (vectors[rest].astype(np.float64) * query).sum(axis=1)
            chosen = np.flatnonzero(scores > -np.inf)
            best = chosen[np.lexsort((ids[chosen], -scores[chosen]))[:k]]
            yield start + i, ids[best], scores[best]


def _store(vectors: DataFrame, folder: str, rows: int, centre: np.ndarray | None, turn: np.ndarray) -> DataFrame:
    """Store vectors in files of at most ``rows``; those of the index (with a centre) also hold codes."""

    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        values = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        parts = {"ids": table["vec_id"].to_numpy(), "vectors": values}
        if centre is not None:
            parts |= zip(("codes", "lengths", "fit"), encode(values.astype(np.float64), centre, turn))
        out = io.BytesIO()
        np.savez(out, **parts)
        return pa.RecordBatch.from_pylist([{"file": files.write_file(folder, "vectors.npz", out.getvalue())}])

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            while len(batch):
                part = batch.slice(0, rows - size)
                batch = batch.slice(len(part))
                held.append(part)
                size += len(part)
                if size == rows:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    n_files = 1 + vectors.count() // rows
    return cut_lineage(vectors.repartition(n_files).mapInArrow(save, "file string"))


@lru_cache(maxsize=2)
def _load(address: str) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(files.read_file(address))))


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Reads ``vec_id`` and ``embedding``; ``is_query`` picks the queries among the
    rows.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties
    by smaller vec_id, fewer than k if there are fewer vectors.  A query doesn't
    find rows with its own vec_id.  Rows without vec_id, and vectors that are
    null, all zero, of a rare length, or hold null or non-finite values take no
    part.  A query that is repeated word for word is answered once.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                             F.col("embedding").cast("array<float>").alias("embedding"), is_query.alias("query"))
    lengths = rows.where("size(embedding) > 0").groupBy(F.size("embedding").alias("n")).count()
    common = lengths.orderBy(F.desc("count"), "n").first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    dimensions = common["n"]
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"), dimensions))
    means = rows.agg(F.array(*[F.avg(F.col("embedding")[i]) for i in range(dimensions)]).alias("mean")).first()["mean"]
    if means[0] is None:
        return spark.createDataFrame([], schema)
    centre, turn = np.array(means), rotation(dimensions)
    folder = files.new_folder(spark, "vectors")
    index = _store(rows.select("vec_id", "embedding"), folder, INDEX_ROWS, centre, turn)
    asked = _store(rows.where("query").select("vec_id", "embedding").distinct(), folder, QUERY_ROWS, None, turn)
    # One address for each few thousand queries; every index file meets every query file.
    asked_files = [r["file"] for r in asked.collect()]
    pairs = index.select("file", F.explode(F.array(*map(F.lit, asked_files)).cast("array<string>")).alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                block, queries = _load(pair["file"]), _load(pair["queries"])
                found = best_of_block(queries["ids"], queries["vectors"].astype(np.float64), centre=centre, turn=turn,
                                      k=k, **block)
                at, ids, scores = zip(*found)
                sizes = [len(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(queries["ids"][list(at)], sizes)),
                     pa.array([pair["queries"]] * sum(sizes)), pa.array(np.repeat(np.array(at), sizes)),
                     pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))],
                    names=["query_id", "asked_in", "asked_at", "vec_id", "score"])

    # Pairs are rows of a few bytes, which Spark would merge into one task if it were left to it.
    n_tasks = min(index.count() * max(1, len(asked_files)), MAX_TASKS)
    partial = pairs.repartition(n_tasks, "file", "queries").mapInArrow(
        search, "query_id bigint, asked_in string, asked_at bigint, vec_id bigint, score double")
    order = Window.partitionBy("asked_in", "asked_at").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
