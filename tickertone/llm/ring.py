"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard has many points on a ring of hash values.  A document belongs to the
next point clockwise from its text's hash, so equal texts sit side by side.  A
shard takes documents up to its capacity; the rest go on clockwise to shards that
have room.  Capacities add up to the number of documents, so shard sizes differ by
one row at most, and a changed shard count moves far fewer rows than dealing anew.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.tables import numbered

VIRTUAL_NODES = 100
# Pieces into which ranks are divided to look up their range.
_LOOKUP_CELLS = 4096


def _fill(points: list[tuple[int, int]], total: int, shards: int) -> list[tuple[int, int, int, int]]:
    """Rank ranges (start, end, shard, first slot) for ring ``points`` (documents before it, shard)."""
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    ranges: list[tuple[int, int, int, int]] = []

    def place(start: int, end: int, shard: int) -> int:
        took = min(end - start, room[shard])
        if took:
            ranges.append((start, start + took, shard, used[shard]))
            room[shard] -= took
            used[shard] += took
        return start + took

    spill: list[list[tuple[int, int]]] = [[] for _ in points]
    at = 0
    for i, (before, shard) in enumerate(points):
        if (rest := place(at, before, shard)) < before:
            spill[i].append((rest, before))
        at = before
    if at < total and (rest := place(at, total, points[0][1])) < total:
        spill[0].append((rest, total))
    carried: deque[tuple[int, int]] = deque()
    for lap in range(2):
        for i, (_, shard) in enumerate(points):
            if lap == 0:
                carried.extend(spill[i])
            while carried and room[shard]:
                start, end = carried.popleft()
                if (rest := place(start, end, shard)) < end:
                    carried.appendleft((rest, end))
    return ranges


def assign_shards(documents: DataFrame, text: Column, tie_break: Column, shards: int,
                  virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within each shard).

    All rows and columns are kept; input columns named ``shard`` or ``slot`` are
    replaced.  Null texts share one place on the ring.  Rows with equal text are
    ordered by ``tie_break``; rows equal in both are interchangeable.  An empty
    table stays empty.
    """
    spark = documents.sparkSession
    keys = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"),
                            F.xxhash64(text).alias("at"), F.lit(None).cast("int").alias("point"),
                            tie_break.alias("tie"))
    points = spark.range(shards * virtual_nodes).select(
        F.lit(None).cast(keys.schema["row"].dataType).alias("row"),
        F.xxhash64(F.lit("shard"), F.col("id")).alias("at"), F.floor(F.col("id") / virtual_nodes).cast("int").alias("point"),
        F.lit(None).cast(keys.schema["tie"].dataType).alias("tie"))
    # A point comes after the documents that share its place.
    ring = numbered(keys.unionByName(points), [F.col("at"), F.col("point").asc_nulls_first(), F.col("tie")], "rank")
    # One row for each virtual node, however many documents there are.
    marks = ring.where("point is not null").select("rank", "point").orderBy("rank").collect()
    total = ring.where("point is null").count()
    starts = [m["rank"] - i for i, m in enumerate(marks)]
    ranges = _fill(list(zip(starts, (m["point"] for m in marks))), total, shards)
    # Ranks on the ring count the points passed so far, too.
    width = max(1, -(-(total + len(marks)) // _LOOKUP_CELLS))
    cells = []
    for start, end, shard, slot in ranges:
        passed = bisect_right(starts, start)
        first, last = start + passed, end - 1 + passed
        cells += [(c, first, last, shard, slot - first) for c in range(first // width, last // width + 1)]
    lookup = spark.createDataFrame(cells, "of_cell bigint, first bigint, last bigint, shard int, shift bigint")
    # At most the number of ranges plus the number of cells.
    placed = ring.where("point is null").withColumn("cell", F.floor(F.col("rank") / width)).join(
        F.broadcast(lookup), (F.col("cell") == F.col("of_cell")) & F.col("rank").between(F.col("first"), F.col("last")))
    kept = [c for c in documents.columns if c not in ("shard", "slot")]
    return placed.select(*[F.col("row").getField(c).alias(c) for c in kept], "shard",
                         (F.col("rank") + F.col("shift")).alias("slot"))

