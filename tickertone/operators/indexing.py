"""Gap-free sequential numbering by a sort key, without a single-partition window.

The rows are range-partitioned and sorted by the key, then written to the
shared checkpoint folder so partition boundaries and order are fixed even if
executors are lost.  One small job counts rows per partition; the running sum
of those counts (one number per partition) gives each partition's offset, and
a row's index is its offset plus its position inside the partition.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.session import cut_lineage


def sequential_index(df: DataFrame, order: list[Column], out_col: str = "idx",
                     partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: 0, 1, 2, ... in ``order``, which must be a total order."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order))
    counts = dict(
        (r["pid"], r["n"]) for r in
        ranged.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect())
    n_actual = ranged.rdd.getNumPartitions()
    offsets, running = [], 0
    for pid in range(n_actual):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset_of = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return ranged.withColumn(out_col, F.element_at(offset_of, pid + 1) + position)
