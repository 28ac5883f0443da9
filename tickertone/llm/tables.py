"""Small helpers for jobs that pass over a table more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.files import new_folder

# Rows up to which a side table is sent to every executor; larger ones are joined by shuffling.
BROADCAST_ROWS = 100_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Store ``df`` as a table in the shared folder and return it as read from there."""
    path = f"{new_folder(df.sparkSession, purpose)}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_side_table(df: DataFrame, side: DataFrame, on: Column | str | list[str], how: str = "left") -> DataFrame:
    """Join ``side``, which is broadcast only if it is counted to be small."""
    return df.join(F.broadcast(side) if side.count() <= BROADCAST_ROWS else side, on, how)


def numbered(df: DataFrame, order: list[Column], rank: str, weight: Column | None = None) -> DataFrame:
    """Add ``rank``: how many rows (or how much ``weight``) come before each row in ``order``.

    Rows are dealt out by ranges of the sort key and stored, so that neither the
    order nor the count passes through one task.  A row's rank is the total of
    the ranges before its own plus its place within the range.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    amount = F.lit(1) if weight is None else weight
    placed = written(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
                     .withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()),
                     "ordered")
    parts = placed.groupBy("_part").agg(F.sum(amount).cast("bigint").alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_first"))
    if weight is None:
        inside = F.col("_at") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    else:
        within = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        inside = F.coalesce(F.sum(weight).over(within), F.lit(0))
    # One row for each range, as many as there are shuffle partitions.
    return (placed.withColumn("_inside", inside).join(F.broadcast(firsts), "_part")
            .withColumn(rank, F.col("_first") + F.col("_inside")).drop("_part", "_at", "_inside", "_first"))
