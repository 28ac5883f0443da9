"""Steps that turn a documents table into training shards.

Each step takes (session, documents, table folder) and returns documents with the
same columns; the last adds each document's shard and slot.  Columns beyond
``doc_id``, ``text`` and ``source`` are carried along whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import contamination, mixture, quality, ring, simhash
from tickertone.llm.jobs import GOOD_SCORE

SHARDS = 40


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier scores below ``GOOD_SCORE``."""
    _, model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(quality.statistics(F.col("text")), model) >= GOOD_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of every near-duplicate group.

    Of rows that repeat that doc_id, the one with the smallest text stays.  Rows without doc_id all stay.
    """
    kept = simhash.near_duplicates(docs).select(F.col("component_id").alias("doc_id")).where("doc_id is not null")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    named = (docs.join(kept.distinct(), "doc_id", "left_semi").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.min_by(row, F.coalesce("text", F.lit(""))).alias("_row")))
    return (named.select(*[F.col("_row").getField(c).alias(c) for c in docs.columns])
            .unionByName(docs.where("doc_id is null")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    stored = contamination.store_benchmark(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(contamination.benchmark_hits(F.col("text"), stored)["n_hit"] == 0)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target shares; copies are rows of their own."""
    mixed = mixture.mix_sources(docs).where("copies > 0")
    return (mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns]))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents over shards of equal row count."""
    return ring.assign_shards(docs, F.col("text"), F.col("doc_id"), SHARDS)
