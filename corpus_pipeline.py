"""From raw documents to training shards: quality, near-duplicates, benchmark leaks, mixing, sharding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.llm import stages
from tickertone.llm.tables import written

STAGES = [
    ("quality", stages.keep_good_text),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("benchmark_leaks", stages.drop_benchmark_leaks),
    ("mixing", stages.mix),
    ("sharding", stages.shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
