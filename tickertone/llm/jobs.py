"""Jobs over the text tables, one function of (session, table folder) for each result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import (
    contamination,
    exact,
    hosts,
    infill,
    language_model,
    mixture,
    neighbours,
    quality,
    ring,
    simhash,
    token_files,
    warc,
    whitening,
)

# Documents that score at least this much are kept.
GOOD_SCORE = 0.7

URL_RULES = [hosts.Rule("block", "net/"), hosts.Rule("allow", "example.net/en/"),
             hosts.Rule("block", "example.com/de/"), hosts.Rule("allow", "org/fr/")]


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicate group it belongs to, to keep one text of each group."""
    found = simhash.near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", simhash.fingerprint_text(F.col("fp")).alias("fingerprint"), "component_id")


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and check them: place, length and checksum of each document's ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    listing = token_files.write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file, end_id=2)
    return token_files.read_token_files(listing).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents over 40 shards whose row counts differ by one at most, equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.xxhash64(text).alias("text_hash"))
    return ring.assign_shards(documents, F.col("text_hash"), F.col("doc_id"), shards=40).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a training mix takes from each document so that sources meet their target shares."""
    mix = mixture.mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source"))
    return mix.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that aren't held out."""
    measured, model = quality.train(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                    spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (measured.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"),
                            quality.quality_score(F.col("vector"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how much of each, and of which items."""
    stored = contamination.store_benchmark(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hits = contamination.benchmark_hits(F.col("text"), stored)
    return (spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", hits.alias("found"))
            .select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("found.n_hit") > 0).alias("contaminated")))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which web pages to keep, by address rules and by how trust spreads over links between hosts."""
    return hosts.judge_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), URL_RULES)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth embedding."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0, k=20)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, storing equal payloads once, and read back what the archives say."""
    index = warc.write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), date="1970-01-01T00:00:00Z")
    return warc.read_archives(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well each document fits a language model of the whole corpus."""
    return language_model.score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents have the same text but for the case of A-Z, and which one of each group stays."""
    return exact.exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training and check that each text can be rebuilt."""
    moved = infill.fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    original = infill.original_text(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(original.cast("binary"), 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str, components: int = 32) -> DataFrame:
    """Whitened coordinates of every embedding, in 64ths, along the leading components: one row for each.

    Coordinates are taken as whole numbers, so a vector's distance from the mean can be given exactly;
    it is null where it doesn't fit a long.  Rows with entries too large for that are left out.
    """
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    whole = F.transform("embedding", lambda c: F.when(
        F.abs(c) < 2.0 ** 40, F.floor(64 * c.cast("double")) + 1_000_000).cast("double"))
    vectors, dimensions = whitening.usable_vectors(embeddings.select("vec_id", whole.alias("vector")))
    model = whitening.fit_whitening(vectors, dimensions, components)
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    if model is None:
        return spark.createDataFrame([], schema)
    sums = vectors.agg(F.array(*[F.sum(F.col("vector")[i].cast("bigint")) for i in range(dimensions)]).alias("s")).first()["s"]
    from_mean = F.zip_with("vector", F.array(*map(F.lit, sums)), lambda x, s: F.try_subtract(
        F.try_multiply(F.lit(model.rows).cast("bigint"), x.cast("bigint")), s.cast("bigint")))
    deviation = F.aggregate(from_mean, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    error = whitening.identity_error(vectors, dimensions, model)
    return (vectors.select("vec_id", deviation.alias("deviation"), F.posexplode(model.whitened(F.col("vector"))))
            .select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"),
                    "deviation", F.col("col").alias("whitened"), explained[F.col("pos")].alias("explained"),
                    F.lit(error).alias("identity_error")))
