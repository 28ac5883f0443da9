"""Declared schemas of the raw tables and a scan that never infers one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.session import cut_lineage

_MESSAGE = T.StructType([T.StructField("body", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    # Labelled microblogs: one row per (message, cashtag); spans are an array.
    "microblog_train": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("cashtag", T.StringType()),
        T.StructField("sentiment_score", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("spans", T.ArrayType(T.StringType())),
        T.StructField("message", _MESSAGE),
        T.StructField("created_at", T.TimestampType()),
    ]),
    # Unlabelled microblogs: spans arrive as one string delimited by ';$;'.
    "microblog_test": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("cashtag", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("spans", T.StringType()),
        T.StructField("message", _MESSAGE),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "headline_train": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("sentiment", T.DoubleType()),
    ]),
    "headline_test": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("title", T.StringType()),
    ]),
    "annotator_responses": T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("response", T.StringType()),
    ]),
    "stop_words": T.StructType([T.StructField("word", T.StringType())]),
    "lemma_forms": T.StructType([
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]),
    "sense_lexicon": T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("synset", T.StringType()),
        T.StructField("sense_rank", T.IntegerType()),
    ]),
    "frame_lexicon": T.StructType([
        T.StructField("synset", T.StringType()),
        T.StructField("frame", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``data_dir`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def corpus_scan(spark: SparkSession, data_dir: str, name: str = "microblog_train") -> DataFrame:
    """Every stored row and column of a raw corpus, values exactly as stored."""
    return read_table(spark, data_dir, name)


# Field layout of corpora delivered as JSON: ids may be numbers or text, the
# microblog label is spelt "sentiment score", and older microblogs carry the
# text under message.body.
JSON_FIELDS: dict[str, T.StructType] = {
    "microblogs": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("cashtag", T.StringType()),
        T.StructField("sentiment score", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("spans", T.StringType()),
        T.StructField("message", _MESSAGE),
    ]),
    "headlines": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("sentiment", T.DoubleType()),
    ]),
}


def json_scan(spark: SparkSession, path: str, layout: str, multi_line: bool = False) -> DataFrame:
    """Read a JSON corpus (one object per line, or a pretty-printed array with ``multi_line``).

    The schema is declared, so no inference pass runs; numeric ids are read as
    their literal digits.  Span arrays and delimited span strings both arrive
    in the ``spans`` text column (an array as its JSON text).
    """
    return (spark.read.schema(JSON_FIELDS[layout]).option("multiLine", multi_line)
            .option("primitivesAsString", False).json(path))


def json_lines(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Read microblogs delivered as JSON, one object per line, in the columns of raw ``table``.

    Lines are numbered from 0 over the whole delivery, its files taken in name order,
    and that number becomes ``seq``.  Returns the readable rows, and the ``file`` and
    ``line`` of those that hold no JSON object.
    """
    lines = cut_lineage(spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at")))
    # One row for each piece that a file was read in.
    pieces = lines.groupBy("file", "start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("file", "start", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    fields = [T.StructField("sentiment score" if f.name == "sentiment_score" else f.name, f.dataType)
              for f in SCHEMAS[table] if f.name != "seq"]
    schema = T.StructType([*fields, T.StructField("_unreadable", T.StringType())])
    parsed = (lines.join(pieces, ["file", "start"]).withColumn("seq", F.col("at") + F.col("shift"))
              .withColumn("row", F.from_json("value", schema, {"columnNameOfCorruptRecord": "_unreadable"})))
    readable = F.col("row").isNotNull() & F.col("row._unreadable").isNull()
    names = [F.col(f"row.`{f.name}`").alias(f.name.replace(" ", "_")) for f in fields]
    return parsed.where(readable).select("seq", *names), parsed.where(~readable).select("file", F.col("seq").alias("line"))
