"""Saved models, changed term statistics and conflicting labels on made-up rows."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickertone.plans import reports


@pytest.fixture()
def prepared(spark):
    rng = np.random.default_rng(4)
    words = ["up", "gain", "down", "loss", "stock", "day"]
    rows = []
    for i in range(80):
        own = [str(w) for w in rng.choice(words, 3)] if i else []
        label = round(0.0 + sum({"up": 0.3, "gain": 0.3, "down": -0.3, "loss": -0.3}.get(w, 0) for w in own), 3)
        rows.append((i, own, [], [], [], [], label))
    return spark.createDataFrame(rows, "seq long, lemmas array<string>, bigrams array<string>, trigrams array<string>, "
                                       "bnsynsets array<string>, frames array<string>, sentiment_score double")


def test_copies_with_different_labels(spark, scratch):
    texts = [("$AB", "Up, up!", "0.45"), (" $ab ", "up UP", "0.450"), ("$AB", "up  up", "-0.1"), ("$CD", "up up", "0.2"),
             ("$AB", "up", "0.3"), ("$CD", "!", "0.1"), ("$CD", "?", "0.2")]
    rows = [(i, str(i), tag, score, text, None, None) for i, (tag, text, score) in enumerate(texts)]
    spark.createDataFrame(rows + rows[:1], "seq long, id string, cashtag string, sentiment_score string, text string, "
                          "spans array<string>, message struct<body: string>").withColumn(
        "created_at", F.lit("2016-01-01").cast("timestamp")).write.parquet(f"{scratch}/microblog_train.parquet")
    found = [tuple(r) for r in reports.conflicting_labels(spark, scratch).collect()]
    assert found == [(0, "$AB", "Up, up!", [0, 1, 2], -0.1, 0.45)]
