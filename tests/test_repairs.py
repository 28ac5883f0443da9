"""Edge cases of labels, exports, stored tables, streams and forests, on made-up rows."""

import pytest
from pyspark.sql import functions as F

from tickertone.functions import text as tx
from tickertone.operators.forest import predict_forests
from tickertone.operators.semantics import SYNSET_FRAGMENT
from tickertone.session import list_names, write_small_file
from tickertone.sources.store import stored_table


def test_only_decimal_labels_are_numbers(spark):
    raw = {" 0.5 ": 0.5, "0.5f": None, "0.5d": None, "0x1p-1": None, "-1": -1.0, ".25": 0.25, "5e-1": 0.5, "NaN": None,
           "": None, "0.5\n": 0.5, "Infinity": None}
    rows = spark.createDataFrame([(r,) for r in raw], "raw string").select("raw", tx.parse_label(F.col("raw")).alias("y"))
    assert {r.raw: r.y for r in rows.collect()} == raw


def test_longer_labels_are_refused_instead_of_rounded(spark):
    labels = spark.createDataFrame([(0.452,), (None,), (-1.0,)], "y double")
    assert [r[0] for r in labels.select(tx.label_thousandths(F.col("y"))).collect()] == [452, None, -1000]
    with pytest.raises(Exception, match="more than three decimals"):
        spark.createDataFrame([(0.4521,)], "y double").select(tx.label_thousandths(F.col("y"))).collect()


def test_fragment_with_trailing_line_break_does_not_match(spark):
    good = "bnsynset: http://x.org/rdf/s00000001n"
    rows = spark.createDataFrame([(good,), (good + "\n",)], "f string")
    assert [r[0] for r in rows.select(F.col("f").rlike(SYNSET_FRAGMENT)).collect()] == [True, False]


def test_unfinished_commits_are_skipped(spark, scratch):
    where = f"{scratch}/table"
    write_small_file(spark, f"{where}/_commits/99999999999999999998-a.json", "")
    write_small_file(spark, f"{where}/_commits/99999999999999999999-b.json", '{"fingerprint": "f", "da')
    for _ in range(2):
        assert stored_table(spark, where, lambda: spark.range(3), "f").count() == 3
    assert len([n for n in list_names(spark, where) if n.startswith("data-")]) == 1
    assert not [n for n in list_names(spark, f"{where}/_commits") if n.endswith(".tmp")]


def test_forest_does_not_depend_on_how_rows_arrive(spark):
    rows = spark.range(300).selectExpr("id as seq", "array(int(id % 7), int(7 + id % 9)) as indices",
                                       "array(1D, 2D) as values", "double(id % 7) / 7 as label", "0 as model")
    runs = [predict_forests(df, rows, num_features=16, trees=3, max_depth=4).orderBy("seq").collect()
            for df in (rows.coalesce(1), rows.repartition(9))]
    assert runs[0] == runs[1]
