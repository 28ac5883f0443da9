import pytest
from pyspark.sql import functions as F

from tickertone.functions.lookup import lookup_elements

ROWS = [(1, ["stock", "up", "up", "be"]), (2, []), (3, ["profit", "be", "down"]), (4, ["x"])]


@pytest.mark.parametrize("how,value", [("replace", "v"), ("map", "v"), ("drop", None), ("keep", None)])
def test_inline_and_join_paths_agree(spark, how, value):
    df = spark.createDataFrame(ROWS, "seq long, a array<string>")
    table = spark.createDataFrame([("up", "UP"), ("be", "BE"), ("down", "DOWN")], "k string, v string")
    inline = lookup_elements(df, "a", "out", table, "k", value, how)
    joined = lookup_elements(df, "a", "out", table, "k", value, how, max_entries=0)
    collect = lambda d: sorted((r["seq"], r["out"]) for r in d.collect())
    assert collect(inline) == collect(joined)
    assert len(collect(joined)) == len(ROWS)


def test_map_flatten_both_paths(spark):
    df = spark.createDataFrame([(1, ["s1", "s2", "s1"]), (2, ["zz"])], "seq long, a array<string>")
    table = spark.createDataFrame([("s1", ["A", "B"]), ("s2", [])], "k string, v array<string>")
    for limit in (100, 0):
        out = lookup_elements(df, "a", "out", table, "k", "v", "map_flatten", value_type="array<string>",
                              max_entries=limit)
        got = dict((r["seq"], r["out"]) for r in out.collect())
        assert got == {1: ["A", "B", "A", "B"], 2: []}


def test_replace_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(1, ["b", "a", "b"])], "seq long, a array<string>")
    table = spark.createDataFrame([("b", "B")], "k string, v string")
    assert lookup_elements(df, "a", "o", table, "k", "v", "replace").first()["o"] == ["B", "a", "B"]


def test_repeated_keys_are_rejected(spark):
    df = spark.createDataFrame([(1, ["a"])], "seq long, a array<string>")
    table = spark.createDataFrame([("a", "1"), ("a", "2")], "k string, v string")
    with pytest.raises(ValueError):
        lookup_elements(df, "a", "o", table, "k", "v", "replace")


def test_terms_are_found_in_order_with_repeats(spark):
    from tickertone.functions.lookup import find_terms
    df = spark.createDataFrame([(1, ["b", "x", "a", "b", None], ["a"]), (2, None, ["a", "a"]), (3, [], None)],
                               "seq long, lemmas array<string>, frames array<string>")
    table = spark.createDataFrame([("lemmas", "a", 1), ("lemmas", "b", 2), ("frames", "a", 3)], "family string, term string, value int")
    found = df.withColumn("found", find_terms(("lemmas", "frames"), table))
    assert {r["seq"]: r["found"] for r in found.collect()} == {1: [2, 1, 2, 3], 2: [3, 3], 3: []}
    assert find_terms(("lemmas",), table, max_entries=2) is None
