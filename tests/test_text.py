from pyspark.sql import functions as F

from tickertone.functions import text as tx
from tickertone.functions.hashing import bucket_of


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_tokenize_keeps_cashtags_and_splits_prices(spark):
    assert one(spark, tx.tokenize, "$ACME up $5.20, Café  $QRTZ. AT&T:x") == [
        "$acme", "up", "$5", "20", "café", "$qrtz", "at", "t", "x"]
    assert one(spark, tx.tokenize, "") == []
    assert one(spark, tx.tokenize, "   \t ") == []


def test_tokenize_ignores_case(spark):
    assert one(spark, tx.tokenize, "Stock UP") == one(spark, tx.tokenize, "STOCK UP")


def test_sanitize_removes_ampersand_and_colon(spark):
    assert one(spark, tx.sanitize, "AT&T: up") == "ATT up"


def test_span_joining_and_cleaning(spark):
    assert one(spark, tx.join_spans, [], "array<string>") == ""
    assert one(spark, tx.join_spans, ["a ", " b"], "array<string>") == "a   b"
    assert one(spark, tx.clean_delimited_spans, "weak guidance;$;selling;$;") == "weak guidance selling "
    assert one(spark, tx.clean_delimited_spans, "$5;$$;x") == "$5;$$;x"


def test_parse_label(spark):
    assert one(spark, tx.parse_label, " 0.452") == 0.452
    assert one(spark, tx.parse_label, "1.0") == 1.0
    for bad in ("n/a", "", "NaN", "Infinity", None):
        assert one(spark, tx.parse_label, bad) is None


def test_cashtags_are_symbols_not_prices(spark):
    assert sorted(one(spark, tx.cashtags, "$ACME up $5, $GLBX down, $acme")) == ["$ACME", "$GLBX"]
    assert one(spark, tx.cashtags, "price $5.20 only") == []
    assert one(spark, tx.cashtags, "x$ACME $TOOLONGX") == []


def test_ngrams(spark):
    assert one(spark, lambda c: tx.ngrams(c, 2), ["profit", "up"], "array<string>") == ["profit up"]
    assert one(spark, lambda c: tx.ngrams(c, 3), ["profit", "up"], "array<string>") == []
    assert one(spark, lambda c: tx.ngrams(c, 2), [], "array<string>") == []
    assert one(spark, lambda c: tx.ngrams(c, 3), ["a", "b", "c", "d"], "array<string>") == ["a b c", "b c d"]


def test_legacy_bucket_golden_values(spark):
    cases = {"up": 3739, "stock": 518, "beat estimate": 9330, "café": 5921,
             "polygenelubricants": 6352, "\U0001F680": 3027}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = {r["t"]: r["b"] for r in df.select("t", bucket_of(F.col("t"), 10000).alias("b")).collect()}
    assert got == cases


def test_numeric_ids_keep_every_digit(spark):
    from tickertone.sources.loaders import cast_id
    longs = spark.createDataFrame([(900000000000000004,), (None,)], "id long")
    assert [r["id"] for r in longs.select(cast_id(longs)).collect()] == ["900000000000000004", None]
    decimals = spark.createDataFrame([(12.0,)], "id double")
    assert decimals.select(cast_id(decimals)).first()["id"] == "12"
    texts = spark.createDataFrame([("007",)], "id string")
    assert texts.select(cast_id(texts)).first()["id"] == "007"


def test_rejects_take_the_first_broken_rule(spark):
    from tickertone.sources.loaders import load_microblogs_labelled, load_rejects
    from tickertone.sources.tables import SCHEMAS
    # Made-up stored rows: seq 1 is delivered three times; the others each break rules.
    rows = [
        (1, "a", "$A", "0.5", "t", None, None, None), (1, "a", "$A", "0.5", "t", None, None, None),
        (1, "a", "$A", "0.5", "t", None, None, None),
        (2, None, None, None, None, None, None, None),
        (3, "c", None, "0.1", "t", None, None, None),
        (4, "d", "$D", None, "t", None, None, None),
        (5, "e", "$E", "n/a", "t", None, None, None),
        (6, "f", "$F", " 1.0", "", None, None, None),
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["microblog_train"])
    got = {r["reason"]: r["rows"] for r in load_rejects(raw, "microblog_train", True).collect()}
    assert got == {"repeated_delivery": 2, "missing_id": 1, "missing_cashtag": 1, "missing_label": 1, "bad_label": 1}
    kept = load_microblogs_labelled(raw)
    assert sorted(r["seq"] for r in kept.collect()) == [1, 6]
    assert kept.count() + sum(got.values()) == len(rows)
