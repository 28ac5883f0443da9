import os

from pyspark.sql import functions as F

from tickertone.operators.semantics import annotate_frames, annotate_synsets, extract_stored_annotations
from tickertone.sources.store import stored_table

# A made-up annotator reply shaped like the stored ones.
REPLY = ('["word: rise", "bnsynset: http://babelnet.org/rdf/s001v", '
         '"frames: [u\'http://www.ontologydesignpatterns.org/ont/framenet/abox/frame/Increase\', '
         'u\'http://example.org/x\', u\'http://www.ontologydesignpatterns.org/ont/framenet/abox/frame/Motion_up\']", '
         '"frames: []", "bnsynset: http://babelnet.org/rdf/s001v", "bnsynset: http://babelnet.org/rdf/s002n"]')


def test_stored_reply_golden(spark):
    df = spark.createDataFrame([("t", REPLY), ("u", None), ("v", "error: timeout")], "text string, response string")
    got = {r["text"]: (r["bnsynsets"], r["frames"]) for r in extract_stored_annotations(df).collect()}
    assert got["t"] == (["s001v", "s001v"], ["Increase", "Motion_up"])
    assert got["u"] == ([], [])
    assert got["v"] == ([], [])


def test_senses_in_text_order_with_best_rank(spark):
    rows = spark.createDataFrame([(1, ["beat", "estimate", "up"], ["beat estimate", "estimate up"])],
                                 "seq long, lemmas array<string>, bigrams array<string>")
    senses = spark.createDataFrame([("beat", "s2v", 2), ("beat", "s1v", 1), ("beat estimate", "s9n", 1),
                                    ("up", "s5r", 1), ("up", "s4r", 1)], "term string, synset string, sense_rank int")
    frames = spark.createDataFrame([("s1v", "Win"), ("s1v", "Beat"), ("s1v", "Win"), ("s4r", "Rise")],
                                   "synset string, frame string")
    out = annotate_frames(annotate_synsets(rows, senses), frames).first()
    assert out["bnsynsets"] == ["s1v", "s9n", "s4r"]
    assert out["frames"] == ["Beat", "Win", "Rise"]


def test_store_reuses_only_completed_builds(spark, scratch):
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    where = f"{scratch}/table"
    first = stored_table(spark, where, build, "fp1")
    assert first.count() == 5 and len(calls) == 1
    assert stored_table(spark, where, build, "fp1").count() == 5 and len(calls) == 1
    stored_table(spark, where, build, "fp2")
    assert len(calls) == 2
    stored_table(spark, where, build, "fp1", refresh=True)
    assert len(calls) == 3
    # A build that stopped before committing leaves data that is never served.
    os.makedirs(f"{where}/data-99999999999999999999-interrupted")
    spark.range(100).write.parquet(f"{where}/data-99999999999999999999-interrupted/part")
    assert stored_table(spark, where, build, "fp1").count() == 5


def test_json_corpus_scan_and_rename(spark, scratch):
    from tickertone.sources.loaders import select_rename
    from tickertone.sources.tables import json_scan
    # Made-up records in the delivered JSON layouts.
    lines = [
        '{"id": 3, "cashtag": "$ACME", "sentiment score": "0.45", "text": "$ACME breaking out"}',
        '{"id": "900000000000000004", "cashtag": "$GLBX", "spans": "weak guidance;$;selling"}',
        '{"id": 5, "cashtag": "$ACME", "message": {"body": "$ACME flat today"}}',
    ]
    path = f"{scratch}/microblogs.json"
    with open(path, "w") as handle:
        handle.write("\n".join(lines))
    df = json_scan(spark, path, "microblogs")
    rows = select_rename(df, ["id", "cashtag", "sentiment score", "message.body"]).collect()
    assert [r["id"] for r in rows] == ["3", "900000000000000004", "5"]
    assert rows[0]["sentiment_score"] == "0.45"
    assert rows[2]["text"] == "$ACME flat today"
