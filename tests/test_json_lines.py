import os

from tickertone.sources.tables import json_lines


def test_lines_are_numbered_over_all_files_and_unreadable_ones_set_aside(spark, scratch):
    # Made-up messages.
    files = {
        "a.json": ['{"id": "7", "cashtag": "$AB", "text": "up", "spans": ["up", "now"], "sentiment score": "0.5"}', "{",
                   '{"id": 8, "cashtag": "$CD"}'],
        "b.json": ["not json", '{"id": "9", "message": {"body": "down"}}'],
    }
    folder = os.path.join(scratch, "delivery")
    os.mkdir(folder)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write("\n".join(lines) + "\n")
    rows, unreadable = json_lines(spark, folder, "microblog_train")
    found = {r["seq"]: (r["id"], r["text"], r["spans"], r["sentiment_score"], r["message"]) for r in rows.collect()}
    assert found == {0: ("7", "up", ["up", "now"], "0.5", None), 2: ("8", None, None, None, None),
                     4: ("9", None, None, None, ("down",))}
    assert sorted((os.path.basename(r["file"]), r["line"]) for r in unreadable.collect()) == [("a.json", 1), ("b.json", 3)]
