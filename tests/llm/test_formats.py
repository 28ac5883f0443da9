"""Round trips through files, and searches compared with brute force, on made-up rows."""

import io
import os

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from tickertone.llm import files, hosts, neighbours, rans, token_files, warc

END = 2


@pytest.mark.parametrize("n", [1, 7, 1024, 1025, 300_000])
def test_blocks_decode_to_what_was_encoded(n):
    symbols = np.minimum(np.random.default_rng(n).zipf(1.3, n), 500) - 1
    kinds, symbols = np.unique(symbols, return_inverse=True)
    table = rans.FrequencyTable.from_counts(np.bincount(symbols, minlength=len(kinds)))
    assert table.freqs.sum() == 1 << table.bits and table.freqs.min() >= 1
    data = rans.encode_block(symbols, table, lanes=64, checkpoint_steps=100)
    assert (rans.decode_block(data, table) == symbols).all()
    assert (rans.decode_block(data, table, first=1, last=2) == symbols[6400:12800]).all()
    damaged = data[:-1] + bytes([data[-1] ^ 1])
    with pytest.raises(ValueError):
        rans.decode_block(damaged, table)


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["The cat sat. It's 12,5 o'er\nthe\tmat", None, "", "x\x01y \x01 z", "Ünïcode ǅ é ́q r", "word " * 30_000,
             "<|endoftext|> the end<|endoftext|>", "BELEDİYESİ. BELEDİYESİ", "करो\u095c, करो\u095c"]
    docs = spark.createDataFrame([(i * 10, t) for i, t in enumerate(texts)] + [(None, "no id")],
                                 "doc_id bigint, text string").orderBy(F.desc("doc_id"))
    rows = token_files.read_token_files(token_files.write_token_files(docs, path, END)).orderBy("start").collect()
    plain = Tokenizer.from_file(path)
    expected = [(None, "no id")] + [(i * 10, t) for i, t in enumerate(texts)]
    start = 0
    for row, (doc_id, text) in zip(rows, expected, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [END]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), path, END)).collect() == []


PAGES = [(1, "http://a.org/x", "<p>same</p>"), (5, None, "<p>same</p>"), (3, "http://b.org/ y", "<p>other é</p>"),
         (7, "http://c.org", None), (8, "http://c.org/2", ""), (9, "http://d.org", "z" * 3_000_000),
         (None, "http://e.org", "<p>same</p>"), (5, None, "<p>same</p>"), (11, "u", "a\r\n\r\nb")]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    index = warc.write_archives(pages, "2016-01-01T00:00:00Z")
    rows = warc.read_archives(index).collect()
    html = {p: (h or "").encode() for p, _, h in PAGES}
    types = sorted((str(r.page_id), r.record_type, r.refers_to) for r in rows)
    assert types == sorted([("1", "revisit", 5), ("5", "response", None), ("5", "response", None), ("3", "response", None),
                            ("7", "revisit", 8), ("8", "response", None), ("9", "response", None),
                            ("None", "revisit", 5), ("11", "response", None)])
    for r in rows:
        assert r.payload_bytes == len(html[r.page_id]) and r.payload_digest == warc.payload_digest(html[r.page_id])
        assert r.record_type == "revisit" or r.payload == html[r.page_id]
    # The index finds a record inside its frame, and a bundle unpacks to a plain archive.
    entry = index.where(F.col("record_id") == warc.record_id(3, warc.payload_digest(html[3]))).first()
    frame = zstandard.ZstdDecompressor().decompress(files.read_file(entry.file, entry.frame, entry.frame_bytes))
    assert next(warc.read_records(frame[entry.offset:]))[1]["Page-ID"] == "3"
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(files.read_file(entry.file)), read_across_frames=True)
    assert list(warc.read_records(whole.read()))
    # Single records are found through the table that lies beside the bundles.
    wanted = sorted(r.record_id for r in rows)[::3]
    again = warc.open_index(spark, index.inputFiles()[0].rpartition("/")[0].rpartition("/")[0])
    found = warc.find_records(again, spark.createDataFrame([(w,) for w in wanted], "record_id string")).collect()
    assert {(r.record_id, r.page_id, r.payload_digest) for r in found} == {
        (r.record_id, r.page_id, r.payload_digest) for r in rows if r.record_id in set(wanted)}
    smaller = warc.read_archives(warc.write_archives(pages, "2016-01-01T00:00:00Z", min_revisit_bytes=5))
    assert {r.record_type for r in smaller.collect() if r.payload_bytes < 5} == {"response"}
    assert warc.read_archives(warc.write_archives(pages.limit(0), "2016-01-01T00:00:00Z")).collect() == []


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 24)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [1.0, 2.0]), (2004, [None] * 24),
           (None, rows[0][1]), (2005, [float("inf")] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).collect()
    ids = np.arange(1500)
    for query in range(0, 1500, 20):
        scores = (vectors.astype(np.float64) * vectors[query].astype(np.float64)).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((ids, -scores))[:10]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r.vec_id for r in mine] == best.tolist() and [r["rank"] for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], scores[best], rtol=1e-12)
    assert {r.query_id for r in found} == set(range(0, 1500, 20))
    few = neighbours.nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0, 10)
    assert few.count() == 2
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True), 10).collect() == []


def test_rules_and_link_trust(spark):
    def links(*to):
        return "".join(f'<a href="http://{t}/">x</a>' for t in to)
    pages = spark.createDataFrame([
        (1, "http://good.org/fr/a?q#f", links("friend.com", "friend.com")), (2, "http://bad.net/x", links("other.com")),
        (3, "http://friend.com/a", None), (4, "http://shady.com/", links("bad.net", "www.bad.net")),
        (5, "http://WWW.Example.NET/en/1", ""), (6, "http://example.net/de/1", ""), (7, None, "x"), (8, "no host", None),
        (9, "http://org/fr/", ""), (10, "http://www.bad.net/", ""), (11, "http://forg/fr/", "")],
        "page_id int, url string, html string")
    rules = [hosts.Rule("block", "net/"), hosts.Rule("allow", "example.net/en/"), hosts.Rule("allow", "org/fr/")]
    rows = {r.page_id: r for r in hosts.judge_pages(pages, rules).collect()}
    assert {p: r.verdict for p, r in rows.items()} == {
        1: "allow", 2: "block", 3: "allow", 4: "block", 5: "allow", 6: "block", 7: "allow", 8: "allow", 9: "allow",
        10: "block", 11: "allow"}
    assert (rows[1].host, rows[1].path, rows[1].rule) == ("good.org", "/fr/a", "org/fr/")
    assert rows[5].host == "www.example.net" and rows[5].rule == "example.net/en/" and rows[11].rule is None
    assert (rows[7].host, rows[8].path) == ("", "") and rows[3].trust > 0 == rows[3].distrust and rows[4].distrust > 0


def test_links_without_a_scheme_lead_to_other_hosts(spark):
    html = """<a href="//b.org/x"> <a href='//B.org'> <a href=https://c.org/> <a href="/d.org/"> <a href="//a.org/">"""
    pages = spark.createDataFrame([("a.org", html)], "host string, html string")
    assert {(r.source, r.target, r.links) for r in hosts.host_links(pages).collect()} == {
        ("a.org", "b.org", 2), ("a.org", "c.org", 1)}


def test_trust_equals_matrix_iteration(spark):
    links = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 1)]
    seeds = spark.createDataFrame([("a", "trust", 1.0)], "host string, kind string, weight double")
    found = {r.host: r.score for r in hosts.spread_trust(
        spark.createDataFrame(links, "source string, target string, links bigint"), seeds, 0.85, 4).collect()}
    move = np.array([[0, 0, 1], [2 / 3, 0, 0], [1 / 3, 1, 0]])
    start = score = np.array([1.0, 0, 0])
    for _ in range(4):
        score = 0.15 * start + 0.85 * move @ score
    assert np.allclose([found.get(h, 0) for h in "abc"], score)


def test_distrust_reaches_the_end_of_long_chains(spark):
    links = [(f"h{i + 1}", f"h{i}", 1) for i in range(15)]
    seeds = spark.createDataFrame([("h0", "distrust", 1.0)], "host string, kind string, weight double")
    found = {r.host: r.score for r in hosts.spread_trust(
        spark.createDataFrame(links, "source string, target string, links bigint"), seeds, follow=0.5).collect()}
    assert found == pytest.approx({f"h{i}": 0.5 ** (i + 1) for i in range(16)}, abs=1e-6)
