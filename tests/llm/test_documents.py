"""Operators over documents, compared with plain calculations on made-up rows."""

import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tickertone.llm import contamination, language_model, mixture, quality, ring, simhash, stages, vocabulary
from tickertone.llm.components import connected_components
from tickertone.llm.golay import nearby_codewords

SCHEMA = "doc_id bigint, text string, lang string, source string, rank int, shard string"


def prose(seed, n):
    """Made-up sentences."""
    rng = np.random.default_rng(seed)
    words = [f"{a}{b}" for a in ("ban", "tor", "mel", "sig", "lu") for b in ("a", "or", "ent", "ily", "us", "ig")]
    return " ".join(rng.choice(words, n).tolist()).capitalize() + "."


@pytest.fixture(scope="module")
def documents(spark):
    base = prose(1, 400)
    texts = [prose(i, 40 + 7 * i) for i in range(60)]
    texts += [base, base, base + " extra", base.replace("Ban", "ban"), None, "", " \t\n", "one two", "a" * 200_000]
    texts += [prose(5, 2000).upper().replace(" ", "!! ") for _ in range(4)]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 4}", i, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3] + [(None, base, None, None, None, None)], SCHEMA)


def plain_fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints):
    """Least doc_id reachable over links of at most four bits."""
    best = {d: d for d in fingerprints}
    changed = True
    while changed:
        changed = False
        for a, fa in fingerprints.items():
            for b, fb in fingerprints.items():
                if (fa ^ fb).bit_count() <= 4 and best[b] < best[a]:
                    best[a], changed = best[b], True
    return best


def test_words_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 3000)
    flipped = words ^ (1 << rng.integers(0, 23, 3000)) ^ (1 << rng.integers(0, 23, 3000))
    (a, na), (b, nb) = nearby_codewords(words), nearby_codewords(flipped)
    assert set(na) == {1, 6}
    assert all(set(x[:i]) & set(y[:j]) for x, i, y, j in zip(a, na, b, nb))


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(1)
    left = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    right = left.copy()
    for _ in range(4):
        right ^= np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64)
    rows, keys = simhash.fuzzy_keys(np.concatenate([left, right]))
    of = [set(keys[rows == i]) for i in range(1000)]
    assert all(of[i] & of[i + 500] for i in range(500))


@pytest.mark.parametrize("chunk_rows", [20_000, 2])
def test_near_duplicates_equal_comparing_all_pairs(documents, chunk_rows):
    found = simhash.near_duplicates(documents, chunk_rows=chunk_rows).collect()
    texts = {r.doc_id: r.text for r in documents.collect() if r.doc_id is not None}
    fingerprints = {d: plain_fingerprint(t) for d, t in texts.items()}
    groups = plain_groups(fingerprints)
    assert len(found) == documents.count()
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert row.fp % 2 ** 64 == fingerprints[row.doc_id]
            assert row.component_id == groups[row.doc_id]
    assert groups[61] == groups[60] == 60 and groups[65] == 64


def test_near_duplicates_of_nothing(documents):
    assert simhash.near_duplicates(documents.limit(0)).collect() == []


def test_components_follow_long_chains(spark):
    chain = spark.range(200).selectExpr("id + 1 as u", "id as v")
    more = spark.createDataFrame([(900, 901), (901, 902), (5, 5), (None, 3)], "u bigint, v bigint")
    found = dict(connected_components(chain.unionByName(more)).collect())
    assert found == {**dict.fromkeys(range(201), 0), 900: 900, 901: 900, 902: 900}


def plain_hits(text, items, window=10):
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, phrase in items:
        phrase = split(phrase)
        size = min(window, len(phrase))
        for i in range(len(phrase) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == phrase[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_benchmark_passages_equal_trying_every_place(spark):
    passage = prose(77, 30)
    items = [(1, passage), (2, "zebra quagga"), (3, None), (4, "..."), (10, passage[:150]), (5, "Ünïque")]
    texts = [prose(3, 50), f"{prose(4, 20)} {passage.upper()} {prose(6, 20)}", "the zebra, QUAGGA! zebra quagga",
             None, "", "ünïque ÜNÏQUE x", " ".join(passage.split()[3:14]), " ".join(passage.split()[3:12]),
             "ban " * 5000]
    stored = contamination.store_benchmark(spark.createDataFrame(items, "item_id bigint, text string"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in docs.select("text", contamination.benchmark_hits(F.col("text"), stored).alias("f")).collect():
        assert (row.f.n_words, row.f.n_hit, list(row.f["items"])) == plain_hits(row.text, items)


def test_many_passages_with_one_ending_and_several_indexes(spark, monkeypatch):
    monkeypatch.setattr(contamination, "INDEX_BYTES", 20_000)
    items = [(i, f"{prose(i, 9)} the usual end of it") for i in range(600)]
    stored = contamination.store_benchmark(spark.createDataFrame(items, "item_id bigint, text string"))
    assert len(stored) > 1
    texts = [f"{items[i][1]} {prose(i, 30)}" for i in range(0, 600, 97)] + ["a usual end of it"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in docs.select("text", contamination.benchmark_hits(F.col("text"), stored).alias("f")).collect():
        assert (row.f.n_words, row.f.n_hit, list(row.f["items"])) == plain_hits(row.text, items)


def test_quality_on_held_out_labels(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    measured, model = quality.train(documents, labels)
    scored = measured.select("doc_id", quality.quality_score(measured.vector, model).alias("score"))
    judged = [r for r in scored.join(labels, "doc_id").collect() if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert judged and np.mean([(r.score >= 0.7) == r.quality for r in judged]) > 0.9


def test_quality_without_labels_or_with_one_class(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id bigint, quality int")
    for known, expected in ((labels, 1.0), (labels.limit(0), 0.5)):
        measured, model = quality.train(documents, known)
        scores = measured.select(quality.quality_score(measured.vector, model).alias("s")).collect()
        assert {r.s for r in scores} == {expected}


def test_ring_fills_shards_evenly_and_keeps_columns(documents):
    placed = ring.assign_shards(documents, documents.text, documents.doc_id, shards=7).collect()
    assert len(placed) == documents.count()
    assert set(placed[0].asDict()) == set(documents.columns) | {"slot"}
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(7)}
    sizes = [len(v) for v in slots.values()]
    assert max(sizes) - min(sizes) <= 1 and all(v == list(range(len(v))) for v in slots.values())
    assert ring.assign_shards(documents.limit(0), documents.text, documents.doc_id, 7).collect() == []


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(4000).selectExpr("id as doc_id", "cast(id as string) as text")
    before, after = ({r.doc_id: r.shard for r in ring.assign_shards(rows, rows.text, rows.doc_id, n).collect()}
                     for n in (10, 11))
    assert np.mean([before[i] != after[i] for i in before]) < 0.5  # dealing anew by remainder moves 0.91


def test_mixture_meets_targets(documents):
    rows = mixture.mix_sources(documents).collect()
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        source = r.row.source
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.row.text or "")) and 0 <= r.copies <= 3
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.size * r.copies
        targets[source] = r.target
    assert len(rows) == documents.count()
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    capped = {s for s in order if targets[s] == 3 * sizes[s]}
    level = {round(targets[s] / weights[s], 6) for s in order if s not in capped}
    assert len(level) <= 1 and all(3 * sizes[s] / weights[s] <= max(level, default=np.inf) + 1e-6 for s in capped)
    for s in order:
        assert abs(taken[s] - targets[s]) <= 1000  # half of the longest text
    again = mixture.mix_sources(documents.repartition(3)).collect()
    assert sorted((str(r.row.doc_id), r.copies) for r in again) == sorted((str(r.row.doc_id), r.copies) for r in rows)
    assert mixture.mix_sources(documents.limit(0)).collect() == []


def plain_log_probability(network, tokens, at):
    """Log-probability of one place of a stream, from the network's tables."""
    tables = {name: table.astype(float) for name, table in network._tables.items()}
    hidden = tables["bias"][0].copy()
    for shift, place in zip(language_model.SHIFTS, tables["places"]):
        hidden += tables["words"][tokens[at + shift]] * (1 + place)
    hidden = np.append(np.tanh(hidden), 1)
    own = int(np.searchsorted(network._starts, tokens[at], "right")) - 1
    members = tables["members"][network._starts[own]:network._ends[own]]
    out = 0
    for table, chosen in ((tables["classes"], own), (members, tokens[at] - network._starts[own])):
        scores = table @ hidden
        out += scores[chosen] - np.log(np.exp(scores).sum())
    return out


def test_network_follows_word_order_better_than_frequencies():
    rng = np.random.default_rng(2)
    # Made-up text: each token is followed by the next one, from random starts.
    texts = [((int(rng.integers(0, 90)) + np.arange(40)) % 90).astype("<u4").tobytes() for _ in range(400)] + [b""]
    network = language_model.WindowNetwork(np.full(90, 160))
    stream = network.stream(texts)
    used = stream != network.blank
    assert used.sum() == 16_000 and network.log_probabilities(stream)[used].mean() == pytest.approx(-np.log(90), abs=0.02)
    for _ in range(20):
        network.train(stream)
    scores = network.log_probabilities(stream)
    assert scores[used].mean() > -np.log(90) / 2 and not scores[~used].any()
    for at in np.flatnonzero(used)[::1_999]:
        assert scores[at] == pytest.approx(plain_log_probability(network, stream, at), abs=1e-3)


def test_document_scores(spark, documents, monkeypatch):
    found = []
    for size in (language_model.STREAM_BYTES, 500):
        monkeypatch.setattr(language_model, "STREAM_BYTES", size)
        rows = language_model.score_documents(documents, group_tokens=3000).collect()
        assert len(rows) == documents.count()
        for r in rows:
            assert (r.log_likelihood < 0 and r.per_token < 0) if r.n_tokens else (r.log_likelihood, r.per_token) == (0, None)
        found.append(sorted((str(r.doc_id), r.n_tokens) for r in rows))
    assert found[0] == found[1]
    assert language_model.score_documents(documents.limit(0)).collect() == []


@pytest.mark.parametrize("n_tokens", [7, 1024, 2100])
def test_probabilities_of_all_tokens_add_up_to_one(n_tokens):
    network = language_model.WindowNetwork(np.arange(n_tokens, 0, -1))
    around = np.arange(3, dtype="<u4")
    texts = [np.concatenate([around, [t], around]).astype("<u4").tobytes() for t in range(n_tokens)]
    stream = network.stream(texts)
    middle = 6 + 10 * np.arange(n_tokens)
    for _ in range(2):
        assert np.exp(network.log_probabilities(stream)[middle]).sum() == pytest.approx(1, abs=1e-3)
        network.train(stream)


def test_choices_stay_few_and_agree_with_one_by_one_slopes():
    rng = np.random.default_rng(4)
    network = language_model.WindowNetwork(np.arange(40_000, 0, -1))
    assert max(len(network._tables["groups"]), network._ways) <= 35
    # Made-up tokens, most of them frequent, so that some choices fill several blocks and others a part of one.
    targets = np.sort((40_000 * rng.random(3000) ** 6).astype(np.int64))
    hidden = rng.normal(0, 0.5, (3000, language_model.WIDTH + 1)).astype(np.float32)
    parents, chosen = targets // network._ways, targets % network._ways
    table = network._tables["members"].reshape(-1, network._ways, language_model.WIDTH + 1)
    table[:] += rng.normal(0, 0.3, table.shape)
    scores = np.einsum("ij,ikj->ik", hidden, table[parents])
    likely = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
    expected = np.log(likely[np.arange(3000), chosen])
    likely[np.arange(3000), chosen] -= 1
    back, slope = np.einsum("ik,ikj->ij", likely, table[parents]), np.zeros_like(table)
    np.add.at(slope, parents, likely[:, :, None] * hidden[:, None] / 3000)
    after = table - language_model.STEP * slope / np.sqrt(1e-3 + slope * slope)
    found, slopes = network._choose("members", parents, chosen, hidden, True)
    assert np.allclose(found, expected, atol=1e-4) and np.allclose(slopes, back, atol=1e-4)
    assert np.allclose(table, after, atol=1e-4)


def test_pieces_are_counted_as_they_are_used(spark):
    # Made-up words, each of them once: "abcd" starts them all, so "ab" and "a" spell nothing.
    texts = spark.createDataFrame([(f"abcd{i:03d}",) for i in range(300)], "text string")
    pieces, counts, _ = vocabulary.learn_pieces(texts)
    used = np.bincount(np.concatenate([np.frombuffer(vocabulary.WordIds(pieces).encode(f"abcd{i:03d}".encode()), "<u4")
                                       for i in range(300)]), minlength=len(pieces))
    assert used.tolist() == counts and b"ab" not in pieces and counts[pieces.index(b"abcd")] == 300


def test_words_never_share_ids_and_the_vocabulary_grows(spark):
    def learned(n):  # made-up words, each less frequent than the one before
        texts = [" ".join(f"w{i * 7919}" for i in range(1, n) if k % i == 0) for k in range(n)]
        return vocabulary.learn_pieces(spark.createDataFrame([(f"the {t} the",) for t in texts] + [(None,)], "text string"))
    (small, _, _), (large, counts, total) = learned(200), learned(2000)
    assert len(small) < len(large) and total > 4000 and len(counts) == len(large) and counts == sorted(counts, reverse=True) and large[0] == b"the "
    ids = vocabulary.WordIds(large)
    words = [b"the", b"th", b"t", b"he", "ü".encode(), *(b"w%d" % i for i in range(50_000))]
    assert len({ids[w] for w in words}) == len(words) and len(ids[b"the"]) == 4
    for text in (b"The  w1 ab\tabc", b"x" * 999, b""):
        assert b"".join(large[i] for i in np.frombuffer(ids.encode(text), "<u4")).split() == text.lower().split()


def test_stages_keep_columns_and_one_of_each_group(spark, documents):
    kept = stages.keep_one_of_each_group(spark, documents, "")
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(60) == 1 and 61 not in ids and 62 not in ids and ids.count(None) == 1 and ids.count(1) == 1
    dotted = spark.createDataFrame([(1, "b", 1), (1, "a", 2), (2, "a", 3)], "doc_id bigint, text string, `a.b` int")
    assert [tuple(r) for r in stages.keep_one_of_each_group(spark, dotted, "").collect()] == [(1, "a", 2)]
    mixed = stages.mix(spark, documents, "")
    assert mixed.columns == documents.columns and mixed.count() > 0
