"""Exact duplicates, fill-in-the-middle and whitening against plain calculations on made-up rows."""

import hashlib
import string
from collections import defaultdict

import numpy as np
import pytest

from tickertone.llm import exact, infill, quotient_filter, whitening

SCHEMA = "doc_id bigint, text string, fp string, n int, kept string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def documents(spark):
    texts = ["Same text", "same TEXT", "same text ", "", None, "É", "é", "\n\r\n", "a<P>b", "<S", "price $1 \\ up",
             "emoji \U0001F680\U0001F680 é", "x" * 300_000, "Ab\ncd " * 40_000]
    texts += [f"text number {i % 40}" for i in range(200)] + ["copied very often"] * 300
    rows = [(3 * i % 1_000, t, "clash", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:2] + [(None, "same text", "", 0, ""), (None, "alone", "", 0, "")], SCHEMA)


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("prefix_bits", [0, 7])
def test_filters_give_back_what_they_were_built_from(seed, prefix_bits):
    rng = np.random.default_rng(seed)
    prefix = 5 if prefix_bits else 0
    low = np.append(rng.integers(0, 1 << 56, 3_000, dtype=np.uint64), np.arange(500, dtype=np.uint64))
    values = np.unique(low | np.uint64(prefix << (64 - prefix_bits) if prefix_bits else 0))
    counts = rng.choice([1, 2, 3, 1 << 20, 1 << 60], len(values))
    found = quotient_filter.unpack(quotient_filter.pack(values, counts, prefix_bits), prefix, prefix_bits)
    np.testing.assert_array_equal(found[0], values)
    np.testing.assert_array_equal(found[1], counts)


def test_merged_filters_count_all_occurrences():
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 60, size, dtype=np.uint64) for size in (0, 1, 40, 200)]
    merged = quotient_filter.merge([quotient_filter.unpack(quotient_filter.pack(*np.unique(p, return_counts=True)))
                                    for p in parts])
    expected = np.unique(np.concatenate(parts), return_counts=True)
    np.testing.assert_array_equal(merged[0], expected[0])
    np.testing.assert_array_equal(merged[1], expected[1])


@pytest.mark.parametrize("broadcast_rows", [100_000, 0])
def test_exact_duplicates_equal_a_plain_grouping(documents, broadcast_rows):
    groups = defaultdict(list)
    rows = [(r.doc_id, (r.text or "").translate(LOWER)) for r in documents.collect()]
    for doc_id, text in rows:
        groups[text].append(doc_id)
    expected = []
    for doc_id, text in rows:
        keep = max((d for d in groups[text] if d is not None), default=None)
        expected.append((doc_id, keep, len(groups[text]), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    found = exact.exact_duplicates(documents, broadcast_rows).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_many_repeated_fingerprints_are_not_sent_to_every_executor(spark, scratch, documents):
    spark.range(1000).selectExpr("id as fp").write.parquet(f"{scratch}/wanted")
    texts = documents.withColumn("fp", exact.F.xxhash64("text"))
    found = exact._having(texts, spark.read.parquet(f"{scratch}/wanted"), 10)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_texts_with_one_fingerprint_are_told_apart(documents, monkeypatch):
    # Every text gets the same fingerprint, so only the comparison of texts can part them.
    real = exact.F.xxhash64
    monkeypatch.setattr(exact.F, "xxhash64", lambda *c: real(exact.F.lit(1)) if c == ("text",) else real(*c))
    found = exact.exact_duplicates(documents).collect()
    assert {r.doc_id: r.group_size for r in found if r.text_sha256 == hashlib.sha256("é".encode()).hexdigest()} == {18: 1}
    assert max(r.group_size for r in found) == 300


def plain_cut(doc_id, text):
    """Form, output and piece lengths, by slicing."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", text, None, None
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", a, b - a
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", a, b - a


def test_infilled_texts_equal_slices_and_can_be_rebuilt(documents):
    moved = infill.fill_in_middle(documents)
    rows = moved.withColumn("back", infill.original_text(moved["output"], moved["form"])).collect()
    found = sorted(((r.doc_id, r.back, r.n, r.form, r.output, r.prefix_chars, r.middle_chars) for r in rows), key=repr)
    texts = [(r.doc_id, r.text or "") for r in documents.collect()]
    assert found == sorted(((d, t, len(t), *plain_cut(d, t)) for d, t in texts), key=repr)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_words_can_be_the_units_of_a_cut(spark):
    rows = spark.createDataFrame([(i, "one two  three four five") for i in range(30)], "doc_id bigint, text string")
    moved = infill.fill_in_middle(rows, plain_percent=0, suffix_first_percent=0, unit=r"\S++\s*+")
    for row in moved.collect():
        prefix, rest = row.output.removeprefix("<P>").split("<S>")
        suffix, middle = rest.split("<M>")
        assert prefix + middle + suffix == "one two  three four five"
        assert row.n == 5 and len(prefix.split()) == row.prefix_chars and len(middle.split()) == row.middle_chars


@pytest.mark.parametrize("dimensions, wanted, rank", [(1, 3, 9), (24, 8, 24), (150, 20, 150), (40, 12, 5)])
def test_jacobi_davidson_finds_the_leading_pairs(dimensions, wanted, rank):
    rng = np.random.default_rng(dimensions)
    rows = rng.standard_normal((300, rank)) @ rng.standard_normal((rank, dimensions))
    matrix = rows.T @ rows / 300
    values, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, dimensions, wanted)
    expected = np.linalg.eigvalsh(matrix)[::-1][:wanted]
    np.testing.assert_allclose(values, expected, atol=1e-13 * expected[0])
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-12 * expected[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_have_unit_covariance_far_from_the_origin(spark):
    rng = np.random.default_rng(3)
    data = np.floor(rng.standard_normal((400, 12)) * np.arange(1, 13) * 5) + 1e6
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(-1, None, ""), (-2, [], ""), (-3, [1.0], ""), (-4, [float("nan")] * 12, ""), (-5, [None] * 12, "")]
    vectors, dimensions = whitening.usable_vectors(spark.createDataFrame(rows + odd, "vec_id int, vector array<double>, dot string"))
    model = whitening.fit_whitening(vectors, dimensions, components=5)
    found = np.array([r[0] for r in vectors.orderBy("vec_id").select(model.whitened(vectors["vector"])).collect()])
    centred = data - data.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    expected = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    np.testing.assert_allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert model.total_variance == pytest.approx(values.sum(), rel=1e-12)
    assert whitening.identity_error(vectors, dimensions, model) < 1e-12


def test_empty_tables_and_equal_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact.exact_duplicates(empty).collect() == []
    assert infill.fill_in_middle(empty).collect() == []
    for rows in ([], [(1, [2.0, 3.0])] * 3):
        vectors, dimensions = whitening.usable_vectors(spark.createDataFrame(rows, "vec_id int, vector array<double>"))
        assert whitening.fit_whitening(vectors, dimensions, 2) is None
