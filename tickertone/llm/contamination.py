"""Benchmark passages in documents, found by Wu-Manber search for many phrases at once.

Every benchmark text is cut into windows of consecutive words.  The search moves
along a document's words and looks at the block of words that would end a window.
A shift table says how far it may skip.  Where it can't, a hash of the whole window
picks the benchmark passages that it may equal, and these are compared with it directly.

A search index is built once, in flat arrays, and stored in a file that workers load.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm import files
from tickertone.session import cut_lineage

WINDOW_WORDS = 10
BLOCK_WORDS = 3
# Benchmark text that one search index holds; more text makes more indexes, used in turn.
INDEX_BYTES = 16 << 20
# Indexes that a worker keeps; one takes some 100 MB.
_KEPT_INDEXES = 6
# Places of the shift table, at least; blocks that share one take the smaller shift.
_LEAST_PLACES = 1 << 16
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of digits, letters a to z and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split() if text else []


def build_index(items: list[tuple[str | None, bytes]], window: int = WINDOW_WORDS) -> dict[str, np.ndarray]:
    """Arrays for ``PhraseSearch`` over the windows of all items (id, text).

    ``text`` holds the words of all items.  Windows are grouped by length (only items shorter than
    ``window`` have another) and sorted by hash, each with its place in the text and its item's number.
    """
    words = [(n, found) for n, (_, text) in enumerate(items) if (found := words_of(text))]
    arrays = {"text": np.frombuffer(b" ".join(b" ".join(w) for _, w in words), np.uint8),
              "ids": np.array([item or "" for item, _ in items], dtype=np.str_),
              "named": np.array([item is not None for item, _ in items], bool)}
    starts = np.cumsum([0] + [sum(map(len, w)) + len(w) for _, w in words])
    sizes = sorted({min(window, len(w)) for _, w in words})
    arrays["sizes"] = np.array(sizes, np.int64)
    for size in sizes:
        own = [(n, w, int(at)) for (n, w), at in zip(words, starts) if min(window, len(w)) == size]
        block = min(BLOCK_WORDS, size)
        places = max(_LEAST_PLACES, 1 << (4 * sum(len(w) for _, w, _ in own)).bit_length())
        shifts = np.full(places, size - block + 1, np.uint8 if size < 250 else np.int64)
        hashes, at_text, owner = [], [], []
        for n, w, at in own:
            keys = np.array([zlib.crc32(b" ".join(w[e - block:e])) for e in range(block, len(w) + 1)]) & (places - 1)
            # From the end of the first window on, every block ends one.
            np.minimum.at(shifts, keys, np.maximum(size - np.arange(block, len(w) + 1), 0).astype(shifts.dtype))
            begins = at + np.cumsum([0] + [len(x) + 1 for x in w])
            hashes += [xxhash.xxh3_64_intdigest(b" ".join(w[i:i + size])) for i in range(len(w) - size + 1)]
            at_text.append(begins[:len(w) - size + 1])
            owner.append(np.full(len(w) - size + 1, n))
        order = np.argsort(np.array(hashes, np.uint64), kind="stable")
        arrays |= {f"shifts{size}": shifts, f"hashes{size}": np.array(hashes, np.uint64)[order],
                   f"at{size}": np.concatenate(at_text)[order], f"owner{size}": np.concatenate(owner)[order].astype(np.int32)}
    return arrays


class PhraseSearch:
    """Finds the windows of a set of items in word lists."""

    def __init__(self, arrays: dict[str, np.ndarray]) -> None:
        self._text, self._ids, self._named = arrays["text"].tobytes(), arrays["ids"], arrays["named"]
        self._tables = [(int(size), *(arrays[f"{part}{size}"] for part in ("hashes", "at", "owner")),
                         memoryview(np.ascontiguousarray(arrays[f"shifts{size}"]))) for size in arrays["sizes"]]
        self._known: dict[tuple[int, bytes], frozenset[str] | None] = {}

    def _items_with(self, size: int, phrase: bytes, hashes: np.ndarray, places: np.ndarray, owner: np.ndarray) -> frozenset[str] | None:
        """Ids of the items with this window, or None if there is no such window."""
        value = np.uint64(xxhash.xxh3_64_intdigest(phrase))
        first = int(np.searchsorted(hashes, value))
        if first == len(hashes) or hashes[first] != value:
            return None
        if (size, phrase) not in self._known:
            same = range(first, int(np.searchsorted(hashes, value, "right")))
            equal = [int(owner[i]) for i in same if self._text[places[i]:places[i] + len(phrase)] == phrase]
            if len(self._known) > 100_000:
                self._known.clear()
            self._known[size, phrase] = frozenset(str(self._ids[n]) for n in equal if self._named[n]) if equal else None
        return self._known[size, phrase]

    def search(self, words: list[bytes], hit: bytearray, found: set[str]) -> None:
        """Mark in ``hit`` the words inside any occurrence and add the items to ``found``."""
        for size, hashes, places, owner, shifts in self._tables:
            block, mask = min(BLOCK_WORDS, size), len(shifts) - 1
            end, n = size, len(words)
            while end <= n:
                if shift := shifts[zlib.crc32(b" ".join(words[end - block:end])) & mask]:
                    end += shift
                    continue
                items = self._items_with(size, b" ".join(words[end - size:end]), hashes, places, owner)
                if items is not None:
                    hit[end - size:end] = b"\1" * size
                    found |= items
                end += 1


@lru_cache(maxsize=_KEPT_INDEXES)
def _load(address: str) -> PhraseSearch:
    return PhraseSearch(dict(np.load(io.BytesIO(files.read_file(address)))))


def store_benchmark(benchmark: DataFrame, window: int = WINDOW_WORDS) -> list[str]:
    """Store search indexes over the items (``item_id``, ``text``); returns the files' addresses."""
    folder = files.new_folder(benchmark.sparkSession, "benchmark")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(r["item"], r["text"].encode()) for batch in batches for r in batch.to_pylist()]
        if held:
            out = io.BytesIO()
            np.savez(out, **build_index(held, window))
            yield pa.RecordBatch.from_pylist([{"file": files.write_file(folder, "phrases.npz", out.getvalue())}])

    stored = cut_lineage(items.repartition(1 + size // INDEX_BYTES).mapInArrow(save, "file string"))
    return [r["file"] for r in stored.collect()]


def benchmark_hits(text: Column, stored: list[str]) -> Column:
    """Struct of ``n_words``, ``n_hit`` (words inside an occurring window) and ``items`` (ids, sorted as strings).

    ``stored`` comes from ``store_benchmark``.  Null and empty texts have no
    words.  An item shorter than a window counts as one window; an item without
    words never occurs; one without id marks words but isn't listed.  Items that
    share an id count as one.
    """

    @F.arrow_udf("n_words bigint, n_hit bigint, items array<string>")
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for start in range(0, len(texts), 1024):
            split = [words_of(t.as_py()) for t in texts[start:start + 1024].cast(pa.binary())]
            marks = [(bytearray(len(words)), set()) for words in split]
            for address in stored:
                index = _load(address)
                for words, (hit, found) in zip(split, marks):
                    index.search(words, hit, found)
            rows += [(len(hit), hit.count(1), sorted(found)) for hit, found in marks]
        n_words, n_hit, items = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string()))],
            names=["n_words", "n_hit", "items"])

    return search(text)
