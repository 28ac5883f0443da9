"""Token ids for the words of a corpus: frequent words have their own, rare words are spelled.

A piece is a run of bytes of a word with its closing blank.  The vocabulary holds every
frequent word as one piece, the runs that are frequent in rare words, and all single
bytes, so any word can be spelled.  Joined pieces give back the words, so no two words
have the same ids.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm import files
from tickertone.llm.tables import written

END = b" "
# Rare words are cut into runs of so many bytes; a run that is rare itself is cut on.
RUNS = (4, 2, 1)
# Pieces are frequent from the square root of the number of words, divided by this.
FINENESS = 128
# Words or runs that a task counts, or whose ids it remembers, before it starts anew.
MEMO_WORDS = 500_000


def words_of(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


def _cut(run: bytes, size: int) -> list[bytes]:
    return [run[at:at + size] for at in range(0, len(run), size)]


def _summed(rows: DataFrame, count) -> DataFrame:
    """``piece`` and ``n``: totals of what ``count`` adds to a counter for each batch."""

    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                              names=["piece", "n"])

        for batch in batches:
            for start in range(0, len(batch), 256):
                count(counts, batch.slice(start, 256))
                if len(counts) > MEMO_WORDS:
                    yield found()
                    counts.clear()
        yield found()

    return rows.mapInArrow(partly, "piece binary, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))


def _count_words(counts: Counter[bytes], batch: pa.RecordBatch) -> None:
    for text in batch["text"].cast(pa.binary()).to_pylist():
        counts.update(words_of(text))


def _count_runs(size: int, counts: Counter[bytes], batch: pa.RecordBatch) -> None:
    for piece, n in zip(batch["piece"].to_pylist(), batch["n"].to_pylist()):
        for run in _cut(piece, size):
            counts[run] += n


def learn_pieces(documents: DataFrame) -> tuple[list[bytes], list[int], int]:
    """The vocabulary of all texts, most frequent pieces first, their counts, and how many words the texts have.

    It grows about as the square root of the corpus, so that it stays small enough
    for one worker while its rarest pieces are seen ever more often.
    """
    words = written(_summed(documents.select("text"), _count_words), "words")
    total = words.agg(F.sum("n")).first()[0] or 0
    least = max(2, isqrt(total) // FINENESS)
    counts = Counter({bytes([b]): 0 for b in range(256)})
    rare = words.where(F.col("n") < least).select(F.concat("piece", F.lit(END)).alias("piece"), "n")
    for size in RUNS:
        # Shorter runs count only where they spell a longer one that is rare, as each is used.
        runs = written(_summed(rare, partial(_count_runs, size)), "runs")
        for row in runs.where((F.col("n") >= least) | F.lit(size == 1)).toLocalIterator():
            counts[bytes(row.piece)] += row.n
        rare = runs.where(F.col("n") < least)
    for row in words.where(F.col("n") >= least).toLocalIterator():
        counts[bytes(row.piece) + END] += row.n
    pieces = sorted(counts, key=lambda piece: (-counts[piece], piece))
    return pieces, [counts[piece] for piece in pieces], total


def packed(pieces: list[bytes]) -> bytes:
    """The vocabulary as the contents of a file."""
    return json.dumps([piece.decode("latin-1") for piece in pieces]).encode()


class WordIds(dict):
    """The ids of each word as little-endian 32-bit integers, found when first asked for."""

    def __init__(self, pieces: list[bytes]) -> None:
        super().__init__()
        self._ids = {piece: np.array([i], "<u4").tobytes() for i, piece in enumerate(pieces)}

    def __missing__(self, word: bytes) -> bytes:
        whole = word + END
        ids = self._ids.get(whole) or self._spelled(whole, 0)
        if len(self) > MEMO_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _spelled(self, run: bytes, level: int) -> bytes:
        return b"".join([self._ids.get(part) or self._spelled(part, level + 1) for part in _cut(run, RUNS[level])])

    def encode(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, words_of(text)))


@lru_cache(maxsize=1)
def _loaded(address: str) -> WordIds:
    return WordIds([piece.encode("latin-1") for piece in json.loads(files.read_file(address))])


def token_ids(text: Column, address: str) -> Column:
    """Ids of the words of each text, by the vocabulary in the file at ``address``."""
    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = _loaded(address)
        for texts in batches:
            yield pa.array([ids.encode(t) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    return encoded(text)
