"""Tokenised corpora in compact binary files.

A file holds whole documents in ascending doc_id order: a header, the documents'
ids and lengths, one frequency table, and blocks of token ids coded with that table
(see ``rans``).  Blocks are independent, so any number of readers can share a file.

    "TOKRANS1" | u32 header length | header (JSON) | documents | table | blocks

The header gives the byte range of each part and the documents' part has a checksum,
as every block has.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm import files, rans
from tickertone.session import cut_lineage

MAGIC = b"TOKRANS1"
BLOCK_TOKENS = 1 << 20
FILE_TOKENS = 1 << 24
# Words whose ids a worker remembers; when full, it starts anew.
MEMO_WORDS = 1_000_000
# New words are encoded many at a time, divided by a control character that is a token of its own.
DIVIDER = "\x01"
_WORDS_AT_ONCE = 16


class WordMemo:
    """Encodes texts word by word, for tokenizers that drop white space and never join words across it.

    Words repeat far more often than the library's own cache can hold, so their
    ids are remembered here; the library encodes each word a worker hasn't seen.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._known: dict[str, bytes] = {}
        (self._divider,) = self._tokenizer.encode(DIVIDER, add_special_tokens=False).ids

    def _learn(self, words: set[str]) -> None:
        # A full stop or comma after an ASCII letter is a token of its own.  Normalization can turn other letters
        # into a letter and a mark, which the tokenizer joins to the stop.
        stems = {w: w[:-1] if len(w) > 1 and w[-1] in ".," and w[-2].isascii() and w[-2].isalpha() else w for w in words}
        new = [w for w in {*stems.values(), ".", ","} if w not in self._known]
        odd = [w for w in new if DIVIDER in w]
        for word, found in zip(odd, self._tokenizer.encode_batch_fast(odd, add_special_tokens=False)):
            self._known[word] = np.array(found.ids, "<u4").tobytes()
        plain = [w for w in new if DIVIDER not in w] if odd else new
        groups = [plain[i:i + _WORDS_AT_ONCE] for i in range(0, len(plain), _WORDS_AT_ONCE)]
        texts = [f" {DIVIDER} ".join(group) for group in groups]
        for group, found in zip(groups, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            data, start = ids.tobytes(), 0
            for word, end in zip(group, [*np.flatnonzero(ids == self._divider).tolist(), len(ids)]):
                self._known[word] = data[4 * start:4 * end]
                start = end + 1
        for word, stem in stems.items():
            if word != stem:
                self._known[word] = self._known[stem] + self._known[word[-1]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers; null counts as empty."""
        # Only blanks and line ends divide words here; other white space is rare and left to the library.
        split = [text.replace("\n", " ").split(" ") if text else [] for text in texts]
        if len(self._known) > MEMO_WORDS:
            self._known.clear()
        known = self._known
        self._learn({word for words in split for word in words if word not in known})
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_memo(tokenizer_file: str) -> WordMemo:
    return WordMemo(tokenizer_file)


def pack(doc_ids: list[int | None], lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    """One file's bytes for documents with the given ids and token counts."""
    counts = np.bincount(tokens) if len(tokens) else np.zeros(0, np.int64)
    vocabulary = np.flatnonzero(counts)
    parts = [zlib.compress(json.dumps([doc_ids, lengths.tolist()]).encode())]
    blocks = []
    if len(tokens):
        table = rans.FrequencyTable.from_counts(counts[vocabulary])
        rank = np.zeros(len(counts), np.int64)
        rank[vocabulary] = np.arange(len(vocabulary))
        parts.append(zlib.compress(np.stack([vocabulary, table.freqs.astype(np.int64)]).astype("<u4").tobytes()))
        blocks = [rans.encode_block(rank[tokens[i:i + BLOCK_TOKENS]], table)
                  for i in range(0, len(tokens), BLOCK_TOKENS)]
    else:
        parts.append(b"")
    header = json.dumps({"documents": len(parts[0]), "table": len(parts[1]), "tokens": len(tokens),
                         "checksum": zlib.crc32(parts[0] + parts[1]), "blocks": [len(b) for b in blocks]}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *parts, *blocks])


def unpack(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Inverse of ``pack``; raises ValueError if the file is damaged."""
    if data[:8] != MAGIC:
        raise ValueError("not a token file")
    at = 12 + struct.unpack_from("<I", data, 8)[0]
    header = json.loads(data[12:at])
    middle = at + header["documents"]
    end = middle + header["table"]
    if zlib.crc32(data[at:end]) != header["checksum"]:
        raise ValueError("document list or frequency table is damaged")
    doc_ids, lengths = json.loads(zlib.decompress(data[at:middle]))
    tokens = np.zeros(0, np.uint32)
    if header["blocks"]:
        vocabulary, freqs = np.frombuffer(zlib.decompress(data[middle:end]), "<u4").reshape(2, -1)
        table = rans.FrequencyTable(int(freqs.sum(dtype=np.int64)).bit_length() - 1, freqs.astype(np.uint64))
        slots, found = table.slots(), []
        for size in header["blocks"]:
            found.append(vocabulary[rans.decode_block(data[end:end + size], table, slots)])
            end += size
        tokens = np.concatenate(found)
    return doc_ids, np.array(lengths, np.int64), tokens


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id`` to each, and write the ids in ascending doc_id order.

    Reads ``doc_id`` and ``text``.  Returns the list of files: ``file``,
    ``part``, ``section`` (their order), ``n_docs`` and ``n_tokens``.  Null texts
    count as empty and become the end id alone; rows without doc_id come first;
    rows that share a doc_id are ordered by text.  An empty table writes no file.
    The tokenizer must drop white space (see ``WordMemo``).
    """
    folder = files.new_folder(documents.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_memo(tokenizer_file).encode
        end = np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        section, doc_ids, encoded, size = 0, [], [], 0

        def save() -> pa.RecordBatch:
            lengths = np.array([len(e) // 4 for e in encoded], np.int64)
            data = pack(doc_ids, lengths, np.frombuffer(b"".join(encoded), "<u4"))
            address = files.write_file(folder, f"part-{part:06d}-{section:04d}.tok", data)
            return pa.RecordBatch.from_pylist([{"file": address, "part": part, "section": section,
                                                "n_docs": len(doc_ids), "n_tokens": int(lengths.sum())}])

        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encode(rows["text"].to_pylist())):
                    doc_ids.append(doc_id)
                    encoded.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= FILE_TOKENS:
                        yield save()
                        section, doc_ids, encoded, size = section + 1, [], [], 0
        if doc_ids:
            yield save()

    n_parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange(n_parts, "doc_id").sortWithinPartitions("doc_id", "text"))
    return cut_lineage(ordered.mapInArrow(
        write, "file string, part bigint, section bigint, n_docs bigint, n_tokens bigint"))


def read_token_files(listing: DataFrame) -> DataFrame:
    """Read files back: ``doc_id``, ``start`` (tokens of all documents before it) and ``ids``.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers.
    """
    before = F.sum("n_tokens").over(Window.orderBy("part", "section")
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = listing.select("file", (before - F.col("n_tokens")).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, lengths, tokens = unpack(files.read_file(row["file"]))
                ends = np.cumsum(lengths)
                starts = ends - lengths
                for i in range(0, len(doc_ids), 256):
                    ids = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(starts[i:i + 256], ends[i:i + 256])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[i:i + 256], pa.int64()), pa.array(starts[i:i + 256] + row["first"]),
                         pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])

    n_files = max(1, listing.count())
    return (placed.repartition(min(n_files, 10_000), "file")
            .mapInArrow(read, "doc_id bigint, start bigint, ids binary"))
