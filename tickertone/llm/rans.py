"""Range asymmetric numeral systems with a static frequency table, for arrays of symbols.

A block is dealt over interleaved lanes: symbol i belongs to lane i mod lanes, and
each step codes one symbol of every lane at once.  A lane's state keeps 31 to 63
bits and moves 32 bits at a time to or from the block's stream.  Every so many
steps the states and the stream position are noted, so decoding can begin there.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

LANES = 1024
CHECKPOINT_STEPS = 256
_FLOOR = np.uint64(1 << 31)
_WORD = np.uint64(32)
_HEAD = struct.Struct("<IIIIII")  # checksum, symbols, lanes, steps between checkpoints, checkpoints, words


@dataclass(frozen=True)
class FrequencyTable:
    """Frequencies of symbols 0, 1, ... that add up to 2 ** bits; all are at least 1."""

    bits: int
    freqs: np.ndarray

    @staticmethod
    def from_counts(counts: np.ndarray) -> FrequencyTable:
        """Scale positive counts so that each symbol keeps a place and the rest follows its share."""
        distinct = len(counts)
        bits = max(12, distinct.bit_length() + 2)
        spare = (1 << bits) - distinct
        share = counts.astype(np.float64) / counts.sum()
        freqs = 1 + np.floor(share * spare).astype(np.int64)
        freqs[np.argmax(counts)] += (1 << bits) - freqs.sum()
        return FrequencyTable(bits, freqs.astype(np.uint64))

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.freqs) - self.freqs

    def slots(self) -> np.ndarray:
        """Symbol of every slot."""
        return np.repeat(np.arange(len(self.freqs), dtype=np.uint32), self.freqs.astype(np.int64))


def encode_block(symbols: np.ndarray, table: FrequencyTable, lanes: int = LANES,
                 checkpoint_steps: int = CHECKPOINT_STEPS) -> bytes:
    """Code a non-empty array of symbols as one independent block."""
    lanes = min(lanes, len(symbols))
    bits, freqs, starts = np.uint64(table.bits), table.freqs, table.starts
    limits = freqs << np.uint64(63 - table.bits)
    states = np.full(lanes, _FLOOR)
    steps = -(-len(symbols) // lanes)
    words: list[np.ndarray] = []
    marks: list[tuple[int, np.ndarray]] = []
    written = 0
    for step in range(steps - 1, -1, -1):
        row = symbols[step * lanes:(step + 1) * lanes]
        state, freq = states[:len(row)], freqs[row]
        full = state >= limits[row]
        out = state[full]
        words.append(out.astype(np.uint32))
        written += len(out)
        state[full] = out >> _WORD
        quotient = state // freq
        state += quotient * ((np.uint64(1) << bits) - freq) + starts[row]
        if step % checkpoint_steps == 0:
            marks.append((written, states.copy()))
    marks.reverse()
    positions = np.array([written - at for at, _ in marks], "<u4")
    body = b"".join([positions.tobytes(), np.stack([s for _, s in marks]).astype("<u8").tobytes(),
                     np.concatenate(words[::-1]).astype("<u4").tobytes()])
    head = _HEAD.pack(zlib.crc32(body), len(symbols), lanes, checkpoint_steps, len(marks), written)
    return head + body


def decode_block(data: bytes, table: FrequencyTable, slots: np.ndarray | None = None,
                 first: int = 0, last: int | None = None) -> np.ndarray:
    """Symbols of a block, or those between two of its checkpoints; a damaged block raises ValueError."""
    checksum, n, lanes, every, n_marks, n_words = _HEAD.unpack_from(data)
    body = memoryview(data)[_HEAD.size:_HEAD.size + 4 * n_marks + 8 * n_marks * lanes + 4 * n_words]
    if zlib.crc32(body) != checksum:
        raise ValueError("block checksum does not match")
    slots = table.slots() if slots is None else slots
    positions = np.frombuffer(body, "<u4", n_marks)
    marks = np.frombuffer(body, "<u8", n_marks * lanes, 4 * n_marks).reshape(n_marks, lanes)
    words = np.frombuffer(body, "<u4", n_words, 4 * n_marks + 8 * n_marks * lanes)
    last = n_marks if last is None else last
    begin, end = first * every * lanes, min(n, last * every * lanes)
    out = np.empty(max(0, end - begin), np.uint32)
    if not len(out):
        return out
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    freqs, starts = table.freqs, table.starts
    states, at = marks[first].astype(np.uint64), int(positions[first])
    for start in range(0, len(out), lanes):
        state = states[:len(out) - start]
        slot = state & mask
        row = slots[slot]
        out[start:start + lanes] = row
        state >>= bits
        state *= freqs[row]
        state += slot - starts[row]
        low = np.flatnonzero(state < _FLOOR)
        state[low] = state[low] << _WORD | words[at:at + len(low)]
        at += len(low)
    return out
