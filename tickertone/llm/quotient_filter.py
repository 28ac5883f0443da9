"""Counting quotient filters over 64-bit fingerprints, built and merged with NumPy.

A fingerprint is cut into a quotient, which gives its place in a row of slots, and a
remainder, which is stored there.  Remainders of one quotient form a run in ascending
order; runs that find their place taken move on to the next free slots.  One bit for each
quotient says whether it has a run, one bit for each slot whether a run ends there, and
one whether the slot counts repeats of the remainder before it instead of holding one.
Nothing is lost: the fingerprints and their counts can be read back, in order, and that
is how filters are merged.

All fingerprints of a filter share their first ``prefix_bits`` bits, which aren't stored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FILTER_FIELDS = "quotient_bits bigint, occupied binary, run_ends binary, counters binary, slots binary"


class QuotientFilter(NamedTuple):
    """The parts of a filter, as they are stored in a table row."""

    quotient_bits: int
    occupied: bytes
    run_ends: bytes
    counters: bytes
    slots: bytes


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(bits: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)


def pack(fingerprints: np.ndarray, counts: np.ndarray, prefix_bits: int = 0) -> QuotientFilter:
    """Filter of distinct ascending ``fingerprints`` (uint64), each with its count (1 or more)."""
    quotient_bits = min(max(1, int(len(fingerprints)).bit_length()), 63 - prefix_bits)
    width = 64 - prefix_bits - quotient_bits
    stored = fingerprints & np.uint64((1 << (64 - prefix_bits)) - 1)
    mask = np.uint64((1 << width) - 1)
    # A count takes as many slots as it has digits of one remainder's width.
    digits = np.zeros(len(stored), np.int64)
    left = np.where(counts > 1, counts, 0).astype(np.uint64)
    while left.any():
        digits += left > 0
        left >>= np.uint64(width)
    first = np.cumsum(1 + digits) - (1 + digits)
    content = np.repeat(stored & mask, 1 + digits)
    is_count = np.ones(len(content), bool)
    is_count[first] = False
    left = counts.astype(np.uint64)
    for digit in range(int(digits.max(initial=0))):
        has = digits > digit
        content[first[has] + 1 + digit] = left[has] & mask
        left >>= np.uint64(width)
    quotient = np.repeat((stored >> np.uint64(width)).astype(np.int64), 1 + digits)
    # A slot lies at its quotient, or behind the slots before it if that place is taken.
    order = np.arange(len(content))
    place = order + np.maximum.accumulate(quotient - order)
    n_slots = int(place[-1]) + 1 if len(place) else 0
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotient] = True
    run_ends, counters = np.zeros(n_slots, bool), np.zeros(n_slots, bool)
    run_ends[place[np.diff(quotient, append=-1) != 0]] = True
    counters[place[is_count]] = True
    slots = np.zeros(n_slots, ">u8")
    slots[place] = content
    used_bytes = -(-width // 8)
    return QuotientFilter(quotient_bits, _bits(occupied), _bits(run_ends), _bits(counters),
                          slots.view(np.uint8).reshape(-1, 8)[:, 8 - used_bytes:].tobytes())


def unpack(stored: QuotientFilter, prefix: int = 0, prefix_bits: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Ascending fingerprints of a filter and their counts."""
    width = 64 - prefix_bits - stored.quotient_bits
    used_bytes = -(-width // 8)
    raw = np.frombuffer(stored.slots, np.uint8).reshape(-1, used_bytes)
    slots = np.pad(raw, ((0, 0), (8 - used_bytes, 0))).view(">u8").astype(np.uint64).ravel()
    quotients, ends = np.flatnonzero(_flags(stored.occupied)), np.flatnonzero(_flags(stored.run_ends))
    starts = np.maximum(quotients, np.append(0, ends[:-1] + 1)[:len(ends)])
    lengths = ends - starts + 1
    order = np.arange(lengths.sum())
    place = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + order
    content, is_count = slots[place], _flags(stored.counters)[place]
    first = np.flatnonzero(~is_count)
    entry = (np.cumsum(~is_count) - 1)[is_count]
    digit = (order[is_count] - first[entry] - 1).astype(np.uint64)
    counts = np.zeros(len(first), np.uint64)
    np.add.at(counts, entry, content[is_count] << digit * np.uint64(width))
    high = np.repeat(quotients, lengths)[first].astype(np.uint64) << np.uint64(width)
    top = np.uint64(prefix << (64 - prefix_bits) if prefix_bits else 0)
    return content[first] | high | top, np.maximum(counts, 1).astype(np.int64)


def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and counts of several filters as those of one."""
    values, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    new = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[new], np.add.reduceat(counts, new) if len(new) else counts
