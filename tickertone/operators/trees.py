"""Regression trees on binned sparse rows, grown level by level with NumPy.

Entries that are zero aren't stored.  A bin of a feature is known by its side of zero and its
distance from it, and a split parts the rows from some distance on (the *far* side) from all
others.  Sums over the far side come from stored entries alone, and those of the other side by
subtracting them from the node's totals.

An entry's code is ``(2 * feature + side) * 32 + 31 - distance``, with side 1 above zero.  In
ascending order the farthest bins of a feature come first, so the far side of every split is a
range of codes, and running sums over sorted entries score all splits of a level at once.

Nodes are numbered as in a heap: node i has the children 2i (near) and 2i + 1 (far).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SIDE_CODES = 32
# More than any code.
_ROW_CODES = 1 << 32


@dataclass(frozen=True)
class TreeRules:
    """How trees grow: draws are fixed by ``seed``, so equal rows give equal trees anywhere."""

    seed: int = 42
    max_depth: int = 30
    feature_share: float = 1 / 3
    # Smaller gains (sums of squares) count as rounding.
    least_gain: float = 1e-10


def scrambled(*parts: np.ndarray | int) -> np.ndarray:
    """Well mixed 64-bit values that depend on all parts."""
    mixed = np.zeros(1, np.uint64)
    with np.errstate(over="ignore"):
        for part in parts:
            mixed = mixed ^ np.asarray(part).astype(np.uint64)
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                mixed = (mixed + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(factor)
                mixed = mixed ^ (mixed >> np.uint64(shift))
    return mixed


# Chances that a row is drawn 0, 1, 2 ... times when as many rows are drawn as there are.
_DRAWN = np.cumsum(np.exp(-1) / np.cumprod(np.r_[1, np.arange(1, 12)]))


def bootstrap(rules: TreeRules, tree: int, rows: np.ndarray) -> np.ndarray:
    """How often each row (by its key) is drawn for a tree."""
    return np.searchsorted(_DRAWN, scrambled(rules.seed, tree, rows) / 2.0 ** 64, "right").astype(np.float64)


def offered(rules: TreeRules, tree: int, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which entries belong to a feature that their node may split on."""
    if rules.feature_share >= 1:
        return np.ones(len(codes), bool)
    drawn = scrambled(rules.seed, tree)[0] ^ (nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return scrambled(drawn ^ (codes // (2 * SIDE_CODES)).astype(np.uint64)) < np.uint64(rules.feature_share * 2.0 ** 64)


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changed)


def best_splits(at: np.ndarray, code: np.ndarray, drawn: np.ndarray, labels: np.ndarray, n: np.ndarray, total: np.ndarray,
                least_gain: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The best split of every node that has one: node, start and end of its far entries, and gain.

    Entries are sorted by node (``at``) and code, with how often their row was ``drawn`` and
    the sum of its ``labels``.  ``n`` and ``total`` are the nodes' own figures.  Of equal gains
    the smallest code wins.
    """
    nothing = (np.zeros(0, np.int64),) * 3 + (np.zeros(0),)
    if not len(at):
        return nothing
    last = np.append(_starts(at, code)[1:], len(at)) - 1
    first = _starts(at, code // SIDE_CODES)
    first = first[np.searchsorted(first, last, "right") - 1]
    far_n, far_total = (np.append(0.0, np.cumsum(x)) for x in (drawn, labels))
    far_n, far_total = far_n[last + 1] - far_n[first], far_total[last + 1] - far_total[first]
    node = at[last]
    near_n, near_total = n[node] - far_n, total[node] - far_total
    gain = np.where((near_n > 0.5) & (far_n > 0.5), far_total ** 2 / np.maximum(far_n, 1)
                    + near_total ** 2 / np.maximum(near_n, 1) - total[node] ** 2 / n[node], -1.0)
    of_node = _starts(node)
    highest = np.maximum.reduceat(gain, of_node)
    # Gains that differ by rounding only are equal.
    equal = np.flatnonzero(gain >= np.repeat(highest - least_gain / 2, np.diff(np.append(of_node, len(node)))))
    chosen = equal[_starts(node[equal])]
    chosen = chosen[gain[chosen] > least_gain]
    return node[chosen], first[chosen], last[chosen] + 1, gain[chosen]


@dataclass(frozen=True)
class Tree:
    """Nodes level by level: range of far codes (empty for leaves), near child (far is next), value, gain."""

    low: np.ndarray
    high: np.ndarray
    child: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def predict(self, n_rows: int, row: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Values of ``n_rows`` rows whose entries are sorted by row and code."""
        keys = np.append(row * _ROW_CODES + code, np.iinfo(np.int64).max)
        at, moving = np.zeros(n_rows, np.int64), np.arange(n_rows)
        while True:
            moving = moving[self.child[at[moving]] >= 0]
            if not len(moving):
                return self.value[at]
            node = at[moving]
            found = keys[np.searchsorted(keys, moving * _ROW_CODES + self.low[node])]
            at[moving] = self.child[node] + (found <= moving * _ROW_CODES + self.high[node])


def grow_tree(rules: TreeRules, tree: int, root: int, row: np.ndarray, code: np.ndarray, key: np.ndarray,
              label: np.ndarray) -> Tree:
    """Grow the part of a tree below node ``root`` from the rows that reach it.

    ``row`` and ``code`` are the rows' entries, sorted by code; ``key`` and ``label`` belong to the rows.
    """
    drawn = bootstrap(rules, tree, key)
    weighted = drawn * label
    place = np.where(drawn > 0, 0, -1)
    row, code = (x[drawn[row] > 0] for x in (row, code))
    at = np.zeros(len(row), np.int64)
    nodes, depth, levels, n_nodes = np.array([root], np.int64), root.bit_length() - 1, [], 1
    while len(nodes):
        live = place >= 0
        n = np.bincount(place[live], drawn[live], len(nodes))
        total = np.bincount(place[live], weighted[live], len(nodes))
        level = {"low": np.zeros(len(nodes), np.int64), "high": np.full(len(nodes), -1), "child": np.full(len(nodes), -1),
                 "value": total / np.maximum(n, 1), "gain": np.zeros(len(nodes))}
        levels.append(level)
        if depth == rules.max_depth:
            break
        may = offered(rules, tree, nodes[at], code)
        r, c, a = row[may], code[may], at[may]
        split, first, end, gain = best_splits(a, c, drawn[r], weighted[r], n, total, rules.least_gain)
        level["low"][split], level["high"][split] = c[first] // SIDE_CODES * SIDE_CODES, c[end - 1]
        level["child"][split], level["gain"][split] = n_nodes + 2 * np.arange(len(split)), gain
        lengths = end - first
        far = np.zeros(len(place), np.int64)
        far[r[np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]] = 1
        following = np.full(len(nodes) + 1, -1)
        following[split] = 2 * np.arange(len(split))
        place = np.where(following[place] >= 0, following[place] + far, -1)
        nodes = (2 * nodes[split][:, None] + np.arange(2)).ravel()
        n_nodes += len(nodes)
        at = place[row]
        stays = np.flatnonzero(at >= 0)
        # Small numbers are sorted in linear time; entries of a node stay in order.
        small = np.uint16 if len(nodes) < 1 << 16 else np.int64
        stays = stays[np.argsort(at[stays].astype(small), kind="stable")]
        row, code, at = row[stays], code[stays], at[stays]
        depth += 1
    return Tree(*(np.concatenate([level[name] for level in levels]) for name in ("low", "high", "child", "value", "gain")))
