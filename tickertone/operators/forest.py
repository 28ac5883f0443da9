"""Regression forests on sparse vectors, many at a time.

Every model (say, one for each fold of a cross-validation) is a forest over its own rows.
Values are first put into at most 32 bins for each feature.  Nodes that hold too many
entries for one task are split by sums that all tasks work on together.  As soon as a node
is small enough, its rows are dealt to one task, which grows all that lies below.  The
task then scores the test rows that reach the node, so a forest never has to fit in memory.
Both ways split alike, so the trees don't depend on where they were grown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.config import NUM_FEATURES
from tickertone.operators.trees import SIDE_CODES, TreeRules, best_splits, bootstrap, grow_tree, offered
from tickertone.session import cut_lineage

TREES = 30
# Entries that a task may hold to grow trees from: some 300 MB of memory.
LOCAL_ENTRIES = 2_000_000
# Tasks that the trees of all models are dealt over, if there are fewer models.
_TASKS = 32
# A group of rows grows ``trees`` trees from number ``tree`` on, each below ``node``.
_ROUTED = "model int, tree int, trees int, node bigint, test boolean, row bigint, label double, codes array<int>"


def bin_edges(examples: DataFrame) -> DataFrame:
    """model, index, edges: where the bins of each feature meet, zero being a value of every feature.

    Edges lie halfway between values.  Up to 31 distinct values get bins of their own;
    more are cut into bins of about equally many distinct values.
    """
    pairs = examples.select("model", F.explode(F.arrays_zip("indices", "values")).alias("e")).select(
        "model", F.col("e.indices").alias("index"), F.col("e.values").alias("value")).where("value <> 0").distinct()
    grid = F.array(*[F.lit(i / 31) for i in range(1, 32)])
    values = pairs.groupBy("model", "index").agg(F.percentile_approx("value", grid, F.lit(10_000)).alias("v"))
    known = F.array_sort(F.array_distinct(F.concat("v", F.array(F.lit(0.0)))))
    return values.select("model", "index", known.alias("v")).select(
        "model", "index", F.zip_with(F.slice("v", 1, F.size("v") - 1), F.slice("v", 2, F.size("v") - 1),
                                     lambda a, b: a / 2 + b / 2).alias("edges"))


def _coder(edges: DataFrame, num_features: int):
    """A function that turns rows (model, indices, values) into entry codes, in ascending order for each row."""
    table = edges.orderBy("model", "index").toArrow()
    keys = table["model"].to_numpy().astype(np.int64) * num_features + table["index"].to_numpy()
    lengths = table["edges"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    bounds = table["edges"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    shared = edges.sparkSession.sparkContext.broadcast((keys, ends - lengths, ends, bounds))

    def below(at: np.ndarray, values: np.ndarray) -> np.ndarray:
        """How many edges of its feature each value exceeds."""
        _, starts, ends, bounds = shared.value
        count, place = np.zeros(len(at), np.int64), starts[at]
        while len(open_ := np.flatnonzero(place < ends[at])):
            passed = open_[values[open_] > bounds[place[open_]]]
            count[passed] += 1
            place[passed] += 1
            place[np.setdiff1d(open_, passed, assume_unique=True)] = np.iinfo(np.int64).max
        return count

    def codes(batch: pa.RecordBatch) -> pa.ListArray:
        keys = shared.value[0]
        lengths = batch["indices"].value_lengths().to_numpy(zero_copy_only=False)
        index = batch["indices"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        values = batch["values"].flatten().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(batch)), lengths)
        wanted = batch["model"].to_numpy()[row].astype(np.int64) * num_features + index
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        known = np.flatnonzero(keys[at] == wanted) if len(keys) else np.zeros(0, np.int64)
        row, index, at, values = row[known], index[known], at[known], values[known]
        distance = below(at, values) - below(at, np.zeros(len(at)))
        row, index, distance = (x[distance != 0] for x in (row, index, distance))
        code = (2 * index + (distance > 0)) * SIDE_CODES + SIDE_CODES - 1 - np.abs(distance)
        order = np.lexsort((code, row))
        offsets = np.append(0, np.cumsum(np.bincount(row, minlength=len(batch))))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), code[order].astype(np.int32))

    return codes


def _coded(rows: DataFrame, codes) -> DataFrame:
    """Rows with ``codes`` in place of indices and values."""
    kept = [f for f in rows.schema.fields if f.name not in ("indices", "values")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), codes(batch)], [*(f.name for f in kept), "codes"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.withColumn("indices", F.col("indices").cast("array<int>")).mapInArrow(encode, f"{schema}, codes array<int>")


def _flat(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row number and code of all entries, sorted by both."""
    column = batch["codes"].combine_chunks() if isinstance(batch, pa.Table) else batch["codes"]
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), lengths), column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


@dataclass(frozen=True)
class _Crown:
    """Top nodes of one tree in ascending order: range of far codes (empty unless split), and a leaf's value (else NaN)."""

    node: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray

    def walk(self, n_rows: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The node that each row reaches, and its value if it is a leaf."""
        node, moving, place = np.ones(n_rows, np.int64), np.arange(n_rows), np.zeros(n_rows, np.int64)
        while len(moving):
            place[moving] = np.searchsorted(self.node, node[moving])
            moving = moving[self.high[place[moving]] >= 0]
            found = keys[np.searchsorted(keys, (moving << 32) + self.low[place[moving]])]
            node[moving] = 2 * node[moving] + (found <= (moving << 32) + self.high[place[moving]])
        return node, self.value[place]


def _routes(crowns: dict[tuple[int, int], _Crown], rows: pa.RecordBatch) -> Iterator[tuple]:
    """For each tree of the models in ``rows``: model, tree, row numbers, nodes they reach, leaf values."""
    row, code = _flat(rows)
    keys = np.append((row << 32) + code, np.iinfo(np.int64).max)
    model = rows["model"].to_numpy()
    present = set(np.unique(model).tolist())
    for (m, tree), crown in crowns.items():
        if m in present:
            node, value = crown.walk(len(rows), keys)
            own = np.flatnonzero(model == m)
            yield m, tree, own, node[own], value[own]


def _level_sums(crowns: dict, rules: TreeRules, depth: int):
    """Figures of the open nodes of a level: their own under code -1, their number of entries under -2, then those of each code."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, code = _flat(batch)
            key, label = batch["row"].to_numpy(), batch["label"].to_numpy()
            lengths = np.bincount(row, minlength=len(batch))
            for m, tree, own, node, value in _routes(crowns, batch):
                drawn, reached = np.zeros(len(batch)), np.zeros(len(batch), np.int64)
                drawn[own], reached[own] = bootstrap(rules, tree, key[own]) * (np.isnan(value) & (node >> depth > 0)), node
                used = np.flatnonzero(drawn)
                entry = np.flatnonzero(drawn[row] > 0)
                entry = entry[offered(rules, tree, reached[row[entry]], code[entry])]
                at = np.concatenate([reached[used], reached[used], reached[row[entry]]])
                what = np.concatenate([np.full(len(used), -1), np.full(len(used), -2), code[entry]])
                n = np.concatenate([drawn[used], lengths[used], drawn[row[entry]]])
                total = np.concatenate([drawn[used] * label[used], np.zeros(len(used)), (drawn * label)[row[entry]]])
                pairs, place = np.unique(np.stack([at, what]), axis=1, return_inverse=True)
                size = pairs.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, m, np.int32)), pa.array(np.full(size, tree, np.int32)), pa.array(pairs[0]),
                     pa.array(pairs[1]), pa.array(np.bincount(place.ravel(), n, size).astype(float)),
                     pa.array(np.bincount(place.ravel(), total, size).astype(float))],
                    ["model", "tree", "node", "code", "n", "total"])

    return sums


def _node_split(rules: TreeRules, local_entries: int):
    """Turn the figures of one node into its split, its value if it is a leaf, or neither if it is small."""

    def split(group: pa.Table) -> pa.Table:
        group = group.sort_by("code")
        code, n, total = (group[c].to_numpy() for c in ("code", "n", "total"))
        node = group["node"][0].as_py()
        low, high, value, gain = 0, -1, None, 0.0
        if n[0] > local_entries:
            found = []
            if node.bit_length() - 1 < rules.max_depth:
                at = np.zeros(len(code) - 2, np.int64)
                found = list(zip(*best_splits(at, code[2:], n[2:], total[2:], n[1:2], total[1:2], rules.least_gain)))
            if found:
                _, first, end, gain = found[0]
                low, high = int(code[2 + first]) // SIDE_CODES * SIDE_CODES, int(code[1 + end])
            else:
                value = total[1] / n[1]
        return pa.table({**{c: group[c][:1] for c in ("model", "tree", "node")}, "low": [low], "high": [high],
                         "value": pa.array([value], pa.float64()), "gain": [float(gain)]})

    return split


def _grow_crowns(train: DataFrame, models: list[int], trees: int, rules: TreeRules, local_entries: int) -> tuple[dict, list]:
    """Split the nodes that are too large for one task, level by level.  Also returns (model, tree, low, gain) of each split."""
    open_leaf = (np.array([1]), np.array([0]), np.array([-1]), np.array([np.nan]))
    crowns = {(m, t): _Crown(*open_leaf) for m in models for t in range(trees)}
    growing, gains, depth = crowns, [], 0
    while growing:
        sums = (train.mapInArrow(_level_sums(growing, rules, depth), "model int, tree int, node bigint, code bigint, n double, total double")
                .groupBy("model", "tree", "node", "code").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
        nodes = sums.groupBy("model", "tree", "node").applyInArrow(
            _node_split(rules, local_entries),
            "model int, tree int, node bigint, low bigint, high bigint, value double, gain double").collect()
        changed: dict[tuple[int, int], dict] = {}
        for r in nodes:
            if r["high"] >= 0 or r["value"] is not None:
                own = changed.setdefault((r["model"], r["tree"]), {})
                own[r["node"]] = (r["low"], r["high"], np.nan if r["value"] is None else r["value"])
            if r["high"] >= 0:
                own |= {2 * r["node"] + side: (0, -1, np.nan) for side in (0, 1)}
                gains.append((r["model"], r["tree"], r["low"], r["gain"]))
        for key, found in changed.items():
            old = crowns[key]
            known = dict(zip(old.node.tolist(), zip(old.low, old.high, old.value))) | found
            order = sorted(known)
            crowns[key] = _Crown(np.array(order), *(np.array([known[i][c] for i in order]) for c in range(3)))
        depth += 1
        growing = {key: crowns[key] for key, found in changed.items() if any(high >= 0 for _, high, _ in found.values())}
    return crowns, gains


def _to_nodes(rows: DataFrame, crowns: dict, test: bool) -> DataFrame:
    """Each row once for every tree of its model, with the node it reaches (0 and the value as label at a leaf)."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for m, tree, own, node, value in _routes(crowns, batch):
                leaf = ~np.isnan(value)
                if not test:
                    own, node, leaf = own[~leaf], node[~leaf], leaf[~leaf]
                part = batch.take(pa.array(own))
                label = np.where(leaf, value, 0.0) if test else part["label"].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.full(len(own), x, np.int32)) for x in (m, tree, 1)), pa.array(np.where(leaf, 0, node)), pa.array(np.full(len(own), test)), part["row"],
                     pa.array(label), part["codes"]], [f.split()[0] for f in _ROUTED.split(", ")])

    return rows.mapInArrow(route, _ROUTED)


def _grow_and_use(rules: TreeRules, scores: bool):
    """Grow the trees below each node from its rows, which come first, and score the test rows behind them.

    Yields (model, tree, at, amount): predictions by test row, or the gains of splits by feature.
    """

    def grow(group: tuple, held: list[pa.RecordBatch]) -> list:
        if not held:
            return []
        rows = pa.Table.from_batches(held)
        row, code = _flat(rows)
        order = np.argsort(code, kind="stable")
        key, label = rows["row"].to_numpy(), rows["label"].to_numpy()
        _, first, trees, node = group
        return [(tree, grow_tree(rules, tree, node, row[order], code[order], key, label))
                for tree in range(first, first + trees)]

    def found(model: int, tree: int, at: np.ndarray, amount: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(at), model, np.int32)), pa.array(np.full(len(at), tree, np.int32)),
                                           pa.array(at), pa.array(amount)], ["model", "tree", "at", "amount"])

    def gains(group: tuple, held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, nodes in grow(group, held):
            split = nodes.child >= 0
            feature, place = np.unique(nodes.low[split] // (2 * SIDE_CODES), return_inverse=True)
            yield found(group[0], tree, feature, np.bincount(place, nodes.gain[split], len(feature)).astype(float))

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, grown = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64)
                             for c in ("model", "tree", "trees", "node", "test")])
            cuts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))[:len(batch)])
            for start, end in zip(cuts, np.append(cuts[1:], len(batch))):
                own, part = tuple(keys[:4, start].tolist()), batch.slice(start, end - start)
                if own != group:
                    if not scores:
                        yield from gains(group, held)
                    group, held, grown = own, [], None
                if not keys[4, start]:
                    held.append(part)
                    continue
                if grown is None:
                    grown, held = grow(group, held), []
                for tree, nodes in grown:
                    yield found(group[0], tree, part["row"].to_numpy(), nodes.predict(len(part), *_flat(part)))
        if not scores:
            yield from gains(group, held)

    return use


def _forests(train: DataFrame, test: DataFrame | None, trees: int, rules: TreeRules, num_features: int,
             local_entries: int) -> DataFrame:
    """model, tree, at, amount: what each tree predicts for each test row, or without test rows each feature's gains."""
    codes = _coder(bin_edges(train), num_features)
    train = cut_lineage(_coded(train.select("model", F.col("seq").cast("bigint").alias("row"), F.col("label").cast("double"),
                                            "indices", "values"), codes))
    sizes = train.groupBy("model").agg(F.sum(F.size("codes") + 1).alias("entries"), F.max(F.abs("label")).alias("y")).collect()
    rules = replace(rules, least_gain=rules.least_gain * max([r["y"] ** 2 for r in sizes], default=1.0))
    large = [r["model"] for r in sizes if r["entries"] > local_entries]
    is_large = F.col("model").isin(large)
    crowns, gains = _grow_crowns(train.where(is_large), large, trees, rules, local_entries) if large else ({}, [])
    step = min(trees, max(1, trees * len(sizes) // _TASKS))
    groups = F.explode(F.array(*[F.struct(F.lit(t).alias("tree"), F.lit(min(step, trees - t)).alias("trees"))
                                 for t in range(0, trees, step)]))

    def dealt(rows: DataFrame, is_test: bool) -> DataFrame:
        small = rows.where(~is_large).withColumn("group", groups).select(
            "model", "group.*", F.lit(1).cast("bigint").alias("node"), F.lit(is_test).alias("test"), "row",
            F.lit(0.0).alias("label") if is_test else F.col("label"), "codes")
        return small.unionByName(_to_nodes(rows.where(is_large), crowns, is_test)) if large else small

    placed, known = dealt(train, False), None
    if test is not None:
        tested = dealt(_coded(test, codes), True)
        placed = placed.unionByName(tested.where("node > 0"))
        known = tested.where("node = 0").select("model", "tree", F.col("row").alias("at"), F.col("label").alias("amount"))
    elif gains:
        known = train.sparkSession.createDataFrame(
            [(m, t, int(low) // (2 * SIDE_CODES), float(gain)) for m, t, low, gain in gains],
            "model int, tree int, at bigint, amount double")
    n_tasks = 2 * _TASKS + sum(r["entries"] for r in sizes) * trees // local_entries
    grown = (placed.repartition(n_tasks, "model", "tree", "node")
             .sortWithinPartitions("model", "tree", "trees", "node", "test", "row")
             .mapInArrow(_grow_and_use(rules, test is not None), "model int, tree int, at bigint, amount double"))
    return grown if known is None or not large else grown.unionByName(known)


def predict_forests(train: DataFrame, test: DataFrame, keep: tuple[str, ...] = ("seq",), seed: int = 42, trees: int = TREES,
                    max_depth: int = 30, feature_share: float = 1 / 3, num_features: int = NUM_FEATURES,
                    local_entries: int = LOCAL_ENTRIES) -> DataFrame:
    """Fit one forest for each ``model`` of ``train`` and predict that model's ``test`` rows.

    ``train`` has model, seq, label, indices and values, ``test`` has model, indices, values and
    the columns to ``keep``.  Each tree draws as many rows as there are, by a hash of ``seq``, and
    offers every node about a third of the features.  Returns ``model``, ``keep`` and ``prediction``,
    which is null for models without training rows.  Equal rows and seeds give equal predictions.
    """
    rows = cut_lineage(test.select("model", "indices", "values", F.struct(*keep).alias("kept"))
                       .withColumn("row", F.monotonically_increasing_id()))
    rules = TreeRules(seed, max_depth, feature_share)
    votes = _forests(train, rows.drop("kept"), trees, rules, num_features, local_entries)
    # Added up in the order of trees, so that sums don't depend on which task came first.
    total = F.aggregate(F.array_sort(F.collect_list(F.struct("tree", "amount"))), F.lit(0.0), lambda s, v: s + v["amount"])
    means = votes.groupBy(F.col("at").alias("row")).agg((total / trees).alias("prediction"))
    return rows.select("row", "model", "kept").join(means, "row", "left").select("model", "kept.*", "prediction")


def forest_importance(train: DataFrame, seed: int = 42, trees: int = TREES, max_depth: int = 30, feature_share: float = 1 / 3,
                      num_features: int = NUM_FEATURES, local_entries: int = LOCAL_ENTRIES) -> DataFrame:
    """model, index, importance: each feature's share in what splits gain, averaged over trees, summing to 1.

    Only features that some tree splits on are listed.
    """
    gains = _forests(train, None, trees, TreeRules(seed, max_depth, feature_share), num_features, local_entries)
    by_feature = cut_lineage(gains.groupBy("model", "tree", "at").agg(F.sum("amount").alias("gain")))
    whole = by_feature.groupBy("model", "tree").agg(F.sum("gain").alias("whole"))
    shares = by_feature.join(whole, ["model", "tree"]).groupBy("model", "at").agg(F.sum(F.col("gain") / F.col("whole")).alias("share"))
    return shares.join(whole.groupBy("model").agg(F.count(F.lit(1)).alias("n")), "model").select(
        "model", F.col("at").cast("int").alias("index"), (F.col("share") / F.col("n")).alias("importance"))
