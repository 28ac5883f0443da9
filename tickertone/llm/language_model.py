"""Score documents by masked pseudo-likelihood with a small bidirectional network.

The network sees the words on both sides of a position and predicts the word in the
gap; a document's score is the sum of these conditional log-probabilities.  Frequent
words are tokens, rare ones several (see ``vocabulary``).  A token is predicted in three
steps: the group of its class, the class, and its place there.  Each step has about as many
choices as the cube root of the vocabulary, so that predictions are cheap however large it is.

Training covers every document once.  Documents are dealt into groups of about equal
size by a hash, each group trains a copy of the network in NumPy, and the copies are
averaged; this is done for the first half of every group and again for the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm import files
from tickertone.llm.tables import written
from tickertone.llm.vocabulary import learn_pieces, packed, token_ids

# Up to so many tokens have a single group of classes.
ONE_GROUP = 1024
# Score of choices that stand for no token.
NEVER = -50
SIDE = 3
SHIFTS = [*range(-SIDE, 0), *range(1, SIDE + 1)]
WIDTH = 24
BATCH = 8192
# Places that are scored at a time once the network is trained.
SCORED = 4 * BATCH
# Rows in a block: those of a block choose among the same groups, classes or members.
BLOCK_ROWS = {"groups": 1024, "classes": 64, "members": 16}
STEP = 0.15
GROUP_WORDS = 4_000_000
MANY_GROUPS = 128
# Parameters are averaged in pieces of this many, each in one place.
PIECE_VALUES = 1 << 18
# Token ids that are read in a row.
STREAM_BYTES = 4 << 20


class WindowNetwork:
    """Predicts the token in a gap from ``SIDE`` tokens on either side; ids are below ``len(counts)``.

    ``counts`` says how frequent the tokens are, most frequent first.  The untrained network
    predicts by that alone.
    """

    def __init__(self, counts: np.ndarray, values: np.ndarray | None = None) -> None:
        self.counts, self.blank = counts, len(counts)
        steps = 2 if len(counts) <= ONE_GROUP else 3
        self._ways = ways = next(b for b in range(1, len(counts) + 1) if b ** steps >= len(counts))
        self._starts = np.arange(0, len(counts), ways)
        self._ends = np.minimum(self._starts + ways, len(counts))
        n_groups = -(-len(self._starts) // ways)
        shapes = {"words": (len(counts) + 1, WIDTH), "places": (2 * SIDE, WIDTH), "bias": (1, WIDTH),
                  "groups": (n_groups, WIDTH + 1), "classes": (n_groups * ways, WIDTH + 1),
                  "members": (n_groups * ways * ways, WIDTH + 1)}
        sizes = {name: int(np.prod(shape)) for name, shape in shapes.items()}
        fresh = values is None
        self.values = np.zeros(sum(sizes.values()), np.float32) if fresh else values.astype(np.float32, copy=True)
        squares = np.full(len(self.values), 1e-3, np.float32)
        self._rooms: dict[str, np.ndarray] = {}
        self._tables: dict[str, np.ndarray] = {}
        self._squares: dict[str, np.ndarray] = {}
        at = 0
        for name, shape in shapes.items():
            part = slice(at, at + sizes[name])
            self._tables[name], self._squares[name] = self.values[part].reshape(shape), squares[part].reshape(shape)
            at = part.stop
        if fresh:
            self._tables["words"][:-1] = np.random.default_rng(5).normal(0, 0.3, (len(counts), WIDTH))
            often = np.zeros(len(self._tables["members"]))
            often[:len(counts)] = np.asarray(counts, float) + 0.5
            for name in ("members", "classes", "groups"):
                among = often.reshape(-1, n_groups if name == "groups" else ways)
                total = among.sum(axis=1)
                share = among / np.maximum(total, 0.5)[:, None]
                self._tables[name][:, WIDTH] = np.log(np.maximum(share, np.exp(NEVER))).ravel()
                often = total

    def _room(self, purpose: str, *shape: int) -> np.ndarray:
        """Memory that is kept from call to call: fresh memory for every matrix would take as long as the calculation."""
        size = int(np.prod(shape))
        if len(self._rooms.get(purpose, ())) < size:
            self._rooms[purpose] = np.empty(size * 5 // 4, np.float32)
        return self._rooms[purpose][:size].reshape(shape)

    def stream(self, texts: list[bytes]) -> np.ndarray:
        """All tokens in a row, with blanks before, between and behind the texts."""
        gap = np.full(SIDE, self.blank, "<u4").tobytes()
        return np.frombuffer(gap.join([b"", *texts, b""]), "<u4").astype(np.int64)

    def _hidden(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectors of the tokens, the places that hold one by ascending token (not counting the edges), and what
        the network makes of those."""
        vectors, n = self._tables["words"][tokens], len(tokens) - 2 * SIDE
        total = np.tile(self._tables["bias"], (n, 1))
        for shift, place in zip(SHIFTS, self._tables["places"]):
            total += vectors[SIDE + shift:SIDE + shift + n] * (1 + place)
        # Blanks have the largest number.
        own = tokens[SIDE:SIDE + n]
        used = np.argsort(own)[:np.count_nonzero(own != self.blank)]
        hidden = np.ones((len(used), WIDTH + 1), np.float32)
        np.tanh(total[used], out=hidden[:, :WIDTH])
        return vectors, used, hidden

    def _choose(self, name: str, parents: np.ndarray, chosen: np.ndarray, hidden: np.ndarray,
                learn: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probability of what is ``chosen`` below each of the ascending ``parents`` and, while learning, the
        slopes of ``hidden``."""
        ways = len(self._tables[name]) if name == "groups" else self._ways
        table, squares = (part[name].reshape(-1, ways, WIDTH + 1) for part in (self._tables, self._squares))
        size, height = np.bincount(parents), BLOCK_ROWS[name]
        seen = np.flatnonzero(size)
        size = size[seen]
        # Every parent's rows fill blocks of their own, so that all blocks are multiplied in one call.
        blocks = -(-size // height)
        first = np.cumsum(blocks) - blocks
        at = np.arange(len(parents)) + np.repeat(first * height - np.cumsum(size) + size, size)
        n_blocks = int(blocks.sum())
        rows = self._room("rows", n_blocks, height, WIDTH + 1)
        rows.fill(0)
        rows.reshape(-1, WIDTH + 1)[at] = hidden
        weights = np.take(table, np.repeat(seen, blocks), axis=0, mode="clip",
                          out=self._room("weights", n_blocks, ways, WIDTH + 1))
        likely = np.matmul(rows, weights.transpose(0, 2, 1), out=self._room("likely", n_blocks, height, ways))
        flat, picked = likely.reshape(-1, ways), at * ways + chosen
        if max(likely.max(), -likely.min()) > 80:
            flat -= flat.max(axis=1, keepdims=True)
        out = likely.reshape(-1)[picked]
        np.exp(likely, out=likely)
        total = flat @ np.ones(ways, np.float32)
        out -= np.log(total[at])
        if not learn:
            return out, None
        share = np.zeros(len(flat), np.float32)
        share[at] = 1 / total[at]
        flat *= share[:, None]
        likely.reshape(-1)[picked] -= 1
        back = np.matmul(likely, weights, out=self._room("back", *rows.shape)).reshape(-1, WIDTH + 1)[at]
        rows *= np.float32(1 / len(parents))
        # The weights aren't needed any more.
        each = np.matmul(likely.transpose(0, 2, 1), rows, out=weights)
        slope = np.take(each, first, axis=0, mode="clip", out=self._room("slope", len(seen), ways, WIDTH + 1))
        for i in np.flatnonzero(blocks > 1):
            of_parent = slice(first[i] * height, (first[i] + blocks[i]) * height)
            np.matmul(flat[of_parent].T, rows.reshape(-1, WIDTH + 1)[of_parent], out=slope[i])
        self._descend(table, squares, slope, seen)
        return out, back

    def _predict(self, hidden: np.ndarray, targets: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probability of each of the ascending targets and, while learning, the slopes of ``hidden``."""
        classes = targets // self._ways
        groups = classes // self._ways
        out, back = self._choose("groups", np.zeros_like(groups), groups, hidden, learn)
        for name, parents, chosen in (("classes", groups, classes - groups * self._ways),
                                      ("members", classes, targets - self._starts[classes])):
            found, slopes = self._choose(name, parents, chosen, hidden, learn)
            out += found
            if learn:
                back += slopes
        return out, back

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Log-probability of every place of a stream given its neighbours; 0 for blanks."""
        out = np.zeros(len(tokens))
        for i in range(SIDE, len(tokens) - SIDE, SCORED):
            part = tokens[i - SIDE:i + SCORED + SIDE]
            _, used, hidden = self._hidden(part)
            if len(used):
                out[i + used] = self._predict(hidden, part[SIDE + used], False)[0]
        return out

    def train(self, tokens: np.ndarray) -> None:
        """One pass over a stream in steps of ``BATCH`` places, with per-parameter step sizes."""
        for i in range(SIDE, len(tokens) - SIDE, BATCH):
            self._step(tokens[i - SIDE:i + BATCH + SIDE])

    def _step(self, tokens: np.ndarray) -> None:
        vectors, used, hidden = self._hidden(tokens)
        if not len(used):
            return
        back = np.zeros((len(tokens) - 2 * SIDE, WIDTH), np.float32)
        slopes = self._predict(hidden, tokens[SIDE + used], True)[1]
        back[used] = (slopes * (1 - hidden * hidden))[:, :WIDTH]
        pull, places = np.zeros_like(vectors), np.zeros_like(self._tables["places"])
        for i, shift in enumerate(SHIFTS):
            at = slice(SIDE + shift, SIDE + shift + len(back))
            places[i] = np.einsum("ij,ij->j", back, vectors[at])
            pull[at] += back * (1 + self._tables["places"][i])
        order = np.argsort(tokens)
        first = np.flatnonzero(np.diff(tokens[order], prepend=-1))
        seen = tokens[order[first]]
        words = np.add.reduceat(pull[order], first, axis=0)
        words[seen == self.blank] = 0
        for name, slope, rows in (("words", words, seen), ("places", places, np.arange(2 * SIDE)),
                                  ("bias", back.sum(axis=0, keepdims=True), np.arange(1))):
            self._descend(self._tables[name], self._squares[name], slope / len(used), rows)

    def _descend(self, table: np.ndarray, squares: np.ndarray, slope: np.ndarray, rows: np.ndarray) -> None:
        """Change rows of a table against their slopes, with a step size for every parameter."""
        total = np.take(squares, rows, axis=0, mode="clip", out=self._room("total", *slope.shape))
        changed = np.multiply(slope, slope, out=self._room("changed", *slope.shape))
        total += changed
        squares[rows] = total
        np.sqrt(total, out=total)
        np.divide(slope, total, out=total)
        total *= STEP
        np.take(table, rows, axis=0, mode="clip", out=changed)
        changed -= total
        table[rows] = changed


@lru_cache(maxsize=2)
def _loaded(counts: str, values: tuple[str, ...]) -> WindowNetwork:
    """The network whose token counts and pieces of parameters lie in these files."""
    parts = [np.frombuffer(files.read_file(address), "<f4") for address in values]
    return WindowNetwork(np.frombuffer(files.read_file(counts), "<i8"), np.concatenate(parts) if parts else None)


def _streams(network: WindowNetwork, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Texts in runs of about ``STREAM_BYTES``: first and last number, and their tokens in a row."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.zeros(0)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + STREAM_BYTES, "right")))
        yield start, end, network.stream(texts[start:end].to_pylist())
        start = end


def _trained(corpus: DataFrame, half: int, counts: str, start: tuple[str, ...], folder: str) -> tuple[str, ...]:
    """Average of the groups' networks after training on one half of each, weighted by tokens: files of its pieces."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Networks of the groups that a task gets are added up here, so that it sends one.
        network, group, seen, total, n = None, None, 0, 0.0, 0
        for batch in batches:
            groups = batch["grp"].to_numpy()
            for value in dict.fromkeys(groups.tolist()):
                if value != group:
                    if seen:
                        total, n = total + network.values * np.float64(seen), n + seen
                    first = _loaded(counts, start)
                    network, group, seen = WindowNetwork(first.counts, first.values), value, 0
                for _, _, tokens in _streams(network, batch["ids"].filter(pa.array(groups == value))):
                    network.train(tokens)
                    seen += int((tokens != network.blank).sum())
        if seen:
            total, n = total + network.values * np.float64(seen), n + seen
        for piece in range(0, len(network.values) if n else 0, PIECE_VALUES):
            part = (total[piece:piece + PIECE_VALUES] / n).astype("<f4")
            yield pa.RecordBatch.from_pylist([{"piece": piece, "n": n, "mean": part.tobytes()}])

    def average(group: pa.Table) -> pa.Table:
        weights = group["n"].to_numpy()
        mean = sum(np.frombuffer(part.as_py(), "<f4") * (n / weights.sum()) for part, n in zip(group["mean"], weights))
        piece = group["piece"][0].as_py()
        return pa.table({"piece": [piece], "file": [files.write_file(folder, f"piece-{piece}", mean.astype("<f4").tobytes())]})

    rows = (corpus.where(F.col("half") == half).select("grp", "ids").mapInArrow(train, "piece bigint, n bigint, mean binary")
            .groupBy("piece").applyInArrow(average, "piece bigint, file string").collect())
    return tuple(r["file"] for r in sorted(rows, key=lambda r: r["piece"])) or start


def score_documents(documents: DataFrame, group_tokens: int = GROUP_WORDS) -> DataFrame:
    """Train on all documents and score each: ``doc_id``, ``n_tokens``, ``log_likelihood``, ``per_token``.

    Reads ``doc_id`` and ``text``, returns one row per input row.  Null, empty and
    blank texts have no tokens, a log-likelihood of 0 and a null ``per_token``.
    Which rows train together depends on doc_id and text alone.
    """
    folder = files.new_folder(documents.sparkSession, "language-model")
    pieces, frequencies, n_words = learn_pieces(documents)
    vocabulary = files.write_file(folder, "pieces", packed(pieces))
    counts = files.write_file(folder, "counts", np.array(frequencies, "<i8").tobytes())
    # So that networks don't outweigh the corpus, groups get larger where there would be very many.
    n_groups = 1 + max(min(n_words // group_tokens, MANY_GROUPS), n_words // (8 * group_tokens))
    place = F.xxhash64("doc_id", "text")
    corpus = written(
        documents.select("doc_id", token_ids(F.col("text"), vocabulary).alias("ids"), place.alias("place"))
        .repartition(n_groups, "place").withColumn("grp", F.spark_partition_id())
        .withColumn("half", F.pmod(F.shiftright("place", 40), F.lit(2))).sortWithinPartitions("half", "place"), "encoded")
    values = _trained(corpus, 1, counts, _trained(corpus, 0, counts, (), folder), folder)

    @F.arrow_udf("double")
    def likelihood(ids: pa.Array) -> pa.Array:
        network, sums = _loaded(counts, values), np.zeros(len(ids))
        for start, end, tokens in _streams(network, ids):
            running = np.append(0.0, np.cumsum(network.log_probabilities(tokens)))
            # Each text follows a gap of blanks, which add nothing.
            lengths = pc.binary_length(ids[start:end]).to_numpy(zero_copy_only=False) // 4 + SIDE
            ends = np.cumsum(lengths)
            sums[start:end] = running[ends] - running[ends - lengths]
        return pa.array(sums)

    length = (F.octet_length("ids") / 4).cast("bigint")
    return (corpus.select("doc_id", length.alias("n_tokens"), likelihood("ids").alias("log_likelihood"))
            .withColumn("per_token", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))))
