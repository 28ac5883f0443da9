"""Text quality by a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of statistics, transformed to be near normal for
clean text.  Both label classes get a mean and a covariance, shrunk towards the
covariance of all labelled texts.  A text's score follows from how much likelier the
good class makes its vector: a difference of log-densities, whose Mahalanobis
distances use Cholesky factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.session import cut_lineage

SHRINKAGE = 0.1
FEATURES = ("log_words", "capitals", "symbols", "bars", "repeats", "variety", "word_length", "stops", "digits")
_LETTERS = bytes(range(97, 123))
_CAPITALS = bytes(range(65, 91))
_DIGITS = b"0123456789"
_STOPS = b".,;:?"
_BLANKS = b" \t\n\v\f\r"
_KEEP_SYMBOLS = _LETTERS + _CAPITALS + _DIGITS + _STOPS + _BLANKS + b"|'\"-()" + bytes(range(128, 256))


def statistics_of(text: bytes | None) -> list[float]:
    """The ``FEATURES`` of one UTF-8 text.  Shares are pulled to usual values in short texts."""
    text = text or b""
    words = text.split()
    n = len(words)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    letters = capitals + len(text) - len(text.translate(None, _LETTERS))
    symbols = len(text.translate(None, _KEEP_SYMBOLS))
    stops = len(text) - len(text.translate(None, _STOPS))
    digits = len(text) - len(text.translate(None, _DIGITS))
    repeats = sum(map(eq, words, words[1:]))
    return [
        np.log1p(n),
        np.sqrt((capitals + 3) / (letters + 100)),
        np.sqrt((symbols + 0.2) / (n + 20)),
        np.sqrt((text.count(b"|") + 0.2) / (n + 20)),
        np.sqrt((repeats + 0.2) / (n + 20)),
        np.log((len(set(words)) + 20) / (n + 20)) / np.log(n + 20),
        np.log((len(text) + 120) / (n + 20)),
        np.sqrt((stops + 3) / (n + 20)),
        np.sqrt((digits + 0.2) / (n + 20)),
    ]


def statistics(text: Column) -> Column:
    """``FEATURES`` of a text column as an array of doubles; null counts as empty."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([statistics_of(t.as_py()) for t in texts.cast(pa.binary())], pa.list_(pa.float64()))

    return measured(text)


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and constants of the two classes; ``fixed`` if there is nothing to compare."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray
    fixed: float | None = None

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Probability, 0 to 1, that each vector belongs to the good class."""
        if self.fixed is not None:
            return np.full(len(vectors), self.fixed)
        logs = [c - 0.5 * np.square((vectors - m) @ f.T).sum(axis=1)
                for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(examples: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on ``vector`` and ``label`` (1 good, 0 bad); every row counts, other labels are ignored.

    Only counts, means and covariances leave the cluster.  With fewer than two
    rows of a class, scores are the share of good labels, or 0.5 without labels.
    """
    k = range(len(FEATURES))
    x = [F.col("vector")[i] for i in k]
    pairs = [(i, j) for i in k for j in k if i <= j]
    rows = (examples.where("label in (0, 1)").groupBy("label")
            .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in x]).alias("mean"),
                 F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("covariance")).collect())
    seen = {r["label"]: r for r in rows}
    counts = np.array([seen[c]["n"] if c in seen else 0 for c in (0, 1)], float)
    if counts.min() < 2:
        return Discriminant(np.zeros(0), np.zeros(0), np.zeros(0), counts[1] / counts.sum() if counts.sum() else 0.5)
    means = np.array([seen[c]["mean"] for c in (0, 1)])
    spreads = np.zeros((2, len(FEATURES), len(FEATURES)))
    for c in (0, 1):
        for (i, j), value in zip(pairs, seen[c]["covariance"]):
            spreads[c, i, j] = spreads[c, j, i] = value
    share = counts / counts.sum()
    gap = means[1] - means[0]
    overall = np.tensordot(share, spreads, 1) + share.prod() * np.outer(gap, gap)
    shrunk = (1 - shrinkage) * spreads + shrinkage * overall + 1e-9 * np.eye(len(FEATURES))
    roots = np.linalg.cholesky(shrunk)
    constants = np.log(share) - np.log(np.diagonal(roots, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(roots), constants)


def quality_score(vector: Column, model: Discriminant) -> Column:
    """Score column of a vector column made by ``statistics``."""

    @F.arrow_udf("double")
    def scored(vectors: pa.Array) -> pa.Array:
        return pa.array(model.score(vectors.flatten().to_numpy().reshape(-1, len(FEATURES))))

    return scored(vector)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are kept for judging the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, Discriminant]:
    """Measure all documents and fit on those with a ``quality`` label that aren't held out.

    Reads ``doc_id`` and ``text`` of the documents.  Returns their ``doc_id`` and
    ``vector``, one row for each document row, and the model.  Rows without
    doc_id are measured, too, but match no label.
    """
    measured = cut_lineage(documents.select("doc_id", statistics(F.col("text")).alias("vector")))
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label")).distinct()
    return measured, fit(measured.join(known, "doc_id"))
