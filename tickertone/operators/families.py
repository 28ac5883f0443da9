"""All five term families of a message in one pass over Arrow batches.

The rules are those of ``lexical`` and ``semantics``, which apply one step at a time.
Whole batches of tokens are looked up at once, which takes far less time than a lookup
for every token.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.config import FAMILIES, MAX_INLINE_ENTRIES
from tickertone.functions.lookup import collect_bounded


def _lists(values: pa.Array, row: np.ndarray, n_rows: int) -> pa.ListArray:
    """One list for each row, from values that are sorted by row."""
    offsets = np.append(0, np.cumsum(np.bincount(row, minlength=n_rows)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _places(values: pa.Array, known: pa.Array) -> np.ndarray:
    """Where each value stands in ``known``, -1 if it doesn't."""
    return pc.fill_null(pc.index_in(values, value_set=known), -1).to_numpy(zero_copy_only=False)


def find_families(tokens: Column, lemmas: DataFrame, stop_words: DataFrame, senses: DataFrame, frames: DataFrame,
                  max_entries: int = MAX_INLINE_ENTRIES) -> Column | None:
    """A struct of the five families of each row of ``tokens``, or None if a side table has over ``max_entries`` rows.

    The side tables are (form, lemma), (word), (term, synset) and (synset, frames), each with unique keys.
    """
    tables = []
    for table in (lemmas, stop_words, senses, frames):
        key, value = (*table.columns, None)[:2]
        rows = collect_bounded(table, key, value, max_entries)
        if rows is None:
            return None
        tables.append(([r[0] for r in rows], [r[1] for r in rows]))
    (forms, lemma_of), (stops, _), (terms, sense_of), (synsets, frames_of) = tables
    forms, lemma_of, stops, terms, sense_of = (pa.array(x, pa.string()) for x in (forms, lemma_of, stops, terms, sense_of))
    # The last list is for senses without frames.
    frames_of = pa.array([*frames_of, []], pa.list_(pa.string()))
    frames_at = _places(sense_of, pa.array(synsets, pa.string())) % len(frames_of)

    def find(column: pa.Array) -> pa.Array:
        n_rows = len(column)
        row = np.repeat(np.arange(n_rows), pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))
        words = column.flatten()
        words = pc.coalesce(lemma_of.take(pc.index_in(words, value_set=forms)), words)
        kept = pc.invert(pc.is_in(words, value_set=stops))
        words, row = words.filter(kept), row[kept.to_numpy(zero_copy_only=False)]
        found = [_lists(words, row, n_rows)]
        # Each word's place among the senses, then that of the bigram it starts.
        at = np.full((len(words), 2), -1)
        at[:, 0] = _places(words, terms)
        for n in (2, 3):
            first = np.flatnonzero(row[n - 1:] == row[:max(len(row) - n + 1, 0)])
            grams = pc.binary_join_element_wise(*(words.take(pa.array(first + i)) for i in range(n)), " ")
            found.append(_lists(grams, row[first], n_rows))
            if n == 2:
                at[first, 1] = _places(grams, terms)
        hit = np.flatnonzero(at.ravel() >= 0)
        at, row = at.ravel()[hit], row[hit // 2]
        found.append(_lists(sense_of.take(pa.array(at)), row, n_rows))
        evoked = frames_of.take(pa.array(frames_at[at]))
        found.append(_lists(evoked.flatten(), np.repeat(row, evoked.value_lengths().to_numpy(zero_copy_only=False)), n_rows))
        return pa.StructArray.from_arrays(found, FAMILIES)

    return F.arrow_udf(find, f"struct<{', '.join(f'{f}: array<string>' for f in FAMILIES)}>")(tokens)
