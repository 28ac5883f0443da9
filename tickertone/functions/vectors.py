"""Sparse vectors as parallel ``indices`` / ``values`` arrays, built from whole Arrow batches or with native array functions."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.binding import let


def _count_runs(buckets: pa.Array) -> pa.Array:
    lengths = buckets.value_lengths().to_numpy(zero_copy_only=False)
    bucket = buckets.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(bucket.max(initial=0)) + 1
    keys, counts = np.unique(np.repeat(np.arange(len(buckets)), lengths) * width + bucket, return_counts=True)
    row, bucket = np.divmod(keys, width)
    offsets = np.append(0, np.cumsum(np.bincount(row, minlength=len(buckets)))).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, bucket.astype(np.int32)), pa.ListArray.from_arrays(offsets, counts.astype(float))],
        ["indices", "counts"])


def sparse_counts(buckets: Column) -> Column:
    """struct(indices, counts): ascending distinct buckets (none of them negative) and their occurrence counts."""
    return F.arrow_udf(_count_runs, "struct<indices:array<int>,counts:array<double>>")(buckets)


def literal_doubles(values: list[float]) -> Column:
    """A literal array<double>, folded from JSON at planning time."""
    return F.from_json(F.lit(json.dumps(values)), "array<double>")


def weigh(indices: Column, counts: Column, weights: Column, offset: Column | None = None) -> Column:
    """counts[i] * weights[offset + indices[i]] (weights is 0-based by bucket)."""
    base = F.lit(0) if offset is None else offset
    return F.zip_with(indices, counts, lambda i, c: c * F.element_at(weights, base + i + 1))


def unit_length(values: Column) -> Column:
    """``values`` divided by their Euclidean norm; an all-zero vector stays zero."""
    def body(vals: Column) -> Column:
        norm = F.sqrt(F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v * v))
        return let(norm, lambda nm: F.when(nm > 0, F.transform(vals, lambda v: v / nm)).otherwise(vals))
    return let(values, body)
