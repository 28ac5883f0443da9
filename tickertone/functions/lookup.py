"""Apply a key/value side table to the elements of an array column.

Small side tables (stop words, lemma dictionary, sense and frame lexicons,
selected terms) are shipped to every task as one literal map, so the lookup
runs in place with no shuffle.  The table's size is checked first; beyond
``max_entries`` the same result is computed by exploding the arrays, joining
to the table (Spark picks the join strategy and splits skewed keys) and
regrouping the elements by row key and position.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickertone.config import MAX_INLINE_ENTRIES

HOW = ("replace", "map", "map_flatten", "drop", "keep")


def collect_bounded(table: DataFrame, key: str, value: str | None, max_entries: int):
    """(key, value, hash) rows of the table, or None when it holds more than ``max_entries``."""
    cols = [F.col(key), F.lit(None) if value is None else F.col(value), F.hash(F.col(key))]
    rows = table.select(*cols).limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        return None
    keys = [r[0] for r in rows]
    if len(set(keys)) != len(keys):
        raise ValueError(f"side table has repeated values in key column {key!r}")
    return rows


class HashedMap:
    """A literal map split into hash buckets of a few keys each.

    Spark looks a key up in a map by scanning its keys, so one big literal map
    costs a scan per element.  Splitting it by ``hash(key)`` into about two keys
    per bucket keeps each lookup to one hash and a couple of comparisons.  The
    whole structure is a single literal, folded from JSON at planning time.
    """

    def __init__(self, rows, value_type: str):
        self.n_buckets = 1
        while self.n_buckets * 2 < len(rows):
            self.n_buckets *= 2
        buckets = [dict() for _ in range(self.n_buckets)]
        for key, value, h in rows:
            if isinstance(value, Row):
                value = value.asDict(recursive=True)
            buckets[h % self.n_buckets][key] = True if value is None else value
        vtype = "boolean" if rows and rows[0][1] is None else value_type
        self.literal = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{vtype}>>")

    def get(self, x: Column) -> Column:
        """Value of key ``x``, null when absent."""
        bucket = F.element_at(self.literal, F.pmod(F.hash(x), F.lit(self.n_buckets)) + 1)
        return F.try_element_at(bucket, x)

    def contains(self, x: Column) -> Column:
        return self.get(x).isNotNull()


def _inline(arr: Column, how: str, rows, value_type: str) -> Column:
    if not rows:
        if how in ("drop", "replace"):
            return arr
        return F.array().cast(f"array<{value_type}>" if how == "map" else "array<string>")
    hashed = HashedMap(rows, value_type)
    if how == "drop":
        return F.filter(arr, lambda x: ~hashed.contains(x))
    if how == "keep":
        return F.filter(arr, hashed.contains)
    if how == "replace":
        return F.transform(arr, lambda x: F.coalesce(hashed.get(x), x))
    mapped = F.filter(F.transform(arr, hashed.get), lambda v: v.isNotNull())
    return F.flatten(mapped) if how == "map_flatten" else mapped


def lookup_elements(df: DataFrame, array_col: str, out_col: str, table: DataFrame, key: str,
                    value: str | None, how: str, row_key: str = "seq",
                    value_type: str = "string", max_entries: int = MAX_INLINE_ENTRIES) -> DataFrame:
    """Add ``out_col``: the elements of ``array_col`` looked up in ``table``.

    ``how`` is one of
      * ``replace``: an element found in the table becomes its value, others stay;
      * ``map``: found elements become their value, others are dropped;
      * ``map_flatten``: as ``map`` with array values, concatenated;
      * ``drop``: elements found in the table are removed;
      * ``keep``: only elements found in the table are kept.
    Order and repeats are kept in every case.  ``table`` must have unique keys;
    ``row_key`` must identify rows of ``df`` (it is used only beyond the inline limit).
    """
    if how not in HOW:
        raise ValueError(f"how must be one of {HOW}")
    rows = collect_bounded(table, key, value, max_entries)
    if rows is not None:
        return df.withColumn(out_col, _inline(F.col(array_col), how, rows, value_type))
    return _lookup_by_join(df, array_col, out_col, table, key, value, how, row_key, value_type)


def find_terms(families, table: DataFrame, max_entries: int = MAX_INLINE_ENTRIES) -> Column | None:
    """The ``value`` of every term of a row that ``table`` (family, term, value) holds, in order of ``families``.

    Order within a family and repeats are kept; a null family counts as [].  None if
    the table has more than ``max_entries`` rows.
    """
    rows = table.where(F.col("term").isNotNull() & F.col("value").isNotNull()).limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        return None
    known = []
    for family in families:
        own = {r["term"]: r["value"] for r in rows if r["family"] == family}
        if len(own) < sum(r["family"] == family for r in rows):
            raise ValueError(f"side table has repeated terms of family {family!r}")
        known.append((pa.array(list(own), pa.string()), np.array(list(own.values()), np.int32)))

    def find(*columns: pa.Array) -> pa.Array:
        found, held_by = [], []
        for (terms, values), column in zip(known, columns):
            place = pc.index_in(column.flatten(), value_set=terms)
            hit = np.flatnonzero(place.is_valid().to_numpy(zero_copy_only=False))
            lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
            held_by.append(np.repeat(np.arange(len(column)), lengths)[hit])
            found.append(values[place.take(pa.array(hit)).to_numpy()])
        row = np.concatenate(held_by)
        offsets = np.append(0, np.cumsum(np.bincount(row, minlength=len(columns[0]))))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate(found)[np.argsort(row, kind="stable")])

    return F.arrow_udf(find, "array<int>")(*[F.col(f).cast("array<string>") for f in families])


def _lookup_by_join(df: DataFrame, array_col: str, out_col: str, table: DataFrame, key: str,
                    value: str | None, how: str, row_key: str, value_type: str) -> DataFrame:
    exploded = df.select(F.col(row_key).alias("_rk"), F.posexplode(array_col).alias("_pos", "_el"))
    if how == "drop":
        side = table.select(F.col(key).alias("_el"))
        joined = exploded.join(side, "_el", "left_anti").withColumn("_v", F.col("_el"))
    elif how == "keep":
        side = table.select(F.col(key).alias("_el"))
        joined = exploded.join(side, "_el", "left_semi").withColumn("_v", F.col("_el"))
    else:
        side = table.select(F.col(key).alias("_el"), F.col(value).alias("_val"))
        if how == "replace":
            joined = exploded.join(side, "_el", "left").withColumn("_v", F.coalesce("_val", "_el"))
        else:
            joined = exploded.join(side, "_el", "inner").withColumn("_v", F.col("_val"))
    grouped = joined.groupBy("_rk").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "_v"))).alias("_pairs"))
    values = F.transform(F.col("_pairs"), lambda p: p["_v"])
    if how == "map_flatten":
        values = F.flatten(values)
    if how == "map":
        empty_type = f"array<{value_type}>"
    elif how == "map_flatten":
        empty_type = value_type
    else:
        empty_type = df.schema[array_col].dataType
    empty = F.array().cast(empty_type)
    result = (df.join(grouped, df[row_key] == grouped["_rk"], "left")
                .withColumn(out_col, F.coalesce(values, empty))
                .drop("_rk", "_pairs"))
    return result
