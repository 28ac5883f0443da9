"""The term-to-bucket hash of the original vectoriser, as a native expression.

A term's hash folds ``h = 31*h + u`` over its UTF-16 code units in signed
32-bit arithmetic (the classic Java string hash); the bucket is that hash
modulo the vector width, taken non-negative.  Spark's own ``HashingTF`` uses a
different hash, so buckets would not line up with the original's.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296


def string_hash(term: Column) -> Column:
    """Signed 32-bit string hash of ``term`` as a bigint (0 for '')."""
    hexed = F.hex(F.encode(term, "UTF-16BE"))
    n_units = F.floor(F.length(hexed) / 4).cast("int")
    positions = F.sequence(F.lit(0), n_units - 1)
    code_units = F.transform(
        positions, lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("bigint"))
    unsigned = F.aggregate(
        code_units, F.lit(0).cast("bigint"),
        lambda acc, u: F.pmod(acc * 31 + u, F.lit(_TWO_32)))
    signed = unsigned - F.when(unsigned >= F.lit(2147483648), F.lit(_TWO_32)).otherwise(F.lit(0))
    return F.when(F.length(term) == 0, F.lit(0).cast("bigint")).otherwise(signed)


def bucket_of(term: Column, num_features: int) -> Column:
    """Hash bucket in ``[0, num_features)`` of ``term``."""
    return F.pmod(string_hash(term), F.lit(num_features)).cast("int")
