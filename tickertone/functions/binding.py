"""Evaluate an expression once per row and hand it to a lambda body.

When a computed array is referenced inside a higher-order function's lambda,
the optimizer may inline its whole computation into the lambda, so it is
recomputed for every element.  Binding it first to a lambda variable keeps
it to one evaluation per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def let2(first: Column, second: Column, body: Callable[[Column, Column], Column]) -> Column:
    """``body(first, second)`` with both evaluated once."""
    pair = F.array(F.struct(first.alias("a"), second.alias("b")))
    return F.element_at(F.transform(pair, lambda p: body(p["a"], p["b"])), 1)
