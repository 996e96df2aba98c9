"""Small helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEVELS = 16


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def row_key(doc: str, text: str) -> Column:
    """Id and text hash of a row: texts that share an id, or have none, stay apart.  Null ids come last."""
    return F.struct(F.col(doc).isNull().alias("no_id"), F.col(doc).alias("id"), F.xxhash64(text).alias("text"))


def prefix_sums(values: Column) -> Column:
    """Running totals of an array of any length.

    Each level adds the totals of three times as many elements before as are already summed
    up, so the work is n log n.
    """
    def add(step: int) -> Callable[[Column], Column]:
        before = lambda a, i, k: F.coalesce(F.get(a, (i - F.lit(k * step)).cast("int")), F.lit(0))
        return lambda a: F.when(F.size(a) > step, F.transform(
            a, lambda x, i: x + before(a, i, 1) + before(a, i, 2) + before(a, i, 3))).otherwise(a)

    out = values
    for level in range(_LEVELS):
        out = once(out, add(4 ** level))
    return out
