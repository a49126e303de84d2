"""Array helpers that treat a null array as empty and never raise on bad indexes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_size(arr: Column) -> Column:
    """Length of an array, 0 when the array is null."""
    return F.coalesce(F.size(arr), F.lit(0))


def shortest_size(*arrays: Column) -> Column:
    """Length of the shortest array; a null array counts as empty.

    ``least`` skips nulls, so each size is coalesced to 0 first.
    """
    return F.least(*[safe_size(a) for a in arrays])
