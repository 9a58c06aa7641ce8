"""Deterministic hashing used for arm assignment, A/A splits and buckets.

md5 is used because it is stable across engines and task retries; Spark's ``hash`` and
``rand`` are not reproducible outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def h32(text: Column) -> Column:
    """The first 8 hex digits of md5(text) read as an unsigned 32-bit number."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def salted_unit(salt: str | Column, key: str | Column) -> Column:
    """h32(salt || ':' || key) / 2^32, a stable uniform number in [0, 1)."""
    s = F.lit(salt) if isinstance(salt, str) else salt
    k = F.col(key) if isinstance(key, str) else key
    return h32(F.concat(s, F.lit(":"), k)) / F.lit(TWO_POW_32)


def pick_arm(unit: Column, arms: Column, weights: Column) -> Column:
    """The first arm whose cumulative weight exceeds ``unit``.

    ``arms`` and ``weights`` are array columns of equal length. If rounding leaves the
    cumulative sum just below ``unit``, the last arm is taken.
    """
    cumulative = F.transform(
        weights, lambda w, i: F.aggregate(F.slice(weights, 1, i + 1), F.lit(0.0), lambda acc, x: acc + x)
    )
    hits = F.filter(F.sequence(F.lit(1), F.size(arms)), lambda i: unit < F.element_at(cumulative, i))
    idx = F.coalesce(F.try_element_at(hits, F.lit(1)), F.size(arms))
    return F.element_at(arms, idx)
