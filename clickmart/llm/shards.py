"""Reproducible global shuffle into shards.

Rows are numbered in order of a key, and a keyed permutation of 0..N-1 gives each row its
place: a Feistel network over the least power of four that holds N, walked on until the result
falls inside. A row's shard and slot follow from its number alone, and the way back too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.numbering import with_row_number

ROUNDS = 6
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _keys(seed: int) -> list[np.uint64]:
    return [np.uint64(int(x)) for x in np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)]


def _mixed(half: np.ndarray, key: np.uint64, mask: np.uint64) -> np.ndarray:
    x = (half + key) * _MULTIPLIER
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIER
    return (x >> np.uint64(32)) & mask


def permuted(numbers: np.ndarray, size: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """Where a permutation of 0..size-1 puts ``numbers``; with ``back``, where they came from."""
    bits = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    keys = _keys(seed)

    def step(x: np.ndarray) -> np.ndarray:
        left, right = x >> bits, x & mask
        if back:
            for key in reversed(keys):
                left, right = right ^ _mixed(left, key, mask), left
        else:
            for key in keys:
                left, right = right, left ^ _mixed(right, key, mask)
        return left << bits | right

    out = step(numbers.astype(np.uint64))
    while (outside := out >= np.uint64(size)).any():
        out[outside] = step(out[outside])
    return out.astype(np.int64)


def shard_rows(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with row_number, shard (from 0) and slot (gapless from 0 in each shard).

    The numbers of rows in any two shards differ by one at most. The same rows, order and seed
    give the same places on any cluster. Pass narrow rows and join wide ones by key; rows equal
    in all of ``order`` may swap places.
    """
    numbered = with_row_number(rows, order)
    size = numbered.count()

    @F.arrow_udf("bigint")
    def place(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(zero_copy_only=False), size, seed))

    return (numbered.withColumn("_place", place("row_number"))
            .withColumns({"shard": (F.col("_place") % shards).cast("int"),
                          "slot": F.expr(f"_place div {int(shards)}")}).drop("_place"))
