"""Periodic runs: stretches of words that repeat themselves, such as a passage pasted many times.

A run is a stretch in which words a period apart are equal, at least two periods and twelve
words long, and as long as it can be. All runs of a text are found.

Periods below eight are found by comparing the words with themselves at each distance. Longer
ones are found at several scales, each for periods from P to 2P. Stretches of P/2 words get
numbers, equal ones the same, and the least number (in a mixed order) of every window of P/2 + 1
neighbouring stretches is marked. Inside a run the windows repeat after a period, and so do
their marks: marked equal stretches that are P to 2P apart seed a run, which is then extended as
far as its words stay equal. Where a shorter period repeats inside, marks with equal stretches
close by on both sides are left out, unless they meet one without; each run keeps a seed, and
the number of pairs stays in proportion to the words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of the shortest run.
LEAST_WORDS = 12
#: The first scale: periods from 8 to 15, seeded by stretches of 4 words.
FIRST_LEVEL = 2
#: Words that are searched at once, over many texts.
CHUNK_WORDS = 200_000
_MIX, _NONE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFFFFFFFFFFFFFFFF)


def _numbered(keys: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """A number for each of ``size`` places: equal for equal ``keys`` at ``places``, and a
    negative one of its own for every other place and every key that occurs once."""
    names = -1 - np.arange(size)
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    if len(codes):
        often = np.bincount(codes)[codes] > 1
        names[places[often]] = codes[often]
    return names


def _levels(words: np.ndarray) -> list[np.ndarray]:
    """Numbers of the stretches of 1, 2, 4, ... words from each place, as far as any repeat."""
    levels = [words]
    while True:
        last, half = levels[-1], 1 << (len(levels) - 1)
        places = np.flatnonzero(last[:-half] >= 0) if half < len(last) else np.zeros(0, np.int64)
        places = places[last[places + half] >= 0]
        names = _numbered(last[places] * (last.max(initial=0) + 1) + last[places + half], places, len(words))
        if not (names >= 0).any():
            return levels
        levels.append(names)


def _short_periods(words: np.ndarray) -> list[np.ndarray]:
    """Runs (start, length, period) with a period below the first scale's."""
    found = []
    for period in range(1, 2 << FIRST_LEVEL):
        unequal = np.concatenate([[-1], np.flatnonzero(words[period:] != words[:-period]), [max(len(words) - period, 0)]])
        length = np.diff(unequal) - 1 + period
        is_run = length >= max(LEAST_WORDS, 2 * period)
        found.append(np.stack([unequal[:-1][is_run] + 1, length[is_run], np.full(is_run.sum(), period)], axis=1))
    return found


def _marked(names: np.ndarray, size: int) -> np.ndarray:
    """Places of repeated stretches that are the least in a window of ``size`` + 1 of them."""
    order = np.where(names >= 0, (names.astype(np.uint64) + np.uint64(1)) * _MIX, _NONE)
    padded = np.concatenate([np.full(size, _NONE), order, np.full(size, _NONE)])

    def over_window(values: np.ndarray, choose: np.ufunc) -> np.ndarray:
        step = 1
        while step < size:
            values = choose(values[:-step], values[step:])
            step *= 2
        return choose(values[:-1], values[1:])

    # A place is marked if the greatest minimum of the windows that hold it is its own value.
    return np.flatnonzero((over_window(over_window(padded, np.minimum), np.maximum) == order) & (names >= 0))


def _seeds(names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of marked equal stretches of ``size`` words, 2 to 4 times their size apart."""
    marked = _marked(names, size)
    spread = np.int64(len(names) + 4 * size)
    every = np.flatnonzero(names >= 0)
    all_keys = np.sort(names[every] * spread + every)
    near = np.diff(all_keys) <= size // 2
    crowded = all_keys[1:-1][near[:-1] & near[1:]]
    keys = np.sort(names[marked] * spread + marked)
    asked = keys[~np.isin(keys, crowded, assume_unique=True)]
    pairs = []
    for low, high in ((2 * size, 4 * size), (1 - 4 * size, 1 - 2 * size)):
        start, stop = np.searchsorted(keys, asked + low), np.searchsorted(keys, asked + high)
        count = stop - start
        other = keys[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())]
        own = np.repeat(asked, count)
        same = own // spread == other // spread
        pairs.append(np.stack([np.minimum(own, other)[same] % spread, np.maximum(own, other)[same] % spread]))
    return tuple(np.unique(np.concatenate(pairs, axis=1), axis=1))


def _extended(levels: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The stretches (start, length, period) around pairs of places over which words stay equal."""
    ahead, back = np.zeros_like(one), np.zeros_like(one)
    for level in reversed(range(len(levels))):
        names, size = levels[level], 1 << level
        ahead += size * (names[one + ahead] == names[other + ahead])
        a, b = one - back - size, other - back - size
        back += size * ((a >= 0) & (names[a] == names[b]))
    return np.stack([one - back, other + ahead - one + back, other - one], axis=1)


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs (start, length, period), by start and then period, among numbered words. Equal
    words have equal numbers from 0 on; a negative number equals no other and ends a text, as
    the first and the last one must."""
    levels = _levels(words)
    found = _short_periods(words)
    for level in range(FIRST_LEVEL, len(levels)):
        runs = _extended(levels, *_seeds(levels[level], 1 << level))
        found.append(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, 2 * runs[:, 2])])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a run's period gives the same stretch again.
    is_new = np.ones(len(runs), bool)
    is_new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[is_new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]]) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, given as words, and what is left of it without their repeats."""
    sizes = np.array([len(x) for x in texts])
    starts = np.cumsum(sizes + 1) - sizes
    places = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(texts) + 1), sizes)
    codes = pa.array([w for x in texts for w in x], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    text_keys = np.repeat(np.arange(len(texts)), sizes) * (codes.max(initial=0) + 1) + codes
    runs = find_runs(_numbered(text_keys, places, int(sizes.sum()) + len(texts) + 1))
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    change = np.zeros(int(sizes.sum()) + len(texts) + 2, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    listed = [[] for _ in texts]
    for n, (start, length, period) in zip(owner.tolist(), (runs - np.stack([starts[owner], 0 * owner, 0 * owner], axis=1)).tolist()):
        listed[n].append({"start": start, "length": length, "period": period})
    left = [b" ".join([w for w, keep in zip(x, kept[a:a + len(x)].tolist()) if keep] if own else x)
            for x, a, own in zip(texts, starts.tolist(), listed)]
    return listed, left


def periodic_runs(text: Column) -> Column:
    """struct<runs:array<struct<start,length,period>>,collapsed:string> of a text.

    Words are separated by ASCII white space and numbered from 0. ``runs`` are sorted by start,
    then period. ``collapsed`` is the text, one blank between words, without what any run
    repeats after its first period. A NULL or empty text has no runs and collapses to ''.
    """

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def search(texts: pa.Array) -> pa.Array:
        runs, collapsed, chunk, held = [], [], [], 0

        def finish() -> None:
            if chunk:
                for all_found, found in zip((runs, collapsed), _search(chunk)):
                    all_found.extend(found)

        for value in texts.cast(pa.large_binary()):
            words = (value.as_py() or b"").split()
            if held + len(words) > CHUNK_WORDS:
                finish()
                chunk, held = [], 0
            chunk.append(words)
            held += len(words)
        finish()
        item = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(item)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                          names=["runs", "collapsed"])

    return search(text)
