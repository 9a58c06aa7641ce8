"""Near-duplicate groups by SimHash fingerprints that differ in a few of 64 bits.

Pairs within a distance are found by the generalised pigeonhole principle: cut the bits into
parts and give part i a threshold t_i, such that the sum of all t_i + 1 is the distance + 1. Then
every pair within the distance differs in at most t_i bits of some part i. Bits that tend to
differ together share a part, so that the other parts tell fingerprints apart well, and the
thresholds are those of least estimated cost, found by dynamic programming over the parts. The
estimates come from how often fingerprints taken at random differ, counted over all of them.

Fingerprints within t bits in a part agree in it once t suitable bits are masked, so they meet
under a common key. Those that meet are verified by their whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.near_dedup import spanning_links
from clickmart.operators.components import component_roots
from clickmart.sources.storage import ensure_checkpoint_dir

BITS, SEED = 64, 42
#: Numbers of parts to choose from.
PARTS = (3, 4, 5, 6)
#: How many comparisons cost as much as one key.
KEY_COST = 200
#: How many others each fingerprint is compared with to estimate costs.
SAMPLED_PARTNERS = 8
#: Fingerprints that one task compares with each other at most.
BLOCK = 4096


def text_fingerprint(text: bytes, words: int = 4) -> int:
    """Bit b is 1 if it is 1 in more than half of the hashes of the runs of ``words`` words, A-Z in
    lower case; a text with fewer words counts as one run, one without any gives 0."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    size = min(words, len(found))
    starts = np.concatenate([[0], ends[:len(found) - size]])
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), (ends[size - 1:] - 1).tolist())),
                         "<u8", len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = 4) -> Column:
    """The SimHash fingerprint of a text as the bits of a bigint; 0 if it is NULL."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(x.as_py() or b"", words) for x in texts.cast(pa.large_binary())], np.uint64).view(np.int64))

    return of(text)


def _differences(prints: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` (an array of counts) over the differing bits of random pairs."""
    none = measure(np.zeros(0, np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, draw = none, np.random.default_rng(0)
        for batch in batches:
            own = draw.permutation(batch.column(0).to_numpy().view(np.uint64))
            for shift in range(1, min(SAMPLED_PARTNERS, len(own) - 1) + 1):
                total = total + measure(own ^ np.roll(own, shift))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(np.int64))], names=["place", "pairs"])

    sums = prints.select("print").mapInArrow(count, "place bigint, pairs bigint").groupBy("place").agg(F.sum("pairs").alias("pairs"))
    return np.array([r.pairs for r in sums.orderBy("place").collect()] or none, np.float64)


def _together(differing: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(differing.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
    return np.append(bits.T @ bits, len(bits))


def correlated_parts(together: np.ndarray, pairs: float, parts: int) -> list[list[int]]:
    """All bits in ``parts`` parts of about equal size, those that tend to differ together in one.
    ``together`` counts, for each two bits, the pairs that differ in both."""
    share = np.diag(together) / pairs
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs(together / pairs - np.outer(share, share)) / np.outer(spread, spread)
    left, found = list(range(BITS)), []
    for n in range(parts):
        part = [left.pop(0)]
        while len(part) < BITS * (n + 1) // parts - BITS * n // parts:
            part.append(left.pop(int(np.argmax(alike[np.ix_(part, left)].sum(axis=0)))))
        found.append(part)
    return found


def least_thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The thresholds, one for each part and -1 for none, of least cost whose sum of t + 1 is
    ``distance`` + 1; ``costs[i][t]`` is the cost of threshold t in part i."""
    best: list[tuple[float, list[int]]] = [(0.0, [])] + [(np.inf, [])] * (distance + 1)
    for cost in costs:
        best = [min((best[total - t - 1][0] + (cost[t] if t >= 0 else 0.0), [*best[total - t - 1][1], t])
                    for t in range(-1, min(total, len(cost)))) for total in range(distance + 2)]
    return best[-1]


def key_masks(prints: DataFrame, total: int, distance: int) -> list[int]:
    """Which bits to keep for each key, so that all pairs within ``distance`` share a key."""
    *together, pairs = _differences(prints, _together)
    pairs = max(pairs, 1)
    plans = [correlated_parts(np.reshape(together, (BITS, BITS)), pairs, n) for n in PARTS]
    masks = np.array([sum(1 << b for b in part) for plan in plans for part in plan], np.uint64)
    spread = distance + 2

    def distances(differing: np.ndarray) -> np.ndarray:
        counts = [np.bincount(np.minimum(np.bitwise_count(differing & m), spread - 1), minlength=spread) for m in masks]
        return np.concatenate(counts)

    shares = iter(_differences(prints, distances).reshape(-1, spread) / pairs)

    def cost(part: list[int], share: np.ndarray, t: int) -> float:
        met = sum(share[d] * comb(len(part) - d, t - d) for d in range(t + 1))
        return KEY_COST * total * comb(len(part), t) + total * total / 2 * met

    costed = []
    for plan in plans:
        own = [next(shares) for _ in plan]
        costed.append((*least_thresholds([[cost(p, s, t) for t in range(distance + 1)] for p, s in zip(plan, own)], distance), plan))
    _, thresholds, plan = min(costed, key=lambda x: x[0])
    return [sum(1 << b for b in set(part) - set(masked)) for part, t in zip(plan, thresholds) if t >= 0 for masked in combinations(part, t)]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``prints`` (print, each once) that chains of
    pairs within ``distance`` connect."""
    masks = key_masks(prints, max(prints.count(), 1), distance)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("_key", "_bits"))
    sizes = keyed.groupBy("_key", "_bits").agg(F.count("*").alias("_size")).where("_size > 1")
    # A large group is cut into blocks; each two of them meet in a task of their own.
    blocks = F.ceil(F.col("_size") / BLOCK).cast("bigint")
    own = F.pmod(F.xxhash64("print"), blocks)
    place = F.explode(F.transform(F.sequence(F.lit(0).cast("bigint"), blocks - 1),
                                  lambda n: F.struct(F.least(own, n).alias("low"), F.greatest(own, n).alias("high"))))
    group = ["_key", "_bits", "_place"]
    placed = keyed.join(sizes, ["_key", "_bits"]).select("_key", "_bits", place.alias("_place"), "print")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None

        def links() -> pa.RecordBatch:
            own = np.concatenate(held)
            near = lambda one, rest: np.bitwise_count(own[rest] ^ own[one]) <= distance
            found = np.array(spanning_links(len(own), near), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)[x]) for x in found.T], names=["a", "b"])

        for batch in batches:
            prints = batch.column(4).to_numpy().view(np.uint64)
            keys = np.stack([batch.column(n).to_numpy() for n in range(4)], axis=1)
            borders = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, stop in zip(borders, borders[1:]):
                if start < stop:
                    key = tuple(keys[start].tolist())
                    if key != current and held:
                        yield links()
                        held = []
                    current = key
                    held.append(prints[start:stop])
        if held:
            yield links()

    return (placed.repartition(*group).sortWithinPartitions(*group)
            .select("_key", "_bits", "_place.low", "_place.high", "print").mapInArrow(search, "a bigint, b bigint"))


def fingerprint_groups(docs: DataFrame, distance: int = 4, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The groups of documents linked by fingerprints that differ in at most ``distance`` bits.

    Returns one row per row of ``docs``: doc_id, print (the fingerprint as a bigint) and
    component_id, the smallest id that it reaches by links. Texts without words have fingerprint 0
    and are linked like others. Rows without an id belong to groups but never name them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    printed = docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), words).alias("print")).checkpoint()
    prints = printed.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = component_roots(near_links(prints.select("print"), distance)).withColumnRenamed("node", "print")
    rooted = prints.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root")).checkpoint()
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("print", "component_id")
    return printed.join(named, "print").select("doc_id", "print", "component_id")
