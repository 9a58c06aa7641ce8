"""Near-duplicate groups: banded MinHash candidates, verified by odd sketches and full sets.

A document is the set of its distinct runs of five words. Documents with equal sets count as
one. Each set's MinHash samples are cut into bands, and documents that share a band are
candidates. The samples also toggle the bits of a small bitmap, the odd sketch; the more bits
two bitmaps differ in, the less alike are the sets, which tells high similarities apart well.
Candidates whose sketches are far apart are dropped. The others gather in loose groups, within
which the full sets decide every link.

In a loose group every member is first compared with one of them, its root. Copies of one text are
linked by that, and only members that are unlike the root meet the others. A large group is never
brought together in one task: it is cut into blocks, and pairs of blocks are searched on their own.
A search returns a few links that connect what is linked, not all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.operators.components import component_roots
from clickmart.sources.storage import ensure_checkpoint_dir

WORDS = 5
#: The share of pairs at the threshold that may have no band in common.
MISSED = 4e-5
#: Rows of a band at most, and samples at most where bands of several rows allow it.
ROWS, SAMPLES = 5, 256
SKETCH_BITS = 512
#: How far below a threshold of 80 percent or more a sketch's estimate may lie.
MARGIN = 0.16
#: Documents, and runs of words, in a block.
BLOCK_DOCS, BLOCK_RUNS = 2_000, 400_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def band_plan(percent: int) -> tuple[int, int]:
    """How many bands, and rows in each, find the pairs at a threshold; from 80 percent on the
    same."""
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    alike = min(percent, 80) / 100
    plans = [(int(np.ceil(np.log(MISSED) / np.log1p(-alike**rows))), rows) for rows in range(ROWS, 0, -1)]
    return next((p for p in plans if p[0] * p[1] <= SAMPLES), plans[-1])


def _margin(percent: int, samples: int) -> float:
    """How far below the threshold a sketch's estimate may lie: under 80 percent, five standard
    errors of the samples and of the bits they share."""
    if percent >= 80:
        return MARGIN
    alike = percent / 100
    left = np.exp(-4 * samples * (1 - alike) / SKETCH_BITS)
    return 5 * np.sqrt(alike * (1 - alike) / samples + SKETCH_BITS / 4 * (1 - left**2) / (2 * samples * left) ** 2)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def word_runs(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``words`` words, A-Z in lower case; of
    all its words if there are fewer, and of none if there are none."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    runs = hashes[:len(found) - size + 1].copy()
    for k in range(1, size):
        runs = runs * _ODD + hashes[k:len(found) - size + 1 + k]
    return np.unique(_mixed(runs))


def _signatures(sets: list[np.ndarray], count: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The band hashes (n, count) and odd sketches (n, SKETCH_BITS / 8 bytes) of non-empty sets."""
    seeds = np.random.SeedSequence(5).generate_state(count * rows, np.uint64) | np.uint64(1)
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = np.stack([np.minimum.reduceat(flat * seed, starts) for seed in seeds], axis=1)
    bands = least[:, ::rows].copy()
    for k in range(1, rows):
        bands = bands * _ODD + least[:, k::rows]
    bands = _mixed(bands + np.arange(count, dtype=np.uint64))
    bits = (_mixed(least + np.arange(len(seeds), dtype=np.uint64)) % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.zeros((len(sets), SKETCH_BITS), np.uint8)
    np.add.at(odd, (np.arange(len(sets))[:, None], bits), 1)
    return bands.view(np.int64), np.packbits(odd & 1, axis=1)


def set_signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """doc_id, runs (the size of its set), set_key (equal for equal sets), bands and sketch.
    The last three are NULL for a document without words; bands are those for ``percent``."""
    plan = band_plan(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < len(batch):
                sets, total = [], 0
                while at + len(sets) < len(batch) and total < 100_000:
                    sets.append(word_runs(batch.column(1)[at + len(sets)].as_py()))
                    total += len(sets[-1])
                full = [n for n, s in enumerate(sets) if len(s)]
                bands, sketches = _signatures([sets[n] for n in full], *plan) if full else ([], [])
                key, band, sketch = ([None] * len(sets) for _ in range(3))
                for n, b, s in zip(full, bands, sketches):
                    key[n], band[n], sketch[n] = xxhash.xxh3_128_digest(sets[n].tobytes()), b, s.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(key, pa.binary()), pa.array(band, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                    names=["doc_id", "runs", "set_key", "bands", "sketch"])
                at += len(sets)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        sign, f"doc_id {kind}, runs bigint, set_key binary, bands array<bigint>, sketch binary")


def spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever ``linked(one, others)`` connects among 0..count-1."""
    rest, links = np.arange(count), []
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            is_linked = linked(one, rest)
            new = rest[is_linked].tolist()
            links += [(one, n) for n in new]
            reached += new
            rest = rest[~is_linked]
    return links


def _search(rows: DataFrame, value: str, link: Callable[[list], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """The links (a, b) in every group and pair of blocks of ``rows`` (_group, _low, _high,
    doc_id and ``value``); ``link`` gets the values of a group."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, values, found = None, [], [], []

        def finish() -> None:
            if len(ids) > 1:
                found.extend((ids[a], ids[b]) for a, b in spanning_links(len(ids), link(values)))

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            groups = zip(*(batch.column(n).to_pylist() for n in range(3)))
            for group, own, x in zip(groups, batch.column(3).to_pylist(), batch.column(4)):
                if group != current:
                    finish()
                    current, ids, values = group, [], []
                ids.append(own)
                values.append(x.as_py())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, id_type) for x in zip(*found)], names=["a", "b"])
                found = []
        finish()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, id_type) for x in zip(*found)], names=["a", "b"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    place = ["_group", "_low", "_high"]
    return (rows.select(*place, "doc_id", value).repartition(*place).sortWithinPartitions(*place)
            .mapInArrow(search, f"a {kind}, b {kind}"))


def _in_block_pairs(blocks: Column) -> Column:
    """Where a row goes whose group has ``blocks`` blocks: to each pair with its own block."""
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("bigint"), blocks - 1),
                        lambda n: F.struct(F.least(own, n).alias("low"), F.greatest(own, n).alias("high")))
    return F.explode(pairs).alias("_pair")


def _alike_sketches(least: float, samples: int) -> Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]:
    """Links for odd sketches whose estimated similarity is ``least`` or more."""
    # 2k(1-J) samples differ; they toggle each of n bits, which differ with chance (1-exp(-2d/n))/2.
    most = SKETCH_BITS / 2 * (1 - np.exp(-4 * samples * (1 - least) / SKETCH_BITS))

    def link(values: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        bits = np.frombuffer(b"".join(values), np.uint64).reshape(len(values), -1)
        return lambda one, rest: np.bitwise_count(bits[rest] ^ bits[one]).sum(1) <= most

    return link


def _alike_sets(percent: int) -> Callable[[list[str]], Callable[[int, np.ndarray], np.ndarray]]:
    """Links for texts whose sets have a Jaccard similarity of ``percent`` or more."""

    def link(values: list[str]) -> Callable[[int, np.ndarray], np.ndarray]:
        sets = [word_runs(x) for x in values]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        known, run = np.unique(np.concatenate(sets), return_inverse=True)
        mine = np.zeros(len(known), bool)

        def linked(one: int, rest: np.ndarray) -> np.ndarray:
            own = run[starts[one]:starts[one] + sizes[one]]
            mine[own] = True
            if len(rest) == 1:
                both = np.array([mine[run[starts[rest[0]]:starts[rest[0]] + sizes[rest[0]]]].sum()])
            else:
                both = np.add.reduceat(mine[run].astype(np.int64), starts)[rest]
            mine[own] = False
            return 100 * both >= percent * (sizes[rest] + sizes[one] - both)

        return linked

    return link


@lru_cache(maxsize=4)
def _root_runs(text: str) -> np.ndarray:
    return word_runs(text)


def _alike_texts(percent: int) -> Callable[[Column, Column], Column]:
    """Whether the sets of two texts have a Jaccard similarity of ``percent`` or more."""
    @F.arrow_udf("boolean")
    def alike(texts: pa.Array, others: pa.Array) -> pa.Array:
        found = []
        for text, other in zip(texts, others):
            own, its = word_runs(text.as_py()), _root_runs(other.as_py())
            both = len(np.intersect1d(own, its, assume_unique=True))
            found.append(100 * both >= percent * (len(own) + len(its) - both))
        return pa.array(found, pa.bool_())

    return alike


def _with_strangers(texts: DataFrame) -> DataFrame:
    """Where to compare the members (_group, doc_id, text, runs, near) of groups that have
    strangers, members not near the root.

    Both kinds are cut into blocks. A block of near members meets each block of strangers, as do
    those each other; near members never meet for their own sake. With few strangers the rows
    sent grow in proportion to the group.
    """
    sizes = texts.groupBy("_group").agg(*[F.ceil(F.sum(F.when(kind, F.col("runs"))) / BLOCK_RUNS).cast("bigint").alias(name)
                                          for name, kind in (("_near", F.col("near")), ("_far", ~F.col("near")))]).where("_far > 0")
    near, far, zero = F.col("_near"), F.col("_far"), F.lit(0).cast("bigint")
    own = F.pmod(F.xxhash64("doc_id"), F.when(F.col("near"), near).otherwise(far))
    pair = lambda low, high: F.struct(low.alias("low"), high.alias("high"))
    meets_strangers = F.transform(F.sequence(zero, far - 1), lambda n: pair(own, near + n))
    meets_near = F.transform(F.sequence(zero, near - 1), lambda n: pair(n, near + own))
    others = F.filter(F.sequence(zero, far - 1), lambda n: n != own)
    meets_others = F.transform(others, lambda n: pair(near + F.least(own, n), near + F.greatest(own, n)))
    places = F.when(F.col("near"), meets_strangers).otherwise(F.concat(meets_near, meets_others))
    return (texts.join(sizes, "_group").select("_group", "doc_id", "text", F.explode(places).alias("_pair"))
            .withColumns({"_low": F.col("_pair.low"), "_high": F.col("_pair.high")}))


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The groups of documents linked by a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``docs``: doc_id, n_shingles (its distinct runs of five words)
    and component_id, the smallest id that it reaches by links. A document without words is
    linked with nothing. Ids should be unique and filled. A pair at the threshold shares no
    band in at most 4 of 100,000 cases up to 80 percent and 1 of 10 million at 85. The lower
    the threshold, the more pairs are compared.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = set_signatures(docs, id_col, text_col, percent).checkpoint()
    alike = (signed.where("runs > 0").groupBy("set_key").agg(F.min(F.struct("doc_id", "runs", "bands", "sketch")).alias("first"))
             .select("set_key", "first.*").checkpoint())
    # Documents that share a band, in blocks where there are many, linked by their sketches.
    banded = alike.select("doc_id", F.explode("bands").alias("_group"))
    shared = banded.groupBy("_group").agg(F.count("*").alias("docs")).where("docs > 1").checkpoint()
    blocks = F.ceil(F.col("docs") / BLOCK_DOCS).cast("bigint")
    candidates = (banded.join(shared, "_group").join(alike.select("doc_id", "sketch"), "doc_id")
                  .select("_group", "doc_id", "sketch", _in_block_pairs(blocks))
                  .withColumns({"_low": F.col("_pair.low"), "_high": F.col("_pair.high")}))
    samples = int(np.prod(band_plan(percent)))
    alike_sketches = _alike_sketches(percent / 100 - _margin(percent, samples), samples)
    loose = component_roots(_search(candidates, "sketch", alike_sketches)).checkpoint()
    # The members of each loose group, with their whole texts, are first compared with its root.
    members = loose.select("node", "root").unionByName(loose.select(F.col("root").alias("node"), "root").distinct())
    members = members.join(alike.select(F.col("doc_id").alias("node"), "runs"), "node").select(F.col("node").alias("doc_id"), F.col("root").alias("_group"), "runs")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(members, "doc_id").checkpoint()
    roots = texts.where("doc_id = _group").select("_group", F.col("text").alias("_root_text"))
    texts = (texts.join(roots, "_group").withColumn("near", _alike_texts(percent)(F.col("text"), F.col("_root_text")))
             .drop("_root_text").checkpoint())
    # Those near the root are linked by that. Only the others are compared with all members.
    links = texts.where("near AND doc_id <> _group").select(F.col("_group").alias("a"), F.col("doc_id").alias("b"))
    roots = component_roots(links.unionByName(_search(_with_strangers(texts), "text", _alike_sets(percent))))
    named = (alike.select("set_key", "doc_id").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("set_key", F.coalesce("root", "doc_id").alias("component_id")).checkpoint())
    found = signed.where("runs > 0").join(named, "set_key").select("doc_id", F.col("runs").alias("n_shingles"), "component_id")
    return found.unionByName(signed.where("runs = 0").select("doc_id", F.col("runs").alias("n_shingles"), F.col("doc_id").alias("component_id")))
