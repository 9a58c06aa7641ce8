"""Connected components of a graph given as a table of edges.

Components are found with the alternating large-star / small-star edge rewriting of
Kiveris et al. ("Connected Components in MapReduce and Beyond", 2014), which needs
O(log^2 n) rounds whatever the length of the chains. Each round is a few shuffles of the
edge list; the edge list is checkpointed to the shared checkpoint folder every round so the
plan never grows and a lost executor only repeats one round.

Before the rounds each task joins up the components among its own edges, which leaves one edge
for each node it has. A graph whose edges fit one task is finished by that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.sources.storage import ensure_checkpoint_dir

#: A node with at least this share of all edge ends is a centre; there are at most as many
#: centres as its inverse.
CENTRE_SHARE = 1 / 10_000

#: Edges that a task holds at once.
EDGES_PER_TASK = 500_000


def _least_connected(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For each of the nodes 0 to ``nodes`` - 1, the least one that edges (a, b) connect it to."""
    least = np.arange(nodes)
    while True:
        own, other = least[a], least[b]
        apart = own != other
        if not apart.any():
            return least
        np.minimum.at(least, np.maximum(own, other)[apart], np.minimum(own, other)[apart])
        while (least[least] != least).any():
            least = least[least]


def joined_within_tasks(edges: DataFrame, tasks: int) -> DataFrame:
    """Edges (a, b) from each node of a task's edges to the least node that they connect it to."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        count = sum(map(len, held))
        ends = pa.concat_arrays([x.column(n) for n in range(2) for x in held]).dictionary_encode()
        order = pc.sort_indices(ends.dictionary)
        rank = np.empty(len(order), np.int64)
        rank[order.to_numpy()] = np.arange(len(order))
        codes = rank[ends.indices.to_numpy()]
        least = _least_connected(codes[:count], codes[count:], len(order))
        nodes, values = np.flatnonzero(least != np.arange(len(order))), ends.dictionary.take(order)
        yield from pa.table([values.take(pa.array(x)) for x in (nodes, least[nodes])], ["a", "b"]).to_batches(100_000)

    kind = edges.schema["a"].dataType.simpleString()
    return edges.select("a", "b").repartition(tasks).mapInArrow(join, f"a {kind}, b {kind}")


def split_centres(edges: DataFrame, total: int) -> tuple[DataFrame, DataFrame]:
    """Each node's least neighbour, (x, m), for the few centres and for all other nodes.

    ``edges`` are directed (x, y); ``total`` is a count that no smaller than theirs.
    """
    low = edges.groupBy("x").agg(F.min("y").alias("m"), F.count("*").alias("degree"))
    centre = F.col("degree") >= max(2, total * CENTRE_SHARE)
    return low.where(centre).drop("degree"), low.where(~centre).drop("degree")


def with_least_neighbour(edges: DataFrame, total: int) -> DataFrame:
    """Directed ``edges`` (x, y) with m, the least neighbour of x.

    The edges of a centre stay in the tasks they are in and meet its minimum by broadcast; only
    those of other nodes are shuffled, so no task gets all edges of a large cluster's centre.
    """
    centres, others = split_centres(edges, total)
    marked = edges.join(F.broadcast(centres), "x", "left")
    return (marked.where(F.col("m").isNotNull()).select("x", "y", "m")
            .unionByName(marked.where(F.col("m").isNull()).select("x", "y").join(others, "x").select("x", "y", "m")))


def _large_star(edges: DataFrame, total: int, tasks: int) -> DataFrame:
    both = edges.select(F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")),
                                          F.struct(F.col("b").alias("x"), F.col("a").alias("y")))).alias("e")).select("e.*")
    return (with_least_neighbour(both, 2 * total).where(F.col("y") > F.col("x"))
            .select(F.col("y").alias("a"), F.least("m", "x").alias("b")).coalesce(tasks).distinct().coalesce(tasks))


def _small_star(edges: DataFrame, total: int, tasks: int) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y"))
    linked = with_least_neighbour(down, total)
    return (linked.select(F.explode(F.array(F.col("x"), F.col("y"))).alias("a"), F.col("m").alias("b"))
            .where(F.col("a") != F.col("b")).coalesce(tasks).distinct().coalesce(tasks))


def _signature(edges: DataFrame) -> tuple:
    """An order-independent fingerprint of an edge set: its size and two seeded 64-bit hash
    sums (summed as decimals, so they never overflow). Equal sets give equal signatures; a
    changed set gives the same one only by a hash collision on both seeds."""
    row = edges.agg(
        F.count("*"),
        F.sum(F.xxhash64(F.lit("s1"), "a", "b").cast("decimal(38,0)")),
        F.sum(F.xxhash64(F.lit("s2"), "a", "b").cast("decimal(38,0)")),
    ).first()
    return tuple(row)


def component_roots(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """(node, root) of every node of undirected ``edges`` (a, b) that isn't itself the smallest
    node of its component; ``root`` is that smallest node.

    The driver only compares edge-set signatures, one row per round, until a round changes no
    edge; chains of any length end that way.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where(F.col("a") != F.col("b")).checkpoint()
    tasks = 1 + edges.count() // edges_per_task
    current = joined_within_tasks(edges, tasks).checkpoint()
    if tasks > 1:
        previous, signature = None, _signature(current)
        while signature != previous:
            current = _small_star(_large_star(current, signature[0], tasks), 2 * signature[0], tasks).checkpoint()
            previous, signature = signature, _signature(current)
    return current.groupBy(F.greatest("a", "b").alias("node")).agg(F.min(F.least("a", "b")).alias("root"))
