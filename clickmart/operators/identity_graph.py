"""Identity stitching: connected components of accounts and cookies seen together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.identity import is_missing
from clickmart.operators.components import component_roots


def identity_nodes_and_edges(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes ('user:<id>', 'cookie:<id>') and undirected links from rows with both ids."""
    u = F.concat(F.lit("user:"), F.col("user_id"))
    c = F.concat(F.lit("cookie:"), F.col("cookie_id"))
    has_u, has_c = ~is_missing("user_id"), ~is_missing("cookie_id")
    pairs = events.select(F.when(has_u, u).alias("u"), F.when(has_c, c).alias("c")).distinct()
    nodes = pairs.select(F.explode(F.array("u", "c")).alias("node_key")).where(F.col("node_key").isNotNull()).distinct()
    edges = pairs.where(F.col("u").isNotNull() & F.col("c").isNotNull()) \
        .select(F.least("u", "c").alias("a"), F.greatest("u", "c").alias("b"))
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node_key, cluster_id, cluster_size), cluster_id being the smallest node_key of the component.

    String comparison is by bytes, so 'cookie:...' keys sort before 'user:...' keys.
    """
    roots = component_roots(edges).withColumnRenamed("node", "node_key")
    labelled = nodes.join(roots, "node_key", "left").withColumn("cluster_id", F.coalesce("root", "node_key"))
    sizes = labelled.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("node_key", "cluster_id",
                                                     F.col("cluster_size").cast("bigint").alias("cluster_size"))


def stitch_identities(events: DataFrame) -> DataFrame:
    """One row per account or cookie node with its identity cluster and the cluster's size."""
    nodes, edges = identity_nodes_and_edges(events)
    comps = connected_components(nodes, edges)
    kind = F.substring_index("node_key", ":", 1)
    return comps.select(kind.alias("node_kind"),
                        F.expr("substring(node_key, length(substring_index(node_key, ':', 1)) + 2)").alias("node_id"),
                        "node_key", "cluster_id", "cluster_size")
