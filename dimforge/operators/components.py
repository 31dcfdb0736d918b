"""Connected components of an undirected graph with DataFrame joins.

The alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), shrink every component to a
star around its smallest node in O(log^2 n) rounds. Each round is two grouped
minimums and two joins; no node's neighbour list is ever collected. A hub with
millions of edges is aggregated on the map side, and as the minimums are
checkpointed before they are joined, adaptive execution can split its join over
several tasks. Each round's edges are checkpointed to the shared checkpoint
folder, which cuts the lineage and survives the loss of executors. They shrink, so
they are kept in as few files as their number asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.session import shared_root

MAX_ROUNDS = 200
EDGES_PER_FILE = 500_000


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _canonical(edges: DataFrame) -> DataFrame:
    """Edges as (a, b) with a > b, without self-loops or repeats."""
    return edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def large_star(edges: DataFrame, files: int = 200) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbourhood member.

    ``edges`` are read twice, so they should be stored or checkpointed. The minimums are kept in ``files`` files at most.
    """
    n = _both_ways(edges)
    m = n.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).coalesce(files).checkpoint()
    return _canonical(n.where(F.col("v") > F.col("u")).join(m, "u").select(
        F.col("v").alias("a"), F.col("m").alias("b")))


def small_star(edges: DataFrame, files: int = 200) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them; arguments as for :func:`large_star`."""
    # edges are canonical: a > b, so b is a smaller neighbour of a
    m = edges.groupBy("a").agg(F.min("b").alias("m")).coalesce(files).checkpoint()
    out = edges.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        m.select(F.col("a"), F.col("m").alias("b")))
    return _canonical(out)


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    """Edge count and the XOR of edge hashes: equal for equal edge sets."""
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)).alias("h")).first()
    return int(row["n"]), int(row["h"])


def component_of(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, component)``: each node's smallest reachable node (itself if isolated).

    ``edges`` has string columns ``a`` and ``b``; ``nodes`` has ``node``.
    """
    shared_root(edges.sparkSession)  # make sure the checkpoint folder is set
    current = _canonical(edges).checkpoint()
    seen = _fingerprint(current)
    for _ in range(MAX_ROUNDS):
        files = seen[0] // EDGES_PER_FILE + 1
        nxt = small_star(large_star(current, files).coalesce(files).checkpoint(), files).coalesce(files).checkpoint()
        fp = _fingerprint(nxt)
        current = nxt
        if fp == seen:
            break
        seen = fp
    else:
        raise RuntimeError("connected components did not converge")
    # Converged: every edge joins a node (a) to its component's smallest node (b).
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
