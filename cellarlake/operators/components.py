"""Connected components of an undirected graph, in few rounds.

Each round links every node's larger neighbours to the node's smallest
neighbour, then its smaller neighbours and itself to the smallest of them
(alternating large and small stars). Chains shorten by a constant factor, so
the rounds grow with the logarithm of the longest path, not with its length.
The edges are checkpointed each round, which keeps the lineage short, and the
loop ends when a round leaves them as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _linked_to_smallest(pairs: DataFrame, both: DataFrame) -> DataFrame:
    """Rows (node, smallest) for the rows (at, node) of ``pairs``, ``smallest``
    being the least node that ``both`` lists at the same place."""
    least = both.groupBy("at").agg(F.min("node").alias("smallest"))
    return (pairs.join(least, "at").select("node", F.least("smallest", "at").alias("smallest"))
            .where(F.col("node") != F.col("smallest")))


def _stars(edges: DataFrame) -> DataFrame:
    """One round over edges (node, smaller)."""
    down = edges.select(F.col("node").alias("at"), F.col("smaller").alias("node"))
    up = edges.select(F.col("smaller").alias("at"), "node")
    large = _linked_to_smallest(up, up.unionAll(down)).distinct()
    down = large.select(F.col("node").alias("at"), F.col("smallest").alias("node"))
    itself = down.groupBy("at").agg(F.min("node").alias("smallest")) \
        .select(F.col("at").alias("node"), "smallest")
    return (_linked_to_smallest(down, down).unionAll(itself).distinct()
            .withColumnRenamed("smallest", "smaller"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge to another one.

    ``edges`` has two columns of one type, in any order and with repeats.
    Returns (node, component), the component being its smallest node; nodes
    with no edge but to themselves, or to null, are not listed.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("smaller"))
             .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = None
    while True:
        edges = edges.checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "smaller"))).first()
        if now == state or not now[0]:
            return edges.select("node", F.col("smaller").alias("component"))
        state, edges = now, _stars(edges)
