"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastle.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for each node with a link.

    ``links`` has two whole-number columns, ``a`` and ``b``. Every round first points each
    node's larger neighbours, then its smaller ones, at the smallest of them. The links turn
    into stars around the smallest nodes, in a number of rounds that grows slowly with the
    longest chain. A node's neighbours are never gathered: minima are combined before they
    are moved, and the join that hands them back is one whose hot keys Spark can split.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where("node != low").distinct(),
        "components",
    )
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        # The minima are stored, so that both sides of the join are exchanged for it alone and
        # Spark can split a node with very many neighbours.
        smallest = stored(
            both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m")),
            "components",
        )
        # Each larger neighbour of a node gets the smallest of the node's neighbourhood.
        outer = stored(
            edges.select(F.col("low").alias("node"), F.col("node").alias("next"))
            .join(smallest, "node")
            .select(F.col("next").alias("node"), F.col("m").alias("low"))
            .distinct(),
            "components",
        )
        # Then each node and its smaller neighbours get the smallest of these.
        lowest = stored(outer.groupBy("node").agg(F.min("low").alias("m"), F.count(F.lit(1)).alias("n")), "components")
        inner = stored(
            outer.join(lowest.where("n > 1").select("node", "m"), "node")
            .select(F.col("low").alias("node"), F.col("m").alias("low"))
            .unionByName(lowest.select("node", F.col("m").alias("low")))
            .where("node != low")
            .distinct(),
            "components",
        )
        # Stars: every node has one smaller neighbour, which itself has none.
        inner_nodes = inner.select("node")
        roots_with_parent = inner.select(F.col("low").alias("node")).distinct().join(inner_nodes, "node", "left_semi")
        if inner.count() == inner_nodes.distinct().count() and roots_with_parent.isEmpty():
            return inner.select("node", F.col("low").alias("component"))
        edges = inner
