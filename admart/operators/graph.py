"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at the smallest node among its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    hubs = both.groupBy("hi").agg(F.min("lo").alias("_m")).select("hi", F.least("_m", "hi").alias("_m"))
    joined = both.filter(F.col("lo") > F.col("hi")).join(hubs, "hi")
    return joined.select(F.col("lo").alias("hi"), F.col("_m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    hubs = edges.groupBy("hi").agg(F.min("lo").alias("_m"))
    moved = edges.join(hubs, "hi").select(F.col("lo").alias("hi"), F.col("_m").alias("lo")).filter("hi != lo")
    return moved.unionByName(hubs.select("hi", F.col("_m").alias("lo"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` with the component labelled by its smallest node.

    Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) until the edges no longer
    change, which takes a number of rounds that grows with the logarithm of the
    graph, not with its longest path.  There is no cap on the rounds.  Edges
    with a NULL end are ignored; a node linked only to itself is a component
    of its own.  The edges are written to the shared checkpoint folder after
    each round, and the driver reads one summary row a round.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    first = stored(ends.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    current, before = first.filter("hi != lo"), None
    while True:
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")), F.sum(F.hash("lo", "hi"))
        ).first()
        if state == before or state[0] == 0:
            break
        before, current = state, stored(_small_star(_large_star(current)), "links")
    roots = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    nodes = first.select(F.col("hi").alias("node")).unionByName(first.select(F.col("lo").alias("node"))).distinct()
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
