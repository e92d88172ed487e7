"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.tables import keep


def _stars(links: DataFrame, centres: DataFrame) -> DataFrame:
    """Attach each node to the least node next to its neighbour."""
    joined = links.join(centres, "a")
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)``: the least node reachable from each linked node.

    ``links`` has two columns of one orderable type, each row an undirected link; self
    links and nulls are ignored, and nodes without a link do not appear.  Each round
    first attaches every greater neighbour of a node to the least node around it, then
    does the same among the lesser ones, until the links form stars.  The number of
    rounds grows with the logarithm of the component size.  A round keeps minima by
    node, never a node's list of neighbours, and its links are written to the shared
    folder, so lost executors do not repeat earlier rounds.
    """
    first, second = links.columns
    edges = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    edges = keep(edges.where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col(first) != F.col(second))).distinct(), "links")
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = _stars(both.where("b > a"), least).distinct()
        around = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _stars(large, around).union(around.select("a", F.col("least").alias("b")))
        edges = keep(small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            break
        mark = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
