"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sinks.staging import stage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or the other) neighbours of every node to the smallest of them and itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("low"))
    linked = both.join(least, both["a"] == least["node"])
    found = linked.filter(F.col("b") > F.col("a")) if large else linked
    found = found.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not large:
        found = found.unionByName(least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return found.filter(F.col("a") > F.col("b")).distinct()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) reaches, as (``node``, ``component``).

    Alternating star operations keep the edges in written tables under ``folder`` and end after a
    number of rounds that grows with the logarithm of the longest chain. A node that is the
    smallest of its component has no row.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    state, turn = None, 0
    while True:
        edges = stage(_star(_star(edges, True), False), f"{folder}/edges-{turn}")
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, turn = found, turn + 1
