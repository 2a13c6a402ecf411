"""Connected components of a graph given as a table of links, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.rows import materialise


def components(links: DataFrame) -> DataFrame:
    """Name each node after the smallest node it reaches: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``, of one orderable type; direction, repeats and self-links do
    not matter, and links with a NULL end are ignored. Nodes without a link to another node are left out.

    Each round first ties every node's larger neighbours to its smallest neighbour, then every node to the
    smallest of its smaller neighbours. Links only ever shrink towards stars, so the table never grows
    beyond the input and long chains halve with each round. The smallest neighbour is found by an
    aggregate, written and joined back, so a hub's links are never gathered in one task and Spark can split
    the join where one node has most links.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialise(edges, "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = materialise(both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")), "lowest")
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialise(large.where("a <> b").distinct(), "links")
        smallest = materialise(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        new = materialise(small.select("link.*").where("a <> b").distinct(), "links")
        # Stars whose centres are no one's leaf are components.
        if new.join(new.select(F.col("a").alias("leaf")), F.col("b") == F.col("leaf"), "left_semi").isEmpty() and new.groupBy("a").count().where("count > 1").isEmpty():
            break
        edges = new
    named = new.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return named.union(new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
