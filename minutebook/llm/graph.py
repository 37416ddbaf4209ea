"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.llm.storage import discard, keep


def components(edges: DataFrame, label: str = "components") -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``: longs);
    a component is named by its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones and
    the node itself, onto the smallest node around it, which leaves a star for
    each component after a number of rounds that grows with the logarithm of
    its size.  Rounds aggregate with ``min``, so a node with
    very many neighbours is never gathered in one task.  Each round is
    written to the shared folder.
    """
    links = keep(edges.where("a <> b")
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), label)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("low"))
        # Larger neighbours of each node move to the smallest one around it.
        wide = (links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        # Smaller neighbours of each node move to the smallest of them.
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        small = (wide.join(low, "a").where("b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        stars = keep(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), label)
        discard(links)
        # Stars only: no node is both a centre and a leaf, and each leaf has one centre.
        centres = stars.select(F.col("b").alias("a")).distinct()
        several = stars.groupBy("a").count().where("count > 1").select("a")
        if stars.join(centres, "a", "left_semi").select("a").unionByName(several).isEmpty():
            break
        links = stars
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
