"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``, both long).

    Each round ties the larger neighbours of every node to the smallest neighbour, then the
    smaller ones.  Neither step parts a group or adds links.  It ends when a round changes
    nothing: then every node is linked to its root alone.  ``root`` is the smallest node.
    """
    links = checkpointed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
        links = checkpointed(links.join(least, links["b"] == least["node"]).select("a", F.col("root").alias("b")).distinct())
        least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        moved = links.join(least, links["a"] == least["node"]).select(F.col("b").alias("a"), F.col("root").alias("b"))
        # The node itself stays tied to its smallest neighbour.
        links = checkpointed(moved.filter("a <> b").unionByName(least.select(F.col("node").alias("a"), F.col("root").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
