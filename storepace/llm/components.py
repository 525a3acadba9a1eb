"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepace.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with.

    ``edges`` has ``a`` and ``b`` of one type. Nodes are hung on ever smaller
    neighbours (large-star and small-star steps) until every component is a
    star; nodes that are their own root have no row. Each round is stored, so
    a lost executor repeats one round at most.
    """

    def hang(links: DataFrame, step: str) -> DataFrame:
        """Large: larger neighbours to the smallest. Small: the others too."""
        both = links if step == "small" else links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        moved = both.join(least, "a")
        if step == "large":
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return moved.select("b", "m").union(least).where("b <> m").toDF("a", "b").distinct()

    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before, turn = scratch.save(links, "links_0"), None, 0
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return links.toDF("node", "root")
        before, turn = mark, turn + 1
        links = scratch.save(hang(hang(links, "large"), "small"), f"links_{turn}")
        scratch.drop(f"links_{turn - 1}")
