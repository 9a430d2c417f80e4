"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 100


def _nearest(links: DataFrame) -> DataFrame:
    """For each node ``a``, the smallest node among itself and its partners ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _hung(links: DataFrame) -> DataFrame:
    """Hang each node ``a``, and its other smaller partners ``b``, on the smallest one."""
    lows = links.join(_nearest(links), "a")
    pair = F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("pair")
    return lows.select(pair).select(F.col("pair.a").alias("a"), F.col("pair.low").alias("b")).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that links can reach.

    ``links`` has long columns ``a`` and ``b``; direction, repeats, nulls and links of
    a node to itself do not matter.  Returns ``node``, ``component``; nodes without a
    link to another are absent.  Each pass hangs all larger partners of a node on its
    smallest one, then flattens what hangs there, so a component becomes a star in a
    number of passes that grows with the logarithm of its size.  Minimums combine
    before the shuffle, so a node with very many partners is no hot group.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = _hung(links).checkpoint()
    for _ in range(MAX_PASSES):
        rows, nodes = links.agg(F.count("*"), F.count_distinct("a")).first()
        # Done once every node hangs on one other that hangs on none.
        if rows == nodes and links.join(links.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = _hung(large.where("a <> b").distinct()).checkpoint()
    raise RuntimeError(f"components did not settle in {MAX_PASSES} passes")
