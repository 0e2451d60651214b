"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``), where ``root`` is its component's smallest node.

    Each round hangs the neighbours of every node on the smallest one among
    them, first the larger neighbours and then the smaller ones, which keeps
    components whole and never adds links.  It ends with one star per component,
    after a number of rounds that grows with the logarithm of the largest one.
    Links with a null end and links from a node to itself are ignored.
    """
    links = stored(_downhill(links), "links")
    seen = None
    while (now := _summary(links)) != seen:
        seen = now
        links = stored(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())


def _downhill(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return _downhill(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    hung = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downhill(hung.union(least))
