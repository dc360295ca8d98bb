"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwatch.config import work_root


def _settle(links: DataFrame) -> tuple[DataFrame, tuple]:
    """A reliable copy of `links` and a fingerprint of its rows."""
    links = links.distinct().checkpoint()
    seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return links, tuple(seen)


def components(links: DataFrame) -> DataFrame:
    """`node, component` for every node of `links(a, b)`; component = its least node.

    Alternating star contraction: links are replaced by links to the least
    neighbour, first for the larger neighbours of each node, then for the
    smaller ones, until every node points at the least node of its component.
    Each step is an aggregation and a join on links, so no node's neighbours
    are ever gathered in one row, and long chains shrink by a constant factor
    per round.  Every round is checkpointed to the shared folder.
    """
    work_root(links.sparkSession)
    links, seen = _settle(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionAll(least.select("a", F.col("m").alias("b"))))
        links, now = _settle(small)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
