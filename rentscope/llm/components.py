"""Connected components of a large link table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.sources.tables import materialize


def connected_components(links: DataFrame, split_hot: bool = False) -> DataFrame:
    """Returns ``node``, ``component`` for every node that has a link.

    ``links`` has the long columns ``u`` and ``v``; the component is the smallest
    node that can be reached. Each round attaches the larger neighbours of every
    node, then the smaller ones, to the lowest node in sight. The number of rounds
    grows with the logarithm of the longest chain. Links with a null end and from
    a node to itself are left out.

    With ``split_hot`` the lowest nodes are written out before each join, so that Spark
    can split the links of a node that has very many; this takes more jobs.
    """
    links = materialize(_oriented(links))
    kept = materialize if split_hot else lambda lowest: lowest
    before = None
    while True:
        links = materialize(_attach_smaller(_attach_larger(links, kept), kept))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select("v").distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select(F.col("v").alias("node"), F.col("v").alias("component")))


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _attach_larger(links: DataFrame, kept: Callable[[DataFrame], DataFrame]) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = kept(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")))
    return _oriented(both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")))


def _attach_smaller(links: DataFrame, kept: Callable[[DataFrame], DataFrame]) -> DataFrame:
    lowest = kept(links.groupBy("u").agg(F.min("v").alias("low")))
    moved = links.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return _oriented(moved.union(lowest.select("u", F.col("low").alias("v"))))
