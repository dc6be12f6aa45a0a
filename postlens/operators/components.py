"""Connected components of a graph given as links, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sinks.scratch import Scratch


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node, and the node, to its smallest neighbour."""
    both = links.union(links.select("b", "a")).toDF("a", "b") if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a")
    if larger:
        found = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return found.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Columns node and component for every node of `links` (two columns of one type).

    A component is named by its smallest node.  Large-star and small-star steps
    alternate until every node points at its component's smallest one, which
    takes a few rounds however large a component is; links are never expanded
    to all pairs.  Each round is written to a table.
    """
    scratch = Scratch(links.sparkSession, "components")
    links = links.toDF("a", "b").where("a != b")
    links = scratch.keep("0", links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    size = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, now, turn = None, links.select(size).first(), 0
    while now != before:
        turn += 1
        links = scratch.keep(f"{turn}", _stars(_stars(links, larger=True), larger=False))
        scratch.forget(f"{turn - 1}")
        before, now = now, links.select(size).first()
    return links.toDF("node", "component").union(links.select("b", "b").distinct())
