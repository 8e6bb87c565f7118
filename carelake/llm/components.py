"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import written


def _minimum_of_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """Linked nodes with the smallest node of their component.

    `links` has two columns of one comparable type, in either direction,
    repeats allowed; a null end or a link of a node to itself is ignored.
    Returns `node` and `root`, one row for each node that is not itself the
    smallest of its component.  No links: no rows.

    Every pass ties all larger neighbours of a node to its smallest neighbour,
    then all smaller ones, until each component is a star around its smallest
    node (a number of passes that grows as the logarithm of its size).  A pass
    moves links, never neighbour lists, so a node with many links is no
    burden to one task."""
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = written(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where("a is not null and b is not null and a != b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            both.join(_minimum_of_neighbours(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        smaller = larger.join(_minimum_of_neighbours(larger), "a")
        links = written(
            smaller.select("a", F.col("low").alias("b"))
            .unionByName(smaller.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct(), "links")
