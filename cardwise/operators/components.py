"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component: (node, component).

    ``links`` has columns ``a`` and ``b`` of one type; NULL ends and links of a
    node with itself add nothing. Links are redrawn to ever smaller neighbours,
    first from larger and then from smaller ones, until each node points at the
    smallest of its component and at nothing else. That takes a number of rounds that grows with the
    logarithm of the longest chain, and never more links than there were. Every
    round is written to the shared checkpoint folder.
    """
    shared_dir(links.sparkSession)
    stars = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct().checkpoint()
    while not _settled(stars):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.where(F.col("b") > F.col("a")).join(lowest, "a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")
        ).distinct().checkpoint()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        stars = (
            large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b")))
            .where(F.col("a") != F.col("b")).distinct().checkpoint()
        )
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _settled(links: DataFrame) -> bool:
    """Whether each node that points at a smaller one does so once, and nothing points at it."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where(
        F.col("out") + F.col("into") > 1
    ).isEmpty()
