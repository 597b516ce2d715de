"""Connected components of a large graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.sides import stored


def _centres(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself; pre-aggregated, so a hub is no hot group."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("centre"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)`` but the roots themselves.

    The root is the smallest node of the component.  Links are rewired in
    alternating steps (every node hands its larger neighbours, then its
    smaller ones, to its smallest neighbour) until each component is a star,
    which takes logarithmically many rounds.  Every round is written to the
    shared checkpoint folder, so a lost executor costs one round at most.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_centres(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("centre").alias("b")).distinct()
        joined = larger.join(_centres(larger), "a")
        links = joined.select(F.explode(F.array(
            F.struct("a", F.col("centre").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("centre").alias("b")))).alias("link")).select("link.*").where("a <> b").distinct()
        links = stored(links, "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
