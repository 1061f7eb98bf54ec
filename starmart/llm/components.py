"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_dir


def keep_on_disk(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where a lost executor loses nothing."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _star(directed: DataFrame) -> DataFrame:
    """Hang every neighbour ``b`` of ``a``, and ``a`` itself, on the smallest id among them."""
    low = directed.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    hung = directed.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hung.unionByName(low.select("a", F.col("low").alias("b"))).where("a > b")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every linked node that isn't its own root.

    ``links`` has two long columns, ``a`` and ``b``.  A large-star pass hangs all
    larger neighbours on a node's smallest neighbour, a small-star pass all
    smaller ones; when neither changes a link, each component is one star.  Every
    step is a grouped minimum and a join, so a hub with millions of links is
    combined before the shuffle and split by adaptive execution.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = keep_on_disk(edges)
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = tuple(found)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = keep_on_disk(_star(large.distinct()).distinct())
