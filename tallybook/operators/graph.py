"""Connected components by contracting links to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.session import ensure_checkpoint_dir


def linked_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``), named by the smallest node it reaches.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest node in reach, until
    only stars are left. The number of rounds grows with the logarithm of the longest chain; there is no limit to
    them. The links are checkpointed to the shared folder each round, which keeps the plan short.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        outward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = inward.union(least.select("a", "least")).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())


def connected_components(membership: DataFrame, item: str, hub: list[str]) -> DataFrame:
    """Items linked when they share a hub, directly or through a chain: ``(item, component)``.

    ``membership`` holds (item, *hub) pairs. Each hub links its items to the smallest one among them, never to
    each other, and each component ends named by its smallest item.
    """
    pairs = membership.select(F.col(item).alias("a"), *hub).distinct()
    hubs = pairs.groupBy(*hub).agg(F.min("a").alias("b"))
    links = linked_components(pairs.join(hubs, hub).select("a", "b"))
    return pairs.select("a").distinct().join(links, F.col("a") == F.col("node"), "left").select(
        F.col("a").alias(item), F.coalesce("component", "a").alias("component"))
