"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.tables import save_step


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` has columns ``a`` and ``b``.  Returns ``node`` and
    ``component`` for all nodes but those that name a component.  Each round
    hangs every node's neighbours below the smallest of them, first the
    larger neighbours and then the smaller ones, until the links are stars.
    Per-node minima are combined before they are shuffled, and joins may
    split a node with very many links.
    """
    stars = save_step(links.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct())
    before = None
    while (now := fingerprint(stars)) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("top"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("top"))
        stars = save_step(up.join(least, "a").where("b <> top").select(F.col("b").alias("a"), F.col("top").alias("b"))
                          .union(least).distinct())
    return stars.toDF("node", "component")


def fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
