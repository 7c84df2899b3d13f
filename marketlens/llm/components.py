"""Connected components of links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _turned(links: DataFrame) -> DataFrame:
    return links.select(F.col("b").alias("a"), F.col("a").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) of every linked node but the roots; a root is its component's least id.

    `links` has columns a and b. Rounds of two star steps hang nodes onto ever
    smaller neighbours until nothing changes; their number grows with the
    logarithm of the longest path. Each round is stored, which cuts the lineage.
    """

    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = edges.where("a > b").distinct().checkpoint()
        return edges, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, state = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = edges.union(_turned(edges))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a > b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges, new_state = stored(smaller.union(least.select("a", F.col("least").alias("b"))))
        if new_state == state:
            break
        state = new_state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
