"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportpulse.llm.storage import stored


def _drawn(node: str, turn: int) -> Column:
    """A node with its place in the order of this turn, to be compared as a whole."""
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), F.col(node).alias("id"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links(a, b)``: the smallest node id that it
    reaches.

    In each round every node joins the first of its neighbours and itself, in an order
    drawn anew, and links are moved to the nodes joined; those inside one node vanish. A
    constant share of the nodes goes in each round, also in long chains, so the rounds are
    few and each is smaller than the last. A hub with very many links costs no more than
    its links: minima are taken before rows move, and joins on a frequent node are split by
    adaptive execution. No links: no rows.
    """
    edges = stored(links.where(F.col("a") != F.col("b"))
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    joined, turn = None, 0
    while joined is None or not edges.isEmpty():
        turn += 1
        sides = edges.select("a", "b").union(edges.select("b", "a"))
        step = stored(sides.groupBy(F.col("a").alias("id"))
                      .agg(F.min(_drawn("b", turn)).alias("near"))
                      .select("id", F.least("near", _drawn("id", turn))["id"].alias("to")), "joined")
        if joined is None:
            joined = step
        else:
            later = step.select(F.col("id").alias("to"), F.col("to").alias("next"))
            joined = joined.join(later, "to", "left").select(
                "id", F.coalesce("next", "to").alias("to"))
        left = step.select(F.col("id").alias("a"), F.col("to").alias("x"))
        right = step.select(F.col("id").alias("b"), F.col("to").alias("y"))
        edges = stored(edges.join(left, "a").join(right, "b").where("x != y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "links")
    joined = stored(joined, "joined")
    smallest = joined.groupBy("to").agg(F.min("id").alias("component"))
    return joined.join(smallest, "to").select("id", "component")
