"""Connected components of a graph held as a table of links.

Alternating large-star and small-star steps: every node hands its larger (then
its smaller) neighbours to the smallest node it knows, until only stars remain.
The number of steps grows with the logarithm of the longest path, and every
step is a map-side combined minimum and one join whose hot keys the adaptive
planner may split, since both sides are read from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystream.llm.storage import Stored


def _star(neighbours: DataFrame, large: bool) -> tuple[Stored, Stored]:
    """Hang neighbours of a node on the smallest member of its neighbourhood: the larger
    ones in a large-star step, the smaller ones and the node itself in a small-star step."""
    least = Stored(neighbours.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root")))
    moved = (neighbours.filter("b > a" if large else "b < a").join(least.df, "a")
             .select(F.col("b").alias("a"), F.col("root").alias("b")))
    if not large:
        moved = moved.union(least.df.select("a", F.col("root").alias("b")))
    return Stored(moved.filter("a > b").distinct()), least


def _fingerprint(links: DataFrame) -> tuple:
    """Identifies a set of links: their number and two order-free sums of hashes."""
    h = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.shiftright(h, 24)), F.bit_xor(h)).first())


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node that has a link to another node.

    ``component`` is the smallest node reachable. Links may repeat and point
    either way; links with a null end or from a node to itself are ignored. An
    empty table gives an empty result.
    """
    a, b = F.col(left), F.col(right)
    now = Stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                 .filter(a.isNotNull() & b.isNotNull()).filter("a > b").distinct())
    mark = _fingerprint(now.df)
    while mark[0]:
        both = now.df.union(now.df.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large, used = _star(both, large=True)
        small, used_too = _star(large.df, large=False)
        for table in (now, used, large, used_too):
            table.drop()
        now, before, mark = small, mark, _fingerprint(small.df)
        if mark == before:
            break
    return now.df.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.df.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
