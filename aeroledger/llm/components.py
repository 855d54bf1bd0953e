"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.sources.sinks import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest id that the node reaches, for every node of `links` (`a`, `b`).

    Links are drawn towards smaller ids until each node links only to the
    smallest of its component. In a large step a node hands its larger
    neighbours to its smallest one, in a small step its smaller neighbours.
    Each step keeps at most as many links as there were, and is written before
    the next, so a lost executor costs one step. Smallest neighbours are found
    by aggregates that combine before the shuffle, so a node with very many
    links does not burden one task. The joins are sort-merge joins: millions of
    links fit a small file, by which Spark would broadcast them.
    """
    now = freeze(_downward(links), "links")
    state = _state(now)
    while state[0]:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = freeze(_downward(large), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        now = freeze(_downward(small), "links")
        before, state = state, _state(now)
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links with the larger id first, without loops."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links; equal before and after a round when nothing moves any more."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
    return tuple(row)
