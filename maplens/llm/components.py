"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maplens.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node (``root``) that each ``node`` of the edges (``a``, ``b``) can reach.

    Alternates two contractions until nothing changes: every node links its
    larger neighbours, then its smaller ones, to the smallest it sees.  The
    number of rounds grows with the logarithm of the longest chain, each
    round is written to shared storage, and nodes with many neighbours are
    only ever aggregated or joined, never gathered.
    """
    current = stored(_oriented(edges.select("a", "b")), "edges")
    before = None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = _oriented(larger)
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = stored(_oriented(smaller.union(smallest.select("a", F.col("m").alias("b")))), "edges")
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            # Every edge now leads from a node to its root.
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return edges.filter("a != b").select(larger, smaller).distinct()
