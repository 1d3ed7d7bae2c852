"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.config import materialize


def _least(edges: DataFrame) -> DataFrame:
    """Each edge ``a, b`` with the smallest ``b`` of its ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of a link ``a, b``; the component is its smallest id.

    Alternates two steps until nothing changes: every vertex points its larger
    neighbours, then its smaller ones, to the smallest vertex it knows.  Each
    step joins on per-vertex minima that combine before the shuffle, so a
    vertex with very many links costs no task more than its share.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                             .where("a <> b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_least(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = _least(large)
        edges = materialize(small.select("a", F.col("least").alias("b")).unionByName(
            small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    found = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("id"), "component").distinct())
