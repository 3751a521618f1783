"""Connected components of a large graph as Spark joins.

Alternates two steps until nothing changes: every node links its larger
neighbours to the smallest node around it, then its smaller ones. Each step is
one aggregation and one join, never a collected neighbourhood, so a hub with
very many links is combined on every task and its join can be split. Each
round is written to the shared folder, which cuts the lineage and survives lost
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.sources.store import TableStore


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b), a > b, with a's other neighbours in b moved to a's smallest."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smallest.select("a", F.col("m").alias("b")).union(moved).distinct()


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b), a > b, with every node's larger neighbours moved to the
    smallest node among it and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) of every node in ``links`` (``a``, ``b``); the
    component is its smallest node. Nodes with a null end or linked only to
    themselves are left out."""
    spark = links.sparkSession

    def written(df: DataFrame) -> DataFrame:
        return TableStore(spark).write(df, "component_links")

    current = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.max("b")).first())

    now = state(current)
    while now[0]:
        following = written(_to_smallest(_larger_to_smallest(current)))
        before, now = now, state(following)
        current = following
        if now == before:
            break
    return current.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).union(
        current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
