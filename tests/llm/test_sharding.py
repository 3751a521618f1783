"""Proportional interleaving: equal shards that hold the corpus's mixture."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanlens.llm import sharding


def corpus(spark, n):
    # A hot source with half of all rows, repeated rows, nulls and an extra column.
    source = F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 10 == 1, F.lit(None)).otherwise(F.concat(F.lit("s"), F.col("id") % 3))
    text = F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.lit("same text"))
    return spark.range(n).select((F.col("id") - F.col("id") % 5).alias("doc_id"), text.alias("text"), source.alias("source"), F.lit(1).alias("rank"))


@pytest.mark.parametrize("n, bin_rows", [(1003, 2000), (1003, 10), (5, 1), (0, 1)])
def test_shards_are_gapless_even_and_mixed(spark, monkeypatch, n, bin_rows):
    monkeypatch.setattr(sharding, "BIN_ROWS", bin_rows)
    rows = sharding.interleave(corpus(spark, n)).collect()
    assert len(rows) == n
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(k, [])) for k in range(sharding.SHARDS)]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    whole = Counter(r["source"] for r in rows)
    for k in slots if n > 100 else ():
        mixture = Counter(r["source"] for r in rows if r["shard"] == k)
        # Each cut is off by half a row, and by its share of half a row per source.
        assert all(abs(mixture[s] - whole[s] / sharding.SHARDS) <= 1 + len(whole) * whole[s] / n for s in whole)


def test_bins_do_not_change_the_result(spark, monkeypatch):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"), (F.col("id") % 3).alias("source"))
    found = []
    for bin_rows in (1000, 7):
        monkeypatch.setattr(sharding, "BIN_ROWS", bin_rows)
        found.append({r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.interleave(docs).collect()})
    assert found[0] == found[1]


def test_copies_of_one_row_are_spread(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BIN_ROWS", 20)
    copies = spark.range(800).select(F.lit(7).alias("doc_id"), F.lit("copy").alias("text"), F.lit("s").alias("source"))
    others = spark.range(800).select((F.col("id") + 10).alias("doc_id"), F.lit("text").alias("text"), F.lit("s").alias("source"))
    rows = sharding.interleave(copies.union(others)).collect()
    found = Counter(r["shard"] for r in rows if r["doc_id"] == 7)
    assert len(rows) == 1600 and all(abs(found[k] - 100) < 40 for k in range(sharding.SHARDS))
    assert len({(r["shard"], r["slot"]) for r in rows}) == 1600


@pytest.mark.parametrize("rows_each", [1, 2])
def test_small_sources_spread_over_all_shards(spark, rows_each):
    # Half of the rows are of one large source, the others of many small ones.
    small = F.concat(F.lit("site"), F.floor(F.col("id") / (2 * rows_each)))
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 2 == 0, "large").otherwise(small).alias("source"))
    large = Counter(r["shard"] for r in sharding.interleave(docs).collect() if r["source"] == "large")
    assert all(abs(large[k] - 250) < 50 for k in range(sharding.SHARDS))
