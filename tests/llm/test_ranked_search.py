"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from loanlens.llm import ranked_search
from loanlens.llm.ranked_search import search, search_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain_search(docs, items):
    counted = [(i, Counter(words(t))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    N, L = len(counted), sum(n for _, _, n in counted)
    df = Counter(w for _, c, _ in counted for w in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c, n in counted:
            m = 25 + (75 * n * N) // L
            s = sum(
                math.floor(1000 * math.log((2 * N + 2) / (2 * df[w] + 1))) * ((1_000_000_000 * c[w]) // (1000 * c[w] + 8 * m)) for w in words(text) if w in c
            )
            if s > 0:
                scores.append((-s, doc))
        rows += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:10], 1)]
    return rows


@pytest.mark.parametrize("block_scores", [40, 2_000_000])
def test_small_tables(spark, monkeypatch, block_scores):
    monkeypatch.setattr(ranked_search, "BLOCK_SCORES", block_scores)
    docs = [(i, f"common word{i % 7} word{i % 11} {'rare ' * (i % 3)}") for i in range(60)]
    docs += [(70, None), (71, ""), (72, "..."), (73, "ÄRGER über_naïve Über"), (74, "RARE rare Common"), (75, "common " * 5000)]
    items = [(1, "rare common word3"), (2, "WORD5 word5 word9"), (3, None), (4, "nowhere"), (5, "ärger über"), (6, "common")]
    got = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items)


def test_items_in_several_groups(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "GROUP_TERMS", 2)
    docs = [(i, f"a{i % 3} b{i % 5}") for i in range(30)]
    items = [(f"q{i}", f"a{i % 3} b{i}") for i in range(6)]
    got = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, doc_id long, text string")
    some = spark.createDataFrame([(1, 1, "text")], none.schema)
    assert search(none, some).count() == 0
    assert search(some, none).count() == 0


def test_report(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, search_report(spark, odd_dir).collect())) == sorted(plain_search(docs, items))
