"""The chained stages: each works on what the one before kept, and its decisions hold."""

from __future__ import annotations

import corpus_pipeline
from loanlens.llm import near_duplicates


def test_stages_keep_clean_documents_and_their_columns(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    seen = [{r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / name)
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns
        kept.write.parquet(path)
        docs = spark.read.parquet(path)
        rows = docs.select("doc_id", "text").collect()
        seen.append({r.doc_id: r.text for r in rows})
        assert len(rows) == len(seen[-1]) and set(seen[-1]) <= set(seen[-2])
    every, named, single, clean, masked = seen
    # A text without letters has no language; of the others nearly all stay.
    assert all(any(c.isalpha() for c in t) for t in named.values()) and len(named) > 0.9 * len(every)
    assert near_duplicates.near_duplicate_groups(docs).where("not kept").count() == 0
    assert set(masked) == set(clean) and sum(masked[i] != clean[i] for i in clean) > 0
    last = corpus_pipeline.encode(spark, docs, odd_dir)
    assert {r.doc_id: r.decoded for r in last.select("doc_id", "decoded").collect()} == masked


def test_removal_keeps_every_text_once(spark):
    long = " ".join(f"w{i}" for i in range(40))
    other = " ".join(f"v{i}" for i in range(40))
    rows = [(1, long, "a"), (1, other, "b"), (1, other, "b"), (2, long + " end", "c"), (3, None, "d"), (4, "", "e"), (None, long, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, __own_note string")
    kept = near_duplicates.remove_near_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert texts.count(other) == 1 and texts.count(None) == 1 and texts.count("") == 1
    # One of the two alike, and the row without an id, which is never removed.
    assert sum(bool(t) and t.startswith("w0") for t in texts) == 2
