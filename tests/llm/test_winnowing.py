"""Winnowing fingerprints against a plain Python version."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanlens.llm import winnowing


def rows(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def positions(spark, texts):
    kept = winnowing.fingerprint(F.coalesce("text", F.lit("")))
    found = rows(spark, texts).select("doc_id", winnowing.as_text(kept).alias("f")).collect()
    return {r["doc_id"]: [(h, int(p)) for h, _, p in (e.partition("@") for e in r["f"].split())] for r in found}


def test_smallest_hash_of_every_window_rightmost_on_ties(spark):
    texts = ["a b c d e f g h i j k l", "x y x y x y x y x y x y", "one", "", None, "  two  words ", "p q r s"]
    grams = []
    for t in texts:
        w = (t or "").split()
        n = min(winnowing.GRAM_WORDS, len(w))
        grams.append([w[i : i + n] for i in range(len(w) - n + 1)] if w else [])
    flat = sorted({tuple(g) for gs in grams for g in gs})
    hashed = (
        spark.createDataFrame([(list(g),) for g in flat], "g array<string>")
        .select("g", F.shiftright(F.expr("xxhash64(" + ", ".join(f"get(g, {k})" for k in range(winnowing.GRAM_WORDS)) + ")").bitwiseAND(winnowing.HASH_MASK), 31).alias("h"))
        .collect()
    )
    value = {tuple(r["g"]): r["h"] for r in hashed}
    for i, found in positions(spark, texts).items():
        h = [value[tuple(g)] for g in grams[i]]
        want = []
        for start in range(max(len(h) - winnowing.WINDOW_GRAMS + 1, 1) if h else 0):
            window = h[start : start + winnowing.WINDOW_GRAMS]
            pick = max(k for k, v in enumerate(window) if v == min(window)) + start
            if pick not in want:
                want.append(pick)
        assert [(int(x, 16), p) for x, p in found] == [(h[p], p) for p in want]


def test_shared_run_is_found_at_its_positions(spark):
    run = "the quick brown fox jumps over".split()
    texts = [" ".join(["a", "b", *run, "c"]), " ".join(["d", *run, "e", "f"])]
    found = positions(spark, texts)
    shared = {h for h, _ in found[0]} & {h for h, _ in found[1]}
    assert shared
    by_hash = [dict(found[0]), dict(found[1])]
    assert all(by_hash[0][h] == by_hash[1][h] + 1 for h in shared)


def test_next_text_follows_ids_and_wraps(spark):
    data = [(7, "seven"), (-3, "minus"), (None, "none"), (10**12, "far"), (8, None)]
    docs = spark.createDataFrame(data, "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r["next_text"] for r in winnowing.with_next_text(docs).collect()}
    assert found == {None: "minus", -3: "seven", 7: "", 8: "far", 10**12: "none"}


def test_next_text_across_many_cells(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "CELL_ROWS", 7)
    docs = spark.range(100).select((F.col("id") * F.col("id")).alias("doc_id"), F.col("id").cast("string").alias("text"))
    found = {r["text"]: r["next_text"] for r in winnowing.with_next_text(docs).collect()}
    assert found == {str(i): str((i + 1) % 100) for i in range(100)}


def test_single_and_no_documents(spark, tmp_path):
    docs = rows(spark, ["abcd"])
    assert [tuple(r) for r in winnowing.with_next_text(docs).collect()] == [(0, "abcd", "abcd")]
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert winnowing.fingerprint_report(spark, str(tmp_path)).count() == 0


def test_report_edits_the_last_half(spark, tmp_path):
    texts = ["a b c d e f g h", "äöü€ words here again and again", "a b c d e f g h", "", None]
    rows(spark, texts).withColumn("edited", F.lit(1)).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in winnowing.fingerprint_report(spark, str(tmp_path)).collect()}
    assert found[0]["fingerprint"] == found[2]["fingerprint"]
    assert found[4]["n_chars"] == 0 and found[4]["fingerprint"] == "" and found[3]["near_next"] == 1.0
    import hashlib

    assert found[0]["edited_sha256"] == hashlib.sha256((texts[0][:8] + texts[1][:7]).encode()).hexdigest()
    assert found[2]["edited_sha256"] == hashlib.sha256(texts[2][:8].encode()).hexdigest()


def test_short_texts_share_a_hash_with_their_edited_version(spark, odd_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}
    short = 0
    for r in winnowing.fingerprint_report(spark, odd_dir).collect():
        text = texts[r["doc_id"]]
        unchanged = " ".join(text[: len(text) - len(text) // 2].split())
        if len(text) <= winnowing.SHORT_CHARS and len(unchanged) >= winnowing.GRAM_CHARS + winnowing.WINDOW_GRAMS - 1:
            short += 1
            assert r["near_edited"] > 0, text
    assert short > 10


def test_one_far_id_does_not_fill_a_cell(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "CELL_ROWS", 10)
    docs = spark.range(5000).select("id", F.col("id").cast("string").alias("text")).withColumn("doc_id", F.when(F.col("id") < 4999, F.col("id")).otherwise(10**15))
    cell, _, n = winnowing._cells(docs)
    assert n == 5000 and docs.groupBy(cell.alias("cell")).count().agg(F.max("count")).first()[0] <= 40
