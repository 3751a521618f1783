"""Benchmark decontamination: find test passages inside training documents.

A benchmark item is cut into windows of consecutive words (13 by default; a
shorter item is one window). The distinct windows form a hash set that is
broadcast when its measured size allows; every word position of every document
looks its own window up in it. Keys are the window's words themselves, so a
match is a verified match. Only hits are shuffled.

Words are runs of letters and digits after lower-casing A-Z; every character
beyond ASCII counts as a letter.

Defined results: a null or empty text has no words, no hits and is not
contaminated; benchmark items without words match nothing; an item without an
id still marks words as hit but is not listed; repeated document rows each get
their own result row; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import ascii_lower, read_table, without_rows
from loanlens.sources.store import TableStore

WINDOW_WORDS = 13
# A document is contaminated when hit words make up at least 1/20 of its words.
MIN_HIT_FRACTION_INVERSE = 20
# Bytes of window text up to which the windows are broadcast.
MAX_BROADCAST_BYTES = 64 << 20

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _window_at(words_: Column, start: Column, length: int | Column) -> Column:
    # The coalesce states that the key is never null, which spares the join a
    # null filter that would build every key twice.
    return F.coalesce(F.array_join(F.slice(words_, start, length), " "), F.lit(""))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows: ``window`` (its words), ``length``, ``item_ids`` (the items holding it)."""
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(window_words))
    starts = items.select("item_id", "w", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("w") - length + 1)).alias("start"))
    return (
        starts.select("item_id", "length", _window_at(F.col("w"), F.col("start"), F.col("length")).alias("window"))
        .groupBy("window", "length")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def find_hits(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document with hits: ``row_id``, ``text_hash``, ``spans``
    (sorted structs of first word, from 0, and word count) and ``item_ids``."""
    spark = documents.sparkSession
    windows = TableStore(spark).write(benchmark_windows(benchmark, window_words), "benchmark_windows")
    sizes = windows.groupBy("length").agg(F.sum(F.octet_length("window")).alias("bytes")).collect()
    lengths = sorted(r["length"] for r in sizes) or [window_words]
    if sum(r["bytes"] for r in sizes) <= MAX_BROADCAST_BYTES:
        windows = F.broadcast(windows)
    positions = documents.select(
        F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w")
    ).select("row_id", "text_hash", "w", F.posexplode("w").alias("position", "word"))
    at = F.col("position") + 1
    if len(lengths) == 1:
        keyed = positions.select(
            "row_id", "text_hash", "position", F.lit(lengths[0]).alias("length"), _window_at(F.col("w"), at, lengths[0]).alias("window")
        )
    else:
        keys = F.array(*[F.struct(F.lit(n).alias("length"), _window_at(F.col("w"), at, n).alias("window")) for n in lengths])
        keyed = positions.select("row_id", "text_hash", "position", F.inline(keys))
    return (
        keyed.join(windows, ["length", "window"])
        .groupBy("row_id", "text_hash")
        .agg(
            F.array_sort(F.collect_set(F.struct("position", "length"))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
        )
    )


def _covered_words(spans: Column) -> Column:
    """Words inside at least one of the sorted spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(total: Column, span: Column) -> Column:
        end = span["position"] + span["length"]
        fresh = F.greatest(end - F.greatest(total["end"], span["position"]), F.lit(0))
        return F.struct(F.greatest(total["end"], end).alias("end"), (total["n"] + fresh).alias("n"))

    return F.aggregate(spans, start, add, lambda total: total["n"])


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``,
    ``item_ids`` (as sorted strings) and ``contaminated``."""
    hits = find_hits(documents, benchmark, window_words).select(
        F.col("row_id"), F.col("text_hash").alias("hit_hash"), _covered_words(F.col("spans")).cast("long").alias("n_hit"), "item_ids"
    )
    counted = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_ANY_CASE)), F.lit(0)).cast("long").alias("n_words"),
    )
    joined = counted.join(hits, F.col("doc_id").eqNullSafe(F.col("row_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined.select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        F.array_sort(F.coalesce(F.col("item_ids").cast("array<string>"), F.array().cast("array<string>"))).alias("item_ids"),
        ((n_hit > 0) & (n_hit * MIN_HIT_FRACTION_INVERSE >= F.col("n_words"))).alias("contaminated"),
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without the contaminated ones; all columns stay."""
    found = contamination(documents, benchmark, window_words).where("contaminated")
    return without_rows(documents, found.select(F.col("doc_id").alias("row_id"), "text_hash"), "doc_id", "text")


def remove_spans(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with every hit word cut out of ``text``; all rows and the
    characters between words stay."""
    hits = find_hits(documents, benchmark, window_words).select(
        F.col("row_id").alias("__row_id"), F.col("text_hash").alias("__text_hash"), F.col("spans").alias("__spans")
    )
    joined = documents.join(
        hits, documents["doc_id"].eqNullSafe(F.col("__row_id")) & (F.xxhash64(documents["text"]) == F.col("__text_hash")), "left"
    )
    text = documents["text"]
    gaps = F.split(text, WORD_ANY_CASE, -1)
    kept = F.transform(
        F.regexp_extract_all(text, F.lit(WORD_ANY_CASE), F.lit(0)),
        lambda word, i: F.when(
            F.exists("__spans", lambda s: (i >= s["position"]) & (i < s["position"] + s["length"])), F.lit("")
        ).otherwise(word),
    )
    rebuilt = F.array_join(F.flatten(F.transform(F.arrays_zip(gaps.alias("gap"), kept.alias("word")), lambda p: F.array(p["gap"], F.coalesce(p["word"], F.lit(""))))), "")
    cut = F.when(F.col("__spans").isNull(), text).otherwise(rebuilt)
    return joined.select(*[cut.alias(c) if c == "text" else documents[c] for c in documents.columns])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of benchmark passages in every document, and whether they are too many."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
