"""How quality filters interact: what each would remove in every order.

Five filters are audited. A document fails

* A with fewer than 50 words,
* B with fewer than 65 distinct words per 100 words,
* C with more than 5 capitals (A-Z) per 100 characters,
* D with any of the characters ``#$%&*|``,
* E if a document with a smaller id has the same text.

What a filter removes depends on which filters run before it. A document's failures
form a mask of five bits, and documents are counted per part, mask and labels. Each
such cell then folds across all 120 orders of the filters, which gives 600 weighted
structs; those of one part are added up element by element. So the texts are read
once, and the orders cost the same however many documents there are.

Defined results: a null text is an empty one; a null part is an empty string; of rows
that repeat an id and its text one counts as the first and the others as copies;
labels that repeat an id count if any of them is 1; without documents there are no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.common import read_table
from loanlens.sources.store import TableStore

FILTERS = "ABCDE"
SAME_TEXT = 1 << FILTERS.index("E")
SEPARATORS = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def with_failure_mask(texts: DataFrame) -> DataFrame:
    """``texts`` with the bits of the filters A to D that ``text`` fails as ``mask``."""
    text = F.col("text")
    counted = texts.withColumn("words", F.filter(F.split(text, SEPARATORS), lambda w: w != ""))
    counted = counted.withColumn("n_words", F.size("words")).withColumn("n_distinct", F.size(F.array_distinct("words")))
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    fails = [
        F.col("n_words") < MIN_WORDS,
        F.col("n_distinct") * 100 < F.col("n_words") * MIN_DISTINCT_PERCENT,
        capitals.cast("long") * 100 > F.length(text).cast("long") * MAX_CAPITALS_PERCENT,
        text.rlike("[#$%&*|]"),
    ]
    mask = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    return counted.withColumn("mask", mask).drop("words", "n_words", "n_distinct")


def failure_cells(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents ``n`` per ``part``, ``mask`` of failed filters, and labels ``good`` and ``toxic``."""
    texts = documents.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_failure_mask(texts).select("doc_id", "part", "mask", F.unhex(F.sha2("text", 256)).alias("digest"))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    rows = rows.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
    # Written, as two sums follow, and the texts should be read once.
    rows = TableStore(documents.sparkSession).write(rows, "filter_failures")
    # Every document is first taken for a copy; then the first one of each text is put right.
    # Both are plain sums and minima, so a text copied into very many documents needs no sort.
    cell = F.struct("part", "mask", "good", "toxic")
    counted = rows.groupBy(cell.alias("cell")).agg(F.count("*").alias("n"))
    firsts = rows.groupBy("digest").agg(F.min(F.struct("doc_id", cell.alias("cell"))).alias("first"))
    firsts = firsts.groupBy("first.cell").agg(F.count("*").alias("n"))
    parts = [
        counted.select("cell", F.lit(True).alias("copy"), "n"),
        firsts.select("cell", F.lit(True).alias("copy"), (-F.col("n")).alias("n")),
        firsts.select("cell", F.lit(False).alias("copy"), "n"),
    ]
    corrected = parts[0].unionAll(parts[1]).unionAll(parts[2])
    mask = F.col("cell.mask") + F.when(F.col("copy"), SAME_TEXT).otherwise(0)
    return corrected.groupBy("cell.part", mask.alias("mask"), "cell.good", "cell.toxic").agg(F.sum("n").alias("n")).where("n > 0")


def audit_orders(cells: DataFrame) -> DataFrame:
    """Every measure per part, order of the filters and step in it."""
    orders = ["".join(p) for p in permutations(FILTERS)]
    bits = F.array(*[F.array(*[F.lit(1 << FILTERS.index(f)) for f in order]) for order in orders])
    mask, n = F.col("mask"), F.col("n")
    none = F.lit(0).cast("long")

    def step(done: Column, bit: Column) -> Column:
        fails, gone = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(done["seen"]) != 0
        removed = F.when(fails & ~gone, n).otherwise(none)
        own = F.struct(
            F.when(fails | gone, none).otherwise(n).alias("kept"),
            removed.alias("removed"),
            F.when(fails & gone, n).otherwise(none).alias("redundant"),
            F.when(mask == bit, n).otherwise(none).alias("unique_fails"),
            F.when(F.col("good"), removed).otherwise(none).alias("good_lost"),
            F.when(F.col("toxic"), removed).otherwise(none).alias("toxic_lost"),
        )
        return F.struct(done["seen"].bitwiseOR(bit).alias("seen"), F.concat(done["steps"], F.array(own)).alias("steps"))

    no_steps = F.array().cast("array<struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">>")
    folded = F.transform(bits, lambda order: F.aggregate(order, F.struct(F.lit(0).alias("seen"), no_steps.alias("steps")), step, lambda done: done["steps"]))
    numbered = cells.select("part", F.posexplode(F.flatten(folded)).alias("at", "s"))
    sums = numbered.groupBy("part", "at").agg(*[F.sum(f"s.{m}").alias(m) for m in MEASURES])
    order = F.get(F.array(*[F.lit(o) for o in orders]), F.floor(F.col("at") / len(FILTERS)).cast("int"))
    named = sums.select("part", order.alias("filter_order"), (F.col("at") % len(FILTERS) + 1).cast("int").alias("step"), *MEASURES)
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return named.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))


def filter_interaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of the five filters removes from every source, in all of their orders."""
    return audit_orders(failure_cells(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
