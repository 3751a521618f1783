"""Document fingerprints by winnowing.

Every run of ``GRAM_WORDS`` consecutive words is hashed, and from every
``WINDOW_GRAMS`` consecutive hashes the smallest is kept, the rightmost one on
ties, with its position. Two documents that share a run of at least
``GRAM_WORDS + WINDOW_GRAMS - 1`` words therefore share a fingerprint hash, and
its positions say where. A text shorter than a window keeps its smallest hash;
one with fewer words than a gram is one gram.

Texts of at most ``SHORT_CHARS`` characters have few words, or none that another text
shares as a whole, so runs of ``GRAM_CHARS`` characters are winnowed there as well. Such
texts share a hash if they share ``GRAM_CHARS + WINDOW_GRAMS - 1`` characters in a row.
An edited text that is no longer than the original is treated like it.

Words are maximal runs of characters other than white space.

Defined results: a null text is an empty one; a text without words has an empty
fingerprint; two empty fingerprints are fully alike, an empty and a non-empty
one not at all; of documents that repeat an id, the one whose text has the smaller
hash comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.common import read_table

GRAM_WORDS = 3
WINDOW_GRAMS = 4
SHORT_CHARS = 200
GRAM_CHARS = 4

# Documents per cell of the id order, and the most cells, which bounds the
# table of cell heads that is broadcast.
CELL_ROWS = 1_000
MAX_CELLS = 100_000
# Cells are of equal width between these quantiles of the ids, so that a few ids far
# away from the others don't widen them.
OUTLIERS = 0.001
# Documents sorted by one task, about.
TASK_ROWS = 5_000

POSITION_BITS = 31
POSITION_MASK = (1 << POSITION_BITS) - 1
# Marks positions that count characters instead of words.
IN_CHARS = 1 << (POSITION_BITS - 1)
HASH_MASK = ((1 << 63) - 1) ^ POSITION_MASK


def fingerprint(text: Column, gram_words: int = GRAM_WORDS, window_grams: int = WINDOW_GRAMS) -> Column:
    """The kept hashes of ``text`` as array<bigint>, in text order.

    A value holds 32 hash bits above the position counted down from the top,
    so the smallest value of a window is its smallest hash and, among equal
    hashes, the rightmost.
    """
    return _winnowed(F.array_remove(F.split(text, r"\s+"), ""), gram_words, window_grams, 0)


def document_fingerprint(text: Column) -> Column:
    """The fingerprint of ``text``, for short texts with runs of characters too."""
    # Blanks at either end would tie a character to its place in the text.
    letters = F.when(F.length(text) <= SHORT_CHARS, F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), "")).otherwise(F.array().cast("array<string>"))
    return F.concat(fingerprint(text), _winnowed(F.array_remove(letters, ""), GRAM_CHARS, WINDOW_GRAMS, IN_CHARS))


def _winnowed(words: Column, gram_words: int, window_grams: int, mark: int) -> Column:
    def picked(w: Column) -> Column:
        grams = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - gram_words + 1, F.lit(1))),
            lambda word, i: F.xxhash64(word, *[F.get(w, i + k) for k in range(1, gram_words)])
            .bitwiseAND(HASH_MASK)
            .bitwiseOR(F.lit(POSITION_MASK - mark) - i),
        )
        return F.get(F.transform(F.array(grams), smallest), F.lit(0))

    def smallest(g: Column) -> Column:
        # least() passes over the missing hashes of a text shorter than a window.
        return F.array_distinct(
            F.transform(
                F.slice(g, 1, F.greatest(F.size(g) - window_grams + 1, F.lit(1))),
                lambda first, i: F.least(first, *[F.get(g, i + k) for k in range(1, window_grams)]),
            )
        )

    # One-element arrays bind the words and the hashes to a name, so neither
    # is computed again for every position.
    return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(
        F.get(F.transform(F.array(words), picked), F.lit(0))
    )


def hashes(kept: Column) -> Column:
    """The hash part of a fingerprint, without repeats."""
    return F.array_distinct(F.transform(kept, lambda v: F.shiftright(v, POSITION_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two sets made by :func:`hashes`."""
    shared = F.size(F.array_intersect(a, b))
    together = F.size(a) + F.size(b) - shared
    return F.when(together == 0, F.lit(1.0)).otherwise(shared / together)


def as_text(kept: Column) -> Column:
    """A fingerprint as ``hash@position`` entries, positions counted from 0 in words
    or, with a ``c`` behind them, in characters."""

    def entry(v: Column) -> Column:
        position = F.lit(POSITION_MASK) - v.bitwiseAND(POSITION_MASK)
        place = F.when(position < IN_CHARS, position.cast("string")).otherwise(F.concat((position - IN_CHARS).cast("string"), F.lit("c")))
        return F.concat_ws("@", F.hex(F.shiftright(v, POSITION_BITS)), place)

    return F.array_join(F.transform(kept, entry), " ")


def _cells(documents: DataFrame) -> tuple[Column, DataFrame, int]:
    """A cell number for every id, the smallest id of every cell with the cell
    before it (the last one for the first), and the number of documents."""
    ends = F.percentile_approx("doc_id", [OUTLIERS, 1 - OUTLIERS], 100_000)
    n, edges = documents.agg(F.count("*"), ends).first()
    low, high = edges or (0, 0)
    cells = max(1, min(MAX_CELLS, n // CELL_ROWS))
    width = max(1, -(-(high - low + 1) // cells))
    within = F.greatest(F.least(F.floor((F.col("doc_id") - low) / width), F.lit(cells)), F.lit(0))
    cell = F.when(F.col("doc_id").isNull(), -1).otherwise(within).cast("long")
    heads = documents.select(cell.alias("cell"), "doc_id").groupBy("cell").agg(F.min("doc_id").alias("head"))
    order = Window.orderBy("cell")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lag("cell").over(order), F.last("cell").over(every))
    return cell, heads.select("head", F.col("cell").alias("head_cell"), before.alias("cell_before")), n


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the ``next_text`` in ascending id order; the
    first document follows the last.

    The id range is cut into cells of about equal width. Each cell is ordered
    on its own and also gets a copy of the following cell's first document, so
    no task ever orders the whole table and each text is shuffled once.
    """
    cell, heads, n = _cells(documents)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), cell.alias("own"))
    placed = rows.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head")) & (F.col("own") == F.col("head_cell")), "left").select(
        "doc_id",
        "text",
        F.explode(
            F.when(F.col("cell_before").isNull(), F.array(F.struct(F.col("own").alias("cell"), F.lit(False).alias("copy")))).otherwise(
                F.array(
                    F.struct(F.col("own").alias("cell"), F.lit(False).alias("copy")),
                    F.struct(F.col("cell_before").alias("cell"), F.lit(True).alias("copy")),
                )
            )
        ).alias("place"),
    )
    order = Window.partitionBy("cell").orderBy("copy", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    return (
        placed.select("doc_id", "text", "place.cell", "place.copy")
        .repartition(n // TASK_ROWS + 1, "cell")
        .withColumn("next_text", F.lead("text").over(order))
        .where(~F.col("copy"))
        .select("doc_id", "text", "next_text")
    )


def edited(text: Column, following: Column) -> Column:
    """``text`` with its last half replaced by as many first characters of ``following``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version of it, and how
    alike a document is to its edited version and to the next document."""
    texts = with_next_text(read_table(spark, data_dir, "documents"))
    marked = texts.withColumn("edited", edited(F.col("text"), F.col("next_text"))).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        document_fingerprint(F.col("text")).alias("own"),
        document_fingerprint(F.col("edited")).alias("changed"),
        document_fingerprint(F.col("next_text")).alias("next"),
    )
    return marked.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(hashes(F.col("own")), hashes(F.col("changed"))).alias("near_edited"),
        likeness(hashes(F.col("own")), hashes(F.col("next"))).alias("near_next"),
    )
