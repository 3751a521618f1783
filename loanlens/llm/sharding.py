"""Cut a corpus into shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash. A row's fractional rank
is its place there, plus an offset from 0 to 1 that is the source's own, over the
size of the source. Sorting all rows by it interleaves the sources in proportion,
and equal cuts of that order give every shard the corpus's mixture. The offset, a
seeded hash of the source, spreads sources of few rows over all shards. Shards
differ by one row at most.

Both orders are found without ordering a whole source, or the table, in one task:
rows fall into many small bins by hash (then by fractional rank), bins are
counted, and a row's rank is its place in its bin plus the rows of earlier bins.

Defined results: rows without source form one source; a null text has size 1
and the checksum of an empty text; rows that repeat an id are placed one by one,
however many copies of one row there are;
an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.common import read_table
from loanlens.sources.store import TableStore

SHARDS = 8
SEED = 17
# Rows per bin on average, and the most bins of one order.
BIN_ROWS = 2_000
MAX_BINS = 100_000


def _ranked(rows: DataFrame, keys: list[str], bin_: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``: the rank from 0 within ``keys`` by ``bin_``, then ``order``.

    ``bin_`` must not fall as the order rises.
    """
    binned = rows.withColumn("bin", bin_)
    by_bin = Window.partitionBy(*keys).orderBy("bin")
    before = binned.groupBy(*keys, "bin").agg(F.count("*").alias("in_bin")).select(
        *keys, "bin", (F.sum("in_bin").over(by_bin) - F.col("in_bin")).alias("before")
    )
    place = F.row_number().over(Window.partitionBy(*keys, "bin").orderBy(*order)) - 1
    return binned.withColumn("place", place).join(before, [*keys, "bin"]).withColumn(name, F.col("before") + F.col("place")).drop("bin", "before", "place")


def interleave(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``source``, ``shard`` and ``slot``
    (from 0 within the shard) of every row."""
    store = TableStore(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = store.write(
        documents.select(
            "doc_id",
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(F.lit(seed), "doc_id", text).alias("shuffled"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard_rows",
    )
    total = rows.count()
    bins = max(1, min(MAX_BINS, total // BIN_ROWS))
    # Copies share a hash. Where they would overfill a bin, each gets a hash of its own.
    copied = rows.groupBy("shuffled").agg(F.count("*").alias("copies")).where(F.col("copies") > BIN_ROWS)
    rows = rows.join(copied, "shuffled", "left").withColumn(
        "shuffled", F.when(F.col("copies").isNull(), F.col("shuffled")).otherwise(F.xxhash64("shuffled", "row"))
    )
    sizes = rows.groupBy("source").agg(F.count("*").alias("in_source"))
    # The hash as a number from 0 to 1, in the hash's own order.
    spread = (F.col("shuffled") / 2.0**64 + 0.5) * bins
    within = _ranked(rows, ["source"], F.floor(spread), ["shuffled", "row"], "rank")
    # 52 bits, so that the offset and the fraction stay below 1.
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 12) / 2.0**52
    fraction = F.least((F.col("rank") + offset) / F.col("in_source"), F.lit(1 - 2.0**-53))
    placed = within.join(sizes, "source").withColumn("fraction", fraction).withColumn("all", F.lit(0))
    ordered = _ranked(placed, ["all"], F.floor(F.col("fraction") * bins), ["fraction", "shuffled", "row"], "position")
    # Shard s takes the positions from ceil(s * total / shards) on.
    shard = F.expr(f"cast(position * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "source", "shard", (F.col("position") - first).cast("long").alias("slot")
    )


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shards have equal row counts, so a
    further shard would move rows between all of them (no ``grown_shard``)."""
    placed = interleave(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
