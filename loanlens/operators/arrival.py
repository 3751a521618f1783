"""How late records arrive, measured from the order of a file's rows.

A row is late by the number of days between the latest approval date seen
in any earlier row and its own date (0 when no earlier row is newer).

The newest date seen before a row only depends on where each date first occurs.
One aggregation finds those places, one per date; a running maximum over them
gives the stretches of rows with the same newest date. A file is looked at in blocks
of rows, which mostly lie in one stretch; each row looks up its block, and so meets
one or two stretches instead of all. Rows are never shuffled or sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.dimensions import materialize_bounded

BLOCK_ROWS = 16_384

# Lateness bands in days: (order, label, lowest day, highest day).
LATENESS_BANDS = [
    (1, "on time", 0, 0),
    (2, "1-2 days", 1, 2),
    (3, "3-7 days", 3, 7),
    (4, "8-14 days", 8, 14),
    (5, "15-40 days", 15, 40),
    (6, "over 40 days", 41, None),
]


def arrival_lateness(rows: DataFrame, date_col: str = "DateApproved") -> DataFrame:
    """Each row's lateness in days against the rows before it.

    ``rows`` must carry ``_file`` and ``_pos`` (file path and position of the
    row in the file); files are taken in path order. Rows with a null date
    get a null lateness and do not count as seen.
    """
    place = F.struct("_file", "_pos")
    firsts = rows.where(F.col(date_col).isNotNull()).groupBy(F.col(date_col).alias("_date")).agg(F.min(place).alias("_from"))
    order = Window.orderBy("_from")
    newest = firsts.select("_from", "_date", F.max("_date").over(order).alias("_newest")).where("_date = _newest")
    stretches = newest.select("_from", F.lead("_from").over(order).alias("_until"), "_newest")
    block = F.floor(F.col("_pos") / BLOCK_ROWS).alias("_block")
    blocks = rows.groupBy("_file", block).agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
    touched = (F.col("_from") < F.col("_last")) & (F.col("_until").isNull() | (F.col("_first") <= F.col("_until")))
    met = blocks.join(materialize_bounded(stretches, "arrival_stretches"), touched)
    met = materialize_bounded(met.select("_file", "_block", "_from", "_until", "_newest"), "arrival_blocks")
    placed = rows.withColumn("_place", place).withColumn("_block", block)
    within = (F.col("_from") < F.col("_place")) & (F.col("_until").isNull() | (F.col("_place") <= F.col("_until")))
    same_block = (placed["_file"] == met["_file"]) & (placed["_block"] == met["_block"])
    joined = placed.join(met, same_block & within, "left").drop(met["_file"], met["_block"])
    behind = F.greatest(F.coalesce(F.datediff("_newest", date_col), F.lit(0)), F.lit(0))
    late = F.when(F.col(date_col).isNotNull(), behind)
    return joined.withColumn("lateness_days", late).drop("_place", "_block", "_from", "_until", "_newest")


def lateness_bands(late: DataFrame) -> DataFrame:
    """Rows per lateness band, with shares of dated rows and the cumulative share.

    The cumulative share of a band is the share of rows a lateness allowance
    of that band's upper bound would keep.
    """
    band = F.lit(None).cast("int")
    for order, _, low, high in reversed(LATENESS_BANDS):
        cond = F.col("lateness_days") >= F.lit(low)
        if high is not None:
            cond = cond & (F.col("lateness_days") <= F.lit(high))
        band = F.when(cond, F.lit(order)).otherwise(band)
    counts = late.where(F.col("lateness_days").isNotNull()).groupBy(band.alias("band_order")).agg(F.count(F.lit(1)).alias("loans"))
    labels = late.sparkSession.createDataFrame(
        [(o, label, low, high) for o, label, low, high in LATENESS_BANDS], "band_order int, band string, min_days int, max_days int"
    )
    everything = Window.partitionBy()
    running = Window.orderBy("band_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = labels.join(F.broadcast(counts), "band_order", "left").withColumn("loans", F.coalesce(F.col("loans"), F.lit(0)).cast("bigint"))
    return out.select(
        "band_order",
        "band",
        "min_days",
        "max_days",
        "loans",
        F.try_divide(F.col("loans").cast("double"), F.sum("loans").over(everything).cast("double")).alias("share"),
        F.try_divide(F.sum("loans").over(running).cast("double"), F.sum("loans").over(everything).cast("double")).alias("cumulative_share"),
    )
