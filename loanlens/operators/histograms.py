"""Equal-width histograms and grid counts: the data of histogram and scatter charts.

Bins are computed with built-in expressions; the value ranges they need are
small aggregates, computed once (written to the shared folder) and
broadcast when their row count is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.dimensions import materialize, materialize_bounded


def _bin_of(x: Column, lo: Column, w: Column, bins: int) -> Column:
    """Bin index of ``x``: bin b holds [lo + b*w, lo + (b+1)*w), the last bin also
    its upper edge. The first guess from the division is corrected against
    the edges as computed, so a value never lands outside its printed bin."""
    last = F.lit(bins - 1)
    guess = F.least(F.greatest(F.floor((x - lo) / w), F.lit(0)), last)
    low_edge = lo + guess * w
    high_edge = lo + (guess + 1) * w
    fixed = F.when(x < low_edge, guess - 1).when((x >= high_edge) & (guess < last), guess + 1).otherwise(guess)
    return F.least(F.greatest(fixed, F.lit(0)), last).cast("int")


def _range_columns(stats: DataFrame, bins: int) -> DataFrame:
    same = F.col("_hi") == F.col("_lo")
    lo = F.when(same, F.col("_lo") - F.lit(0.5)).otherwise(F.col("_lo"))
    hi = F.when(same, F.col("_hi") + F.lit(0.5)).otherwise(F.col("_hi"))
    keep = [c for c in stats.columns if c not in ("_lo", "_hi")]
    return stats.select(*keep, lo.alias("_lo"), ((hi - lo) / F.lit(float(bins))).alias("_w"))


def equal_width_histogram(df: DataFrame, value: str, bins: int = 10, group_cols: list[str] | None = None) -> DataFrame:
    """Equal-width histogram of ``value`` from its minimum to its maximum.

    Null and NaN values are left out. With ``group_cols`` each group gets
    its own range. Empty bins appear with count 0; a constant column is
    widened by 0.5 each way. Two passes over the data: the ranges (a small
    aggregate, written once and broadcast when small), then the counts.
    """
    group_cols = group_cols or []
    vals = df.select(*group_cols, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    stats = _range_columns(vals.groupBy(*group_cols).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi")), bins)
    if group_cols:
        ranges = materialize_bounded(stats, "histogram_ranges")
        binned = vals.join(ranges, group_cols, "inner")
    else:
        # A global range is one row: computed once, then read as a scalar.
        ranges = materialize(stats, "histogram_range")
        rng = ranges.select(F.struct("_lo", "_w").alias("r")).scalar()
        binned = vals.withColumn("_r", rng).select("_x", "_r._lo", "_r._w")
    counts = binned.groupBy(*group_cols, _bin_of(F.col("_x"), F.col("_lo"), F.col("_w"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("loan_count")
    )
    ranges_all = ranges.select(*group_cols, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = ranges_all.join(counts, [*group_cols, "bin"], "left")
    return out.select(
        *group_cols,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_low"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_high"),
        F.coalesce(F.col("loan_count"), F.lit(0)).cast("bigint").alias("loan_count"),
    )


def grid_density(df: DataFrame, x: str, y: str, x_width: float, y_width: int) -> DataFrame:
    """Rows counted per cell of an ``x`` by ``y`` grid (the scatter of x against y at scale)."""
    xc, yc = F.col(x).cast("double"), F.col(y)
    present = df.where(xc.isNotNull() & ~F.isnan(xc) & yc.isNotNull())
    cells = present.groupBy(
        F.floor(xc / F.lit(float(x_width))).alias("amount_cell"), F.floor(yc / F.lit(float(y_width))).alias("jobs_cell")
    ).agg(F.count(F.lit(1)).alias("loan_count"))
    return cells.select(
        F.col("amount_cell").cast("bigint").alias("amount_cell"),
        F.col("jobs_cell").cast("bigint").alias("jobs_cell"),
        (F.col("amount_cell") * F.lit(float(x_width))).alias("amount_low"),
        (F.col("jobs_cell") * F.lit(int(y_width))).cast("bigint").alias("jobs_low"),
        "loan_count",
    )
