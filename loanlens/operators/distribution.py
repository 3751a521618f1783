"""Normal fits over group metrics, and the reports derived from them.

A metric is fitted with the unweighted mean and the sample standard
deviation (divisor n - 1) over the groups with a value. Quantile bounds
are ``mean +/- z * stddev``; the 95% band is rounded to 2 places before the
strict outlier comparison, and the outlier itself stays in the fit.

Group metrics are first reshaped into long form ``(key, metric, value)``;
a fit is attached to the rows of its metric with windows partitioned by
metric, over grouped rows only (one per group and metric).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.normal import Z_0_975, Z_0_999, normal_density, upper_tail_percent
from loanlens.functions.numeric import round_half_even


def long_metrics(df: DataFrame, key: str, metrics: list[str]) -> DataFrame:
    """``(key, metric, value)`` rows, one per input row and metric."""
    pairs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    return df.select(key, F.explode(F.array(*pairs)).alias("mv")).select(key, "mv.metric", "mv.value")


def _quantile(z: float) -> Column:
    return F.when(F.col("stddev").isNotNull(), F.col("mean") + F.lit(z) * F.col("stddev"))


def _band(digits: int | None) -> tuple[Column, Column]:
    low95, high95 = _quantile(-Z_0_975), _quantile(Z_0_975)
    if digits is not None:
        low95, high95 = round_half_even(low95, digits), round_half_even(high95, digits)
    return low95.alias("low95"), high95.alias("high95")


def normal_fit(long_df: DataFrame, digits: int | None = 2, metrics: list[str] | None = None) -> DataFrame:
    """Per metric: n, mean, stddev, unrounded 0.001/0.999 quantiles, rounded 95% band.

    Each of ``metrics`` gets a row even when it has no value (n is 0).
    """
    rows = long_df.select("metric", "value")
    if metrics:
        none = F.lit(None).cast("double").alias("value")
        rows = rows.union(long_df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in metrics])), none))
    fit = rows.groupBy("metric").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev")
    )
    return fit.select(
        "metric", "n", "mean", "stddev", _quantile(-Z_0_999).alias("q001"), _quantile(Z_0_999).alias("q999"), *_band(digits)
    )


def with_fit(long_df: DataFrame, digits: int | None = 2) -> DataFrame:
    """Attach each metric's fit (mean, stddev, rounded 95% band) to its rows.

    Windows partitioned by metric over the grouped rows, so the rows are
    computed once and never joined with themselves.
    """
    by_metric = Window.partitionBy("metric")
    out = long_df.select(
        "*", F.avg("value").over(by_metric).alias("mean"), F.stddev_samp("value").over(by_metric).alias("stddev")
    )
    return out.select("*", *_band(digits))


def _valid_sd() -> Column:
    return F.col("stddev").isNotNull() & (F.col("stddev") != F.lit(0.0))


def z_score() -> Column:
    return F.when(_valid_sd() & F.col("value").isNotNull(), (F.col("value") - F.col("mean")) / F.col("stddev"))


def metric_density(long_df: DataFrame, key: str) -> DataFrame:
    """Fitted density at each observed value."""
    joined = with_fit(long_df)
    dens = F.when(F.col("value").isNotNull(), normal_density("value", "mean", "stddev"))
    return joined.select(key, "metric", "value", dens.alias("density"))


def tail_probabilities(long_df: DataFrame, key: str) -> DataFrame:
    """z-score and upper-tail chance in percent of each observed value."""
    joined = with_fit(long_df).withColumn("z", z_score())
    return joined.select(key, "metric", "value", "z", upper_tail_percent("z").alias("upper_tail_pct"))


def normal_curve(fit: DataFrame, samples: int = 1000) -> DataFrame:
    """The fitted density on an even grid from q001 to q999 (ends included),
    flagging points strictly outside the rounded 95% band."""
    valid = fit.where(_valid_sd())
    pts = valid.select("*", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("point"))
    x = F.col("q001") + F.col("point").cast("double") * (F.col("q999") - F.col("q001")) / F.lit(float(samples - 1))
    pts = pts.withColumn("x", x)
    return pts.select(
        "metric",
        F.col("point").cast("int").alias("point"),
        "x",
        normal_density("x", "mean", "stddev").alias("density"),
        ((F.col("x") < F.col("low95")) | (F.col("x") > F.col("high95"))).alias("in_tail"),
    )


def normal_outliers(df: DataFrame, key: str, metric: str, digits: int | None = 2) -> DataFrame:
    """Groups whose ``metric`` lies strictly outside the fitted 95% band."""
    joined = with_fit(long_metrics(df, key, [metric]), digits).where(_valid_sd() & F.col("value").isNotNull())
    side = F.when(F.col("value") < F.col("low95"), F.lit("low")).when(F.col("value") > F.col("high95"), F.lit("high"))
    out = joined.withColumn("side", side).where(F.col("side").isNotNull()).withColumn("z_score", z_score())
    return out.select(
        key,
        "value",
        "mean",
        "stddev",
        F.col("low95").alias("low_bound"),
        F.col("high95").alias("high_bound"),
        "side",
        "z_score",
        upper_tail_percent("z_score").alias("upper_tail_pct"),
    )

