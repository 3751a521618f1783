"""Confidence limits of ratios by resampling.

Every group's rows are dealt at random into at most ``PARTS`` parts, whose sums
are what is resampled. A group of fewer rows than that has one row per part, so
its rows themselves are drawn. Sums of a random part spread just as much as its
rows make them, so larger groups get the same limits at a bounded cost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 4096
RESAMPLES = 2000
# Resamples drawn at a time, which bounds a task's memory.
AT_ONCE = 100


def _resampled(sums: np.ndarray, seed: int) -> np.ndarray:
    """Sums of the columns over ``RESAMPLES`` draws of as many rows as there are."""
    rng = np.random.default_rng(seed)
    n = len(sums)
    totals = []
    for _ in range(RESAMPLES // AT_ONCE):
        drawn = rng.integers(0, n, (AT_ONCE, n)) + np.arange(AT_ONCE)[:, None] * n
        times = np.bincount(drawn.ravel(), minlength=AT_ONCE * n).reshape(AT_ONCE, n)
        totals.append(times @ sums)
    return np.concatenate(totals)


def ratio_limits(df: DataFrame, group: str, sizes: DataFrame, ratios: dict[str, tuple[str, str]]) -> DataFrame:
    """95% limits (``low``, ``high``) of each ratio of sums, per ``group`` and ``metric``.

    ``ratios`` maps a metric to the columns of its numerator and divisor; ``sizes``
    has the rows ``loans`` of each group. Null limits mean that a divisor was 0.
    """
    columns = sorted({c for pair in ratios.values() for c in pair})
    row = F.monotonically_increasing_id()
    part = F.when(F.col("loans") <= PARTS, F.col("_row")).otherwise(F.pmod(F.xxhash64("_row"), F.lit(PARTS)))
    parts = (
        df.select(group, *columns, row.alias("_row"))
        .join(F.broadcast(sizes.select(group, "loans")), group)
        .groupBy(group, part.alias("_part"))
        .agg(*[F.sum(c).cast("double").alias(c) for c in columns])
    )

    def limits(rows: pd.DataFrame) -> pd.DataFrame:
        name = rows[group].iloc[0]
        rows = rows.sort_values([*columns, "_part"])
        totals = dict(zip(columns, _resampled(rows[columns].to_numpy(), len(rows)).T))
        found = []
        for metric, (top, bottom) in ratios.items():
            usable = totals[bottom] != 0
            values = totals[top][usable] / totals[bottom][usable]
            low, high = np.quantile(values, [0.025, 0.975]) if len(values) else (None, None)
            found.append((name, metric, low, high))
        return pd.DataFrame(found, columns=[group, "metric", "low", "high"])

    return parts.groupBy(group).applyInPandas(limits, f"{group} string, metric string, low double, high double")
