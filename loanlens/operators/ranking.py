"""Sorting, top-k and cumulative coverage.

Top-k is ``orderBy(...).limit(k)``, which Spark runs as a distributed
take-ordered (each task keeps its own k best rows); ranks are numbered
only on those k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.aggregates import running_sum


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must break ties), ranked 1..k."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def ranked(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """All rows of a grouped table numbered 1..n in ``order``."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_bottom(card: DataFrame, key: str, metric: str, k: int = 10, extra: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` highest and ``k`` lowest groups by ``metric``, ties by key ascending.

    Rows with a null metric are left out; a group may appear at both ends.
    ``card`` is a grouped table (one row per group): both ends are ranked
    with windows over its rows in one pass, so the fact table under it is
    read once.
    """
    scored = card.where(F.col(metric).isNotNull())
    top_rank = F.row_number().over(Window.orderBy(F.col(metric).desc(), F.col(key).asc()))
    bottom_rank = F.row_number().over(Window.orderBy(F.col(metric).asc(), F.col(key).asc()))
    ranked_both = scored.select(key, metric, *extra, top_rank.alias("_top"), bottom_rank.alias("_bottom")).where(
        (F.col("_top") <= k) | (F.col("_bottom") <= k)
    )
    ends = F.array(
        F.struct(F.lit("top").alias("end"), F.col("_top").alias("rank")),
        F.struct(F.lit("bottom").alias("end"), F.col("_bottom").alias("rank")),
    )
    exploded = ranked_both.select("*", F.explode(ends).alias("_e")).where(F.col("_e.rank") <= k)
    return exploded.select(F.col("_e.end").alias("end"), F.col("_e.rank").cast("int").alias("rank"), key, metric, *extra)


def sort_groups(df: DataFrame, by: list[str], ascending: bool = True, position_col: str = "position") -> DataFrame:
    """A grouped table in the order of ``by`` (all columns break ties), with
    its position exposed as a column so that the order survives any sink."""
    ordered = [F.col(c).asc() if ascending else F.col(c).desc() for c in by]
    ties = [F.col(c).asc() for c in df.columns if c not in by]
    return ranked(df, ordered + ties, position_col)


def cumulative_coverage(df: DataFrame, key: str, count_col: str, share_col: str) -> DataFrame:
    """Every group ranked by ``count_col`` descending (ties by key), with the
    running sum of its share."""
    order = [F.col(count_col).desc(), F.col(key).asc()]
    out = ranked(df, order)
    return out.select(
        F.col("rank").cast("int").alias("rank"),
        key,
        share_col,
        running_sum(share_col, order).alias("cumulative_share"),
    )


def preview(df: DataFrame, n: int = 5, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, nulls first."""
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    return top_k(df, order, n, rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))
