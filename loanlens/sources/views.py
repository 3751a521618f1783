"""Named views: query a DataFrame in SQL under a name of your choice."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``query`` over it.

    The view is only a name for the DataFrame's plan, so the query is
    optimized together with it (filters and column pruning reach the scan).
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)
