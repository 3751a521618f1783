"""Join-strategy helpers for small dimension tables.

A broadcast hash join avoids shuffling the fact table, but is only safe for
a side whose size is known. These helpers broadcast a side only after
checking its row count against a limit, and otherwise leave the join to the
planner (a shuffled join, with adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.sources.store import TableStore

# Rows up to which a dimension is broadcast. A lookup row is well under
# 200 bytes, so the broadcast table stays below about 40 MB.
MAX_BROADCAST_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (counts at most ``max_rows + 1``).

    Meant for tables read from small files (lookups), whose count is cheap.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df``.

    For a derived table use :func:`materialize_bounded`.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute a small derived table once: write it to the shared folder and
    return the written table (one pass, and its lineage is cut)."""
    store = TableStore(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(store.save(df, name))


def materialize_bounded(df: DataFrame, name: str, max_rows: int = MAX_BROADCAST_ROWS, with_flag: bool = False):
    """Write a derived table to the shared folder, then broadcast it if small.

    Used for per-group statistics that are joined back to the fact table:
    they are computed once, their lineage is cut, and the row count of the
    written table decides the join strategy. ``with_flag`` also returns
    whether it was small enough to broadcast.
    """
    written = materialize(df, name)
    n = written.limit(max_rows + 1).count()
    out = F.broadcast(written) if n <= max_rows else written
    return (out, n <= max_rows) if with_flag else out
