"""Every named job of the library, by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import borrowers, cleaning, comparisons, distribution, lenders, patterns, raw_files, scorecards, sizes, totals
from loanlens.streaming import feed
from loanlens.streaming import jobs as streaming

_MODULES = [raw_files, cleaning, totals, scorecards, comparisons, borrowers, distribution, sizes, lenders, patterns, feed]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Name -> job(spark, data_dir) for every public job of the plan modules."""
    found: dict[str, Callable] = {}
    for module in _MODULES:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    for name in ("streaming_clean_loans", "streaming_state_totals", "streaming_daily_approvals"):
        found[name] = getattr(streaming, name)
    return found
