"""Industry-code prefixes.

The hierarchy levels are the leading digits of the six-digit code: two for
the sector, four for the industry group. The digits are taken from the
code's decimal text, so a truncated five-digit code keeps its leading
digits (54111 -> 54 and 5411), unlike integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_prefix(code: Column | str, digits: int) -> Column:
    """Integer of the first ``digits`` characters of ``code`` in decimal; null for null."""
    c = F.col(code) if isinstance(code, str) else code
    return F.substring(c.cast("string"), 1, digits).try_cast("int")


def sector_prefix(code: Column | str) -> Column:
    return code_prefix(code, 2)


def industry_group_prefix(code: Column | str) -> Column:
    return code_prefix(code, 4)
