"""Column helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character untouched.

    ``lower`` does just that on pure ASCII text and is several times faster
    than ``translate``, which the other texts need.
    """
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def without_rows(df: DataFrame, found: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``df`` without the rows listed in ``found`` (columns ``row_id``, ``text_hash``).

    Rows are matched by id and text hash, nulls included, so tables with
    missing or repeated ids lose only the rows that were meant.
    """
    return df.join(
        found.select(F.col("row_id").alias("__row_id"), F.col("text_hash").alias("__text_hash")),
        df[id_column].eqNullSafe(F.col("__row_id")) & (F.xxhash64(df[text_column]) == F.col("__text_hash")),
        "left_anti",
    )
