"""Reading the published comma-separated loan and lookup files.

The programme publishes one CSV file per place; read them all in one scan by
passing every path (or a glob). Each file's header line is consumed as a
header, so stacking files never leaves header lines in the data. Lines end
in CRLF or LF, labels containing commas are quoted, and the last line may
lack a newline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanlens import schemas


# How the published files are written; batch and streaming readers share it.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = None,
    infer: bool = False,
) -> DataFrame:
    """Read one or more CSV files with a header line, under ``schema``.

    Without a schema the column types are inferred only when ``infer`` is
    true (an extra pass over the files); otherwise every column is text.
    Columns are matched to the schema by position, as in the files.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def read_small_loans_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The published small-loan files, stacked, under the declared 14-column schema."""
    return read_csv(spark, paths, schemas.SMALL_LOANS)


def read_large_loans_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The published large-loan file(s) under the declared 16-column schema."""
    return read_csv(spark, paths, schemas.LARGE_LOANS)


def read_lookup_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A code lookup or business-count table, by table name (see ``schemas.TABLES``)."""
    return read_csv(spark, path, schemas.TABLES[table])
