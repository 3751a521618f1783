"""Loan files published as CSV, one folder per place: writing and merging them.

Every value survives: text is quoted where needed, quotes are doubled, and a mark
stands for null, so that empty text stays empty. Text equal to the mark would be read as
null, so :func:`write_place_files` draws a new random one each time and returns it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.sources.csv import CSV_OPTIONS
from loanlens.sources.store import TableStore, files_kept_open

DEFAULT_MARK = "\u0001"
# Rows of one file at most: a file with line breaks in its text is read by one task.
FILE_ROWS = 1_000_000
# Places whose files a task writes side by side; there are under 60 in the programme.
OPEN_PLACES = 200


def _options(null_mark: str) -> dict:
    return CSV_OPTIONS | {"nullValue": null_mark}


def write_place_files(loans: DataFrame, folder: str) -> str:
    """Write ``loans`` as CSV files with a header line into a new ``folder``, apart for
    each state. Returns the mark that stands for null in them."""
    null_mark = uuid.uuid4().hex
    placed = loans.select("*", F.col("State").alias("place"))
    writer = placed.write.options(**_options(null_mark)).option("maxRecordsPerFile", FILE_ROWS).partitionBy("place")
    with files_kept_open(loans.sparkSession, OPEN_PLACES):
        writer.mode("errorifexists").csv(folder)
    return null_mark


def merge_place_files(spark: SparkSession, folder: str, store: TableStore | None = None, null_mark: str = DEFAULT_MARK) -> DataFrame:
    """Merge the CSV files below ``folder`` into one written raw loan table.

    Each file's header is checked against the 14 columns; a file with other
    columns, or in another order, fails the job. ``null_mark`` is what stands for null.
    """
    files = (
        spark.read.options(**_options(null_mark))
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("recursiveFileLookup", True)
        .schema(schemas.SMALL_LOANS)
        .csv(folder)
    )
    return (store or TableStore(spark)).write(files, "merged_loans")
