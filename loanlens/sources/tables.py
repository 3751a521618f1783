"""Access to the tables of one data folder under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanlens import schemas
from loanlens.sources.csv import read_csv


# Session setting naming the format of the input tables: "parquet" (the
# default; <name>.parquet) or "csv" (<name>.csv: one file, a folder of part
# files or a glob, each part with a header line, as published).
INPUT_FORMAT = "loanlens.inputFormat"


class LoanTables:
    """The loan files and lookups of one folder of tables.

    Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
    part files), or ``<data_dir>/<name>.csv`` when the session setting
    ``loanlens.inputFormat`` is ``csv``. Reads are lazy and apply the
    declared schema, so Catalyst prunes columns and pushes filters into the
    scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str, input_format: str | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.input_format = (input_format or spark.conf.get(INPUT_FORMAT, "parquet")).lower()
        if self.input_format not in ("parquet", "csv"):
            raise ValueError(f"unknown input format {self.input_format!r}")

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.{self.input_format}")

    def read(self, name: str) -> DataFrame:
        schema = schemas.TABLES[name]
        if self.input_format == "csv":
            return read_csv(self.spark, self.path(name), schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    # Convenience accessors, one per table.
    def small_loans(self) -> DataFrame:
        return self.read("small_loans")

    def large_loans(self) -> DataFrame:
        return self.read("large_loans")

    def sector_codes(self) -> DataFrame:
        return self.read("sector_codes")

    def industry_group_codes(self) -> DataFrame:
        return self.read("industry_group_codes")

    def industry_codes(self) -> DataFrame:
        return self.read("industry_codes")

    def state_business_counts(self) -> DataFrame:
        return self.read("state_business_counts")

    def sector_business_counts(self) -> DataFrame:
        return self.read("sector_business_counts")

    def industry_group_business_counts(self) -> DataFrame:
        return self.read("industry_group_business_counts")

    def industry_business_counts(self) -> DataFrame:
        return self.read("industry_business_counts")

    def code_lookups(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Sector, industry-group and industry code lookups, in that order."""
        return self.sector_codes(), self.industry_group_codes(), self.industry_codes()
