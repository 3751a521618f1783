"""Jobs give the same results over the published CSV form of the tables."""

from __future__ import annotations

import os

import pytest

from loanlens import schemas
from loanlens.plans import cleaning, raw_files, scorecards, totals
from loanlens.sources.tables import INPUT_FORMAT, LoanTables
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def csv_dir(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("csv-tables"))
    tables = LoanTables(spark, odd_dir)
    for name in schemas.TABLES:
        (
            tables.read(name)
            .coalesce(2)
            .write.option("header", True)
            .option("dateFormat", "yyyy-MM-dd")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(folder, f"{name}.csv"))
        )
    return folder


@pytest.mark.parametrize(
    "job",
    [
        raw_files.table_shape,
        raw_files.repeated_loan_rows,
        cleaning.cleaning_funnel,
        totals.state_totals,
        totals.lender_concentration,
        scorecards.industry_scorecard,
    ],
)
def test_csv_tables_give_the_parquet_results(spark, odd_dir, csv_dir, job):
    expected = job(spark, odd_dir).toArrow()
    spark.conf.set(INPUT_FORMAT, "csv")
    try:
        assert_same_rows(job(spark, csv_dir), expected)
    finally:
        spark.conf.set(INPUT_FORMAT, "parquet")


def test_csv_stream_gives_the_cleaned_table(spark, odd_dir, csv_dir):
    from loanlens.streaming import jobs as S

    expected = cleaning.clean_loans(spark, odd_dir).toArrow()
    spark.conf.set(INPUT_FORMAT, "csv")
    try:
        assert_same_rows(S.streaming_clean_loans(spark, csv_dir), expected)
    finally:
        spark.conf.set(INPUT_FORMAT, "parquet")
