"""Comparisons of states, the ordered summary report, and merged place files."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.operators.aggregates import group_totals
from loanlens.plans import comparisons, distribution, totals
from loanlens.sources.place_files import merge_place_files, write_place_files
from tests.builders import loan, small_loans
from tests.oracle import assert_same_rows, duck_connection


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small_dir"])
def test_comparisons_equal_their_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    for job, sql in (
        (comparisons.sector_state_scorecard, comparisons.SECTOR_STATE_SCORECARD_SQL),
        (comparisons.state_per_capita_report, comparisons.STATE_PER_CAPITA_REPORT_SQL),
        (comparisons.state_industry_mix_index, comparisons.STATE_INDUSTRY_MIX_INDEX_SQL),
    ):
        assert_same_rows(job(spark, data_dir), duck_connection(data_dir).sql(sql).to_arrow_table())
    assert_same_rows(comparisons.summary_report(spark, data_dir).drop("short_label"), duck_connection(data_dir).sql(comparisons.summary_report_sql()).to_arrow_table())


def test_short_sector_labels_stay_apart(spark, sf_small_dir):
    rows = comparisons.summary_report(spark, sf_small_dir).where("summary = 'NAICS_Sector'").collect()
    assert len({r.short_label for r in rows}) == len(rows)
    assert all(len(r.short_label) <= len(r.group_value) for r in rows)


def test_place_files_keep_every_value(spark, tmp_path):
    # Made-up values that are hard to carry through text files.
    hard = ["", None, ' "x", y\\', "a\nb", "a\r\nb", " 01 ", "\\", '"', "é,", "NaN", "null", "\\N"]
    rows = [loan(lender=t, city=t, state=s, amount=a) for t, s, a in zip(hard, ["AA", None, "B/B"] * 4, [0.1, float("nan"), None] * 4, strict=True)]
    loans = small_loans(spark, rows + rows[:3])
    mark = write_place_files(loans, str(tmp_path / "places"))
    assert_same_rows(merge_place_files(spark, str(tmp_path / "places"), null_mark=mark), loans.toArrow(), rel=0.0, abs_tol=0.0)


def test_place_files_are_written_without_sorting_by_place(spark, tmp_path, monkeypatch):
    write, seen = DataFrameWriter.csv, []

    def watched(self, path):
        seen.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        write(self, path)

    monkeypatch.setattr(DataFrameWriter, "csv", watched)
    write_place_files(small_loans(spark, [loan(), loan(state=None)]), str(tmp_path / "places"))
    assert len(seen) == 1 and seen[0] >= 60


def test_place_file_with_other_columns_is_refused(spark, tmp_path):
    small_loans(spark, [loan()]).select("City", "LoanAmount", *schemas.SMALL_LOANS.fieldNames()[2:]).write.option("header", True).csv(str(tmp_path / "places"))
    with pytest.raises(Exception, match="(?i)header"):
        merge_place_files(spark, str(tmp_path / "places"))


def test_sums_beyond_64_bit_cents_are_exact(spark):
    # Each made-up amount is the largest whose cents a double still holds.
    many = spark.range(2000).select(F.lit(9e13 + 0.25).alias("LoanAmount"), F.lit("AA").alias("State"), F.lit(1).alias("JobsRetained"))
    row = group_totals(many, ["State"], keep_exact=True).first()
    assert int(row["_amount_exact"]) == 2000 * 9_000_000_000_000_025
    assert row["Loan_Amount"] == pytest.approx(1.8e11)


def test_empty_input_keeps_the_promised_rows(spark, sf_small_dir, tmp_path):
    for name, schema in schemas.TABLES.items():
        table = spark.read.schema(schema).parquet(f"{sf_small_dir}/{name}.parquet")
        (table.limit(0) if name.endswith("_loans") else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {r.distinct_values for r in totals.distinct_counts(spark, str(tmp_path)).collect()} == {0}
    assert totals.distinct_counts(spark, str(tmp_path)).count() == len(totals.DISTINCT_COLUMNS)
    assert {(r.metric, r.n) for r in distribution.state_metric_normal_fit(spark, str(tmp_path)).collect()} == {(m, 0) for m in distribution.STATE_METRICS}
