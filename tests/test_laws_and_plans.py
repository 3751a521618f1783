"""Laws the reports obey on real-shaped data, and the shape of their plans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.operators import cleaning as C
from loanlens.operators import profile as P
from loanlens.operators.aggregates import group_totals
from loanlens.plans import cleaning as PC
from loanlens.plans import distribution, raw_files, scorecards, totals
from loanlens.sources.tables import LoanTables
from tests.builders import loan, small_loans
from tests.oracle import assert_same_rows

# Made-up code lookups with one industry.
LOOKUPS = {
    "sector_codes": [(54, "Professional")],
    "industry_group_codes": [(5411, "Legal")],
    "industry_codes": [(541110, "Lawyers")],
}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_clean_and_rejected_rows_are_exactly_the_raw_rows(spark, odd_dir):
    t = LoanTables(spark, odd_dir)
    raw = t.small_loans()
    clean = C.clean_loans(raw, *t.code_lookups()).select(*raw.columns)
    rejects = C.rejected_loans(C.classify_loans(raw, *t.code_lookups())).drop("reject_reason")
    # The cleaned rows carry the filled flag, so all rows are compared filled.
    filled = {"NonProfit": "N"}
    assert_same_rows(clean.unionByName(rejects).fillna(filled), raw.fillna(filled).toArrow(), rel=0.0, abs_tol=0.0)
    funnel = {r.stage: r for r in PC.cleaning_funnel(spark, odd_dir).collect()}
    assert sum(r.rows_lost for r in funnel.values()) == funnel["raw"].rows_kept - funnel["final_null_drop"].rows_kept
    assert funnel["final_null_drop"].rows_kept == clean.count()


def test_only_rows_that_may_repeat_are_grouped_whole(spark):
    rows = P.repeated_rows(small_loans(spark, [loan(), loan(), loan(city="Once")]))
    assert "LeftSemi" in plan_text(rows) and [r.copies for r in rows.collect()] == [2]


def test_shares_sum_to_one_and_index_averages_to_par(spark, odd_dir):
    lenders = totals.lender_totals(spark, odd_dir).agg(F.sum("Percent_of_Loans")).first()[0]
    assert lenders == pytest.approx(1.0)
    np_split = totals.nonprofit_split(spark, odd_dir).agg(F.sum("Percent_of_Loans"), F.sum("Percent_of_Loans_D")).first()
    assert np_split[0] == pytest.approx(1.0) and np_split[1] == pytest.approx(1.0)
    card = scorecards.state_scorecard_frame(spark, odd_dir)
    weighted = card.agg(F.sum(F.col("P_State_vs_Natl") * F.col("Loan_Count")) / F.sum("Loan_Count")).first()[0]
    assert weighted == pytest.approx(1.0)
    coverage = totals.top_business_types_coverage(spark, odd_dir).orderBy(F.desc("rank")).first()
    assert coverage.cumulative_share == pytest.approx(1.0)


def test_histogram_counts_add_up_to_the_values_used(spark, odd_dir):
    hist = raw_files.loan_amount_histogram(spark, odd_dir).agg(F.sum("loan_count")).first()[0]
    used = LoanTables(spark, odd_dir).small_loans().where(F.col("LoanAmount").isNotNull() & ~F.isnan("LoanAmount")).count()
    assert hist == used
    per_state = totals.state_amount_histograms(spark, odd_dir).groupBy("State").agg(F.sum("loan_count").alias("n"))
    state_loans = totals.state_totals(spark, odd_dir).select("State", F.col("Loan_Count").alias("n"))
    assert_same_rows(per_state, state_loans.toArrow())


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = scorecards.state_scorecard_frame(spark, odd_dir).toArrow()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        many = scorecards.state_scorecard_frame(spark, odd_dir)
        assert_same_rows(many, one, rel=0.0, abs_tol=0.0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_labelling_is_one_broadcast_join_without_python(spark, odd_dir):
    t = LoanTables(spark, odd_dir)
    plan = plan_text(group_totals(C.clean_loans(t.small_loans(), *t.code_lookups()), ["State"]))
    tree = plan.split("\n\n")[0]
    # Two joins resolve the small hierarchy; the fact table meets it once.
    assert tree.count("BroadcastHashJoin") == 3
    assert plan.count("small_loans.parquet]") == 1
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    assert "partial_count" in plan or "partial_sum" in plan


def test_cleaning_and_reports_see_files_added_to_the_input(spark, tmp_path):
    folder = str(tmp_path)
    for name, rows in LOOKUPS.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")

    def add(n):
        rows = spark.createDataFrame([loan(amount=100.25)] * n, schemas.SMALL_LOANS)
        rows.write.mode("append").parquet(f"{folder}/small_loans.parquet")

    add(2)
    assert PC.clean_loans(spark, folder).count() == 2
    add(3)
    assert PC.clean_loans(spark, folder).count() == 5
    assert [r.Loan_Count for r in totals.state_totals(spark, folder).collect()] == [5]


def test_writing_the_cleaned_table_moves_no_loan_rows(spark, odd_dir):
    t = LoanTables(spark, odd_dir)
    tree = plan_text(C.clean_loans(t.small_loans(), *t.code_lookups())).split("\n\n")[0]
    assert "Exchange hashpartitioning" not in tree and "RoundRobin" not in tree


def test_raw_scans_read_only_the_columns_they_need(spark, odd_dir):
    plan = plan_text(raw_files.amount_jobs_density(spark, odd_dir))
    assert "ReadSchema: struct<LoanAmount:double,JobsRetained:int>" in plan
    assert "IsNotNull(JobsRetained)" in plan


def test_lender_concentration_uses_no_window(spark, odd_dir):
    plan = plan_text(totals.lender_concentration(spark, odd_dir))
    assert "Window" not in plan


@pytest.mark.parametrize(
    "job",
    [
        scorecards.top_bottom_industries,
        scorecards.top_bottom_industry_groups,
        distribution.state_tail_probabilities,
        distribution.state_metric_density,
        distribution.jobs_per_dollar_outliers,
    ],
)
def test_reports_on_scorecards_scan_the_loans_once(spark, odd_dir, job):
    plan = plan_text(job(spark, odd_dir))
    assert plan.count("small_loans.parquet]") == 1


def test_global_histogram_scans_the_raw_file_once_after_its_range(spark, odd_dir):
    plan = plan_text(raw_files.loan_amount_histogram(spark, odd_dir))
    # The range was computed and written before; the plan reads the raw file once.
    assert plan.count("small_loans.parquet]") == 1
