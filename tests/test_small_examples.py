"""Reports over a few made-up loans, with their rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from loanlens import schemas
from loanlens.plans import cleaning, raw_files, scorecards, totals
from tests.builders import loan

FIRST, LATER = dt.date(2020, 4, 10), dt.date(2020, 4, 12)
HIGH, LOW = "d $350,000-1 million", "e $150,000-350,000"

# ZZ has no business count; the last loan is incomplete.
SMALL = [
    loan(1000.0, state="AA", code=541110, jobs=2, day=FIRST),
    loan(3000.0, state="AA", code=541110, jobs=4, day=LATER, lender="LENDER ONE", business_type="Trust", gender="Male Owned"),
    loan(2000.0, state="BB", code=611110, jobs=5, day=FIRST),
    loan(6000.0, state="ZZ", code=611110, jobs=1, day=LATER, lender="Two"),
    loan(500.0, state="AA", city=None),
]
# The last loan has no name.
LARGE = [
    (HIGH, "Able", "1 Main", *loan(state="AA", code=541110, jobs=10)[1:]),
    (LOW, "Baker", "2 Main", *loan(state="AA", code=541110, jobs=20)[1:]),
    (LOW, "Cook", "3 Main", *loan(state="BB", code=611110, jobs=5)[1:]),
    (LOW, None, "4 Main", *loan(state="AA", code=541110, jobs=7)[1:]),
]
TABLES = {
    "small_loans": SMALL,
    "large_loans": LARGE,
    "sector_codes": [(54, "Professional"), (61, "Teaching"), (62, "Care")],
    "industry_group_codes": [(5411, "Legal"), (6111, "Schools")],
    "industry_codes": [(541110, "Lawyers"), (611110, "Primary schools"), (621110, "Surgeons")],
    "state_business_counts": [("AA", 10), ("BB", 20)],
    "sector_business_counts": [("Professional", 10), ("Teaching", 20)],
    "industry_group_business_counts": [("Legal", 10), ("Schools", 15)],
    "industry_business_counts": [("Lawyers", 10), ("Primary schools", 15)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("loans"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


# Job, columns looked at (all where empty), and the expected rows.
EXPECTED = [
    (cleaning.denominator_misses, "", [("state", "ZZ", 1, 6000.0)]),
    (cleaning.unused_codes, "", [("industry", 621110, "Surgeons"), ("sector", 62, "Care")]),
    (cleaning.business_count_rollup_check, "", [("Professional", 10, 10, 0), ("Teaching", 20, 15, 5)]),
    # Surgeons have no industry group.
    (
        cleaning.industry_hierarchy,
        "",
        [(541110, "Lawyers", 5411, "Legal", 54, "Professional"), (611110, "Primary schools", 6111, "Schools", 61, "Teaching")],
    ),
    (
        cleaning.large_loans_by_sector_and_range,
        "NAICS_Sector LoanRange loan_count jobs_retained share_of_sector",
        [("Professional", HIGH, 1, 10, 0.5), ("Professional", LOW, 1, 20, 0.5), ("Teaching", LOW, 1, 5, 1.0)],
    ),
    (cleaning.loans_in_scope_states, "State LoanAmount NonProfit", [("AA", 1000.0, "N"), ("AA", 3000.0, "N"), ("BB", 2000.0, "N")]),
    (
        cleaning.clean_large_loans,
        "BusinessName NonProfit NAICS_Sector NAICS_Industry",
        [("Able", "N", "Professional", "Lawyers"), ("Baker", "N", "Professional", "Lawyers"), ("Cook", "N", "Teaching", "Primary schools")],
    ),
    (
        raw_files.large_loans_by_range_and_state,
        "State LoanRange Adj_Loan_Range loan_count jobs_retained",
        [("AA", HIGH, "$350,000-1 million", 1, 10), ("AA", LOW, "$150,000-350,000", 2, 27), ("BB", LOW, "$150,000-350,000", 1, 5)],
    ),
    # Only states with a business count are listed.
    (raw_files.combined_state_loan_counts, "", [("AA", 3, 3, 6, 0.5), ("BB", 1, 1, 2, 0.5)]),
    (totals.unanswered_rates, "", [("Gender", 3, 4, 75.0), ("RaceEthnicity", 4, 4, 100.0), ("Veteran", 4, 4, 100.0)]),
    (totals.approvals_by_date, "", [(FIRST, 2, 0.003, 0.007, 2, 0.003), (LATER, 2, 0.009, 0.005, 4, 0.012)]),
    (
        totals.state_daily_approvals,
        "",
        [
            ("AA", FIRST, 1, 0.001, 0.002, 1, 0.5),
            ("AA", LATER, 1, 0.003, 0.004, 2, 1.0),
            ("BB", FIRST, 1, 0.002, 0.005, 1, 1.0),
            ("ZZ", LATER, 1, 0.006, 0.001, 1, 1.0),
        ],
    ),
    (
        totals.large_loan_band_estimates,
        "",
        [
            ("AA", 2, 4000.0, 2, 500_000.0, 1_350_000.0, 500 / 504, 1350 / 1354, 0),
            ("BB", 1, 2000.0, 1, 150_000.0, 350_000.0, 150 / 152, 350 / 352, 0),
            ("ZZ", 1, 6000.0, 0, 0.0, 0.0, 0.0, 0.0, 0),
        ],
    ),
    # Lender One has as many loans in BB; the first state by name counts.
    (totals.lender_state_coverage, "", [("LENDER ONE", 1, 1, "AA", 1, 0.0), ("Lender One", 2, 2, "AA", 1, 0.5), ("Two", 1, 1, "ZZ", 1, 0.0)]),
    (
        totals.state_business_type_mix,
        "",
        [
            ("AA", "Corporation", 1, 0.5, 0.75, 2 / 3),
            ("AA", "Trust", 1, 0.5, 0.25, 2.0),
            ("BB", "Corporation", 1, 1.0, 0.75, 4 / 3),
            ("ZZ", "Corporation", 1, 1.0, 0.75, 4 / 3),
        ],
    ),
    (totals.lender_name_variants, "", [("LENDER ONE", "LENDER ONE", 1, 3000.0, 2, 1 / 3), ("LENDER ONE", "Lender One", 2, 3000.0, 2, 2 / 3)]),
    (scorecards.state_jobs_per_dollar_vs_mean, "", [("AA", 1.5, 2.0, -0.5, False), ("BB", 2.5, 2.0, 0.5, True)]),
    (
        scorecards.state_percent_funded_vs_mean,
        "State value mean_value difference above_mean",
        [("AA", 0.2, 0.125, 0.075, True), ("BB", 0.05, 0.125, -0.075, False)],
    ),
    (scorecards.state_scatter_points, "", [("AA", 0.002, 0.004, 1e-5), ("BB", 0.001, 0.002, 2e-5)]),
]


@pytest.mark.parametrize(("job", "columns", "expected"), EXPECTED, ids=[job.__name__ for job, _, _ in EXPECTED])
def test_report(spark, folder, job, columns, expected):
    found = job(spark, folder)
    rows = sorted(tuple(r) for r in found.select(*columns.split() or found.columns).collect())
    assert len(rows) == len(expected)
    for row, want in zip(rows, expected, strict=True):
        assert row == tuple(pytest.approx(v) if isinstance(v, float) else v for v in want)


def test_profiles_side_by_side(spark, folder):
    found = {r.column_name: tuple(r)[1:] for r in raw_files.profile_compare(spark, folder).collect()}
    assert len(found) == 17
    assert found["LoanAmount"] == (1, "double", 5, None, None, None, False)
    assert found["BusinessName"] == (None, None, None, 2, "string", 3, False)
    assert found["City"] == (2, "string", 4, 4, "string", 4, True)


def test_preview_is_ordered(spark, folder):
    found = sorted((r["rank"], r.BusinessName, r.Adj_Loan_Range) for r in raw_files.preview_large_loans(spark, folder).collect())
    low = "$150,000-350,000"
    assert found == [(1, "Able", "$350,000-1 million"), (2, None, low), (3, "Baker", low), (4, "Cook", low)]
