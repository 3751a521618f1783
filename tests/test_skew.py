"""Hot keys: one state, one lender and one repeated row hold a third of the rows.

The results must be whole and exact, and must not depend on how many
shuffle partitions the hot key lands in.
"""

from __future__ import annotations

import datetime as dt

import pytest

from loanlens import schemas
from loanlens.operators import aggregates as A
from loanlens.operators import cleaning as C
from loanlens.operators import histograms as Hg
from loanlens.operators import profile as P
from loanlens.operators import scorecard as S
from loanlens.operators.aggregates import group_totals
from tests.builders import loan, lookups, small_loans
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up loans: 1,000 identical copies in state HOT from one lender,
    # and 2,000 spread over 40 other states and 50 lenders.
    hot = [loan(state="HOT", lender="Big Bank", amount=1234.56, jobs=3)] * 1000
    rest = [
        loan(
            state=f"S{i % 40:02d}",
            lender=f"Bank {i % 50}",
            amount=100.0 + i,
            jobs=i % 7,
            day=dt.date(2020, 4, 3) + dt.timedelta(days=i % 80),
        )
        for i in range(2000)
    ]
    return small_loans(spark, hot + rest)


def _reports(raw, dims, counts):
    clean = C.clean_loans(raw, *dims)
    return {
        "totals": group_totals(clean, ["State"]),
        "lenders": A.leader_share(clean, "State", "Lender"),
        "repeats": P.repeated_rows(raw),
        "distinct": P.distinct_counts(clean, ["Lender", "State"]),
        "card": S.scorecard(clean, counts, S.STATE),
        "hist": Hg.equal_width_histogram(clean, "LoanAmount", 10, ["State"]),
    }


def test_hot_keys_give_whole_results_whatever_the_partitioning(spark, skewed):
    dims = lookups(spark)
    counts = spark.createDataFrame([("HOT", 5000)] + [(f"S{i:02d}", 500) for i in range(40)], schemas.STATE_BUSINESS_COUNTS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {k: v.toArrow() for k, v in _reports(skewed, dims, counts).items()}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _reports(skewed, dims, counts)
        for name, df in many.items():
            assert_same_rows(df, one[name], rel=0.0, abs_tol=0.0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    hot = {r.State: r for r in many["totals"].collect()}["HOT"]
    assert hot.Loan_Count == 1000 and hot.Loan_Amount == pytest.approx(1.23456)
    assert [r.copies for r in many["repeats"].collect()] == [1000]
    lead = {r.State: r for r in many["lenders"].collect()}["HOT"]
    assert (lead.top_lender, lead.top_share, lead.lenders) == ("Big Bank", 1.0, 1)
    hist = [r.loan_count for r in many["hist"].where("State = 'HOT'").orderBy("bin").collect()]
    assert hist == [0] * 5 + [1000] + [0] * 4
