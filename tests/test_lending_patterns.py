"""Quantiles, resampling, clustering, spells, similar names and the daily feed
against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from loanlens import schemas
from loanlens.operators import clustering, resampling
from loanlens.operators.quantiles import lorenz_curve
from loanlens.operators.segmentation import even_spells
from loanlens.operators.similar_names import likely_misspellings
from loanlens.plans import lenders, patterns, sizes
from loanlens.streaming import feed
from tests.builders import loan
from tests.oracle import assert_same_rows, duck_connection

CASES = {
    "loan_amount_inequality": (sizes.loan_amount_inequality, sizes.LOAN_AMOUNT_INEQUALITY_SQL),
    "unusual_loans": (sizes.unusual_loans, sizes.UNUSUAL_LOANS_SQL),
    "lender_service_order": (lenders.lender_service_order, lenders.LENDER_SERVICE_ORDER_SQL),
    "name_misspellings": (lenders.name_misspellings, lenders.NAME_MISSPELLINGS_SQL),
    "industry_state_rollup": (patterns.industry_state_rollup, patterns.industry_state_rollup_sql()),
    "owner_group_loan_gap": (patterns.owner_group_loan_gap, patterns.owner_group_loan_gap_sql()),
    "streaming_lender_bursts": (feed.streaming_lender_bursts, feed.STREAMING_LENDER_BURSTS_SQL),
    "refresh_state_scorecard": (feed.refresh_state_scorecard, feed.refresh_state_scorecard_sql()),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf_small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_small_dir), duck_connection(sf_small_dir).sql(sql).to_arrow_table())


def test_equal_amounts_have_no_inequality(spark):
    rows = lorenz_curve(spark.createDataFrame([(5.25,)] * 7, "LoanAmount double")).orderBy("percent").collect()
    assert [r.percent for r in rows] == list(range(1, 101))
    assert all(r.gini == 0 and r.largest_amount == 5.25 and r.dollar_share == pytest.approx(r.loans / 7) for r in rows)
    assert lorenz_curve(spark.createDataFrame([], "LoanAmount double")).count() == 0
    nothing = lorenz_curve(spark.createDataFrame([(0.0,)] * 3, "LoanAmount double")).first()
    assert nothing.gini is None and nothing.dollar_share is None


@pytest.mark.parametrize("n", [40, 20_000])
def test_limits_match_plain_resampling(spark, n):
    rng = np.random.default_rng(3)
    amounts = np.exp(rng.normal(10, 1, n)).round(2)
    df = spark.createDataFrame([("A", float(x), 1) for x in amounts], "State string, amount double, one int").repartition(3)
    got = resampling.ratio_limits(df, "State", df.groupBy("State").count().withColumnRenamed("count", "loans"), {"mean": ("amount", "one")}).first()
    plain = np.array([amounts[rng.integers(0, n, n)].mean() for _ in range(4000)])
    low, high = np.quantile(plain, [0.025, 0.975])
    assert abs(got.low - low) < 0.15 * (high - low) and abs(got.high - high) < 0.15 * (high - low)


def test_fewer_points_than_groups(spark):
    df = spark.createDataFrame([([1.0, 0.0], 3), ([1.0, 0.0], 2), ([0.0, 1.0], 1)], "point array<double>, weight long")
    centres = clustering.k_means(df, 8)
    assert sorted(map(tuple, centres.tolist())) == [(0.0, 1.0), (1.0, 0.0)]


def _plain_spells(series):
    n = len(series)
    price = 2 * (0.5 * np.mean(np.diff(series) ** 2) if n > 1 else 0) * np.log(n)
    best = None
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            cost = sum(((series[a:b] - series[a:b].mean()) ** 2).sum() + price for a, b in zip(edges, edges[1:]))
            if best is None or cost < best[0] * (1 - 1e-9) - 1e-12:
                best = (cost, [(a, b - 1) for a, b in zip(edges, edges[1:])])
    return best[1]


def test_spells_match_trying_every_division():
    rng = np.random.default_rng(1)
    cases = [np.array(c) for c in ([5], [0, 0, 0], [1, 9, 1, 9], [2, 2, 2, 50, 51, 50, 3, 3])]
    cases += [rng.poisson(rng.choice([2, 30, 90], 9)) for _ in range(25)]
    for series in cases:
        assert even_spells(series) == _plain_spells(series.astype(float)), series


def test_misspelt_names(spark):
    # Names made up for this test.
    names = [
        ("lender", "northern savings", 9),
        ("lender", "nothern savings", 1),
        ("lender", "northern savingz", 8),
        ("lender", "nrothern savings", 2),
        ("lender", "northern savings 12", 1),
        ("lender", "northern savings 21", 5),
        ("lender", "short one", 1),
        ("lender", "short ones", 4),
        ("borrower", "northern saving", 1),
        ("lender", "crédit föncier ünion", 1),
        ("lender", "credit föncier ünion", 3),
    ]
    found = likely_misspellings(spark.createDataFrame(names, "kind string, name string, loans long")).collect()
    assert {r.name: (r.suggestion, r.suggestion_loans, r.edits) for r in found} == {
        "nothern savings": ("northern savings", 9, 1),
        "northern savingz": ("northern savings", 9, 1),
        "nrothern savings": ("northern savings", 9, 2),
        "crédit föncier ünion": ("credit föncier ünion", 3, 1),
    }


# The feed, delivered in several files.


def _deliver(spark, folder, records):
    rows = spark.createDataFrame(records, schemas.LOAN_FEED).coalesce(1)
    rows.write.mode("append").parquet(os.path.join(folder, "loan_feed.parquet"))


@pytest.fixture
def feed_dir(spark, tmp_path):
    spark.createDataFrame([(54, "Professional")], schemas.SECTOR_CODES).write.parquet(str(tmp_path / "sector_codes.parquet"))
    spark.createDataFrame([(5411, "Legal")], schemas.INDUSTRY_GROUP_CODES).write.parquet(str(tmp_path / "industry_group_codes.parquet"))
    spark.createDataFrame([(541110, "Lawyers")], schemas.INDUSTRY_CODES).write.parquet(str(tmp_path / "industry_codes.parquet"))
    spark.createDataFrame([("AA", 100), ("BB", 50)], schemas.STATE_BUSINESS_COUNTS).write.parquet(str(tmp_path / "state_business_counts.parquet"))
    spark.createDataFrame([loan(), loan(), loan(jobs=None)], schemas.SMALL_LOANS).write.parquet(str(tmp_path / "small_loans.parquet"))
    return str(tmp_path)


def _on(day, **columns):
    return (dt.date(2020, 5, day), *loan(**columns))


def test_bursts_over_batches_and_a_restart(spark, feed_dir, scratch):
    _deliver(spark, feed_dir, [_on(1), _on(1, lender="Other")])
    assert feed.streaming_lender_bursts(spark, feed_dir, scratch).count() == 0
    # Day 4 is three days later, so the burst goes on; a rejected record moves time on.
    _deliver(spark, feed_dir, [_on(4, amount=500_000.0, jobs=2)])
    assert feed.streaming_lender_bursts(spark, feed_dir, scratch).count() == 0
    _deliver(spark, feed_dir, [_on(8, jobs=None)])
    got = {tuple(r) for r in feed.streaming_lender_bursts(spark, feed_dir, scratch).collect()}
    assert got == {
        ("Lender One", dt.date(2020, 5, 1), dt.date(2020, 5, 4), 2, 0.501, 0.003),
        ("Other", dt.date(2020, 5, 1), dt.date(2020, 5, 1), 1, 0.001, 0.001),
    }


def test_refresh_counts_a_repeated_record_once(spark, feed_dir, scratch):
    _deliver(spark, feed_dir, [_on(1), _on(1), _on(2), _on(2, jobs=None), _on(1, state="BB")])
    first = {r.State: r for r in feed.refresh_state_scorecard(spark, feed_dir, scratch).collect()}
    assert (first["AA"].Published_Loans, first["AA"].Feed_Loans, first["AA"].Loan_Count) == (2, 2, 4)
    assert (first["BB"].Published_Loans, first["BB"].Feed_Loans, first["BB"].Percent_Funded_Before) == (0, 1, None)
    # The same record again, and a new one, after a stop.
    _deliver(spark, feed_dir, [_on(1), _on(3)])
    again = {r.State: r for r in feed.refresh_state_scorecard(spark, feed_dir, scratch).collect()}
    assert (again["AA"].Published_Loans, again["AA"].Feed_Loans) == (2, 3)
