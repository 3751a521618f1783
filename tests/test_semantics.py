"""Hand-computed cases for the rules that are easy to get subtly wrong."""

from __future__ import annotations

import math
import os
import warnings

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schemas
from loanlens.functions import (
    display_format,
    industry_group_prefix,
    round_half_even,
    sector_prefix,
    standard_normal_cdf,
    threshold_split,
    upper_tail_percent,
)
from loanlens.operators import aggregates as A
from loanlens.operators import cleaning as C
from loanlens.operators import distribution as D
from loanlens.operators import hierarchy as H
from loanlens.operators import histograms as Hg
from loanlens.operators import profile as P
from loanlens.operators import ranking as R
from loanlens.operators import scorecard as S
from loanlens.plans.cleaning import clean_loans
from loanlens.sources.csv import read_small_loans_csv
from tests.builders import loan, lookups, small_loans


def test_flag_is_filled_before_incomplete_rows_are_dropped(spark):
    rows = [loan(nonprofit=None), loan(city=None), loan(amount=float("nan")), loan(nonprofit="Y")]
    out = C.clean_loans(small_loans(spark, rows), *lookups(spark)).collect()
    assert sorted(r.NonProfit for r in out) == ["N", "Y"]


def test_each_lookup_join_loses_its_own_rows(spark):
    dims = lookups(spark, sectors=[(54, "Professional"), (61, "Teaching")], groups=[(5411, "Legal"), (6111, "Schools")])
    rows = [loan(code=541110), loan(code=999990), loan(code=541990), loan(code=611110)]
    raw = small_loans(spark, rows)
    assert C.clean_loans(raw, *dims).count() == 1
    reasons = {r.NAICSCode: r.reject_reason for r in C.classify_loans(raw, *dims).collect()}
    assert reasons == {541110: None, 999990: "sector", 541990: "industry_group", 611110: "industry"}
    funnel = {r.stage: (r.rows_kept, r.rows_lost) for r in C.cleaning_funnel(C.classify_loans(raw, *dims)).collect()}
    assert funnel == {
        "raw": (4, 0),
        "null_drop": (4, 0),
        "sector_join": (3, 1),
        "industry_group_join": (2, 1),
        "industry_join": (1, 1),
        "final_null_drop": (1, 0),
    }


def test_codes_sharing_a_label_form_one_sector(spark):
    dims = lookups(
        spark,
        sectors=[(31, "Making"), (32, "Making"), (33, "Making")],
        groups=[(3111, "A"), (3211, "B"), (3311, "C")],
        industries=[(311110, "a"), (321110, "b"), (331110, "c")],
    )
    raw = small_loans(spark, [loan(code=311110), loan(code=321110), loan(code=331110)])
    counts = spark.createDataFrame([("Making", 30)], schemas.SECTOR_BUSINESS_COUNTS)
    card = S.scorecard(C.clean_loans(raw, *dims), counts, S.SECTOR).collect()
    assert len(card) == 1 and card[0].Loan_Count == 3


def test_pooled_average_is_taken_after_the_denominator_join(spark):
    rows = [loan(state="A", amount=100.0)] + [loan(state="B", amount=a) for a in (200.0, 300.0, 400.0)] + [loan(state="C", amount=9000.0)]
    counts = spark.createDataFrame([("A", 10), ("B", 10)], schemas.STATE_BUSINESS_COUNTS)
    card = {r.State: r for r in S.scorecard(C.clean_loans(small_loans(spark, rows), *lookups(spark)), counts, S.STATE).collect()}
    assert set(card) == {"A", "B"}
    assert card["A"].Natl_Avg_Loan_Size == pytest.approx(250.0)
    assert card["A"].P_State_vs_Natl == pytest.approx(0.4)
    assert card["B"].P_State_vs_Natl == pytest.approx(1.2)


def test_zero_business_count_gives_null_share_without_error(spark):
    counts = spark.createDataFrame([("AA", 0)], schemas.STATE_BUSINESS_COUNTS)
    card = S.scorecard(C.clean_loans(small_loans(spark, [loan()]), *lookups(spark)), counts, S.STATE).collect()
    assert card[0].Percent_Funded is None


def test_normal_bounds_are_rounded_and_inclusive_values_are_not_outliers(spark):
    df = spark.createDataFrame([(str(i), float(i)) for i in range(1, 6)], "k string, v double")
    fit = D.normal_fit(D.long_metrics(df, "k", ["v"])).collect()[0]
    assert fit.mean == pytest.approx(3.0) and fit.stddev == pytest.approx(1.581139, abs=1e-6)
    assert (fit.low95, fit.high95) == (-0.10, 6.10)
    assert D.normal_outliers(df, "k", "v").count() == 0


def test_outliers_need_a_deviation(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "k string, v double")
    assert D.normal_outliers(df, "k", "v").count() == 0
    one = spark.createDataFrame([("a", 1.0)], "k string, v double")
    assert D.normal_outliers(one, "k", "v").count() == 0
    assert D.normal_curve(D.normal_fit(D.long_metrics(one, "k", ["v"]))).count() == 0


def test_ties_at_the_cut_are_broken_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "k string, n int")
    top = R.top_k(df, [F.col("n").desc(), F.col("k").asc()], 2).orderBy("rank").collect()
    assert [r.k for r in top] == ["c", "a"]
    both = R.top_bottom(df, "k", "n", 2).collect()
    assert sorted((r.end, r.rank, r.k) for r in both) == [("bottom", 1, "d"), ("bottom", 2, "a"), ("top", 1, "c"), ("top", 2, "a")]


def test_histogram_last_bin_holds_the_maximum(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)], "x double")
    bins = [r.loan_count for r in Hg.equal_width_histogram(df, "x", 10).orderBy("bin").collect()]
    assert bins == [1] * 9 + [2]


def test_histogram_of_a_constant_is_widened(spark):
    df = spark.createDataFrame([("s", 5.0), ("s", 5.0), ("t", 1.0), ("t", 3.0)], "g string, x double")
    out = Hg.equal_width_histogram(df, "x", 10, ["g"]).where("g = 's'").orderBy("bin").collect()
    assert out[0].bin_low == pytest.approx(4.5) and out[-1].bin_high == pytest.approx(5.5)
    assert [r.loan_count for r in out] == [0] * 5 + [2] + [0] * 4


def test_code_prefixes_slice_the_decimal_text(spark):
    df = spark.createDataFrame([(541110,), (54111,), (None,)], "c int")
    got = [(r.s, r.g) for r in df.select(sector_prefix("c").alias("s"), industry_group_prefix("c").alias("g")).collect()]
    assert got == [(54, 5411), (54, 5411), (None, None)]


def test_rounding_matches_binary_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,)], "x double")
    assert [r.r for r in df.select(round_half_even("x", 2).alias("r")).collect()] == [0.12, 1.01, 0.55]
    one = spark.createDataFrame([(1234567.125,)], "x double")
    assert one.select(display_format("x", "dollars").alias("d")).first().d == "$1,234,567.12"


def test_normal_distribution_function(spark):
    zs = [0.0, 1.959963984540054, -1.0, 3.5, 8.0, 12.0, None]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = df.select(standard_normal_cdf("z").alias("p"), upper_tail_percent("z").alias("t")).collect()
    for z, r in zip(zs, got):
        if z is None:
            assert r.p is None
            continue
        want = 0.5 * math.erfc(-z / math.sqrt(2))
        assert r.p == pytest.approx(want, abs=1e-14)
        assert r.t == pytest.approx(100 * 0.5 * math.erfc(z / math.sqrt(2)), abs=1e-9)
    assert got[0].t == pytest.approx(50.0) and got[1].t == pytest.approx(2.5, abs=1e-9)


def test_threshold_split_adds_up(spark):
    df = spark.createDataFrame([(0.8,), (1.3,), (None,)], "x double")
    a, b = threshold_split("x")
    got = [(r.a, r.b) for r in df.select(a.alias("a"), b.alias("b")).collect()]
    assert got[0] == (0.8, 0.0) and got[1][0] == 1.0 and got[1][1] == pytest.approx(0.3) and got[2] == (None, None)


def test_repeated_lookup_keys_are_reported(spark):
    sectors, groups, industries = lookups(spark, sectors=[(54, "Professional"), (54, "Professional again")])
    audit = {r.table_name: r for r in H.lookup_key_audit({"sector_codes": sectors, "industry_codes": industries}).collect()}
    assert audit["sector_codes"].repeated_keys == 1 and audit["sector_codes"].distinct_keys == 1
    assert audit["industry_codes"].repeated_keys == 0
    raw = small_loans(spark, [loan()])
    with pytest.raises(H.LookupKeyError):
        C.clean_loans(raw, sectors, groups, industries, on_repeated_key="fail")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        C.clean_loans(raw, sectors, groups, industries)
    assert any("repeated" in str(w.message) for w in caught)


def test_cleaned_rows_are_written_in_the_order_read(spark, tmp_path):
    names = ["sector_codes", "industry_group_codes", "industry_codes", "small_loans"]
    loans = small_loans(spark, [loan(amount=float(i), state=("ZZ", "AA")[i % 2]) for i in range(20)])
    for name, table in zip(names, [*lookups(spark), loans.coalesce(1)], strict=True):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert [r.LoanAmount for r in clean_loans(spark, str(tmp_path)).collect()] == list(range(20))


def test_repeated_rows_treat_nan_and_null_as_equal(spark):
    rows = [loan(amount=float("nan")), loan(amount=float("nan")), loan(city=None), loan(city=None), loan(city="Once")]
    got = P.repeated_rows(small_loans(spark, rows)).collect()
    assert sorted(r.copies for r in got) == [2, 2]


def test_distinct_and_approximate_counts_agree(spark):
    df = spark.createDataFrame([(f"c{i % 97}", f"z{i % 13}") for i in range(2000)] + [(None, "z0")], "City string, Zip string")
    exact = {r.column_name: r.distinct_values for r in P.distinct_counts(df, ["City", "Zip"]).collect()}
    approx = {r.column_name: r.distinct_estimate for r in P.approx_distinct_counts(df, ["City", "Zip"]).collect()}
    assert exact == {"City": 97, "Zip": 13}
    for k in exact:
        assert abs(approx[k] - exact[k]) <= 0.05 * exact[k]


def test_leader_share_breaks_ties_by_name(spark):
    rows = [loan(lender="Bravo", amount=50.0), loan(lender="Alpha", amount=50.0), loan(lender="Charlie", amount=10.0)]
    got = A.leader_share(small_loans(spark, rows), "State", "Lender").collect()[0]
    assert (got.top_lender, got.lender_amount, got.state_amount, got.lenders) == ("Alpha", 50.0, 110.0, 3)


def test_linear_relationship_is_null_for_constant_inputs(spark):
    df = spark.createDataFrame([(1, 2.0, 5.0), (2, 4.0, 5.0), (3, 6.0, 5.0)], "x long, y double, c double")
    got = {r.y_column: r for r in S.linear_relationship(df, "x", ["y", "c"]).collect()}
    assert got["y"].slope == pytest.approx(2.0) and got["y"].intercept == pytest.approx(0.0) and got["y"].r2 == pytest.approx(1.0)
    assert got["c"].slope == pytest.approx(0.0) and got["c"].r2 is None
    flat = spark.createDataFrame([(1, 2.0), (1, 3.0)], "x long, y double")
    assert S.linear_relationship(flat, "x", ["y"]).first().slope is None


def test_csv_parts_are_stacked_without_header_rows(spark, scratch):
    # Two made-up per-place files: CRLF endings, a quoted comma, no final newline.
    header = "LoanAmount,City,State,Zip,NAICSCode,BusinessType,RaceEthnicity,Gender,Veteran,NonProfit,JobsRetained,DateApproved,Lender,CD"
    parts = {
        "AA.csv": header + '\r\n1500.25,"Alpha, North",AA,01234,541110,Corporation,Unanswered,Unanswered,Unanswered,,3,2020-04-10,Lender One,AA-01',
        "BB.csv": header + "\r\n99.5,Beta,BB,00501,541110,Trust,Unanswered,Male Owned,Veteran,Y,1,2020-05-01,Lender Two,BB-02",
    }
    for name, text in parts.items():
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(text)
    df = read_small_loans_csv(spark, [os.path.join(scratch, n) for n in parts])
    rows = sorted(df.collect(), key=lambda r: r.State)
    assert [r.City for r in rows] == ["Alpha, North", "Beta"]
    assert rows[0].Zip == "01234" and rows[0].NonProfit is None and rows[1].JobsRetained == 1
    assert isinstance(df.schema["DateApproved"].dataType, T.DateType)


def test_small_building_blocks(spark):
    from loanlens.operators.ranking import sort_groups
    from loanlens.sources.views import sql_over_view

    raw = small_loans(spark, [loan(state="AA"), loan(state="BB", city=None), loan(state="CC")])
    assert sorted(r.State for r in C.filter_states(raw, ["AA", "BB"]).collect()) == ["AA", "BB"]
    assert C.project_columns(raw, {"State": "Place", "City": "Town"}).columns == ["Place", "Town"]
    assert sorted(r.City for r in P.distinct_values(raw, "City").collect() if r.City) == ["Alpha"]
    assert P.distinct_values(raw, "City").count() == 2
    coded = C.add_hierarchy_codes(C.drop_incomplete(C.fill_null_flag(raw)))
    sectors, groups, industries = lookups(spark)
    labelled = C.join_industry(C.join_industry_group(C.join_sector(coded, sectors), groups), industries)
    assert labelled.count() == 2
    totals = sql_over_view(labelled, "labelled_loans", "SELECT State, count(*) AS n FROM labelled_loans GROUP BY State")
    assert [r.position for r in sort_groups(totals, ["State"], ascending=False).orderBy("position").collect()] == [1, 2]
    assert [r.State for r in sort_groups(totals, ["State"], ascending=False).orderBy("position").collect()] == ["CC", "AA"]


def test_band_bounds_parse_the_published_labels(spark):
    from loanlens.functions import band_bounds

    labels = ["a $5-10 million", "d $350,000-1 million", "e $150,000-350,000", "LoanRange", None]
    df = spark.createDataFrame([(x,) for x in labels], "LoanRange string")
    low, high = band_bounds("LoanRange")
    got = [(r.lo, r.hi) for r in df.select(low.alias("lo"), high.alias("hi")).collect()]
    assert got == [(5e6, 10e6), (350_000.0, 1e6), (150_000.0, 350_000.0), (None, None), (None, None)]


def test_labels_and_display_text(spark):
    from loanlens.functions import short_labels, strip_range_prefix

    df = spark.createDataFrame([("Long Sector Name", 1234.5, 0.1235), ("Other", 12.0, 1.0), (None, None, None)], "s string, x double, p double")
    out = df.select(
        short_labels("s", {"Long Sector Name": "Long"}).alias("short"),
        display_format("x", "count").alias("n"),
        display_format("x", "thousands").alias("k"),
        display_format("p", "percent").alias("pct"),
        strip_range_prefix(F.lit("d $350,000-1 million")).alias("band"),
    ).collect()
    assert [r.short for r in out] == ["Long", "Other", None]
    # Grouped digits round half to even, as Python's "{:,.0f}" does.
    assert out[0].n == f"{1234.5:,.0f}" == "1,234"
    assert (out[0].k, out[0].pct, out[0].band) == ("1,234.50k", "12.35%", "$350,000-1 million")
    assert out[2].n is None


def test_five_digit_zip(spark):
    from loanlens.functions import five_digit_zip

    zips = ["07291", "7291", "501", "12345-6789", "Zip", None, "123456"]
    df = spark.createDataFrame([(z,) for z in zips], "Zip string")
    got = [r.z for r in df.select(five_digit_zip("Zip").alias("z")).collect()]
    assert got == ["07291", "07291", "00501", "12345", None, None, None]


def test_spelling_key_folds_case_blanks_and_accents(spark):
    from loanlens.functions import spelling_key

    names = ["São Paulo", "SAO PAULO ", " sao paulo", "Cañon City", "CANON CITY", None]
    df = spark.createDataFrame([(n,) for n in names], "City string")
    got = [r.k for r in df.select(spelling_key("City").alias("k")).collect()]
    assert got == ["SAO PAULO"] * 3 + ["CANON CITY"] * 2 + [None]


def test_accent_mapping_is_position_by_position():
    from loanlens.functions.text import ACCENTED, PLAIN

    assert len(ACCENTED) == len(PLAIN) and len(set(ACCENTED)) == len(ACCENTED)
