"""Group totals of cleaned loans and the reports built directly on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.text import ACCENTED, PLAIN, band_bounds, display_format, five_digit_zip, spelling_key
from loanlens.operators.aggregates import (
    MILLION,
    THOUSAND,
    dollars,
    exact_sum,
    group_totals,
    leader_share,
    running_sum,
    share_of_total,
)
from loanlens.operators.histograms import equal_width_histogram
from loanlens.operators.profile import approx_distinct_counts as approx_counts
from loanlens.operators.profile import distinct_counts as exact_counts
from loanlens.operators.profile import unanswered_rates as unanswered
from loanlens.operators.ranking import cumulative_coverage, top_k
from loanlens.plans.common import (
    CLEANED_LOANS_CTE,
    SCALED_TOTALS_SQL,
    UNSCALED_TOTALS_SQL,
    cleaned_cte,
    cleaned_large_loans,
    cleaned_small_loans,
)
from loanlens.schemas import DEMOGRAPHIC_COLUMNS, UNANSWERED

# ---------------------------------------------------------------------------
# Plain group totals.


def _totals(spark: SparkSession, data_dir: str, keys: list[str], scaled: bool = True) -> DataFrame:
    return group_totals(cleaned_small_loans(spark, data_dir), keys, scaled=scaled)


def _totals_sql(keys: list[str], scaled: bool = True) -> str:
    k = ", ".join(keys)
    return f"WITH {CLEANED_LOANS_CTE} SELECT {k}, {SCALED_TOTALS_SQL if scaled else UNSCALED_TOTALS_SQL} FROM cleaned_loans GROUP BY {k}"


def state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled loan totals per place code over all cleaned loans, territories included."""
    return _totals(spark, data_dir, ["State"])


def city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled loan totals per city within its state (spellings kept apart)."""
    return _totals(spark, data_dir, ["State", "City"])


def zip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled loan totals per postal code, as text."""
    return _totals(spark, data_dir, ["Zip"])


def district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled loan totals per congressional district within its state."""
    return _totals(spark, data_dir, ["State", "CD"])


def state_sector_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled loan totals for every state and sector pair present."""
    return _totals(spark, data_dir, ["State", "NAICS_Sector"])


def race_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled loan totals per race or ethnicity answer, 'Unanswered' included."""
    return _totals(spark, data_dir, ["RaceEthnicity"], scaled=False)


def gender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled loan totals per gender answer, 'Unanswered' included."""
    return _totals(spark, data_dir, ["Gender"], scaled=False)


def veteran_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled loan totals per veteran status answer, 'Unanswered' included."""
    return _totals(spark, data_dir, ["Veteran"], scaled=False)


STATE_TOTALS_SQL = _totals_sql(["State"])
CITY_TOTALS_SQL = _totals_sql(["State", "City"])
ZIP_TOTALS_SQL = _totals_sql(["Zip"])
DISTRICT_TOTALS_SQL = _totals_sql(["State", "CD"])
STATE_SECTOR_TOTALS_SQL = _totals_sql(["State", "NAICS_Sector"])
RACE_TOTALS_SQL = _totals_sql(["RaceEthnicity"], scaled=False)
GENDER_TOTALS_SQL = _totals_sql(["Gender"], scaled=False)
VETERAN_TOTALS_SQL = _totals_sql(["Veteran"], scaled=False)

# ---------------------------------------------------------------------------
# Totals with shares of the whole.


def lender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled loan totals and share of all cleaned loans for every lender (exact name)."""
    totals = _totals(spark, data_dir, ["Lender"])
    return totals.withColumn("Percent_of_Loans", share_of_total("Loan_Count"))


LENDER_TOTALS_SQL = f"""
WITH {CLEANED_LOANS_CTE}
SELECT Lender, {SCALED_TOTALS_SQL}, count(*) / SUM(count(*)) OVER () AS Percent_of_Loans
FROM cleaned_loans GROUP BY Lender
"""


def nonprofit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-profit ('N') against non-profit ('Y') loans, with shares of loans and of dollars."""
    totals = group_totals(cleaned_small_loans(spark, data_dir), ["NonProfit"], keep_exact=True)
    return totals.select(
        "NonProfit",
        "Loan_Count",
        "Loan_Amount",
        "Jobs_Retained",
        share_of_total("Loan_Count").alias("Percent_of_Loans"),
        share_of_total("_amount_exact").alias("Percent_of_Loans_D"),
    )


NONPROFIT_SPLIT_SQL = f"""
WITH {CLEANED_LOANS_CTE}
SELECT NonProfit, {SCALED_TOTALS_SQL}, count(*) / SUM(count(*)) OVER () AS Percent_of_Loans,
       CAST(SUM(CAST(LoanAmount AS DECIMAL(18,2))) AS DOUBLE)
         / CAST(SUM(SUM(CAST(LoanAmount AS DECIMAL(18,2)))) OVER () AS DOUBLE) AS Percent_of_Loans_D
FROM cleaned_loans GROUP BY NonProfit
"""


def business_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled totals per legal form with the share of all loans and display text."""
    totals = _totals(spark, data_dir, ["BusinessType"]).withColumn("Percent_of_Loans", share_of_total("Loan_Count"))
    return totals.select(
        "*",
        display_format("Loan_Count", "count").alias("Number of Loans"),
        display_format("Loan_Amount", "dollars").alias("Amount Loaned ($M)"),
        display_format("Jobs_Retained", "thousands").alias("Jobs Retained"),
        display_format("Percent_of_Loans", "percent").alias("% of Loans"),
        F.col("BusinessType").alias("Business Type"),
    )


BUSINESS_TYPE_REPORT_SQL = f"""
WITH {CLEANED_LOANS_CTE},
t AS (SELECT BusinessType, {SCALED_TOTALS_SQL}, count(*) / SUM(count(*)) OVER () AS Percent_of_Loans
      FROM cleaned_loans GROUP BY BusinessType)
SELECT *, format('{{:,.0f}}', CAST(Loan_Count AS DOUBLE)) AS "Number of Loans", '$' || format('{{:,.2f}}', Loan_Amount) AS "Amount Loaned ($M)",
       format('{{:,.2f}}', Jobs_Retained) || 'k' AS "Jobs Retained", format('{{:,.2f}}', Percent_of_Loans * 100) || '%' AS "% of Loans",
       BusinessType AS "Business Type"
FROM t
"""


def top_business_types(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The legal forms with the most cleaned loans; shares stay relative to all forms."""
    report = business_type_report(spark, data_dir)
    best = top_k(report, [F.col("Loan_Count").desc(), F.col("BusinessType").asc()], k)
    return best.select(F.col("rank").cast("int").alias("rank"), "BusinessType", "Loan_Count", "Percent_of_Loans")


TOP_BUSINESS_TYPES_SQL = f"""
WITH {CLEANED_LOANS_CTE},
t AS (SELECT BusinessType, count(*) AS Loan_Count, count(*) / SUM(count(*)) OVER () AS Percent_of_Loans
      FROM cleaned_loans GROUP BY BusinessType),
r AS (SELECT CAST(row_number() OVER (ORDER BY Loan_Count DESC, BusinessType ASC) AS INTEGER) AS rank, * FROM t)
SELECT rank, BusinessType, Loan_Count, Percent_of_Loans FROM r WHERE rank <= 10
"""


def top_business_types_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative share of all cleaned loans held by the leading legal forms, rank by rank."""
    report = business_type_report(spark, data_dir)
    return cumulative_coverage(report, "BusinessType", "Loan_Count", "Percent_of_Loans")


TOP_BUSINESS_TYPES_COVERAGE_SQL = f"""
WITH {CLEANED_LOANS_CTE},
t AS (SELECT BusinessType, count(*) AS Loan_Count, count(*) / SUM(count(*)) OVER () AS Percent_of_Loans
      FROM cleaned_loans GROUP BY BusinessType)
SELECT CAST(row_number() OVER (ORDER BY Loan_Count DESC, BusinessType ASC) AS INTEGER) AS rank, BusinessType, Percent_of_Loans,
       SUM(Percent_of_Loans) OVER (ORDER BY Loan_Count DESC, BusinessType ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM t
"""

# ---------------------------------------------------------------------------
# Approvals over time.


def approvals_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans approved per day with running totals over the programme window.

    The running totals are windows over the daily rows, whose number is
    bounded by the calendar span, not by the number of loans.
    """
    daily = group_totals(cleaned_small_loans(spark, data_dir), ["DateApproved"], keep_exact=True)
    order = ["DateApproved"]
    return daily.select(
        "DateApproved",
        "Loan_Count",
        "Loan_Amount",
        "Jobs_Retained",
        running_sum("Loan_Count", order).cast("bigint").alias("cumulative_count"),
        (dollars(running_sum("_amount_exact", order)) / F.lit(MILLION)).alias("cumulative_amount"),
    )


APPROVALS_BY_DATE_SQL = f"""
WITH {CLEANED_LOANS_CTE},
d AS (SELECT DateApproved, {SCALED_TOTALS_SQL}, SUM(CAST(LoanAmount AS DECIMAL(18,2))) AS exact_amount
      FROM cleaned_loans GROUP BY DateApproved)
SELECT DateApproved, Loan_Count, Loan_Amount, Jobs_Retained,
       CAST(SUM(Loan_Count) OVER w AS BIGINT) AS cumulative_count,
       CAST(SUM(exact_amount) OVER w AS DOUBLE) / 1000000.0 AS cumulative_amount
FROM d WINDOW w AS (ORDER BY DateApproved ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def state_daily_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans approved per state and day, with each state's running total and share."""
    daily = group_totals(cleaned_small_loans(spark, data_dir), ["State", "DateApproved"])
    cumulative = running_sum("Loan_Count", ["DateApproved"], ("State",)).cast("bigint")
    return daily.select(
        "State",
        "DateApproved",
        "Loan_Count",
        "Loan_Amount",
        "Jobs_Retained",
        cumulative.alias("cumulative_count"),
        F.try_divide(cumulative.cast("double"), F.sum("Loan_Count").over(Window.partitionBy("State")).cast("double")).alias("cumulative_share"),
    )


STATE_DAILY_APPROVALS_SQL = f"""
WITH {CLEANED_LOANS_CTE},
d AS (SELECT State, DateApproved, {SCALED_TOTALS_SQL} FROM cleaned_loans GROUP BY State, DateApproved)
SELECT State, DateApproved, Loan_Count, Loan_Amount, Jobs_Retained,
       CAST(SUM(Loan_Count) OVER w AS BIGINT) AS cumulative_count,
       SUM(Loan_Count) OVER w / SUM(Loan_Count) OVER (PARTITION BY State) AS cumulative_share
FROM d WINDOW w AS (PARTITION BY State ORDER BY DateApproved ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# ---------------------------------------------------------------------------
# Concentration, distinct values and non-response.


def lender_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the lender with the most loan dollars and its share of the state's dollars."""
    return leader_share(cleaned_small_loans(spark, data_dir), "State", "Lender")


LENDER_CONCENTRATION_SQL = f"""
WITH {CLEANED_LOANS_CTE},
lm AS (SELECT State, Lender, SUM(CAST(LoanAmount AS DECIMAL(18,2))) AS amt FROM cleaned_loans GROUP BY State, Lender),
r AS (SELECT *, row_number() OVER (PARTITION BY State ORDER BY amt DESC, Lender ASC) AS rn,
             SUM(amt) OVER (PARTITION BY State) AS tot, count(*) OVER (PARTITION BY State) AS n FROM lm)
SELECT State, Lender AS top_lender, CAST(amt AS DOUBLE) AS lender_amount, CAST(tot AS DOUBLE) AS state_amount,
       CAST(amt AS DOUBLE) / CAST(tot AS DOUBLE) AS top_share, CAST(n AS BIGINT) AS lenders
FROM r WHERE rn = 1
"""

DISTINCT_COLUMNS = ["City", "Zip", "Lender", "BusinessType", "NAICS_Sector", "NAICS_Industry_Group", "NAICS_Industry"]


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct cities, zips, lenders, legal forms and hierarchy labels."""
    return exact_counts(cleaned_small_loans(spark, data_dir), DISTINCT_COLUMNS)


DISTINCT_COUNTS_SQL = f"WITH {CLEANED_LOANS_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM cleaned_loans" for c in DISTINCT_COLUMNS
)


def approx_distinct_counts(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of the same distinct counts, one pass, for use at large scale."""
    return approx_counts(cleaned_small_loans(spark, data_dir), DISTINCT_COLUMNS, lg_config_k)


def unanswered_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned loans answering exactly 'Unanswered' per demographic column."""
    return unanswered(cleaned_small_loans(spark, data_dir), DEMOGRAPHIC_COLUMNS, UNANSWERED)


UNANSWERED_RATES_SQL = f"WITH {CLEANED_LOANS_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = '{UNANSWERED}') AS unanswered, count(*) AS total, "
    f"100.0 * count(*) FILTER (WHERE {c} = '{UNANSWERED}') / count(*) AS unanswered_pct FROM cleaned_loans"
    for c in DEMOGRAPHIC_COLUMNS
)

# ---------------------------------------------------------------------------
# Histograms.


def state_amount_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of cleaned loan amounts within each state, each on its own range."""
    return equal_width_histogram(cleaned_small_loans(spark, data_dir), "LoanAmount", bins, ["State"])


def histogram_sql(source: str, group_cols: list[str], bins: int = 10) -> str:
    """Reference SQL of an equal-width histogram over ``source(group cols..., x)``."""
    g = ", ".join(group_cols)
    gsel = f"{g}, " if group_cols else ""
    gby = f"GROUP BY {g}" if group_cols else ""
    using = f"JOIN r2 USING ({g})" if group_cols else ", r2"
    on = " AND ".join([f"allb.{c} = c.{c}" for c in group_cols] + ["allb.bin = c.bin"])
    last = bins - 1
    return f"""
v AS (SELECT {gsel}x FROM {source} WHERE x IS NOT NULL AND NOT isnan(x)),
st AS (SELECT {gsel}min(x) AS lo0, max(x) AS hi0 FROM v {gby}),
r2 AS (SELECT {gsel}CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
              ((CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END) - (CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END)) / {bins}.0 AS w
       FROM st),
g AS (SELECT v.*, r2.lo, r2.w, least(greatest(floor((v.x - r2.lo) / r2.w), 0), {last}) AS b0 FROM v {using}),
b AS (SELECT {gsel}CAST(least(greatest(CASE WHEN x < lo + b0 * w THEN b0 - 1
                                        WHEN x >= lo + (b0 + 1) * w AND b0 < {last} THEN b0 + 1
                                        ELSE b0 END, 0), {last}) AS INTEGER) AS bin FROM g),
c AS (SELECT {gsel}bin, count(*) AS n FROM b GROUP BY {gsel}bin),
allb AS (SELECT {gsel}lo, w, CAST(unnest(range(0, {bins})) AS INTEGER) AS bin FROM r2)
SELECT {", ".join(f"allb.{c}" for c in group_cols) + ", " if group_cols else ""}allb.bin, allb.lo + allb.bin * allb.w AS bin_low,
       allb.lo + (allb.bin + 1) * allb.w AS bin_high, CAST(COALESCE(c.n, 0) AS BIGINT) AS loan_count
FROM allb LEFT JOIN c ON {on}
"""


STATE_AMOUNT_HISTOGRAMS_SQL = (
    f"WITH {CLEANED_LOANS_CTE}, src AS (SELECT State, LoanAmount AS x FROM cleaned_loans), "
    + histogram_sql("src", ["State"])
)


# ---------------------------------------------------------------------------
# Both files on one dollar scale.


def large_loan_band_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: exact dollars of cleaned small loans, and the range of dollars
    of cleaned large loans implied by their bands, with the large share of each.

    ``large_without_band`` counts the large loans whose band cannot be read;
    they are missing from the dollar bounds.

    Both cleaned files are stacked and aggregated per state in one pass
    (partial aggregation on every task), with no join.
    """
    low, high = band_bounds("LoanRange")
    stacked = (
        cleaned_small_loans(spark, data_dir)
        .select(
            "State",
            F.lit(1).alias("_small"),
            F.col("LoanAmount"),
            F.lit(0).alias("_large"),
            F.lit(None).cast("double").alias("_low"),
            F.lit(None).cast("double").alias("_high"),
        )
        .unionByName(
            cleaned_large_loans(spark, data_dir).select(
                "State",
                F.lit(0).alias("_small"),
                F.lit(None).cast("double").alias("LoanAmount"),
                F.lit(1).alias("_large"),
                low.alias("_low"),
                high.alias("_high"),
            )
        )
    )
    per_state = stacked.groupBy("State").agg(
        F.sum("_small").alias("_sc"),
        exact_sum().alias("_cents"),
        F.sum("_large").alias("_lc"),
        F.count_if((F.col("_large") == 1) & F.col("_low").isNull()).alias("_unread"),
        F.sum("_low").alias("_low"),
        F.sum("_high").alias("_high"),
    )
    sa = F.coalesce(dollars("_cents"), F.lit(0.0))
    la_low = F.coalesce(F.col("_low"), F.lit(0.0))
    la_high = F.coalesce(F.col("_high"), F.lit(0.0))
    return per_state.select(
        "State",
        F.col("_sc").cast("bigint").alias("small_count"),
        sa.alias("small_amount"),
        F.col("_lc").cast("bigint").alias("large_count"),
        la_low.alias("large_amount_low"),
        la_high.alias("large_amount_high"),
        F.try_divide(la_low, sa + la_low).alias("large_share_low"),
        F.try_divide(la_high, sa + la_high).alias("large_share_high"),
        F.col("_unread").alias("large_without_band"),
    )


_BAND_SQL = r"'^\$([0-9][0-9,]*)-([0-9][0-9,]*)( million)?$'"


def _band_bound_sql(group: int) -> str:
    label = "substr(LoanRange, 3)"
    text = f"regexp_extract({label}, {_BAND_SQL}, {group})"
    unit = f"(CASE WHEN regexp_extract({label}, {_BAND_SQL}, 3) = ' million' THEN 1000000.0 ELSE 1.0 END)"
    return (
        f"CASE WHEN regexp_matches({label}, {_BAND_SQL}) THEN CAST(replace({text}, ',', '') AS DOUBLE) * "
        f"(CASE WHEN contains({text}, ',') THEN 1.0 ELSE {unit} END) END"
    )


LARGE_LOAN_BAND_ESTIMATES_SQL = f"""
WITH {CLEANED_LOANS_CTE}, {cleaned_cte("large_loans", "cleaned_large")},
s AS (SELECT State, count(*) AS n, CAST(SUM(CAST(LoanAmount AS DECIMAL(18,2))) AS DOUBLE) AS amt FROM cleaned_loans GROUP BY State),
l AS (SELECT State, count(*) AS n, SUM({_band_bound_sql(1)}) AS lo, SUM({_band_bound_sql(2)}) AS hi, count(*) FILTER (WHERE ({_band_bound_sql(1)}) IS NULL) AS unread FROM cleaned_large GROUP BY State),
b AS (SELECT COALESCE(s.State, l.State) AS State, COALESCE(s.n, 0) AS small_count, COALESCE(s.amt, 0.0) AS small_amount,
             COALESCE(l.n, 0) AS large_count, COALESCE(l.lo, 0.0) AS large_amount_low, COALESCE(l.hi, 0.0) AS large_amount_high, COALESCE(l.unread, 0) AS unread
      FROM s FULL OUTER JOIN l ON s.State = l.State)
SELECT * EXCLUDE (unread), large_amount_low / NULLIF(small_amount + large_amount_low, 0) AS large_share_low,
       large_amount_high / NULLIF(small_amount + large_amount_high, 0) AS large_share_high, unread AS large_without_band
FROM b
"""


# ---------------------------------------------------------------------------
# Lender reach and borrower mix.


def lender_state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lender: the states it lent in, its loans, its largest state and the
    share of its loans outside that state (ties of states by name).

    Two aggregations with partial aggregation: (lender, state) counts, then
    per lender a ``max`` over ``(count, -state)`` picks the largest state.
    """
    per_state = cleaned_small_loans(spark, data_dir).groupBy("Lender", "State").agg(F.count(F.lit(1)).alias("_n"))
    per_lender = per_state.groupBy("Lender").agg(
        F.count("State").alias("states"),
        F.sum("_n").alias("Loan_Count"),
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("State").alias("state"))).alias("_top"),
    )
    top_count = -F.col("_top.neg")
    return per_lender.select(
        "Lender",
        F.col("states").cast("bigint").alias("states"),
        F.col("Loan_Count").cast("bigint").alias("Loan_Count"),
        F.col("_top.state").alias("main_state"),
        top_count.cast("bigint").alias("main_state_count"),
        (F.lit(1.0) - F.try_divide(top_count.cast("double"), F.col("Loan_Count").cast("double"))).alias("share_outside_main"),
    )


LENDER_STATE_COVERAGE_SQL = f"""
WITH {CLEANED_LOANS_CTE},
ls AS (SELECT Lender, State, count(*) AS n FROM cleaned_loans GROUP BY Lender, State),
r AS (SELECT *, row_number() OVER (PARTITION BY Lender ORDER BY n DESC, State ASC) AS rn,
             count(*) OVER (PARTITION BY Lender) AS states, SUM(n) OVER (PARTITION BY Lender) AS total FROM ls)
SELECT Lender, CAST(states AS BIGINT) AS states, CAST(total AS BIGINT) AS Loan_Count, State AS main_state,
       CAST(n AS BIGINT) AS main_state_count, 1.0 - n / CAST(total AS DOUBLE) AS share_outside_main
FROM r WHERE rn = 1
"""


def state_business_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's loans per legal form against the national mix.

    state_share = the form's share of the state's loans; national_share =
    the form's share of all loans; mix_index = state_share / national_share
    (1.0 means the state borrows like the nation). Windows run over the
    (state, form) grouped rows only.
    """
    pairs = cleaned_small_loans(spark, data_dir).groupBy("State", "BusinessType").agg(F.count(F.lit(1)).alias("Loan_Count"))
    state_share = share_of_total("Loan_Count", "State")
    national_share = F.try_divide(
        F.sum("Loan_Count").over(Window.partitionBy("BusinessType")).cast("double"),
        F.sum("Loan_Count").over(Window.partitionBy()).cast("double"),
    )
    shares = pairs.select("State", "BusinessType", "Loan_Count", state_share.alias("state_share"), national_share.alias("national_share"))
    return shares.withColumn("mix_index", F.try_divide(F.col("state_share"), F.col("national_share")))


STATE_BUSINESS_TYPE_MIX_SQL = f"""
WITH {CLEANED_LOANS_CTE},
p AS (SELECT State, BusinessType, count(*) AS Loan_Count FROM cleaned_loans GROUP BY State, BusinessType),
s AS (SELECT *, Loan_Count / CAST(SUM(Loan_Count) OVER (PARTITION BY State) AS DOUBLE) AS state_share,
             SUM(Loan_Count) OVER (PARTITION BY BusinessType) / CAST(SUM(Loan_Count) OVER () AS DOUBLE) AS national_share FROM p)
SELECT *, state_share / national_share AS mix_index FROM s
"""


# ---------------------------------------------------------------------------
# Spelling variants of places and lenders.


def zip5_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled totals per five-digit postal code (leading zeros restored, suffix
    dropped), with the number of spellings found for it; beside the
    exact-text zip_totals. Loans whose code cannot be read share a row without
    code, so all cleaned loans are counted."""
    loans = cleaned_small_loans(spark, data_dir).withColumn("Zip5", five_digit_zip("Zip"))
    # One pass: totals per (five-digit code, spelling), then per code.
    per_spelling = loans.groupBy("Zip5", "Zip").agg(
        F.count("LoanAmount").alias("_n"), exact_sum().alias("_cents"), F.sum("JobsRetained").alias("_jobs")
    )
    per_code = per_spelling.groupBy("Zip5").agg(
        F.sum("_n").alias("_n"), F.sum("_cents").alias("_cents"), F.sum("_jobs").alias("_jobs"), F.count(F.lit(1)).alias("_s")
    )
    return per_code.select(
        "Zip5",
        F.col("_n").cast("bigint").alias("Loan_Count"),
        (dollars("_cents") / F.lit(MILLION)).alias("Loan_Amount"),
        (F.col("_jobs").cast("double") / F.lit(THOUSAND)).alias("Jobs_Retained"),
        F.col("_s").cast("bigint").alias("spellings"),
    )


ZIP5_TOTALS_SQL = f"""
WITH {CLEANED_LOANS_CTE},
z AS (SELECT *, CASE WHEN regexp_matches(Zip, '^([0-9]{{1,5}})(-[0-9]{{4}})?$')
                     THEN lpad(regexp_extract(Zip, '^([0-9]{{1,5}})(-[0-9]{{4}})?$', 1), 5, '0') END AS Zip5
      FROM cleaned_loans)
SELECT Zip5, {SCALED_TOTALS_SQL}, count(DISTINCT Zip) AS spellings FROM z GROUP BY Zip5
"""


def lender_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lender names written in more than one letter case: one row per spelling,
    with its loans and dollars, the number of spellings of the name and the
    spelling's share of the name's loans.

    Loans are aggregated per exact spelling first; the windows run over those
    grouped rows, partitioned by the case-folded name.
    """
    per_spelling = group_totals(cleaned_small_loans(spark, data_dir), ["Lender"], scaled=False).withColumn(
        "name_key", F.upper("Lender")
    )
    by_name = Window.partitionBy("name_key")
    out = per_spelling.select(
        "name_key",
        "Lender",
        "Loan_Count",
        "Loan_Amount",
        F.count(F.lit(1)).over(by_name).alias("spellings"),
        share_of_total("Loan_Count", "name_key").alias("share_of_name"),
    )
    return out.where(F.col("spellings") > 1)


LENDER_NAME_VARIANTS_SQL = f"""
WITH {CLEANED_LOANS_CTE},
l AS (SELECT upper(Lender) AS name_key, Lender, count(*) AS Loan_Count,
             CAST(SUM(CAST(LoanAmount AS DECIMAL(18,2))) AS DOUBLE) AS Loan_Amount
      FROM cleaned_loans GROUP BY Lender),
w AS (SELECT *, count(*) OVER (PARTITION BY name_key) AS spellings,
             Loan_Count / CAST(SUM(Loan_Count) OVER (PARTITION BY name_key) AS DOUBLE) AS share_of_name FROM l)
SELECT * FROM w WHERE spellings > 1
"""


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities of one state written in more than one way (case, surrounding
    blanks, accents): one row per spelling, with its loans and dollars, the
    number of spellings of the city and the spelling's share of its loans.

    Loans are aggregated per exact (state, city) first; the windows run over
    those grouped rows, partitioned by state and spelling key.
    """
    per_spelling = group_totals(cleaned_small_loans(spark, data_dir), ["State", "City"], scaled=False).withColumn(
        "city_key", spelling_key("City")
    )
    by_city = Window.partitionBy("State", "city_key")
    out = per_spelling.select(
        "State",
        "city_key",
        "City",
        "Loan_Count",
        "Loan_Amount",
        F.count(F.lit(1)).over(by_city).alias("spellings"),
        share_of_total("Loan_Count", "State", "city_key").alias("share_of_city"),
    )
    return out.where(F.col("spellings") > 1)


CITY_SPELLING_GROUPS_SQL = f"""
WITH {CLEANED_LOANS_CTE},
c AS (SELECT State, upper(trim(translate(City, '{ACCENTED}', '{PLAIN}'))) AS city_key, City, count(*) AS Loan_Count,
             CAST(SUM(CAST(LoanAmount AS DECIMAL(18,2))) AS DOUBLE) AS Loan_Amount
      FROM cleaned_loans GROUP BY State, City),
w AS (SELECT *, count(*) OVER (PARTITION BY State, city_key) AS spellings,
             Loan_Count / CAST(SUM(Loan_Count) OVER (PARTITION BY State, city_key) AS DOUBLE) AS share_of_city FROM c)
SELECT * FROM w WHERE spellings > 1
"""

# The named jobs of this module.
JOBS = [
    "state_totals",
    "city_totals",
    "zip_totals",
    "district_totals",
    "state_sector_totals",
    "race_totals",
    "gender_totals",
    "veteran_totals",
    "lender_totals",
    "nonprofit_split",
    "business_type_report",
    "top_business_types",
    "top_business_types_coverage",
    "approvals_by_date",
    "state_daily_approvals",
    "lender_concentration",
    "distinct_counts",
    "approx_distinct_counts",
    "unanswered_rates",
    "state_amount_histograms",
    "large_loan_band_estimates",
    "lender_state_coverage",
    "state_business_type_mix",
    "zip5_totals",
    "lender_name_variants",
    "city_spelling_groups",
]
