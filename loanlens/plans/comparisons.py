"""States compared by sector, by inhabitants and by their mix of industries,
and all group summaries as one ordered report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.numeric import round_half_even
from loanlens.functions.text import short_labels
from loanlens.operators.aggregates import MILLION, THOUSAND, dollars, exact_sum, group_totals
from loanlens.operators.dimensions import bounded_broadcast
from loanlens.plans.common import CLEANED_LOANS_CTE, SCALED_TOTALS_SQL, cleaned_small_loans, round_even_sql
from loanlens.schemas import DEMOGRAPHIC_COLUMNS
from loanlens.sources.tables import LoanTables


def sector_state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard of every sector within each state, against the state's own
    number of businesses in the sector; averages are taken within the state."""
    keys = ["State", "NAICS_Sector"]
    counts = LoanTables(spark, data_dir).read("state_sector_business_counts")
    listed = counts.groupBy(*keys).agg(F.sum("NAICS_State_Sector_Count").alias("NAICS_State_Sector_Count"))
    totals = group_totals(cleaned_small_loans(spark, data_dir), keys, keep_exact=True).join(bounded_broadcast(listed), keys)
    state = Window.partitionBy("State")
    average = F.try_divide(dollars(F.sum("_amount_exact").over(state)), F.sum("Loan_Count").over(state).cast("double"))
    scored = totals.select(
        *keys,
        "Loan_Count",
        "Loan_Amount",
        "Jobs_Retained",
        "NAICS_State_Sector_Count",
        round_half_even(F.try_divide("Jobs_Retained", "Loan_Amount"), 2).alias("JR_LA"),
        F.try_divide(F.col("Loan_Count").cast("double"), F.col("NAICS_State_Sector_Count").cast("double")).alias("Percent_Funded"),
        average.alias("Avg_Loan_Size"),
        F.try_divide(F.col("Loan_Amount") * MILLION, F.col("Loan_Count").cast("double")).alias("Sector_Avg"),
    )
    return scored.select(
        "*",
        (F.col("Sector_Avg") - F.col("Avg_Loan_Size")).alias("Sector_vs_Avg"),
        F.try_divide("Sector_Avg", "Avg_Loan_Size").alias("P_Sector_vs_Avg"),
    )


SECTOR_STATE_SCORECARD_SQL = f"""
WITH {CLEANED_LOANS_CTE},
t AS (SELECT State, NAICS_Sector, {SCALED_TOTALS_SQL} FROM cleaned_loans GROUP BY ALL),
n AS (SELECT State, NAICS_Sector, CAST(SUM(NAICS_State_Sector_Count) AS BIGINT) AS NAICS_State_Sector_Count
      FROM state_sector_business_counts GROUP BY ALL),
s AS (SELECT t.*, n.NAICS_State_Sector_Count,
             {round_even_sql("Jobs_Retained / NULLIF(Loan_Amount, 0)", 2)} AS JR_LA,
             Loan_Count / NULLIF(CAST(NAICS_State_Sector_Count AS DOUBLE), 0) AS Percent_Funded,
             1000000.0 * SUM(Loan_Amount) OVER w / SUM(Loan_Count) OVER w AS Avg_Loan_Size,
             1000000.0 * Loan_Amount / Loan_Count AS Sector_Avg
      FROM t JOIN n ON t.State = n.State AND t.NAICS_Sector = n.NAICS_Sector WINDOW w AS (PARTITION BY t.State))
SELECT *, Sector_Avg - Avg_Loan_Size AS Sector_vs_Avg, Sector_Avg / NULLIF(Avg_Loan_Size, 0) AS P_Sector_vs_Avg FROM s
"""


def state_per_capita_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, dollars and jobs per inhabitant of each state, against all states together."""
    population = LoanTables(spark, data_dir).read("state_population")
    totals = group_totals(cleaned_small_loans(spark, data_dir), ["State"], keep_exact=True).join(bounded_broadcast(population), "State")
    people = F.col("Population").cast("double")
    everywhere = Window.partitionBy()
    national = F.try_divide(dollars(F.sum("_amount_exact").over(everywhere)), F.sum("Population").over(everywhere).cast("double"))
    return totals.select(
        "State",
        "Loan_Count",
        "Loan_Amount",
        "Jobs_Retained",
        "Population",
        F.try_divide(F.col("Loan_Count") * THOUSAND, people).alias("Loans_per_1000"),
        F.try_divide(dollars("_amount_exact"), people).alias("Dollars_per_Person"),
        F.try_divide(F.col("Jobs_Retained") * MILLION, people).alias("Jobs_per_1000"),
        national.alias("Natl_Dollars_per_Person"),
    ).withColumn("P_State_vs_Natl", F.try_divide("Dollars_per_Person", "Natl_Dollars_per_Person"))


STATE_PER_CAPITA_REPORT_SQL = f"""
WITH {CLEANED_LOANS_CTE},
t AS (SELECT State, {SCALED_TOTALS_SQL} FROM cleaned_loans GROUP BY State),
s AS (SELECT t.*, Population, 1000.0 * Loan_Count / NULLIF(Population, 0) AS Loans_per_1000,
             1000000.0 * Loan_Amount / NULLIF(Population, 0) AS Dollars_per_Person,
             1000000.0 * Jobs_Retained / NULLIF(Population, 0) AS Jobs_per_1000,
             1000000.0 * SUM(Loan_Amount) OVER () / NULLIF(SUM(Population) OVER (), 0) AS Natl_Dollars_per_Person
      FROM t JOIN state_population p ON t.State = p.State)
SELECT *, Dollars_per_Person / NULLIF(Natl_Dollars_per_Person, 0) AS P_State_vs_Natl FROM s
"""


def state_industry_mix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a state's loans are larger, and keep more jobs per dollar, than
    its mix of industries explains.

    Everything derives from one aggregation per state and industry; the
    industry rates are windows over these few rows.
    """
    loans = cleaned_small_loans(spark, data_dir)
    grouped = loans.groupBy("State", "NAICS_Industry").agg(
        F.count(F.lit(1)).alias("n"), exact_sum().alias("cents"), F.sum("JobsRetained").alias("jobs")
    )
    industry = Window.partitionBy("NAICS_Industry")
    amount = dollars("cents")
    industry_amount = dollars(F.sum("cents").over(industry))
    expected = grouped.select(
        "State",
        "n",
        "cents",
        "jobs",
        (F.col("n") * industry_amount / F.sum("n").over(industry)).alias("expected_amount"),
        (amount * F.coalesce(F.try_divide(F.sum("jobs").over(industry).cast("double"), industry_amount), F.lit(0.0))).alias("expected_jobs"),
    )
    states = expected.groupBy("State").agg(
        F.sum("n").alias("Loan_Count"),
        dollars(F.sum("cents")).alias("amount"),
        F.sum("jobs").cast("double").alias("jobs"),
        F.sum("expected_amount").alias("expected_amount"),
        F.sum("expected_jobs").alias("expected_jobs"),
    )
    loan_count = F.col("Loan_Count").cast("double")
    return states.select(
        "State",
        "Loan_Count",
        F.try_divide("amount", loan_count).alias("State_Avg"),
        F.try_divide("expected_amount", loan_count).alias("Expected_Avg"),
        F.try_divide("amount", "expected_amount").alias("Size_Index"),
        F.try_divide(F.col("jobs") * THOUSAND, F.col("amount")).alias("JR_LA"),
        F.try_divide(F.col("expected_jobs") * THOUSAND, F.col("amount")).alias("Expected_JR_LA"),
        F.try_divide("jobs", "expected_jobs").alias("Jobs_Index"),
    )


STATE_INDUSTRY_MIX_INDEX_SQL = f"""
WITH {CLEANED_LOANS_CTE},
i AS (SELECT NAICS_Industry, AVG(LoanAmount) AS mean, COALESCE(SUM(JobsRetained) / NULLIF(SUM(LoanAmount), 0), 0) AS rate
      FROM cleaned_loans GROUP BY NAICS_Industry),
s AS (SELECT State, count(*) AS Loan_Count, AVG(LoanAmount) AS State_Avg, AVG(mean) AS Expected_Avg,
             1000.0 * SUM(JobsRetained) / NULLIF(SUM(LoanAmount), 0) AS JR_LA,
             1000.0 * SUM(LoanAmount * rate) / NULLIF(SUM(LoanAmount), 0) AS Expected_JR_LA
      FROM cleaned_loans c JOIN i ON c.NAICS_Industry = i.NAICS_Industry GROUP BY State)
SELECT State, Loan_Count, State_Avg, Expected_Avg, State_Avg / NULLIF(Expected_Avg, 0) AS Size_Index,
       JR_LA, Expected_JR_LA, JR_LA / NULLIF(Expected_JR_LA, 0) AS Jobs_Index FROM s
"""

SUMMARIES = ["State", "NAICS_Sector", "NAICS_Industry_Group", "NAICS_Industry", "BusinessType", "NonProfit", *DEMOGRAPHIC_COLUMNS]


def _short_sectors(sectors: DataFrame) -> dict[str, str]:
    """Each sector's first words, as few as tell it from the other sectors."""
    names = sorted({r[0] for r in sectors.select("NAICS_Sector").where("NAICS_Sector is not null").distinct().collect()})
    short = {}
    for name in names:
        words = name.split(" ")
        starts = [" ".join(words[:k]).rstrip(",;") for k in range(1, len(words))]
        short[name] = next((s for s in starts if s and not any(o != name and o.startswith(s) for o in names)), name)
    return short


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine group summaries as one report, each in the order of its key.

    The loans are read once and added up by each of the nine keys at the same time,
    so a task hands on no more rows than the keys have values.
    """
    loans = cleaned_small_loans(spark, data_dir)
    keyed = F.explode(F.array(*[F.struct(F.lit(c).alias("summary"), F.col(c).alias("group_value")) for c in SUMMARIES]))
    totals = (
        loans.select("LoanAmount", "JobsRetained", keyed.alias("key"))
        .groupBy("key.summary", "key.group_value")
        .agg(F.count("*").alias("Loan_Count"), exact_sum().alias("cents"), F.sum("JobsRetained").alias("jobs"))
    )
    short = short_labels("group_value", _short_sectors(LoanTables(spark, data_dir).sector_codes()))
    unscaled = F.col("summary").isin(DEMOGRAPHIC_COLUMNS)
    return totals.select(
        "summary",
        F.row_number().over(Window.partitionBy("summary").orderBy("group_value")).alias("position"),
        "group_value",
        F.when(F.col("summary") == "NAICS_Sector", short).otherwise(F.col("group_value")).alias("short_label"),
        "Loan_Count",
        (dollars("cents") / F.when(unscaled, 1.0).otherwise(MILLION)).alias("Loan_Amount"),
        (F.col("jobs").cast("double") / F.when(unscaled, 1.0).otherwise(THOUSAND)).alias("Jobs_Retained"),
    )


def summary_report_sql() -> str:
    """Reference SQL of the report without its short labels, whose wording is free."""
    parts = [
        f"SELECT '{c}' AS summary, CAST(row_number() OVER (ORDER BY {c}) AS INTEGER) AS position, {c} AS group_value, "
        f"count(*) AS Loan_Count, CAST(SUM(CAST(LoanAmount AS DECIMAL(18,2))) AS DOUBLE) / {1 if c in DEMOGRAPHIC_COLUMNS else 1_000_000}.0 AS Loan_Amount, "
        f"CAST(SUM(JobsRetained) AS DOUBLE) / {1 if c in DEMOGRAPHIC_COLUMNS else 1_000}.0 AS Jobs_Retained FROM cleaned_loans GROUP BY {c}"
        for c in SUMMARIES
    ]
    return f"WITH {CLEANED_LOANS_CTE} " + " UNION ALL ".join(parts)


# The named jobs of this module.
JOBS = ["sector_state_scorecard", "state_per_capita_report", "state_industry_mix_index", "summary_report"]
