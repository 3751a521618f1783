"""Scorecards against business counts, and the reports read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import scorecard as S
from loanlens.operators.ranking import top_bottom
from loanlens.plans.common import CLEANED_LOANS_CTE, SCALED_TOTALS_SQL, cleaned_small_loans, round_even_sql
from loanlens.sources.store import TableStore
from loanlens.sources.tables import LoanTables


def state_scorecard_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state scorecard, derived lazily (not written)."""
    counts = LoanTables(spark, data_dir).state_business_counts()
    return S.scorecard(cleaned_small_loans(spark, data_dir), counts, S.STATE)


def state_scorecard(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Scorecard per state, written as the state scorecard table."""
    return (store or TableStore(spark)).write(state_scorecard_frame(spark, data_dir), "state_scorecard")


def sector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard per sector label (codes sharing a label form one group); JR_LA rounded to 2 places."""
    counts = LoanTables(spark, data_dir).sector_business_counts()
    return S.scorecard(cleaned_small_loans(spark, data_dir), counts, S.SECTOR)


def industry_group_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard per four-digit industry group."""
    counts = LoanTables(spark, data_dir).industry_group_business_counts()
    return S.scorecard(cleaned_small_loans(spark, data_dir), counts, S.INDUSTRY_GROUP)


def industry_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard per six-digit industry."""
    counts = LoanTables(spark, data_dir).industry_business_counts()
    return S.scorecard(cleaned_small_loans(spark, data_dir), counts, S.INDUSTRY)


def scorecard_sql(names: S.ScorecardNames, counts_table: str) -> str:
    """Reference SQL of one scorecard."""
    jr_la = "Jobs_Retained / NULLIF(Loan_Amount, 0)"
    if names.jr_la_digits is not None:
        jr_la = round_even_sql(jr_la, names.jr_la_digits)
    k, n = names.key, names.count_col
    return f"""
WITH {CLEANED_LOANS_CTE},
totals AS (
  SELECT {k}, {SCALED_TOTALS_SQL}, SUM(CAST(LoanAmount AS DECIMAL(18,2))) AS exact_amount
  FROM cleaned_loans GROUP BY {k}
),
joined AS (SELECT t.*, c.{n} FROM totals t JOIN {counts_table} c ON t.{k} = c.{k}),
scored AS (
  SELECT {k}, Loan_Count, Loan_Amount, Jobs_Retained, CAST({n} AS BIGINT) AS {n},
         {jr_la} AS JR_LA,
         Loan_Count / NULLIF(CAST({n} AS DOUBLE), 0) AS Percent_Funded,
         CAST(SUM(exact_amount) OVER () AS DOUBLE) / SUM(Loan_Count) OVER () AS {names.overall_avg},
         1000000.0 * Loan_Amount / Loan_Count AS {names.group_avg}
  FROM joined
)
SELECT *, {names.group_avg} - {names.overall_avg} AS {names.versus},
       {names.group_avg} / {names.overall_avg} AS {names.index}
FROM scored
"""


STATE_SCORECARD_SQL = scorecard_sql(S.STATE, "state_business_counts")
SECTOR_SCORECARD_SQL = scorecard_sql(S.SECTOR, "sector_business_counts")
INDUSTRY_GROUP_SCORECARD_SQL = scorecard_sql(S.INDUSTRY_GROUP, "industry_group_business_counts")
INDUSTRY_SCORECARD_SQL = scorecard_sql(S.INDUSTRY, "industry_business_counts")


def sector_index_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's loan-size index split at par into the part up to 1 and the excess."""
    return S.index_split(sector_scorecard(spark, data_dir), "NAICS_Sector", "P_Sector_vs_Avg")


SECTOR_INDEX_SPLIT_SQL = f"""
WITH card AS ({SECTOR_SCORECARD_SQL})
SELECT NAICS_Sector, P_Sector_vs_Avg AS index, least(P_Sector_vs_Avg, 1.0) AS up_to_par,
       greatest(P_Sector_vs_Avg - 1.0, 0.0) AS excess
FROM card
"""


def top_bottom_industry_groups(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The industry groups with the highest and the lowest loan-size index."""
    card = industry_group_scorecard(spark, data_dir)
    return top_bottom(card, "NAICS_Industry_Group", "P_Industry_Group_vs_Avg", k, ("Loan_Count", "Loan_Amount"))


def top_bottom_industries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The six-digit industries with the highest and the lowest loan-size index."""
    card = industry_scorecard(spark, data_dir)
    return top_bottom(card, "NAICS_Industry", "P_Industry_vs_Avg", k, ("Loan_Count", "Loan_Amount"))


def top_bottom_sql(card_sql: str, key: str, metric: str, k: int = 10) -> str:
    return f"""
WITH card AS ({card_sql}),
ranked AS (
  SELECT 'top' AS "end", CAST(row_number() OVER (ORDER BY {metric} DESC, {key} ASC) AS INTEGER) AS rank,
         {key}, {metric}, Loan_Count, Loan_Amount FROM card WHERE {metric} IS NOT NULL
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY {metric} ASC, {key} ASC) AS INTEGER),
         {key}, {metric}, Loan_Count, Loan_Amount FROM card WHERE {metric} IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= {k}
"""


TOP_BOTTOM_INDUSTRY_GROUPS_SQL = top_bottom_sql(INDUSTRY_GROUP_SCORECARD_SQL, "NAICS_Industry_Group", "P_Industry_Group_vs_Avg")
TOP_BOTTOM_INDUSTRIES_SQL = top_bottom_sql(INDUSTRY_SCORECARD_SQL, "NAICS_Industry", "P_Industry_vs_Avg")


def state_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: loans in thousands, dollars in millions, businesses in millions."""
    return S.scatter_points(state_scorecard_frame(spark, data_dir))


STATE_SCATTER_POINTS_SQL = f"""
WITH card AS ({STATE_SCORECARD_SQL})
SELECT State, Loan_Count / 1000.0 AS loans_k, Loan_Amount AS amount_m, NAICS_Business_count / 1000000.0 AS businesses_m
FROM card
"""


def linear_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """How linearly loans and dollars per state follow the number of businesses."""
    return S.linear_relationship(state_scorecard_frame(spark, data_dir), "NAICS_Business_count", ["Loan_Count", "Loan_Amount"])


def _regression_sql(y: str) -> str:
    x = "CAST(NAICS_Business_count AS DOUBLE)"
    yy = f"CAST({y} AS DOUBLE)"
    return f"""SELECT '{y}' AS y_column, CAST(regr_count({yy}, {x}) AS BIGINT) AS n,
  CASE WHEN regr_sxx({yy}, {x}) > 0 THEN regr_sxy({yy}, {x}) / regr_sxx({yy}, {x}) END AS slope,
  CASE WHEN regr_sxx({yy}, {x}) > 0 THEN regr_avgy({yy}, {x}) - regr_sxy({yy}, {x}) / regr_sxx({yy}, {x}) * regr_avgx({yy}, {x}) END AS intercept,
  CASE WHEN regr_sxx({yy}, {x}) > 0 AND regr_syy({yy}, {x}) > 0
       THEN regr_sxy({yy}, {x}) * regr_sxy({yy}, {x}) / (regr_sxx({yy}, {x}) * regr_syy({yy}, {x})) END AS r2
FROM card"""


LINEAR_RELATIONSHIP_SQL = f"""
WITH card AS ({STATE_SCORECARD_SQL})
{_regression_sql("Loan_Count")}
UNION ALL
{_regression_sql("Loan_Amount")}
"""


def state_jobs_per_dollar_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's JR_LA against the unweighted mean over states."""
    return S.versus_group_mean(state_scorecard_frame(spark, data_dir), "State", "JR_LA")


def state_percent_funded_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's Percent_Funded against the unweighted mean over states."""
    return S.versus_group_mean(state_scorecard_frame(spark, data_dir), "State", "Percent_Funded", mean_digits=4)


def versus_mean_sql(metric: str, mean_digits: int | None = None) -> str:
    extra = f", {round_even_sql('mean_value', mean_digits)} AS mean_rounded" if mean_digits is not None else ""
    return f"""
WITH card AS ({STATE_SCORECARD_SQL}),
v AS (SELECT State, {metric} AS value, avg({metric}) OVER () AS mean_value FROM card)
SELECT State, value, mean_value, value - mean_value AS difference, value > mean_value AS above_mean{extra}
FROM v
"""


STATE_JOBS_PER_DOLLAR_VS_MEAN_SQL = versus_mean_sql("JR_LA")
STATE_PERCENT_FUNDED_VS_MEAN_SQL = versus_mean_sql("Percent_Funded", 4)

# The named jobs of this module.
JOBS = [
    "state_scorecard",
    "sector_scorecard",
    "industry_group_scorecard",
    "industry_scorecard",
    "sector_index_split",
    "top_bottom_industry_groups",
    "top_bottom_industries",
    "state_scatter_points",
    "linear_relationship",
    "state_jobs_per_dollar_vs_mean",
    "state_percent_funded_vs_mean",
]
