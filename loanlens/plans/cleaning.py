"""Loading, cleaning, labelling and the checks around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.text import strip_range_prefix
from loanlens.operators import cleaning as C
from loanlens.operators import hierarchy as H
from loanlens.operators.aggregates import dollars, exact_sum, share_of_total
from loanlens.operators.dimensions import bounded_broadcast
from loanlens.operators.profile import union_all
from loanlens.plans.common import (
    CLEANED_LOANS_CTE,
    SMALL_COLUMNS,
    cleaned_cte,
    cleaned_large_loans,
    cleaned_small_loans,
    write_cleaned,
)
from loanlens.sources.store import TableStore
from loanlens.sources.tables import LoanTables

LOOKUP_TABLES = [
    "sector_codes",
    "industry_group_codes",
    "industry_codes",
    "state_business_counts",
    "sector_business_counts",
    "industry_group_business_counts",
    "industry_business_counts",
]


def load_small_loans(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Read the raw small-loan file under its declared 14-column schema and store
    it unchanged as the loan table (repeats, header-line rows and NaN kept)."""
    raw = LoanTables(spark, data_dir).small_loans()
    return (store or TableStore(spark)).write(raw, "small_loans")


LOAD_SMALL_LOANS_SQL = "SELECT * FROM small_loans"


def load_large_loans(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Read the raw large-loan file under its declared 16-column schema and store it unchanged."""
    raw = LoanTables(spark, data_dir).large_loans()
    return (store or TableStore(spark)).write(raw, "large_loans")


LOAD_LARGE_LOANS_SQL = "SELECT * FROM large_loans"


def clean_loans(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build, write and return the cleaned, industry-labelled loan table."""
    return write_cleaned(spark, data_dir, "small_loans", store)


CLEAN_LOANS_SQL = f"WITH {CLEANED_LOANS_CTE} SELECT * FROM cleaned_loans"


def clean_large_loans(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Apply the same cleaning and labelling to the large-loan file and write it."""
    return write_cleaned(spark, data_dir, "large_loans", store)


CLEAN_LARGE_LOANS_SQL = f"WITH {cleaned_cte('large_loans', 'cleaned_large')} SELECT * FROM cleaned_large"


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LoanTables(spark, data_dir)
    return C.classify_loans(t.small_loans(), *t.code_lookups())


def rejected_loans(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Quarantine every raw loan that cleaning removes, with the first rule it fails,
    and write the quarantine table."""
    rejects = C.rejected_loans(_classified(spark, data_dir))
    return (store or TableStore(spark)).write(rejects, "rejected_loans")


def _raw_with_codes_sql(table: str = "small_loans") -> str:
    return (
        f"SELECT *, TRY_CAST(substr(CAST(NAICSCode AS VARCHAR), 1, 2) AS INTEGER) AS _sc, "
        f"TRY_CAST(substr(CAST(NAICSCode AS VARCHAR), 1, 4) AS INTEGER) AS _gc FROM {table}"
    )


_INCOMPLETE_SQL = " OR ".join(
    [f"r.{c} IS NULL" for c in SMALL_COLUMNS if c != "NonProfit"] + ["isnan(r.LoanAmount)"]
)
_REASON_SQL = f"""CASE WHEN {_INCOMPLETE_SQL} THEN 'incomplete'
      WHEN s.NAICS_Sector_Code IS NULL THEN 'sector'
      WHEN g.NAICS_Industry_Group_Code IS NULL THEN 'industry_group'
      WHEN i.NAICSCode IS NULL THEN 'industry'
      WHEN s.NAICS_Sector IS NULL OR g.NAICS_Industry_Group IS NULL OR i.NAICS_Industry IS NULL THEN 'label'
 END"""

REJECTED_LOANS_SQL = f"""
WITH r AS ({_raw_with_codes_sql()}),
classified AS (
  SELECT {", ".join(f"r.{c}" for c in SMALL_COLUMNS)}, {_REASON_SQL} AS reject_reason
  FROM r
  LEFT JOIN sector_codes s ON r._sc = s.NAICS_Sector_Code
  LEFT JOIN industry_group_codes g ON r._gc = g.NAICS_Industry_Group_Code
  LEFT JOIN industry_codes i ON r.NAICSCode = i.NAICSCode
)
SELECT * FROM classified WHERE reject_reason IS NOT NULL
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans kept and lost at each cleaning stage, as a share of the raw file."""
    return C.cleaning_funnel(_classified(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
WITH base AS ({_raw_with_codes_sql()}),
complete AS (SELECT * FROM base WHERE NOT ({_INCOMPLETE_SQL.replace("r.", "")})),
j1 AS (SELECT c.*, s.NAICS_Sector FROM complete c JOIN sector_codes s ON c._sc = s.NAICS_Sector_Code),
j2 AS (SELECT j1.*, g.NAICS_Industry_Group FROM j1 JOIN industry_group_codes g ON j1._gc = g.NAICS_Industry_Group_Code),
j3 AS (SELECT j2.*, i.NAICS_Industry FROM j2 JOIN industry_codes i ON j2.NAICSCode = i.NAICSCode),
j4 AS (SELECT * FROM j3 WHERE NAICS_Sector IS NOT NULL AND NAICS_Industry_Group IS NOT NULL AND NAICS_Industry IS NOT NULL),
stages AS (
  SELECT 1 AS stage_order, 'raw' AS stage, (SELECT count(*) FROM base) AS rows_kept
  UNION ALL SELECT 2, 'null_drop', (SELECT count(*) FROM complete)
  UNION ALL SELECT 3, 'sector_join', (SELECT count(*) FROM j1)
  UNION ALL SELECT 4, 'industry_group_join', (SELECT count(*) FROM j2)
  UNION ALL SELECT 5, 'industry_join', (SELECT count(*) FROM j3)
  UNION ALL SELECT 6, 'final_null_drop', (SELECT count(*) FROM j4)
)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(rows_kept AS BIGINT) AS rows_kept,
       CAST(COALESCE(lag(rows_kept) OVER (ORDER BY stage_order) - rows_kept, 0) AS BIGINT) AS rows_lost,
       100.0 * rows_kept / (SELECT count(*) FROM base) AS percent_of_raw
FROM stages
"""


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and repeated keys of every lookup and business-count table."""
    t = LoanTables(spark, data_dir)
    return H.lookup_key_audit({name: t.read(name) for name in LOOKUP_TABLES})


def _audit_sql(table: str, key: str, value: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
  count(DISTINCT {key}) AS distinct_keys,
  (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys,
  count(*) FILTER (WHERE {key} IS NULL) AS null_keys, count(*) FILTER (WHERE {value} IS NULL) AS null_values
FROM {table}"""


_LOOKUP_KEYS = {
    "sector_codes": ("NAICS_Sector_Code", "NAICS_Sector"),
    "industry_group_codes": ("NAICS_Industry_Group_Code", "NAICS_Industry_Group"),
    "industry_codes": ("NAICSCode", "NAICS_Industry"),
    "state_business_counts": ("State", "NAICS_Business_count"),
    "sector_business_counts": ("NAICS_Sector", "NAICS_Sector_Count"),
    "industry_group_business_counts": ("NAICS_Industry_Group", "NAICS_Industry_Group_Count"),
    "industry_business_counts": ("NAICS_Industry", "NAICS_Industry_Count"),
}
LOOKUP_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_audit_sql(t, k, v) for t, (k, v) in _LOOKUP_KEYS.items())


def industry_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each six-digit industry code resolved to its group and sector, as one dimension."""
    return H.industry_hierarchy(*LoanTables(spark, data_dir).code_lookups())


INDUSTRY_HIERARCHY_SQL = """
SELECT i.NAICSCode, i.NAICS_Industry, g.NAICS_Industry_Group_Code, g.NAICS_Industry_Group,
       s.NAICS_Sector_Code, s.NAICS_Sector
FROM industry_codes i
JOIN industry_group_codes g ON TRY_CAST(substr(CAST(i.NAICSCode AS VARCHAR), 1, 4) AS INTEGER) = g.NAICS_Industry_Group_Code
JOIN sector_codes s ON TRY_CAST(substr(CAST(i.NAICSCode AS VARCHAR), 1, 2) AS INTEGER) = s.NAICS_Sector_Code
"""


def business_count_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that industry-group business counts add up to their sector's count."""
    t = LoanTables(spark, data_dir)
    return H.business_count_rollup_check(
        t.sector_codes(), t.industry_group_codes(), t.sector_business_counts(), t.industry_group_business_counts()
    )


BUSINESS_COUNT_ROLLUP_CHECK_SQL = """
WITH gs AS (
  SELECT s.NAICS_Sector, SUM(gc.NAICS_Industry_Group_Count) AS group_count_sum
  FROM industry_group_business_counts gc
  JOIN industry_group_codes g ON gc.NAICS_Industry_Group = g.NAICS_Industry_Group
  JOIN sector_codes s ON TRY_CAST(substr(CAST(g.NAICS_Industry_Group_Code AS VARCHAR), 1, 2) AS INTEGER) = s.NAICS_Sector_Code
  GROUP BY s.NAICS_Sector
)
SELECT c.NAICS_Sector, c.NAICS_Sector_Count AS sector_count,
       CAST(COALESCE(gs.group_count_sum, 0) AS BIGINT) AS group_count_sum,
       CAST(c.NAICS_Sector_Count - COALESCE(gs.group_count_sum, 0) AS BIGINT) AS difference
FROM sector_business_counts c LEFT JOIN gs ON c.NAICS_Sector = gs.NAICS_Sector
"""


def unused_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchy codes listed in the lookups that no cleaned loan uses, per level."""
    t = LoanTables(spark, data_dir)
    return H.unused_codes(cleaned_small_loans(spark, data_dir), *t.code_lookups())


UNUSED_CODES_SQL = f"""
WITH {CLEANED_LOANS_CTE}
SELECT 'sector' AS level, s.NAICS_Sector_Code AS code, s.NAICS_Sector AS label FROM sector_codes s
WHERE NOT EXISTS (SELECT 1 FROM cleaned_loans c WHERE c.NAICS_Sector_Code = s.NAICS_Sector_Code)
UNION ALL
SELECT 'industry_group', g.NAICS_Industry_Group_Code, g.NAICS_Industry_Group FROM industry_group_codes g
WHERE NOT EXISTS (SELECT 1 FROM cleaned_loans c WHERE c.NAICS_Industry_Group_Code = g.NAICS_Industry_Group_Code)
UNION ALL
SELECT 'industry', i.NAICSCode, i.NAICS_Industry FROM industry_codes i
WHERE NOT EXISTS (SELECT 1 FROM cleaned_loans c WHERE c.NAICSCode = i.NAICSCode)
"""


def loans_in_scope_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned loans of the states and district that have a business count (no territories)."""
    counts = bounded_broadcast(LoanTables(spark, data_dir).state_business_counts().select("State"))
    return C.restrict_to(cleaned_small_loans(spark, data_dir), counts, "State", broadcast_allowed=False)


LOANS_IN_SCOPE_STATES_SQL = f"""
WITH {CLEANED_LOANS_CTE}
SELECT * FROM cleaned_loans WHERE State IN (SELECT State FROM state_business_counts)
"""


def denominator_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of cleaned loans that the business-count join drops, per level, with their loans.

    One pass over the loans adds them up per state and industry; these few
    groups are stacked once per level, added up again and anti-joined with the
    stacked count labels.
    """
    t = LoanTables(spark, data_dir)
    loans = cleaned_small_loans(spark, data_dir)
    levels = [
        ("state", "State", t.state_business_counts()),
        ("sector", "NAICS_Sector", t.sector_business_counts()),
        ("industry_group", "NAICS_Industry_Group", t.industry_group_business_counts()),
        ("industry", "NAICS_Industry", t.industry_business_counts()),
    ]
    grouped = loans.groupBy(*[key for _, key, _ in levels]).agg(F.count(F.lit(1)).alias("_n"), exact_sum().alias("_amt"))
    stacked = grouped.select(
        "_n",
        "_amt",
        F.explode(
            F.array(*[F.struct(F.lit(level).alias("level"), F.col(key).alias("group_value")) for level, key, _ in levels])
        ).alias("lv"),
    ).select("lv.level", "lv.group_value", "_n", "_amt")
    totals = stacked.groupBy("level", "group_value").agg(
        F.sum("_n").alias("Loan_Count"), dollars(F.sum("_amt")).alias("Loan_Amount")
    )
    labels = union_all([counts.select(F.lit(level).alias("level"), F.col(key).alias("group_value")) for level, key, counts in levels])
    return totals.join(bounded_broadcast(labels), ["level", "group_value"], "left_anti")


DENOMINATOR_MISSES_SQL = f"""
WITH {CLEANED_LOANS_CTE},
stacked AS (
  SELECT 'state' AS level, State AS group_value, LoanAmount FROM cleaned_loans c
  WHERE NOT EXISTS (SELECT 1 FROM state_business_counts b WHERE b.State = c.State)
  UNION ALL
  SELECT 'sector', NAICS_Sector, LoanAmount FROM cleaned_loans c
  WHERE NOT EXISTS (SELECT 1 FROM sector_business_counts b WHERE b.NAICS_Sector = c.NAICS_Sector)
  UNION ALL
  SELECT 'industry_group', NAICS_Industry_Group, LoanAmount FROM cleaned_loans c
  WHERE NOT EXISTS (SELECT 1 FROM industry_group_business_counts b WHERE b.NAICS_Industry_Group = c.NAICS_Industry_Group)
  UNION ALL
  SELECT 'industry', NAICS_Industry, LoanAmount FROM cleaned_loans c
  WHERE NOT EXISTS (SELECT 1 FROM industry_business_counts b WHERE b.NAICS_Industry = c.NAICS_Industry)
)
SELECT level, group_value, count(*) AS Loan_Count,
       CAST(SUM(CAST(LoanAmount AS DECIMAL(18,2))) AS DOUBLE) AS Loan_Amount
FROM stacked GROUP BY level, group_value
"""


def large_loans_by_sector_and_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned loans over $150k per sector and loan band, with jobs and the band's share of the sector."""
    large = cleaned_large_loans(spark, data_dir)
    grouped = large.groupBy("NAICS_Sector", "LoanRange").agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum("JobsRetained").cast("bigint").alias("jobs_retained")
    )
    return grouped.select(
        "NAICS_Sector",
        "LoanRange",
        strip_range_prefix("LoanRange").alias("Adj_Loan_Range"),
        "loan_count",
        "jobs_retained",
        share_of_total("loan_count", "NAICS_Sector").alias("share_of_sector"),
    )


LARGE_LOANS_BY_SECTOR_AND_RANGE_SQL = f"""
WITH {cleaned_cte("large_loans", "cleaned_large")}
SELECT NAICS_Sector, LoanRange, substr(LoanRange, 3) AS Adj_Loan_Range, count(*) AS loan_count,
       CAST(SUM(JobsRetained) AS BIGINT) AS jobs_retained,
       count(*) / SUM(count(*)) OVER (PARTITION BY NAICS_Sector) AS share_of_sector
FROM cleaned_large GROUP BY NAICS_Sector, LoanRange
"""

# The named jobs of this module.
JOBS = [
    "load_small_loans",
    "load_large_loans",
    "clean_loans",
    "clean_large_loans",
    "rejected_loans",
    "cleaning_funnel",
    "lookup_key_audit",
    "industry_hierarchy",
    "business_count_rollup_check",
    "unused_codes",
    "loans_in_scope_states",
    "denominator_misses",
    "large_loans_by_sector_and_range",
]
