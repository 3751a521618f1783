"""Reports over the raw published files, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.text import strip_range_prefix
from loanlens.operators.arrival import arrival_lateness, lateness_bands
from loanlens.operators import histograms as Hg
from loanlens.operators import profile as P
from loanlens.operators.dimensions import bounded_broadcast, is_small
from loanlens.operators.ranking import preview
from loanlens.plans.common import LARGE_COLUMNS, SMALL_COLUMNS
from loanlens.plans.totals import histogram_sql
from loanlens.schemas import LARGE_LOANS, SMALL_LOANS
from loanlens.sources.tables import LoanTables


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the two raw loan files."""
    t = LoanTables(spark, data_dir)
    return P.table_shape(t.small_loans(), "small_loans").unionByName(P.table_shape(t.large_loans(), "large_loans"))


TABLE_SHAPE_SQL = f"""
SELECT 'small_loans' AS table_name, count(*) AS row_count, CAST({len(SMALL_COLUMNS)} AS INTEGER) AS column_count FROM small_loans
UNION ALL
SELECT 'large_loans', count(*), CAST({len(LARGE_COLUMNS)} AS INTEGER) FROM large_loans
"""


def column_profile_small_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the raw small-loan file: position, name, type, filled count."""
    return P.column_profile(LoanTables(spark, data_dir).small_loans())


def column_profile_large_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the raw large-loan file."""
    return P.column_profile(LoanTables(spark, data_dir).large_loans())


def column_profile_sql(table: str, schema) -> str:
    parts = []
    for i, f in enumerate(schema.fields):
        filled = f"{f.name} IS NOT NULL" + (f" AND NOT isnan({f.name})" if P.type_name(f.dataType) == "double" else "")
        parts.append(
            f"SELECT CAST({i + 1} AS INTEGER) AS position, '{f.name}' AS column_name, '{P.type_name(f.dataType)}' AS data_type, "
            f"count(*) FILTER (WHERE {filled}) AS non_null, count(*) FILTER (WHERE NOT ({filled})) AS null_count FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SMALL_LOANS_SQL = column_profile_sql("small_loans", SMALL_LOANS)
COLUMN_PROFILE_LARGE_LOANS_SQL = column_profile_sql("large_loans", LARGE_LOANS)


def profile_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-by-side column profiles of the two loan files, with columns only one has."""
    t = LoanTables(spark, data_dir)
    return P.profile_compare(t.small_loans(), t.large_loans())


PROFILE_COMPARE_SQL = f"""
WITH s AS ({COLUMN_PROFILE_SMALL_LOANS_SQL}), l AS ({COLUMN_PROFILE_LARGE_LOANS_SQL})
SELECT COALESCE(s.column_name, l.column_name) AS column_name, s.position AS small_position, s.data_type AS small_type,
       s.non_null AS small_non_null, l.position AS large_position, l.data_type AS large_type, l.non_null AS large_non_null,
       (s.position IS NOT NULL AND l.position IS NOT NULL) AS in_both
FROM s FULL OUTER JOIN l ON s.column_name = l.column_name
"""


def distinct_business_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct legal-form values of the raw small-loan file, null included, with row counts."""
    return P.counts_by_value(LoanTables(spark, data_dir).small_loans(), "BusinessType")


DISTINCT_BUSINESS_TYPES_SQL = "SELECT BusinessType, count(*) AS rows FROM small_loans GROUP BY BusinessType"


def loan_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large loans per loan band, with the band label stripped of its two-character prefix."""
    counts = P.counts_by_value(LoanTables(spark, data_dir).large_loans(), "LoanRange", "loan_count")
    return counts.select("LoanRange", strip_range_prefix("LoanRange").alias("Adj_Loan_Range"), "loan_count")


LOAN_RANGE_COUNTS_SQL = "SELECT LoanRange, substr(LoanRange, 3) AS Adj_Loan_Range, count(*) AS loan_count FROM large_loans GROUP BY LoanRange"


def preview_large_loans(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first raw large loans ordered by every column (nulls first), band prefix stripped."""
    first = preview(LoanTables(spark, data_dir).large_loans(), n)
    return first.select("rank", *LARGE_COLUMNS, strip_range_prefix("LoanRange").alias("Adj_Loan_Range"))


PREVIEW_LARGE_LOANS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {", ".join(f"{c} ASC NULLS FIRST" for c in LARGE_COLUMNS)}) AS INTEGER) AS rank,
       {", ".join(LARGE_COLUMNS)}, substr(LoanRange, 3) AS Adj_Loan_Range
FROM large_loans
ORDER BY rank LIMIT 5
"""


def repeated_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw small-loan rows occurring more than once, with their number of copies."""
    return P.repeated_rows(LoanTables(spark, data_dir).small_loans())


REPEATED_LOAN_ROWS_SQL = f"""
SELECT {", ".join(SMALL_COLUMNS)}, count(*) AS copies FROM small_loans
GROUP BY {", ".join(SMALL_COLUMNS)} HAVING count(*) > 1
"""


def loan_amount_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of raw loan amounts under $150k (null and NaN left out)."""
    return Hg.equal_width_histogram(LoanTables(spark, data_dir).small_loans(), "LoanAmount", bins)


LOAN_AMOUNT_HISTOGRAM_SQL = "WITH src AS (SELECT LoanAmount AS x FROM small_loans), " + histogram_sql("src", [])


def amount_jobs_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per cell of a 5,000-dollar by 5-job grid: the amount-against-jobs scatter at scale."""
    return Hg.grid_density(LoanTables(spark, data_dir).small_loans(), "LoanAmount", "JobsRetained", 5000.0, 5)


AMOUNT_JOBS_DENSITY_SQL = """
SELECT CAST(floor(LoanAmount / 5000.0) AS BIGINT) AS amount_cell, CAST(floor(JobsRetained / 5.0) AS BIGINT) AS jobs_cell,
       5000.0 * CAST(floor(LoanAmount / 5000.0) AS BIGINT) AS amount_low, 5 * CAST(floor(JobsRetained / 5.0) AS BIGINT) AS jobs_low,
       count(*) AS loan_count
FROM small_loans WHERE LoanAmount IS NOT NULL AND NOT isnan(LoanAmount) AND JobsRetained IS NOT NULL
GROUP BY 1, 2
"""


def combined_state_loan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per state in both files together, and the share over $150k.

    Both files are stacked, kept to the listed states with a broadcast
    semi-join, and counted per state in one aggregation; the per-state
    counts then meet the state list in a broadcast join.
    """
    t = LoanTables(spark, data_dir)
    states_table = t.state_business_counts().select("State")
    listed = bounded_broadcast(states_table)
    tagged = (
        t.small_loans().select("State", F.lit(1).alias("_small"), F.lit(0).alias("_large"))
        .unionByName(t.large_loans().select("State", F.lit(0).alias("_small"), F.lit(1).alias("_large")))
        .join(listed, "State", "left_semi")
    )
    counts = tagged.groupBy("State").agg(F.sum("_small").alias("small_count"), F.sum("_large").alias("large_count"))
    # Only listed states remain, so the counts are as small as the state list.
    if is_small(states_table):
        counts = F.broadcast(counts)
    out = states_table.join(counts, "State", "left")
    sc = F.coalesce(F.col("small_count"), F.lit(0)).cast("bigint")
    lc = F.coalesce(F.col("large_count"), F.lit(0)).cast("bigint")
    return out.select(
        "State",
        sc.alias("small_count"),
        lc.alias("large_count"),
        (sc + lc).alias("total_count"),
        F.try_divide(lc.cast("double"), (sc + lc).cast("double")).alias("large_share"),
    )


COMBINED_STATE_LOAN_COUNTS_SQL = """
WITH s AS (SELECT State, count(*) AS n FROM small_loans GROUP BY State),
l AS (SELECT State, count(*) AS n FROM large_loans GROUP BY State)
SELECT b.State, COALESCE(s.n, 0) AS small_count, COALESCE(l.n, 0) AS large_count,
       COALESCE(s.n, 0) + COALESCE(l.n, 0) AS total_count,
       COALESCE(l.n, 0) / NULLIF(CAST(COALESCE(s.n, 0) + COALESCE(l.n, 0) AS DOUBLE), 0) AS large_share
FROM state_business_counts b LEFT JOIN s ON b.State = s.State LEFT JOIN l ON b.State = l.State
"""


def large_loans_by_range_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw large loans per state and loan band, with jobs reported and retained."""
    large = LoanTables(spark, data_dir).large_loans().where(F.col("State").isNotNull() & F.col("LoanRange").isNotNull())
    grouped = large.groupBy("State", "LoanRange").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.count("JobsRetained").alias("jobs_reported"),
        F.sum("JobsRetained").cast("bigint").alias("jobs_retained"),
    )
    return grouped.select(
        "State", "LoanRange", strip_range_prefix("LoanRange").alias("Adj_Loan_Range"), "loan_count", "jobs_reported", "jobs_retained"
    )


LARGE_LOANS_BY_RANGE_AND_STATE_SQL = """
SELECT State, LoanRange, substr(LoanRange, 3) AS Adj_Loan_Range, count(*) AS loan_count,
       count(JobsRetained) AS jobs_reported, CAST(SUM(JobsRetained) AS BIGINT) AS jobs_retained
FROM large_loans WHERE State IS NOT NULL AND LoanRange IS NOT NULL GROUP BY State, LoanRange
"""


def approval_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late small-loan records arrive in the published file: rows per band of
    days behind the newest approval date already seen, with the share of rows
    a lateness allowance of each band would keep (for choosing the streaming
    allowance). Row order comes from the Parquet file's row positions."""
    tables = LoanTables(spark, data_dir)
    if tables.input_format != "parquet":
        raise ValueError("arrival order is read from Parquet row positions; convert the file first")
    rows = tables.small_loans().select(
        "DateApproved", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos")
    )
    return lateness_bands(arrival_lateness(rows))

# The named jobs of this module.
JOBS = [
    "table_shape",
    "column_profile_small_loans",
    "column_profile_large_loans",
    "profile_compare",
    "distinct_business_types",
    "loan_range_counts",
    "preview_large_loans",
    "repeated_loan_rows",
    "loan_amount_histogram",
    "amount_jobs_density",
    "combined_state_loan_counts",
    "large_loans_by_range_and_state",
    "approval_lateness",
]
