"""How large loans are: quartiles, inequality, single unusual loans, and how much
of the difference between states is chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.operators.aggregates import THOUSAND, dollars, exact_amount, exact_sum
from loanlens.operators.dimensions import materialize, materialize_bounded
from loanlens.operators.quantiles import SUMMARY_SIZE, exact_quantiles, lorenz_curve, size_summaries
from loanlens.operators.resampling import ratio_limits
from loanlens.plans.common import CLEANED_LOANS_CTE, SMALL_COLUMNS, cleaned_small_loans
from loanlens.sources.store import TableStore


def write_loan_size_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one mergeable summary of loan sizes per state and sector; return the table."""
    summaries = size_summaries(cleaned_small_loans(spark, data_dir), ["State", "NAICS_Sector"], "LoanAmount")
    return TableStore(spark).write(summaries, "loan_size_summaries")


def quartiles_from_summaries(summaries: DataFrame) -> DataFrame:
    """Quartile loans of every state, sector and pair, and of all loans, from the
    kept summaries alone. A column is null where a group spans all its values."""
    groups = summaries.cube("State", "NAICS_Sector").agg(
        F.sum("n").alias("Loan_Count"), F.kll_merge_agg_double("sizes", SUMMARY_SIZE).alias("sizes")
    )
    shares = {"q25": 0.25, "median": 0.5, "q75": 0.75}
    return groups.where("Loan_Count > 0").select(
        "State", "NAICS_Sector", "Loan_Count", *[F.kll_sketch_get_quantile_double("sizes", F.lit(p)).alias(name) for name, p in shares.items()]
    )


def loan_size_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and quartile loan of every state, sector and pair of both.

    The share of loans below a given value is off by 0.005 at most; counts are exact.
    """
    return quartiles_from_summaries(write_loan_size_summaries(spark, data_dir))


def loan_amount_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly the dollars are spread over all loans: the Lorenz curve in
    percent steps, and the Gini index."""
    return lorenz_curve(cleaned_small_loans(spark, data_dir))


LOAN_AMOUNT_INEQUALITY_SQL = f"""
WITH {CLEANED_LOANS_CTE},
s AS (SELECT LoanAmount AS x, row_number() OVER (ORDER BY LoanAmount) AS i, count(*) OVER () AS n,
             SUM(CAST(LoanAmount AS DECIMAL(18,2))) OVER (ORDER BY LoanAmount ROWS UNBOUNDED PRECEDING) AS up_to,
             SUM(CAST(LoanAmount AS DECIMAL(18,2))) OVER () AS total FROM cleaned_loans),
g AS (SELECT SUM((2 * i - n - 1) * x) / NULLIF(MAX(n) * CAST(MAX(total) AS DOUBLE), 0) AS gini FROM s)
SELECT CAST(p AS INTEGER) AS percent, i AS loans, x AS largest_amount, CAST(up_to AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS dollar_share, gini
FROM s JOIN range(1, 101) t(p) ON i = (p * n + 99) // 100, g
"""


def unusual_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single loans whose dollars per job are far out of line with their industry.

    The limits are the fences of a box plot on a logarithmic scale, with exact quartiles.
    """
    loans = cleaned_small_loans(spark, data_dir).where("LoanAmount > 0 and JobsRetained > 0")
    loans = loans.select(*SMALL_COLUMNS, "NAICS_Industry", (F.col("LoanAmount") / F.col("JobsRetained")).alias("dollars_per_job"))
    quartiles = exact_quantiles(loans, "NAICS_Industry", "dollars_per_job", {"q25": 25, "q75": 75})
    reach = F.pow(F.col("q75") / F.col("q25"), F.lit(1.5))
    limits = quartiles.select("NAICS_Industry", (F.col("q25") / reach).alias("low_limit"), (F.col("q75") * reach).alias("high_limit"))
    side = F.when(F.col("dollars_per_job") < F.col("low_limit"), "low").when(F.col("dollars_per_job") > F.col("high_limit"), "high")
    found = loans.join(materialize_bounded(limits, "dollars_per_job_limits"), "NAICS_Industry").withColumn("side", side).where("side is not null")
    return found.select(*SMALL_COLUMNS, "NAICS_Industry", "dollars_per_job", "low_limit", "high_limit", "side")


UNUSUAL_LOANS_SQL = f"""
WITH {CLEANED_LOANS_CTE},
l AS (SELECT {", ".join(SMALL_COLUMNS)}, NAICS_Industry, LoanAmount / JobsRetained AS dollars_per_job
      FROM cleaned_loans WHERE LoanAmount > 0 AND JobsRetained > 0),
q AS (SELECT NAICS_Industry, quantile_disc(dollars_per_job, 0.25) AS q25, quantile_disc(dollars_per_job, 0.75) AS q75 FROM l GROUP BY NAICS_Industry),
f AS (SELECT NAICS_Industry, q25 / pow(q75 / q25, 1.5) AS low_limit, q75 * pow(q75 / q25, 1.5) AS high_limit FROM q)
SELECT l.*, low_limit, high_limit, CASE WHEN dollars_per_job < low_limit THEN 'low' ELSE 'high' END AS side
FROM l JOIN f ON l.NAICS_Industry = f.NAICS_Industry WHERE dollars_per_job < low_limit OR dollars_per_job > high_limit
"""


def state_confidence_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far chance alone could move each state's mean loan and jobs per dollar.

    The limits come from drawing each state's loans anew, as many as it has.
    """
    loans = cleaned_small_loans(spark, data_dir)
    totals = materialize(
        loans.groupBy("State").agg(F.count("*").alias("loans"), exact_sum().alias("cents"), F.sum("JobsRetained").alias("jobs")), "state_sums"
    )
    everywhere = Window.partitionBy()

    def metrics(loans_: object, cents: object, jobs: object) -> list:
        amount = dollars(cents)
        return [F.try_divide(amount, loans_.cast("double")), F.try_divide(jobs.cast("double") * THOUSAND, amount)]

    columns = [F.col("loans"), F.col("cents"), F.col("jobs")]
    own, natl = metrics(*columns), metrics(*[F.sum(c).over(everywhere) for c in columns])
    rows = [F.struct(F.lit(name).alias("metric"), a.alias("value"), b.alias("natl_value")) for name, a, b in zip(("State_Avg", "JR_LA"), own, natl)]
    values = totals.withColumn("_rows", F.array(*rows)).select("State", "loans", F.explode("_rows").alias("m")).select("State", "loans", "m.*")
    sums = loans.select("State", F.lit(1).alias("one"), dollars(exact_amount()).alias("amount"), (F.col("JobsRetained") * THOUSAND).alias("jobs"))
    limits = ratio_limits(sums, "State", totals, {"State_Avg": ("amount", "one"), "JR_LA": ("jobs", "amount")})
    return values.join(limits, ["State", "metric"], "left").select(
        "State", "metric", "loans", "value", "natl_value", "low", "high", ((F.col("natl_value") < F.col("low")) | (F.col("natl_value") > F.col("high"))).alias("differs")
    )


# The named jobs of this module.
JOBS = ["loan_size_quartiles", "loan_amount_inequality", "unusual_loans", "state_confidence_limits"]
