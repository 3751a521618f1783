"""The daily feed: bursts of lending, and the published loans kept up to date.

* :func:`start_burst_stream` groups each lender's loans into sessions by the day on
  which they were received. A burst is written once, when the feed has moved on by
  more than the quiet spell; the watermark that tells this follows every record of
  the feed, also those that cleaning rejects.
* :func:`start_feed_stream` drops records sent again, cleans the others and adds
  them to the table of cleaned loans.

Both keep their progress in a checkpoint and write through Spark's exactly-once
file sink, so a stopped stream goes on without losing or repeating a loan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens import schemas
from loanlens.operators import scorecard as S
from loanlens.operators.aggregates import MILLION, THOUSAND, dollars, exact_sum
from loanlens.plans.common import CLEANED_LOANS_CTE, SMALL_COLUMNS, cleaned_small_loans, cleaned_cte
from loanlens.sources.store import TableStore, scratch_folder
from loanlens.sources.tables import LoanTables
from loanlens.streaming.jobs import _triggered, classify_stream, loan_stream

QUIET_DAYS = 3
SECONDS_PER_DAY = 86_400


def _midnight(day: str) -> Column:
    """The start of a day as an instant that does not depend on the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def _day(instant: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(SECONDS_PER_DAY)).cast("int"))


def bursts(records: DataFrame, tables: LoanTables, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Each lender's bursts: runs of cleaned loans received at most ``quiet_days`` apart.

    Half a day is added to the quiet spell, as days are whole: a loan on its last day
    still belongs to the burst, one on the next day starts a new one.
    """
    dated = records.withColumn("_at", _midnight("DateReceived")).withWatermark("_at", "0 seconds")
    classified = classify_stream(dated, tables, extra=["DateReceived", "_at"])
    # The condition takes in the time, so that it is not applied before the watermark,
    # which must see rejected records too.
    clean = F.when(F.col("_at").isNotNull(), F.col("outcome") == "clean")
    spell = F.session_window("_at", f"{quiet_days * 24 + 12} hours")
    return (
        classified.where(clean)
        .groupBy("Lender", spell.alias("_burst"))
        .agg(
            F.min("DateReceived").alias("first_day"),
            F.max("DateReceived").alias("last_day"),
            F.count("*").alias("Loan_Count"),
            exact_sum().alias("_cents"),
            F.sum("JobsRetained").alias("_jobs"),
        )
        .select(
            "Lender",
            "first_day",
            "last_day",
            "Loan_Count",
            (dollars("_cents") / MILLION).alias("Loan_Amount"),
            (F.col("_jobs").cast("double") / THOUSAND).alias("Jobs_Retained"),
        )
    )


def start_burst_stream(
    spark: SparkSession, source: str, lookups_dir: str, out_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Write every burst to ``<out_dir>/bursts`` when it closes.

    Files must come in the order of the days on which their records were received;
    those taken in one step may be in any order.
    """
    records = loan_stream(spark, source, max_files_per_trigger, schemas.LOAN_FEED)
    writer = (
        bursts(records, LoanTables(spark, lookups_dir))
        .writeStream.format("parquet")
        .option("path", os.path.join(out_dir, "bursts"))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .outputMode("append")
    )
    return _triggered(writer, available_now).start()


BURSTS = "Lender string, first_day date, last_day date, Loan_Count long, Loan_Amount double, Jobs_Retained double"


def streaming_lender_bursts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bursts of lending that have closed by the end of the feed."""
    out_dir = out_dir or scratch_folder(spark, "streaming_lender_bursts")
    start_burst_stream(spark, LoanTables(spark, data_dir).path("loan_feed"), data_dir, out_dir).awaitTermination()
    return spark.read.schema(BURSTS).parquet(os.path.join(out_dir, "bursts"))


STREAMING_LENDER_BURSTS_SQL = f"""
WITH {cleaned_cte("loan_feed", further="DateReceived")},
f AS (SELECT *, CASE WHEN DateReceived - lag(DateReceived) OVER w <= {QUIET_DAYS} THEN 0 ELSE 1 END AS starts
      FROM cleaned_loans WINDOW w AS (PARTITION BY Lender ORDER BY DateReceived)),
b AS (SELECT *, SUM(starts) OVER (PARTITION BY Lender ORDER BY DateReceived ROWS UNBOUNDED PRECEDING) AS burst FROM f)
SELECT Lender, MIN(DateReceived) AS first_day, MAX(DateReceived) AS last_day, count(*) AS Loan_Count,
       SUM(LoanAmount) / 1000000.0 AS Loan_Amount, CAST(SUM(JobsRetained) AS DOUBLE) / 1000.0 AS Jobs_Retained
FROM b GROUP BY Lender, burst HAVING MAX(DateReceived) + {QUIET_DAYS} < (SELECT MAX(DateReceived) FROM loan_feed)
"""


# ---------------------------------------------------------------------------
# The published loans, refreshed from the feed.


def start_feed_stream(
    spark: SparkSession, source: str, lookups_dir: str, out_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Add the feed's cleaned loans to ``<out_dir>/loans/feed``.

    A record is known again by a digest of all its columns, however much later it is
    sent again; the state store keeps 32 bytes for each.
    """
    records = loan_stream(spark, source, max_files_per_trigger, schemas.LOAN_FEED)
    digest = F.sha2(F.to_json(F.struct(*[f.name for f in schemas.LOAN_FEED.fields]), {"ignoreNullFields": "false"}), 256)
    once = records.withColumn("_digest", F.unhex(digest)).dropDuplicates(["_digest"])
    clean = classify_stream(once, LoanTables(spark, lookups_dir)).where("outcome = 'clean'")
    writer = (
        clean.select(*SMALL_COLUMNS)
        .writeStream.format("parquet")
        .option("path", os.path.join(out_dir, "loans", "feed"))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .outputMode("append")
    )
    return _triggered(writer, available_now).start()


def refreshed_scorecard(published: DataFrame, feed: DataFrame, counts: DataFrame) -> DataFrame:
    """State scorecard of both sets of cleaned loans together, with what it was before."""
    every = published.select("State", "LoanAmount", "JobsRetained").unionAll(feed.select("State", "LoanAmount", "JobsRetained"))
    after = S.scorecard(every, counts, S.STATE)
    before = S.scorecard(published, counts, S.STATE).select(
        "State",
        F.col("Loan_Count").alias("Published_Loans"),
        F.col("Percent_Funded").alias("Percent_Funded_Before"),
        F.col("P_State_vs_Natl").alias("P_State_vs_Natl_Before"),
    )
    known = F.coalesce("Published_Loans", F.lit(0))
    return after.join(before, "State", "left").select(
        "State",
        known.alias("Published_Loans"),
        (F.col("Loan_Count") - known).alias("Feed_Loans"),
        "Loan_Count",
        "Loan_Amount",
        "Jobs_Retained",
        "JR_LA",
        "Percent_Funded",
        "P_State_vs_Natl",
        "Percent_Funded_Before",
        "P_State_vs_Natl_Before",
    )


def refresh_state_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take the feed into the published loans and show how every state's scorecard moves.

    The cleaned loans are written anew from the published file; a further call with
    the same ``out_dir`` takes from the feed only what it has delivered since.
    """
    out_dir = out_dir or scratch_folder(spark, "refresh_state_scorecard")
    tables = LoanTables(spark, data_dir)
    loans = os.path.join(out_dir, "loans")
    published = TableStore(spark, loans).write(cleaned_small_loans(spark, data_dir).select(*SMALL_COLUMNS), "published")
    start_feed_stream(spark, tables.path("loan_feed"), data_dir, out_dir).awaitTermination()
    feed = spark.read.schema(schemas.SMALL_LOANS).parquet(os.path.join(loans, "feed"))
    return refreshed_scorecard(published, feed, tables.state_business_counts())


def refresh_state_scorecard_sql() -> str:
    """Reference SQL of the refreshed scorecard over the whole feed."""
    def card(loans: str) -> str:
        return f"""SELECT t.State, n, amount / 1e6 AS a, jobs / 1000.0 AS j, n / NULLIF(CAST(NAICS_Business_count AS DOUBLE), 0) AS funded,
               (amount / n) / (SUM(amount) OVER () / SUM(n) OVER ()) AS versus
        FROM (SELECT State, count(*) AS n, SUM(LoanAmount) AS amount, SUM(JobsRetained) AS jobs FROM {loans} GROUP BY State) t
        JOIN state_business_counts c ON t.State = c.State"""

    return f"""
    WITH {CLEANED_LOANS_CTE}, once AS (SELECT DISTINCT * FROM loan_feed), {cleaned_cte("once", "feed_loans", further="DateReceived")},
    every AS (SELECT State, LoanAmount, JobsRetained FROM cleaned_loans UNION ALL SELECT State, LoanAmount, JobsRetained FROM feed_loans),
    b AS ({card("cleaned_loans")}), a AS ({card("every")})
    SELECT a.State, COALESCE(b.n, 0) AS Published_Loans, a.n - COALESCE(b.n, 0) AS Feed_Loans, a.n AS Loan_Count, a.a AS Loan_Amount, a.j AS Jobs_Retained,
           a.j / NULLIF(a.a, 0) AS JR_LA, a.funded AS Percent_Funded, a.versus AS P_State_vs_Natl, b.funded AS Percent_Funded_Before, b.versus AS P_State_vs_Natl_Before
    FROM a LEFT JOIN b ON a.State = b.State"""


# The named jobs of this module.
JOBS = ["streaming_lender_bursts", "refresh_state_scorecard"]
