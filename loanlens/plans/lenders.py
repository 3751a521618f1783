"""Lenders compared: peers, order of service, and names with typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.operators.aggregates import dollars, exact_sum
from loanlens.operators.clustering import k_means, nearest_centre
from loanlens.operators.dimensions import materialize
from loanlens.operators.similar_names import likely_misspellings
from loanlens.plans.common import cleaned_small_loans
from loanlens.sources.tables import LoanTables

PEER_GROUPS = 8


def lender_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenders in groups that lend to a similar mix of sectors, by weighted k-means
    over the shares of each lender's dollars."""
    per_sector = cleaned_small_loans(spark, data_dir).groupBy("Lender", "NAICS_Sector").agg(F.count("*").alias("n"), exact_sum().alias("cents"))
    per_sector = materialize(per_sector, "lender_sectors")
    sectors = sorted(r[0] for r in per_sector.select("NAICS_Sector").distinct().collect())
    held = F.map_from_entries(F.collect_list(F.struct("NAICS_Sector", "cents")))
    lenders = per_sector.groupBy("Lender").agg(F.sum("n").alias("weight"), F.sum("cents").alias("cents"), held.alias("held")).where("cents > 0")
    shares = F.array(*[F.coalesce(F.try_element_at("held", F.lit(s)).cast("double"), F.lit(0.0)) / F.col("cents").cast("double") for s in sectors])
    points = materialize(lenders.select("Lender", "weight", shares.alias("point")), "lender_points")
    centres = k_means(points, PEER_GROUPS)
    if not len(centres):
        return spark.createDataFrame([], "Lender string, Loan_Count long, peer_group int, distance double")
    grouped = materialize(nearest_centre(points, centres).drop("point"), "lender_groups")
    order = Window.orderBy(F.desc("loans"), "centre")
    numbers = grouped.groupBy("centre").agg(F.sum("weight").alias("loans")).select("centre", F.row_number().over(order).alias("peer_group"))
    return grouped.join(F.broadcast(numbers), "centre").select("Lender", F.col("weight").alias("Loan_Count"), "peer_group", "distance")


def lender_service_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each lender's large loans were approved before its small ones.

    Loans are counted per lender and day first, so comparing all pairs of loans
    takes one row per pair of days, however many loans there are.
    """
    tables = LoanTables(spark, data_dir)

    def per_day(loans: DataFrame, count: str, day: str) -> DataFrame:
        keyed = loans.where("DateApproved is not null").groupBy(F.lower("Lender").alias("Lender"), F.col("DateApproved").alias(day))
        return keyed.agg(F.count("*").alias(count))

    small, large = per_day(tables.small_loans(), "small", "small_day"), per_day(tables.large_loans(), "large", "large_day")
    sizes = small.groupBy("Lender").agg(F.sum("small").alias("small_loans")).join(large.groupBy("Lender").agg(F.sum("large").alias("large_loans")), "Lender")
    pairs = F.sum(F.col("small").cast("decimal(18,0)") * F.col("large").cast("decimal(18,0)")).cast("decimal(38,0)")
    leads = small.join(large, "Lender").groupBy("Lender", F.datediff("small_day", "large_day").alias("lead")).agg(pairs.alias("pairs"))
    lender = Window.partitionBy("Lender")
    up_to = F.sum("pairs").over(lender.orderBy("lead").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = leads.withColumn("all", F.sum("pairs").over(lender)).withColumn("up_to", up_to)
    # A pair of the same day counts one half, so all are counted twice.
    twice = F.sum(F.col("pairs") * (F.signum("lead") + 1).cast("int")).cast("double")
    order = placed.groupBy("Lender").agg(
        (twice / (2 * F.max("all").cast("double"))).alias("large_first"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("all"), F.col("lead"))).alias("median_lead_days"),
    )
    return sizes.join(order, "Lender").select("Lender", "small_loans", "large_loans", "large_first", "median_lead_days")


LENDER_SERVICE_ORDER_SQL = """
WITH s AS (SELECT lower(Lender) AS Lender, DateApproved AS d FROM small_loans WHERE DateApproved IS NOT NULL),
l AS (SELECT lower(Lender) AS Lender, DateApproved AS d FROM large_loans WHERE DateApproved IS NOT NULL),
p AS (SELECT s.Lender, date_diff('day', l.d, s.d) AS lead FROM s JOIN l ON s.Lender = l.Lender),
r AS (SELECT Lender, AVG(CASE WHEN lead > 0 THEN 1.0 WHEN lead = 0 THEN 0.5 ELSE 0.0 END) AS large_first,
             CAST(quantile_disc(lead, 0.5) AS INTEGER) AS median_lead_days FROM p GROUP BY Lender),
a AS (SELECT Lender, count(*) AS small_loans FROM s GROUP BY Lender), b AS (SELECT Lender, count(*) AS large_loans FROM l GROUP BY Lender)
SELECT r.Lender, small_loans, large_loans, large_first, median_lead_days FROM r JOIN a ON r.Lender = a.Lender JOIN b ON r.Lender = b.Lender
"""


def _plain_name(name: str) -> Column:
    return F.regexp_replace(F.trim(F.lower(name)), " +", " ")


def name_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lender and borrower names that look like typing errors of a more frequent
    name, with the likely right name; case and extra blanks don't matter."""
    tables = LoanTables(spark, data_dir)
    small, large = tables.small_loans(), tables.large_loans()
    lenders = small.select("Lender").unionAll(large.select("Lender")).select(F.lit("lender").alias("kind"), _plain_name("Lender").alias("name"))
    borrowers = large.select(F.lit("borrower").alias("kind"), _plain_name("BusinessName").alias("name"))
    names = lenders.unionAll(borrowers).where("name is not null").groupBy("kind", "name").agg(F.count("*").alias("loans"))
    return likely_misspellings(names)


NAME_MISSPELLINGS_SQL = r"""
WITH raw AS (SELECT 'lender' AS kind, Lender AS name FROM small_loans UNION ALL SELECT 'lender', Lender FROM large_loans
             UNION ALL SELECT 'borrower', BusinessName FROM large_loans),
n AS (SELECT kind, regexp_replace(trim(lower(name)), ' +', ' ', 'g') AS name, count(*) AS loans FROM raw WHERE name IS NOT NULL GROUP BY ALL),
k AS (SELECT *, regexp_replace(name, '[^0-9]', '', 'g') AS digits FROM n WHERE length(name) >= 10),
p AS (SELECT a.kind, a.name, a.loans, b.name AS suggestion, b.loans AS suggestion_loans, CAST(levenshtein(a.name, b.name) AS INTEGER) AS edits
      FROM k a JOIN k b ON a.kind = b.kind AND a.digits = b.digits AND a.loans < b.loans AND abs(length(a.name) - length(b.name)) <= 2)
SELECT * FROM p WHERE edits <= 2 QUALIFY row_number() OVER (PARTITION BY kind, name ORDER BY suggestion_loans DESC, suggestion) = 1
"""

# The named jobs of this module.
JOBS = ["lender_peer_groups", "lender_service_order", "name_misspellings"]
