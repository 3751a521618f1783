"""Who borrowed several times, and how jobs go with the size of a loan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.aggregates import CENTS_PER_DOLLAR, THOUSAND, exact_amount
from loanlens.operators.components import connected_components
from loanlens.operators.dimensions import materialize_bounded
from loanlens.operators.regression import nested_fits
from loanlens.plans.common import cleaned_small_loans
from loanlens.sources.tables import LoanTables


def _letters_and_digits(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", "")


def _padded_zip(text: Column) -> Column:
    # Longer codes stay as they are, so that they are not taken for others.
    code = F.substring_index(F.trim(text), "-", 1)
    return F.when(F.length(code) < 5, F.lpad(code, 5, "0")).otherwise(code)


def linked_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of large loans whose borrowers share a name or an address.

    Links hold within a five-digit postal code and carry over from loan to loan.
    Case and punctuation do not matter. Loans without a readable postal code or a
    name are left out.

    Only names that share an address with another name are linked, so the graph is
    far smaller than the loan table; the loans themselves are shuffled to drop
    repeated rows, then added up per name and lender.
    """
    loans = LoanTables(spark, data_dir).large_loans()
    keyed = (
        loans.groupBy(*loans.columns)
        .agg(F.count("*").alias("copies"))
        .select(
            _padded_zip(F.col("Zip")).alias("zip5"),
            _letters_and_digits(F.col("BusinessName")).alias("name_key"),
            _letters_and_digits(F.col("Address")).alias("address_key"),
            F.lower("Lender").alias("lender"),
            "DateApproved",
            "copies",
        )
        .where(F.col("zip5").rlike("^[0-9]{5}$") & (F.col("name_key") != ""))
        # The postal code has a fixed length, so the two stay apart.
        .withColumn("borrower", F.concat("zip5", "name_key"))
    )
    at_address = keyed.where("address_key != ''").select("zip5", "address_key", "borrower")
    first = at_address.groupBy("zip5", "address_key").agg(F.min("borrower").alias("first"), F.max("borrower").alias("last")).where("first != last")
    links = at_address.join(first, ["zip5", "address_key"]).where("borrower != first").select(F.col("borrower").alias("a"), F.col("first").alias("b"))
    groups = materialize_bounded(connected_components(links), "borrower_groups")
    per_lender = keyed.groupBy("borrower", "lender").agg(
        F.sum("copies").alias("loans"), F.count("*").alias("distinct_loans"), F.min("DateApproved").alias("first"), F.max("DateApproved").alias("last")
    )
    # A group is known by its first borrower in code-point order.
    grouped = per_lender.join(groups, F.col("borrower") == F.col("id"), "left").withColumn("group", F.coalesce("component", "borrower"))
    return (
        grouped.groupBy("group")
        .agg(
            F.count_distinct("borrower").alias("names"),
            F.sum("loans").alias("loans"),
            F.sum("distinct_loans").alias("distinct_loans"),
            F.count_distinct("lender").alias("lenders"),
            F.min("first").alias("first_approved"),
            F.max("last").alias("last_approved"),
        )
        .select(
            F.substring("group", 1, 5).alias("zip5"),
            F.expr("substring(group, 6)").alias("name_key"),
            "names",
            "loans",
            "distinct_loans",
            "lenders",
            "first_approved",
            "last_approved",
        )
    )


LINKED_BORROWERS_SQL = r"""
WITH RECURSIVE coded AS (
  SELECT *, split_part(trim(Zip, ' '), '-', 1) AS code,
         regexp_replace(lower(BusinessName), '[^\p{L}\p{Nd}]', '', 'g') AS name_key,
         regexp_replace(lower(Address), '[^\p{L}\p{Nd}]', '', 'g') AS address_key
  FROM large_loans
),
k AS (
  SELECT *, CASE WHEN length(code) < 5 THEN lpad(code, 5, '0') ELSE code END AS zip5 FROM coded
  WHERE regexp_full_match(CASE WHEN length(code) < 5 THEN lpad(code, 5, '0') ELSE code END, '[0-9]{5}') AND name_key <> ''
),
links AS (
  SELECT DISTINCT a.zip5, a.name_key AS a, b.name_key AS b
  FROM k a JOIN k b ON a.zip5 = b.zip5 AND (a.address_key = b.address_key AND a.address_key <> '' OR a.name_key = b.name_key)
),
reached AS (
  SELECT zip5, a, b FROM links
  UNION
  SELECT r.zip5, r.a, l.b FROM reached r JOIN links l ON r.zip5 = l.zip5 AND r.b = l.a
),
g AS (SELECT zip5, a AS name_key, min(b) AS first_name FROM reached GROUP BY ALL)
SELECT k.zip5, g.first_name AS name_key, count(DISTINCT k.name_key) AS names, count(*) AS loans,
       count(DISTINCT (LoanRange, BusinessName, Address, City, State, Zip, NAICSCode, BusinessType, RaceEthnicity, Gender,
                       Veteran, NonProfit, JobsRetained, DateApproved, Lender, CD)) AS distinct_loans,
       count(DISTINCT lower(Lender)) AS lenders, min(DateApproved) AS first_approved, max(DateApproved) AS last_approved
FROM k JOIN g ON k.zip5 = g.zip5 AND k.name_key = g.name_key GROUP BY k.zip5, g.first_name
"""


def jobs_amount_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that go with each further 1,000 dollars of a loan.

    Fitted over all cleaned loans: ``plain``, within industries (``industry``), and
    with state and legal form allowed for as well (``full``).
    """
    loans = cleaned_small_loans(spark, data_dir).withColumn("cents", exact_amount())
    fits = nested_fits(loans, "cents", "JobsRetained", "NAICS_Industry", ["State", "BusinessType"])
    rows = [
        (model, n, None if slope is None else slope * CENTS_PER_DOLLAR * THOUSAND, r2)
        for model, (n, slope, r2) in zip(("plain", "industry", "full"), fits, strict=True)
    ]
    return spark.createDataFrame(rows, "model string, n long, slope double, r2 double")


JOBS = ["linked_borrowers", "jobs_amount_regression"]
