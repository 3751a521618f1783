"""Loans at every level of the industry hierarchy, owners against their peers, and
days on which lending changed its pace."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.operators.aggregates import MILLION, THOUSAND, dollars, exact_sum
from loanlens.operators.segmentation import even_spells
from loanlens.plans.common import CLEANED_LOANS_CTE, SCALED_TOTALS_SQL, cleaned_small_loans
from loanlens.schemas import DEMOGRAPHIC_COLUMNS, UNANSWERED

LABELS = ["NAICS_Sector", "NAICS_Industry_Group", "NAICS_Industry"]
LEVELS = ["all", "sector", "industry_group", "industry"]


def industry_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals at every level of the industry hierarchy, per state and for all places,
    each with its share of the level above. One pass over the loans."""
    cells = cleaned_small_loans(spark, data_dir).groupBy("State", *LABELS).agg(
        F.count("*").alias("n"), exact_sum().alias("cents"), F.sum("JobsRetained").alias("jobs")
    )
    sets = [[*place, *LABELS[:depth]] for place in ([], ["State"]) for depth in range(len(LEVELS))]
    totals = cells.groupingSets(sets, "State", *LABELS).agg(F.sum("n").alias("n"), F.sum("cents").alias("cents"), F.sum("jobs").alias("jobs"))
    # Cleaned loans have all labels, so a missing one tells the level.
    depth = sum((F.col(c).isNotNull().cast("int") for c in LABELS), F.lit(0))
    upper = [F.when(depth > i + 1, F.col(c)) for i, c in enumerate(LABELS[:-1])]
    parent = F.sum("cents").over(Window.partitionBy(depth, "State", *upper))
    return totals.select(
        F.get(F.array(*[F.lit(level) for level in LEVELS]), depth).alias("level"),
        "State",
        *LABELS,
        F.col("n").alias("Loan_Count"),
        (dollars("cents") / MILLION).alias("Loan_Amount"),
        (F.col("jobs").cast("double") / THOUSAND).alias("Jobs_Retained"),
        F.when(depth > 0, F.try_divide(dollars("cents"), dollars(parent))).alias("Share_of_Parent"),
    )


def industry_state_rollup_sql() -> str:
    """Reference SQL of the rollup: one grouping per level and place, joined to its parent."""
    parts = []
    for depth, level in enumerate(LEVELS):
        labels = ", ".join(c if i < depth else f"CAST(NULL AS VARCHAR) AS {c}" for i, c in enumerate(LABELS))
        for place in ("State", "CAST(NULL AS VARCHAR) AS State"):
            parts.append(f"SELECT {depth} AS depth, '{level}' AS level, {place}, {labels}, {SCALED_TOTALS_SQL} FROM cleaned_loans GROUP BY ALL HAVING count(*) > 0")
    same = " AND ".join(f"(p.{c} IS NOT DISTINCT FROM t.{c} OR t.depth <= {i + 1})" for i, c in enumerate(LABELS))
    return f"""WITH {CLEANED_LOANS_CTE}, t AS ({" UNION ALL ".join(parts)})
    SELECT t.level, t.State, {", ".join("t." + c for c in LABELS)}, t.Loan_Count, t.Loan_Amount, t.Jobs_Retained, t.Loan_Amount / NULLIF(p.Loan_Amount, 0) AS Share_of_Parent
    FROM t LEFT JOIN t p ON p.depth = t.depth - 1 AND p.State IS NOT DISTINCT FROM t.State AND {same}"""


def owner_group_loan_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one group of owners got smaller loans than other owners of comparable
    businesses: same state, industry group and legal form."""
    business = ["State", "NAICS_Industry_Group", "BusinessType"]
    answers = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("answer")) for c in DEMOGRAPHIC_COLUMNS])
    answered = F.explode(F.filter(answers, lambda a: a["answer"] != UNANSWERED)).alias("a")
    loans = cleaned_small_loans(spark, data_dir).select(*business, "LoanAmount", answered)
    cells = loans.groupBy("a.column_name", "a.answer", *business).agg(F.count("*").alias("n"), exact_sum().alias("cents"))
    comparable = Window.partitionBy("column_name", *business)
    peers, peer_cents = F.sum("n").over(comparable) - F.col("n"), F.sum("cents").over(comparable) - F.col("cents")
    cells = cells.withColumn("peer_mean", F.when(peers > 0, F.try_divide(dollars(peer_cents), peers.cast("double"))))
    matched = F.col("peer_mean").isNotNull()
    matched_loans = F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0))
    return (
        cells.groupBy("column_name", "answer")
        .agg(
            F.sum("n").alias("loans"),
            matched_loans.alias("matched_loans"),
            F.try_divide(dollars(F.sum(F.when(matched, F.col("cents")))), matched_loans.cast("double")).alias("matched_avg"),
            F.try_divide(F.sum(F.col("peer_mean") * F.col("n")), matched_loans.cast("double")).alias("peer_avg"),
        )
        .withColumn("gap", F.try_divide("matched_avg", "peer_avg") - 1)
    )


def owner_group_loan_gap_sql() -> str:
    """Reference SQL: every loan meets each of its peers."""
    rows = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS answer, State, NAICS_Industry_Group, BusinessType, LoanAmount AS x, row_number() OVER () AS id FROM cleaned_loans WHERE {c} <> '{UNANSWERED}'"
        for c in DEMOGRAPHIC_COLUMNS
    )
    return f"""WITH {CLEANED_LOANS_CTE}, r AS ({rows}),
    p AS (SELECT a.column_name, a.answer, a.id, any_value(a.x) AS x, AVG(b.x) AS peer FROM r a LEFT JOIN r b ON a.column_name = b.column_name AND a.answer <> b.answer
          AND a.State = b.State AND a.NAICS_Industry_Group = b.NAICS_Industry_Group AND a.BusinessType = b.BusinessType GROUP BY ALL)
    SELECT column_name, answer, count(*) AS loans, count(peer) AS matched_loans, AVG(x) FILTER (peer IS NOT NULL) AS matched_avg, AVG(peer) AS peer_avg,
           AVG(x) FILTER (peer IS NOT NULL) / NULLIF(AVG(peer), 0) - 1 AS gap FROM p GROUP BY ALL"""


def state_pace_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells in which a state's loans came at an even pace, and how much the pace
    changed from one to the next. Only daily counts reach a state's task."""
    daily = cleaned_small_loans(spark, data_dir).groupBy("State", "DateApproved").agg(F.count("*").alias("n"))
    everywhere = Window.partitionBy()
    daily = daily.select("*", F.min("DateApproved").over(everywhere).alias("first"), F.max("DateApproved").over(everywhere).alias("last"))

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        state, first, last = rows["State"].iloc[0], rows["first"].iloc[0], rows["last"].iloc[0]
        series = np.zeros((last - first).days + 1, np.int64)
        series[[(day - first).days for day in rows["DateApproved"]]] = rows["n"]
        found, pace = [], None
        for number, (start, end) in enumerate(even_spells(series), 1):
            loans = int(series[start : end + 1].sum())
            own = loans / (end - start + 1)
            found.append((state, number, first + dt.timedelta(start), first + dt.timedelta(end), loans, own, own / pace if pace else None))
            pace = own
        return pd.DataFrame(found, columns=["State", "spell", "first_day", "last_day", "Loan_Count", "Loans_per_Day", "Change"])

    return daily.groupBy("State").applyInPandas(
        divide, "State string, spell int, first_day date, last_day date, Loan_Count long, Loans_per_Day double, Change double"
    )


# The named jobs of this module.
JOBS = ["industry_state_rollup", "owner_group_loan_gap", "state_pace_changes"]
