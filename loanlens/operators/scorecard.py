"""Group scorecards: totals against a business-count denominator.

For each group: loans, dollars (millions) and jobs (thousands); the number
of businesses in the group; ``JR_LA``, thousand jobs kept per million
dollars; ``Percent_Funded``, loans per business (a fraction, not capped);
the pooled average loan over all scored groups; the group's average loan;
and its difference from and ratio to the pooled average (1.0 is par).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numeric import round_half_even, safe_ratio, threshold_split
from loanlens.operators.aggregates import MILLION, dollars, group_totals, whole
from loanlens.operators.dimensions import bounded_broadcast


@dataclass(frozen=True)
class ScorecardNames:
    """Column names of one scorecard."""

    key: str
    count_col: str
    overall_avg: str
    group_avg: str
    versus: str
    index: str
    jr_la_digits: int | None = None


STATE = ScorecardNames("State", "NAICS_Business_count", "Natl_Avg_Loan_Size", "State_Avg", "State_vs_Natl", "P_State_vs_Natl")
SECTOR = ScorecardNames(
    "NAICS_Sector", "NAICS_Sector_Count", "Avg_Loan_Size", "Sector_Avg", "Sector_vs_Avg", "P_Sector_vs_Avg", jr_la_digits=2
)
INDUSTRY_GROUP = ScorecardNames(
    "NAICS_Industry_Group",
    "NAICS_Industry_Group_Count",
    "Avg_Loan_Size",
    "Industry_Group_Avg",
    "Industry_Group_vs_Avg",
    "P_Industry_Group_vs_Avg",
)
INDUSTRY = ScorecardNames(
    "NAICS_Industry", "NAICS_Industry_Count", "Avg_Loan_Size", "Industry_Avg", "Industry_vs_Avg", "P_Industry_vs_Avg"
)


def join_denominator(totals: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Add each group's business count by label; groups without one are dropped."""
    return totals.join(bounded_broadcast(counts), key, "inner")


def jobs_per_amount(jobs: str = "Jobs_Retained", amount: str = "Loan_Amount"):
    """Thousand jobs kept per million dollars, a ratio of sums; null for no dollars."""
    return safe_ratio(jobs, amount)


def percent_funded(count_col: str, loans: str = "Loan_Count"):
    """Loans per business, not capped at 1; null for a zero business count."""
    return safe_ratio(loans, count_col)


def group_average(amount: str = "Loan_Amount", loans: str = "Loan_Count"):
    """The group's mean loan in dollars, from scaled totals."""
    return F.try_divide(F.col(amount) * F.lit(MILLION), F.col(loans).cast("double"))


def overall_average(exact_cents: str = "_amount_exact", loans: str = "Loan_Count"):
    """The pooled mean loan over all grouped rows (exact sums in cents)."""
    everything = whole()
    return F.try_divide(dollars(F.sum(exact_cents).over(everything)), F.sum(loans).over(everything).cast("double"))


def scorecard(loans: DataFrame, counts: DataFrame, names: ScorecardNames) -> DataFrame:
    """Scorecard of cleaned ``loans`` by ``names.key`` against ``counts``.

    The fact table is aggregated first (partial aggregation, one shuffle of
    at most one row per group and task), then inner-joined to the business
    counts by label, so groups without a count are dropped before the
    pooled average is taken. The pooled average comes from the exact
    sums in cents over the joined groups.
    """
    totals = group_totals(loans, [names.key], scaled=True, keep_exact=True)
    joined = join_denominator(totals, counts, names.key)
    overall = overall_average()
    jr_la = jobs_per_amount()
    if names.jr_la_digits is not None:
        jr_la = round_half_even(jr_la, names.jr_la_digits)
    group_avg = group_average()
    scored = joined.select(
        names.key,
        "Loan_Count",
        "Loan_Amount",
        "Jobs_Retained",
        F.col(names.count_col).cast("bigint").alias(names.count_col),
        jr_la.alias("JR_LA"),
        percent_funded(names.count_col).alias("Percent_Funded"),
        overall.alias(names.overall_avg),
        group_avg.alias(names.group_avg),
    )
    return scored.withColumn(names.versus, F.col(names.group_avg) - F.col(names.overall_avg)).withColumn(
        names.index, F.try_divide(F.col(names.group_avg), F.col(names.overall_avg))
    )


def versus_group_mean(df: DataFrame, key: str, metric: str, mean_digits: int | None = None) -> DataFrame:
    """Each group's ``metric`` against the unweighted mean over groups.

    ``value``, ``mean_value`` (each group with a value weighs the same),
    ``difference`` and ``above_mean`` (null when the value is null);
    ``mean_rounded`` when ``mean_digits`` is given.
    """
    mean_value = F.avg(metric).over(whole())
    out = df.select(key, F.col(metric).alias("value"), mean_value.alias("mean_value"))
    out = out.withColumn("difference", F.col("value") - F.col("mean_value")).withColumn(
        "above_mean", F.col("value") > F.col("mean_value")
    )
    if mean_digits is not None:
        out = out.withColumn("mean_rounded", round_half_even("mean_value", mean_digits))
    return out


def index_split(card: DataFrame, key: str, index_col: str, threshold: float = 1.0) -> DataFrame:
    """Split a loan-size index at par into the part up to ``threshold`` and the excess."""
    up_to, excess = threshold_split(index_col, threshold)
    return card.select(key, F.col(index_col).alias("index"), up_to.alias("up_to_par"), excess.alias("excess"))


def scatter_points(state_card: DataFrame) -> DataFrame:
    """Loans in thousands, dollars in millions and businesses in millions per state."""
    return state_card.select(
        "State",
        (F.col("Loan_Count") / F.lit(1000.0)).alias("loans_k"),
        F.col("Loan_Amount").alias("amount_m"),
        (F.col("NAICS_Business_count") / F.lit(1_000_000.0)).alias("businesses_m"),
    )


def linear_relationship(df: DataFrame, x: str, ys: list[str]) -> DataFrame:
    """Least-squares line and squared correlation of each ``y`` against ``x``.

    Over rows where both are non-null: ``n``, ``slope``, ``intercept`` and
    ``r2``; all three null when ``x`` is constant or fewer than two rows
    remain, ``r2`` also when ``y`` is constant. One aggregate pass.
    """
    aggs = []
    for y in ys:
        xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
        aggs += [
            F.regr_count(yc, xc).alias(f"{y}__n"),
            F.regr_sxx(yc, xc).alias(f"{y}__sxx"),
            F.regr_syy(yc, xc).alias(f"{y}__syy"),
            F.regr_sxy(yc, xc).alias(f"{y}__sxy"),
            F.regr_avgx(yc, xc).alias(f"{y}__ax"),
            F.regr_avgy(yc, xc).alias(f"{y}__ay"),
        ]
    stats = df.agg(*aggs)
    rows = []
    for y in ys:
        sxx, syy, sxy = F.col(f"{y}__sxx"), F.col(f"{y}__syy"), F.col(f"{y}__sxy")
        slope = F.when(sxx > 0, sxy / sxx)
        rows.append(
            F.struct(
                F.lit(y).alias("y_column"),
                F.col(f"{y}__n").cast("bigint").alias("n"),
                slope.alias("slope"),
                (F.col(f"{y}__ay") - slope * F.col(f"{y}__ax")).alias("intercept"),
                F.when((sxx > 0) & (syy > 0), (sxy * sxy) / (sxx * syy)).alias("r2"),
            )
        )
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
