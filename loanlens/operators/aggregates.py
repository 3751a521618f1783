"""Group totals, shares and running totals.

Money is summed exactly and turned into floating dollars only after the sum, so
totals do not depend on the order in which partitions are combined. Amounts
carry two decimals, so ``rint(amount * 100)`` recovers the cents; whole dollars
and leftover cents are summed as two 64-bit integers, which keeps the hot
aggregation on primitive arithmetic and holds up to 9e18 dollars, and are put
together as a decimal afterwards. Every aggregation runs as a partial (map-side) and a final hash
aggregate, so a key holding a large share of the rows is collapsed on each
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MILLION = 1_000_000.0
THOUSAND = 1_000.0
CENTS_PER_DOLLAR = 100.0


def exact_amount(column: str = "LoanAmount") -> Column:
    """The loan amount as exact whole cents (null for null or NaN)."""
    c = F.col(column)
    return F.when(~F.isnan(c), F.rint(c * F.lit(CENTS_PER_DOLLAR)).cast("bigint"))


def exact_sum(column: str = "LoanAmount") -> Column:
    """The summed amount in whole cents, as a decimal (null without any amount)."""
    cents = exact_amount(column)
    left_over = cents % F.lit(100)
    whole_dollars = F.sum(((cents - left_over) / F.lit(CENTS_PER_DOLLAR)).cast("bigint"))
    return (whole_dollars.cast("decimal(19,0)") * F.lit(100).cast("decimal(3,0)") + F.sum(left_over).cast("decimal(19,0)")).cast("decimal(24,0)")


def dollars(cents: Column | str) -> Column:
    """Whole cents back to dollars, as a double."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return c.cast("double") / F.lit(CENTS_PER_DOLLAR)


def group_totals(
    df: DataFrame,
    keys: list[str],
    scaled: bool = True,
    keep_exact: bool = False,
    amount: str = "LoanAmount",
    jobs: str = "JobsRetained",
) -> DataFrame:
    """Loans, dollars and jobs per group.

    ``Loan_Count`` counts non-null amounts. Scaled totals give dollars in
    millions and jobs in thousands (doubles); unscaled ones give dollars and
    a whole number of jobs. ``keep_exact`` keeps ``_amount_exact``, the
    sum in cents, for exact whole-table ratios downstream.
    """
    agg = df.groupBy(*keys).agg(
        F.count(amount).alias("Loan_Count"),
        exact_sum(amount).alias("_amount_exact"),
        F.sum(jobs).alias("_jobs"),
    )
    amount_dollars = dollars("_amount_exact")
    if scaled:
        amount_col = (amount_dollars / F.lit(MILLION)).alias("Loan_Amount")
        jobs_col = (F.col("_jobs").cast("double") / F.lit(THOUSAND)).alias("Jobs_Retained")
    else:
        amount_col = amount_dollars.alias("Loan_Amount")
        jobs_col = F.col("_jobs").cast("bigint").alias("Jobs_Retained")
    extra = ["_amount_exact"] if keep_exact else []
    return agg.select(*keys, "Loan_Count", amount_col, jobs_col, *extra)


def whole(*partition_cols: str) -> Window:
    """A window over all rows of a partition (all rows when none is given).

    Only ever applied to grouped rows, whose number is bounded by the
    number of groups, never to fact rows.
    """
    return Window.partitionBy(*partition_cols)


def share_of_total(c: Column | str, *partition_cols: str) -> Column:
    """A value's fraction of its column total over grouped rows."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(col.cast("double"), F.sum(col).over(whole(*partition_cols)).cast("double"))


def running_sum(c: Column | str, order_cols: list[str], partition_cols: tuple[str, ...] = ()) -> Column:
    """Sum of ``c`` over the rows up to and including the current one."""
    col = F.col(c) if isinstance(c, str) else c
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(col).over(w)


def leader_share(df: DataFrame, group: str, member: str, amount: str = "LoanAmount") -> DataFrame:
    """Per group: the member with the largest summed amount (ties by name),
    its sum, the group's sum, its share and the number of members.

    Two aggregations and no window: (group, member) sums first, then per
    group a ``min`` over ``(-sum, member)`` structs picks the leader, so a
    group holding a third of all rows is still reduced on every task.
    """
    per_member = df.groupBy(group, member).agg(exact_sum(amount).alias("_amt"))
    per_group = per_member.groupBy(group).agg(
        F.min(F.struct((-F.col("_amt")).alias("neg"), F.col(member).alias("name"))).alias("_lead"),
        F.sum("_amt").alias("_total"),
        F.count(member).alias("members"),
    )
    lead_amount = dollars(-F.col("_lead.neg"))
    total = dollars("_total")
    return per_group.select(
        group,
        F.col("_lead.name").alias(f"top_{member.lower()}"),
        lead_amount.alias(f"{member.lower()}_amount"),
        total.alias(f"{group.lower()}_amount"),
        F.try_divide(lead_amount, total).alias("top_share"),
        F.col("members").cast("bigint").alias(f"{member.lower()}s"),
    )
