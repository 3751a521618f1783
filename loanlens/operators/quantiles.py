"""Quantiles, running sums and unevenness of very large groups.

Nothing here sorts loans. Values are first counted per narrow, ordered bucket;
running sums over these counts show in which bucket an answer lies, and only
there are single values looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.aggregates import exact_amount
from loanlens.operators.dimensions import materialize, materialize_bounded

# Buckets per factor e: neighbours differ by a quarter of a thousandth.
BUCKETS_PER_E = 4096
# Size of the quantile summaries; their rank error stays below 0.005.
SUMMARY_SIZE = 1000
# Whole cents per bucket of the Lorenz curve, which bounds the distinct amounts in one.
CENTS_PER_BUCKET = 10_000


def _before(value: Column | str, order: str, *partition: str) -> Column:
    """Sum of ``value`` over the earlier rows."""
    earlier = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(earlier), F.lit(0))


def exact_quantiles(df: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Per ``group``, the smallest ``value`` that at least a percentage of its rows
    don't exceed, under the names given in ``percents``. Values are above 0.

    ``df`` is read twice. Counts per bucket and per value are added up on each
    task first, so a group that holds most rows is no burden to one task.
    """
    bucketed = df.select(F.col(group), F.col(value), F.floor(F.ln(value) * BUCKETS_PER_E).alias("_bucket"))
    counts = materialize(bucketed.groupBy(group, "_bucket").agg(F.count("*").alias("_n")), "bucket_counts")
    placed = counts.select("*", _before("_n", "_bucket", group).alias("_before"), F.sum("_n").over(Window.partitionBy(group)).alias("_all"))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.col("_all") * p / F.lit(100)).alias("rank")) for name, p in percents.items()])
    targets = (
        placed.select(group, "_bucket", "_n", "_before", F.explode(wanted).alias("_q"))
        .where("_q.rank > _before and _q.rank <= _before + _n")
        .select(group, "_bucket", F.col("_q.name").alias("_name"), (F.col("_q.rank") - F.col("_before")).alias("_rank"))
    )
    targets = materialize_bounded(targets, "quantile_buckets")
    values = bucketed.join(targets, [group, "_bucket"]).groupBy(group, "_name", "_rank", value).agg(F.count("*").alias("_n"))
    reached = values.withColumn("_before", _before("_n", value, group, "_name")).where("_before < _rank and _rank <= _before + _n")
    return reached.groupBy(group).agg(*[F.max(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in percents])


def size_summaries(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Per combination of ``groups``: its rows ``n`` and a mergeable summary ``sizes``
    from which quantiles of any union of groups can be told."""
    return df.groupBy(*groups).agg(F.count("*").alias("n"), F.kll_sketch_agg_double(value, SUMMARY_SIZE).alias("sizes"))


def lorenz_curve(df: DataFrame, amount: str = "LoanAmount") -> DataFrame:
    """The Lorenz curve of ``amount`` in 100 steps, with the Gini index.

    Equal amounts are counted together. Their running sums start from those of
    buckets of amounts, so that no window spans more than one bucket's amounts.
    """
    cents = exact_amount(amount)
    per_amount = materialize(df.groupBy(cents.alias("cents")).agg(F.count("*").alias("n")), "amount_counts")
    per_amount = per_amount.withColumn("bucket", F.floor(F.col("cents") / CENTS_PER_BUCKET))
    sum_of = (F.col("cents").cast("decimal(18,0)") * F.col("n").cast("decimal(18,0)")).cast("decimal(38,0)")
    per_amount = per_amount.withColumn("sum", sum_of)
    buckets = per_amount.groupBy("bucket").agg(F.sum("n").alias("b_n"), F.sum("sum").cast("decimal(38,0)").alias("b_sum"))
    everything = Window.partitionBy()
    buckets = buckets.select(
        "bucket",
        _before("b_n", "bucket").alias("n_before"),
        _before("b_sum", "bucket").cast("decimal(38,0)").alias("sum_before"),
        F.sum("b_n").over(everything).alias("loans_in_all"),
        F.sum("b_sum").over(everything).cast("decimal(38,0)").alias("cents_in_all"),
    )
    placed = materialize(
        per_amount.join(materialize_bounded(buckets, "amount_buckets"), "bucket").select(
            "cents",
            "n",
            (F.col("n_before") + _before("n", "cents", "bucket")).alias("n_before"),
            (F.col("sum_before") + _before("sum", "cents", "bucket")).cast("decimal(38,0)").alias("sum_before"),
            "loans_in_all",
            "cents_in_all",
        ),
        "amounts_in_order",
    )
    n, all_loans, all_cents = F.col("n"), F.col("loans_in_all"), F.col("cents_in_all").cast("double")
    # Summed over the ranks i of equal amounts, 2i - n - 1 is their number times this.
    lean = (2 * F.col("n_before") + n - all_loans).cast("double")
    gini = placed.agg(F.try_divide(F.sum(F.col("cents").cast("double") * n * lean), F.max(all_loans).cast("double") * F.max(all_cents)).alias("gini"))
    first, last = F.floor(F.col("n_before") * 100 / all_loans) + 1, F.floor((F.col("n_before") + n) * 100 / all_loans)
    steps = placed.where(first <= last).withColumn("percent", F.explode(F.sequence(first, last)))
    loans = F.ceil(F.col("percent") * all_loans / F.lit(100))
    in_first = F.col("sum_before").cast("double") + (loans - F.col("n_before")) * F.col("cents").cast("double")
    return steps.crossJoin(F.broadcast(gini)).select(
        F.col("percent").cast("int").alias("percent"),
        loans.cast("long").alias("loans"),
        (F.col("cents") / F.lit(100.0)).alias("largest_amount"),
        F.try_divide(in_first, all_cents).alias("dollar_share"),
        "gini",
    )
