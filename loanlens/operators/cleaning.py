"""Cleaning and industry labelling of raw loan tables.

The rules, in order:

1. a null non-profit flag means for-profit and becomes ``N`` (this must
   come before step 2, or every for-profit loan would be dropped);
2. rows with a null, or NaN, in any raw column are dropped; rows that
   repeat a file's header line fall out here, as their numbers are null;
3. the loan's industry code must resolve to a listed sector (first two
   digits), industry group (first four) and industry (all six);
4. rows with any null label are dropped.

Labelling is one broadcast hash join against the resolved hierarchy, so the
fact table is never shuffled. :func:`classify_loans` keeps every raw row and
names the first rule it fails, for quarantine tables and the funnel report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.codes import industry_group_prefix, sector_prefix
from loanlens.operators.dimensions import MAX_BROADCAST_ROWS, bounded_broadcast
from loanlens.operators.hierarchy import check_lookup_keys, industry_hierarchy
from loanlens.schemas import HIERARCHY_COLUMNS

# Reasons a raw row is rejected, in the order the rules are applied.
REJECT_REASONS = ["incomplete", "sector", "industry_group", "industry", "label"]


def fill_null_flag(df: DataFrame, column: str = "NonProfit", value: str = "N") -> DataFrame:
    """Replace nulls in a flag column with ``value``."""
    return df.na.fill(value, [column])


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or, in floating columns, NaN) in any of ``subset``."""
    return df.na.drop("any", subset=subset)


def incomplete_flag(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when any of ``columns`` is null, or NaN for floating columns."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    checks = []
    for name in columns or df.columns:
        c = F.col(name)
        if isinstance(fields[name], (T.DoubleType, T.FloatType)):
            checks.append(c.isNull() | F.isnan(c))
        else:
            checks.append(c.isNull())
    return reduce(lambda a, b: a | b, checks)


def _code_lookups(sector_codes: DataFrame, group_codes: DataFrame, industry_codes: DataFrame, on_repeat: str) -> tuple[dict, bool]:
    counts = check_lookup_keys(
        {"sector_codes": sector_codes, "industry_group_codes": group_codes, "industry_codes": industry_codes},
        on_repeat,
    )
    small = bool(counts) and all(n <= MAX_BROADCAST_ROWS for n in counts.values())
    return counts, small


def clean_loans(
    raw: DataFrame,
    sector_codes: DataFrame,
    group_codes: DataFrame,
    industry_codes: DataFrame,
    on_repeated_key: str = "warn",
) -> DataFrame:
    """The cleaned, labelled loan table: raw columns, then the two codes and three labels.

    Repeated raw rows stay repeated; text is kept as given. The three code
    lookups are audited first (``on_repeated_key``: warn, fail or skip),
    because a repeated key would silently multiply loans.
    """
    raw_columns = raw.columns
    _, small = _code_lookups(sector_codes, group_codes, industry_codes, on_repeated_key)
    hierarchy = industry_hierarchy(sector_codes, group_codes, industry_codes)
    if small:
        hierarchy = F.broadcast(hierarchy)
    complete = drop_incomplete(fill_null_flag(raw))
    labelled = complete.join(hierarchy, "NAICSCode", "inner")
    return drop_incomplete(labelled.select(*raw_columns, *HIERARCHY_COLUMNS))


def classify_loans(
    raw: DataFrame,
    sector_codes: DataFrame,
    group_codes: DataFrame,
    industry_codes: DataFrame,
    on_repeated_key: str = "warn",
    with_labels: bool = False,
    checked: list[str] | None = None,
) -> DataFrame:
    """Every raw row, unchanged, with ``reject_reason``: null when the row is kept,
    else the first rule it fails (see ``REJECT_REASONS``). ``with_labels`` adds
    the two codes and three labels (null where the lookup has none). ``checked``
    names the columns that must be filled, by default all."""
    _, small = _code_lookups(sector_codes, group_codes, industry_codes, on_repeated_key)

    def dim(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    raw_columns = raw.columns
    filled_check = [c for c in checked or raw_columns if c != "NonProfit"]
    sectors = dim(sector_codes.select(F.col("NAICS_Sector_Code").alias("_sector_key"), F.col("NAICS_Sector").alias("_sector_label")))
    groups = dim(
        group_codes.select(
            F.col("NAICS_Industry_Group_Code").alias("_group_key"), F.col("NAICS_Industry_Group").alias("_group_label")
        )
    )
    industries = dim(industry_codes.select(F.col("NAICSCode").alias("_industry_key"), F.col("NAICS_Industry").alias("_industry_label")))
    flagged = raw.withColumn("_incomplete", incomplete_flag(raw, filled_check))
    joined = (
        flagged.join(sectors, sector_prefix("NAICSCode") == F.col("_sector_key"), "left")
        .join(groups, industry_group_prefix("NAICSCode") == F.col("_group_key"), "left")
        .join(industries, F.col("NAICSCode") == F.col("_industry_key"), "left")
    )
    reason = (
        F.when(F.col("_incomplete"), F.lit("incomplete"))
        .when(F.col("_sector_key").isNull(), F.lit("sector"))
        .when(F.col("_group_key").isNull(), F.lit("industry_group"))
        .when(F.col("_industry_key").isNull(), F.lit("industry"))
        .when(
            F.col("_sector_label").isNull() | F.col("_group_label").isNull() | F.col("_industry_label").isNull(),
            F.lit("label"),
        )
    )
    labels = []
    if with_labels:
        labels = [
            F.col("_sector_key").alias("NAICS_Sector_Code"),
            F.col("_sector_label").alias("NAICS_Sector"),
            F.col("_group_key").alias("NAICS_Industry_Group_Code"),
            F.col("_group_label").alias("NAICS_Industry_Group"),
            F.col("_industry_label").alias("NAICS_Industry"),
        ]
    return joined.select(*raw_columns, *labels, reason.alias("reject_reason"))


def rejected_loans(classified: DataFrame) -> DataFrame:
    """Raw rows that cleaning removes, with the first reason they fail."""
    return classified.where(F.col("reject_reason").isNotNull())


def cleaning_funnel(classified: DataFrame) -> DataFrame:
    """Rows kept and lost at each cleaning stage, as a share of the raw rows.

    One pass: a single global aggregate of the reject reasons (partial
    aggregation on every task, one row shuffled per task).
    """
    stages = ["raw", "null_drop", "sector_join", "industry_group_join", "industry_join", "final_null_drop"]
    lost = [F.lit(0).cast("bigint")] + [
        F.count_if(F.col("reject_reason") == F.lit(reason)) for reason in REJECT_REASONS
    ]
    totals = classified.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[c.alias(f"lost_{i}") for i, c in enumerate(lost)],
    )
    rows = []
    kept = F.col("raw_rows")
    for i, stage in enumerate(stages):
        kept = kept - F.col(f"lost_{i}")
        rows.append(
            F.struct(
                F.lit(i + 1).alias("stage_order"),
                F.lit(stage).alias("stage"),
                kept.cast("bigint").alias("rows_kept"),
                F.col(f"lost_{i}").cast("bigint").alias("rows_lost"),
                F.try_divide(kept * F.lit(100.0), F.col("raw_rows").cast("double")).alias("percent_of_raw"),
            )
        )
    return totals.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def filter_states(df: DataFrame, states: list[str], column: str = "State") -> DataFrame:
    """Rows whose place code is one of ``states`` (exact text); pushed to the scan."""
    return df.where(F.col(column).isin(list(states)))


def project_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select columns under report names, in the mapping's order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def add_hierarchy_codes(df: DataFrame, code: str = "NAICSCode") -> DataFrame:
    """Add the sector and industry-group codes derived from the industry code."""
    return df.withColumn("NAICS_Sector_Code", sector_prefix(code)).withColumn(
        "NAICS_Industry_Group_Code", industry_group_prefix(code)
    )


def join_sector(df: DataFrame, sector_codes: DataFrame) -> DataFrame:
    """Add the sector label on the two-digit code; loans without one are dropped."""
    return df.join(bounded_broadcast(sector_codes), "NAICS_Sector_Code", "inner")


def join_industry_group(df: DataFrame, group_codes: DataFrame) -> DataFrame:
    """Add the industry-group label on the four-digit code; unmatched loans are dropped."""
    return df.join(bounded_broadcast(group_codes), "NAICS_Industry_Group_Code", "inner")


def join_industry(df: DataFrame, industry_codes: DataFrame) -> DataFrame:
    """Add the industry label on the six-digit code; unmatched loans are dropped."""
    return df.join(bounded_broadcast(industry_codes), "NAICSCode", "inner")


def restrict_to(df: DataFrame, allowed: DataFrame, key: str, broadcast_allowed: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``key`` appears in ``allowed`` (a left semi-join)."""
    side = allowed.select(key)
    if broadcast_allowed:
        side = bounded_broadcast(side)
    return df.join(side, key, "left_semi").select(*df.columns)
