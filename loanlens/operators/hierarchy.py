"""The three-level industry hierarchy and checks of its lookup tables.

A six-digit industry code belongs to the industry group of its first four
digits and to the sector of its first two. Resolving the lookups once into
one dimension keyed by the six-digit code lets the fact table be labelled
with a single broadcast hash join instead of three.
"""

from __future__ import annotations

import logging
import warnings
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.codes import industry_group_prefix, sector_prefix
from loanlens.operators.dimensions import bounded_broadcast, is_small

log = logging.getLogger(__name__)

HIERARCHY_DIMENSION_COLUMNS = [
    "NAICSCode",
    "NAICS_Industry",
    "NAICS_Industry_Group_Code",
    "NAICS_Industry_Group",
    "NAICS_Sector_Code",
    "NAICS_Sector",
]


def industry_hierarchy(sector_codes: DataFrame, group_codes: DataFrame, industry_codes: DataFrame) -> DataFrame:
    """One row per industry code whose group and sector are listed, with all labels.

    Inner joins on the code prefixes, so an industry whose four-digit group
    or two-digit sector is missing from its lookup is left out, exactly as
    labelling a loan with that code would drop the loan.
    """
    ind = industry_codes.select(
        "NAICSCode",
        "NAICS_Industry",
        industry_group_prefix("NAICSCode").alias("NAICS_Industry_Group_Code"),
        sector_prefix("NAICSCode").alias("NAICS_Sector_Code"),
    )
    return (
        ind.join(group_codes, "NAICS_Industry_Group_Code", "inner")
        .join(sector_codes, "NAICS_Sector_Code", "inner")
        .select(*HIERARCHY_DIMENSION_COLUMNS)
    )


def key_audit(table: DataFrame, table_name: str) -> DataFrame:
    """Key health of one lookup: its first column is the key, its second the value.

    One row: table_name, key_column, row_count, distinct_keys (non-null),
    repeated_keys (distinct keys on more than one row), null_keys and
    null_values. Keys compare exactly.
    """
    key, value = table.columns[0], table.columns[1]
    per_key = table.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(value).isNull()).alias("null_values"),
    )
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(key).alias("distinct_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("rows") > 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum("null_values"), F.lit(0)).cast("bigint").alias("null_values"),
    )


def lookup_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`key_audit` of several lookups, one row per table."""
    return reduce(DataFrame.unionByName, [key_audit(df, name) for name, df in tables.items()])


class LookupKeyError(ValueError):
    """A lookup repeats a key, so labelling would multiply fact rows."""


def check_lookup_keys(tables: dict[str, DataFrame], on_repeat: str = "warn") -> dict[str, int]:
    """Check lookups before they label facts; warn or raise on repeated or null keys.

    Returns the row count of each table. One small job: the key columns of
    all tables are stacked and counted per table, and one row per table
    reaches the driver. ``on_repeat`` is ``"warn"``, ``"fail"`` or ``"skip"``.
    """
    if on_repeat == "skip":
        return {}
    keys = reduce(
        DataFrame.unionByName,
        [
            df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("string").alias("key"))
            for name, df in tables.items()
        ],
    )
    rows = keys.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("key").alias("keyed"), F.count_distinct("key").alias("distinct_keys")
    ).collect()
    problems = [
        f"{r.table_name}: {r.keyed - r.distinct_keys} surplus and {r.row_count - r.keyed} null keys"
        for r in rows
        if r.keyed != r.distinct_keys or r.row_count != r.keyed
    ]
    if problems:
        message = "repeated or null lookup keys would multiply or lose labelled rows: " + "; ".join(problems)
        if on_repeat == "fail":
            raise LookupKeyError(message)
        warnings.warn(message, stacklevel=2)
        log.warning(message)
    return {r.table_name: r.row_count for r in rows}


def unused_codes(loans: DataFrame, sector_codes: DataFrame, group_codes: DataFrame, industry_codes: DataFrame) -> DataFrame:
    """Lookup codes that no labelled loan carries: level, code, label.

    The loans are reduced to their distinct code triples first, which the number
    of codes bounds, and only those are stacked by level.
    """
    used = (
        loans.select("NAICS_Sector_Code", "NAICS_Industry_Group_Code", "NAICSCode")
        .distinct()
        .select(
            F.explode(
                F.array(
                    F.struct(F.lit("sector").alias("level"), F.col("NAICS_Sector_Code").alias("code")),
                    F.struct(F.lit("industry_group").alias("level"), F.col("NAICS_Industry_Group_Code").alias("code")),
                    F.struct(F.lit("industry").alias("level"), F.col("NAICSCode").alias("code")),
                )
            ).alias("lc")
        )
        .select("lc.level", "lc.code")
        .distinct()
    )
    listed = reduce(
        DataFrame.unionByName,
        [
            sector_codes.select(F.lit("sector").alias("level"), F.col("NAICS_Sector_Code").alias("code"), F.col("NAICS_Sector").alias("label")),
            group_codes.select(
                F.lit("industry_group").alias("level"),
                F.col("NAICS_Industry_Group_Code").alias("code"),
                F.col("NAICS_Industry_Group").alias("label"),
            ),
            industry_codes.select(F.lit("industry").alias("level"), F.col("NAICSCode").alias("code"), F.col("NAICS_Industry").alias("label")),
        ],
    )
    return listed.join(used, ["level", "code"], "left_anti")


def business_count_rollup_check(
    sector_codes: DataFrame,
    group_codes: DataFrame,
    sector_counts: DataFrame,
    group_counts: DataFrame,
) -> DataFrame:
    """Do industry-group business counts add up to their sector's count?

    A group count reaches its sector through the group's code (by label in
    ``group_codes``), the first two digits of that code, and that sector
    code's label. One row per sector of ``sector_counts``.
    """
    group_to_sector = (
        group_counts.join(bounded_broadcast(group_codes), "NAICS_Industry_Group", "inner")
        .withColumn("NAICS_Sector_Code", sector_prefix("NAICS_Industry_Group_Code"))
        .join(bounded_broadcast(sector_codes), "NAICS_Sector_Code", "inner")
        .groupBy("NAICS_Sector")
        .agg(F.sum("NAICS_Industry_Group_Count").alias("group_count_sum"))
    )
    # One row per sector label at most, so as small as the sector lookup.
    if is_small(sector_codes):
        group_to_sector = F.broadcast(group_to_sector)
    return sector_counts.join(group_to_sector, "NAICS_Sector", "left").select(
        "NAICS_Sector",
        F.col("NAICS_Sector_Count").alias("sector_count"),
        F.coalesce(F.col("group_count_sum"), F.lit(0)).cast("bigint").alias("group_count_sum"),
        (F.col("NAICS_Sector_Count") - F.coalesce(F.col("group_count_sum"), F.lit(0))).cast("bigint").alias("difference"),
    )
