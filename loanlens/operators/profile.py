"""Profiles, distinct values and duplicate detection.

Every profile is one aggregate pass with partial aggregation; per-column
results are reshaped into rows afterwards, on the aggregated output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.operators.dimensions import materialize_bounded

# Hashes of repeated rows (8 bytes each) up to which they are broadcast.
MAX_BROADCAST_HASHES = 1_000_000

_TYPE_NAMES = {
    T.StringType: "string",
    T.DoubleType: "double",
    T.FloatType: "float",
    T.IntegerType: "int",
    T.LongType: "bigint",
    T.DateType: "date",
    T.TimestampType: "timestamp",
    T.BooleanType: "boolean",
}


def type_name(dt: T.DataType) -> str:
    for cls, name in _TYPE_NAMES.items():
        if isinstance(dt, cls):
            return name
    return dt.simpleString()


def _filled(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, row_count, column_count."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, declared type, filled and null counts.

    A value is filled when it is neither null nor, in floating columns, NaN.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(_filled(f)).alias(f"_c{i}") for i, f in enumerate(fields)]
    )
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.col(f"_c{i}").cast("bigint").alias("non_null"),
            (F.col("_rows") - F.col(f"_c{i}")).cast("bigint").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def profile_compare(left: DataFrame, right: DataFrame, left_name: str = "small", right_name: str = "large") -> DataFrame:
    """Two column profiles side by side, matched on exact column name.

    The two profiles are stacked and grouped by column name, which matches
    them like a full outer join without joining: a column one table lacks
    gets nulls on that side.
    """

    def side(profile: DataFrame, name: str) -> DataFrame:
        return profile.select("column_name", F.lit(name).alias("_side"), "position", "data_type", "non_null")

    stacked = side(column_profile(left), left_name).unionByName(side(column_profile(right), right_name))

    def pick(name: str, column: str) -> Column:
        return F.max(F.when(F.col("_side") == F.lit(name), F.col(column)))

    matched = stacked.groupBy("column_name").agg(
        pick(left_name, "position").alias(f"{left_name}_position"),
        pick(left_name, "data_type").alias(f"{left_name}_type"),
        pick(left_name, "non_null").alias(f"{left_name}_non_null"),
        pick(right_name, "position").alias(f"{right_name}_position"),
        pick(right_name, "data_type").alias(f"{right_name}_type"),
        pick(right_name, "non_null").alias(f"{right_name}_non_null"),
    )
    return matched.withColumn(
        "in_both", F.col(f"{left_name}_position").isNotNull() & F.col(f"{right_name}_position").isNotNull()
    )


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return df.select(F.explode(F.array(*pairs)).alias("kv")).select("kv.column_name", "kv.value")


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact number of distinct non-null values of each column (values compared exactly).

    The columns are stacked into ``(column_name, value)`` rows and
    de-duplicated with a partial aggregation, so each task ships at most
    one row per distinct value, whatever the skew of the data.
    """
    # One missing value per column keeps the row of a column without any value.
    none = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"), F.lit(None).cast("string").alias("value")
    )
    return (
        _long_values(df, columns)
        .where(F.col("value").isNotNull())
        .union(none)
        .distinct()
        .groupBy("column_name")
        .agg(F.count("value").alias("distinct_values"))
    )


def approx_distinct_counts(df: DataFrame, columns: list[str], lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of the distinct non-null counts, in one pass.

    Uses Spark's DataSketches HLL aggregate: each task builds one small
    sketch per column (2^lg_config_k buckets; relative standard error about
    1.04 / sqrt(2^lg_config_k), 0.8% at the default) and only the sketches
    are merged. The estimate is carried as a double.
    Sketches pass over empty text, so every value gets a prefix.
    """
    agg = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), lg_config_k)).alias(f"_d{i}") for i, c in enumerate(columns)]
    )
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("double").alias("distinct_estimate"))
        for i, c in enumerate(columns)
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def unanswered_rates(df: DataFrame, columns: list[str], sentinel: str) -> DataFrame:
    """Per column: rows whose value is exactly ``sentinel``, all rows and the percentage."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(c) == F.lit(sentinel)).alias(f"_u{i}") for i, c in enumerate(columns)]
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_u{i}").cast("bigint").alias("unanswered"),
            F.col("_total").cast("bigint").alias("total"),
            F.try_divide(F.col(f"_u{i}") * F.lit(100.0), F.col("_total").cast("double")).alias("unanswered_pct"),
        )
        for i, c in enumerate(columns)
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def repeated_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies.

    Rows compare on every column; nulls equal nulls and NaN equals NaN. Row hashes
    are counted first, so only rows whose hash repeats are held and moved whole.
    """
    row_hash = F.xxhash64(*df.columns)
    hashes = df.select(row_hash.alias("__hash")).groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__hash")
    repeated = materialize_bounded(hashes, "repeated_row_hashes", MAX_BROADCAST_HASHES)
    df = df.join(repeated, row_hash == F.col("__hash"), "left_semi")
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column``, null included (a map-side de-duplication)."""
    return df.select(column).distinct()


def counts_by_value(df: DataFrame, column: str, name: str = "rows") -> DataFrame:
    """Rows per distinct value of ``column`` (exact text), null as its own value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
