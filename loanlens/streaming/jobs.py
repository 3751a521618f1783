"""Streaming cleaning, running state totals and daily approvals.

* :func:`start_clean_stream` applies the cleaning rules to each record as
  it arrives (a stateless map plus broadcast joins against the static
  lookups) and writes every record exactly once to one Parquet file sink,
  partitioned by ``outcome`` (``clean`` or ``rejected``). Spark's file sink
  log makes a replayed micro-batch invisible, so a restart neither loses
  nor repeats rows; the cleaned table and the quarantine are the two
  partitions.
* :func:`start_state_totals_stream` keeps per-state totals in the
  checkpointed state store and publishes the full totals after each
  micro-batch as a new snapshot folder (at most one row per state).
* :func:`start_daily_approvals_stream` closes each approval day once the
  watermark (the latest approval date seen minus a lateness allowance)
  passes it; later records for a closed day are dropped.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanlens import schemas
from loanlens.operators.aggregates import MILLION, THOUSAND, dollars, exact_sum
from loanlens.operators.cleaning import classify_loans
from loanlens.schemas import HIERARCHY_COLUMNS, HIERARCHY_FIELDS
from loanlens.sources.csv import CSV_OPTIONS
from loanlens.sources.store import files_kept_open, scratch_folder
from loanlens.sources.tables import INPUT_FORMAT, LoanTables

# Files are taken however old they are: by default a stream skips those that
# are a week older than the newest one seen.
MAX_FILE_AGE = "36500d"

RAW_COLUMNS = [f.name for f in schemas.SMALL_LOANS.fields]


def loan_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: T.StructType = schemas.SMALL_LOANS
) -> DataFrame:
    """A stream of raw small-loan records from the files at ``path``.

    ``path`` is a folder that receives new files, or a single file (then its
    folder is watched for files of that name). Files are Parquet, or CSV
    with a header line when the session's ``loanlens.inputFormat`` is csv.
    """
    fmt = spark.conf.get(INPUT_FORMAT, "parquet").lower()
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name.endswith(f".{fmt}") and _is_single_file(spark, path, fmt):
        parent = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).format(fmt).load(parent)
    return reader.format(fmt).load(path)


def _is_single_file(spark: SparkSession, path: str, fmt: str) -> bool:
    try:
        files = spark.read.schema(schemas.SMALL_LOANS).format(fmt).load(path).inputFiles()
    except AnalysisException:
        return False
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])


def classify_stream(records: DataFrame, tables: LoanTables, extra: list[str] | None = None) -> DataFrame:
    """Each record with its outcome: cleaned and labelled, or rejected with a reason.
    Columns in ``extra`` are passed on and play no part in the rules."""
    classified = classify_loans(records, *tables.code_lookups(), with_labels=True, checked=RAW_COLUMNS)
    kept = F.col("reject_reason").isNull()
    return classified.select(
        *(extra or []),
        *[F.when(kept, F.coalesce(F.col(c), F.lit("N"))).otherwise(F.col(c)).alias(c) if c == "NonProfit" else c for c in RAW_COLUMNS],
        *HIERARCHY_COLUMNS,
        "reject_reason",
        F.when(kept, F.lit("clean")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def _triggered(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """Stop when the present files are done, or keep running."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_clean_stream(
    spark: SparkSession, source: str, lookups_dir: str, out_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the cleaning stream from ``source`` into ``out_dir`` (sink and checkpoint).

    Re-starting with the same ``out_dir`` resumes from the recorded progress.
    """
    records = loan_stream(spark, source, max_files_per_trigger)
    outcome = classify_stream(records, LoanTables(spark, lookups_dir))
    writer = (
        outcome.writeStream.format("parquet")
        .option("path", os.path.join(out_dir, "loans"))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .partitionBy("outcome")
        .outputMode("append")
    )
    return _triggered(writer, available_now).queryName(f"clean_loans_{uuid.uuid4().hex[:8]}").start()


def _written(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the cleaning stream has written; its schema is declared, so that
    a stream without any record gives an empty table."""
    columns = [*schemas.SMALL_LOANS.fields, *HIERARCHY_FIELDS, T.StructField("reject_reason", T.StringType()), T.StructField("outcome", T.StringType())]
    return spark.read.schema(T.StructType(columns)).parquet(os.path.join(out_dir, "loans"))


def cleaned_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned rows written so far by the cleaning stream."""
    rows = _written(spark, out_dir)
    return rows.where(F.col("outcome") == "clean").select(*RAW_COLUMNS, *HIERARCHY_COLUMNS)


def quarantine_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected records written so far, with their reasons."""
    rows = _written(spark, out_dir)
    return rows.where(F.col("outcome") == "rejected").select(*RAW_COLUMNS, "reject_reason")


def streaming_clean_loans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the small-loan records as a stream until all have arrived; return the cleaned table."""
    out_dir = out_dir or scratch_folder(spark, "streaming_clean_loans")
    # The sink reads this setting at every micro-batch; each task has a file for each outcome.
    with files_kept_open(spark, 2):
        start_clean_stream(spark, LoanTables(spark, data_dir).path("small_loans"), data_dir, out_dir).awaitTermination()
    return cleaned_output(spark, out_dir)


# ---------------------------------------------------------------------------
# Running per-state totals.


def _clean_records(records: DataFrame, tables: LoanTables) -> DataFrame:
    return classify_stream(records, tables).where(F.col("outcome") == "clean")


def state_totals_stream(records: DataFrame, tables: LoanTables) -> DataFrame:
    """Streaming per-state totals of cleaned records (money summed exactly in cents in the state)."""
    return (
        _clean_records(records, tables)
        .groupBy("State")
        .agg(
            F.count("LoanAmount").alias("Loan_Count"),
            exact_sum().alias("_amount_exact"),
            F.sum("JobsRetained").alias("_jobs"),
        )
    )


def _scaled(df: DataFrame) -> DataFrame:
    return df.select(
        "State",
        "Loan_Count",
        (dollars("_amount_exact") / F.lit(MILLION)).alias("Loan_Amount"),
        (F.col("_jobs").cast("double") / F.lit(THOUSAND)).alias("Jobs_Retained"),
    )


def start_state_totals_stream(
    spark: SparkSession, source: str, lookups_dir: str, out_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the running-totals stream.

    The totals live in the checkpointed state store, so each record counts
    once across stops and restarts. After each micro-batch the complete
    totals (at most one row per state) are published as a new folder
    ``<out_dir>/snapshots/batch=<id>/attempt=<random>``. A micro-batch run
    again after a failure publishes the same totals under a new attempt;
    nothing is overwritten.
    """
    totals = state_totals_stream(loan_stream(spark, source, max_files_per_trigger), LoanTables(spark, lookups_dir))
    snapshots = os.path.join(out_dir, "snapshots")

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(snapshots, f"batch={batch_id:012d}", f"attempt=a{uuid.uuid4().hex[:12]}")
        _scaled(batch).coalesce(1).write.parquet(folder)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", os.path.join(out_dir, "checkpoint")).foreachBatch(publish)
    return _triggered(writer, available_now).start()


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The most recently published totals: one attempt of the newest micro-batch.

    Only attempts whose write completed hold rows; any complete attempt of a
    micro-batch holds the same totals, so the last one by name is taken.
    """
    snapshots = spark.read.parquet(os.path.join(out_dir, "snapshots"))
    # Folder names alone tell the newest one; filtering by them prunes the scan.
    newest = max(re.findall(r"/batch=(\d+)/attempt=(\w+)/", "\n".join(snapshots.inputFiles())), key=lambda f: (int(f[0]), f[1]))
    return snapshots.where((F.col("batch") == int(newest[0])) & (F.col("attempt") == newest[1])).drop("batch", "attempt")


def streaming_state_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-state loan totals kept current as records arrive; returns the latest totals."""
    out_dir = out_dir or scratch_folder(spark, "streaming_state_totals")
    start_state_totals_stream(spark, LoanTables(spark, data_dir).path("small_loans"), data_dir, out_dir).awaitTermination()
    return latest_snapshot(spark, out_dir)


# ---------------------------------------------------------------------------
# Daily approvals with a lateness allowance.


def daily_approvals_stream(records: DataFrame, tables: LoanTables, lateness: str = "7 days") -> DataFrame:
    """Approval-day totals of cleaned records; a day closes when the watermark passes it.

    The event time is the approval day's midnight UTC as an instant, built
    from the day number, so day boundaries do not depend on the session
    time zone; grouping on that watermarked column lets Spark close and
    emit each day once the watermark has passed it.
    """
    day_start = F.timestamp_seconds(F.unix_date("DateApproved").cast("bigint") * F.lit(86400))
    clean = _clean_records(records, tables).withColumn("_day", day_start)
    days = (
        clean.withWatermark("_day", lateness)
        .groupBy("_day")
        .agg(
            F.count("LoanAmount").alias("Loan_Count"),
            exact_sum().alias("_amount_exact"),
            F.sum("JobsRetained").alias("_jobs"),
        )
    )
    return days.select(
        F.date_from_unix_date(F.floor(F.unix_seconds("_day") / F.lit(86400)).cast("int")).alias("DateApproved"),
        "Loan_Count",
        (dollars("_amount_exact") / F.lit(MILLION)).alias("Loan_Amount"),
        (F.col("_jobs").cast("double") / F.lit(THOUSAND)).alias("Jobs_Retained"),
    )


def start_daily_approvals_stream(
    spark: SparkSession,
    source: str,
    lookups_dir: str,
    out_dir: str,
    lateness: str = "7 days",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the daily-approvals stream into an exactly-once Parquet sink."""
    days = daily_approvals_stream(loan_stream(spark, source, max_files_per_trigger), LoanTables(spark, lookups_dir), lateness)
    writer = (
        days.writeStream.format("parquet")
        .option("path", os.path.join(out_dir, "days"))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .outputMode("append")
    )
    return _triggered(writer, available_now).start()


def streaming_daily_approvals(spark: SparkSession, data_dir: str, out_dir: str | None = None, lateness: str = "7 days") -> DataFrame:
    """Daily approval totals from a stream; returns the days closed so far.

    ``lateness`` is the allowance after which a day closes; the
    ``approval_lateness`` report gives the share of records each allowance
    keeps, so the allowance can be chosen from the data.
    """
    out_dir = out_dir or scratch_folder(spark, "streaming_daily_approvals")
    source = LoanTables(spark, data_dir).path("small_loans")
    start_daily_approvals_stream(spark, source, data_dir, out_dir, lateness).awaitTermination()
    return spark.read.parquet(os.path.join(out_dir, "days"))
