"""Streaming jobs: results equal the batch jobs whatever the batch boundaries,
and a stop and restart neither loses nor repeats records."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.operators import cleaning as C
from loanlens.operators.aggregates import group_totals
from loanlens.sources.csv import CSV_OPTIONS
from loanlens.sources.tables import INPUT_FORMAT, LoanTables
from loanlens.streaming import jobs as S
from tests.builders import loan
from tests.oracle import assert_same_rows


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, one write each, into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    indexed = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for p in range(parts):
        (indexed.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"part{p}")))
    return [os.path.join(folder, f"part{p}") for p in range(parts)]


def _stage(spark, parts, source):
    """Move written part folders' files into the watched source folder."""
    os.makedirs(source, exist_ok=True)
    for part in parts:
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(source, f"{os.path.basename(part)}-{name}"))


def test_clean_stream_runs_without_sorting_by_outcome(spark, odd_dir, monkeypatch):
    start, seen = S.start_clean_stream, []

    class Watched:
        def __init__(self, *args):
            self.query = start(*args)

        def awaitTermination(self):
            seen.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            self.query.awaitTermination()

    monkeypatch.setattr(S, "start_clean_stream", Watched)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    S.streaming_clean_loans(spark, odd_dir)
    assert seen == ["2"] and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_clean_stream_resumes_without_losses_or_repeats(spark, odd_dir, scratch):
    raw = LoanTables(spark, odd_dir).small_loans()
    parts = _split_into_files(spark, raw, os.path.join(scratch, "parts"), 4)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    _stage(spark, parts[:2], source)
    S.start_clean_stream(spark, source, odd_dir, out, max_files_per_trigger=1).awaitTermination()
    first = S.cleaned_output(spark, out).count()
    _stage(spark, parts[2:], source)
    S.start_clean_stream(spark, source, odd_dir, out, max_files_per_trigger=1).awaitTermination()
    # Running again with nothing new must not write anything twice.
    S.start_clean_stream(spark, source, odd_dir, out).awaitTermination()
    t = LoanTables(spark, odd_dir)
    expected_clean = C.clean_loans(raw, *t.code_lookups())
    expected_rejects = C.rejected_loans(C.classify_loans(raw, *t.code_lookups()))
    assert 0 < first < expected_clean.count()
    assert_same_rows(S.cleaned_output(spark, out), expected_clean.toArrow())
    assert_same_rows(S.quarantine_output(spark, out), expected_rejects.toArrow())


def test_state_totals_stream_matches_batch_totals(spark, odd_dir, scratch):
    raw = LoanTables(spark, odd_dir).small_loans()
    parts = _split_into_files(spark, raw, os.path.join(scratch, "parts"), 3)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    _stage(spark, parts[:1], source)
    S.start_state_totals_stream(spark, source, odd_dir, out, max_files_per_trigger=1).awaitTermination()
    _stage(spark, parts[1:], source)
    S.start_state_totals_stream(spark, source, odd_dir, out, max_files_per_trigger=1).awaitTermination()
    t = LoanTables(spark, odd_dir)
    expected = group_totals(C.clean_loans(raw, *t.code_lookups()), ["State"])
    assert_same_rows(S.latest_snapshot(spark, out), expected.toArrow())


def test_daily_approvals_close_days_and_drop_late_records(spark, odd_dir, scratch):
    # Made-up records: a first file up to 30 June, then one record for a
    # long-closed day and one within the lateness allowance.
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    code = LoanTables(spark, odd_dir).industry_codes().first().NAICSCode
    first = [loan(code=code, day=dt.date(2020, 4, 3) + dt.timedelta(days=d)) for d in range(0, 89)]
    late = [loan(code=code, day=dt.date(2020, 4, 10)), loan(code=code, day=dt.date(2020, 6, 28))]
    spark.createDataFrame(first, schemas.SMALL_LOANS).coalesce(1).write.parquet(os.path.join(source, "a"))
    S.start_daily_approvals_stream(spark, os.path.join(source, "*"), odd_dir, out, lateness="5 days").awaitTermination()
    spark.createDataFrame(late, schemas.SMALL_LOANS).coalesce(1).write.parquet(os.path.join(source, "b"))
    S.start_daily_approvals_stream(spark, os.path.join(source, "*"), odd_dir, out, lateness="5 days").awaitTermination()
    days = {r.DateApproved: r.Loan_Count for r in spark.read.parquet(os.path.join(out, "days")).collect()}
    assert days[dt.date(2020, 4, 10)] == 1
    assert max(days) < dt.date(2020, 6, 26)
    assert all(n == 1 for n in days.values())


def test_daily_approvals_do_not_depend_on_the_session_time_zone(spark, odd_dir, scratch):
    source = os.path.join(scratch, "source")
    code = LoanTables(spark, odd_dir).industry_codes().first().NAICSCode
    # Made-up records on a few days, then a record far later to close them.
    rows = [loan(code=code, day=dt.date(2020, 4, 3) + dt.timedelta(days=d)) for d in (0, 0, 1, 2)]
    rows.append(loan(code=code, day=dt.date(2020, 6, 30)))
    spark.createDataFrame(rows, schemas.SMALL_LOANS).coalesce(1).write.parquet(os.path.join(source, "a"))
    results = []
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out = os.path.join(scratch, f"out-{zone.replace('/', '-')}")
            S.start_daily_approvals_stream(spark, os.path.join(source, "*"), odd_dir, out, lateness="5 days").awaitTermination()
            results.append(sorted((r.DateApproved, r.Loan_Count) for r in spark.read.parquet(os.path.join(out, "days")).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == [(dt.date(2020, 4, 3), 2), (dt.date(2020, 4, 4), 1), (dt.date(2020, 4, 5), 1)]
    assert results[0] == results[1] == results[2]


def test_a_replayed_totals_batch_is_read_once(spark, odd_dir, scratch):
    raw = LoanTables(spark, odd_dir).small_loans()
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    _stage(spark, _split_into_files(spark, raw, os.path.join(scratch, "parts"), 1), source)
    S.start_state_totals_stream(spark, source, odd_dir, out).awaitTermination()
    # A second complete attempt of the same micro-batch, as after a crash
    # between publishing and committing it.
    newest = sorted(os.listdir(os.path.join(out, "snapshots")))[-1]
    first_attempt = os.listdir(os.path.join(out, "snapshots", newest))[0]
    again = spark.read.parquet(os.path.join(out, "snapshots", newest, first_attempt))
    again.write.parquet(os.path.join(out, "snapshots", newest, "attempt=zzzzzzzzzzzz"))
    t = LoanTables(spark, odd_dir)
    expected = group_totals(C.clean_loans(raw, *t.code_lookups()), ["State"])
    assert_same_rows(S.latest_snapshot(spark, out), expected.toArrow())


def test_streams_take_old_files_and_quoted_text(spark, odd_dir, tmp_path):
    """A file dated a month before the newest one still counts."""
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    lender = 'The "First", Bank'

    def add(n, age_days):
        before = set(os.listdir(source)) if os.path.isdir(source) else set()
        rows = spark.createDataFrame([loan(lender=lender)] * n, schemas.SMALL_LOANS).coalesce(1)
        rows.write.mode("append").options(**CSV_OPTIONS).csv(source)
        for name in set(os.listdir(source)) - before:
            then = time.time() - age_days * 86400
            os.utime(os.path.join(source, name), (then, then))

    spark.conf.set(INPUT_FORMAT, "csv")
    try:
        seen = []
        for n, age in ((2, 0), (3, 30)):
            add(n, age)
            records = S.loan_stream(spark, source)
            query = (
                records.select("Lender", "CD").writeStream.format("parquet").option("path", out)
                .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
            )
            query.awaitTermination()
            seen.append(spark.read.parquet(out).where((F.col("Lender") == lender) & (F.col("CD") == "AA-01")).count())
        assert seen == [2, 5]
    finally:
        spark.conf.set(INPUT_FORMAT, "parquet")
