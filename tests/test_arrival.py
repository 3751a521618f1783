"""Arrival lateness equals a brute-force running maximum over the file's rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.operators.arrival import arrival_lateness, lateness_bands
from loanlens.plans.raw_files import approval_lateness
from tests.builders import loan


@pytest.fixture(scope="module")
def ordered_file(spark, tmp_path_factory):
    # Made-up loans in approval order, with some arriving days late and a
    # few rows without a date.
    rng = random.Random(7)
    start = dt.date(2020, 4, 3)
    days = []
    for i in range(300):
        d = start + dt.timedelta(days=i // 4)
        if rng.random() < 0.1:
            d -= dt.timedelta(days=rng.choice([1, 3, 9, 20, 45]))
        days.append(None if rng.random() < 0.03 else d)
    rows = [loan(day=d, amount=float(i + 1)) for i, d in enumerate(days)]
    folder = str(tmp_path_factory.mktemp("ordered"))
    spark.createDataFrame(rows, schemas.SMALL_LOANS).coalesce(1).write.parquet(os.path.join(folder, "small_loans.parquet"))
    return folder, days


def _brute_force(days):
    seen, out = None, []
    for d in days:
        out.append(None if d is None else (max(0, (seen - d).days) if seen else 0))
        if d is not None:
            seen = d if seen is None else max(seen, d)
    return out


def test_lateness_equals_a_running_maximum(spark, ordered_file):
    folder, days = ordered_file
    rows = spark.read.schema(schemas.SMALL_LOANS).parquet(os.path.join(folder, "small_loans.parquet")).select(
        "DateApproved", "LoanAmount", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos")
    )
    got = arrival_lateness(rows).orderBy("_pos").select("lateness_days").toPandas()["lateness_days"]
    want = _brute_force(days)
    assert [None if pd.isna(x) else int(x) for x in got] == want


def test_bands_add_up(spark, ordered_file):
    folder, days = ordered_file
    bands = approval_lateness(spark, folder).orderBy("band_order").collect()
    want = _brute_force(days)
    dated = [x for x in want if x is not None]
    assert sum(b.loans for b in bands) == len(dated)
    assert bands[0].loans == sum(1 for x in dated if x == 0)
    assert bands[-1].cumulative_share == pytest.approx(1.0)
    assert [b.band for b in bands] == ["on time", "1-2 days", "3-7 days", "8-14 days", "15-40 days", "over 40 days"]
    late = lateness_bands(spark.createDataFrame([(0,), (2,), (41,), (None,)], "lateness_days int")).orderBy("band_order").collect()
    assert [b.loans for b in late] == [1, 1, 0, 0, 0, 1]
