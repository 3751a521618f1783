"""The command line runs a named job and writes its result."""

from __future__ import annotations

import os

from loanlens.__main__ import main
from loanlens.plans import totals
from tests.oracle import assert_same_rows


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "state_scorecard" in names and "streaming_clean_loans" in names


def test_run_writes_the_result(spark, odd_dir, scratch):
    out = os.path.join(scratch, "state_totals")
    assert main(["run", "state_totals", odd_dir, "--show", "0", "--out", out]) == 0
    assert_same_rows(spark.read.parquet(out), totals.state_totals(spark, odd_dir).toArrow())


def test_unknown_job_is_refused(odd_dir):
    assert main(["run", "no_such_job", odd_dir]) == 2
