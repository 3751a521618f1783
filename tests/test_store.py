"""Written tables: a fresh folder per write, nothing overwritten, rows kept."""

from __future__ import annotations

import os

from loanlens.sources.store import TableStore
from loanlens.sources.tables import LoanTables
from tests.oracle import assert_same_rows


def test_each_store_writes_a_new_folder_and_keeps_the_rows(spark, odd_dir, scratch):
    raw = LoanTables(spark, odd_dir).small_loans()
    first, second = TableStore(spark, root=scratch), TableStore(spark, root=scratch)
    a = first.save(raw, "loans")
    b = second.save(raw, "loans", cluster_by=["State", "NAICSCode"])
    assert a != b and os.path.isdir(a) and os.path.isdir(b)
    expected = raw.toArrow()
    assert_same_rows(spark.read.parquet(a), expected, rel=0.0, abs_tol=0.0)
    assert_same_rows(spark.read.parquet(b), expected, rel=0.0, abs_tol=0.0)
    assert len(spark.read.parquet(b).inputFiles()) >= 1


def test_a_store_never_overwrites(spark, odd_dir, scratch):
    store = TableStore(spark, root=scratch)
    df = LoanTables(spark, odd_dir).sector_codes()
    store.save(df, "codes")
    try:
        store.save(df, "codes")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "path_already_exists" in str(exc).lower()
    else:
        raise AssertionError("a second write to the same table folder must fail")
