"""Compare Spark results with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(table) -> list[tuple]:
    cols = table.column_names
    return [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, expected, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns in the same order and the same multiset of rows.

    ``expected`` is an Arrow table (DuckDB ``fetch_arrow_table()``); both
    sides go through Arrow so that null and NaN stay distinct.
    """
    got = spark_df.toArrow()
    assert got.column_names == expected.column_names, (got.column_names, expected.column_names)
    g, e = sorted(_rows(got), key=_key), sorted(_rows(expected), key=_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        for col, x, y in zip(got.column_names, a, b):
            assert _close(x, y, rel, abs_tol), f"row {i} column {col}: {x!r} != {y!r}\n{a}\n{b}"
