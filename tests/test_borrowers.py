"""Linked borrowers and the jobs regression against plain computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from loanlens import schemas
from loanlens.operators.regression import nested_fits
from loanlens.plans import borrowers
from tests.builders import loan
from tests.oracle import assert_same_rows, duck_connection


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small_dir"])
def test_linked_borrowers_equal_their_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(borrowers.linked_borrowers(spark, data_dir), duck_connection(data_dir).sql(borrowers.LINKED_BORROWERS_SQL).to_arrow_table())


def test_links_carry_over_and_stay_within_a_postal_code(spark, tmp_path):
    # Made-up borrowers: B. Co shares an address with A Co and, elsewhere, with C.
    rows = [
        ("A Co", "1 Main St.", "1234", "One"),
        ("B. Co", "1 MAIN ST", "01234-9999", "one"),
        ("b co!", "2 Side", "01234", "Two"),
        ("C", "2-Side", " 01234 ", "Two"),
        ("C", "2-Side", " 01234 ", "Two"),
        ("A Co", "1 Main St.", "99999", "One"),
        ("D", "--", "01234", "One"),
        ("E", None, "01234", "One"),
        ("E2", "--", "01234", "One"),
        ("...", "1 Main St.", "01234", "One"),
        (None, "1 Main St.", "01234", "One"),
        ("F", "1 Main St.", "012345", "One"),
        ("BusinessName", "Address", "Zip", "Lender"),
    ]
    large = [("a $5-10 million", name, address, *loan(zip_code=code, lender=lender)[1:]) for name, address, code, lender in rows]
    spark.createDataFrame(large, schemas.LARGE_LOANS).write.parquet(str(tmp_path / "large_loans.parquet"))
    found = {tuple(r)[:6] for r in borrowers.linked_borrowers(spark, str(tmp_path)).collect()}
    assert found == {("01234", "aco", 3, 5, 4, 2), ("99999", "aco", 1, 1, 1, 1), ("01234", "d", 1, 1, 1, 1), ("01234", "e", 1, 1, 1, 1), ("01234", "e2", 1, 1, 1, 1)}
    assert {r.first_approved for r in borrowers.linked_borrowers(spark, str(tmp_path)).collect()} == {dt.date(2020, 4, 10)}


def plain_fit(x, y, columns):
    """Slope and r2 by solving for every constant at once."""
    dummies = [np.ones((len(x), 1))] + [(np.array(c)[:, None] == sorted(set(c))).astype(float) for c in columns]
    found = np.linalg.lstsq(np.hstack([x[:, None], *dummies]), y, rcond=1e-12)[0]
    left = y - np.hstack([x[:, None], *dummies]) @ found
    return found[0], 1 - (left**2).sum() / ((y - y.mean()) ** 2).sum()


def test_regression_without_spread(spark):
    schema = "x long, y long, i string, s string, b string"

    def fits(rows):
        return nested_fits(spark.createDataFrame(rows, schema), "x", "y", "i", ["s", "b"])

    assert fits([]) == [(0, None, None)] * 3
    # The industry fixes x in the first table, the state in the second.
    by_industry = fits([(1, 1, "a", "p", "q"), (1, 2, "a", "r", "q"), (5, 3, "b", "p", "q")])
    assert by_industry[0][1] is not None and by_industry[1:] == [(3, None, None)] * 2
    by_state = fits([(1, 1, "a", "p", "q"), (4, 2, "a", "r", "q"), (1, 3, "a", "p", "q"), (4, 5, "a", "r", "q")])
    assert by_state[1][1] is not None and by_state[2] == (4, None, None)
    constant = fits([(1, 7, "a", "p", "q"), (4, 7, "a", "p", "q")])
    assert constant == [(2, 0.0, None)] * 3
