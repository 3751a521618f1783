"""Property checks against independent implementations (NumPy, math)."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanlens.functions import round_half_even, standard_normal_cdf
from loanlens.operators import histograms as Hg

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


@SETTINGS
@given(values=st.lists(finite, min_size=1, max_size=40), digits=st.integers(min_value=0, max_value=4))
def test_rounding_equals_numpy(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(round_half_even("x", digits).alias("r")).collect()]
    want = [float(np.round(v, digits)) for v in values]
    assert got == want


@SETTINGS
@given(zs=st.lists(st.floats(min_value=-12, max_value=12, allow_nan=False), min_size=1, max_size=40))
def test_distribution_function_equals_erfc(spark, zs):
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r.p for r in df.select(standard_normal_cdf("z").alias("p")).collect()]
    for z, p in zip(zs, got):
        assert math.isclose(p, 0.5 * math.erfc(-z / math.sqrt(2)), abs_tol=1e-14)


@SETTINGS
@given(
    values=st.lists(st.floats(min_value=0, max_value=150_000, allow_nan=False), min_size=1, max_size=60),
    bins=st.integers(min_value=1, max_value=12),
)
def test_histogram_counts_equal_numpy(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.loan_count for r in Hg.equal_width_histogram(df, "x", bins).orderBy("bin").collect()]
    want, _ = np.histogram(np.array(values), bins=bins)
    assert sum(got) == len(values)
    # NumPy corrects bins against its own edges the same way; edges agree to rounding.
    assert got == [int(c) for c in want]
