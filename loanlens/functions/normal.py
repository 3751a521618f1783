"""Normal-distribution expressions for fitted-normal outlier reports.

Spark SQL has no ``erf``, so the distribution function is evaluated with
the series  Phi(z) = 1/2 + phi(z) * (z + z^3/3 + z^5/(3*5) + ...)
(G. Marsaglia, "Evaluating the Normal Distribution", J. Stat. Software
11(4), 2004). All terms share the sign of z, so the sum has no
cancellation; 160 terms give an absolute error near 1e-16 for |z| <= 9,
and beyond that the result is 0 or 1 to double precision.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantiles of the standard normal used by the reports.
Z_0_975 = NormalDist().inv_cdf(0.975)  # 1.959963984540054, two-sided 95% band
Z_0_999 = NormalDist().inv_cdf(0.999)  # 3.090232306167813, curve end points

_SERIES_TERMS = 160
_Z_LIMIT = 9.0
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normal_density(x: Column | str, mean: Column | str, stddev: Column | str) -> Column:
    """Density of N(mean, stddev^2) at x; null when stddev is null or 0."""
    sd = _col(stddev)
    z = (_col(x) - _col(mean)) / sd
    dens = F.exp(-(z * z) / F.lit(2.0)) / (sd * F.lit(math.sqrt(2.0 * math.pi)))
    return F.when(sd.isNotNull() & (sd != F.lit(0.0)), dens)


def standard_normal_cdf(z: Column | str) -> Column:
    """Phi(z) for a double column; null for null."""
    zc = F.least(F.greatest(_col(z).cast("double"), F.lit(-_Z_LIMIT)), F.lit(_Z_LIMIT))
    # Running (term, total) over k = 1..N: term_k = term_{k-1} * z^2 / (2k + 1).
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_SERIES_TERMS)),
        F.struct(zc.alias("term"), zc.alias("total")),
        lambda acc, k: F.struct(
            (acc["term"] * zc * zc / (k * 2 + 1).cast("double")).alias("term"),
            (acc["total"] + acc["term"] * zc * zc / (k * 2 + 1).cast("double")).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    phi = F.exp(-(zc * zc) / F.lit(2.0)) * F.lit(_INV_SQRT_2PI)
    cdf = F.least(F.greatest(F.lit(0.5) + phi * series, F.lit(0.0)), F.lit(1.0))
    return F.when(_col(z).isNotNull(), cdf)


def upper_tail_percent(z: Column | str) -> Column:
    """Upper-tail chance in percent, ``100 * (1 - Phi(z))``."""
    return F.lit(100.0) * (F.lit(1.0) - standard_normal_cdf(z))
