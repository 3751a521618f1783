"""Column expressions. All are built-in Spark SQL expressions, so they stay
inside whole-stage code generation; none needs a Python worker."""

from loanlens.functions.codes import code_prefix, industry_group_prefix, sector_prefix
from loanlens.functions.numeric import round_half_even, safe_ratio, threshold_split
from loanlens.functions.normal import (
    Z_0_975,
    Z_0_999,
    normal_density,
    standard_normal_cdf,
    upper_tail_percent,
)
from loanlens.functions.text import (
    band_bounds,
    display_format,
    five_digit_zip,
    short_labels,
    spelling_key,
    strip_range_prefix,
)

__all__ = [
    "code_prefix",
    "sector_prefix",
    "industry_group_prefix",
    "round_half_even",
    "safe_ratio",
    "threshold_split",
    "Z_0_975",
    "Z_0_999",
    "normal_density",
    "standard_normal_cdf",
    "upper_tail_percent",
    "strip_range_prefix",
    "band_bounds",
    "five_digit_zip",
    "spelling_key",
    "short_labels",
    "display_format",
]
