"""Normal fits of the state ratios and the outlier reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.normal import Z_0_975, Z_0_999
from loanlens.operators import distribution as D
from loanlens.plans.common import normal_cdf_sql, round_even_sql
from loanlens.plans.scorecards import (
    INDUSTRY_GROUP_SCORECARD_SQL,
    STATE_SCORECARD_SQL,
    industry_group_scorecard,
    state_scorecard_frame,
)

STATE_METRICS = ["Percent_Funded", "JR_LA"]


def _state_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.long_metrics(state_scorecard_frame(spark, data_dir), "State", STATE_METRICS)


def state_metric_normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal fit of each state ratio: mean, sample deviation, quantile bounds."""
    return D.normal_fit(_state_long(spark, data_dir), metrics=STATE_METRICS)


def state_metric_normal_curve(spark: SparkSession, data_dir: str, samples: int = 1000) -> DataFrame:
    """Each fitted state-ratio normal on an even grid between its 0.001 and 0.999 quantiles."""
    return D.normal_curve(state_metric_normal_fit(spark, data_dir), samples)


def state_metric_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted normal density at each state's observed ratio."""
    return D.metric_density(_state_long(spark, data_dir), "State")


def state_tail_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-tail chance, in percent, of each state's ratio under the fitted normal."""
    return D.tail_probabilities(_state_long(spark, data_dir), "State")


def percent_funded_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """States whose loans-per-business lies outside the fitted 95% band."""
    return D.normal_outliers(state_scorecard_frame(spark, data_dir), "State", "Percent_Funded")


def jobs_per_dollar_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """States whose jobs-per-dollar lies outside the fitted 95% band."""
    return D.normal_outliers(state_scorecard_frame(spark, data_dir), "State", "JR_LA")



def industry_group_jobs_per_dollar_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry groups whose jobs-per-dollar lies outside the 95% band of a normal
    fitted to all scored groups (the state test, over industries)."""
    card = industry_group_scorecard(spark, data_dir)
    return D.normal_outliers(card, "NAICS_Industry_Group", "JR_LA")

# ---------------------------------------------------------------------------
# Reference SQL.

_LONG_SQL = " UNION ALL ".join(f"SELECT State, '{m}' AS metric, {m} AS value FROM card" for m in STATE_METRICS)

_FIT_SQL = f"""
SELECT metric, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev
FROM long GROUP BY metric
"""


def _fit_columns(mean: str = "mean", sd: str = "stddev") -> str:
    def q(z: float) -> str:
        return f"CASE WHEN {sd} IS NOT NULL THEN {mean} + ({z!r}) * {sd} END"

    return (
        f"{q(-Z_0_999)} AS q001, {q(Z_0_999)} AS q999, "
        f"{round_even_sql(q(-Z_0_975), 2)} AS low95, {round_even_sql(q(Z_0_975), 2)} AS high95"
    )


STATE_METRIC_NORMAL_FIT_SQL = f"""
WITH card AS ({STATE_SCORECARD_SQL}), long AS ({_LONG_SQL}), fit AS ({_FIT_SQL})
SELECT metric, n, mean, stddev, {_fit_columns()} FROM fit
"""

STATE_METRIC_NORMAL_CURVE_SQL = f"""
WITH fit AS ({STATE_METRIC_NORMAL_FIT_SQL}),
pts AS (SELECT *, CAST(unnest(range(0, 1000)) AS INTEGER) AS point FROM fit WHERE stddev IS NOT NULL AND stddev <> 0),
xs AS (SELECT *, q001 + point * (q999 - q001) / 999.0 AS x FROM pts)
SELECT metric, point, x, exp(-((x - mean) / stddev) * ((x - mean) / stddev) / 2) / (stddev * sqrt(2 * pi())) AS density,
       (x < low95 OR x > high95) AS in_tail
FROM xs
"""

STATE_METRIC_DENSITY_SQL = f"""
WITH card AS ({STATE_SCORECARD_SQL}), long AS ({_LONG_SQL}), fit AS ({_FIT_SQL})
SELECT l.State, l.metric, l.value,
       CASE WHEN l.value IS NOT NULL AND f.stddev IS NOT NULL AND f.stddev <> 0
            THEN exp(-((l.value - f.mean) / f.stddev) * ((l.value - f.mean) / f.stddev) / 2) / (f.stddev * sqrt(2 * pi())) END AS density
FROM long l LEFT JOIN fit f ON l.metric = f.metric
"""

STATE_TAIL_PROBABILITIES_SQL = f"""
WITH card AS ({STATE_SCORECARD_SQL}), long AS ({_LONG_SQL}), fit AS ({_FIT_SQL}),
zs AS (SELECT l.State, l.metric, l.value,
              CASE WHEN l.value IS NOT NULL AND f.stddev IS NOT NULL AND f.stddev <> 0 THEN (l.value - f.mean) / f.stddev END AS z
       FROM long l LEFT JOIN fit f ON l.metric = f.metric)
SELECT State, metric, value, z, 100.0 * (1.0 - {normal_cdf_sql("z")}) AS upper_tail_pct FROM zs
"""


def outliers_sql(metric: str, card_sql: str = STATE_SCORECARD_SQL, key: str = "State") -> str:
    return f"""
WITH card AS ({card_sql}),
v AS (SELECT {key}, {metric} AS value, avg({metric}) OVER () AS mean, stddev_samp({metric}) OVER () AS stddev FROM card),
b AS (SELECT *, {_fit_columns()} FROM v WHERE value IS NOT NULL AND stddev IS NOT NULL AND stddev <> 0),
o AS (SELECT {key}, value, mean, stddev, low95 AS low_bound, high95 AS high_bound,
             CASE WHEN value < low95 THEN 'low' WHEN value > high95 THEN 'high' END AS side,
             (value - mean) / stddev AS z_score FROM b)
SELECT *, 100.0 * (1.0 - {normal_cdf_sql("z_score")}) AS upper_tail_pct FROM o WHERE side IS NOT NULL
"""


PERCENT_FUNDED_OUTLIERS_SQL = outliers_sql("Percent_Funded")
JOBS_PER_DOLLAR_OUTLIERS_SQL = outliers_sql("JR_LA")
INDUSTRY_GROUP_JOBS_PER_DOLLAR_OUTLIERS_SQL = outliers_sql("JR_LA", INDUSTRY_GROUP_SCORECARD_SQL, "NAICS_Industry_Group")

# The named jobs of this module.
JOBS = [
    "state_metric_normal_fit",
    "state_metric_normal_curve",
    "state_metric_density",
    "state_tail_probabilities",
    "percent_funded_outliers",
    "jobs_per_dollar_outliers",
    "industry_group_jobs_per_dollar_outliers",
]
