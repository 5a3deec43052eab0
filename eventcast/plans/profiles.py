"""Jobs that profile the extract and summarise the panel and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast import config
from eventcast.operators import panel as P
from eventcast.operators import stats
from eventcast.plans import flow
from eventcast.plans.flow import CURRENT_REPORTS_SQL, FEATURES_SQL

SUMMARY_COLUMNS = [config.INCIDENT, config.OBSERVATION, config.rolling_name(config.INCIDENT, 14), config.LABEL]
MODEL_COLUMNS = config.PREDICTORS + [config.LABEL]


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and non-null count of every column of the extract."""
    return stats.profile(flow.events(spark, base_dir))


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct unit and event values as stored, with row counts."""
    return P.distinct_values(flow.events(spark, base_dir), [config.UNIT, config.EVENT])


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles per unit and column."""
    return stats.describe(flow.features(spark, base_dir), [config.UNIT], SUMMARY_COLUMNS)


def approx_describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based quartiles per unit and column (rank error within 1%)."""
    return stats.approx_quartiles(flow.features(spark, base_dir), [config.UNIT], SUMMARY_COLUMNS)


def approx_distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct reporters and job types per unit of current reports."""
    return stats.approx_distinct(
        flow.current(spark, base_dir, [config.UNIT, "createdBy", "jobTypeObserved"]),
        [config.UNIT],
        {"reporters": "createdBy", "job_types": "jobTypeObserved"},
    )


def pairwise_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of every pair of model columns per unit, from the start day."""
    rows = flow.features(spark, base_dir).where(F.col(config.DAY) >= F.lit(config.START_DAY))
    return stats.pairwise_correlation(rows, [config.UNIT], MODEL_COLUMNS)


def column_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density of daily incident counts per unit, from the start day."""
    rows = flow.features(spark, base_dir).where(F.col(config.DAY) >= F.lit(config.START_DAY))
    return stats.kernel_density(rows, [config.UNIT], config.INCIDENT)


# Reference SQL (DuckDB dialect over the table views) for the exact jobs.
DISTINCT_VALUES_SQL = """
SELECT 'BusinessUnit' AS "column", BusinessUnit AS value, count(*) AS rows FROM safety_events GROUP BY BusinessUnit
UNION ALL
SELECT 'event' AS "column", event AS value, count(*) AS rows FROM safety_events GROUP BY event"""

_LONG_SQL = "WITH " + FEATURES_SQL + ", long AS (" + " UNION ALL ".join(
    f"SELECT BusinessUnit, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM features" for c in SUMMARY_COLUMNS
) + ")"

DESCRIBE_NUMERIC_SQL = _LONG_SQL + """
SELECT BusinessUnit, column_name AS "column", count(value) AS count, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
  max(value) AS max
FROM long GROUP BY BusinessUnit, column_name"""

_MODEL_PAIRS = [(a, b) for i, a in enumerate(MODEL_COLUMNS) for b in MODEL_COLUMNS[i + 1 :]]
PAIRWISE_CORRELATION_SQL = "WITH " + FEATURES_SQL + ", recent AS (SELECT * FROM features WHERE DateKey >= DATE '2018-01-01') " + " UNION ALL ".join(
    f"""SELECT BusinessUnit, '{a}' AS column_a, '{b}' AS column_b,
      count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
      CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
            AND stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
           THEN corr({a}, {b}) END AS corr
    FROM recent GROUP BY BusinessUnit"""
    for a, b in _MODEL_PAIRS
)

COLUMN_DENSITY_SQL = "WITH " + FEATURES_SQL + """,
vals AS (SELECT BusinessUnit, CAST(event_Incident AS DOUBLE) AS v FROM features WHERE DateKey >= DATE '2018-01-01'),
st AS (SELECT BusinessUnit, count(v) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM vals GROUP BY BusinessUnit
       HAVING count(v) >= 2 AND stddev_samp(v) > 0),
grid AS (SELECT BusinessUnit, n, s * pow(n, -0.2) AS h, i AS point_index, lo + i * (hi - lo) / 49.0 AS x
         FROM st, range(50) t(i))
SELECT g.BusinessUnit, CAST(g.point_index AS INTEGER) AS point_index, g.x,
  sum(exp(-0.5 * pow((g.x - v.v) / g.h, 2)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM grid g JOIN vals v USING (BusinessUnit)
GROUP BY g.BusinessUnit, g.point_index, g.x, g.n, g.h"""

APPROX_CHECK_SQL = "WITH " + CURRENT_REPORTS_SQL + """
SELECT BusinessUnit, count(DISTINCT createdBy) AS reporters, count(DISTINCT jobTypeObserved) AS job_types
FROM current_reports GROUP BY BusinessUnit"""
