"""Jobs that build daily panels, calendars and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast import config
from eventcast.functions.dates import parse_event_day, parse_month_first
from eventcast.operators import cleaning, ordering, panel as P
from eventcast.operators.features import add_trailing_sums, design_matrix, rolling_features
from eventcast.functions.windows import by_unit, forward_sum, trailing_sum
from eventcast.plans import flow
from eventcast.plans.flow import (
    CURRENT_REPORTS_SQL,
    DAILY_COUNTS_SQL,
    FEATURES_SQL,
    KEPT_REPORTS_SQL,
    full_sum_sql,
    rolling_features_sql,
)

FEATURE_COLUMNS = (
    [config.DAY, config.UNIT, config.INCIDENT, config.OBSERVATION, config.WEEKDAY]
    + [config.rolling_name(config.INCIDENT, n) for n in config.WINDOWS]
    + [config.rolling_name(config.OBSERVATION, n) for n in config.WINDOWS]
    + [config.LABEL]
)

MULTI_CATEGORIES = {config.EVENT: config.EVENT_VALUES, config.CLASSIFICATION: config.CLASSIFICATION_VALUES}


def daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident and observation reports per unit and event day, with weekday."""
    return flow.panel(spark, base_dir)


def daily_counts_multi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports per event value and per classification value, per unit and day."""
    return P.daily_counts(flow.kept(spark, base_dir, extra_columns=[config.CLASSIFICATION]), categories=MULTI_CATEGORIES)


def accident_pyramid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations, near misses and lesser incidents behind each recordable incident.

    Per unit and month, with totals: a null month is the whole time, a null unit all units.
    """
    event, recordable = F.col(config.EVENT), F.coalesce(F.col(config.CLASSIFICATION) == "Recordable", F.lit(False))
    tiers = {
        "recordables": (event == "Incident") & recordable,
        "other_incidents": (event == "Incident") & ~recordable,
        "near_misses": event == "Near Miss",
        "observations": event.isin("Observation", "Hazard ID"),
    }
    kept = flow.kept(spark, base_dir, extra_columns=[config.CLASSIFICATION]).withColumn("month", F.trunc(config.DAY, "month"))
    counts = kept.cube(config.UNIT, "month").agg(*[F.count_if(c).alias(name) for name, c in tiers.items()])
    ratios = [F.try_divide(name, "recordables").alias(f"{name}_per_recordable") for name in list(tiers)[1:]]
    return counts.select(config.UNIT, "month", *tiers, *ratios)


def active_days_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel days with at least one observation."""
    return P.active_days(flow.panel(spark, base_dir))


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest day of the panel."""
    return P.date_bounds(flow.panel(spark, base_dir))


def date_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every calendar day between the panel's first and last day."""
    return P.date_spine_frame(flow.panel(spark, base_dir))


def cross_join_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unit of the panel on every day of the global range."""
    return P.unit_day_grid(flow.panel(spark, base_dir)).select(config.UNIT, config.DAY)


def densify_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense panel: zero counts where a unit had no kept report that day."""
    return P.densify(flow.panel(spark, base_dir), [config.INCIDENT, config.OBSERVATION])


def warmup_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense panel without its first week, where a 7-day window cannot be full."""
    return P.trim_warmup(densify_panel(spark, base_dir), min(config.EARLY_WINDOWS))


def dense_category_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense panel of event and classification counts, day from the event time."""
    day = parse_event_day(config.EVENT_TIME_TEXT)
    reports = flow.current(spark, base_dir, [config.UNIT, config.EVENT_TIME_TEXT, config.EVENT, config.CLASSIFICATION])
    kept = P.kept_reports(reports, day=day, exclude_event_type=None)
    sparse = P.daily_counts(kept, categories=MULTI_CATEGORIES, with_weekday=False)
    measures = [c for c in sparse.columns if c not in (config.DAY, config.UNIT)]
    return P.densify(sparse, measures, with_weekday=False)


def cleaned_event_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation and incident volume per unit and day as a long series."""
    cleaned = cleaning.clean_events(flow.current(spark, base_dir, cleaning.CLEAN_INPUT_COLUMNS))
    cleaned = cleaned.withColumn(config.DAY, parse_event_day(config.EVENT_TIME_TEXT)).where(
        F.col(config.DAY).isNotNull()
    )
    wide = cleaned.groupBy(config.UNIT, config.DAY).agg(
        *P.count_values(config.EVENT, ["Observation", "Incident"])
    )
    return wide.unpivot(
        [config.UNIT, config.DAY], [config.OBSERVATION, config.INCIDENT], "series", "value"
    )


def asset_type_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts per asset type, the type taken from the asset table.

    Reports are first counted per (asset, day), which folds the hot facility
    into at most one row per day before any shuffle; those partial counts
    join the asset dimension (broadcast when counted small) and are summed
    per (type, day). A null or unknown asset gives a null type.
    """
    kept = flow.kept(spark, base_dir, extra_columns=["assetId"])
    per_asset = kept.groupBy("assetId", config.DAY).agg(*P.count_values(config.EVENT, ["Incident", "Observation"]))
    dim = flow.assets(spark, base_dir).select("assetId", "assetType")
    joined = per_asset.join(dim, "assetId", "left")
    return joined.groupBy("assetType", config.DAY).agg(
        F.sum(config.INCIDENT).alias(config.INCIDENT), F.sum(config.OBSERVATION).alias(config.OBSERVATION)
    )


def enrich_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reports with attributes of their asset, prefixed 'asset_'."""
    reports = flow.current(spark, base_dir, ["assetId"]).select("_id", "assetId")
    attrs = ["assetType", "BusinessUnit", "area", "commissionedDate"]
    dim = flow.assets(spark, base_dir).select("assetId", *[F.col(a).alias(f"asset_{a}") for a in attrs])
    return reports.join(dim, "assetId", "left").select("_id", "assetId", *[f"asset_{a}" for a in attrs])


def head_tail(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """First and last ``n`` panel days of each unit."""
    panel = flow.panel(spark, base_dir).select(config.UNIT, config.DAY, config.INCIDENT, config.OBSERVATION)
    ends = ordering.head_tail(panel, [config.UNIT], config.DAY, n)
    return ends.select("end", config.UNIT, config.DAY, config.INCIDENT, config.OBSERVATION)


def order_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily panel in date order, by unit within a day, with each row's place."""
    panel = flow.panel(spark, base_dir)
    return ordering.in_order(panel, [config.DAY, config.UNIT]).select("position", *panel.columns)


def trailing_sum_job(spark: SparkSession, base_dir: str, n: int = 14) -> DataFrame:
    """Incidents over the previous ``n`` panel rows."""
    panel = flow.panel(spark, base_dir)
    w = by_unit(config.UNIT, config.DAY)
    name = config.rolling_name(config.INCIDENT, n)
    return panel.select(config.UNIT, config.DAY, config.INCIDENT, trailing_sum(config.INCIDENT, w, n).alias(name))


def forward_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents over the next 14 panel rows."""
    panel = flow.panel(spark, base_dir)
    w = by_unit(config.UNIT, config.DAY)
    return panel.select(config.UNIT, config.DAY, forward_sum(config.INCIDENT, w, config.HORIZON).alias(config.LABEL))


def lagged_trailing_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Early-variant sums over 7 and 15 days ending a week back, on the dense panel."""
    dense = densify_panel(spark, base_dir)
    out = add_trailing_sums(
        dense, [config.INCIDENT, config.OBSERVATION], config.EARLY_WINDOWS, lag=config.EARLY_LAG
    )
    names = [config.rolling_name(m, n) for m in (config.INCIDENT, config.OBSERVATION) for n in config.EARLY_WINDOWS]
    return out.select(config.UNIT, config.DAY, *names)


def rolling_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main feature table."""
    return flow.features(spark, base_dir).select(*FEATURE_COLUMNS)


def dense_rolling_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table over the dense panel: windows span calendar days."""
    return rolling_features(densify_panel(spark, base_dir)).select(*FEATURE_COLUMNS)


def area_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts keyed by operating area instead of business unit.

    The kept reports are exactly those of the unit panel (a unit is still
    required and Central Support still excluded); reports without an area
    are then dropped and the rest counted per area.
    """
    kept = flow.kept(spark, base_dir, extra_columns=["area"]).where(F.col("area").isNotNull())
    return P.daily_counts(kept, unit="area")


def area_rolling_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table for every operating area."""
    cols = ["area" if c == config.UNIT else c for c in FEATURE_COLUMNS]
    cols = ["area", config.DAY] + [c for c in cols if c not in ("area", config.DAY)]
    return rolling_features(area_panel(spark, base_dir), unit="area").select(*cols)


def date_range_filter(spark: SparkSession, base_dir: str, start: str = "1/1/2018", end: str = "6/10/2018") -> DataFrame:
    """Feature rows between two month-first dates, windows computed on all history."""
    feats = flow.features(spark, base_dir)
    lo, hi = parse_month_first(start), parse_month_first(end)
    kept = feats.where((F.col(config.DAY) >= F.lit(lo)) & (F.col(config.DAY) <= F.lit(hi)))
    return kept.select(config.UNIT, config.DAY, config.rolling_name(config.INCIDENT, 14), config.LABEL)


def design_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model rows from the start day: predictors array and forward label."""
    return design_matrix(flow.features(spark, base_dir))


# Reference SQL (DuckDB dialect over the table views) for the jobs above.

_FEATURE_LIST = ", ".join(FEATURE_COLUMNS)
_MULTI_COUNTS_SQL = ",\n".join(
    f"CAST(count(*) FILTER (WHERE {cat} = '{v}') AS BIGINT) AS {cleaning.one_hot_name(cat, v)}"
    for cat, vals in MULTI_CATEGORIES.items()
    for v in vals
)
EVENT_DAY_SQL = r"""CASE
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{3}}Z')
    THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%gZ')::DATE
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')::DATE
  WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)')
    THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p')::DATE
END"""

DAILY_COUNTS_QUERY_SQL = "WITH " + DAILY_COUNTS_SQL + " SELECT * FROM panel"

DAILY_COUNTS_MULTI_SQL = "WITH " + KEPT_REPORTS_SQL + f""" SELECT DateKey, BusinessUnit, {_MULTI_COUNTS_SQL},
  CAST(isodow(DateKey) - 1 AS INTEGER) AS WeekDay
FROM kept_reports GROUP BY DateKey, BusinessUnit"""

ACCIDENT_PYRAMID_SQL = "WITH " + KEPT_REPORTS_SQL + """,
tiers AS (
  SELECT BusinessUnit, CAST(date_trunc('month', DateKey) AS DATE) AS month,
    count(*) FILTER (WHERE event = 'Incident' AND eventClassification IS NOT DISTINCT FROM 'Recordable') AS recordables,
    count(*) FILTER (WHERE event = 'Incident' AND eventClassification IS DISTINCT FROM 'Recordable') AS other_incidents,
    count(*) FILTER (WHERE event = 'Near Miss') AS near_misses,
    count(*) FILTER (WHERE event IN ('Observation', 'Hazard ID')) AS observations
  FROM kept_reports GROUP BY CUBE (BusinessUnit, CAST(date_trunc('month', DateKey) AS DATE)))
SELECT *, other_incidents / nullif(recordables, 0) AS other_incidents_per_recordable,
  near_misses / nullif(recordables, 0) AS near_misses_per_recordable,
  observations / nullif(recordables, 0) AS observations_per_recordable
FROM tiers"""

ACTIVE_DAYS_FILTER_SQL = "WITH " + DAILY_COUNTS_SQL + " SELECT * FROM panel WHERE event_Observation <> 0"

DATE_BOUNDS_SQL = "WITH " + DAILY_COUNTS_SQL + " SELECT min(DateKey) AS first_day, max(DateKey) AS last_day FROM panel"

_GRID_SQL = """,
bounds AS (SELECT min(DateKey) AS lo, max(DateKey) AS hi FROM panel),
days AS (SELECT CAST(unnest(generate_series(lo, greatest(lo, hi), INTERVAL 1 DAY)) AS DATE) AS DateKey FROM bounds),
units AS (SELECT DISTINCT BusinessUnit FROM panel),
grid AS (SELECT BusinessUnit, DateKey FROM units, days)
"""

DATE_SPINE_SQL = "WITH " + DAILY_COUNTS_SQL + _GRID_SQL + " SELECT DateKey FROM days"

CROSS_JOIN_GRID_SQL = "WITH " + DAILY_COUNTS_SQL + _GRID_SQL + " SELECT BusinessUnit, DateKey FROM grid"

_DENSE_SQL = _GRID_SQL + """,
dense AS (
  SELECT g.DateKey, g.BusinessUnit, coalesce(p.event_Incident, 0)::BIGINT AS event_Incident,
         coalesce(p.event_Observation, 0)::BIGINT AS event_Observation,
         CAST(isodow(g.DateKey) - 1 AS INTEGER) AS WeekDay
  FROM grid g LEFT JOIN panel p USING (BusinessUnit, DateKey))
"""

DENSIFY_PANEL_SQL = "WITH " + DAILY_COUNTS_SQL + _DENSE_SQL + " SELECT * FROM dense"

WARMUP_TRIM_SQL = (
    "WITH " + DAILY_COUNTS_SQL + _DENSE_SQL
    + " SELECT * FROM dense WHERE DateKey >= (SELECT min(DateKey) FROM dense) + INTERVAL 7 DAY"
)

_MULTI_DENSE_COLS = [
    cleaning.one_hot_name(cat, v) for cat, vals in MULTI_CATEGORIES.items() for v in vals
]
DENSE_CATEGORY_PANEL_SQL = "WITH " + CURRENT_REPORTS_SQL + f""",
timed AS (SELECT *, {EVENT_DAY_SQL.format(c="eventOccurredDate")} AS DateKey FROM current_reports),
kept AS (SELECT * FROM timed WHERE BusinessUnit IS NOT NULL AND DateKey IS NOT NULL
         AND BusinessUnit <> 'Central Support'),
panel AS (SELECT DateKey, BusinessUnit, {_MULTI_COUNTS_SQL} FROM kept GROUP BY DateKey, BusinessUnit)
{_GRID_SQL}
SELECT g.DateKey, g.BusinessUnit, {", ".join(f"coalesce(p.{c}, 0)::BIGINT AS {c}" for c in _MULTI_DENSE_COLS)}
FROM grid g LEFT JOIN panel p USING (BusinessUnit, DateKey)"""

CLEANED_EVENT_VOLUME_SQL = "WITH " + CURRENT_REPORTS_SQL + f""",
cleaned AS (
  SELECT BusinessUnit, event, {EVENT_DAY_SQL.format(c="eventOccurredDate")} AS DateKey FROM current_reports
  WHERE companyInvolved IS NOT NULL AND jobTypeObserved IS NOT NULL AND immediateActionsTaken IS NOT NULL
    AND BusinessUnit IS NOT NULL),
wide AS (
  SELECT BusinessUnit, DateKey,
    CAST(count(*) FILTER (WHERE event = 'Observation') AS BIGINT) AS event_Observation,
    CAST(count(*) FILTER (WHERE event = 'Incident') AS BIGINT) AS event_Incident
  FROM cleaned WHERE DateKey IS NOT NULL GROUP BY BusinessUnit, DateKey)
SELECT BusinessUnit, DateKey, 'event_Observation' AS series, event_Observation AS value FROM wide
UNION ALL
SELECT BusinessUnit, DateKey, 'event_Incident' AS series, event_Incident AS value FROM wide"""

ASSET_TYPE_PANEL_SQL = "WITH " + KEPT_REPORTS_SQL + """
SELECT a.assetType, k.DateKey,
  CAST(count(*) FILTER (WHERE k.event = 'Incident') AS BIGINT) AS event_Incident,
  CAST(count(*) FILTER (WHERE k.event = 'Observation') AS BIGINT) AS event_Observation
FROM kept_reports k LEFT JOIN assets a ON k.assetId = a.assetId
GROUP BY a.assetType, k.DateKey"""

ENRICH_DIMENSION_SQL = "WITH " + CURRENT_REPORTS_SQL + """
SELECT c._id, c.assetId, a.assetType AS asset_assetType, a.BusinessUnit AS asset_BusinessUnit,
  a.area AS asset_area, a.commissionedDate AS asset_commissionedDate
FROM current_reports c LEFT JOIN assets a ON c.assetId = a.assetId"""

HEAD_TAIL_SQL = "WITH " + DAILY_COUNTS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY BusinessUnit ORDER BY DateKey) AS rf,
            row_number() OVER (PARTITION BY BusinessUnit ORDER BY DateKey DESC) AS rl
  FROM panel)
SELECT 'head' AS "end", BusinessUnit, DateKey, event_Incident, event_Observation FROM ranked WHERE rf <= 10
UNION ALL
SELECT 'tail' AS "end", BusinessUnit, DateKey, event_Incident, event_Observation FROM ranked WHERE rl <= 10"""

ORDER_BY_DATE_SQL = "WITH " + DAILY_COUNTS_SQL + " SELECT row_number() OVER (ORDER BY DateKey, BusinessUnit) AS position, * FROM panel"

TRAILING_SUM_SQL = "WITH " + DAILY_COUNTS_SQL + f"""
SELECT BusinessUnit, DateKey, event_Incident, {full_sum_sql("event_Incident", -14, -1)} AS event_Incident_Rolling14
FROM panel"""

FORWARD_LABEL_SQL = "WITH " + DAILY_COUNTS_SQL + f"""
SELECT BusinessUnit, DateKey, {full_sum_sql("event_Incident", 1, 14)} AS event_Incident_Prediction_Rolling
FROM panel"""

LAGGED_TRAILING_SUM_SQL = "WITH " + DAILY_COUNTS_SQL + _DENSE_SQL + " SELECT BusinessUnit, DateKey, " + ", ".join(
    f"{full_sum_sql(m, -(n + 6), -7)} AS {m}_Rolling{n}"
    for m in ("event_Incident", "event_Observation")
    for n in (7, 15)
) + " FROM dense"

ROLLING_FEATURES_SQL = "WITH " + FEATURES_SQL + f" SELECT {_FEATURE_LIST} FROM features"

DENSE_ROLLING_FEATURES_SQL = (
    "WITH " + DAILY_COUNTS_SQL + _DENSE_SQL + f", dfeat AS ({rolling_features_sql('dense')}) SELECT {_FEATURE_LIST} FROM dfeat"
)

AREA_ROLLING_FEATURES_SQL = "WITH " + KEPT_REPORTS_SQL + f""",
apanel AS (
  SELECT DateKey, area,
         CAST(count(*) FILTER (WHERE event = 'Incident') AS BIGINT) AS event_Incident,
         CAST(count(*) FILTER (WHERE event = 'Observation') AS BIGINT) AS event_Observation,
         CAST(isodow(DateKey) - 1 AS INTEGER) AS WeekDay
  FROM kept_reports WHERE area IS NOT NULL GROUP BY DateKey, area),
afeat AS ({rolling_features_sql('apanel', 'area')})
SELECT area, {_FEATURE_LIST.replace("BusinessUnit", "area").replace("DateKey, area, ", "DateKey, ")} FROM afeat"""

DATE_RANGE_FILTER_SQL = "WITH " + FEATURES_SQL + """
SELECT BusinessUnit, DateKey, event_Incident_Rolling14, event_Incident_Prediction_Rolling FROM features
WHERE DateKey BETWEEN DATE '2018-01-01' AND DATE '2018-06-10'"""

DESIGN_ROWS_SQL = FEATURES_SQL + """,
design AS (
  SELECT BusinessUnit, DateKey,
    [CAST(WeekDay AS DOUBLE), event_Incident_Rolling3, event_Incident_Rolling7, event_Incident_Rolling14,
     event_Incident_Rolling30, event_Incident_Rolling45, event_Observation_Rolling3, event_Observation_Rolling7,
     event_Observation_Rolling14, event_Observation_Rolling30, event_Observation_Rolling45]::DOUBLE[] AS features,
    CAST(event_Incident_Prediction_Rolling AS DOUBLE) AS label,
    event_Incident_Rolling14
  FROM features
  WHERE DateKey >= DATE '2018-01-01' AND event_Incident_Prediction_Rolling IS NOT NULL
    AND event_Incident_Rolling3 IS NOT NULL AND event_Incident_Rolling7 IS NOT NULL
    AND event_Incident_Rolling14 IS NOT NULL AND event_Incident_Rolling30 IS NOT NULL
    AND event_Incident_Rolling45 IS NOT NULL AND event_Observation_Rolling3 IS NOT NULL
    AND event_Observation_Rolling7 IS NOT NULL AND event_Observation_Rolling14 IS NOT NULL
    AND event_Observation_Rolling30 IS NOT NULL AND event_Observation_Rolling45 IS NOT NULL)
"""

DESIGN_MATRIX_SQL = "WITH " + DESIGN_ROWS_SQL + " SELECT BusinessUnit, DateKey, features, label FROM design"
