"""Rolling features and forward labels over a daily panel.

All windows of a feature table are one ``select``, which Catalyst plans as a
single Window operator: one shuffle on the unit and one sort per unit. A
window partition is one unit's panel, at most one row per calendar day, so
its size is bounded by the calendar, not by the event volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast import config
from eventcast.functions.dates import day_literal
from eventcast.functions.windows import by_unit, forward_sum, lagged_trailing_sum, trailing_sum

LABEL_END = "label_end_day"


def add_trailing_sums(
    panel: DataFrame,
    measures: list[str],
    windows: list[int],
    unit: str | list[str] = config.UNIT,
    day: str = config.DAY,
    lag: int = 1,
) -> DataFrame:
    """``<measure>_Rolling<n>``: sum of the ``n`` rows ending ``lag`` rows back."""
    w = by_unit(unit, day)
    cols = {}
    for m in measures:
        for n in windows:
            expr = trailing_sum(m, w, n) if lag == 1 else lagged_trailing_sum(m, w, n, lag)
            cols[config.rolling_name(m, n)] = expr
    return panel.withColumns(cols)


def rolling_features(
    panel: DataFrame,
    windows: list[int] = config.WINDOWS,
    horizon: int | list[int] = config.HORIZON,
    unit: str | list[str] = config.UNIT,
    day: str = config.DAY,
    measures: tuple[str, ...] = (config.INCIDENT, config.OBSERVATION),
    label_measure: str = config.INCIDENT,
    label_end: bool = False,
) -> DataFrame:
    """The panel plus trailing sums per measure and window and a forward label.

    With one horizon the label is ``event_Incident_Prediction_Rolling``; with
    several, ``label_h<h>`` per horizon. With ``label_end`` the day of the
    last label row is added, which strict backtests use to keep labels from
    reaching past a cutoff.
    """
    w = by_unit(unit, day)
    cols = {}
    for m in measures:
        for n in windows:
            cols[config.rolling_name(m, n)] = trailing_sum(m, w, n)
    if isinstance(horizon, int):
        cols[config.LABEL] = forward_sum(label_measure, w, horizon)
        if label_end:
            cols[LABEL_END] = F.lead(day, horizon).over(w)
    else:
        for h in horizon:
            cols[f"label_h{h}"] = forward_sum(label_measure, w, h)
    return panel.withColumns(cols)


def design_rows(
    features: DataFrame,
    predictors: list[str],
    label: str = config.LABEL,
    start_day: date | str | None = config.START_DAY,
    day: str = config.DAY,
    require_label: bool = True,
) -> DataFrame:
    """Rows usable for fitting: from ``start_day`` on, all predictors present.

    The date filter sits above the windows, so earlier history still feeds
    the sums.
    """
    cond = F.lit(True)
    if start_day is not None:
        cond = cond & (F.col(day) >= day_literal(start_day))
    for p in predictors:
        cond = cond & F.col(p).isNotNull()
    if require_label:
        cond = cond & F.col(label).isNotNull()
    return features.where(cond)


def with_feature_array(df: DataFrame, predictors: list[str], out: str = "features") -> DataFrame:
    """Predictors as one ``array<double>`` column in the given order."""
    return df.withColumn(out, F.array(*[F.col(p).cast("double") for p in predictors]))


def design_matrix(
    features: DataFrame,
    predictors: list[str] = config.PREDICTORS,
    label: str = config.LABEL,
    start_day: date | str | None = config.START_DAY,
    unit: str = config.UNIT,
    day: str = config.DAY,
    extra: list[str] | None = None,
) -> DataFrame:
    """Model rows: unit, day, ``features`` array and ``label`` double."""
    rows = design_rows(features, predictors, label, start_day, day)
    rows = with_feature_array(rows, predictors)
    return rows.select(unit, day, "features", F.col(label).cast("double").alias("label"), *(extra or []))
