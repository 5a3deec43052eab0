"""Reports as known at earlier moments, against the plain rule applied to the rows that had arrived."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventcast import config
from eventcast.operators.history import utc_day
from eventcast.operators.panel import daily_counts, kept_reports
from eventcast.operators.revisions import current_reports
from eventcast.plans import flow, hindsight

CUTOFFS = [dt.date(2016, 2, 1), dt.date(2017, 6, 30), dt.date(2018, 6, 10), dt.date(2019, 6, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_known_panels_use_only_rows_that_had_arrived(spark, data_root, folder):
    reports = flow.events(spark, os.path.join(data_root, folder))
    got = hindsight.known_panel(reports, CUTOFFS)
    for cutoff in CUTOFFS:
        arrived = reports.where(utc_day("serverModifiedDate") <= F.lit(cutoff))
        want = daily_counts(kept_reports(current_reports(arrived))).where(F.col(config.DAY) <= F.lit(cutoff))
        one = got.where(F.col("cutoff") == F.lit(cutoff)).select(*want.columns)
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, want.collect()))


def test_following_incidents_need_every_row(spark):
    day = dt.date(2018, 1, 1)
    panel = spark.createDataFrame([("A", day + dt.timedelta(2 * i), i) for i in range(6)], "BusinessUnit string, DateKey date, event_Incident long")
    rows = spark.createDataFrame([("A", day, day), ("A", day + dt.timedelta(9), day + dt.timedelta(3)), ("B", day, day)], "BusinessUnit string, cutoff date, DateKey date")
    got = hindsight.following_incidents(rows, panel, 3).orderBy(config.UNIT, "cutoff").collect()
    assert [r["Rolling14Forward"] for r in got] == [1 + 2 + 3, 2 + 3 + 4, None]


def test_backtest_forecasts_from_the_last_known_row(spark, sf001):
    rows = hindsight.point_in_time_backtest(spark, sf001, config.ForestParams(num_trees=3)).collect()
    assert len({(r["BusinessUnit"], r["cutoff"]) for r in rows}) == len(rows) > 0
    for r in rows:
        assert r["DateKey"] <= r["cutoff"] and r["Prediction"] >= 0
        assert r["AbsoluteError"] == (None if r["Rolling14Forward"] is None else pytest.approx(abs(r["Rolling14Forward"] - r["Prediction"])))
