"""Sources and sinks on small files the tests write themselves."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import types as T

from eventcast.plans import flow
from eventcast.sources.trial_log import parse_trial_lines

SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("BusinessUnit", T.StringType()),
        T.StructField("businessUnit", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)


def test_trial_lines_parse_and_reject(spark):
    # Made up for the test: log lines of different lengths, a negative and a
    # missing score, and lines that hold no trial.
    lines = [
        "2018-06-07 16:00:01,123 INFO ,A,RandomForestRegressor,0.42,1,WeekDay,event_Incident_Rolling3",
        "2018-06-07 16:00:02,000 INFO ,A,Ridge,-0.13,7,event_Observation_Rolling30\r",
        "2018-06-07 16:00:03,000 INFO ,B,LinearRegression,nan,2,WeekDay",
        "",
        "2018-06-07 16:00:04,000 WARNING ,B,Ridge,0.1,2,WeekDay",
        "2018-06-07 16:00:05,000 INFO ,B,Ridge,0.1,2,event_Incident_Roll",
        "2018-06-07 16:00:06,000 INFO ,B,Ridge,0.",
        "2018-02-30 16:00:06,000 INFO ,B,Ridge,0.1,2,WeekDay",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    trials, rejected = parse_trial_lines(df)
    got = sorted((r["BusinessUnit"], r["ModelType"], r["r2"], r["PredictionBucket"], tuple(r["Predictors"])) for r in trials.collect())
    assert got == [
        ("A", "RandomForestRegressor", 0.42, 1, ("WeekDay", "event_Incident_Rolling3")),
        ("A", "Ridge", -0.13, 7, ("event_Observation_Rolling30",)),
        ("B", "LinearRegression", None, 2, ("WeekDay",)),
    ]
    assert rejected.count() == 5
    first = trials.where("ModelType = 'RandomForestRegressor'").first()["logged_at"]
    assert first == dt.datetime(2018, 6, 7, 16, 0, 1, 123000)


def test_equal_values_have_no_density(spark):
    from eventcast.operators.stats import kernel_density

    rows = spark.createDataFrame([("A", 2.1)] * 196 + [("B", 1.0), ("B", 2.0)], "unit string, v double").repartition(4)
    assert {r["unit"] for r in kernel_density(rows, ["unit"], "v").collect()} == {"B"}
