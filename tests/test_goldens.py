"""Small hand-checked inputs: panel rules, window edges, metrics, parsing, merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventcast import config
from eventcast.functions.dates import parse_day, parse_event_day
from eventcast.functions.windows import by_unit, forward_sum, lagged_trailing_sum, trailing_sum
from eventcast.operators import panel as P
from eventcast.operators.features import rolling_features
from eventcast.operators.metrics import error_summary
from eventcast.operators.revisions import current_reports, latest_revisions, merge_revisions
from eventcast.operators.splits import kfold_shuffled

D = dt.date


def _events(spark):
    rows = [
        ("A", "2018-01-01", "Observation", "Walkdown"),
        ("A", "2018-01-01", "Incident", "Injury"),
        ("A", "2018-01-02", "Observation", None),
        ("A", "2018-01-02", "Incident", "Spill, Material Release"),
        ("A", "2018-01-04", "Incident", "Injury"),
        ("A", "2018-01-04", "Incident", "material release"),
        ("A", "2018-01-05", None, "Walkdown"),
        ("B", "2018-01-02", "Observation", "Walkdown"),
        (None, "2018-01-02", "Incident", "Injury"),
        ("Central Support", "2018-01-03", "Incident", "Injury"),
        ("B", None, "Incident", "Injury"),
    ]
    return spark.createDataFrame(rows, "BusinessUnit string, eventOccurredDatelday string, event string, eventType string")


def test_panel_and_windows_on_small_events(spark):
    panel = P.daily_counts(P.kept_reports(_events(spark)))
    feats = rolling_features(panel, windows=[2], horizon=2).orderBy(config.UNIT, config.DAY)
    got = [
        (r[config.UNIT], r[config.DAY], r[config.INCIDENT], r[config.OBSERVATION], r[config.WEEKDAY],
         r["event_Incident_Rolling2"], r[config.LABEL])
        for r in feats.collect()
    ]
    assert got == [
        ("A", D(2018, 1, 1), 1, 1, 0, None, 2),
        ("A", D(2018, 1, 2), 0, 1, 1, None, 2),
        ("A", D(2018, 1, 4), 2, 0, 3, 1, None),
        ("A", D(2018, 1, 5), 0, 0, 4, 2, None),
        ("B", D(2018, 1, 2), 0, 1, 1, None, None),
    ]
    dense = rolling_features(P.densify(panel, [config.INCIDENT, config.OBSERVATION]), windows=[2], horizon=2)
    a = dense.where("BusinessUnit = 'A'").orderBy(config.DAY).collect()
    assert dense.count() == 10
    assert [r["event_Incident_Rolling2"] for r in a] == [None, None, 1, 0, 2]
    assert [r[config.LABEL] for r in a] == [0, 2, 2, None, None]


def test_window_sums_on_a_series(spark):
    series = [1, 0, 2, 0, 3, 1, 0, 4]
    df = spark.createDataFrame([("u", D(2018, 1, 1 + i), v) for i, v in enumerate(series)], "u string, d date, v long")
    w = by_unit("u", "d")
    out = df.select(
        "d", trailing_sum("v", w, 3).alias("t"), lagged_trailing_sum("v", w, 3, 2).alias("l"), forward_sum("v", w, 2).alias("f")
    ).orderBy("d").collect()
    assert [r["t"] for r in out] == [None, None, None, 3, 2, 5, 4, 4]
    assert [r["l"] for r in out] == [None, None, None, None, 3, 2, 5, 4]
    assert [r["f"] for r in out] == [2, 2, 3, 4, 1, 4, None, None]


def test_metrics_and_fold_sizes(spark):
    df = spark.createDataFrame([("u", 3.0, 2.5), ("u", 0.0, 0.0), ("u", 2.0, 2.0), ("u", 7.0, 8.0)], "u string, a double, p double")
    r = error_summary(df, ["u"], "a", "p").first()
    assert r["mae"] == pytest.approx(0.375) and r["rmse"] == pytest.approx(0.559017, abs=1e-6)
    assert r["r2"] == pytest.approx(0.951923, abs=1e-6)
    bad = spark.createDataFrame([("u", 1.0, 11.0), ("u", 2.0, 12.0), ("u", 3.0, 13.0)], "u string, a double, p double")
    assert error_summary(bad, ["u"], "a", "p").first()["r2"] == pytest.approx(-149.0)
    const = spark.createDataFrame([("u", 1.0, 1.0), ("u", 1.0, 2.0)], "u string, a double, p double")
    assert error_summary(const, ["u"], "a", "p").first()["r2"] is None
    rows = spark.createDataFrame([("u", D(2018, 1, 1 + i)) for i in range(10)], "BusinessUnit string, DateKey date")
    sizes = sorted(r["count"] for r in kfold_shuffled(rows).groupBy("fold").count().collect())
    assert sizes == [3, 3, 4]


def test_day_parsing_is_strict(spark):
    texts = ["2018-03-04", "3/4/2018", "12/31/2018", "2018-02-30", "2/29/2017", "2018-3-4", " 2018-03-04", "N/A", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["d"] for r in df.select(parse_day("s").alias("d")).collect()]
    assert got == [D(2018, 3, 4), D(2018, 3, 4), D(2018, 12, 31), None, None, None, None, None, None, None]
    times = ["2018-03-04T23:22:10.000Z", "3/4/2018 1:22:10 PM", "2018-03-04 13:22:10", "TBD", ""]
    df = spark.createDataFrame([(t,) for t in times], "s string")
    got = [r["d"] for r in df.select(parse_event_day("s").alias("d")).collect()]
    assert got == [D(2018, 3, 4), D(2018, 3, 4), D(2018, 3, 4), None, None]


def _revisions(spark):
    rows = [
        ("a", "1-x", 10, None, "v1"),
        ("a", "2-y", 20, None, "v2"),
        ("a", "2-y", 20, None, "v2"),
        ("b", "1-x", 30, None, "b1"),
        ("b", "2-z", 40, dt.datetime(2018, 1, 1), "b-deleted"),
        ("c", "junk", 50, None, "c-low"),
        ("c", "0-k", 5, None, "c-zero"),
        ("d", "3-a", 60, None, "d-a"),
        ("d", "3-b", 60, None, "d-b"),
    ]
    return spark.createDataFrame(rows, "_id string, _rev string, seq long, deletedDate timestamp, v string")


def test_latest_revision_rules(spark):
    got = {r["_id"]: r["v"] for r in current_reports(_revisions(spark)).collect()}
    assert got == {"a": "v2", "c": "c-zero", "d": "d-b"}


def test_merge_is_order_free_and_keeps_deletes(spark):
    rows = _revisions(spark)
    late, early = rows.where("seq >= 40"), rows.where("seq < 40")
    merged = merge_revisions(latest_revisions(late), early)
    want = sorted(map(tuple, latest_revisions(rows).collect()))
    assert sorted(map(tuple, merged.collect())) == want
    again = merge_revisions(merged, rows)
    assert sorted(map(tuple, again.collect())) == want
    assert "b" not in {r["_id"] for r in merged.where(F.col("deletedDate").isNull()).collect()}


def test_split_membership_ignores_partitioning_and_order(spark, sf001):
    from eventcast.operators.splits import train_test_split
    from eventcast.plans import flow

    design = flow.design(spark, sf001).select(config.UNIT, config.DAY, "label")
    one = train_test_split(design.repartition(1))
    many = train_test_split(design.repartition(7, "label").orderBy(F.rand(3)))
    key = [config.UNIT, config.DAY, "side"]
    assert one.select(*key).exceptAll(many.select(*key)).count() == 0
    sizes = one.groupBy(config.UNIT).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("side") == "test").alias("t")).collect()
    for r in sizes:
        assert r["t"] == -(-r["n"] * 2 // 10)


def test_shortlist_takes_best_scores_per_unit_and_horizon(spark):
    from eventcast.plans.search import shortlist

    rows = [
        ("A", 1, ["WeekDay"], 0.5),
        ("A", 1, ["event_Incident_Rolling3"], 0.7),
        ("A", 1, ["event_Incident_Rolling7"], 0.7),
        ("A", 1, ["event_Incident_Rolling15"], None),
        ("A", 2, ["WeekDay"], -0.1),
        ("B", 1, ["WeekDay"], 0.2),
    ]
    df = spark.createDataFrame(rows, "BusinessUnit string, PredictionBucket int, Predictors array<string>, r2 double")
    got = sorted((r[0], r[1], tuple(r[2])) for r in shortlist(df, 2).select("BusinessUnit", "PredictionBucket", "Predictors").collect())
    assert got == [
        ("A", 1, ("event_Incident_Rolling3",)),
        ("A", 1, ("event_Incident_Rolling7",)),
        ("A", 2, ("WeekDay",)),
        ("B", 1, ("WeekDay",)),
    ]
