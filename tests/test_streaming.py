"""Streaming upkeep: out-of-order revisions, deletes, duplicates, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from eventcast.operators.features import rolling_features
from eventcast.operators.panel import daily_counts, kept_reports
from eventcast.operators.revisions import current_reports
from eventcast.streaming import revisions

SCHEMA = (
    "_id string, _rev string, seq long, deletedDate timestamp, BusinessUnit string, "
    "eventOccurredDatelday string, eventType string, event string"
)

# Made up for the test: revisions of four reports, arriving out of order.
BATCHES = [
    [("a", "2-x", 20, None, "West", "2018-01-02", "Walkdown", "Incident")],
    [
        ("a", "1-x", 10, None, "West", "2018-01-01", "Walkdown", "Observation"),
        ("b", "1-x", 11, None, "East", "2018-01-01", "Walkdown", "Observation"),
        ("c", "1-x", 12, None, "East", "1/1/2018", "Spill, Material Release", "Incident"),
    ],
    [
        ("b", "2-y", 30, dt.datetime(2018, 2, 1), "East", "2018-01-01", "Walkdown", "Observation"),
        ("d", "1-x", 31, None, "West", "2018-01-02", None, "Observation"),
        ("d", "1-x", 31, None, "West", "2018-01-02", None, "Observation"),
    ],
    [("b", "1-x", 11, None, "East", "2018-01-01", "Walkdown", "Observation")],
]


def _write_feed(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, feed, out, ckpt, start):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(feed)
    start(stream, out, ckpt).awaitTermination()


def test_stream_tables_equal_batch_results_across_a_restart(spark, scratch):
    feed = os.path.join(scratch, "feed")
    all_rows = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    for start, out, read, want in (
        (revisions.start_current_reports, "current", revisions.read_current_table, current_reports(all_rows)),
        (revisions.start_daily_counts, "panel", revisions.read_panel, daily_counts(kept_reports(current_reports(all_rows)))),
    ):
        feed_dir = f"{feed}-{out}"
        _write_feed(spark, feed_dir, BATCHES[:2])
        _run(spark, feed_dir, os.path.join(scratch, out), os.path.join(scratch, f"{out}-ckpt"), start)
        _write_feed(spark, feed_dir, BATCHES[2:])
        _run(spark, feed_dir, os.path.join(scratch, out), os.path.join(scratch, f"{out}-ckpt"), start)
        got = read(spark, os.path.join(scratch, out))
        cols = want.columns
        assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def _days(spark, path):
    return sorted((r["DateKey"], r["event_Incident"], r["event_Observation"]) for r in revisions.read_panel(spark, path).collect())


def test_replayed_and_interrupted_batches_count_once(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "panel")
    batches = [spark.createDataFrame(b, SCHEMA) for b in BATCHES]
    revisions.merge_batch(batches[0], 0, path, with_panel=True)
    # stops after the data is written and before the batch is complete
    with monkeypatch.context() as m:
        m.setattr(revisions, "write_text_file", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            revisions.merge_batch(batches[1], 1, path, with_panel=True)
    assert _days(spark, path) == [(dt.date(2018, 1, 2), 1, 0)]
    for _ in range(2):
        revisions.merge_batch(batches[1], 1, path, with_panel=True)
    assert _days(spark, path) == [(dt.date(2018, 1, 1), 0, 1), (dt.date(2018, 1, 2), 1, 0)]
    revisions.merge_batch(batches[2], 2, path, with_panel=True)
    assert _days(spark, path) == [(dt.date(2018, 1, 2), 1, 1)]


def _table_rows(spark, path, name):
    return sum(spark.read.parquet(os.path.join(path, name, a, "reports")).count() for a in os.listdir(os.path.join(path, name)) if a.startswith("attempt"))


def test_a_batch_writes_what_it_holds_until_the_files_are_merged(spark, scratch):
    path = os.path.join(scratch, "table")
    many = [(f"id{i}", "1-x", i, None, "West", "2018-01-01", None, "Incident") for i in range(200)]
    revisions.merge_batch(spark.createDataFrame(many, SCHEMA), 0, path)
    for batch in range(1, 4):
        changed = [(f"id{i}", f"{batch + 1}-x", 900 + batch, None, "East", "2018-01-01", None, "Incident") for i in range(20)]
        revisions.merge_batch(spark.createDataFrame(changed, SCHEMA), batch, path)
        assert _table_rows(spark, path, f"batch={batch}") == (20 if batch < 3 else 200)
        got = revisions.read_current_table(spark, path)
        assert got.count() == 200
        assert {r["_rev"] for r in got.where("BusinessUnit = 'East'").collect()} == {f"{batch + 1}-x"}


def test_batches_of_equal_size_are_not_merged_every_time(spark, scratch):
    path, written = os.path.join(scratch, "table"), []
    for batch in range(4):
        rows = [(f"id{i}", "1-x", i, None, "West", "2018-01-01", None, "Incident") for i in range(50 * batch, 50 * batch + 50)]
        revisions.merge_batch(spark.createDataFrame(rows + rows[:5], SCHEMA), batch, path)
        written.append(_table_rows(spark, path, f"batch={batch}"))
        assert revisions.read_current_table(spark, path).count() == 50 * batch + 50
    assert written == [50, 50, 50, 200]


def _reports(rng, n, days):
    day = [str(dt.date(2018, 1, 1) + dt.timedelta(int(d))) for d in rng.integers(0, days, n)]
    return [(f"r{i}", "1-x", i, None, "West" if i % 3 else "East", day[i], None, "Incident" if i % 2 else "Observation") for i in range(n)]


def test_features_follow_late_revised_and_deleted_reports(spark, scratch):
    rng = np.random.default_rng(12)
    rows = _reports(rng, 500, 150)
    edits = [
        [("r1", "2-x", 1001, None, "West", "2018-03-01", None, "Observation"), ("r9", "2-x", 1002, dt.datetime(2018, 9, 1), *rows[9][4:])],
        # a day before all others, a day that loses all of its reports, and an old revision once more
        [("new", "1-x", 1003, None, "West", "2017-12-01", None, "Incident"), ("r1", "1-x", 1, *rows[1][3:])]
        + [(r[0], "3-x", 2000 + r[2], dt.datetime(2018, 9, 1), *r[4:]) for r in rows if r[5] == rows[4][5]],
    ]
    path, done = os.path.join(scratch, "features"), []
    for batch, new in enumerate([rows, *edits]):
        done += new
        revisions.merge_batch(spark.createDataFrame(new, SCHEMA), batch, path, with_panel=True, with_features=True)
        want = rolling_features(daily_counts(kept_reports(current_reports(spark.createDataFrame(done, SCHEMA)))))
        got = revisions.read_features(spark, path).select(*want.columns)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_rows_out_of_reach_stay_untouched(spark):
    days = [dt.date(2018, 1, 1) + dt.timedelta(2 * i) for i in range(200)]
    panel = spark.createDataFrame([("A", d, 1, 2, 0) for d in days], "BusinessUnit string, DateKey date, event_Incident long, event_Observation long, WeekDay int")
    for changed, low, high in ((days[100], 86, 145), (days[100] + dt.timedelta(1), 87, 145)):
        got = revisions.reached_rows(panel, spark.createDataFrame([("A", changed)], "BusinessUnit string, DateKey date"))
        assert sorted(r["DateKey"] for r in got.collect()) == days[low : high + 1]
