"""Streaming upkeep of the current-report table, the daily panel and the feature table.

Report revisions arrive on a change feed in micro-batches. Each batch is reduced to its winning
revision per report and written as a small change file; the table is the winner over all files. From
time to time the files are merged into one, when some have gathered and their rows have grown to a
share of the table's, so that a batch costs what it holds and a reader never meets many files. A
deletion stays in the table as the report's winner, so that a late lower revision does not bring it
back; readers leave it out.

A batch ends with a manifest that names the current files. The next batch starts from it, so a
batch that stopped half way is simply done again, one that has its manifest is not repeated, and
nothing that was written is replaced.

The daily panel comes from the same merge: the reports whose winner changed take their old counts
out of their old day and put the new ones into the new day. The feature table follows the panel:
only rows within reach of a changed day get a new version.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventcast import config
from eventcast.functions.dates import parse_day
from eventcast.operators.features import rolling_features
from eventcast.operators.revisions import latest_revisions
from eventcast.sources.storage import list_dirs, materialize, path_exists, read_text_file, write_text_file

# Files are merged once MERGE_LEAST changes hold a row for every MERGE_SHARE rows of the base, or there are MERGE_FILES.
MERGE_SHARE = 4
MERGE_LEAST = 3
MERGE_FILES = 20
PANEL_KEYS = [config.UNIT, config.DAY]
PANEL_COUNTS = [config.INCIDENT, config.OBSERVATION, "reports"]
PANEL_SCHEMA = "BusinessUnit string, DateKey date, event_Incident long, event_Observation long, reports long"
PANEL_INPUT = ["_id", "_rev", "seq", "deletedDate", config.UNIT, config.EVENT_DAY_TEXT, config.EVENT_TYPE, config.EVENT]
REACH_BACK, REACH_ON = config.HORIZON, max(config.WINDOWS)


def _manifest_path(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id}/manifest.json"


def _manifest(spark: SparkSession, path: str, batch_id: int) -> dict:
    """The manifest of the last batch up to ``batch_id`` that has one; usually the first look finds it."""
    while batch_id >= 0:
        if path_exists(spark, _manifest_path(path, batch_id)):
            return json.loads(read_text_file(spark, _manifest_path(path, batch_id)))
        batch_id -= 1
    return {"reports": [], "panel": None, "features": []}


def _latest(spark: SparkSession, path: str) -> dict:
    ids = [int(n.removeprefix("batch=")) for n in list_dirs(spark, path) if n.startswith("batch=")]
    return _manifest(spark, path, max(ids, default=-1))


def _read(spark: SparkSession, files: list[dict], schema) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f["path"] for f in files]) if files else spark.createDataFrame([], schema)


def _append(changes: DataFrame, arrived: DataFrame, rows: int, files: list[dict], folder: str, merge) -> list[dict]:
    """Write ``changes`` as one more file, or merge all files where the changes have grown large.

    ``changes`` is ``merge`` of the ``arrived`` rows, of which there are ``rows``. A merge of all files
    takes the arrived rows themselves, which are then shuffled once.
    """
    later = sum(f["rows"] for f in files[1:]) + rows
    if len(files) >= MERGE_FILES or (len(files) >= MERGE_LEAST and later * MERGE_SHARE > files[0]["rows"]):
        changes, files = merge(_read(changes.sparkSession, files, changes.schema).unionByName(arrived)), []
    changes.write.parquet(folder)
    return [*files, {"path": folder, "rows": changes.sparkSession.read.parquet(folder).count()}]


def daily_contribution(reports: DataFrame) -> DataFrame:
    """Panel counts of the reports that the daily panel keeps."""
    day = parse_day(config.EVENT_DAY_TEXT)
    kept = (
        F.col("deletedDate").isNull()
        & F.col(config.UNIT).isNotNull()
        & day.isNotNull()
        & ~F.coalesce(F.col(config.UNIT).isin(config.EXCLUDED_UNITS), F.lit(False))
        & ~F.coalesce(F.col(config.EVENT_TYPE).contains(config.EXCLUDED_EVENT_TYPE), F.lit(False))
    )
    return reports.where(kept).groupBy(config.UNIT, day.alias(config.DAY)).agg(
        F.count_if(F.col(config.EVENT) == "Incident").alias(config.INCIDENT),
        F.count_if(F.col(config.EVENT) == "Observation").alias(config.OBSERVATION),
        F.count("*").alias("reports"),
    )


def reached_rows(panel: DataFrame, changed: DataFrame) -> DataFrame:
    """Rows of ``panel`` whose features a changed day can alter, as new feature rows.

    ``changed`` lists unit and day; a day may have left the panel. Windows count rows, so a row is
    reached when a changed day lies among its REACH_ON rows before or REACH_BACK rows after, or
    between those rows.
    """
    marked = panel.unionByName(changed.join(panel, PANEL_KEYS, "left_anti"), allowMissingColumns=True)
    marked = marked.join(changed.withColumn("hit", F.lit(1)), PANEL_KEYS, "left")
    order = Window.partitionBy(config.UNIT).orderBy(config.DAY)
    # days that left the panel take no place among its rows
    placed = marked.withColumn("place", F.count(config.INCIDENT).over(order))
    there = F.col(config.INCIDENT).isNotNull()
    hit = F.when(F.col("hit") == 1, F.col("place"))
    before, after = F.max(hit).over(order), F.min(hit + F.when(there, 0).otherwise(1)).over(order.rowsBetween(0, Window.unboundedFollowing))
    near = placed.withColumns({"before": before, "after": after}).where(there)
    reached = (F.col("place") - F.col("before") <= REACH_ON) | (F.col("after") - F.col("place") <= REACH_BACK)
    return rolling_features(panel).join(near.where(reached).select(*PANEL_KEYS), PANEL_KEYS)


def _newest(rows: DataFrame) -> DataFrame:
    """The newest version of each feature row; a row that left the table stays as a marker."""
    columns = [c for c in rows.columns if c not in PANEL_KEYS]
    newest = rows.groupBy(*PANEL_KEYS).agg(F.max_by(F.struct(*columns), "batch").alias("row"))
    return newest.select(*PANEL_KEYS, *[F.col("row")[c].alias(c) for c in columns])


def _feature_changes(panel: DataFrame, changed: DataFrame, batch_id: int) -> DataFrame:
    rows = reached_rows(panel, changed).withColumn("gone", F.lit(False))
    gone = changed.join(panel, PANEL_KEYS, "left_anti").withColumn("gone", F.lit(True))
    return rows.unionByName(gone, allowMissingColumns=True).withColumn("batch", F.lit(batch_id).cast("long"))


def merge_batch(batch: DataFrame, batch_id: int, path: str, with_panel: bool = False, with_features: bool = False) -> None:
    """Merge one micro-batch into the table at ``path``; a batch already merged changes nothing."""
    spark = batch.sparkSession
    if path_exists(spark, _manifest_path(path, batch_id)):
        return
    manifest = _manifest(spark, path, batch_id - 1)
    incoming = latest_revisions(batch)
    rows, folder = batch.count(), f"{path}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
    if rows and with_panel:
        batch = incoming = materialize(incoming)
        known = _read(spark, manifest["reports"], batch.schema).join(incoming.select("_id"), "_id", "left_semi").select(*batch.columns)
        before = materialize(latest_revisions(known))
        after = latest_revisions(before.unionByName(incoming))
        out = daily_contribution(before).select(*PANEL_KEYS, *[(-F.col(c)).alias(c) for c in PANEL_COUNTS])
        moves = out.unionByName(daily_contribution(after)).groupBy(*PANEL_KEYS).agg(*[F.sum(c).alias(c) for c in PANEL_COUNTS])
        moves = materialize(moves.where(" or ".join(f"{c} <> 0" for c in PANEL_COUNTS)))
        earlier = _read(spark, [{"path": manifest["panel"]}] if manifest["panel"] else [], PANEL_SCHEMA)
        totals = earlier.unionByName(moves).groupBy(*PANEL_KEYS).agg(*[F.sum(c).alias(c) for c in PANEL_COUNTS])
        totals.where("reports > 0").write.parquet(f"{folder}/panel")
        manifest["panel"] = f"{folder}/panel"
        if with_features:
            panel = read_panel_at(spark, manifest["panel"])
            changes = materialize(_feature_changes(panel, moves.select(*PANEL_KEYS), batch_id))
            manifest["features"] = _append(changes, changes, changes.count(), manifest["features"], f"{folder}/features", _newest)
    if rows:
        manifest["reports"] = _append(incoming, batch, rows, manifest["reports"], f"{folder}/reports", latest_revisions)
    write_text_file(spark, _manifest_path(path, batch_id), json.dumps(manifest))


def _start(feed: DataFrame, path: str, checkpoint: str, available_now: bool, **outputs: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, path, **outputs)

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_current_reports(feed: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Start the query that keeps the current-report table at ``table_path``."""
    return _start(feed, table_path, checkpoint, available_now)


def start_daily_counts(feed: DataFrame, panel_path: str, checkpoint: str, available_now: bool = True):
    """Start the query that keeps the daily panel at ``panel_path``."""
    return _start(feed.select(*PANEL_INPUT), panel_path, checkpoint, available_now, with_panel=True)


def start_rolling_features(feed: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Start the query that keeps the panel and its feature table at ``path``."""
    return _start(feed.select(*PANEL_INPUT), path, checkpoint, available_now, with_panel=True, with_features=True)


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained table: latest winner per report, deleted reports left out."""
    files = _latest(spark, table_path)["reports"]
    if not files:
        raise FileNotFoundError(f"no merged batch under {table_path}")
    reports = spark.read.parquet(*[f["path"] for f in files])
    # each file holds a report once
    return (latest_revisions(reports) if len(files) > 1 else reports).where(F.col("deletedDate").isNull())


def read_panel_at(spark: SparkSession, path: str | None) -> DataFrame:
    panel = _read(spark, [{"path": path}] if path else [], PANEL_SCHEMA)
    return panel.select(config.DAY, config.UNIT, config.INCIDENT, config.OBSERVATION, F.weekday(config.DAY).alias(config.WEEKDAY))


def read_panel(spark: SparkSession, panel_path: str) -> DataFrame:
    """The maintained panel, in the daily panel's columns."""
    return read_panel_at(spark, _latest(spark, panel_path)["panel"])


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The maintained feature table, in the columns of the panel and its features."""
    files = _latest(spark, path)["features"]
    if not files:
        return rolling_features(read_panel(spark, path))
    return _newest(spark.read.parquet(*[f["path"] for f in files])).where("not gone").drop("gone", "batch")
