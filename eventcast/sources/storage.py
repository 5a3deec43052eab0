"""Shared work folders and Hadoop file-system helpers.

Jobs that write intermediate or result tables put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``). Only when the session
has none, as in local runs and tests, a fresh local folder is made and set;
on a cluster, whose executors would not share it, that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventcast-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def read_text_file(spark: SparkSession, path: str) -> str:
    """A small text file, read through Hadoop."""
    fs, jpath = _fs(spark, path)
    source = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a sidecar) through Hadoop."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def materialize(df):
    """Write ``df`` to the shared checkpoint folder now and read it from there.

    Used where a small derived table (a panel, model rows) feeds several
    branches of one plan: each branch then reads the checkpoint instead of
    recomputing the scan and shuffles that produced it, and the lineage is
    cut, so a lost executor does not send the job back to the raw extract.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
