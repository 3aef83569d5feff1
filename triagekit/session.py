"""Session-level helpers: where jobs write their tables and how lineage is cut.

Jobs never pick a machine-local folder on their own.  Written tables go under
the shared folder the cluster names in ``spark.checkpoint.dir`` (or an explicit
``triagekit.workspace`` setting), and ``DataFrame.checkpoint`` uses the same
folder.  Only when neither is set, as in a bare local session, is a folder under
the session's warehouse directory used.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "triagekit.workspace"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value is None:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def workspace_root(spark: SparkSession) -> str:
    """Shared root folder for the tables this library writes."""
    explicit = _conf(spark, WORKSPACE_CONF)
    if explicit:
        return explicit.rstrip("/")
    shared = _conf(spark, "spark.checkpoint.dir")
    if shared:
        return shared.rstrip("/") + "/triagekit"
    return _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/triagekit"


def dataset_tag(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of two inputs never mix."""
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Path of a table written by a job that read ``data_dir``."""
    return "/".join([workspace_root(spark), dataset_tag(data_dir), *parts])


def new_run_id() -> str:
    """A run folder name that sorts by start time (UTC) and never repeats."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def run_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A new folder for one run's copy of a table.

    Runs never overwrite or delete earlier output: each writes its own
    ``run=<start time>-<id>`` folder, and readers take the newest complete one.
    """
    return output_path(spark, data_dir, *parts) + f"/run={new_run_id()}"


def latest_run(spark: SparkSession, data_dir: str, *parts: str, marker: str = "_SUCCESS") -> str | None:
    """The newest run folder under a table that holds ``marker`` (a complete run)."""
    root = output_path(spark, data_dir, *parts)
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    names = sorted(
        st.getPath().getName()
        for st in fs.listStatus(base)
        if st.getPath().getName().startswith("run=") and fs.exists(st.getPath().suffix("/" + marker))
    )
    return f"{root}/{names[-1]}" if names else None


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the workspace for intermediate tables."""
    return "/".join([workspace_root(spark), "scratch", *parts, uuid.uuid4().hex])


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate tables that the caller got from :func:`fresh_path` in this run."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context at the shared checkpoint folder when it has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared = _conf(spark, "spark.checkpoint.dir")
        sc.setCheckpointDir(shared or (workspace_root(spark) + "/checkpoints"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the copy.

    Used where a plan is read more than once and must give identical rows each
    time (row numbers, range partitions), and to keep long plans recoverable when
    executors are lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
