"""Shared pieces of the jobs: splits of canonical events and result rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit.operators.splits import collect_cutoffs, time_cutoffs, with_split
from triagekit.sources.tables import feed_events


def split_events(spark: SparkSession, data_dir: str, q1: float = 0.70, q2: float = 0.85) -> DataFrame:
    """Canonical events of the transfer feed with their time split."""
    events = feed_events(spark, data_dir)
    t1, t2 = collect_cutoffs(time_cutoffs(events, q1, q2))
    return with_split(events, t1, t2)


def rows_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small result frame from values already reduced on the cluster."""
    names = [f.strip().split(" ")[0] for f in schema.split(",")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
