"""Reading the input tables of a data folder and writing layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit.sources.feeds import canonical_events, read_feed


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def feed_events(spark: SparkSession, data_dir: str, feed: str = "transfers") -> DataFrame:
    """Canonical events of a feed, computed lazily from the raw records."""
    return canonical_events(read_feed(spark, table_path(data_dir, feed)))


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a layer table to a new folder and return it read back from storage.

    The folder must not exist yet (nothing is overwritten).  Reading back cuts
    the lineage: later steps restart from the written files rather than
    recomputing the whole plan after a lost executor.
    """
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
