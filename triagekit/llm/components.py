"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.session import fresh_path


def stored(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` written as a table in the shared folder and read again, and where it lies.

    Columns of numbers take a fraction of the room that a checkpoint of rows needs.
    """
    path = fresh_path(df.sparkSession, "rounds")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def _drop(df: DataFrame, path: str) -> None:
    """Remove a table that ``stored`` wrote in this run."""
    context = df.sparkSession.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(context._jsc.hadoopConfiguration()).delete(place, True)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with a link; the component is its smallest node.

    Links may repeat, point either way, or join a node with itself.  Each round
    is a few joins and aggregates over the remaining edges, so a component of any
    size is spread over tasks; the number of rounds grows with the logarithm of
    the longest path.  Every round is written to the
    shared folder, and the one before it removed.
    """
    high, low = F.greatest(left, right).alias("a"), F.least(left, right).alias("b")
    edges, path = stored(links.where(F.col(left) != F.col(right)).select(high, low).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        before = path
        edges, path = stored(_small_star(_large_star(edges)))
        _drop(edges, before)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
