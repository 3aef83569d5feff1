"""Which accounts hold the largest share of transfers, to size look-back work before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagekit.plans.ingest import CANONICAL_EVENTS_SQL
from triagekit.sources.tables import feed_events

ROLES = {"payer": ["entity_orig"], "receiver": ["entity_dest"], "pair": ["entity_orig", "entity_dest"]}

HOT_KEY_PROFILE_SQL = f"""
WITH ev AS ({CANONICAL_EVENTS_SQL}),
keys AS (
  SELECT 'payer' AS role, entity_orig, CAST(NULL AS VARCHAR) AS entity_dest, count(*) AS n FROM ev GROUP BY entity_orig
  UNION ALL
  SELECT 'receiver', NULL, entity_dest, count(*) FROM ev GROUP BY entity_dest
  UNION ALL
  SELECT 'pair', entity_orig, entity_dest, count(*) FROM ev GROUP BY entity_orig, entity_dest),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY role ORDER BY n DESC, entity_orig NULLS LAST, entity_dest NULLS LAST) AS rank
  FROM keys)
SELECT role, CAST(rank AS INTEGER) AS rank, entity_orig, entity_dest, CAST(n AS BIGINT) AS n,
       CAST(n AS DOUBLE) / (SELECT count(*) FROM ev) AS share
FROM ranked WHERE rank <= 10
"""


def hottest_keys(events: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` keys of each role by number of rows; NULL is a key of its own.

    Payer and receiver counts are rolled up from the pair counts, so the events
    are read once.  Only each role's first keys meet in one task.
    """
    pairs = events.groupBy("entity_orig", "entity_dest").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc_nulls_last("entity_orig"), F.asc_nulls_last("entity_dest")]
    tops = []
    for role, keys in ROLES.items():
        counts = pairs if role == "pair" else pairs.groupBy(*keys).agg(F.sum("n").alias("n"))
        named = [F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in ROLES["pair"]]
        tops.append(counts.select(F.lit(role).alias("role"), *named, "n").orderBy(*order).limit(top))
    ranked = tops[0].union(tops[1]).union(tops[2])
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("role").orderBy(*order)))
    total = pairs.agg(F.sum("n").alias("total"))
    shares = ranked.crossJoin(F.broadcast(total)).withColumn("share", F.col("n") / F.col("total"))
    return shares.select("role", "rank", "entity_orig", "entity_dest", "n", "share")


def hot_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hottest payers, receivers and pairs of the transfer feed."""
    return hottest_keys(feed_events(spark, data_dir))
