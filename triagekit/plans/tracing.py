"""Following the money of confirmed frauds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.operators.chains import reached_accounts
from triagekit.plans.ingest import CANONICAL_EVENTS_SQL
from triagekit.session import run_path
from triagekit.sources.tables import feed_events


def trace_fraud_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account that money of a confirmed fraud may have reached, and how often it has paid out cash since."""
    events = feed_events(spark, data_dir).dropna(subset=["event_time", "entity_orig", "entity_dest"])
    transfers = events.where("event_type = 'TRANSFER'").select(
        F.col("entity_orig").alias("payer"), F.col("entity_dest").alias("receiver"), F.col("event_time").alias("at"),
        F.coalesce(F.col("label") == 1, F.lit(False)).alias("marked"),
    )
    reached = reached_accounts(transfers, run_path(spark, data_dir, "reports", "reached_accounts"))
    # One row for each account and hour, however often it pays.
    cash = events.where("event_type = 'CASH_OUT'").groupBy(F.col("entity_orig").alias("account"), "event_time").count()
    later = cash.join(reached, "account").where("event_time > reached_at").groupBy("account").agg(F.sum("count").alias("cash_outs"))
    return reached.join(later, "account", "left").select("account", "reached_at", "hops", F.coalesce("cash_outs", F.lit(0)).cast("long").alias("cash_outs"))


TRACE_FRAUD_MONEY_SQL = f"""
WITH RECURSIVE e AS MATERIALIZED (
  SELECT * FROM ({CANONICAL_EVENTS_SQL}) x
  WHERE event_time IS NOT NULL AND entity_orig IS NOT NULL AND entity_dest IS NOT NULL),
chain AS (
  SELECT entity_dest AS account, event_time AS t, 1 AS hops FROM e WHERE event_type = 'TRANSFER' AND label = 1
  UNION
  SELECT e.entity_dest, e.event_time, c.hops + 1 FROM chain c
  JOIN e ON e.entity_orig = c.account AND e.event_time > c.t AND e.event_type = 'TRANSFER'),
reached AS (SELECT account, min(t) AS reached_at, min(hops) AS hops FROM chain GROUP BY account)
SELECT r.account, r.reached_at, r.hops,
       (SELECT count(*) FROM e WHERE e.entity_orig = r.account AND e.event_type = 'CASH_OUT' AND e.event_time > r.reached_at) AS cash_outs
FROM reached r
"""
