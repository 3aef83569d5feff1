"""Jobs over the time split of canonical events, and the formula-score slice.

The slice answers: which 1.5% of the latest transfers should be reviewed, and
what does that save?  It uses a fixed formula score, so it needs no model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.scores import formula_score, stable_sigmoid
from triagekit.operators.ranking import budget_k, check_selection, ranked_histogram, strict_topk_counts
from triagekit.operators.splits import (
    check_split_order,
    collect_cutoffs,
    split_order,
    split_summary,
    time_cutoffs,
)
from triagekit.plans.common import rows_frame, split_events
from triagekit.plans.ingest import CANONICAL_EVENTS_SQL
from triagekit.sources.tables import feed_events

# Event-time cutoffs t1, t2 at quantiles 0.70 and 0.85 of the canonical events.
TIME_CUTOFFS_SQL = f"""
WITH ev AS ({CANONICAL_EVENTS_SQL}),
ord AS (SELECT epoch_us(event_time) AS us, row_number() OVER (ORDER BY epoch_us(event_time)) - 1 AS j,
               count(*) OVER () AS n
        FROM ev WHERE event_time IS NOT NULL),
pos AS (SELECT a, (a * (n - 1)) // 100 AS j, (a * (n - 1)) % 100 AS r
        FROM (SELECT DISTINCT n FROM ord) s, (VALUES (70), (85)) v(a)),
qv AS (SELECT p.a, lo.us + ((coalesce(hi.us, lo.us) - lo.us) * p.r) // 100 AS us
       FROM pos p JOIN ord lo ON lo.j = p.j LEFT JOIN ord hi ON hi.j = p.j + 1)
SELECT make_timestamp(max(CASE WHEN a = 70 THEN us END)) AS t1,
       make_timestamp(max(CASE WHEN a = 85 THEN us END)) AS t2
FROM qv
"""

# Canonical events with their split.
SPLIT_EVENTS_SQL = f"""
WITH ev AS ({CANONICAL_EVENTS_SQL}), c AS ({TIME_CUTOFFS_SQL})
SELECT ev.*, CASE WHEN ev.event_time < c.t1 THEN 'train' WHEN ev.event_time < c.t2 THEN 'valid'
                  WHEN ev.event_time >= c.t2 THEN 'test' END AS split
FROM ev, c
"""

TIME_SPLIT_SQL = f"""
SELECT event_id, event_time, label, split FROM ({SPLIT_EVENTS_SQL}) s
"""

SPLIT_SUMMARY_SQL = f"""
WITH s AS ({SPLIT_EVENTS_SQL}),
names(split, o) AS (VALUES ('train', 0), ('valid', 1), ('test', 2))
SELECT names.split, CAST(count(s.split) AS BIGINT) AS n,
       coalesce(avg(CAST(s.label AS DOUBLE)), 0.0) AS fraud_rate,
       min(s.event_time) AS min_time, max(s.event_time) AS max_time
FROM names LEFT JOIN s ON s.split = names.split
GROUP BY names.split, names.o ORDER BY names.o
"""

SPLIT_ORDER_CHECK_SQL = f"""
WITH s AS ({SPLIT_EVENTS_SQL}),
e AS (SELECT max(CASE WHEN split = 'train' THEN event_time END) AS train_max,
             min(CASE WHEN split = 'valid' THEN event_time END) AS valid_min,
             max(CASE WHEN split = 'valid' THEN event_time END) AS valid_max,
             min(CASE WHEN split = 'test' THEN event_time END) AS test_min FROM s)
SELECT *, NOT (coalesce(train_max >= valid_min, false) OR coalesce(valid_max >= test_min, false)) AS passed FROM e
"""

CLASS_WEIGHTS_SQL = f"""
WITH s AS (SELECT label FROM ({SPLIT_EVENTS_SQL}) x WHERE split = 'train' AND label IS NOT NULL),
c AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM s)
SELECT l.label, CAST(CASE WHEN l.label = 0 THEN n0 ELSE n1 END AS BIGINT) AS n,
       CASE WHEN (CASE WHEN l.label = 0 THEN n0 ELSE n1 END) > 0
            THEN n_all / (2.0 * (CASE WHEN l.label = 0 THEN n0 ELSE n1 END)) END AS weight,
       n0 / CAST(greatest(n1, 1) AS DOUBLE) AS neg_pos_ratio
FROM c, (VALUES (0), (1)) l(label)
"""

# The stand-in formula score on valid and test rows.
FORMULA_SCORE_PREDICTIONS_SQL = f"""
WITH s AS (SELECT *, floor(amount / 10.0) / 4.0 - 6.0
                     + CASE WHEN event_type IN ('TRANSFER', 'CASH_OUT') THEN 2.0 ELSE 0.0 END AS s_raw
           FROM ({SPLIT_EVENTS_SQL}) x
           WHERE split IN ('valid', 'test') AND amount IS NOT NULL AND label IS NOT NULL)
SELECT event_id, event_time, CAST(label AS BIGINT) AS y_true, split,
       CASE WHEN s_raw >= 0 THEN 1.0 / (1.0 + exp(-s_raw)) ELSE exp(s_raw) / (1.0 + exp(s_raw)) END AS p_uncal,
       s_raw, amount
FROM s
"""

LATEST_REVIEW_SAVINGS_SQL = f"""
WITH t AS (SELECT *, floor(amount / 10.0) / 4.0 - 6.0
                     + CASE WHEN event_type IN ('TRANSFER', 'CASH_OUT') THEN 2.0 ELSE 0.0 END AS s
           FROM ({SPLIT_EVENTS_SQL}) x
           WHERE split = 'test' AND amount IS NOT NULL AND label IS NOT NULL),
kk AS (SELECT count(*) AS n, CAST(greatest(1, round_even(0.015 * count(*), 0)) AS BIGINT) AS k FROM t),
r AS (SELECT t.*, row_number() OVER (ORDER BY s DESC, event_time, event_id, label) AS rk FROM t),
f AS (SELECT r.*, CASE WHEN rk <= k THEN 1 ELSE 0 END AS flag, k, n FROM r, kk)
SELECT CAST(max(n) AS BIGINT) AS n, CAST(max(k) AS BIGINT) AS k, max(CASE WHEN rk = k THEN s END) AS threshold,
       CAST(sum(CASE WHEN label = 1 AND flag = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
       CAST(sum(CASE WHEN label = 0 AND flag = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
       CAST(sum(CASE WHEN label = 1 AND flag = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
       CAST(sum(CASE WHEN label = 0 AND flag = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
       CAST(sum(CASE WHEN label = 0 AND flag = 1 THEN 1 ELSE 0 END) + 20 * sum(CASE WHEN label = 1 AND flag = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS test_cost,
       CAST(20 * sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS flag_none_cost,
       CAST(20 * sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)
            - sum(CASE WHEN label = 0 AND flag = 1 THEN 1 ELSE 0 END) - 20 * sum(CASE WHEN label = 1 AND flag = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS savings
FROM f
"""


def cutoffs(spark: SparkSession, data_dir: str, q1: float = 0.70, q2: float = 0.85) -> DataFrame:
    """Exact event-time cutoffs t1, t2; an error unless t1 < t2."""
    c = time_cutoffs(feed_events(spark, data_dir), q1, q2)
    t1, t2 = collect_cutoffs(c)
    return spark.createDataFrame([(t1, t2)], "t1 timestamp_ntz, t2 timestamp_ntz")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each canonical event with train, valid, test or NULL (no time)."""
    return split_events(spark, data_dir).select("event_id", "event_time", "label", "split")


def split_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud rate and time range of the three splits."""
    return split_summary(spark, split_events(spark, data_dir))


def split_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split edges and a pass flag; the job fails when splits overlap."""
    order = split_order(split_events(spark, data_dir))
    row = order.first()
    check_split_order(row)
    return spark.createDataFrame([tuple(row)], order.schema)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights N / (2 n_label) on train, and n_0 / max(n_1, 1)."""
    train = split_events(spark, data_dir).where((F.col("split") == "train") & F.col("label").isNotNull())
    c = train.agg(
        F.count(F.lit(1)).alias("N"), F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")
    )
    labels = spark.createDataFrame([(0,), (1,)], "label int")
    n_label = F.when(F.col("label") == 0, F.col("n0")).otherwise(F.col("n1"))
    return labels.crossJoin(c).select(
        "label",
        n_label.cast("long").alias("n"),
        F.when(n_label > 0, F.col("N") / (F.lit(2.0) * n_label)).alias("weight"),
        (F.col("n0") / F.greatest(F.col("n1"), F.lit(1)).cast("double")).alias("neg_pos_ratio"),
    )


def formula_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in prediction rows (valid and test) scored by the formula."""
    ev = split_events(spark, data_dir).where(
        F.col("split").isin("valid", "test") & F.col("amount").isNotNull() & F.col("label").isNotNull()
    )
    s = formula_score(F.col("amount"), F.col("event_type"))
    return ev.select(
        "event_id", "event_time", F.col("label").cast("long").alias("y_true"), "split",
        stable_sigmoid(s).alias("p_uncal"), s.alias("s_raw"), "amount",
    )


def latest_review_savings(spark: SparkSession, data_dir: str, k_frac: float = 0.015,
                          cost_fp: float = 1.0, cost_fn: float = 20.0) -> DataFrame:
    """Strict top 1.5% of the test split by the formula score, and its savings."""
    ev = split_events(spark, data_dir).where(
        (F.col("split") == "test") & F.col("amount").isNotNull() & F.col("label").isNotNull()
    )
    sel = ev.select(
        formula_score(F.col("amount"), F.col("event_type")).alias("score"), "event_time", "event_id",
        F.col("label").alias("y_true"),
    )
    n = check_selection(sel, "score")
    k = budget_k(k_frac, n)
    c = strict_topk_counts(ranked_histogram(sel, "score"), "score", "y_true", [k])[0]
    test_cost = c["fp"] * cost_fp + c["fn"] * cost_fn
    flag_none = (c["tp"] + c["fn"]) * cost_fn
    row = {**c, "n": n, "test_cost": float(test_cost), "flag_none_cost": float(flag_none),
           "savings": float(flag_none - test_cost)}
    return rows_frame(
        spark, [row],
        "n long, k long, threshold double, tp long, fp long, fn long, tn long, "
        "test_cost double, flag_none_cost double, savings double",
    )
