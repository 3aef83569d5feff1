"""Decision and ranking-quality metrics over scored rows.

Curves and averages are computed from score histograms with cumulative counts
(see :mod:`triagekit.operators.ordered`), so no metric sorts rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagekit.operators.ordered import exact_quantiles
from triagekit.operators.ranking import score_histogram


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 on a zero denominator."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def precision(tp: Column, fp: Column) -> Column:
    return safe_ratio(tp, tp + fp)


def recall(tp: Column, fn: Column) -> Column:
    return safe_ratio(tp, tp + fn)


def cost(fp: Column, fn: Column, cost_fp: float, cost_fn: float) -> Column:
    return fp.cast("double") * F.lit(float(cost_fp)) + fn.cast("double") * F.lit(float(cost_fn))


def fp_per_tp(fp: Column, tp: Column) -> Column:
    """fp / max(tp, 1), so fp itself when there is no true positive."""
    return fp.cast("double") / F.greatest(tp, F.lit(1)).cast("double")


def with_decision_metrics(counts: DataFrame, cost_fp: float, cost_fn: float) -> DataFrame:
    """Add flagged, precision, recall, cost, fp_per_tp and cost_per_review
    (cost / max(flagged, 1)) to a frame of confusion counts."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    c = cost(fp, fn, cost_fp, cost_fn)
    flagged = (tp + fp).cast("long")
    return counts.select(
        "*",
        flagged.alias("flagged"),
        precision(tp, fp).alias("precision"),
        recall(tp, fn).alias("recall"),
        c.alias("cost"),
        fp_per_tp(fp, tp).alias("fp_per_tp"),
        (c / F.greatest(flagged, F.lit(1)).cast("double")).alias("cost_per_review"),
    )


def brier(df: DataFrame, prob_col: str, label_col: str, group: Sequence[str] = ()) -> DataFrame:
    """Mean squared error of a probability against the 0/1 label, per group."""
    p, y = F.col(prob_col), F.col(label_col).cast("double")
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg((p - y) * (p - y)).alias("brier"))


def average_precision(df: DataFrame, score_col: str, label_col: str, group: Sequence[str] = ()) -> DataFrame:
    """Average precision: sum over distinct scores, highest first, of the recall
    gained times the precision at that score (a step sum).  NULL without positives."""
    h = score_histogram(df, score_col, label_col, group)
    term = F.col("pos").cast("double") * (F.col("cum_pos").cast("double") / F.col("cum_n").cast("double"))
    agg = h.groupBy(*group).agg(F.sum(term).alias("__s"), F.sum("pos").alias("__P"))
    return agg.select(
        *group, F.when(F.col("__P") > 0, F.col("__s") / F.col("__P").cast("double")).alias("average_precision")
    )


def precision_recall_points(df: DataFrame, score_col: str, label_col: str, group: Sequence[str] = ()) -> DataFrame:
    """One point per distinct score (flag score >= s), plus an end point per
    group with NULL threshold, precision 1 and recall 0."""
    h = score_histogram(df, score_col, label_col, group)
    totals = df.groupBy(*group).agg(F.coalesce(F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)), F.lit(0)).alias("__P"))
    h = h.join(F.broadcast(totals), list(group)) if group else h.crossJoin(F.broadcast(totals))
    points = h.select(
        *group,
        F.col(score_col).cast("double").alias("threshold"),
        (F.col("cum_pos").cast("double") / F.col("cum_n").cast("double")).alias("precision"),
        F.when(F.col("__P") > 0, F.col("cum_pos").cast("double") / F.col("__P").cast("double")).alias("recall"),
    )
    ends = totals.select(
        *group, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return points.unionByName(ends)


def quantile_grid(df: DataFrame, score_col: str, m: int, numerators: Sequence[int] | None = None) -> list[float]:
    """Distinct interpolated quantiles a/m of the scores, ascending (at most m + 1 values)."""
    q = exact_quantiles(df, score_col, m, numerators)
    return sorted({float(r["value"]) for r in q.select("value").distinct().collect()})


def threshold_counts(
    spark: SparkSession, df: DataFrame, score_col: str, label_col: str, thresholds: Sequence[float]
) -> DataFrame:
    """tp, fp, fn, tn of flagging score >= t for each threshold t (a short,
    strictly increasing list that may start at -inf and end at +inf)."""
    ts = sorted(set(float(t) for t in thresholds))
    splits = ts[:]
    if splits[0] != float("-inf"):
        splits = [float("-inf"), *splits]
    if splits[-1] != float("inf"):
        splits = [*splits, float("inf")]
    if len(splits) == 2:  # only infinite thresholds; buckets need an inner edge
        splits = [splits[0], 0.0, splits[1]]
    hist = df.groupBy(score_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)), F.lit(0)).alias("pos"),
    )
    bucketed = Bucketizer(splits=splits, inputCol=score_col, outputCol="bucket").transform(
        hist.withColumn(score_col, F.col(score_col).cast("double"))
    )
    per_bucket = bucketed.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
    grid = spark.createDataFrame([(i, t) for i, t in enumerate(splits)], "bucket int, threshold double")
    # At most len(splits) rows on both sides.
    w = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = grid.join(per_bucket.withColumn("bucket", F.col("bucket").cast("int")), "bucket", "left").fillna(0, ["n", "pos"])
    totals = hist.agg(F.sum("n").alias("__N"), F.sum("pos").alias("__P"))
    cum = joined.withColumn("flagged", F.sum("n").over(w)).withColumn("tp", F.sum("pos").over(w))
    # The +inf split flags nothing: its bucket holds only scores equal to +inf.
    cum = cum.withColumn("flagged", F.when(F.col("threshold") == float("inf"), F.lit(0)).otherwise(F.col("flagged")))
    cum = cum.withColumn("tp", F.when(F.col("threshold") == float("inf"), F.lit(0)).otherwise(F.col("tp")))
    out = cum.crossJoin(totals).select(
        "threshold",
        F.col("tp").cast("long").alias("tp"),
        (F.col("flagged") - F.col("tp")).cast("long").alias("fp"),
        (F.col("__P") - F.col("tp")).cast("long").alias("fn"),
        (F.col("__N") - F.col("flagged") - (F.col("__P") - F.col("tp"))).cast("long").alias("tn"),
    )
    return out.where(F.col("threshold").isin(ts))


def cost_curve(
    spark: SparkSession, df: DataFrame, score_col: str, label_col: str, cost_fp: float, cost_fn: float, m: int = 2000,
) -> DataFrame:
    """Confusion counts and cost at -inf, the distinct quantiles i/m of the
    scores (i = 0 .. m) and +inf."""
    grid = [float("-inf"), *quantile_grid(df, score_col, m), float("inf")]
    counts = threshold_counts(spark, df, score_col, label_col, grid)
    return counts.withColumn("cost", cost(F.col("fp"), F.col("fn"), cost_fp, cost_fn))


def cheapest(curve: DataFrame) -> DataFrame:
    """The cheapest row; on equal cost the lowest threshold (-inf lowest)."""
    return curve.orderBy(F.col("cost").asc(), F.col("threshold").asc()).limit(1)


def calibration_bins(
    df: DataFrame, prob_col: str, label_col: str, group: Sequence[str] = (), n_bins: int = 20
) -> DataFrame:
    """Reliability data: bin = number of the quantile edges j/n_bins (j = 1 ..
    n_bins - 1) strictly below p; mean p and positive rate per non-empty bin."""
    edges = exact_quantiles(df, prob_col, n_bins, range(1, n_bins), group)
    per_group = edges.groupBy(*group).agg(F.collect_list("value").alias("__edges"))
    # At most n_bins - 1 edges per group.
    joined = df.join(F.broadcast(per_group), list(group)) if group else df.crossJoin(F.broadcast(per_group))
    p = F.col(prob_col)
    binned = joined.withColumn("bin", F.size(F.filter(F.col("__edges"), lambda e: e < p)).cast("int"))
    return binned.groupBy(*group, "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(p).alias("mean_predicted"),
        F.avg(F.col(label_col).cast("double")).alias("fraction_positive"),
    )


def score_summary(df: DataFrame, score_col: str, group: Sequence[str] = ()) -> DataFrame:
    """n, mean, exact p95 and p99 (linear interpolation) and max per group."""
    base = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score_col).alias("mean"), F.max(score_col).cast("double").alias("max")
    )
    q = exact_quantiles(df, score_col, 100, [95, 99], group)
    piv = q.groupBy(*group).agg(
        F.max(F.when(F.col("q_index") == 95, F.col("value"))).alias("p95"),
        F.max(F.when(F.col("q_index") == 99, F.col("value"))).alias("p99"),
    )
    return base.join(piv, list(group)) if group else base.crossJoin(piv)


def score_summary_approx(df: DataFrame, score_col: str, group: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """As :func:`score_summary` with approximate percentiles (rank error about
    1 / accuracy of the rows), for selections too large for exact ones."""
    q = F.percentile_approx(F.col(score_col), [0.95, 0.99], accuracy)
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(score_col).alias("mean"),
        q[0].cast("double").alias("p95"),
        q[1].cast("double").alias("p99"),
        F.max(score_col).cast("double").alias("max"),
    )
