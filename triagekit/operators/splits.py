"""Time splits: exact event-time cutoffs, split labels and split checks."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.calendar import micros_to_time, time_micros
from triagekit.operators.ordered import exact_quantiles

SPLITS = ("train", "valid", "test")


class SplitError(ValueError):
    """Cutoffs that do not increase, or splits that overlap."""


def _as_fraction(q: float) -> Fraction:
    f = Fraction(q).limit_denominator(100_000)
    if not (0 <= f <= 1):
        raise SplitError(f"quantile {q} is outside [0, 1]")
    return f


def time_cutoffs(events: DataFrame, q1: float = 0.70, q2: float = 0.85) -> DataFrame:
    """Exact interpolated quantiles q1 and q2 of the non-NULL event times, as a
    one-row frame ``t1, t2`` (timestamps without zone)."""
    if not q1 < q2:
        raise SplitError(f"quantiles must increase, got {q1} and {q2}")
    f1, f2 = _as_fraction(q1), _as_fraction(q2)
    m = f1.denominator * f2.denominator // _gcd(f1.denominator, f2.denominator)
    a1, a2 = int(f1 * m), int(f2 * m)
    us = events.select(time_micros(F.col("event_time")).alias("us"))
    q = exact_quantiles(us, "us", m, [a1, a2], integral=True)
    return q.agg(
        micros_to_time(F.max(F.when(F.col("q_index") == a1, F.col("value")))).alias("t1"),
        micros_to_time(F.max(F.when(F.col("q_index") == a2, F.col("value")))).alias("t2"),
    )


def _gcd(a: int, b: int) -> int:
    while b:
        a, b = b, a % b
    return a


def collect_cutoffs(cutoffs: DataFrame):
    """The two cutoffs on the driver; an error unless both exist and t1 < t2."""
    row = cutoffs.first()
    if row is None or row["t1"] is None or row["t2"] is None:
        raise SplitError("no non-NULL event time to split on")
    if not row["t1"] < row["t2"]:
        raise SplitError(f"cutoffs do not increase: t1={row['t1']} t2={row['t2']}")
    return row["t1"], row["t2"]


def split_column(t1, t2, time_col: str = "event_time"):
    """train before t1, valid in [t1, t2), test from t2; NULL time is in no split."""
    t = F.col(time_col)
    # From text, so that the session's time zone plays no part.
    lit1, lit2 = (F.lit(x.isoformat(sep=" ")).cast("timestamp_ntz") for x in (t1, t2))
    return F.when(t < lit1, "train").when(t < lit2, "valid").when(t >= lit2, "test")


def with_split(df: DataFrame, t1, t2, time_col: str = "event_time") -> DataFrame:
    return df.withColumn("split", split_column(t1, t2, time_col))


def split_summary(spark: SparkSession, split_df: DataFrame) -> DataFrame:
    """Rows, fraud rate and time range per split; always the three splits."""
    stats = split_df.where(F.col("split").isNotNull()).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("label").cast("double")).alias("fraud_rate"),
        F.min("event_time").alias("min_time"),
        F.max("event_time").alias("max_time"),
    )
    names = spark.createDataFrame([(s, i) for i, s in enumerate(SPLITS)], "split string, __order int")
    out = names.join(F.broadcast(stats), "split", "left")
    return out.orderBy("__order").select(
        "split",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.col("fraud_rate"), F.lit(0.0)).alias("fraud_rate"),
        "min_time",
        "max_time",
    )


def split_order(split_df: DataFrame) -> DataFrame:
    """Edges of the splits and whether each ends before the next starts."""
    s, t = F.col("split"), F.col("event_time")
    edges = split_df.agg(
        F.max(F.when(s == "train", t)).alias("train_max"),
        F.min(F.when(s == "valid", t)).alias("valid_min"),
        F.max(F.when(s == "valid", t)).alias("valid_max"),
        F.min(F.when(s == "test", t)).alias("test_min"),
    )
    overlap = F.coalesce(F.col("train_max") >= F.col("valid_min"), F.lit(False)) | F.coalesce(
        F.col("valid_max") >= F.col("test_min"), F.lit(False)
    )
    return edges.withColumn("passed", ~overlap)


def check_split_order(order_row) -> None:
    if not order_row["passed"]:
        raise SplitError(
            "time splits overlap: "
            f"train ends {order_row['train_max']}, valid spans {order_row['valid_min']} to {order_row['valid_max']}, "
            f"test starts {order_row['test_min']}"
        )
