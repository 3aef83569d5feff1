"""Whole runs, input drift, backtests and sampled feature tables."""

from pyspark.sql import functions as F
from triagekit.operators.drift import two_sample_distance
from triagekit.operators.ranking import strict_topk_flags, strict_topk_rows


def test_distance_of_separate_equal_and_missing_values(spark):
    rows = [(g, x + 10.0 * g, x, None if g else x, None) for g in (0, 1) for x in (1.0, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "g int, apart double, same double, half double, none double")
    got = {r[0]: r[1:] for r in two_sample_distance(df, ["apart", "same", "half", "none"], F.col("g") == 0, F.col("g") == 1).collect()}
    assert got == {"apart": (0.0, 0.0, 1.0), "same": (0.0, 0.0, 0.0), "half": (0.0, 1.0, None), "none": (1.0, 1.0, None)}
    assert two_sample_distance(df.limit(0), ["same"], F.col("g") == 0, F.col("g") == 1).first()[1:] == (None, None, None)


def test_flags_of_a_small_share_equal_full_ranking(spark):
    rows = spark.range(30_000).select(
        (F.col("id") % 977 % 50).cast("double").alias("score"), F.timestamp_micros(F.col("id") % 7).cast("timestamp_ntz").alias("event_time"),
        F.col("id").cast("string").alias("event_id"), F.lit(0).alias("y_true"))
    for k in (1, 300, 20_000):
        want = strict_topk_rows(rows, "score", k).where("flag = 1").select("event_id")
        got = strict_topk_flags(rows, "score", k, 30_000)
        assert got.count() == 30_000
        assert {r[0] for r in got.where("flag = 1").select("event_id").collect()} == {r[0] for r in want.collect()}
