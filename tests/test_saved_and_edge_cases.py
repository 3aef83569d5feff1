import math

import pytest
from pyspark.sql import functions as F

from triagekit.functions.scores import prior_adjust
from triagekit.operators.metrics import threshold_counts
from triagekit.operators.splits import split_column
from triagekit.plans import train
from triagekit.session import dataset_tag


def test_split_ignores_the_session_time_zone(spark):
    import datetime as dt

    rows = spark.range(48).select(F.expr("timestamp_ntz'2020-01-01 00:00:00' + make_interval(0,0,0,0,int(id),0,0)").alias("event_time"))
    cuts = dt.datetime(2020, 1, 1, 20), dt.datetime(2020, 1, 2, 4)
    before, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(sorted(map(tuple, rows.groupBy(split_column(*cuts).alias("s")).count().collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] == [("test", 20), ("train", 20), ("valid", 8)]


@pytest.mark.parametrize("threshold, flagged", [(math.inf, 0), (-math.inf, 3)])
def test_a_single_infinite_threshold(spark, threshold, flagged):
    df = spark.createDataFrame([(0.1, 0), (0.5, 1), (-2.0, 0)], "s double, y long")
    row = threshold_counts(spark, df, "s", "y", [threshold]).first()
    assert row.tp + row.fp == flagged and row.tp + row.fp + row.fn + row.tn == 3


def test_prior_shift_keeps_unusable_scores(spark):
    df = spark.createDataFrame([(0, None), (1, math.nan), (2, 0.5)], "i int, p double")
    a, b, c = (r[0] for r in df.orderBy("i").select(prior_adjust(F.col("p"), 0.5, 0.1)).collect())
    assert a is None and math.isnan(b) and c == pytest.approx(0.1)


def test_a_storage_uri_has_one_tag(monkeypatch, tmp_path):
    first = dataset_tag("s3a://bucket/data")
    monkeypatch.chdir(tmp_path)
    assert dataset_tag("s3a://bucket/data/") == first
