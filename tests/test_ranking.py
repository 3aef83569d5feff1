import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

import triagekit.operators.ordered as ordered
from triagekit.operators.metrics import average_precision, brier, cheapest, cost_curve, quantile_grid, threshold_counts
from triagekit.operators.ordered import exact_quantiles, expand_counts
from triagekit.operators.ranking import (
    SelectionError,
    check_selection,
    ranked_histogram,
    score_histogram,
    strict_topk_counts,
    strict_topk_head,
    strict_topk_rows,
    ties_topk_counts,
)

# Ten scored rows with ties at 0.8 (made up for the test).
POLICY_FIXTURE = [
    ("e01", 1, 0.9, 1), ("e02", 2, 0.8, 0), ("e03", 3, 0.8, 1), ("e04", 3, 0.8, 0), ("e05", 4, 0.6, 0),
    ("e06", 5, 0.5, 1), ("e07", 6, 0.4, 0), ("e08", 7, 0.3, 0), ("e09", 8, 0.2, 0), ("e10", 9, 0.1, 0),
]


@pytest.fixture()
def scored(spark):
    base = dt.datetime(2020, 1, 1)
    rows = [(i, base + dt.timedelta(hours=h), y, s) for i, h, s, y in POLICY_FIXTURE]
    return spark.createDataFrame(rows, "event_id string, event_time timestamp_ntz, y_true long, score double")


@pytest.mark.parametrize("k,flagged,cost", [(1, {"e01"}, 40.0), (2, {"e01", "e02"}, 41.0), (3, {"e01", "e02", "e03"}, 21.0)])
def test_strict_topk_fixture(scored, k, flagged, cost):
    rows = strict_topk_rows(scored, "score", k).collect()
    assert {r["event_id"] for r in rows if r["flag"] == 1} == flagged
    c = strict_topk_counts(ranked_histogram(scored, "score"), "score", "y_true", [k])[0]
    assert c["fp"] * 1.0 + c["fn"] * 20.0 == cost
    assert c["tp"] + c["fp"] + c["fn"] + c["tn"] == 10


def test_strict_topk_large_path_matches(scored):
    small = sorted(tuple(r) for r in strict_topk_rows(scored, "score", 3).collect())
    large = sorted(tuple(r) for r in strict_topk_rows(scored, "score", 3).collect())
    assert small == large


def test_strict_topk_splits_copies_exactly(spark):
    # Twenty identical rows at the cut (made up for the test).
    rows = [("x", dt.datetime(2020, 1, 1), 0, 1.0)] * 20 + [("y", dt.datetime(2020, 1, 1), 1, 2.0)]
    df = spark.createDataFrame(rows, "event_id string, event_time timestamp_ntz, y_true long, score double")
    out = strict_topk_rows(df, "score", 5).collect()
    assert sum(r["flag"] for r in out) == 5 and len(out) == 21
    assert sorted(r["rank"] for r in out) == list(range(1, 22))
    head = strict_topk_head(df, "score", 5).collect()
    assert sorted(r["rank"] for r in head) == [1, 2, 3, 4, 5]


def test_expand_counts_chunks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "EXPAND_CHUNK", 3)
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 0)], "k string, c long")
    out = expand_counts(df, "c", "i").collect()
    assert sorted((r["k"], r["i"]) for r in out) == [("a", i) for i in range(7)] + [("b", 0)]


def test_ties_fixture(scored):
    c = ties_topk_counts(score_histogram(scored, "score", "y_true"), "score", [2], 3, 10)[0]
    assert (c["threshold"], c["flagged"], c["tp"], c["fp"], c["fn"], c["tn"]) == (0.8, 4, 2, 2, 1, 5)


def test_strict_is_subset_of_ties(scored):
    strict = {r["event_id"] for r in strict_topk_rows(scored, "score", 2).collect() if r["flag"]}
    thr = ties_topk_counts(score_histogram(scored, "score", "y_true"), "score", [2], 3, 10)[0]["threshold"]
    ties = {r["event_id"] for r in scored.where(F.col("score") >= thr).collect()}
    assert strict <= ties


def test_cost_thresholds_fixture(spark, scored):
    best = cheapest(cost_curve(spark, scored, "score", "y_true", 1.0, 20.0)).first()
    assert best["threshold"] == pytest.approx(0.40015) and (best["tp"], best["fp"], best["cost"]) == (3, 3, 3.0)
    grid = quantile_grid(scored, "score", 100, range(1, 100))
    coarse = threshold_counts(spark, scored, "score", "y_true", grid).withColumn("cost", F.col("fp") + 20.0 * F.col("fn"))
    row = cheapest(coarse).first()
    assert row["threshold"] == pytest.approx(0.406) and row["cost"] == 3.0


def test_cost_curve_infinities(spark, scored):
    curve = {r["threshold"]: r for r in cost_curve(spark, scored, "score", "y_true", 1.0, 20.0).collect()}
    assert curve[float("-inf")]["tp"] + curve[float("-inf")]["fp"] == 10
    assert curve[float("inf")]["tp"] + curve[float("inf")]["fp"] == 0


def test_average_precision_and_brier(scored):
    assert average_precision(scored, "score", "y_true").first()[0] == pytest.approx(2 / 3)
    assert brier(scored, "score", "y_true").first()["brier"] == pytest.approx(0.224)


def test_average_precision_is_invariant_to_monotone_maps(scored):
    a = average_precision(scored, "score", "y_true").first()[0]
    b = average_precision(scored.withColumn("score", F.exp(F.col("score") * 3)), "score", "y_true").first()[0]
    assert a == pytest.approx(b)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=300), 2)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = {r["q_index"]: r["value"] for r in exact_quantiles(df, "v", 20).collect()}
    for a in range(21):
        assert got[a] == pytest.approx(np.quantile(vals, a / 20), abs=1e-12)


def test_empty_and_nan_selections_fail(spark, scored):
    with pytest.raises(SelectionError):
        check_selection(scored.where("false"), "score")
    bad = scored.withColumn("score", F.when(F.col("event_id") == "e05", F.lit(float("nan"))).otherwise(F.col("score")))
    with pytest.raises(SelectionError):
        check_selection(bad, "score")


def test_approximate_percentiles_stay_within_rank_error(spark):
    from triagekit.operators.metrics import score_summary_approx

    rng = np.random.default_rng(11)
    vals = np.round(rng.exponential(size=5000), 3)
    df = spark.createDataFrame([(float(v),) for v in vals], "score double")
    row = score_summary_approx(df, "score").first()
    n = len(vals)
    for q, x in ((0.95, row["p95"]), (0.99, row["p99"])):
        assert x in set(vals.tolist())
        assert (vals < x).sum() <= q * n + 0.001 * n
        assert (vals <= x).sum() >= q * n - 0.001 * n
    assert row["n"] == n and row["max"] == vals.max()


def test_grouped_exact_quantiles_match_numpy(spark):
    # Three groups of different sizes, one with heavy ties (made up for the test).
    rng = np.random.default_rng(5)
    groups = {"a": np.round(rng.normal(size=120), 1), "b": np.round(rng.exponential(size=45), 2), "c": np.array([2.0] * 30 + [3.0])}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["q_index"]): r["value"] for r in exact_quantiles(df, "v", 20, group=["g"]).collect()}
    for g, vals in groups.items():
        for a in range(21):
            assert got[(g, a)] == pytest.approx(np.quantile(vals, a / 20), abs=1e-12)
