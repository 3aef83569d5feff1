import os

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from triagekit.functions.calendar import step_to_time
from triagekit.operators.features import model_table
from triagekit.operators.lookback import add_lookback_features, leakage_audit, with_row_keys
from triagekit.sources.tables import feed_events

LOOKBACK = [
    "orig_cnt_1h", "orig_cnt_6h", "orig_cnt_24h", "orig_amt_sum_24h", "orig_time_since_last_s",
    "dest_cnt_1h", "dest_cnt_6h", "dest_cnt_24h", "dest_amt_sum_24h", "dest_time_since_last_s", "pair_cnt_24h",
]

# Frame edges, peers and the gap tie-break, worked by hand (made up for the test).
WINDOW_FIXTURE = [
    ("a", 1, "C1", "M1", 10.0, (0, 0, 0, 0.0, -1.0, 0, 0, 0, 0.0, -1.0, 0)),
    ("b", 2, "C1", "M1", 20.0, (1, 1, 1, 10.0, 3600.0, 1, 1, 1, 10.0, 3600.0, 1)),
    ("c", 2, "C1", "M2", 30.0, (1, 1, 1, 10.0, 0.0, 0, 0, 0, 0.0, -1.0, 0)),
    ("d", 8, "C1", "M1", 40.0, (0, 2, 3, 60.0, 21600.0, 0, 1, 2, 30.0, 21600.0, 2)),
    ("e", 25, "C1", "M2", 50.0, (0, 0, 4, 100.0, 61200.0, 0, 0, 1, 30.0, 82800.0, 1)),
    ("f", 26, "C1", "M1", 60.0, (1, 1, 4, 140.0, 3600.0, 0, 0, 2, 60.0, 64800.0, 2)),
    ("g", 26, "C2", "M1", 70.0, (0, 0, 0, 0.0, -1.0, 0, 0, 2, 60.0, 0.0, 0)),
]


def _events(spark, rows):
    df = spark.createDataFrame(
        [(i, s, o, d, a, 0) for i, s, o, d, a in rows],
        "event_id string, step int, entity_orig string, entity_dest string, amount double, label int",
    )
    return df.withColumn("event_time", step_to_time(F.col("step")))


def test_window_fixture(spark):
    ev = _events(spark, [r[:5] for r in WINDOW_FIXTURE])
    out = add_lookback_features(with_row_keys(ev)).select("event_id", *LOOKBACK).collect()
    got = {r["event_id"]: tuple(r[c] for c in LOOKBACK) for r in out}
    assert got == {r[0]: r[5] for r in WINDOW_FIXTURE}


def test_null_keys_and_times_form_their_own_groups(spark):
    # NULL payer, NULL time and repeated rows (made up for the test).
    rows = [("x", 1, None, "M1", 5.0), ("y", 2, None, "M1", 6.0), ("z", None, "C1", "M1", 7.0), ("z", None, "C1", "M1", 7.0)]
    ev = _events(spark, rows)
    out = {(r["event_id"], r["orig_cnt_24h"], r["orig_time_since_last_s"], r["dest_cnt_24h"]) for r in
           add_lookback_features(with_row_keys(ev)).collect()}
    assert ("y", 1, 3600.0, 1) in out
    assert ("z", 2, -1.0, 2) in out


def _brute(pdf, key, h):
    out = []
    for _, r in pdf.iterrows():
        same = pdf[(pdf[key] == r[key]) & (pdf["step"] >= r["step"] - h) & (pdf["step"] < r["step"])]
        out.append(len(same))
    return out


def test_hot_receiver_counts_in_full(spark):
    # One receiver takes 40% of the rows (made up for the test).
    rng = np.random.default_rng(7)
    n = 600
    dest = np.where(rng.random(n) < 0.4, "M_HOT", np.char.add("M", rng.integers(0, 30, n).astype(str)))
    steps = rng.integers(1, 100, n)
    rows = [(f"id{i:04d}", int(steps[i]), f"C{int(rng.integers(0, 50))}", str(dest[i]), 1.0) for i in range(n)]
    ev = _events(spark, rows)
    got = add_lookback_features(with_row_keys(ev)).select("event_id", "dest_cnt_6h", "dest_cnt_24h").toPandas()
    pdf = pd.DataFrame(rows, columns=["event_id", "step", "entity_orig", "entity_dest", "amount"])
    pdf["b6"] = _brute(pdf, "entity_dest", 6)
    pdf["b24"] = _brute(pdf, "entity_dest", 24)
    m = pdf.merge(got, on="event_id")
    assert (m["b6"] == m["dest_cnt_6h"]).all() and (m["b24"] == m["dest_cnt_24h"]).all()


def test_later_events_change_no_earlier_feature(spark, small_dir):
    ev = feed_events(spark, small_dir)
    cut = "2020-01-15 00:00:00"
    early = ev.where(F.col("event_time") < F.lit(cut).cast("timestamp_ntz"))
    full = model_table(ev).where(F.col("event_time") < F.lit(cut).cast("timestamp_ntz"))
    part = model_table(early)
    a = sorted(tuple(r) for r in full.collect())
    b = sorted(tuple(r) for r in part.collect())
    assert a == b


def test_features_do_not_depend_on_partitioning(spark, small_dir):
    ev = feed_events(spark, small_dir)
    a = sorted(tuple(r) for r in model_table(ev.repartition(7)).collect())
    b = sorted(tuple(r) for r in model_table(ev.coalesce(1)).collect())
    assert a == b


def test_leakage_audit_is_clean_without_null_times(spark):
    ev = _events(spark, [r[:5] for r in WINDOW_FIXTURE])
    row = leakage_audit(with_row_keys(ev)).first()
    assert (row["n"], row["bad_rows_timestamp"], row["bad_rows_window_boundary"]) == (7, 0, 0)


def test_feature_plan_has_no_python_and_no_single_partition(spark, small_dir):
    plan = model_table(feed_events(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


_keys = st.sampled_from(["A", "B", None])
_rows = st.lists(
    st.tuples(st.sampled_from(["e1", "e2", "e3", "e4"]), st.one_of(st.none(), st.integers(0, 30)), _keys, _keys,
              st.one_of(st.none(), st.sampled_from([1.0, 2.5, 10.0]))),
    min_size=1, max_size=30,
)


def _brute_lookback(pdf, key_cols, h):
    counts, sums = [], []
    for _, r in pdf.iterrows():
        same = np.ones(len(pdf), dtype=bool)
        for k in key_cols:
            same &= (pdf[k].isna() & pd.isna(r[k])) | (pdf[k] == r[k])
        if pd.isna(r["step"]):
            win = same & pdf["step"].isna()
        else:
            win = same & pdf["step"].notna() & (pdf["step"] >= r["step"] - h) & (pdf["step"] < r["step"])
        counts.append(int(win.sum()))
        sums.append(float(pd.to_numeric(pdf.loc[win, "amount"]).sum()))
    return counts, sums


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=_rows)
def test_lookback_matches_brute_force(spark, rows):
    # Generated rows with NULL keys, NULL times, NULL amounts and copies (made up for the test).
    df = spark.createDataFrame(
        [(i, s, o, d, a, 0) for i, s, o, d, a in rows],
        "event_id string, step int, entity_orig string, entity_dest string, amount double, label int",
    ).withColumn("event_time", step_to_time(F.col("step")))
    got = add_lookback_features(with_row_keys(df)).select(
        "event_id", "step", "entity_orig", "entity_dest", "amount", "orig_cnt_6h", "orig_amt_sum_24h", "dest_cnt_24h", "pair_cnt_24h"
    ).collect()
    pdf = pd.DataFrame(rows, columns=["event_id", "step", "entity_orig", "entity_dest", "amount"])
    o6, _ = _brute_lookback(pdf, ["entity_orig"], 6)
    _, os24 = _brute_lookback(pdf, ["entity_orig"], 24)
    d24, _ = _brute_lookback(pdf, ["entity_dest"], 24)
    p24, _ = _brute_lookback(pdf, ["entity_orig", "entity_dest"], 24)
    expected = sorted(
        (r[0], -1 if pd.isna(r[1]) else int(r[1]), str(r[2]), str(r[3]), o6[i], round(os24[i], 6), d24[i], p24[i])
        for i, r in enumerate(rows)
    )
    actual = sorted(
        (r["event_id"], -1 if r["step"] is None else r["step"], str(r["entity_orig"]), str(r["entity_dest"]),
         r["orig_cnt_6h"], round(r["orig_amt_sum_24h"], 6), r["dest_cnt_24h"], r["pair_cnt_24h"])
        for r in got
    )
    assert actual == expected


def test_only_rows_and_small_aggregates_are_shuffled(spark, small_dir):
    before = os.listdir(spark.conf.get("triagekit.workspace")), _scratch(spark)
    plan = model_table(feed_events(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert (os.listdir(spark.conf.get("triagekit.workspace")), _scratch(spark)) == before
    # Event ids travel with the rows alone, never inside an aggregate.
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "event_id" in line]


def _scratch(spark):
    place = os.path.join(spark.conf.get("triagekit.workspace"), "scratch", "numbered_rows")
    return os.listdir(place) if os.path.isdir(place) else []
