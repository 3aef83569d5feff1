"""Ranking and curve operators against brute-force pandas versions, on
generated rows with heavy ties and exact copies (made up for the tests)."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from triagekit.operators.metrics import average_precision, cost_curve
from triagekit.operators.ranking import ranked_histogram, score_histogram, strict_topk_counts, ties_topk_counts

BASE = dt.datetime(2020, 1, 1)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d"]),
        st.integers(0, 3),
        st.sampled_from([0.1, 0.25, 0.5, 0.75]),
        st.integers(0, 1),
    ),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(i, BASE + dt.timedelta(hours=h), y, s) for i, h, s, y in rows]
    return spark.createDataFrame(data, "event_id string, event_time timestamp_ntz, y_true long, score double")


def _pdf(rows):
    return pd.DataFrame(rows, columns=["event_id", "hour", "score", "y_true"])


@SETTINGS
@given(rows=rows_strategy, frac=st.sampled_from([0.01, 0.1, 0.25, 0.5, 1.0]))
def test_strict_counts_match_a_sort(spark, rows, frac):
    pdf = _pdf(rows)
    k = max(1, round(frac * len(pdf)))
    ordered = pdf.sort_values(["score", "hour", "event_id", "y_true"], ascending=[False, True, True, True])
    top = ordered.head(k)
    c = strict_topk_counts(ranked_histogram(_frame(spark, rows), "score"), "score", "y_true", [k])[0]
    assert c["tp"] == int((top.y_true == 1).sum()) and c["fp"] == int((top.y_true == 0).sum())
    assert c["tp"] + c["fp"] + c["fn"] + c["tn"] == len(pdf)
    assert c["threshold"] == top.score.iloc[-1]


@SETTINGS
@given(rows=rows_strategy, frac=st.sampled_from([0.01, 0.1, 0.25, 0.5]))
def test_ties_counts_match_a_sort(spark, rows, frac):
    pdf = _pdf(rows)
    k = max(1, round(frac * len(pdf)))
    thr = pdf.score.sort_values(ascending=False).iloc[k - 1]
    flagged = pdf[pdf.score >= thr]
    c = ties_topk_counts(score_histogram(_frame(spark, rows), "score", "y_true"), "score", [k],
                         int(pdf.y_true.sum()), len(pdf))[0]
    assert (c["threshold"], c["flagged"], c["tp"]) == (thr, len(flagged), int(flagged.y_true.sum()))


@SETTINGS
@given(rows=rows_strategy)
def test_average_precision_matches_definition(spark, rows):
    pdf = _pdf(rows)
    pos = pdf.y_true.sum()
    got = average_precision(_frame(spark, rows), "score", "y_true").first()[0]
    if pos == 0:
        assert got is None
        return
    ap, prev_recall = 0.0, 0.0
    for s in sorted(pdf.score.unique(), reverse=True):
        sel = pdf[pdf.score >= s]
        recall = sel.y_true.sum() / pos
        ap += (recall - prev_recall) * sel.y_true.mean()
        prev_recall = recall
    assert got == pytest.approx(ap)


@SETTINGS
@given(rows=rows_strategy)
def test_cost_curve_matches_brute_force(spark, rows):
    pdf = _pdf(rows)
    vals = np.sort(pdf.score.to_numpy())
    n = len(vals)
    grid = set()
    for i in range(2001):
        j, r = divmod(i * (n - 1), 2000)
        grid.add(vals[j] if r == 0 else vals[j] + (vals[j + 1] - vals[j]) * r / 2000)
    grid |= {float("-inf"), float("inf")}
    curve = {r["threshold"]: r for r in cost_curve(spark, _frame(spark, rows), "score", "y_true", 1.0, 20.0).collect()}
    assert set(curve) == grid
    for t in grid:
        fl = pdf.score >= t
        tp = int(((pdf.y_true == 1) & fl).sum())
        fp = int(((pdf.y_true == 0) & fl).sum())
        fn = int(((pdf.y_true == 1) & ~fl).sum())
        assert (curve[t]["tp"], curve[t]["fp"], curve[t]["fn"]) == (tp, fp, fn)
        assert curve[t]["cost"] == fp + 20.0 * fn
