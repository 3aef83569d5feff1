"""Review policies and their metrics over model prediction rows.

Prediction rows carry ``event_id, event_time, y_true, model, split`` and the
score columns ``p_uncal``, ``p_cal`` (linear model) and ``s_raw`` (boosted
trees).  A policy picks test rows to review; its metrics compare the picks with
the labels under a false-positive cost and a false-negative cost.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.scores import check_budget_fraction, check_prior, prior_adjust, stable_sigmoid
from triagekit.operators.metrics import (
    average_precision,
    cheapest,
    cost_curve,
    quantile_grid,
    threshold_counts,
)
from triagekit.operators.ranking import (
    SelectionError,
    budget_k,
    check_selection,
    ranked_histogram,
    score_histogram,
    strict_topk_counts,
    strict_topk_flags,
    threshold_flag,
    ties_topk_counts,
)
from triagekit.plans.common import rows_frame
from triagekit.session import run_path
from triagekit.sources.tables import read_table

log = logging.getLogger(__name__)

SCORE_COLUMNS = ("p_uncal", "p_cal", "s_raw")
# Column each model is ranked by in the production checks.
RANKING_COLUMN = {"hgb": "s_raw", "logit": "p_cal"}
POLICIES = ("topk_strict", "topk", "cost_threshold")

EVALUATION_SCHEMA = (
    "policy string, k long, threshold double, flagged long, tp long, fp long, fn long, tn long, "
    "precision double, recall double, test_cost double, flag_none_cost double, savings double, "
    "cost_per_review double, fp_per_tp double, ap_valid double, ap_test double"
)


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def selection(preds: DataFrame, model: str, split: str, score_col: str) -> DataFrame:
    """Rows of one model and split with the chosen column as ``score``."""
    if score_col not in preds.columns:
        raise SelectionError(f"score column {score_col!r} not among {preds.columns}")
    for c in ("event_id", "event_time", "y_true"):
        if c not in preds.columns:
            raise SelectionError(f"required column {c!r} not among {preds.columns}")
    return preds.where((F.col("model") == model) & (F.col("split") == split)).select(
        "event_id", "event_time", "y_true", F.col(score_col).cast("double").alias("score")
    )


def _ratio(a: float, b: float) -> float:
    return 0.0 if b == 0 else a / b


def _decision(c: dict, cost_fp: float, cost_fn: float) -> dict:
    tp, fp, fn = c["tp"], c["fp"], c["fn"]
    cost = fp * cost_fp + fn * cost_fn
    return {
        **c,
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "cost": float(cost),
        "fp_per_tp": fp / max(tp, 1),
    }


# ---------------------------------------------------------------- strict top-k


def strict_flags(sel: DataFrame, k_frac: float) -> DataFrame:
    n = check_selection(sel, "score")
    k = budget_k(k_frac, n)
    return strict_topk_flags(sel, "score", k, n).select("event_id", "event_time", "y_true", "score", "flag")


def topk_strict(spark: SparkSession, data_dir: str, model: str = "hgb", split: str = "test",
                score_col: str = "s_raw", k_frac: float = 0.015) -> DataFrame:
    """Every selected row with flag 1 for exactly the first k by score, time, id."""
    return strict_flags(selection(predictions(spark, data_dir), model, split, score_col), k_frac)


def strict_metrics(sel: DataFrame, k_fracs: Sequence[float], cost_fp: float, cost_fn: float,
                   tie_cols: Sequence[str] = ("event_time", "event_id")) -> list[dict]:
    """Strict top-k results at several budgets from one ranked histogram."""
    n = check_selection(sel, "score")
    ks = [budget_k(f, n) for f in k_fracs]
    counts = strict_topk_counts(ranked_histogram(sel, "score", tie_cols), "score", "y_true", ks)
    out = []
    for f, c in zip(k_fracs, counts):
        d = _decision(c, cost_fp, cost_fn)
        d.update(k_frac=float(f), n=n, flagged=c["k"], flagged_frac=c["k"] / n, cost_per_review=d["cost"] / c["k"])
        out.append(d)
    return out


TOPK_STRICT_METRICS_SCHEMA = (
    "k long, threshold double, flagged long, flagged_frac double, tp long, fp long, fn long, tn long, "
    "precision double, recall double, cost double, fp_per_tp double, cost_per_review double"
)


def topk_strict_metrics(spark: SparkSession, data_dir: str, model: str = "logit", score_col: str = "p_cal",
                        k_frac: float = 0.01, cost_fp: float = 1.0, cost_fn: float = 20.0,
                        tie_cols: Sequence[str] = ("event_time", "event_id")) -> DataFrame:
    """Budget, cut score, confusion counts, cost and ratios of strict top-k on test."""
    sel = selection(predictions(spark, data_dir), model, "test", score_col)
    return rows_frame(spark, strict_metrics(sel, [k_frac], cost_fp, cost_fn, tie_cols), TOPK_STRICT_METRICS_SCHEMA)


# ---------------------------------------------------------------- with ties


def ties_metrics(sel: DataFrame, k_fracs: Sequence[float], cost_fp: float, cost_fn: float) -> list[dict]:
    """Top-k with ties: every row at or above the k-th highest score is flagged."""
    n = check_selection(sel, "score")
    ks = [budget_k(f, n) for f in k_fracs]
    positives = sel.agg(F.count_if(F.col("y_true") == 1)).first()[0]
    counts = ties_topk_counts(score_histogram(sel, "score", "y_true"), "score", ks, int(positives), n)
    return [dict(_decision(c, cost_fp, cost_fn), k_frac=float(f), n=n) for f, c in zip(k_fracs, counts)]


TOPK_WITH_TIES_SCHEMA = (
    "k long, threshold double, flagged long, tp long, fp long, fn long, tn long, "
    "precision double, recall double, cost double"
)


def topk_with_ties(spark: SparkSession, data_dir: str, model: str = "logit", score_col: str = "p_uncal",
                   k_frac: float = 0.01, cost_fp: float = 1.0, cost_fn: float = 20.0) -> DataFrame:
    sel = selection(predictions(spark, data_dir), model, "test", score_col)
    return rows_frame(spark, ties_metrics(sel, [k_frac], cost_fp, cost_fn), TOPK_WITH_TIES_SCHEMA)


# ---------------------------------------------------------------- thresholds


def valid_cost_curve(spark: SparkSession, sel_valid: DataFrame, cost_fp: float, cost_fn: float) -> DataFrame:
    n = check_selection(sel_valid, "score")
    return cost_curve(spark, sel_valid, "score", "y_true", cost_fp, cost_fn).orderBy("threshold")


def cost_curve_of(spark: SparkSession, data_dir: str, model: str = "logit", score_col: str = "p_cal",
                  cost_fp: float = 1.0, cost_fn: float = 20.0) -> DataFrame:
    """Confusion counts and cost of valid rows at -inf, 2,001 score quantiles and +inf."""
    sel = selection(predictions(spark, data_dir), model, "valid", score_col)
    return valid_cost_curve(spark, sel, cost_fp, cost_fn)


def best_cost_threshold(spark: SparkSession, data_dir: str, model: str = "logit", score_col: str = "p_cal",
                        cost_fp: float = 1.0, cost_fn: float = 20.0) -> DataFrame:
    """The cheapest row of the valid cost curve, the lowest threshold on a tie."""
    return cheapest(cost_curve_of(spark, data_dir, model, score_col, cost_fp, cost_fn))


def threshold_metrics(spark: SparkSession, sel_test: DataFrame, threshold: float, cost_fp: float, cost_fn: float) -> dict:
    """Confusion counts of flagging test score >= threshold."""
    check_selection(sel_test, "score")
    c = threshold_counts(spark, sel_test, "score", "y_true", [threshold]).first()
    d = _decision({"threshold": threshold, "tp": c["tp"], "fp": c["fp"], "fn": c["fn"], "tn": c["tn"]}, cost_fp, cost_fn)
    d["flagged"] = d["tp"] + d["fp"]
    d["flag_none_cost"] = float((d["tp"] + d["fn"]) * cost_fn)
    d["savings"] = d["flag_none_cost"] - d["cost"]
    return d


COST_THRESHOLD_POLICY_SCHEMA = (
    "threshold double, flagged long, tp long, fp long, fn long, tn long, precision double, recall double, "
    "cost double, flag_none_cost double, savings double"
)


def tuned_threshold(spark: SparkSession, sel_valid: DataFrame, cost_fp: float, cost_fn: float) -> float:
    return float(cheapest(valid_cost_curve(spark, sel_valid, cost_fp, cost_fn)).first()["threshold"])


def cost_threshold_policy(spark: SparkSession, data_dir: str, model: str = "logit", score_col: str = "p_cal",
                          cost_fp: float = 1.0, cost_fn: float = 20.0) -> DataFrame:
    """Tune the cheapest threshold on valid rows and apply it to test rows."""
    preds = predictions(spark, data_dir)
    t = tuned_threshold(spark, selection(preds, model, "valid", score_col), cost_fp, cost_fn)
    d = threshold_metrics(spark, selection(preds, model, "test", score_col), t, cost_fp, cost_fn)
    return rows_frame(spark, [d], COST_THRESHOLD_POLICY_SCHEMA)


def coarse_cost_threshold(spark: SparkSession, data_dir: str, cost_fp: float = 1.0, cost_fn: float = 20.0) -> DataFrame:
    """Cheapest of the 99 quantiles (1% .. 99%) of calibrated valid scores."""
    sel = selection(predictions(spark, data_dir), "logit", "valid", "p_cal")
    n = check_selection(sel, "score")
    grid = quantile_grid(sel, "score", 100, range(1, 100))
    curve = threshold_counts(spark, sel, "score", "y_true", grid)
    curve = curve.withColumn("cost", F.col("fp") * F.lit(float(cost_fp)) + F.col("fn") * F.lit(float(cost_fn)))
    return cheapest(curve).select("threshold", "fp", "fn", "cost")


def threshold_flags(spark: SparkSession, data_dir: str, model: str = "hgb", split: str = "test",
                    score_col: str = "s_raw", threshold: float = 0.0) -> DataFrame:
    """Selected rows with flag 1 when score >= threshold."""
    sel = selection(predictions(spark, data_dir), model, split, score_col)
    check_selection(sel, "score")
    return sel.withColumn("flag", threshold_flag(F.col("score"), threshold))


DECISION_METRICS_SCHEMA = (
    "flagged long, tp long, fp long, fn long, tn long, precision double, recall double, cost double, "
    "fp_per_tp double, cost_per_review double"
)


def decision_metrics(spark: SparkSession, data_dir: str, cost_fp: float = 1.0, cost_fn: float = 20.0,
                     **flag_args) -> DataFrame:
    """Cost, precision, recall and per-review ratios of threshold flags."""
    flags = threshold_flags(spark, data_dir, **flag_args)
    y, f = F.col("y_true"), F.col("flag")
    c = flags.agg(
        F.count_if((y == 1) & (f == 1)).alias("tp"), F.count_if((y == 0) & (f == 1)).alias("fp"),
        F.count_if((y == 1) & (f == 0)).alias("fn"), F.count_if((y == 0) & (f == 0)).alias("tn"),
    ).first().asDict()
    d = _decision(c, cost_fp, cost_fn)
    d["flagged"] = c["tp"] + c["fp"]
    d["cost_per_review"] = d["cost"] / max(d["flagged"], 1)
    return rows_frame(spark, [d], DECISION_METRICS_SCHEMA)


# ---------------------------------------------------------------- budgets


def budget_rows(spark: SparkSession, data_dir: str, family: str) -> list[tuple[int, float]]:
    """(budget_id, k_frac) of one family of the budget grid (a short fixed list)."""
    grid = read_table(spark, data_dir, "budget_grid").where(F.col("family") == family)
    rows = [(int(r["budget_id"]), float(r["k_frac"])) for r in grid.orderBy("budget_id").collect()]
    for _, f in rows:
        check_budget_fraction(f)
    return rows


BUDGET_SWEEP_SCHEMA = (
    "budget_id long, k_frac double, k long, threshold double, flagged long, flagged_frac double, tp long, "
    "fp long, fn long, tn long, precision double, recall double, cost double, fp_per_tp double, "
    "cost_per_review double"
)


def budget_sweep(spark: SparkSession, data_dir: str, model: str = "logit", score_col: str = "p_cal",
                 cost_fp: float = 1.0, cost_fn: float = 20.0) -> DataFrame:
    """Strict top-k at each sweep budget (1% to 3% in steps of 0.25%)."""
    budgets = budget_rows(spark, data_dir, "sweep")
    sel = selection(predictions(spark, data_dir), model, "test", score_col)
    rows = strict_metrics(sel, [f for _, f in budgets], cost_fp, cost_fn)
    for (bid, _), r in zip(budgets, rows):
        r["budget_id"] = bid
    return rows_frame(spark, rows, BUDGET_SWEEP_SCHEMA)


METRICS_AT_BUDGETS_SCHEMA = (
    "budget_id long, policy string, k_frac double, k long, threshold double, flagged long, cost double, "
    "precision double, recall double"
)


def metrics_at_budgets_of(sel: DataFrame, budgets: list[tuple[int, float]], cost_fp: float, cost_fn: float) -> list[dict]:
    fracs = [f for _, f in budgets]
    strict = strict_metrics(sel, fracs, cost_fp, cost_fn)
    ties = ties_metrics(sel, fracs, cost_fp, cost_fn)
    rows = []
    for (bid, _), s, t in zip(budgets, strict, ties):
        rows.append(dict(s, budget_id=bid, policy="strict"))
        rows.append(dict(t, budget_id=bid, policy="ties"))
    return rows


def metrics_at_budgets(spark: SparkSession, data_dir: str, model: str = "logit", score_col: str = "p_cal",
                       cost_fp: float = 1.0, cost_fn: float = 20.0) -> DataFrame:
    """Cost, precision and recall at the report budgets, strict and with ties."""
    budgets = budget_rows(spark, data_dir, "report")
    sel = selection(predictions(spark, data_dir), model, "test", score_col)
    return rows_frame(spark, metrics_at_budgets_of(sel, budgets, cost_fp, cost_fn), METRICS_AT_BUDGETS_SCHEMA)


def review_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = max(1, round-half-even(k_frac * n)) per model, split and budget."""
    grid = read_table(spark, data_dir, "budget_grid")
    bad = grid.where(~((F.col("k_frac") > 0) & (F.col("k_frac") <= 1)) | F.col("k_frac").isNull()).count()
    if bad:
        raise ValueError(f"{bad} budgets have k_frac outside (0, 1]")
    sizes = predictions(spark, data_dir).groupBy("model", "split").agg(F.count(F.lit(1)).alias("n"))
    # The grid is a short fixed list.
    return sizes.crossJoin(F.broadcast(grid.select("budget_id", "k_frac"))).select(
        "model", "split", "budget_id", "k_frac", "n",
        F.greatest(F.lit(1), F.bround(F.col("k_frac") * F.col("n").cast("double"), 0).cast("long")).alias("k"),
    )


# ---------------------------------------------------------------- the production policy


def confusion_counts(spark: SparkSession, data_dir: str, k_frac: float = 0.015) -> DataFrame:
    """Strict top-k counts per model, ranked by its production score column."""
    preds = predictions(spark, data_dir)
    models = sorted(r["model"] for r in preds.where(F.col("split") == "test").select("model").distinct().collect())
    rows = []
    for m in models:
        col = RANKING_COLUMN.get(m)
        if col is None:
            raise SelectionError(f"no ranking column known for model {m!r}")
        c = strict_metrics(selection(preds, m, "test", col), [k_frac], 1.0, 20.0)[0]
        rows.append({"model": m, **c})
    return rows_frame(spark, rows, "model string, tp long, fp long, fn long, tn long")


POLICY_SAVINGS_SCHEMA = (
    "n long, flagged long, flagged_frac double, positives long, test_cost double, flag_none_cost double, "
    "savings double, cost_per_review double"
)


def savings_row(sel: DataFrame, k_frac: float, cost_fp: float, cost_fn: float) -> dict:
    r = strict_metrics(sel, [k_frac], cost_fp, cost_fn)[0]
    positives = r["tp"] + r["fn"]
    flag_none = float(positives * cost_fn)
    return {
        "n": r["n"], "flagged": r["k"], "flagged_frac": r["k"] / r["n"], "positives": positives,
        "test_cost": r["cost"], "flag_none_cost": flag_none, "savings": flag_none - r["cost"],
        "cost_per_review": r["cost"] / max(r["k"], 1), "k": r["k"], "threshold": r["threshold"],
        "tp": r["tp"], "fp": r["fp"], "fn": r["fn"], "tn": r["tn"],
    }


def policy_savings(spark: SparkSession, data_dir: str, k_frac: float = 0.015,
                   cost_fp: float = 1.0, cost_fn: float = 20.0) -> DataFrame:
    """What the strict 1.5% policy on boosted test scores saves against reviewing nothing."""
    sel = selection(predictions(spark, data_dir), "hgb", "test", "s_raw")
    return rows_frame(spark, [savings_row(sel, k_frac, cost_fp, cost_fn)], POLICY_SAVINGS_SCHEMA)


# ---------------------------------------------------------------- score transforms


def default_priors(preds: DataFrame, model: str) -> tuple[float, float]:
    """(valid label rate, test label rate) of a model's rows."""
    r = preds.where(F.col("model") == model).agg(
        F.avg(F.when(F.col("split") == "valid", F.col("y_true").cast("double"))).alias("v"),
        F.avg(F.when(F.col("split") == "test", F.col("y_true").cast("double"))).alias("t"),
    ).first()
    return r["v"], r["t"]


def prior_adjusted_scores(spark: SparkSession, data_dir: str, pi_train: float | None = None,
                          pi_deploy: float | None = None, score_col: str = "p_cal") -> DataFrame:
    """Calibrated linear probabilities shifted from the training to the deployment prior."""
    if score_col == "s_raw":
        raise ValueError("raw scores are not probabilities; a prior shift of s_raw is refused")
    preds = predictions(spark, data_dir)
    dv, dt = default_priors(preds, "logit")
    pt = check_prior("pi_train", dv if pi_train is None else pi_train)
    pdp = check_prior("pi_deploy", dt if pi_deploy is None else pi_deploy)
    rows = preds.where(F.col("model") == "logit")
    return rows.select(
        "event_id", "event_time", "split", "y_true", F.col(score_col).alias("p_cal"),
        prior_adjust(F.col(score_col), pt, pdp).alias("p_adj"),
    )


def raw_score_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted raw scores as probabilities, overflow-safe."""
    rows = predictions(spark, data_dir).where(F.col("model") == "hgb")
    return rows.select("event_id", "split", "s_raw", stable_sigmoid(F.col("s_raw")).alias("p_sigmoid"))


# ---------------------------------------------------------------- one evaluation


def evaluate_selection(spark: SparkSession, sel_valid: DataFrame, sel_test: DataFrame, policy: str,
                       k_frac: float | None, cost_fp: float, cost_fn: float, with_ap: bool = True) -> dict:
    """One policy on test rows (tuned on valid rows where it needs tuning)."""
    check_selection(sel_valid, "score")
    n = check_selection(sel_test, "score")
    if policy == "topk_strict":
        r = strict_metrics(sel_test, [k_frac], cost_fp, cost_fn)[0]
        row = {**r, "flagged": r["k"]}
    elif policy == "topk":
        row = ties_metrics(sel_test, [k_frac], cost_fp, cost_fn)[0]
    elif policy == "cost_threshold":
        t = tuned_threshold(spark, sel_valid, cost_fp, cost_fn)
        row = threshold_metrics(spark, sel_test, t, cost_fp, cost_fn)
        row["k"] = None
    else:
        raise ValueError(f"unknown policy {policy!r}; expected one of {POLICIES}")
    row["n"] = n
    row["flagged"] = row["tp"] + row["fp"]
    row["test_cost"] = row["cost"]
    row["flag_none_cost"] = float((row["tp"] + row["fn"]) * cost_fn)
    row["savings"] = row["flag_none_cost"] - row["test_cost"]
    row["cost_per_review"] = row["test_cost"] / max(row["flagged"], 1)
    row["fp_per_tp"] = row["fp"] / max(row["tp"], 1)
    row["policy"] = policy
    if with_ap:
        row["ap_valid"] = _ap(sel_valid)
        row["ap_test"] = _ap(sel_test)
    return row


def _ap(sel: DataFrame) -> float | None:
    return average_precision(sel, "score", "y_true").first()["average_precision"]


def scored_pair(preds: DataFrame, model: str, score_col: str, pi_train: float | None = None,
                pi_deploy: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Valid and test selections, prior-adjusted when both priors are given
    (or when ``pi_*`` is the string ``"default"``)."""
    sv = selection(preds, model, "valid", score_col)
    st = selection(preds, model, "test", score_col)
    if pi_train is not None or pi_deploy is not None:
        if score_col == "s_raw":
            raise ValueError("raw scores are not probabilities; a prior shift of s_raw is refused")
        dv, dt = default_priors(preds, model)
        pt = check_prior("pi_train", dv if pi_train in (None, "default") else pi_train)
        pdp = check_prior("pi_deploy", dt if pi_deploy in (None, "default") else pi_deploy)
        sv = sv.withColumn("score", prior_adjust(F.col("score"), pt, pdp))
        st = st.withColumn("score", prior_adjust(F.col("score"), pt, pdp))
    return sv, st


def evaluate_predictions(spark: SparkSession, preds: DataFrame, budgets: list[tuple[int, float]], outputs: str | None,
                         model: str, score_col: str, policy: str, k_frac: float | None, cost_fp: float = 1.0,
                         cost_fn: float = 20.0, pi_train: float | None = None, pi_deploy: float | None = None) -> dict:
    """One policy on the test rows of some predictions, as a row of ``EVALUATION_SCHEMA``.

    It also writes the valid cost curve, the precision-recall and calibration
    curve data, the score distribution and the metrics at ``budgets``
    to the folder ``outputs``, unless that is None.
    """
    from triagekit.plans import quality

    sv, st = scored_pair(preds, model, score_col, pi_train, pi_deploy)
    row = evaluate_selection(spark, sv, st, policy, k_frac, cost_fp, cost_fn)
    if outputs:
        valid_cost_curve(spark, sv, cost_fp, cost_fn).write.parquet(f"{outputs}/cost_curve_valid")
        both = sv.withColumn("split", F.lit("valid")).unionByName(st.withColumn("split", F.lit("test")))
        quality.pr_points(both).write.parquet(f"{outputs}/precision_recall")
        prob = both if score_col != "s_raw" else both.withColumn("score", stable_sigmoid(F.col("score")))
        quality.calibration_of(prob).write.parquet(f"{outputs}/calibration")
        quality.distribution_of(st).write.parquet(f"{outputs}/score_distribution")
        rows_frame(spark, metrics_at_budgets_of(st, budgets, cost_fp, cost_fn), METRICS_AT_BUDGETS_SCHEMA).write.parquet(
            f"{outputs}/metrics_at_budgets"
        )
    return row


def evaluation_path(spark: SparkSession, data_dir: str, model: str, score_col: str, policy: str) -> str:
    return run_path(spark, data_dir, "evaluation", f"{model}-{score_col}-{policy}")


def evaluate_policy(spark: SparkSession, data_dir: str, model: str = "logit", score_col: str = "p_cal",
                    policy: str = "topk_strict", k_frac: float = 0.01, cost_fp: float = 1.0, cost_fn: float = 20.0,
                    pi_train: float | None = None, pi_deploy: float | None = None,
                    outputs: str | None = "workspace") -> DataFrame:
    """One policy on one model's test scores: counts, cost, savings, ranking quality.

    Curves and metrics at the report budgets are written to ``outputs`` (by default a folder of
    the workspace; None skips them).
    """
    if outputs == "workspace":
        outputs = evaluation_path(spark, data_dir, model, score_col, policy)
    budgets = budget_rows(spark, data_dir, "report") if outputs else []
    row = evaluate_predictions(spark, predictions(spark, data_dir), budgets, outputs, model, score_col, policy, k_frac,
                               cost_fp, cost_fn, pi_train, pi_deploy)
    return rows_frame(spark, [row], EVALUATION_SCHEMA)


def prior_adjusted_policy(spark: SparkSession, data_dir: str, pi_train: float | None = None,
                          pi_deploy: float | None = None, k_frac: float = 0.01) -> DataFrame:
    """Strict top 1% on calibrated linear scores shifted to the deployment prior."""
    return evaluate_policy(spark, data_dir, "logit", "p_cal", "topk_strict", k_frac, 1.0, 20.0,
                           pi_train if pi_train is not None else "default",
                           pi_deploy if pi_deploy is not None else "default")


CONFIGURED_SCHEMA = (
    "policy_id long, policy string, k long, threshold double, flagged long, tp long, fp long, fn long, tn long, "
    "precision double, recall double, test_cost double, flag_none_cost double, savings double, "
    "cost_per_review double, fp_per_tp double"
)


def run_configured_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configured review policy on the model scores, one row per policy."""
    preds = predictions(spark, data_dir)
    # The policy list is a short configuration table.
    configs = read_table(spark, data_dir, "review_policies").orderBy("policy_id").collect()
    models = {r["model"] for r in preds.select("model").distinct().collect()}
    rows = []
    for c in configs:
        if c["policy"] not in POLICIES:
            raise ValueError(f"policy {c['policy_id']}: unknown policy {c['policy']!r}")
        if c["model"] not in models:
            raise ValueError(f"policy {c['policy_id']}: unknown model {c['model']!r}")
        if c["score_col"] not in SCORE_COLUMNS:
            raise ValueError(f"policy {c['policy_id']}: unknown score column {c['score_col']!r}")
        prior = c["pi_train"] is not None and c["pi_deploy"] is not None
        sv, st = scored_pair(preds, c["model"], c["score_col"],
                             c["pi_train"] if prior else None, c["pi_deploy"] if prior else None)
        r = evaluate_selection(spark, sv, st, c["policy"], c["k_frac"], c["cost_fp"], c["cost_fn"], with_ap=False)
        r["policy_id"] = c["policy_id"]
        rows.append(r)
    return rows_frame(spark, rows, CONFIGURED_SCHEMA)


def validate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and split: rows, positives, unusable scores and labels, and a verdict."""
    preds = predictions(spark, data_dir)
    cols = set(preds.columns)
    base_ok = all(c in cols for c in ("event_id", "event_time", "y_true"))
    score = None
    for m, c in RANKING_COLUMN.items():
        expr = F.col(c) if c in cols else F.lit(None).cast("double")
        score = (F.when(F.col("model") == m, expr) if score is None else score.when(F.col("model") == m, expr))
    has_rank = None
    for m, c in RANKING_COLUMN.items():
        has_rank = (F.when(F.col("model") == m, F.lit(c in cols)) if has_rank is None
                    else has_rank.when(F.col("model") == m, F.lit(c in cols)))
    has_rank = has_rank.otherwise(F.lit(False))
    bad_score = score.isNull() | F.isnan(score)
    y = F.col("y_true") if "y_true" in cols else F.lit(None)
    bad_label = ~(y.isin(0, 1)) | y.isNull()
    out = preds.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == 1).alias("positives"),
        F.count_if(bad_score).alias("n_bad_score"),
        F.count_if(bad_label).alias("n_bad_label"),
        F.min(has_rank).alias("__rank"),
    )
    has_columns = F.lit(base_ok) & F.col("__rank")
    return out.select(
        "model", "split", "n", "positives", "n_bad_score", "n_bad_label",
        has_columns.alias("has_columns"),
        (has_columns & (F.col("n") > 0) & (F.col("n_bad_score") == 0) & (F.col("n_bad_label") == 0)).alias("ok"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states what a query returns, over views named like the input tables.


def _sel_sql(model: str, split: str, col: str) -> str:
    return (
        f"SELECT event_id, event_time, y_true, CAST({col} AS DOUBLE) AS score FROM model_scores "
        f"WHERE model = '{model}' AND split = '{split}'"
    )


_RANKED = "row_number() OVER (ORDER BY score DESC, event_time, event_id, y_true)"


def _ratio_sql(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a}) / CAST(({b}) AS DOUBLE) END"


def _strict_budget_sql(sel: str, budgets: str, cost_fp: float, cost_fn: float) -> str:
    """Strict top-k counts per budget row (budget_id, k_frac) of ``budgets``."""
    return f"""
WITH s AS ({sel}),
r AS (SELECT s.*, {_RANKED} AS rk FROM s),
kk AS (SELECT b.budget_id, b.k_frac, nn.n, CAST(greatest(1, round_even(b.k_frac * nn.n, 0)) AS BIGINT) AS k
       FROM ({budgets}) b, (SELECT count(*) AS n FROM s) nn),
f AS (SELECT kk.*, r.*, CASE WHEN r.rk <= kk.k THEN 1 ELSE 0 END AS flag FROM kk, r),
c AS (SELECT budget_id, max(k_frac) AS k_frac, max(k) AS k, max(n) AS n, max(CASE WHEN rk = k THEN score END) AS threshold,
             CAST(sum(CASE WHEN y_true = 1 AND flag = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
             CAST(sum(CASE WHEN y_true = 0 AND flag = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
             CAST(sum(CASE WHEN y_true = 1 AND flag = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
             CAST(sum(CASE WHEN y_true = 0 AND flag = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn
      FROM f GROUP BY budget_id)
SELECT budget_id, k_frac, k, threshold, k AS flagged, k / CAST(n AS DOUBLE) AS flagged_frac, tp, fp, fn, tn,
       {_ratio_sql('tp', 'tp + fp')} AS precision, {_ratio_sql('tp', 'tp + fn')} AS recall,
       fp * {float(cost_fp)} + fn * {float(cost_fn)} AS cost,
       fp / CAST(greatest(tp, 1) AS DOUBLE) AS fp_per_tp,
       (fp * {float(cost_fp)} + fn * {float(cost_fn)}) / k AS cost_per_review
FROM c
"""


def _ties_budget_sql(sel: str, budgets: str, cost_fp: float, cost_fn: float) -> str:
    return f"""
WITH s AS ({sel}),
r AS (SELECT s.*, row_number() OVER (ORDER BY score DESC) AS rk FROM s),
kk AS (SELECT b.budget_id, b.k_frac, nn.n, CAST(greatest(1, round_even(b.k_frac * nn.n, 0)) AS BIGINT) AS k
       FROM ({budgets}) b, (SELECT count(*) AS n FROM s) nn),
th AS (SELECT kk.*, r.score AS threshold FROM kk JOIN r ON r.rk = kk.k),
c AS (SELECT th.budget_id, max(th.k_frac) AS k_frac, max(th.k) AS k, max(th.threshold) AS threshold,
             CAST(sum(CASE WHEN s.score >= th.threshold THEN 1 ELSE 0 END) AS BIGINT) AS flagged,
             CAST(sum(CASE WHEN s.y_true = 1 AND s.score >= th.threshold THEN 1 ELSE 0 END) AS BIGINT) AS tp,
             CAST(sum(CASE WHEN s.y_true = 0 AND s.score >= th.threshold THEN 1 ELSE 0 END) AS BIGINT) AS fp,
             CAST(sum(CASE WHEN s.y_true = 1 AND s.score < th.threshold THEN 1 ELSE 0 END) AS BIGINT) AS fn,
             CAST(sum(CASE WHEN s.y_true = 0 AND s.score < th.threshold THEN 1 ELSE 0 END) AS BIGINT) AS tn
      FROM th, s GROUP BY th.budget_id)
SELECT budget_id, k_frac, k, threshold, flagged, tp, fp, fn, tn,
       {_ratio_sql('tp', 'tp + fp')} AS precision, {_ratio_sql('tp', 'tp + fn')} AS recall,
       fp * {float(cost_fp)} + fn * {float(cost_fn)} AS cost
FROM c
"""


def _one_budget(k_frac: float) -> str:
    return f"SELECT 0 AS budget_id, CAST({float(k_frac)} AS DOUBLE) AS k_frac"


def _quantile_thresholds_sql(sel: str, m: int, first: int, last: int) -> str:
    """Distinct interpolated quantiles i/m (i = first .. last) of the scores."""
    return f"""
SELECT DISTINCT CASE WHEN g.r = 0 THEN lo.score ELSE lo.score + (hi.score - lo.score) * g.r / {float(m)} END AS threshold
FROM (SELECT i, (i * (n - 1)) // {m} AS j, (i * (n - 1)) % {m} AS r
      FROM (SELECT range AS i FROM range({first}, {last + 1})) ii, (SELECT count(*) AS n FROM ({sel}) x) nn) g
JOIN (SELECT score, row_number() OVER (ORDER BY score) - 1 AS j FROM ({sel}) x) lo ON lo.j = g.j
LEFT JOIN (SELECT score, row_number() OVER (ORDER BY score) - 1 AS j FROM ({sel}) x) hi ON hi.j = g.j + 1
"""


def _threshold_counts_sql(sel: str, thresholds: str, cost_fp: float, cost_fn: float) -> str:
    return f"""
SELECT t.threshold,
       CAST(sum(CASE WHEN s.y_true = 1 AND s.score >= t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS tp,
       CAST(sum(CASE WHEN s.y_true = 0 AND s.score >= t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS fp,
       CAST(sum(CASE WHEN s.y_true = 1 AND NOT s.score >= t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS fn,
       CAST(sum(CASE WHEN s.y_true = 0 AND NOT s.score >= t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS tn,
       sum(CASE WHEN s.y_true = 0 AND s.score >= t.threshold THEN 1 ELSE 0 END) * {float(cost_fp)}
         + sum(CASE WHEN s.y_true = 1 AND NOT s.score >= t.threshold THEN 1 ELSE 0 END) * {float(cost_fn)} AS cost
FROM ({thresholds}) t, ({sel}) s
GROUP BY t.threshold
"""


def _cost_curve_sql(sel: str, cost_fp: float = 1.0, cost_fn: float = 20.0) -> str:
    grid = (
        f"SELECT threshold FROM ({_quantile_thresholds_sql(sel, 2000, 0, 2000)}) q "
        "UNION SELECT CAST('-inf' AS DOUBLE) UNION SELECT CAST('inf' AS DOUBLE)"
    )
    return _threshold_counts_sql(sel, grid, cost_fp, cost_fn)


_VALID_PCAL = _sel_sql("logit", "valid", "p_cal")
_TEST_PCAL = _sel_sql("logit", "test", "p_cal")

TOPK_STRICT_SQL = f"""
WITH s AS ({_sel_sql('hgb', 'test', 's_raw')}),
kk AS (SELECT CAST(greatest(1, round_even(0.015 * count(*), 0)) AS BIGINT) AS k FROM s),
r AS (SELECT s.*, {_RANKED} AS rk FROM s)
SELECT event_id, event_time, y_true, score, CAST(CASE WHEN rk <= k THEN 1 ELSE 0 END AS INTEGER) AS flag FROM r, kk
"""

TOPK_STRICT_METRICS_SQL = f"""
SELECT k, threshold, flagged, flagged_frac, tp, fp, fn, tn, precision, recall, cost, fp_per_tp, cost_per_review
FROM ({_strict_budget_sql(_TEST_PCAL, _one_budget(0.01), 1.0, 20.0)}) x
"""

TOPK_WITH_TIES_SQL = f"""
SELECT k, threshold, flagged, tp, fp, fn, tn, precision, recall, cost
FROM ({_ties_budget_sql(_sel_sql('logit', 'test', 'p_uncal'), _one_budget(0.01), 1.0, 20.0)}) x
"""

BUDGET_SWEEP_SQL = f"""
SELECT budget_id, k_frac, k, threshold, flagged, flagged_frac, tp, fp, fn, tn, precision, recall, cost,
       fp_per_tp, cost_per_review
FROM ({_strict_budget_sql(_TEST_PCAL, "SELECT budget_id, k_frac FROM budget_grid WHERE family = 'sweep'", 1.0, 20.0)}) x
"""

METRICS_AT_BUDGETS_SQL = f"""
SELECT budget_id, 'strict' AS policy, k_frac, k, threshold, flagged, cost, precision, recall
FROM ({_strict_budget_sql(_TEST_PCAL, "SELECT budget_id, k_frac FROM budget_grid WHERE family = 'report'", 1.0, 20.0)}) a
UNION ALL
SELECT budget_id, 'ties' AS policy, k_frac, k, threshold, flagged, cost, precision, recall
FROM ({_ties_budget_sql(_TEST_PCAL, "SELECT budget_id, k_frac FROM budget_grid WHERE family = 'report'", 1.0, 20.0)}) b
"""

COST_CURVE_SQL = _cost_curve_sql(_VALID_PCAL)

BEST_COST_THRESHOLD_SQL = f"""
SELECT * FROM ({COST_CURVE_SQL}) c ORDER BY cost, threshold LIMIT 1
"""

COST_THRESHOLD_POLICY_SQL = f"""
WITH b AS ({BEST_COST_THRESHOLD_SQL}),
c AS ({_threshold_counts_sql(_TEST_PCAL, "SELECT threshold FROM b", 1.0, 20.0)})
SELECT threshold, tp + fp AS flagged, tp, fp, fn, tn,
       {_ratio_sql('tp', 'tp + fp')} AS precision, {_ratio_sql('tp', 'tp + fn')} AS recall, cost,
       CAST((tp + fn) * 20.0 AS DOUBLE) AS flag_none_cost, (tp + fn) * 20.0 - cost AS savings
FROM c
"""

COARSE_COST_THRESHOLD_SQL = f"""
SELECT threshold, fp, fn, cost
FROM ({_threshold_counts_sql(_VALID_PCAL, _quantile_thresholds_sql(_VALID_PCAL, 100, 1, 99), 1.0, 20.0)}) c
ORDER BY cost, threshold LIMIT 1
"""

THRESHOLD_FLAGS_SQL = f"""
SELECT event_id, event_time, y_true, score, CAST(CASE WHEN score >= 0.0 THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM ({_sel_sql('hgb', 'test', 's_raw')}) s
"""

DECISION_METRICS_SQL = f"""
WITH c AS ({_threshold_counts_sql(_sel_sql('hgb', 'test', 's_raw'), 'SELECT 0.0 AS threshold', 1.0, 20.0)})
SELECT tp + fp AS flagged, tp, fp, fn, tn, {_ratio_sql('tp', 'tp + fp')} AS precision,
       {_ratio_sql('tp', 'tp + fn')} AS recall, cost, fp / CAST(greatest(tp, 1) AS DOUBLE) AS fp_per_tp,
       cost / greatest(tp + fp, 1) AS cost_per_review
FROM c
"""

REVIEW_BUDGET_SQL = """
SELECT s.model, s.split, b.budget_id, b.k_frac, s.n,
       CAST(greatest(1, round_even(b.k_frac * s.n, 0)) AS BIGINT) AS k
FROM (SELECT model, split, count(*) AS n FROM model_scores GROUP BY model, split) s, budget_grid b
"""

CONFUSION_COUNTS_SQL = f"""
SELECT 'hgb' AS model, tp, fp, fn, tn
FROM ({_strict_budget_sql(_sel_sql('hgb', 'test', 's_raw'), _one_budget(0.015), 1.0, 20.0)}) a
UNION ALL
SELECT 'logit' AS model, tp, fp, fn, tn
FROM ({_strict_budget_sql(_TEST_PCAL, _one_budget(0.015), 1.0, 20.0)}) b
"""

POLICY_SAVINGS_SQL = f"""
SELECT n, k AS flagged, flagged_frac, tp + fn AS positives, cost AS test_cost,
       CAST((tp + fn) * 20.0 AS DOUBLE) AS flag_none_cost, (tp + fn) * 20.0 - cost AS savings,
       cost / greatest(k, 1) AS cost_per_review
FROM (SELECT *, CAST(tp + fp + fn + tn AS BIGINT) AS n
      FROM ({_strict_budget_sql(_sel_sql('hgb', 'test', 's_raw'), _one_budget(0.015), 1.0, 20.0)}) x) y
"""

PRIOR_ADJUSTED_SCORES_SQL = """
WITH pr AS (SELECT avg(CASE WHEN split = 'valid' THEN CAST(y_true AS DOUBLE) END) AS pt,
                   avg(CASE WHEN split = 'test' THEN CAST(y_true AS DOUBLE) END) AS pd
            FROM model_scores WHERE model = 'logit'),
c AS (SELECT m.*, least(greatest(m.p_cal, 1e-12), 1 - 1e-12) AS p, pr.pt, pr.pd FROM model_scores m, pr WHERE m.model = 'logit'),
o AS (SELECT *, p / (1 - p) * (pd / (1 - pd)) / (pt / (1 - pt)) AS odds FROM c)
SELECT event_id, event_time, split, y_true, p_cal, odds / (1 + odds) AS p_adj FROM o
"""

RAW_SCORE_SIGMOID_SQL = """
SELECT event_id, split, s_raw,
       CASE WHEN s_raw >= 0 THEN 1.0 / (1.0 + exp(-s_raw)) WHEN s_raw < 0 THEN exp(s_raw) / (1.0 + exp(s_raw)) END AS p_sigmoid
FROM model_scores WHERE model = 'hgb'
"""

VALIDATE_PREDICTIONS_SQL = """
SELECT model, split, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE y_true = 1) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE (CASE WHEN model = 'hgb' THEN s_raw WHEN model = 'logit' THEN p_cal END) IS NULL
                                OR isnan(CASE WHEN model = 'hgb' THEN s_raw WHEN model = 'logit' THEN p_cal END)) AS BIGINT) AS n_bad_score,
       CAST(count(*) FILTER (WHERE y_true IS NULL OR y_true NOT IN (0, 1)) AS BIGINT) AS n_bad_label,
       bool_and(model IN ('hgb', 'logit')) AS has_columns,
       bool_and(model IN ('hgb', 'logit')) AND count(*) > 0
         AND count(*) FILTER (WHERE (CASE WHEN model = 'hgb' THEN s_raw WHEN model = 'logit' THEN p_cal END) IS NULL
                                OR isnan(CASE WHEN model = 'hgb' THEN s_raw WHEN model = 'logit' THEN p_cal END)) = 0
         AND count(*) FILTER (WHERE y_true IS NULL OR y_true NOT IN (0, 1)) = 0 AS ok
FROM model_scores GROUP BY model, split
"""


def _evaluation_sql(sel_valid: str, sel_test: str, k_frac: float) -> str:
    from triagekit.plans.quality import _ap_sql

    ap_long = (
        f"SELECT 'm' AS model, 'valid' AS split, 's' AS score_col, score, y_true FROM ({sel_valid}) v "
        f"UNION ALL SELECT 'm', 'test', 's', score, y_true FROM ({sel_test}) t"
    )
    return f"""
WITH m AS ({_strict_budget_sql(sel_test, _one_budget(k_frac), 1.0, 20.0)}),
ap AS ({_ap_sql(ap_long)})
SELECT 'topk_strict' AS policy, k, threshold, flagged, tp, fp, fn, tn, precision, recall, cost AS test_cost,
       CAST((tp + fn) * 20.0 AS DOUBLE) AS flag_none_cost, (tp + fn) * 20.0 - cost AS savings,
       cost / greatest(flagged, 1) AS cost_per_review, fp_per_tp,
       (SELECT average_precision FROM ap WHERE split = 'valid') AS ap_valid,
       (SELECT average_precision FROM ap WHERE split = 'test') AS ap_test
FROM m
"""


EVALUATE_POLICY_SQL = _evaluation_sql(_VALID_PCAL, _TEST_PCAL, 0.01)


def _prior_sel(split: str) -> str:
    return f"""
SELECT event_id, event_time, y_true, odds / (1 + odds) AS score
FROM (SELECT m.*, least(greatest(m.p_cal, 1e-12), 1 - 1e-12) AS p,
             (SELECT avg(CASE WHEN split = 'valid' THEN CAST(y_true AS DOUBLE) END) FROM model_scores WHERE model = 'logit') AS pt,
             (SELECT avg(CASE WHEN split = 'test' THEN CAST(y_true AS DOUBLE) END) FROM model_scores WHERE model = 'logit') AS pd
      FROM model_scores m WHERE m.model = 'logit' AND m.split = '{split}') c,
     LATERAL (SELECT c.p / (1 - c.p) * (c.pd / (1 - c.pd)) / (c.pt / (1 - c.pt)) AS odds) o
"""


PRIOR_ADJUSTED_POLICY_SQL = _evaluation_sql(_prior_sel("valid"), _prior_sel("test"), 0.01)

# Every configured policy at once: scores picked per policy, prior-shifted where
# both priors are set, then strict, tied or tuned-threshold flags on test rows.
RUN_CONFIGURED_POLICIES_SQL = """
WITH base AS (
  SELECT p.policy_id, p.policy, p.k_frac, p.cost_fp, p.cost_fn, p.pi_train, p.pi_deploy,
         m.split, m.event_id, m.event_time, m.y_true,
         CASE p.score_col WHEN 'p_uncal' THEN m.p_uncal WHEN 'p_cal' THEN m.p_cal WHEN 's_raw' THEN m.s_raw END AS s0
  FROM review_policies p JOIN model_scores m ON m.model = p.model),
sc AS (SELECT *, least(greatest(s0, 1e-12), 1 - 1e-12) AS pc FROM base),
x AS (SELECT *, CASE WHEN pi_train IS NOT NULL AND pi_deploy IS NOT NULL
                     THEN (pc / (1 - pc) * (pi_deploy / (1 - pi_deploy)) / (pi_train / (1 - pi_train)))
                          / (1 + pc / (1 - pc) * (pi_deploy / (1 - pi_deploy)) / (pi_train / (1 - pi_train)))
                     ELSE s0 END AS score
      FROM sc),
t AS (SELECT * FROM x WHERE split = 'test'),
nk AS (SELECT policy_id, count(*) AS n, CAST(greatest(1, round_even(max(k_frac) * count(*), 0)) AS BIGINT) AS k
       FROM t GROUP BY policy_id),
r AS (SELECT t.*, nk.k,
             row_number() OVER (PARTITION BY t.policy_id ORDER BY score DESC, event_time, event_id, y_true) AS rk
      FROM t JOIN nk USING (policy_id)),
kth AS (SELECT policy_id, score AS kscore FROM r WHERE rk = k),
v AS (SELECT policy_id, score, y_true, cost_fp, cost_fn FROM x WHERE split = 'valid' AND policy = 'cost_threshold'),
vo AS (SELECT policy_id, score, row_number() OVER (PARTITION BY policy_id ORDER BY score) - 1 AS j,
              count(*) OVER (PARTITION BY policy_id) AS nv FROM v),
g AS (SELECT a.policy_id, (b.i * (a.nv - 1)) // 2000 AS j, (b.i * (a.nv - 1)) % 2000 AS rr
      FROM (SELECT DISTINCT policy_id, nv FROM vo) a, (SELECT range AS i FROM range(0, 2001)) b),
q AS (SELECT g.policy_id,
             CASE WHEN g.rr = 0 THEN lo.score ELSE lo.score + (hi.score - lo.score) * g.rr / 2000.0 END AS threshold
      FROM g JOIN vo lo ON lo.policy_id = g.policy_id AND lo.j = g.j
      LEFT JOIN vo hi ON hi.policy_id = g.policy_id AND hi.j = g.j + 1),
th AS (SELECT DISTINCT policy_id, threshold FROM q
       UNION SELECT DISTINCT policy_id, CAST('-inf' AS DOUBLE) FROM v
       UNION SELECT DISTINCT policy_id, CAST('inf' AS DOUBLE) FROM v),
cc AS (SELECT th.policy_id, th.threshold,
              sum(CASE WHEN v.y_true = 0 AND v.score >= th.threshold THEN 1 ELSE 0 END) * max(v.cost_fp)
              + sum(CASE WHEN v.y_true = 1 AND NOT v.score >= th.threshold THEN 1 ELSE 0 END) * max(v.cost_fn) AS cost
       FROM th JOIN v ON v.policy_id = th.policy_id GROUP BY th.policy_id, th.threshold),
best AS (SELECT DISTINCT ON (policy_id) policy_id, threshold AS best_threshold FROM cc ORDER BY policy_id, cost, threshold),
f AS (SELECT r.policy_id, r.policy, r.y_true, r.cost_fp, r.cost_fn, r.k,
             CASE r.policy WHEN 'topk_strict' THEN CASE WHEN r.rk <= r.k THEN 1 ELSE 0 END
                           WHEN 'topk' THEN CASE WHEN r.score >= kth.kscore THEN 1 ELSE 0 END
                           ELSE CASE WHEN r.score >= best.best_threshold THEN 1 ELSE 0 END END AS flag,
             CASE WHEN r.policy = 'cost_threshold' THEN best.best_threshold ELSE kth.kscore END AS threshold
      FROM r LEFT JOIN kth USING (policy_id) LEFT JOIN best USING (policy_id)),
c AS (SELECT policy_id, max(policy) AS policy, max(k) AS k, max(threshold) AS threshold,
             max(cost_fp) AS cfp, max(cost_fn) AS cfn,
             CAST(sum(flag) AS BIGINT) AS flagged,
             CAST(sum(CASE WHEN y_true = 1 AND flag = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
             CAST(sum(CASE WHEN y_true = 0 AND flag = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
             CAST(sum(CASE WHEN y_true = 1 AND flag = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
             CAST(sum(CASE WHEN y_true = 0 AND flag = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn
      FROM f GROUP BY policy_id)
SELECT policy_id, policy, CASE WHEN policy = 'cost_threshold' THEN NULL ELSE k END AS k, threshold, flagged,
       tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / CAST(tp + fp AS DOUBLE) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / CAST(tp + fn AS DOUBLE) END AS recall,
       fp * cfp + fn * cfn AS test_cost, (tp + fn) * cfn AS flag_none_cost,
       (tp + fn) * cfn - (fp * cfp + fn * cfn) AS savings,
       (fp * cfp + fn * cfn) / greatest(flagged, 1) AS cost_per_review,
       fp / CAST(greatest(tp, 1) AS DOUBLE) AS fp_per_tp
FROM c
"""
