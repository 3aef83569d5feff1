"""Score expressions: logistic transform, prior shift, stand-in score, budgets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [PROB_EPS, 1 - PROB_EPS] before a prior shift.
PROB_EPS = 1e-12


def stable_sigmoid(x: Column) -> Column:
    """1 / (1 + exp(-x)) without overflow for large scores of either sign."""
    pos = F.lit(1.0) / (F.lit(1.0) + F.exp(-x))
    ex = F.exp(x)
    neg = ex / (F.lit(1.0) + ex)
    return F.when(x >= 0, pos).when(x < 0, neg)


def logit(p: Column) -> Column:
    """Log-odds ln(p / (1 - p))."""
    return F.log(p / (F.lit(1.0) - p))


def prior_adjust(p: Column, pi_train: float | Column, pi_deploy: float | Column) -> Column:
    """Label-shift correction: multiply the odds of p by odds(deploy) / odds(train).

    NULL and NaN stay as they are, so that later checks still see them.
    """
    pt = pi_train if isinstance(pi_train, Column) else F.lit(float(pi_train))
    pd_ = pi_deploy if isinstance(pi_deploy, Column) else F.lit(float(pi_deploy))
    clipped = F.least(F.greatest(p, F.lit(PROB_EPS)), F.lit(1.0 - PROB_EPS))
    odds = clipped / (F.lit(1.0) - clipped) * (pd_ / (F.lit(1.0) - pd_)) / (pt / (F.lit(1.0) - pt))
    return F.when(p.isNull() | F.isnan(p), p).otherwise(odds / (F.lit(1.0) + odds))


def formula_score(amount: Column, event_type: Column) -> Column:
    """Stand-in raw score: floor(amount / 10) / 4 - 6, plus 2 for TRANSFER and
    CASH_OUT (exact type text).  Exact in binary and heavily tied."""
    base = F.floor(amount / F.lit(10.0)).cast("double") / F.lit(4.0) - F.lit(6.0)
    bonus = F.when(event_type.isin("TRANSFER", "CASH_OUT"), F.lit(2.0)).otherwise(F.lit(0.0))
    return base + bonus


def review_budget(k_frac: Column, n: Column) -> Column:
    """k = max(1, round(k_frac * n)), product in doubles, rounded half to even."""
    return F.greatest(F.lit(1), F.bround(k_frac.cast("double") * n.cast("double"), 0).cast("long")).cast("long")


def check_budget_fraction(k_frac: float) -> float:
    if k_frac is None or not (0.0 < float(k_frac) <= 1.0):
        raise ValueError(f"k_frac must be in (0, 1], got {k_frac!r}")
    return float(k_frac)


def check_prior(name: str, value: float) -> float:
    if value is None or not (0.0 < float(value) < 1.0):
        raise ValueError(f"{name} must be strictly between 0 and 1, got {value!r}")
    return float(value)
