"""Review policies over a scored selection: strict top-k, top-k with ties and
threshold flags.

Strict top-k ranks by score descending, then the tie columns ascending (event
time, then event id by byte order), and flags exactly k rows.  It is computed
from a histogram of whole rows in rank order: each distinct row gets the number
of rows ranked before it, and its copies take the positions after that.  Copies
of one row are interchangeable, so this is exact without numbering rows in a
single task.  Every remaining column takes part in the order after the tie
columns, so a cut never has to choose between rows that differ in any column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions.scores import check_budget_fraction
from triagekit.operators.ordered import cumulative, expand_counts

DEFAULT_TIES = ("event_time", "event_id")
FLOOR_ACCURACY = 10_000


class SelectionError(ValueError):
    """The rows to rank are unusable: none at all, or a NULL or NaN score."""


def check_selection(sel: DataFrame, score_col: str, label_col: str | None = "y_true") -> int:
    """Row count of the selection; an error for no rows or a NULL/NaN score."""
    missing = [c for c in (score_col, label_col) if c and c not in sel.columns]
    if missing:
        raise SelectionError(f"missing columns {missing}; columns found: {sel.columns}")
    bad = F.col(score_col).isNull() | F.isnan(F.col(score_col))
    row = sel.agg(F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("bad")).first()
    if row["n"] == 0:
        raise SelectionError("the selection has no rows")
    if row["bad"]:
        raise SelectionError(f"{row['bad']} rows have a NULL or NaN {score_col}")
    return int(row["n"])


def budget_k(k_frac: float, n: int) -> int:
    """k = max(1, round(k_frac * n)), rounding half to even in double precision."""
    return max(1, round(check_budget_fraction(k_frac) * n))


def ranked_histogram(
    sel: DataFrame,
    score_col: str,
    tie_cols: Sequence[str] = DEFAULT_TIES,
) -> DataFrame:
    """Distinct rows of ``sel`` with ``copies`` and ``before`` (rows ranked ahead)."""
    tie_cols = [c for c in tie_cols if c != score_col]
    rest = [c for c in sel.columns if c != score_col and c not in tie_cols]
    keys = [score_col, *tie_cols, *rest]
    hist = sel.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    order = [F.col(score_col).desc(), *[F.col(c).asc() for c in tie_cols], *[F.col(c).asc_nulls_first() for c in rest]]
    cum = cumulative(hist, order, {"rows": F.col("copies")})
    return cum.withColumn("before", F.col("cum_rows") - F.col("copies")).drop("cum_rows")


def head_floor(sel: DataFrame, score_col: str, k: int, n: int) -> float | None:
    """A score that at least ``k`` of the ``n`` rows reach and few others; None if that is nearly all rows.

    It comes from an approximate quantile a little below the cut and is then checked, so that
    exact ranking can leave out all rows under it.
    """
    share = k / n + 2 / FLOOR_ACCURACY
    if share > 0.5:
        return None
    floor = sel.agg(F.percentile_approx(score_col, 1 - share, FLOOR_ACCURACY)).first()[0]
    return floor if sel.where(F.col(score_col) >= floor).count() >= k else None


def strict_topk_flags(sel: DataFrame, score_col: str, k: int, n: int, tie_cols: Sequence[str] = DEFAULT_TIES) -> DataFrame:
    """Every selected row with ``flag``: 1 for the first k in order.  Only rows near the top are ranked."""
    floor = head_floor(sel, score_col, k, n)
    if floor is None:
        return strict_topk_rows(sel, score_col, k, tie_cols).drop("rank")
    high = F.col(score_col) >= floor
    return strict_topk_rows(sel.where(high), score_col, k, tie_cols).drop("rank").union(sel.where(~high).withColumn("flag", F.lit(0)))


def strict_topk_rows(
    sel: DataFrame,
    score_col: str,
    k: int,
    tie_cols: Sequence[str] = DEFAULT_TIES,
) -> DataFrame:
    """Every selected row with ``rank`` (1 = first in order) and ``flag``."""
    hist = ranked_histogram(sel, score_col, tie_cols)
    rows = expand_counts(hist, "copies", "__copy")
    rank = (F.col("before") + F.col("__copy") + 1).cast("long")
    out = rows.withColumn("rank", rank).withColumn("flag", (rank <= F.lit(int(k))).cast("int"))
    return out.drop("copies", "before", "__copy").select(*sel.columns, "rank", "flag")


def strict_topk_head(
    sel: DataFrame,
    score_col: str,
    k: int,
    tie_cols: Sequence[str] = DEFAULT_TIES,
) -> DataFrame:
    """Only the first k rows in rank order, with ``rank`` 1 .. k.

    Distinct rows ranked entirely after the cut are dropped before their copies
    are expanded, so only about k rows are produced.
    """
    floor = head_floor(sel, score_col, k, sel.count())
    near = sel if floor is None else sel.where(F.col(score_col) >= floor)
    hist = ranked_histogram(near, score_col, tie_cols).where(F.col("before") < F.lit(int(k)))
    rows = expand_counts(hist, "copies", "__copy")
    rank = (F.col("before") + F.col("__copy") + 1).cast("long")
    return rows.withColumn("rank", rank).where(F.col("rank") <= F.lit(int(k))).select(*sel.columns, "rank")


def _flagged_copies(k: int) -> Column:
    return F.least(F.greatest(F.lit(int(k)) - F.col("before"), F.lit(0)), F.col("copies"))


def strict_topk_counts(hist: DataFrame, score_col: str, label_col: str, ks: Sequence[int]) -> list[dict]:
    """Threshold and confusion counts of strict top-k for each k, in one pass."""
    y = F.col(label_col)
    aggs = []
    for i, k in enumerate(ks):
        f = _flagged_copies(k)
        at_cut = (F.col("before") < k) & (F.col("before") + F.col("copies") >= k)
        aggs += [
            F.max(F.when(at_cut, F.col(score_col))).alias(f"thr_{i}"),
            F.coalesce(F.sum(F.when(y == 1, f)), F.lit(0)).alias(f"tp_{i}"),
            F.coalesce(F.sum(F.when(y == 0, f)), F.lit(0)).alias(f"fp_{i}"),
            F.coalesce(F.sum(F.when(y == 1, F.col("copies") - f)), F.lit(0)).alias(f"fn_{i}"),
            F.coalesce(F.sum(F.when(y == 0, F.col("copies") - f)), F.lit(0)).alias(f"tn_{i}"),
        ]
    row = hist.agg(*aggs).first()
    return [
        {
            "k": int(k),
            "threshold": row[f"thr_{i}"],
            "tp": int(row[f"tp_{i}"]),
            "fp": int(row[f"fp_{i}"]),
            "fn": int(row[f"fn_{i}"]),
            "tn": int(row[f"tn_{i}"]),
        }
        for i, k in enumerate(ks)
    ]


def score_histogram(sel: DataFrame, score_col: str, label_col: str, group: Sequence[str] = ()) -> DataFrame:
    """Per distinct score (and group): rows and positives, with cumulative sums
    from the highest score down (``cum_n``, ``cum_pos``)."""
    hist = sel.groupBy(*group, score_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)), F.lit(0)).alias("pos"),
    )
    return cumulative(hist, [F.col(score_col).desc()], {"n": F.col("n"), "pos": F.col("pos")}, group)


def ties_topk_counts(score_hist: DataFrame, score_col: str, ks: Sequence[int], total_pos: int, n: int) -> list[dict]:
    """Top-k with ties: threshold = the k-th highest score counting repeats;
    every row at or above it is flagged."""
    aggs = []
    for i, k in enumerate(ks):
        at_cut = (F.col("cum_n") - F.col("n") < k) & (F.col("cum_n") >= k)
        aggs += [
            F.max(F.when(at_cut, F.col(score_col))).alias(f"thr_{i}"),
            F.max(F.when(at_cut, F.col("cum_n"))).alias(f"fl_{i}"),
            F.max(F.when(at_cut, F.col("cum_pos"))).alias(f"tp_{i}"),
        ]
    row = score_hist.agg(*aggs).first()
    out = []
    for i, k in enumerate(ks):
        flagged, tp = int(row[f"fl_{i}"]), int(row[f"tp_{i}"])
        fp = flagged - tp
        fn = total_pos - tp
        out.append({"k": int(k), "threshold": row[f"thr_{i}"], "flagged": flagged, "tp": tp, "fp": fp, "fn": fn, "tn": n - flagged - fn})
    return out


def threshold_flag(score: Column, threshold: float) -> Column:
    """1 when score >= threshold (equality flags), else 0."""
    return (score >= F.lit(float(threshold))).cast("int")


def confusion_from_flags(df: DataFrame, label_col: str, flag_col: str) -> DataFrame:
    """tp, fp, fn, tn as longs; all four present even when a class is absent."""
    y, f = F.col(label_col), F.col(flag_col)
    return df.agg(
        F.count_if((y == 1) & (f == 1)).alias("tp"),
        F.count_if((y == 0) & (f == 1)).alias("fp"),
        F.count_if((y == 1) & (f == 0)).alias("fn"),
        F.count_if((y == 0) & (f == 0)).alias("tn"),
    )
