"""Look-back features per payer, receiver and payer-receiver pair.

For a row at time t, the look-back of h hours for a key is the rows with the same
key value (NULL keys form one group) and time in [t - h hours, t): the far edge
counts, rows at t (the row itself and its peers) never do.  A row with NULL time
sees the rows of its key with NULL time, itself included.

Hot keys are the hard part: one receiver can take a large share of all rows, and
a window partitioned by the raw key would put all of them in one task.  So rows
are first aggregated to one row per (key, time) with counts and amount sums;
partial aggregation spreads a hot key over all map tasks.  Windows then run over those aggregates, whose size per key
is bounded by the number of distinct event times, and the results are joined
back to the rows on (key, time).  Because frames exclude peers, this is exact.

Time since the previous row orders a key's rows by time and event id; only the
first row of each (key, time) group sees a real gap, later peers get 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions.calendar import time_micros

HOUR_US = 3_600_000_000
# Amounts are summed in this decimal type and reported as doubles.
SUM_TYPE = "decimal(38,12)"
ROW_ID = "__rid"
TIME_US = "__us"
# Stands for a missing time in keys: further from every real time than any look-back reaches.
NO_TIME = -(1 << 62)
_ORIG, _DEST, _AT = "__orig", "__dest", "__at"


def with_row_keys(events: DataFrame) -> DataFrame:
    """Add the microsecond clock."""
    return events.withColumn(TIME_US, time_micros(F.col("event_time")))


def key_time_aggregates(rows: DataFrame, keys: Sequence[str], with_sum: bool, time: str = TIME_US) -> DataFrame:
    """One row per (key, time): row count and amount sum."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if with_sum:
        # Decimal sums are exact, so totals do not depend on partitioning or order.
        aggs.append(F.sum(F.col("amount").cast(SUM_TYPE)).alias("s"))
    return rows.groupBy(*keys, time).agg(*aggs)


def lookback_columns(
    agg: DataFrame,
    keys: Sequence[str],
    prefix: str,
    count_hours: Sequence[int] = (),
    sum_hours: Sequence[int] = (),
    with_gap: bool = False,
) -> DataFrame:
    """Window results over (key, time) aggregates: ``keys``, the time and the look-back columns."""
    at = F.col(_AT)
    is_null_time = at == NO_TIME
    by_time = Window.partitionBy(*keys).orderBy(at)
    found = []
    for h in count_hours:
        total = F.coalesce(F.sum("n").over(by_time.rangeBetween(-h * HOUR_US, -1)), F.lit(0))
        found.append(F.when(is_null_time, F.col("n")).otherwise(total).cast("long").alias(f"{prefix}_cnt_{h}h"))
    for h in sum_hours:
        total = F.when(is_null_time, F.col("s")).otherwise(F.sum("s").over(by_time.rangeBetween(-h * HOUR_US, -1)))
        found.append(F.coalesce(total.cast("double"), F.lit(0.0)).alias(f"{prefix}_amt_sum_{h}h"))
    if with_gap:
        prev = F.nullif(F.lag(at).over(by_time), F.lit(NO_TIME))
        gap = F.when(is_null_time | prev.isNull(), F.lit(-1.0)).otherwise((at - prev).cast("double") / F.lit(1e6))
        found.append(gap.alias(f"{prefix}_first_gap"))
    return agg.select(*keys, _AT, *found)


def _with_gaps(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """The gap column: of the rows with one key and time, the first has the real gap and the others 0."""
    order = [F.col(c) for c in ("event_id", "label", ROW_ID) if c in rows.columns]
    if "orig_time_since_last_s" in rows.columns:
        # Of equal rows, the one with the payer's real gap has the receiver's too.
        order.append(F.col("orig_time_since_last_s") == 0)
    place = F.row_number().over(Window.partitionBy(key, _AT).orderBy(*order))
    gap = F.when((place == 1) | (F.col(_AT) == NO_TIME), F.col(f"{prefix}_first_gap")).otherwise(F.lit(0.0))
    return rows.withColumn(f"{prefix}_time_since_last_s", gap).drop(f"{prefix}_first_gap")


def add_lookback_features(
    rows: DataFrame,
    origin: bool = True,
    destination: bool = True,
    pair: bool = True,
    counts: Sequence[int] = (1, 6, 24),
    sums: Sequence[int] = (24,),
    gaps: bool = True,
) -> DataFrame:
    """Add the look-back columns to rows prepared by :func:`with_row_keys`.

    Columns: ``orig_cnt_{h}h``, ``orig_amt_sum_24h``, ``orig_time_since_last_s``,
    the same with ``dest``, and ``pair_cnt_24h``.
    """
    # Rows travel with keys that are never NULL, in place of the columns these are made from: a join
    # and a window on them then share one shuffle.  Aggregates are made from the rows for each
    # key, which moves less than rolling them up from a common finer table.
    sides = {_ORIG: "entity_orig", _DEST: "entity_dest"}
    keyed = rows.withColumns({
        _AT: F.coalesce(F.col(TIME_US), F.lit(NO_TIME)),
        **{key: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for key, c in sides.items() if c in rows.columns},
    }).drop(TIME_US, *sides.values())

    out = keyed
    if pair:
        both = [_ORIG, _DEST]
        out = out.join(lookback_columns(key_time_aggregates(keyed, both, False, _AT), both, "pair", (24,)), [*both, _AT])
    for used, key, prefix in ((origin, _ORIG, "orig"), (destination, _DEST, "dest")):
        if used:
            agg = key_time_aggregates(keyed, [key], bool(sums), _AT)
            out = out.join(lookback_columns(agg, [key], prefix, counts, sums, gaps), [key, _AT])
            if gaps:
                out = _with_gaps(out, key, prefix)
    restored = {c: F.when(F.col(key) != "", F.expr(f"substring({key}, 2)")) for key, c in sides.items() if c in rows.columns}
    return out.withColumns({TIME_US: F.nullif(F.col(_AT), F.lit(NO_TIME)), **restored}).drop(*sides, _AT)


def leakage_audit(rows: DataFrame, hours: int = 24) -> DataFrame:
    """Audit the payer look-back: rows whose latest look-back time is not
    before their own, and rows where including the frame's end leaves a
    non-zero count unchanged.  Computed on (payer, time) aggregates."""
    a = key_time_aggregates(rows, ["entity_orig"], False)
    us = F.col(TIME_US)
    excl = Window.partitionBy("entity_orig").orderBy(us).rangeBetween(-hours * HOUR_US, -1)
    incl = Window.partitionBy("entity_orig").orderBy(us).rangeBetween(-hours * HOUR_US, 0)
    audited = a.select(
        "n",
        us.alias("t"),
        F.when(us.isNull(), F.lit(None).cast("long")).otherwise(F.max(us).over(excl)).alias("last"),
        F.when(us.isNull(), F.col("n")).otherwise(F.coalesce(F.sum("n").over(excl), F.lit(0))).alias("c_excl"),
        F.when(us.isNull(), F.col("n")).otherwise(F.coalesce(F.sum("n").over(incl), F.lit(0))).alias("c_incl"),
    )
    bad_ts = F.col("last").isNotNull() & (F.col("last") >= F.col("t"))
    bad_wb = (F.col("c_incl") > 0) & (F.col("c_incl") == F.col("c_excl"))
    return audited.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum(F.when(bad_ts, F.col("n")).otherwise(0)), F.lit(0)).cast("long").alias("bad_rows_timestamp"),
        F.coalesce(F.sum(F.when(bad_wb, F.col("n")).otherwise(0)), F.lit(0)).cast("long").alias("bad_rows_window_boundary"),
    )
