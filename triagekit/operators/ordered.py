"""Exact order statistics without a single-task sort.

Three building blocks carry every ranking, curve and quantile in the library:

``cumulative``
    Running sums over rows in a global order (optionally per group).  Inputs are
    histograms, so each (group, order key) appears once.  The rows are
    range-partitioned, materialised, summed per range partition, and each range
    adds the totals of the ranges before it.

``exact_quantiles``
    Interpolated quantiles ``x_j + (x_(j+1) - x_j) * r / m`` at positions
    ``a * (n - 1) / m``, found from cumulative counts with integer arithmetic:
    each histogram row emits only the quantile indices that fall on it.

``expand_counts``
    Turns a counted row back into its copies, numbered 0 .. c - 1, in two steps
    so that a group of copies holding a large share of all rows is spread over
    many tasks instead of being produced by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.session import cut_lineage

# Copies produced per task when expanding counted rows.
EXPAND_CHUNK = 100_000


def idiv(a: Column, b: Column) -> Column:
    """Floor division of longs, exact (the dividend is made a multiple first)."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return left.crossJoin(right)
    cond = None
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"__r_{k}" for k in keys])


def cumulative(
    df: DataFrame,
    order: Sequence[Column],
    sums: dict[str, Column],
    partition: Sequence[str] = (),
    totals: bool = False,
) -> DataFrame:
    """Add inclusive running sums ``cum_<name>`` of each expression in ``sums``,
    and with ``totals`` the group totals ``tot_<name>``.

    ``(partition, order)`` must identify rows uniquely (histogram input).  The
    session's shuffle partitions set the number of ranges.
    """
    partition = list(partition)
    named = df
    for name, expr in sums.items():
        named = named.withColumn(f"__v_{name}", expr)
    # Stored once: choosing the range bounds and filling the ranges both read these rows.
    named = cut_lineage(named)
    ranged = named.repartitionByRange(*[F.col(p) for p in partition], *order)
    ranged = cut_lineage(ranged.withColumn("__part", F.spark_partition_id()))
    part_totals = ranged.groupBy("__part", *partition).agg(*[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in sums])
    w_off = Window.partitionBy(*partition).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*partition)
    offsets = part_totals.select(
        "__part",
        *partition,
        *[F.coalesce(F.sum(f"__t_{n}").over(w_off), F.lit(0)).alias(f"__o_{n}") for n in sums],
        *([F.sum(f"__t_{n}").over(w_all).alias(f"tot_{n}") for n in sums] if totals else []),
    )
    joined = _null_safe_join(ranged, offsets, ["__part", *partition])
    w = (
        Window.partitionBy("__part", *partition)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = joined
    for name in sums:
        out = out.withColumn(f"cum_{name}", F.col(f"__o_{name}") + F.sum(f"__v_{name}").over(w))
    return out.drop("__part", *[f"__v_{n}" for n in sums], *[f"__o_{n}" for n in sums])


def expand_counts(df: DataFrame, count_col: str, index_col: str = "copy_index") -> DataFrame:
    """One output row per copy: ``index_col`` runs over 0 .. count - 1."""
    chunk = F.lit(EXPAND_CHUNK).cast("long")
    c = F.col(count_col).cast("long")
    n_chunks = idiv(c + chunk - 1, chunk)
    staged = df.withColumn(
        "__chunk",
        F.explode(F.when(n_chunks > 0, F.sequence(F.lit(0).cast("long"), n_chunks - 1)).otherwise(F.array().cast("array<long>"))),
    )
    lo = F.col("__chunk") * chunk
    hi = F.least(lo + chunk, c) - 1
    return staged.withColumn(index_col, F.explode(F.sequence(lo, hi))).drop("__chunk")


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    m: int,
    numerators: Sequence[int] | None = None,
    group: Sequence[str] = (),
    integral: bool = False,
) -> DataFrame:
    """Quantiles a/m of ``value_col`` per group, for a in ``numerators``
    (default 0 .. m).  Rows with a NULL value are ignored.

    Returns ``group..., q_index, value``; ``q_index`` is the numerator a.  With
    ``integral`` the values are longs and the interpolation is done in integer
    arithmetic (exact when ``(x_(j+1) - x_j) * r`` is a multiple of m).
    """
    group = list(group)
    hist = df.where(F.col(value_col).isNotNull()).groupBy(*group, value_col).agg(F.count(F.lit(1)).alias("__n"))
    cum = cumulative(
        hist, [F.col(value_col).asc()], {"n": F.col("__n")}, group, totals=True
    )
    mm = F.lit(int(m)).cast("long")
    before = (F.col("cum_n") - F.col("__n")).cast("long")
    end = F.col("cum_n").cast("long")
    span = (F.col("tot_n") - 1).cast("long")

    def covering(first: Column, last: Column) -> Column:
        # Indices a with floor(a * span / m) in [first, last].
        lo = F.when(span == 0, F.lit(0).cast("long")).otherwise(
            idiv(F.greatest(first, F.lit(0)) * mm + span - 1, span)
        )
        hi = F.when(span == 0, mm).otherwise(idiv((last + 1) * mm - 1, span))
        hi = F.least(hi, mm)
        keep = (last >= first) & (lo <= hi)
        return F.when(keep & (span > 0), F.sequence(lo, hi)).when(
            keep & (span == 0) & (first <= 0) & (last >= 0), F.sequence(F.lit(0).cast("long"), mm)
        ).otherwise(F.array().cast("array<long>"))

    # Each histogram row is x_j for the indices whose position falls on it, and
    # x_(j+1) for those whose position falls just before it.
    roles = F.concat(
        F.transform(covering(before, end - 1), lambda a: F.struct(a.alias("q"), F.lit(0).alias("role"))),
        F.transform(covering(before - 1, end - 2), lambda a: F.struct(a.alias("q"), F.lit(1).alias("role"))),
    )
    hits = cum.select(*group, F.explode(roles).alias("__hit"), F.col(value_col).alias("__x"), F.col("tot_n"))
    pairs = hits.groupBy(*group, F.col("__hit.q").alias("q_index")).agg(
        F.max(F.when(F.col("__hit.role") == 0, F.col("__x"))).alias("__lo"),
        F.max(F.when(F.col("__hit.role") == 1, F.col("__x"))).alias("__hi"),
        F.max("tot_n").alias("__total"),
    )
    pairs = pairs.where(F.col("__lo").isNotNull())
    pos = F.col("q_index") * (F.col("__total") - 1)
    r = F.pmod(pos, mm)
    if integral:
        value = F.when(r == 0, F.col("__lo")).otherwise(
            F.col("__lo") + idiv((F.col("__hi") - F.col("__lo")) * r, mm)
        )
    else:
        value = F.when(r == 0, F.col("__lo").cast("double")).otherwise(
            F.col("__lo") + (F.col("__hi") - F.col("__lo")) * r.cast("double") / F.lit(float(m))
        )
    out = pairs.select(*group, F.col("q_index").cast("int").alias("q_index"), value.alias("value"))
    if numerators is not None:
        out = out.where(F.col("q_index").isin([int(a) for a in numerators]))
    return out
