"""Two-sample distances between groups of rows, for many columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.operators.ordered import cumulative


def two_sample_distance(df: DataFrame, columns: Sequence[str], in_first: Column, in_second: Column) -> DataFrame:
    """One row per column: ``feature, null_first, null_second, ks``.

    ``ks`` is the largest difference between the two groups' shares of non-NULL values up
    to some value (the Kolmogorov-Smirnov distance), NULL if a group has no value.  The shares of
    NULLs are NULL for a group without rows.  All columns share one histogram, combined before it is
    shuffled, and one pass of running sums.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    rows = df.select(in_first.cast("int").alias("first"), in_second.cast("int").alias("second"), F.inline(entries))
    hist = rows.groupBy("feature", "value").agg(F.sum("first").alias("first"), F.sum("second").alias("second"))
    known = cumulative(hist.where("value is not null"), [F.col("value")], {"first": F.col("first"), "second": F.col("second")}, ["feature"], totals=True)
    gap = F.abs(F.col("cum_first") / F.nullif("tot_first", F.lit(0)) - F.col("cum_second") / F.nullif("tot_second", F.lit(0)))
    distance = known.groupBy("feature").agg(F.max(gap).alias("ks"))
    nulls = hist.groupBy("feature").agg(*[
        (F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(g))), F.lit(0)) / F.nullif(F.sum(g), F.lit(0))).alias(f"null_{g}") for g in ("first", "second")
    ])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(nulls, "feature", "left").join(distance, "feature", "left").select("feature", "null_first", "null_second", "ks")
