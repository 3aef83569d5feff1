"""Content-based sampling: a reproducible share of rows for development runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def sample_key(df: DataFrame, seed: int) -> F.Column:
    """A number in [0, 1) that depends only on the row's values and the seed."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(f"`{c}`") for c in df.columns])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def seeded_sample(df: DataFrame, fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """Keep rows whose key is below ``fraction``.

    Equal rows are kept or dropped together, the result does not depend on
    partitioning or input order, and a smaller fraction keeps a subset of what a
    larger one keeps.  ``fraction`` must be in (0, 1]; 1 keeps every row.
    """
    if fraction is None or not (0.0 < float(fraction) <= 1.0):
        raise ValueError(f"sample fraction must be in (0, 1], got {fraction!r}")
    if float(fraction) == 1.0:
        return df
    return df.where(sample_key(df, seed) < F.lit(float(fraction)))
