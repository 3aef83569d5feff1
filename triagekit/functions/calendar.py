"""Calendar columns derived from the hourly ``step`` clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The clock starts at 2020-01-01 00:00:00 (no time zone); step counts hours from it.
CLOCK_ANCHOR = "2020-01-01 00:00:00"


def step_to_time(step: Column) -> Column:
    """Anchor plus ``step`` hours, as a timestamp without zone (NULL stays NULL)."""
    anchor = F.lit(CLOCK_ANCHOR).cast("timestamp_ntz")
    return F.timestamp_add("HOUR", step, anchor)


def hour_of_day(step: Column) -> Column:
    return (step % 24).cast("int")


def day_index(step: Column) -> Column:
    """``step / 24`` rounded to the nearest integer, half to even (36 -> 2, 60 -> 2)."""
    return F.bround(step / F.lit(24.0), 0).cast("int")


def time_micros(ts: Column) -> Column:
    """Microseconds since the clock anchor: a long that orders like the timestamp.

    Range frames over it can mix hour and microsecond offsets, which interval
    frames cannot.
    """
    anchor = F.lit(CLOCK_ANCHOR).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", anchor, ts)


def micros_to_time(us: Column) -> Column:
    anchor = F.lit(CLOCK_ANCHOR).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", us, anchor)
