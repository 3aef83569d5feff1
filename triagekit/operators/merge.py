"""One row per transfer from all its deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions.calendar import time_micros

SAME_TRANSFER = (
    "event_id", "step", "event_type", "amount", "entity_orig", "entity_dest",
    "oldbalance_orig", "newbalance_orig", "oldbalance_dest", "newbalance_dest",
)
_SPAN = 2**32


def _latest_int(value: Column, arrival: Column) -> Column:
    """Aggregate: the non-NULL int that arrived last, the larger one of equally late ones.

    Arrival and value are packed in one decimal, which a hash aggregate can update in
    place; a struct would make Spark sort all rows.
    """
    packed = F.max(time_micros(arrival).cast("decimal(20,0)") * _SPAN + value + _SPAN // 2)
    return (F.pmod(packed, F.lit(_SPAN).cast("decimal(20,0)")) - _SPAN // 2).cast("int")


def current_events(deliveries: DataFrame) -> DataFrame:
    """Merge canonical events with a column ``arrival`` into one row per transfer.

    Deliveries are one transfer when id and source fields are all equal, NULL being equal to
    NULL.  Each flag keeps its latest known value.  Rows are combined before they are shuffled, so
    many deliveries of one transfer stay cheap.
    """
    merged = deliveries.groupBy(*SAME_TRANSFER).agg(
        _latest_int(F.col("label"), F.col("arrival")).alias("label"),
        _latest_int(F.col("is_flagged_fraud"), F.col("arrival")).alias("is_flagged_fraud"),
        F.count("*").alias("deliveries"), F.max("arrival").alias("last_arrival"), F.max("event_time").alias("event_time"),
    )
    return merged.select(*SAME_TRANSFER, "label", "is_flagged_fraud", "event_time", "deliveries", "last_arrival")
