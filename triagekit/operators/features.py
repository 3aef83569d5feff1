"""The 28-column feature table, one row per canonical event.

Only pre-transaction fields feed a feature: post-transaction balances and the
legacy rule flag are withheld, and raw entities, type and balances are dropped
from the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.functions.calendar import day_index, hour_of_day, micros_to_time
from triagekit.functions.transforms import amount_over_balance, log_amount, non_positive_flag, type_indicators
from triagekit.operators.lookback import TIME_US, add_lookback_features, with_row_keys

# Identifier, time and label columns that lead the table.
ID_COLUMNS = ("event_id", "event_time", "step", "label")

# Model inputs, in table order.
FEATURE_COLUMNS = (
    "amount",
    "hour_of_day",
    "day_index",
    "amount_log",
    "is_cash_in",
    "is_cash_out",
    "is_payment",
    "is_transfer",
    "is_debit",
    "orig_amt_over_oldbal",
    "dest_amt_over_oldbal",
    "orig_oldbal_is_zero",
    "dest_oldbal_is_zero",
    "orig_cnt_1h",
    "orig_cnt_6h",
    "orig_cnt_24h",
    "orig_amt_sum_24h",
    "orig_time_since_last_s",
    "dest_cnt_1h",
    "dest_cnt_6h",
    "dest_cnt_24h",
    "dest_amt_sum_24h",
    "dest_time_since_last_s",
    "pair_cnt_24h",
)

MODEL_TABLE_COLUMNS = (*ID_COLUMNS, *FEATURE_COLUMNS)

# Columns that never enter the model, whatever else the table holds.
NON_FEATURE_COLUMNS = ("event_id", "event_time", "label", "step", "event_type", "entity_orig", "entity_dest")


def row_features(events: DataFrame) -> DataFrame:
    """Features that need only the row itself."""
    step = F.col("step")
    return events.select(
        "*",
        hour_of_day(step).alias("hour_of_day"),
        day_index(step).alias("day_index"),
        log_amount(F.col("amount")).alias("amount_log"),
        *type_indicators(F.col("event_type")),
        amount_over_balance(F.col("amount"), F.col("oldbalance_orig")).alias("orig_amt_over_oldbal"),
        amount_over_balance(F.col("amount"), F.col("oldbalance_dest")).alias("dest_amt_over_oldbal"),
        non_positive_flag(F.col("oldbalance_orig")).alias("orig_oldbal_is_zero"),
        non_positive_flag(F.col("oldbalance_dest")).alias("dest_oldbal_is_zero"),
    )


def model_table(events: DataFrame) -> DataFrame:
    """Feature table from canonical events (repeats kept, nothing filtered)."""
    base = events.select(
        "event_id", "event_time", "step", "label", "amount", "event_type",
        "entity_orig", "entity_dest", "oldbalance_orig", "oldbalance_dest",
    )
    # What follows from other columns is added last, so that it need not travel with the rows.
    rows = add_lookback_features(with_row_keys(base).drop("event_time"))
    return row_features(rows.withColumn("event_time", micros_to_time(F.col(TIME_US)))).select(*MODEL_TABLE_COLUMNS)


def feature_columns(columns: list[str]) -> list[str]:
    """Model inputs of a table: every column not in :data:`NON_FEATURE_COLUMNS`, in order."""
    cols = [c for c in columns if c not in NON_FEATURE_COLUMNS]
    if not cols:
        raise ValueError(f"no feature columns left among {columns}")
    return cols
