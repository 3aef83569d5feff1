"""Row-level feature expressions over canonical events.

All of them are plain column expressions, so they stay inside whole-stage
code generation.  Domain errors give NULL, never an error or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types with an indicator column, matched exactly (case and spaces matter).
TYPE_INDICATORS = (
    ("is_cash_in", "CASH_IN"),
    ("is_cash_out", "CASH_OUT"),
    ("is_payment", "PAYMENT"),
    ("is_transfer", "TRANSFER"),
    ("is_debit", "DEBIT"),
)


def log_amount(amount: Column) -> Column:
    """ln(amount + 1); NULL when amount is NULL or amount + 1 <= 0."""
    shifted = amount + F.lit(1.0)
    return F.when(shifted > 0, F.log(shifted))


def type_indicator(event_type: Column, value: str) -> Column:
    """1 when the type equals ``value`` exactly, else 0 (NULL gives 0)."""
    return F.when(event_type == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def type_indicators(event_type: Column) -> list[Column]:
    return [type_indicator(event_type, v).alias(name) for name, v in TYPE_INDICATORS]


def amount_over_balance(amount: Column, old_balance: Column) -> Column:
    """amount / (old balance + 1); NULL when an operand is NULL or the divisor is 0."""
    return F.try_divide(amount, old_balance + F.lit(1.0))


def non_positive_flag(old_balance: Column) -> Column:
    """1 when the old balance is <= 0 (negatives included), else 0; NULL gives 0."""
    return F.when(old_balance <= 0, F.lit(1)).otherwise(F.lit(0))
