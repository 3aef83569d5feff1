"""Transfer feeds: header resolution, raw layer and the canonical event table.

A feed is any table of transfer records whose headers spell the eleven source
fields in one of several accepted ways.  Headers are matched without regard to
case; for each field the first alias in the list that matches wins.  The
canonical event table has one row per input row: nothing is filtered or
deduplicated, and a value that cannot be cast stops the job (ANSI casts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.functions.calendar import step_to_time
from triagekit.functions.fingerprint import FINGERPRINT_FIELDS, event_fingerprint

# Accepted headers per canonical field, in matching order (first match wins).
FIELD_ALIASES: dict[str, tuple[str, ...]] = {
    "step": ("step",),
    "type": ("type",),
    "amount": ("amount",),
    "name_orig": ("nameOrig", "name_orig"),
    "oldbalance_orig": ("oldbalanceOrg", "oldbalanceOrig", "oldbalance_org", "oldbalance_orig"),
    "newbalance_orig": ("newbalanceOrig", "newbalance_org", "newbalance_orig"),
    "name_dest": ("nameDest", "name_dest"),
    "oldbalance_dest": ("oldbalanceDest", "oldbalance_dest"),
    "newbalance_dest": ("newbalanceDest", "newbalance_dest"),
    "is_fraud": ("isFraud", "is_fraud"),
    "is_flagged_fraud": ("isFlaggedFraud", "is_flagged_fraud"),
}

EVENT_COLUMNS = (
    "event_id",
    "step",
    "event_type",
    "amount",
    "entity_orig",
    "entity_dest",
    "oldbalance_orig",
    "newbalance_orig",
    "oldbalance_dest",
    "newbalance_dest",
    "label",
    "is_flagged_fraud",
    "event_time",
)

EVENT_SCHEMA = (
    "event_id string, step int, event_type string, amount double, entity_orig string, "
    "entity_dest string, oldbalance_orig double, newbalance_orig double, oldbalance_dest double, "
    "newbalance_dest double, label int, is_flagged_fraud int, event_time timestamp_ntz"
)


class HeaderError(ValueError):
    """A canonical field matched none of the feed's headers."""


def resolve_headers(columns: list[str]) -> dict[str, str]:
    """Map each canonical field to the feed header that spells it."""
    by_lower: dict[str, str] = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    mapping: dict[str, str] = {}
    for field, aliases in FIELD_ALIASES.items():
        for alias in aliases:
            if alias.lower() in by_lower:
                mapping[field] = by_lower[alias.lower()]
                break
        else:
            raise HeaderError(
                f"no header matches field {field!r} (accepted: {list(aliases)}); headers found: {list(columns)}"
            )
    return mapping


def header_table(spark: SparkSession, feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per feed and field: the header that was matched."""
    rows = []
    for table_name, df in feeds.items():
        for field, source in resolve_headers(df.columns).items():
            rows.append((table_name, field, source))
    return spark.createDataFrame(rows, "table_name string, field string, source_column string")


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a landing feed.  CSV is read with a header and inferred types; the
    delimiter is an option because it is not sniffed."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def record_fingerprint(raw: DataFrame) -> Column:
    """The event id of a feed's records.  Values take the canonical column types
    first, so a record has one id whatever types its feed came in."""
    m = resolve_headers(raw.columns)
    types = {f: T.DoubleType() for f in FINGERPRINT_FIELDS} | {"step": T.IntegerType()}
    types |= {f: T.StringType() for f in ("type", "name_orig", "name_dest")}
    return event_fingerprint([(F.col(f"`{m[f]}`").cast(types[f]), types[f]) for f in FINGERPRINT_FIELDS])


def canonical_events(raw: DataFrame, *kept: Column | str) -> DataFrame:
    """The 13-column canonical event table, one row per raw row, and any other columns to keep."""
    src = {field: F.col(f"`{header}`") for field, header in resolve_headers(raw.columns).items()}
    step = src["step"].cast("int")
    return raw.select(
        record_fingerprint(raw).alias("event_id"),
        step.alias("step"),
        src["type"].cast("string").alias("event_type"),
        src["amount"].cast("double").alias("amount"),
        src["name_orig"].cast("string").alias("entity_orig"),
        src["name_dest"].cast("string").alias("entity_dest"),
        src["oldbalance_orig"].cast("double").alias("oldbalance_orig"),
        src["newbalance_orig"].cast("double").alias("newbalance_orig"),
        src["oldbalance_dest"].cast("double").alias("oldbalance_dest"),
        src["newbalance_dest"].cast("double").alias("newbalance_dest"),
        src["is_fraud"].cast("int").alias("label"),
        src["is_flagged_fraud"].cast("int").alias("is_flagged_fraud"),
        step_to_time(step).alias("event_time"),
        *kept,
    )
