"""Ingest jobs: raw layer, canonical events, and per-event derived columns.

Each job takes a data folder holding the input tables and, where it writes, a
workspace path derived from the session (see :mod:`triagekit.session`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.calendar import day_index, hour_of_day, step_to_time
from triagekit.functions.transforms import amount_over_balance, log_amount, non_positive_flag, type_indicators
from triagekit.operators.merge import current_events
from triagekit.operators.profiles import first_events, null_counts, table_profile, top_values
from triagekit.operators.sampling import seeded_sample
from triagekit.session import run_path
from triagekit.sources.feeds import canonical_events, header_table, read_feed, record_fingerprint, resolve_headers
from triagekit.sources.tables import feed_events, read_table, table_path, write_layer
from triagekit.sources.text_files import file_records, text_events, typed_columns

log = logging.getLogger(__name__)

# Canonical events of the transfer feed, in DuckDB SQL over a view named transfers.
CANONICAL_EVENTS_SQL = """
SELECT md5(concat_ws('|', CAST(step AS VARCHAR), type, CAST(amount AS VARCHAR), nameOrig, nameDest,
                      CAST(oldbalanceOrg AS VARCHAR), CAST(newbalanceOrig AS VARCHAR),
                      CAST(oldbalanceDest AS VARCHAR), CAST(newbalanceDest AS VARCHAR))) AS event_id,
       CAST(step AS INTEGER) AS step, type AS event_type, amount,
       nameOrig AS entity_orig, nameDest AS entity_dest,
       oldbalanceOrg AS oldbalance_orig, newbalanceOrig AS newbalance_orig,
       oldbalanceDest AS oldbalance_dest, newbalanceDest AS newbalance_dest,
       CAST(isFraud AS INTEGER) AS label, CAST(isFlaggedFraud AS INTEGER) AS is_flagged_fraud,
       TIMESTAMP '2020-01-01 00:00:00' + to_hours(CAST(step AS BIGINT)) AS event_time
FROM transfers
"""

INGEST_TRANSFERS_SQL = CANONICAL_EVENTS_SQL

INGEST_LEGACY_TRANSFERS_SQL = """
SELECT md5(concat_ws('|', CAST(step AS VARCHAR), type, CAST(amount AS VARCHAR), name_orig, name_dest,
                      CAST(oldbalance_org AS VARCHAR), CAST(newbalance_org AS VARCHAR),
                      CAST(oldbalance_dest AS VARCHAR), CAST(newbalance_dest AS VARCHAR))) AS event_id,
       CAST(step AS INTEGER) AS step, type AS event_type, amount,
       name_orig AS entity_orig, name_dest AS entity_dest,
       oldbalance_org AS oldbalance_orig, newbalance_org AS newbalance_orig,
       oldbalance_dest, newbalance_dest,
       CAST(is_fraud AS INTEGER) AS label, CAST(is_flagged_fraud AS INTEGER) AS is_flagged_fraud,
       TIMESTAMP '2020-01-01 00:00:00' + to_hours(CAST(step AS BIGINT)) AS event_time
FROM transfers_legacy
"""

EVENT_FINGERPRINT_SQL = """
SELECT md5(concat_ws('|', CAST(step AS VARCHAR), type, CAST(amount AS VARCHAR), nameOrig, nameDest,
                      CAST(oldbalanceOrg AS VARCHAR), CAST(newbalanceOrig AS VARCHAR),
                      CAST(oldbalanceDest AS VARCHAR), CAST(newbalanceDest AS VARCHAR))) AS event_id,
       step, type, amount, nameOrig, nameDest, isFraud, source_file
FROM transfers
"""

TABLE_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n, avg(CAST(label AS DOUBLE)) AS label_rate,
       min(event_time) AS min_time, max(event_time) AS max_time,
       CAST(count(*) FILTER (WHERE event_time IS NULL) AS BIGINT) AS n_null_time
FROM ({CANONICAL_EVENTS_SQL}) ev
"""

TOP_EVENT_TYPES_SQL = f"""
SELECT event_type, CAST(count(*) AS BIGINT) AS n
FROM ({CANONICAL_EVENTS_SQL}) ev
GROUP BY event_type
ORDER BY n DESC, event_type NULLS FIRST
LIMIT 10
"""

FIRST_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_time ASC NULLS LAST, event_id) AS INTEGER) AS rank, *
FROM ({CANONICAL_EVENTS_SQL}) ev
ORDER BY event_time ASC NULLS LAST, event_id
LIMIT 5
"""

EVENT_CALENDAR_SQL = f"""
SELECT event_id, step, event_time, CAST(step % 24 AS INTEGER) AS hour_of_day,
       CAST(round_even(step / 24.0, 0) AS INTEGER) AS day_index
FROM ({CANONICAL_EVENTS_SQL}) ev
"""

LOG_AMOUNT_SQL = f"""
SELECT event_id, amount, CASE WHEN amount + 1.0 > 0 THEN ln(amount + 1.0) END AS amount_log
FROM ({CANONICAL_EVENTS_SQL}) ev
"""

TYPE_INDICATORS_SQL = f"""
SELECT event_id, event_type,
       CASE WHEN event_type = 'CASH_IN' THEN 1 ELSE 0 END AS is_cash_in,
       CASE WHEN event_type = 'CASH_OUT' THEN 1 ELSE 0 END AS is_cash_out,
       CASE WHEN event_type = 'PAYMENT' THEN 1 ELSE 0 END AS is_payment,
       CASE WHEN event_type = 'TRANSFER' THEN 1 ELSE 0 END AS is_transfer,
       CASE WHEN event_type = 'DEBIT' THEN 1 ELSE 0 END AS is_debit
FROM ({CANONICAL_EVENTS_SQL}) ev
"""

BALANCE_RATIOS_SQL = f"""
SELECT event_id, amount, oldbalance_orig, oldbalance_dest,
       CASE WHEN oldbalance_orig + 1.0 <> 0 THEN amount / (oldbalance_orig + 1.0) END AS orig_amt_over_oldbal,
       CASE WHEN oldbalance_dest + 1.0 <> 0 THEN amount / (oldbalance_dest + 1.0) END AS dest_amt_over_oldbal
FROM ({CANONICAL_EVENTS_SQL}) ev
"""

ZERO_BALANCE_FLAGS_SQL = f"""
SELECT event_id, oldbalance_orig, oldbalance_dest,
       CASE WHEN oldbalance_orig <= 0 THEN 1 ELSE 0 END AS orig_oldbal_is_zero,
       CASE WHEN oldbalance_dest <= 0 THEN 1 ELSE 0 END AS dest_oldbal_is_zero
FROM ({CANONICAL_EVENTS_SQL}) ev
"""

# Records of the text files, in DuckDB SQL; a trailing comma ends each field.
_TEXT_RECORDS_SQL = """
SELECT landed_at, list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1), lambda x: nullif(trim(x, '"'), '')) AS f
FROM (SELECT landed_at, unnest(string_split(content, chr(10))[2:]) AS line FROM landing_files) lines
WHERE line <> ''
"""

_TEXT_FEED_SQL = f"""
SELECT CAST(f[1] AS INTEGER) AS step, f[2] AS type, CAST(f[3] AS DOUBLE) AS amount, f[4] AS nameOrig,
       CAST(f[5] AS DOUBLE) AS oldbalanceOrg, CAST(f[6] AS DOUBLE) AS newbalanceOrig, f[7] AS nameDest,
       CAST(f[8] AS DOUBLE) AS oldbalanceDest, CAST(f[9] AS DOUBLE) AS newbalanceDest,
       CAST(f[10] AS INTEGER) AS isFraud, CAST(f[11] AS INTEGER) AS isFlaggedFraud, landed_at
FROM ({_TEXT_RECORDS_SQL}) records
"""

INGEST_TEXT_FILES_SQL = CANONICAL_EVENTS_SQL.replace("FROM transfers", f"FROM ({_TEXT_FEED_SQL}) feed")

_DELIVERIES_SQL = " UNION ALL ".join(
    sql.replace("SELECT md5", f"SELECT {arrival} AS arrival, md5", 1)
    for sql, arrival in ((CANONICAL_EVENTS_SQL, "loaded_at"), (INGEST_LEGACY_TRANSFERS_SQL, "loaded_at"), (INGEST_TEXT_FILES_SQL, "landed_at"))
)

CURRENT_EVENTS_SQL = f"""
SELECT event_id, step, event_type, amount, entity_orig, entity_dest, oldbalance_orig, newbalance_orig,
       oldbalance_dest, newbalance_dest,
       (max({{'at': arrival, 'v': label}}) FILTER (WHERE label IS NOT NULL)).v AS label,
       (max({{'at': arrival, 'v': is_flagged_fraud}}) FILTER (WHERE is_flagged_fraud IS NOT NULL)).v AS is_flagged_fraud,
       any_value(event_time) AS event_time, CAST(count(*) AS BIGINT) AS deliveries, max(arrival) AS last_arrival
FROM ({_DELIVERIES_SQL}) d
GROUP BY event_id, step, event_type, amount, entity_orig, entity_dest, oldbalance_orig, newbalance_orig,
         oldbalance_dest, newbalance_dest
"""

RESOLVE_HEADERS_SQL = """
WITH aliases(field, alias, pos) AS (VALUES
  ('step', 'step', 1), ('type', 'type', 1), ('amount', 'amount', 1),
  ('name_orig', 'nameOrig', 1), ('name_orig', 'name_orig', 2),
  ('oldbalance_orig', 'oldbalanceOrg', 1), ('oldbalance_orig', 'oldbalanceOrig', 2),
  ('oldbalance_orig', 'oldbalance_org', 3), ('oldbalance_orig', 'oldbalance_orig', 4),
  ('newbalance_orig', 'newbalanceOrig', 1), ('newbalance_orig', 'newbalance_org', 2), ('newbalance_orig', 'newbalance_orig', 3),
  ('name_dest', 'nameDest', 1), ('name_dest', 'name_dest', 2),
  ('oldbalance_dest', 'oldbalanceDest', 1), ('oldbalance_dest', 'oldbalance_dest', 2),
  ('newbalance_dest', 'newbalanceDest', 1), ('newbalance_dest', 'newbalance_dest', 2),
  ('is_fraud', 'isFraud', 1), ('is_fraud', 'is_fraud', 2),
  ('is_flagged_fraud', 'isFlaggedFraud', 1), ('is_flagged_fraud', 'is_flagged_fraud', 2)),
cols AS (SELECT table_name, column_name FROM information_schema.columns
         WHERE table_name IN ('transfers', 'transfers_legacy')),
m AS (SELECT c.table_name, a.field, c.column_name AS source_column,
             row_number() OVER (PARTITION BY c.table_name, a.field ORDER BY a.pos) AS rn
      FROM aliases a JOIN cols c ON lower(a.alias) = lower(c.column_name))
SELECT table_name, field, source_column FROM m WHERE rn = 1
"""


def ingest_feed(spark: SparkSession, source_path: str, raw_path: str, events_path: str, fmt: str = "parquet") -> DataFrame:
    """Load a feed, write its raw layer (every source column) and a new copy of
    its canonical event table; return the canonical table as written.

    Headers are resolved before anything is written, so an unknown spelling
    fails the job with nothing replaced.
    """
    raw = read_feed(spark, source_path, fmt)
    resolve_headers(raw.columns)
    raw = write_layer(raw, raw_path)
    events = write_layer(canonical_events(raw), events_path)
    _log_profiles(events)
    return events


def _log_profiles(events: DataFrame) -> None:
    prof = table_profile(events).first()
    log.info("events: n=%s label_rate=%s time=[%s, %s]", prof["n"], prof["label_rate"], prof["min_time"], prof["max_time"])
    nulls = null_counts(events, ["amount", "entity_orig", "entity_dest"]).first()
    log.info("events NULLs: %s", nulls.asDict())
    top = top_values(events, "event_type", 10).collect()
    log.info("top event types: %s", [(r["event_type"], r["n"]) for r in top])


def ingest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw layer and canonical events of the transfer feed."""
    return ingest_feed(
        spark,
        table_path(data_dir, "transfers"),
        run_path(spark, data_dir, "raw", "transfers"),
        run_path(spark, data_dir, "core", "events"),
    )


def ingest_legacy_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw layer and canonical events of the older feed (alternate headers)."""
    return ingest_feed(
        spark,
        table_path(data_dir, "transfers_legacy"),
        run_path(spark, data_dir, "raw", "transfers_legacy"),
        run_path(spark, data_dir, "core", "events_legacy"),
    )


def ingest_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw layer and canonical events of the feed that lands as headered text files."""
    records = file_records(read_table(spark, data_dir, "landing_files"))
    events = write_layer(text_events(records), run_path(spark, data_dir, "core", "events_text"))
    write_layer(typed_columns(records), run_path(spark, data_dir, "raw", "landing_files"))
    _log_profiles(events)
    return events


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event table of all three feeds that holds each transfer once, with its latest label."""
    feeds = [read_table(spark, data_dir, name) for name in ("transfers", "transfers_legacy")]
    deliveries = [canonical_events(f, F.col("loaded_at").alias("arrival")) for f in feeds]
    deliveries.append(text_events(file_records(read_table(spark, data_dir, "landing_files")), F.col("landed_at").alias("arrival")))
    merged = current_events(deliveries[0].unionByName(deliveries[1]).unionByName(deliveries[2]))
    return write_layer(merged, run_path(spark, data_dir, "core", "current_events"))


def resolve_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which header of each feed spells each canonical field."""
    feeds = {name: read_table(spark, data_dir, name) for name in ("transfers", "transfers_legacy")}
    return header_table(spark, feeds)


def event_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids of the transfer feed next to the source fields they hash."""
    raw = read_table(spark, data_dir, "transfers")
    m = resolve_headers(raw.columns)
    return raw.select(
        record_fingerprint(raw).alias("event_id"),
        F.col(m["step"]).cast("int").alias("step"),
        F.col(m["type"]).alias("type"),
        F.col(m["amount"]).alias("amount"),
        F.col(m["name_orig"]).alias("nameOrig"),
        F.col(m["name_dest"]).alias("nameDest"),
        F.col(m["is_fraud"]).cast("int").alias("isFraud"),
        F.col("source_file"),
    )


def sample_events(spark: SparkSession, data_dir: str, fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """A reproducible content-based share of the canonical events."""
    return seeded_sample(feed_events(spark, data_dir), fraction, seed)


def events_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_profile(feed_events(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_values(feed_events(spark, data_dir), "event_type", 10)


def earliest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_events(feed_events(spark, data_dir), 5)


def event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = feed_events(spark, data_dir)
    step = F.col("step")
    return ev.select(
        "event_id", "step", step_to_time(step).alias("event_time"),
        hour_of_day(step).alias("hour_of_day"), day_index(step).alias("day_index"),
    )


def amount_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = feed_events(spark, data_dir)
    return ev.select("event_id", "amount", log_amount(F.col("amount")).alias("amount_log"))


def event_type_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = feed_events(spark, data_dir)
    return ev.select("event_id", "event_type", *type_indicators(F.col("event_type")))


def balance_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = feed_events(spark, data_dir)
    return ev.select(
        "event_id", "amount", "oldbalance_orig", "oldbalance_dest",
        amount_over_balance(F.col("amount"), F.col("oldbalance_orig")).alias("orig_amt_over_oldbal"),
        amount_over_balance(F.col("amount"), F.col("oldbalance_dest")).alias("dest_amt_over_oldbal"),
    )


def zero_balance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = feed_events(spark, data_dir)
    return ev.select(
        "event_id", "oldbalance_orig", "oldbalance_dest",
        non_positive_flag(F.col("oldbalance_orig")).alias("orig_oldbal_is_zero"),
        non_positive_flag(F.col("oldbalance_dest")).alias("dest_oldbal_is_zero"),
    )
