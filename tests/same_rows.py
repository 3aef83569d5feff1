"""Comparison of a job's rows with those of SQL run by DuckDB over the same tables."""

import math

import duckdb
import pandas as pd

INPUT_TABLES = ("transfers", "transfers_legacy", "landing_files", "model_scores", "review_policies", "budget_grid")


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    return v


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    pdf = con.execute(sql).fetchdf()
    return list(pdf.columns), [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same_rows(df, data_dir: str, sql: str):
    cols, expected = duck_rows(data_dir, sql)
    assert list(df.columns) == cols
    got = spark_rows(df)
    assert sorted(got, key=_key) == sorted(expected, key=_key)
