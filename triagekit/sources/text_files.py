"""Landing files that arrive as text: one row per file, comma-separated, with a header line of its own.

Every file is read by its own header, so files that spell or order their fields
differently meet in one table.  Reading is strict: a line with more or fewer fields than
its header, or a quote that is never closed, stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.sources.feeds import FIELD_ALIASES, canonical_events

# A field after a comma: quoted, with any quote inside it doubled, or without quotes.
_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'


def _fields(line: Column) -> Column:
    """The fields of one line, as text; null where empty.  The line must consist of nothing else."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    length = F.aggregate(found, F.lit(0), lambda n, f: n + F.length(f) + 1)
    wrong = F.raise_error(F.concat(F.lit("not a line of comma-separated fields: "), line)).cast("array<string>")
    checked = F.when(length != F.length(line) + 1, wrong).otherwise(found)
    plain = F.transform(checked, lambda f: F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.transform(plain, lambda f: F.nullif(f, F.lit("")))


def file_records(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per record line: the file's other columns, its ``header`` names and the record's ``fields``.

    Files without any text, and lines without any, hold no record.
    """
    others = [c for c in files.columns if c != content]
    lines = F.filter(F.split(F.col(content), "\r?\n"), lambda x: x != "")
    split = files.select(*others, lines.alias("lines")).where(F.size("lines") > 1)
    rest = F.slice("lines", F.lit(2), F.size("lines") - 1)
    rows = split.select(*others, _fields(F.get("lines", F.lit(0))).alias("header"), F.explode(rest).alias("line"))
    rows = rows.select(*others, "header", _fields(F.col("line")).alias("fields"), "line")
    wrong = F.raise_error(F.concat(F.lit("fields and header differ in number: "), F.col("line"))).cast("array<string>")
    return rows.withColumn("fields", F.when(F.size("fields") == F.size("header"), F.col("fields")).otherwise(wrong)).drop("line")


def _value(names: list[str]) -> Column:
    """A record's value under the first of some names that its header has, in any case; no such name is an error."""
    lower = F.transform("header", F.lower)
    places = [F.nullif(F.array_position(lower, F.lit(n.lower())), F.lit(0)) for n in names]
    missing = F.raise_error(F.concat(F.lit(f"no header matches {names}: "), F.array_join("header", ","))).cast("int")
    return F.get("fields", F.coalesce(*places, missing).cast("int") - 1)


def text_events(records: DataFrame, *kept: Column) -> DataFrame:
    """Canonical events of ``file_records``, one for each record, as from any other feed, and any other columns to keep."""
    named = records.select(*[_value(list(names)).alias(field) for field, names in FIELD_ALIASES.items()], *kept)
    return canonical_events(named, *named.columns[len(FIELD_ALIASES) :])


def typed_columns(records: DataFrame) -> DataFrame:
    """``file_records`` with a column for every header name found in any file.

    A column is whole numbers or doubles if all its values are, else text.  A name
    that a file's header lacks gives null for its records.
    """
    others = [c for c in records.columns if c not in ("header", "fields")]
    # Header names are a schema, not data: there are as many as columns.
    names = [r[0] for r in records.select(F.explode("header")).where("col is not null").distinct().orderBy("col").collect()]
    values = {n: F.get("fields", F.nullif(F.array_position("header", F.lit(n)), F.lit(0)).cast("int") - 1) for n in names}
    wide = records.select(*others, *[v.alias(n) for n, v in values.items()])
    kinds = ("bigint", "double")
    fits = [F.bool_and(F.col(f"`{n}`").isNull() | F.col(f"`{n}`").try_cast(k).isNotNull()).alias(f"{i}_{k}") for i, n in enumerate(names) for k in kinds]
    found = wide.agg(*fits).first() if names else {}
    types = {n: next((k for k in kinds if found[f"{i}_{k}"]), "string") for i, n in enumerate(names)}
    return wide.select(*others, *[F.col(f"`{n}`").cast(types[n]).alias(n) for n in names])
