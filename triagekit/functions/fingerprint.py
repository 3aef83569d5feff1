"""Event fingerprint: an MD5 id over the source fields of a transfer record.

The id is the lower-case hex MD5 of the UTF-8 text made by joining the text
forms of nine source fields with ``|``.  NULL fields are skipped (no empty slot),
so the id is the same for a record and its repeats or label corrections.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical names of the hashed fields, in hashing order.
FINGERPRINT_FIELDS = (
    "step",
    "type",
    "amount",
    "name_orig",
    "name_dest",
    "oldbalance_orig",
    "newbalance_orig",
    "oldbalance_dest",
    "newbalance_dest",
)


def double_text(c: Column) -> Column:
    """Plain decimal text of a double: the shortest digits that read back as the
    same value, never an exponent, and at least one digit after the point
    (``181.0``, ``10000000.0``, ``12345678.9``, ``-1.0``).

    Spark already prints the shortest digits; in its exponent form
    (``1.23456789E7``) only the point is moved.
    """
    plain = c.cast("string")
    # Older Java versions print a few doubles with more digits than they need.
    short = F.format_string("%.14E", c)
    s = F.when(short.try_cast("double") == c, short).otherwise(plain)
    sign = F.when(s.startswith("-"), "-").otherwise("")
    # The first digit stands before the point; shortest digits never end in 0.
    digits = F.rtrim(F.translate(F.substring_index(s, "E", 1), "-.", ""), F.lit("0"))
    exponent = F.substring_index(s, "E", -1).try_cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0"))
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(~plain.contains("E"), plain).when(exponent >= 0, large).otherwise(small)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Text form of a stored value: integers in plain decimal, strings as they
    are, doubles as :func:`double_text`."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double"))
    return c.cast("string")


def event_fingerprint(fields: list[tuple[Column, T.DataType]]) -> Column:
    """MD5 of the ``|``-joined text forms; NULL fields are left out."""
    return F.md5(F.concat_ws("|", *[value_text(c, t) for c, t in fields]))
