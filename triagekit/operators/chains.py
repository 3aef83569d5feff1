"""Chains of transfers: which accounts can money from marked transfers have reached, when, and over how few steps.

A chain starts with a marked transfer, and each further one is paid by the receiver of the
one before, strictly later.  The search goes in rounds of joins: round h finds the accounts
that h transfers reach earlier than fewer transfers did.  Only these go on to the next
round, and only with the transfers that their earlier time opens up, so no transfer is
followed twice however many chains run through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.session import fresh_path, remove_scratch
from triagekit.sources.tables import write_layer

_ROUND = "account string, at timestamp_ntz, until timestamp_ntz, hops int"


def reached_accounts(transfers: DataFrame, path: str) -> DataFrame:
    """``(account, reached_at, hops)`` of every account at which a chain ends, written to ``path``.

    ``transfers``: payer, receiver, at, marked; rows with a NULL in the first three are left out,
    repeats change nothing.  ``reached_at`` is the earliest end of a chain there, ``hops`` the
    fewest transfers of any chain that ends there.
    """
    spark = transfers.sparkSession
    scratch = fresh_path(spark, "chains")
    moves = transfers.dropna(subset=["payer", "receiver", "at"]).groupBy("payer", "receiver", "at").agg(F.max("marked").alias("marked"))
    moves = write_layer(moves, f"{scratch}/moves")
    # Most payers never receive a transfer, so no chain goes on through them.
    receivers = moves.select(F.col("receiver").alias("payer")).distinct()
    onward = write_layer(moves.join(receivers, "payer", "left_semi").drop("marked"), f"{scratch}/onward")

    first = moves.where("marked").groupBy(F.col("receiver").alias("account")).agg(F.min("at").alias("at"))
    found = first.withColumns({"until": F.lit(None).cast("timestamp_ntz"), "hops": F.lit(1)})
    rounds: list[str] = []
    while True:
        rounds.append(f"{scratch}/round-{len(rounds) + 1}")
        found.write.parquet(rounds[-1])
        newest = spark.read.schema(_ROUND).parquet(rounds[-1])
        if newest.isEmpty():
            break
        opened = (F.col("onward.at") > F.col("newest.at")) & (F.col("until").isNull() | (F.col("onward.at") <= F.col("until")))
        ends = onward.alias("onward").join(newest.alias("newest"), (F.col("payer") == F.col("account")) & opened)
        ends = ends.groupBy(F.col("receiver").alias("account")).agg(F.min("onward.at").alias("at"))
        known = spark.read.schema(_ROUND).parquet(*rounds).groupBy("account").agg(F.min("at").alias("until"))
        found = ends.join(known, "account", "left").where("until is null or at < until")
        found = found.select("account", "at", "until", F.lit(len(rounds) + 1).alias("hops"))
    reached = spark.read.schema(_ROUND).parquet(*rounds).groupBy("account").agg(F.min("at").alias("reached_at"), F.min("hops").alias("hops"))
    out = write_layer(reached, path)
    remove_scratch(spark, scratch)
    return out
