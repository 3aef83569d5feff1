"""Chains of transfers against a plain search over all chains; the transfers are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from triagekit.operators.chains import reached_accounts

START = dt.datetime(2020, 1, 1)
KIND = "payer string, receiver string, at timestamp_ntz, marked boolean"


def _rows(moves):
    return [(a, b, None if h is None else START + dt.timedelta(hours=h), m) for a, b, h, m in moves]


def _searched(moves):
    """Every (account, hour, length) at which some chain ends, reduced to the earliest hour and the shortest length."""
    ends = {(b, h, 1) for a, b, h, m in moves if m and None not in (a, b, h)}
    todo = list(ends)
    while todo:
        account, hour, length = todo.pop()
        for a, b, h, _ in moves:
            end = (b, h, length + 1)
            if a == account and b is not None and h is not None and h > hour and end not in ends:
                ends.add(end)
                todo.append(end)
    return {x: (START + dt.timedelta(hours=min(h for b, h, _ in ends if b == x)), min(n for b, _, n in ends if b == x)) for x, _, _ in ends}


def _found(spark, moves, path):
    out = reached_accounts(spark.createDataFrame(_rows(moves), KIND), str(path))
    return {r.account: (r.reached_at, r.hops) for r in out.collect()}


def test_random_chains_equal_a_full_search(spark, tmp_path):
    rng = random.Random(5)
    names = ["A", "a", "A ", *(f"C{i}" for i in range(12)), None]
    moves = [(rng.choice(names), rng.choice(names), rng.choice([None, *range(14)]), i % 17 == 0) for i in range(90)]
    assert _found(spark, moves + moves[:20], tmp_path / "out") == _searched(moves)


def test_longer_chain_may_arrive_earlier(spark, tmp_path):
    # D is reached directly at hour 9, and over B and C at hour 3, which alone opens up the transfer to E.
    moves = [("A", "D", 9, True), ("A", "B", 1, True), ("B", "C", 2, False), ("C", "D", 3, False), ("D", "E", 4, False), ("D", "F", 10, False), ("E", "G", 4, False)]
    found = _found(spark, moves, tmp_path / "out")
    hours = {k: ((t - START).seconds // 3600, n) for k, (t, n) in found.items()}
    assert hours == {"B": (1, 1), "C": (2, 2), "D": (3, 1), "E": (4, 4), "F": (10, 2)}


def test_nothing_marked_reaches_nobody(spark, tmp_path):
    assert _found(spark, [("A", "B", 1, False)], tmp_path / "out") == {}
    empty = spark.createDataFrame(_rows([("A", "B", 1, True)]), KIND).where(F.lit(False))
    assert reached_accounts(empty, str(tmp_path / "none")).count() == 0
