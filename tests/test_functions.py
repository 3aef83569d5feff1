import pytest
from pyspark.sql import functions as F

from triagekit.functions.calendar import day_index, hour_of_day, step_to_time
from triagekit.functions.fingerprint import double_text, event_fingerprint
from triagekit.functions.scores import prior_adjust, review_budget, stable_sigmoid
from triagekit.functions.transforms import amount_over_balance, log_amount, non_positive_flag, type_indicators
from triagekit.operators.ranking import budget_k


def test_double_text_matches_plain_decimal(spark):
    vals = [181.0, 1e7, 12345678.9, -1.0, 0.1, 0.0001, 123456789012.34, -1.5e-7, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(double_text(F.col("v"))).collect()]
    assert got == ["181.0", "10000000.0", "12345678.9", "-1.0", "0.1", "0.0001", "123456789012.34", "-0.00000015", None]


def test_double_text_of_extreme_values(spark):
    vals = [1e23, 1e38, -1.5e300, 5e-324, 2.5e-40, 1.7976931348623157e308]
    df = spark.createDataFrame([(v,) for v in vals], "v double").coalesce(1)
    got = [r[0] for r in df.select(double_text(F.col("v"))).collect()]
    assert [float(t) for t in got] == vals
    assert got[:2] == ["1" + "0" * 23 + ".0", "1" + "0" * 38 + ".0"]
    assert not any("E" in t for t in got)


def test_fingerprint_skips_nulls_and_ignores_labels(spark):
    # Two records that differ only in the label, and one with a NULL field (made up for the test).
    rows = [(1, "PAYMENT", 181.0, 0), (1, "PAYMENT", 181.0, 1), (1, None, 181.0, 0)]
    df = spark.createDataFrame(rows, "step int, type string, amount double, label int")
    schema = dict((f.name, f.dataType) for f in df.schema.fields)
    fp = event_fingerprint([(F.col(c), schema[c]) for c in ("step", "type", "amount")])
    ids = [r[0] for r in df.select(fp).collect()]
    import hashlib

    assert ids[0] == ids[1] == hashlib.md5(b"1|PAYMENT|181.0").hexdigest()
    assert ids[2] == hashlib.md5(b"1|181.0").hexdigest()


def test_calendar_rounds_half_to_even(spark):
    df = spark.createDataFrame([(s,) for s in (12, 13, 36, 60, 84, None)], "step int")
    rows = df.select(day_index(F.col("step")), hour_of_day(F.col("step")), step_to_time(F.col("step"))).collect()
    assert [r[0] for r in rows] == [0, 1, 2, 2, 4, None]
    assert [r[1] for r in rows] == [12, 13, 12, 12, 12, None]
    assert str(rows[0][2]) == "2020-01-01 12:00:00" and rows[-1][2] is None


def test_domain_errors_give_null(spark):
    df = spark.createDataFrame([(-1.0, -1.0), (0.0, 5.0), (None, None)], "amount double, bal double")
    rows = df.select(
        log_amount(F.col("amount")), amount_over_balance(F.col("amount"), F.col("bal")), non_positive_flag(F.col("bal"))
    ).collect()
    assert rows[0] == (None, None, 1)
    assert rows[1][0] == 0.0 and rows[1][1] == 0.0 and rows[1][2] == 0
    assert rows[2] == (None, None, 0)


def test_type_indicators_match_exactly(spark):
    types = ["CASH_IN", "CASH_OUT", "PAYMENT", "TRANSFER", "DEBIT", "cash_out", " PAYMENT", "CASH-OUT", "REVERSAL", "CASH_IN ", None]
    df = spark.createDataFrame([(t,) for t in types], "t string")
    rows = [tuple(r) for r in df.select(*type_indicators(F.col("t"))).collect()]
    assert rows[:5] == [tuple(1 if i == j else 0 for j in range(5)) for i in range(5)]
    assert all(r == (0, 0, 0, 0, 0) for r in rows[5:])


def test_sigmoid_is_overflow_safe(spark):
    df = spark.createDataFrame([(-1000.0,), (0.0,), (1000.0,), (None,)], "x double")
    got = [r[0] for r in df.select(stable_sigmoid(F.col("x"))).collect()]
    assert got[0] == 0.0 and got[1] == 0.5 and got[2] == 1.0 and got[3] is None


def test_prior_adjust(spark):
    df = spark.createDataFrame([(0.5,), (0.3,)], "p double")
    got = [r[0] for r in df.select(prior_adjust(F.col("p"), 0.5, 0.1)).collect()]
    assert got[0] == pytest.approx(0.1)
    same = [r[0] for r in df.select(prior_adjust(F.col("p"), 0.2, 0.2)).collect()]
    assert same == pytest.approx([0.5, 0.3])


def test_review_budget_rounds_half_to_even(spark):
    ns = [100, 300, 500, 700, 1500]
    assert [budget_k(0.015, n) for n in ns] == [2, 4, 8, 10, 22]
    df = spark.createDataFrame([(n,) for n in ns], "n long")
    assert [r[0] for r in df.select(review_budget(F.lit(0.015), F.col("n"))).collect()] == [2, 4, 8, 10, 22]
    for bad in (0.0, 1.5, None):
        with pytest.raises(ValueError):
            budget_k(bad, 10)
