import pytest
from pyspark.sql import functions as F

from triagekit.operators.sampling import seeded_sample
from triagekit.plans.ingest import ingest_feed, resolve_feed_headers
from triagekit.sources.feeds import HeaderError, canonical_events, resolve_headers
from triagekit.sources.tables import feed_events, read_table


def test_headers_resolve_case_insensitively_first_alias_wins():
    cols = ["STEP", "Type", "amount", "name_orig", "nameorig", "OLDBALANCE_ORIG", "newbalance_org", "nameDest",
            "oldbalance_dest", "newbalance_dest", "is_fraud", "isflaggedfraud"]
    m = resolve_headers(cols)
    assert m["step"] == "STEP" and m["name_orig"] == "nameorig" and m["oldbalance_orig"] == "OLDBALANCE_ORIG"
    assert m["is_flagged_fraud"] == "isflaggedfraud"


def test_missing_header_is_an_error():
    with pytest.raises(HeaderError, match="is_fraud"):
        resolve_headers(["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest",
                         "oldbalanceDest", "newbalanceDest", "isFlaggedFraud"])


def test_feed_header_table(spark, small_dir):
    rows = {(r["table_name"], r["field"]): r["source_column"] for r in resolve_feed_headers(spark, small_dir).collect()}
    assert rows[("transfers", "oldbalance_orig")] == "oldbalanceOrg"
    assert rows[("transfers_legacy", "oldbalance_orig")] == "oldbalance_org"
    assert len(rows) == 22


def test_one_canonical_row_per_input_row(spark, small_dir):
    raw = read_table(spark, small_dir, "transfers")
    ev = canonical_events(raw)
    assert ev.count() == raw.count()
    assert ev.columns[0] == "event_id" and ev.columns[-1] == "event_time"


def test_feeds_agree_on_ids(spark):
    # One record spelt in both feeds' layouts, the legacy one with a long step (made up for the test).
    values = (5, "TRANSFER", 1e7, "C1", 12345678.9, 0.0, "C2", -1.0, 0.0, 1, 0)
    new = spark.createDataFrame([values], "step int, type string, amount double, nameOrig string, oldbalanceOrg double, "
                                          "newbalanceOrig double, nameDest string, oldbalanceDest double, newbalanceDest double, "
                                          "isFraud int, isFlaggedFraud int")
    old = spark.createDataFrame([values], "step long, type string, amount double, name_orig string, oldbalance_org double, "
                                          "newbalance_org double, name_dest string, oldbalance_dest double, newbalance_dest double, "
                                          "is_fraud int, is_flagged_fraud int")
    import hashlib

    expected = hashlib.md5(b"5|TRANSFER|10000000.0|C1|C2|12345678.9|0.0|-1.0|0.0").hexdigest()
    assert canonical_events(new).first()["event_id"] == canonical_events(old).first()["event_id"] == expected


def test_csv_feed_round_trip(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "transfers").limit(200)
    raw.write.option("header", "true").csv(str(tmp_path / "csv"))
    events = ingest_feed(spark, str(tmp_path / "csv"), str(tmp_path / "raw"), str(tmp_path / "events"), fmt="csv")
    expected = canonical_events(raw)
    a = sorted(tuple(r) for r in events.select("event_id", "step", "event_type").collect())
    b = sorted(tuple(r) for r in expected.select("event_id", "step", "event_type").collect())
    assert a == b


def test_unknown_headers_fail_before_writing(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "transfers").withColumnRenamed("isFraud", "fraud_flag").limit(10)
    raw.write.parquet(str(tmp_path / "bad"))
    with pytest.raises(HeaderError):
        ingest_feed(spark, str(tmp_path / "bad"), str(tmp_path / "raw"), str(tmp_path / "events"))
    assert not (tmp_path / "raw").exists()


def test_seeded_sample_properties(spark, small_dir):
    ev = feed_events(spark, small_dir)
    assert seeded_sample(ev, 1.0, 3).count() == ev.count()
    small = {tuple(r) for r in seeded_sample(ev, 0.2, 3).collect()}
    large = {tuple(r) for r in seeded_sample(ev, 0.5, 3).collect()}
    assert small <= large
    again = {tuple(r) for r in seeded_sample(ev.repartition(5), 0.2, 3).collect()}
    assert again == small
    d = ev.distinct().count()
    share = seeded_sample(ev.distinct(), 0.2, 3).count() / d
    assert abs(share - 0.2) <= 3 * (0.2 * 0.8 / d) ** 0.5 + 1 / d
    for bad in (0.0, 1.5):
        with pytest.raises(ValueError):
            seeded_sample(ev, bad, 3)


def test_legacy_step_out_of_int_range_fails(spark):
    # A legacy record with a step beyond the int range (made up for the test).
    row = [(2**40, "PAYMENT", 1.0, "C1", 1.0, 0.0, "M1", 0.0, 0.0, 0, 0)]
    df = spark.createDataFrame(row, "step long, type string, amount double, name_orig string, oldbalance_org double, "
                                    "newbalance_org double, name_dest string, oldbalance_dest double, newbalance_dest double, "
                                    "is_fraud int, is_flagged_fraud int")
    with pytest.raises(Exception):
        canonical_events(df).collect()


def test_event_ids_do_not_depend_on_the_feed_types(spark, small_dir):
    raw = read_table(spark, small_dir, "transfers").where("amount = floor(amount) and amount < 1e9")
    whole = raw.withColumn("amount", F.col("amount").cast("long")).withColumn("step", F.col("step").cast("string"))
    ids = [sorted(r[0] for r in canonical_events(df).select("event_id").collect()) for df in (raw, whole)]
    assert ids[0] and ids[0] == ids[1]
