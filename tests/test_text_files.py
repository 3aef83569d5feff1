"""Text landing files: strict reading by each file's own header, and merging of deliveries."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from same_rows import assert_same_rows
from triagekit.operators.merge import current_events
from triagekit.plans import ingest
from triagekit.sources.feeds import canonical_events
from triagekit.sources.text_files import file_records, text_events, typed_columns

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"


def files(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "file_id long, content string")


def test_files_are_read_by_their_own_headers(spark):
    # Made-up records; the second file has other spellings, another order and one more column.
    first = f'{HEADER}\n1,PAYMENT,181,C1,5,,"M1,ref=1,""x""",0,0,0,0\n2, cash_in ,0.5,C2,,,M2,,,,\n'
    second = "isFraud,IS_FLAGGED_FRAUD,note,newbalance_dest,oldbalance_dest,name_dest,newbalance_org,oldbalance_org,name_orig,amount,type,step\n0,0,hi,0,0,C9,4.5,5,C1,181,PAYMENT,1\n"
    records = file_records(files(spark, first, second, "", HEADER + "\n"))
    rows = {(r.entity_orig, r.entity_dest): r for r in text_events(records).collect()}
    assert sorted(rows) == [("C1", "C9"), ("C1", 'M1,ref=1,"x"'), ("C2", "M2")]
    plain = spark.createDataFrame([(1, "PAYMENT", 181.0, "C1", 5.0, 4.5, "C9", 0.0, 0.0, 0, 0)], ",".join(
        f"{n} {t}" for n, t in zip(HEADER.split(","), "int string double string double double string double double int int".split())))
    assert rows["C1", "C9"] == canonical_events(plain).first()
    assert (rows["C2", "M2"].event_type, rows["C2", "M2"].label) == (" cash_in ", None)
    raw = typed_columns(records)
    assert dict(raw.dtypes)["amount"] == "double" and dict(raw.dtypes)["step"] == "bigint" and dict(raw.dtypes)["note"] == "string"
    assert raw.count() == 3


@pytest.mark.parametrize("text", [
    f"{HEADER}\n1,PAYMENT,181\n", f"{HEADER}\n1,PAYMENT,181,C1,5,,M1,0,0,0,0,0\n", f"{HEADER}\nx,PAYMENT,181,C1,5,,M1,0,0,0,0\n",
    f'{HEADER}\n1,PAYMENT,181,C1,5,,"M1,0,0,0,0\n', "step,type\n1,PAYMENT\n",
], ids=["short", "long", "not a number", "open quote", "missing header"])
def test_wrong_lines_stop_the_job(spark, text):
    with pytest.raises(PySparkException):
        text_events(file_records(files(spark, text))).collect()


@pytest.mark.parametrize("job,sql", [(ingest.ingest_text_files, ingest.INGEST_TEXT_FILES_SQL), (ingest.merge_feeds, ingest.CURRENT_EVENTS_SQL)], ids=["text files", "merged"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_reference_sql(spark, data_root, folder, job, sql):
    assert_same_rows(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_a_transfer_keeps_its_latest_known_label(spark):
    event = ("id", 1, "PAYMENT", 1.0, "a", None, 0.0, 0.0, None, 0.0)
    days = [dt.datetime(2020, 1, d) for d in (1, 2, 3)]
    rows = [(*event, 1, None, days[0], days[1]), (*event, 0, 1, days[0], days[1]), (*event, None, 0, days[0], days[2]), (*event, 0, -7, days[0], days[0])]
    schema = ("event_id string, step int, event_type string, amount double, entity_orig string, entity_dest string, oldbalance_orig double, newbalance_orig double, "
              "oldbalance_dest double, newbalance_dest double, label int, is_flagged_fraud int, event_time timestamp_ntz, arrival timestamp_ntz")
    got = current_events(spark.createDataFrame(rows, schema).repartition(3)).collect()
    assert [(r.label, r.is_flagged_fraud, r.deliveries, r.last_arrival) for r in got] == [(1, 0, 4, days[2])]
