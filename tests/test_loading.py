"""A small golden CSV through reading, loading, the three findings and the audits."""

import datetime as dt
from decimal import Decimal

import pytest

from paysift.operators import landing as L
from paysift.plans import store
from paysift.sources import csv as CSV

# Invented records for the test. The space before the first e-mail address is deliberate.
GOLDEN = """transaction_id,agent_name,amount,status,created_at,updated_at,lat,lon,email,phone_number
t1,ada,100.005,Success,2024-06-01T10:00:00.000000,2024-06-01T10:05:00.000000,20,75, A@Example.com,+91-98765-43210
t2,ada,50,Success,2024-06-02T10:00:00.5,2024-06-02T10:05:00,20.05,75,a@example.com,09876543210
t2,bo,999,Success,2024-06-02T10:00:00,2024-06-09T00:00:00,20,75,a@example.com,9876543210
t3,bo,10,Failed,2024-06-03T00:00:00,,10,77,b@example.com,9123456780
t3,bo,10,Failed,2024-06-03T00:00:00,,10,77,b@example.com,8123456780
t4,bo,20,Failed,2024-06-03T00:00:00,,11,77,b@example.com,8123456780
t5,bo,30,Failed,,,10.5,76.5,b@example.com,8123456780
t6,cy,,Success,2024-01-01T00:00:00,,0,0,c@example.com,7000000000
t7,dee,500,Success,2023-12-31T23:59:59.999999,,0.045,0,c@example.com,7000000000
t8,,70,Success,2030-01-01T00:00:00,,,,d@example.com,6000000000
t9,ada,5,Success,junk,,20,75,a+x@example.com,9876543210
t10,ada,5,Success,2024-06-04T00:00:00,,20,75,a@example.com,5876543210
t11,ada,5,Success,2024-06-04T00:00:00,,20,75,,9876543210
"""


@pytest.fixture()
def golden(spark, tmp_path):
    folder = tmp_path / "landing" / "file_id=1"
    folder.mkdir(parents=True)
    (folder / "golden.csv").write_text(GOLDEN)
    staged = CSV.read_landing_csv(spark, str(tmp_path / "landing"))
    files = spark.createDataFrame([(1, dt.datetime(2024, 7, 1))], "file_id long, arrived_at timestamp_ntz")
    return staged, files, str(tmp_path / "store")


def test_csv_keeps_null_apart_from_empty(spark, tmp_path):
    folder = tmp_path / "file_id=7"
    folder.mkdir()
    (folder / "x.csv").write_text('h1,h2,h3,h4,h5,h6,h7,h8,h9,h10\n"a",,"","b,c","x\ny","q""q",1,2,e,p\n')
    r = CSV.read_landing_csv(spark, str(tmp_path)).collect()[0]
    assert (r.file_id, r.line_no) == (7, 1)
    assert r.agent_name is None and r.amount == "" and r.status == "b,c" and r.created_at == "x\ny"
    assert r.updated_at == 'q"q'


def test_csv_short_record_fails_the_read(spark, tmp_path):
    folder = tmp_path / "file_id=8"
    folder.mkdir()
    (folder / "x.csv").write_text("h\n1,2,3\n")
    with pytest.raises(Exception):
        CSV.read_landing_csv(spark, str(tmp_path)).collect()


def without_markers(spark):
    """Switch success markers off, as some object stores do; returns what to call to switch them on again."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    return lambda: conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_quarantine_appends_and_counts_per_file(spark, small, tmp_path):
    from paysift.plans import landing
    from paysift.sources import tables
    staged = tables.landing(spark, small)
    table = str(tmp_path / "errors")
    counts = {r.file_id: r.quarantined for r in landing.quarantine_into(staged, table).collect()}
    stored = spark.read.parquet(table)
    assert stored.count() == sum(counts.values())
    assert {r.file_id: r.quarantined for r in spark.read.parquet(table + ".counts").collect()} == counts
    kept = {r.file_id: r["count"] for r in L.clean_rows(staged).groupBy("file_id").count().collect()}
    landed = {r.file_id: r["count"] for r in staged.groupBy("file_id").count().collect()}
    assert all(landed[f] == kept.get(f, 0) + counts.get(f, 0) for f in landed)
    assert set(r.reasons for r in stored.select("reasons").distinct().collect()) <= {"phone", "email", "phone,email"}
