"""Edge vectors for the column functions (phone, e-mail, timestamps, numbers, grid, distance)."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.functions import cleaning as C
from paysift.functions import geo as G


def _one(spark, value, fn, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(fn(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("raw,norm", [
    ("9876543210", "9876543210"), ("(987) 654-3210", "9876543210"),
    ("+91-98765-43210", "9876543210"), ("919876543210", "9876543210"), ("09876543210", "9876543210"),
    ("+91987654321099", "9876543210"), ("+919123456780", "9123456780"), (" 9123456780", "9123456780"),
    ("9123456780", None), (" +919876543210", None), ("0987654321", None), ("98765", None), (None, None),
    ("00919876543210", "0919876543"), ("5876543210", "5876543210"),
])
def test_phone_normalize(spark, raw, norm):
    assert _one(spark, raw, C.normalize_phone) == norm


@pytest.mark.parametrize("norm,ok", [("9876543210", True), ("5876543210", False), ("0919876543", False), (None, None)])
def test_phone_validate(spark, norm, ok):
    assert _one(spark, norm, C.is_valid_phone) == ok


@pytest.mark.parametrize("raw,ok", [
    (" Ann.Lee@Example.COM ", True), ("a_b-c@sub.example.org", True), ("..@...c", True), ("é@example.com", True),
    ("a+tag@example.com", False), ("a@example", False), ("a@example.c-m", False), ("", False),
    ("\ta@example.com", False), ("a@example.com\n", False),
])
def test_email_validate(spark, raw, ok):
    assert _one(spark, raw, lambda c: C.is_valid_email(C.normalize_email(c))) == ok


def test_email_normalize_keeps_tabs_and_lowercases_unicode(spark):
    assert _one(spark, " ÁB@X.com ", C.normalize_email) == "áb@x.com"
    assert _one(spark, "\tA@b.com", C.normalize_email) == "\ta@b.com"


@pytest.mark.parametrize("raw,want", [
    ("2024-03-05T10:20:30.123456", dt.datetime(2024, 3, 5, 10, 20, 30, 123456)),
    ("2024-03-05T10:20:30.5", dt.datetime(2024, 3, 5, 10, 20, 30, 500000)),
    ("2024-03-05 10:20:30.25", dt.datetime(2024, 3, 5, 10, 20, 30, 250000)),
    ("2024-03-05T10:20:30.123Z", dt.datetime(2024, 3, 5, 10, 20, 30, 123000)),
    ("2024-03-05T10:20:30.1234567", dt.datetime(2024, 3, 5, 10, 20, 30, 123456)),
    ("2026-03-05T10:20:30.5+05:30", dt.datetime(2026, 3, 5, 10, 20, 30, 500000)),
    ("2024-03-05T10:20:30", dt.datetime(2024, 3, 5, 10, 20, 30)),
    ("2024-03-05", dt.datetime(2024, 3, 5)),
    ("2024-02-30T00:00:00.0", None), ("junk", None), ("", None), ("2024/03/05", None),
])
def test_timestamp_parse(spark, raw, want):
    assert _one(spark, raw, C.parse_timestamp) == want
    assert _one(spark, raw, C.timestamp_is_bad) == (want is None)


def test_null_timestamp_is_not_bad(spark):
    assert _one(spark, None, C.timestamp_is_bad) is False


@pytest.mark.parametrize("raw,want", [
    ("100.005", Decimal("100.01")), ("-0.005", Decimal("-0.01")), (" 12.5", Decimal("12.50")), ("50", Decimal("50.00")),
    ("1,000", None), ("abc", None), ("NaN", None), ("1e5", None), ("", None), ("9999999999.995", None),
])
def test_amount_parsing(spark, raw, want):
    assert _one(spark, raw, lambda c: C.parse_decimal(c, 12, 2)) == want


def test_status_cut_and_violations(spark):
    assert _one(spark, "Success     ", lambda c: C.fit_text(c, 10)) == "Success   "
    assert _one(spark, "Successful!", lambda c: C.text_violation(c, 10)) is True
    assert _one(spark, "Success     ", lambda c: C.text_violation(c, 10)) is False
    assert _one(spark, "1000", lambda c: C.decimal_violation(c, 9, 6)) is True


@pytest.mark.parametrize("coord,index", [
    ("0.75", 0), ("0.750001", 1), ("2.25", 2), ("3.75", 2), ("-0.3", 0), ("-2.25", -2), ("179.9", 120), ("-179.9", -120),
])
def test_grid_index_rounds_half_to_even(spark, coord, index):
    assert _one(spark, Decimal(coord), G.grid_index, "decimal(9,6)") == index


def test_grid_coordinate_has_no_negative_zero(spark):
    assert str(_one(spark, 0, G.grid_coordinate, "bigint")) == "0.0"
    assert _one(spark, -120, G.grid_coordinate, "bigint") == -180.0


def test_point_folding(spark):
    df = spark.createDataFrame([(Decimal("190"), Decimal("95")), (Decimal("-360"), Decimal("10")),
                                (Decimal("-180"), Decimal("0")), (None, Decimal("1"))], "lon decimal(9,6), lat decimal(9,6)")
    got = [(r.p.lon, r.p.lat) if r.p else None for r in df.select(G.point("lon", "lat").alias("p")).collect()]
    assert [(float(a), float(b)) if a is not None else None for a, b in [g if g else (None, None) for g in got]] == [
        (-170.0, 85.0), (0.0, 10.0), (180.0, 0.0), None]


DISTANCES = [
    ((0, 0), (0, 0), 0.0), ((0, 0), (0, 1), 111319.491), ((0, 0), (1, 0), 110574.389),
    ((0, 0), (90, 0), 10001965.729), ((0, 0), (0.045, 0), 4975.842), ((0, 0), (0, 0.04494), 5002.698),
    ((0, 179.99), (0, -179.99), 2226.390), ((0, 0), (0, 180), 20003931.459),
]


def test_geodesic_column_in_spark(spark):
    rows = [(float(a[0]), float(a[1]), float(b[0]), float(b[1]), m) for a, b, m in DISTANCES]
    df = spark.createDataFrame(rows, "la double, lo double, lb double, lob double, m double")
    got = G.with_geodesic(df, "la", "lo", "lb", "lob", "d").collect()
    assert all(abs(r.d - r.m) < 1e-3 for r in got)


def test_sphere_distance_is_close(spark):
    rows = [(float(a[0]), float(a[1]), float(b[0]), float(b[1]), m) for a, b, m in DISTANCES if m > 0]
    df = spark.createDataFrame(rows, "la double, lo double, lb double, lob double, m double")
    got = df.select("m", G.sphere_distance("la", "lo", "lb", "lob").alias("s")).collect()
    assert all(abs(r.s / r.m - 1) < 0.005 for r in got)
