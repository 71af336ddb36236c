"""Boundary cases of the scalar cleaning functions, on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlint.functions.text import first_whole_number, null_if_token, title_case
from ledgerlint.functions.timestamps import parse_calendar_date, parse_instant, to_wall_clock
from ledgerlint.functions.zones import is_valid_zone, with_safe_zone

UTC = dt.timezone.utc


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, expected", [
    ("2024-05-01 12:17:31", dt.datetime(2024, 5, 1, 12, 17, 31)),
    ("2024-05-01T05:17:31Z", dt.datetime(2024, 5, 1, 5, 17, 31)),
    ("2024-05-01 12:17:31+07:00", dt.datetime(2024, 5, 1, 5, 17, 31)),
    ("2024-05-01 12:17:31-03:30", dt.datetime(2024, 5, 1, 15, 47, 31)),
    ("2022-12-31 00:21:12.561", dt.datetime(2022, 12, 31, 0, 21, 12, 561000)),
    ("2023-01-01T05:41:49.200Z", dt.datetime(2023, 1, 1, 5, 41, 49, 200000)),
    ("2024-05-01 12:17:31.123456789Z", dt.datetime(2024, 5, 1, 12, 17, 31, 123456)),
    ("05/01/2024 12:17", dt.datetime(2024, 5, 1, 12, 17)),
    ("N/A", None), ("pending", None), ("", None), (None, None),
    ("2024-13-45 25:61:00", None), ("2024-02-30 10:00:00", None),
    (" 2024-05-01 12:17:31", None), ("2024-05-01 12:17:31 ", None),
    ("2024-05-01", None), ("12:17:31", None), ("5/1/2024 12:17", None),
])
def test_parse_instant(spark, text, expected):
    got = _one(spark, text, parse_instant)
    if expected is None:
        assert got is None
    else:
        # Collected instants are naive in the session zone, which the tests pin to UTC.
        assert got == expected


@pytest.mark.parametrize("text, expected", [
    ("2025-03-31", dt.date(2025, 3, 31)), ("3/31/2025", dt.date(2025, 3, 31)),
    ("9/2/2024", dt.date(2024, 9, 2)), ("12/01/2024", dt.date(2024, 12, 1)),
    ("2/30/2024", None), ("31/12/2024", None), ("unknown", None), ("", None), (None, None),
    ("2024-02-30", None), ("2024-2-3", None),
])
def test_parse_calendar_date(spark, text, expected):
    assert _one(spark, text, parse_calendar_date) == expected


@pytest.mark.parametrize("text, expected", [
    ("o'neil mc-DONALD", "O'Neil Mc-Donald"), ("3dca7b", "3Dca7B"), ("", ""), (None, None),
    ("menunggu", "Menunggu"), ("BERHASIL", "Berhasil"), ("Tidak berhasil", "Tidak Berhasil"),
    ("  padded  ", "  Padded  "), ("ÇELİK", "Çeli̇k"), ("ßauer", "Ssauer"), ("user sign up", "User Sign Up"),
])
def test_title_case(spark, text, expected):
    assert _one(spark, text, title_case) == expected
    if text is not None:
        assert expected == text.title()


@pytest.mark.parametrize("text, expected", [
    ("10 days", 10), ("15 Days", 15), ("0 days", 0), ("voucher", None), ("-1.5 days", 1),
    (None, None), ("99999999999999999999 days", None), ("day 7 of 30", 7),
])
def test_first_whole_number(spark, text, expected):
    assert _one(spark, text, first_whole_number) == expected


@pytest.mark.parametrize("text, expected", [
    ("NA", None), ("", None), ("null", None), ("#N/A N/A", None), ("nan", None),
    ("unknown", "unknown"), ("n.a.", "n.a."), (" NA", " NA"), ("na", "na"),
])
def test_null_tokens(spark, text, expected):
    assert _one(spark, text, null_if_token) == expected


def test_zone_guard(spark):
    # Made-up zone values, including junk, for the test.
    rows = [
        ("Asia/Jakarta", "Asia/Jakarta", True), ("asia/JAKARTA", "Asia/Jakarta", True),
        (" Asia/Jakarta", "UTC", False), ("", "UTC", False), (None, "UTC", False),
        ("Mars/Olympus", "UTC", False), ("+07:00", "+07:00", True), ("-18:00", "-18:00", True),
        ("+18:30", "UTC", False), ("+7:00", "UTC", False), ("UTC", "UTC", True),
    ]
    df = spark.createDataFrame([(z, i) for i, (z, _, _) in enumerate(rows)], "z string, i int")
    got = {
        r["i"]: (r["zone"], r["ok"])
        for r in is_valid_zone(with_safe_zone(df, "z", "zone"), "z", "ok").collect()
    }
    for i, (_, zone, ok) in enumerate(rows):
        assert got[i] == (zone, ok), rows[i]


def test_wall_clock_in_zone(spark):
    df = spark.createDataFrame([("2024-05-01T05:00:00Z", "Asia/Jayapura"), ("2024-05-01T05:00:00Z", "+05:30")],
                               "t string, z string")
    got = [r[0] for r in df.select(to_wall_clock(parse_instant("t"), "z")).collect()]
    assert got == [dt.datetime(2024, 5, 1, 14, 0), dt.datetime(2024, 5, 1, 10, 30)]
