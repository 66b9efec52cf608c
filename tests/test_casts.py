"""Typing of sheet cells: lenient numbers, day serials and the closing-time sentinel."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tradebook.functions.casts import serial_to_date, serial_to_timestamp, to_decimal, to_int

OPEN = dt.datetime(1970, 1, 1)

CASES = {
    "int": (to_int, [("12", 12), ("12.9", 12), ("-1.7", -1), ("", None), ("abc", None), (None, None),
                     ("1e3", 1000), (" 7 ", 7), ("2147483648", None), ("123.0", 123), ("#REF!", None)]),
    "decimal": (to_decimal, [("1.23455", D("1.2346")), ("1.0E-4", D("0.0001")), ("10000", None),
                             ("9999.99995", None), ("", None), ("-2.00005", D("-2.0001")),
                             ("38.360000000003", D("38.3600")), ("n/a", None)]),
    "date": (serial_to_date, [("44501", dt.date(2021, 11, 1)), ("44358.7", dt.date(2021, 6, 11)),
                              ("0", dt.date(1899, 12, 30)), ("", None), ("2958465", dt.date(9999, 12, 31)),
                              ("2958466", None), ("20211108", None), ("-693593", dt.date(1, 1, 1))]),
    "timestamp": (serial_to_timestamp, [("44358.494837962964", dt.datetime(2021, 6, 11, 11, 52, 34)),
                                        ("", OPEN), ("0", OPEN), ("-1", OPEN), ("#N/A", OPEN), ("25569", OPEN),
                                        ("0.0", dt.datetime(1899, 12, 30)), (None, OPEN), ("abc", None),
                                        ("tbd", None), ("2958466", None), ("44501.5", dt.datetime(2021, 11, 1, 12))]),
}


@pytest.mark.parametrize("kind", sorted(CASES))
def test_cell_conversions(spark, kind):
    fn, cases = CASES[kind]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "i int, s string")
    got = {r.i: r.v for r in df.select("i", fn(F.col("s")).alias("v")).collect()}
    for i, (text, expected) in enumerate(cases):
        value = got[i]
        if isinstance(expected, dt.datetime):
            # closing times are rounded to the microsecond; compare to the second
            assert value is not None and abs((value - expected).total_seconds()) < 1e-3, (text, value)
        else:
            assert value == expected, (text, value)


def test_casts_do_not_depend_on_ansi_mode(spark):
    df = spark.createDataFrame([("12.9",), ("abc",), ("",)], "s string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append([tuple(r) for r in df.select(to_int(F.col("s")), to_decimal(F.col("s")),
                                                        serial_to_timestamp(F.col("s"))).collect()])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_closing_time_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("0",), ("44358.5",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out.append([r[0] for r in df.select(serial_to_timestamp(F.col("s"))).collect()])
        assert out[0] == out[1] and out[0][0] == OPEN
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
