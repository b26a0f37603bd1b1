"""Scalar expressions: time text, packed stamps, the lenient cast, escaped JSON text."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglift.functions import (
    decode_record_text,
    elapsed_ms,
    epoch_date,
    epoch_time,
    is_json_object,
    lenient_long,
    register_functions,
)


def _one(spark, col, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(col.alias("r")).first()["r"]


@pytest.mark.parametrize("ms,time_s,date_s", [
    (1704067199999, "2023-12-31 23:59:59", "2023-12-31"),
    (1704067200000, "2024-01-01 00:00:00", "2024-01-01"),
    (-1500, "1969-12-31 23:59:59", "1969-12-31"),
    (None, None, None),
    (1709260200000 * 1000, None, None),
])
def test_epoch_ms_text(spark, ms, time_s, date_s):
    assert _one(spark, epoch_time("x", "ms"), ms, "bigint") == time_s
    assert _one(spark, epoch_date("x", "ms"), ms, "bigint") == date_s


def test_epoch_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(1710052200,)], "s bigint")  # 2024-03-10 06:30 UTC, a US clock-change day
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(epoch_time("s", "s").alias("t"), epoch_time("s", "s", tz="America/New_York").alias("ny")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got["t"] == "2024-03-10 06:30:00"
    assert got["ny"] == "2024-03-10 01:30:00"


@pytest.mark.parametrize("end,start,expected", [
    (1704067260500, 1704067140, 120500), (1704067200000, 1704067205, -5000), (None, 1, None), (1, None, None),
    (9223372036854775807, -1, None),
])
def test_elapsed_ms(spark, end, start, expected):
    df = spark.createDataFrame([(end, start)], "e bigint, s bigint")
    assert df.select(elapsed_ms("e", "s").alias("r")).first()["r"] == expected


# Packed stamps: input, date, strict time, tolerant time, full stamp.
PACKED_CASES = [
    (20240101000007, "2024-01-01", "2024-01-01 00:00:07", "2024-01-01 00:00:07", True),
    (20240101000007123, "2024-01-01", "2024-01-01 00:00:07", "2024-01-01 00:00:07", True),
    (20241399256161, "2024-13-99", "2024-13-99 25:61:61", "2024-13-99 25:61:61", True),
    (-2024010100000, "-202-40-10", "-202-40-10 10:00:00", "-202-40-10 10:00:00", True),
    (2024010100000, "2024-01-01", "error", "", False),
    (2024, "error", "error", "", False),
    (None, "error", "error", None, False),
]


LENIENT_CASES = [("12", 12), ("+12", 12), ("12.7", 12), ("12.", 12), ("  12  ", 12), ("-12.7", -12), (".5", 0),
                 ("-.5", 0), ("9007199254740993.9", 9007199254740993), ("", None), ("abc", None), ("1e3", None),
                 ("1.2.3", None), ("9223372036854775808", None), ("9223372036854775807", 9223372036854775807),
                 ("-9223372036854775808", -9223372036854775808), (".", None), ("n/a", None), (None, None)]


@pytest.mark.parametrize("text,expected", LENIENT_CASES)
def test_lenient_long(spark, text, expected):
    assert _one(spark, lenient_long("x"), text, "string") == expected


def lenient_model(text):
    """Plain-Python statement of the lenient cast."""
    if text is None:
        return None
    t = text.strip(" ")
    sign = ""
    if t[:1] in "+-" and t:
        sign, t = t[0], t[1:]
    whole, dot, frac = t.partition(".")
    if not (whole + frac) or not (whole.isdigit() or whole == "") or not (frac.isdigit() or frac == ""):
        return None
    if not all(c in "0123456789" for c in whole + frac):
        return None
    value = int(sign + (whole or "0"))
    return value if -2**63 <= value < 2**63 else None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.from_regex(r"\A *[+-]?[0-9]{0,21}(\.[0-9]{0,3})? *\Z"),
                          st.text(alphabet="0123456789.+-e x", max_size=8)), min_size=1, max_size=20))
def test_lenient_long_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r["r"] for r in df.select(lenient_long("x").alias("r")).collect()]
    assert got == [lenient_model(t) for t in texts]


@pytest.mark.parametrize("line,expected", [
    ('"{\\"name\\":\\"A\\",\\"v\\":1}"', '{"name":"A","v":1}'),
    ('""{\\"name\\":\\"A\\"}"', '{"name":"A"}'),
    ('{"name":"A"}', '{"name":"A"}'),
    ('  {"name":"A"}\t', '{"name":"A"}'),
])
def test_decode_record_text(spark, line, expected):
    assert _one(spark, decode_record_text("x"), line, "string") == expected


@pytest.mark.parametrize("text,ok", [('{"a":1}', True), ('{"a":', False), ("", False), ("#heartbeat", False),
                                     ("[1]", False), (None, False)])
def test_is_json_object(spark, text, ok):
    assert _one(spark, is_json_object("x"), text, "string") is ok


def test_sql_functions(spark):
    register_functions(spark)
    row = spark.sql("SELECT packed_date('20240101000007') d, packed_time('2024') t, lenient_long(' 12.7 ') n, "
                    "epoch_ms_time(1704067199999) m, epoch_s_time(1704067200) s").first()
    assert (row.d, row.t, row.n, row.m, row.s) == ("2024-01-01", "", 12, "2023-12-31 23:59:59", "2024-01-01 00:00:00")


def test_millis_instant(spark):
    from loglift.functions import millis_timestamp

    got = _one(spark, millis_timestamp("x"), 1704067199999, "bigint")
    assert got == dt.datetime(2023, 12, 31, 23, 59, 59, 999000)


def test_escapes_are_undone_over_the_whole_text(spark):
    """Made-up lines: quotes that were never escaped, text after the object, escaped backslashes."""
    from loglift.functions.jsontext import decode_record_text, is_json_object

    lines = {r'"{"name":"a"}"': True, r'"{\"name\":\"a\"}" x': False, r'"{\"name\":\"a\\\"b\\\\\"}"': True,
             r'"{\"name\":\"a\"}"': True, r'"{\"name\":\"a\"} x"': False, r'"{\"name\":\"a\"\"': False}
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    found = {r.line: r.ok for r in rows.select("line", is_json_object(decode_record_text("line")).alias("ok")).collect()}
    assert found == lines


def test_registered_cast_agrees_with_the_column_function(spark):
    from loglift.functions.registry import register_functions

    register_functions(spark)
    rows = spark.createDataFrame([(v,) for v in ["12\n", "12", " 7.9 ", "-.5", "x", "", None]], "t string")
    assert all(r[0] == r[1] for r in rows.select(F.expr("lenient_long(t)"), lenient_long("t")).collect())
