"""Lenient number parsing, blank tests, splitting and keyword lengths."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adlens.functions.number_parsing import double_parse_state, int_parse_state, java_double, java_int
from adlens.functions.text import is_blank, java_trim, split_keep_inner, utf16_length

INTS = [("7", 7), ("+7", 7), ("-7", -7), ("007", 7), ("", 0), (" 1", 0), ("1.5", 0), ("1e2", 0),
        ("x", 0), ("2147483648", 0), ("2147483647", 2147483647), ("-2147483648", -2147483648),
        ("٣", 0), (None, 0)]
DOUBLES = [("1.5", 1.5), (" 1.5 ", 1.5), ("1e3", 1000.0), ("1d", 1.0), ("1.5F", 1.5), (".5", 0.5),
           ("1.", 1.0), ("+.5e-3f", 0.0005), ("", 0.0), ("x", 0.0), ("nan", 0.0), ("inf", 0.0),
           ("INF", 0.0), ("0x1p3", 0.0), ("1e", 0.0), ("1,5", 0.0), ("Infinity", math.inf),
           ("-Infinity", -math.inf), ("1e400", math.inf), ("\t2.5\n", 2.5), (None, 0.0)]


def test_integers_follow_java(spark):
    df = spark.createDataFrame(INTS, "s string, expected int")
    for s, got, expected in df.select("s", java_int(F.col("s")).alias("v"), "expected").collect():
        assert got == expected, s


def test_doubles_follow_java(spark):
    df = spark.createDataFrame(DOUBLES, "s string, expected double")
    for s, got, expected in df.select("s", java_double(F.col("s")), "expected").collect():
        assert got == expected, s
    nan = spark.createDataFrame([("NaN",), ("+NaN",), (" NaN ",)], "s string")
    assert all(math.isnan(r[0]) for r in nan.select(java_double(F.col("s"))).collect())


def test_parse_states(spark):
    df = spark.createDataFrame([("",), ("12",), ("1.5",), ("nan",), ("NaN",)], "s string")
    got = df.select(int_parse_state(F.col("s")), double_parse_state(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [("empty", "empty"), ("ok", "ok"), ("bad", "ok"),
                                       ("bad", "bad"), ("bad", "ok")]


@pytest.mark.parametrize("text,blank", [
    (None, True), ("", True), (" ", True), ("\t", True), ("　", True), (" \n\r", True),
    (" ", False), ("a", False), (" a ", False), (" ", False),
])
def test_blank_is_java_whitespace(spark, text, blank):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(is_blank(F.col("s"))).first()[0] is blank


def test_split_like_java(spark):
    cases = [("a,b", ["a", "b"]), (",X", ["", "X"]), ("a,,b", ["a", "", "b"]), ("a,", ["a"]),
             (",,,", []), ("", [""]), ("a, b", ["a", " b"])]
    df = spark.createDataFrame(cases, "s string, expected array<string>")
    for s, got, expected in df.select("s", split_keep_inner(F.col("s"), ","), "expected").collect():
        assert got == expected, s


def test_trimmed_utf16_length(spark):
    df = spark.createDataFrame([(" the",), ("\tab\x01",), ("ninechars",), ("😀ab",), ("综艺节目",)], "s string")
    got = [r[0] for r in df.select(utf16_length(java_trim(F.col("s")))).collect()]
    assert got == [3, 2, 9, 4, 4]
