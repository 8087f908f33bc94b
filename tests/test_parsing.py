"""Landed-line parsing against Python's csv module and number rules."""

from __future__ import annotations

import csv
import math
import re

from pyspark.sql import functions as F

from fleetlens.functions.formatting import fixed4
from fleetlens.functions.parsing import (clean_line, csv_fields, parse_decimal, parse_integer,
                                         unquote)

# Made-up landed lines covering quoting, spacing, BOM, CRLF and junk.
LINES = [
    "﻿51,Dune-0000051", "48,", "64,\"Ørnulf-0000064\"\r", "672496\r", "\r",
    "66,\"The \"\"Zephyr\"\" one\"", " 17 ,x", "17.0,x", "x123,y", "+7,z", "-0,z", " ",
    "1,2,3", "\"1.5\",\"2.5\"", "1d,2", "0x1A,5", "nan,1", "inf,-Infinity", "NaN,NULL",
    "1e400,2", "4.5e+03,.5", "1.,2", ",", "a,\"b,c\"", "99999999999999999999,x",
]


def _py_fields(text):
    return next(csv.reader([text])) if text != "" else []


def _py_int(s):
    return int(s) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", s) and -2**63 <= int(s) < 2**63 else None


def _py_float(s):
    ok = re.fullmatch(r"\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|inf|infinity|nan)\s*",
                      s, re.IGNORECASE)
    return float(s) if ok else None


def test_fields_and_numbers_match_python(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line STRING")
    out = df.select("line", clean_line(F.col("line")).alias("raw")).select(
        "line", "raw", F.transform(csv_fields(F.col("raw")), unquote).alias("f"))
    out = out.select("line", "raw", "f",
                     F.transform("f", lambda c: parse_integer(c)).alias("ints"),
                     F.transform("f", lambda c: parse_decimal(c)).alias("dbls"))
    for r in out.collect():
        text = r.line.removeprefix("﻿").removesuffix("\r")
        assert r.raw == text
        if text == "":
            continue
        expect = _py_fields(text)
        assert list(r.f) == expect, (text, r.f, expect)
        assert list(r.ints) == [_py_int(x) for x in expect], text
        for got, want in zip(r.dbls, [_py_float(x) for x in expect]):
            if want is None or got is None:
                assert got == want, (text, got, want)
            elif math.isnan(want):
                assert math.isnan(got)
            else:
                assert got == want, (text, got, want)


def test_fixed4_rounds_the_exact_binary_value(spark):
    vals = [0.03125, 0.19996, 0.2, 12345.6789, 1234567.25, 0.00005, 2.5e-05, 0.0, 3.14159265,
            1e-9, 98765.43215, 0.123449999]
    df = spark.createDataFrame([(v,) for v in vals], "v DOUBLE")
    got = [r[0] for r in df.select(fixed4(F.col("v"))).collect()]
    for v, g in zip(vals, got):
        scaled = v * 1e4
        near_boundary = abs(scaled - math.floor(scaled) - 0.5) <= 1e-9 * max(abs(scaled), 1e-300)
        if near_boundary:
            assert g in (f"{math.floor(scaled) / 1e4:.4f}", f"{math.ceil(scaled) / 1e4:.4f}")
        else:
            assert g == f"{v:.4f}", (v, g)
    assert got[0] == "0.0312" and got[1] == "0.2000" and "," not in got[4]


def test_fields_of_any_length(spark):
    long_text, quotes = "x" * 1_000_000, '""' * 10_000
    lines = [f'1,"{long_text}"', f'2,"{quotes}"', '3,"a"",b', '4,"x,y""z,w']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(
        F.transform(csv_fields(F.col("line")), unquote).alias("f")).collect()
    assert [r.f for r in rows] == [["1", long_text], ["2", '"' * 10_000], ["3", 'a"', "b"], ["4", 'x,y"z', "w"]]


def test_any_white_space_around_numbers(spark):
    row = spark.createDataFrame([("\u00a07\u2003", "\u00a01.5 ")], "i string, d string").select(
        parse_integer(F.col("i")), parse_decimal(F.col("d"))).first()
    assert tuple(row) == (7, 1.5)
