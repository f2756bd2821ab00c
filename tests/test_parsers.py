import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reelhouse.functions import (
    null_if_token,
    parse_bigint,
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_double,
    round_half_up,
    strip,
)


def _col(spark, values, fn, schema="x string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, " + schema)
    return [r[0] for r in df.orderBy("i").select(fn(F.col("x"))).collect()]


def test_null_tokens_exact(spark):
    got = _col(spark, ["", "nan", " ", "[]", "None", "none", "NaT", "NULL", "n/a", "x"], null_if_token)
    assert got == [None, None, " ", "[]", None, "none", "NaT", None, None, "x"]


def test_strip_unicode_space(spark):
    got = _col(spark, ["  a b \t", "　x ", "\x1fy\n"], strip)
    assert got == ["a b", "x", "y"]


def test_bigint(spark):
    vals = ["12", "12.0", "1e3", "-1", " 7 ", "12.5", "abc", "1,000", "1d", None, "99999999999999999999", ".5", "1e-30"]
    assert _col(spark, vals, parse_bigint) == [12, 12, 1000, -1, 7, None, None, None, None, None, None, None, None]


def test_double(spark):
    vals = ["7.5", "1e3", ".5", "NaN", "Infinity", "1d", "-0.25", "12."]
    assert _col(spark, vals, parse_double) == [7.5, 1000.0, 0.5, None, None, None, -0.25, 12.0]


def test_decimal_half_up(spark):
    vals = ["0.005", "-0.005", "1.2345e+08", "123.00", "1,000", "1" + "0" * 19]
    got = _col(spark, vals, lambda c: parse_decimal(c, 20, 2))
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("123450000.00"), Decimal("123.00"), None, None]


def test_date(spark):
    vals = ["2020-02-29", "2020-02-30", "10/15/1999", "2020", "NaT", " 1799-12-31 ", "2051-01-01"]
    assert _col(spark, vals, parse_date) == [
        dt.date(2020, 2, 29), None, None, None, None, dt.date(1799, 12, 31), dt.date(2051, 1, 1)
    ]


def test_boolean(spark):
    vals = ["True", "FALSE", "1", "0", " true ", "yes", "t", "no", None]
    assert _col(spark, vals, parse_boolean) == [True, False, True, False, True, None, None, None, None]


def test_round_half_up_on_decimal_value(spark):
    got = _col(spark, [7.125, 2.675, -1.005, 0.0], lambda c: round_half_up(c, 2), "x double")
    assert got == [7.13, 2.68, -1.01, 0.0]
