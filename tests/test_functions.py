"""Column expressions on hand-worked cases."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobscope.functions import (
    base_code,
    capped,
    guarded_share,
    major_group,
    minmax,
    normalize_title,
    parse_number,
    quadrant_label,
    round_half_even,
    row_mean,
    strip_text,
    truncate_label,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_codes(spark):
    assert one_col(spark, [" 11-1011.03 ", "11-1011", "11-1011.00\t", None], base_code) == [
        "11-1011", "11-1011", "11-1011", None]
    assert one_col(spark, ["11-1011", "00-0000"], major_group) == ["11", "00"]


def test_strip_unicode_space(spark):
    assert one_col(spark, ["  a b\t", "\tx\n"], strip_text) == ["a b", "x"]


def test_normalize_title(spark):
    raw = ["Helpers--Roofers, General", "\u00a0Cooks, Head\t", "Cooks\u00a0Head", None]
    got = one_col(spark, raw, normalize_title)
    assert got == ["helpers  roofers general", "cooks head", "cooks\u00a0head", None]


def test_parse_number(spark):
    values = ["1,234", "#", "**", "–", "-5", "12#", "nan", "1d", "inf", "+3.5", ".5", None, "7."]
    assert one_col(spark, values, parse_number) == [1234.0, None, None, None, -5.0, None, None, None, None,
                                                   3.5, 0.5, None, 7.0]
    assert one_col(spark, ["1,234", "2.5"], lambda c: parse_number(c, drop_commas=False)) == [None, 2.5]


def test_minmax_cases(spark):
    def scaled(values):
        df = spark.createDataFrame([(v,) for v in values], "x double")
        stats = df.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).select(F.struct("lo", "hi")).scalar()
        return [r[0] for r in df.withColumn("s", stats).select(minmax("x", F.col("s.lo"), F.col("s.hi"))).collect()]

    assert scaled([10.0, 20.0, None, 30.0]) == [0.0, 0.5, None, 1.0]
    assert scaled([7.0, None, 7.0]) == [0.5, 0.5, 0.5]
    assert scaled([None, None]) == [None, None]


def test_row_mean_and_share(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, None)], "a double, b double, c double")
    assert [r[0] for r in df.select(row_mean(["a", "b", "c"])).collect()] == [2.0, None]
    df2 = spark.createDataFrame([(3.5, 0.5), (None, 1.0), (0.0, 0.0)], "c double, p double")
    got = [r[0] for r in df2.select(guarded_share("p", "c")).collect()]
    assert got == [0.125, 0.5, 0.5]


def test_labels(spark):
    assert one_col(spark, ["A" * 22, "B" * 23, None], lambda c: truncate_label(c, 22)) == ["A" * 22, "B" * 22 + "..", None]
    df = spark.createDataFrame([(0.5, 0.5), (0.49, 0.2), (0.7, None)], "a double, q double")
    assert [r[0] for r in df.select(quadrant_label("a", "q")).collect()] == [
        "High AI, High Quality", "Low AI, Low Quality", "High AI, High Quality"]
    assert one_col(spark, [700000.0, 1000.0, None], lambda c: capped(c / 1000.0, 500.0), "double") == [500.0, 1.0, None]


def test_round_half_even_known(spark):
    got = one_col(spark, [0.5015, 0.4345, 0.0625, 2.5, 3.5, -0.0625], lambda c: round_half_even(c, 3), "double")
    assert got == [0.501, 0.434, 0.062, 2.5, 3.5, -0.062]
    assert one_col(spark, [2.5, 3.5, 128241650.5], lambda c: round_half_even(c, 0), "double") == [2.0, 4.0, 128241650.0]


def exact(x: float, places: int) -> float:
    return float(Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN))


@settings(max_examples=30, deadline=None)
@given(st.lists(
    st.one_of(
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
        st.integers(min_value=-10**6, max_value=10**6).map(lambda k: k / 2000.0),
    ),
    min_size=1, max_size=40,
))
def test_round_half_even_matches_exact_decimal(spark, values):
    got = one_col(spark, values, lambda c: round_half_even(c, 3), "double")
    assert got == [exact(v, 3) for v in values]
