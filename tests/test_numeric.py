"""Exact means and ratios against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.numeric import exact_mean, rounded_ratio


def half_up(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_mean_of_many_zeros_and_one_hundred(spark):
    df = spark.createDataFrame([(Decimal("100.00"),)] + [(Decimal("0.00"),)] * 20000, "x decimal(12,2)")
    assert df.agg(exact_mean("x", 2, 2).alias("m")).first().m == Decimal("0.00")


def test_rate_of_flags(spark):
    df = spark.createDataFrame([(1,)] * 23 + [(0,)] * 57, "x int")
    assert df.agg(exact_mean("x", 0, 1, times=100).alias("m")).first().m == Decimal("28.8")


def test_mean_skips_nulls_and_empty_is_null(spark):
    df = spark.createDataFrame([(None,), (Decimal("1.5"),), (Decimal("2.0"),)], "x decimal(12,2)")
    assert df.agg(exact_mean("x", 2, 1).alias("m")).first().m == Decimal("1.8")
    empty = spark.createDataFrame([(None,)], "x decimal(12,2)")
    assert empty.agg(exact_mean("x", 2, 1).alias("m")).first().m is None


amounts = st.lists(st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False, allow_infinity=False),
                   min_size=1, max_size=30)


@settings(max_examples=25, deadline=None)
@given(values=amounts, places=st.integers(0, 3), times=st.sampled_from([1, 100]))
def test_exact_mean_matches_decimal(spark, values, places, times):
    df = spark.createDataFrame([(v,) for v in values], "x decimal(12,2)")
    from decimal import localcontext

    got = df.agg(exact_mean("x", 2, places, times).alias("m")).first().m
    exact = sum(values) * times
    # At 60 digits the decimal quotient is exact to far beyond the rounding position.
    with localcontext() as ctx:
        ctx.prec = 60
        expected = half_up(exact / Decimal(len(values)), places)
    assert got == expected


@settings(max_examples=25, deadline=None)
@given(num=st.integers(-10**9, 10**9), den=st.integers(1, 10**6), places=st.integers(0, 2))
def test_rounded_ratio_matches_decimal(spark, num, den, places):
    from decimal import localcontext

    row = spark.range(1).select(rounded_ratio(F.lit(num), F.lit(den), places, 0).alias("r")).first()
    with localcontext() as ctx:
        ctx.prec = 60
        assert row.r == half_up(Decimal(num) / Decimal(den), places)
