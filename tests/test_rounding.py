"""Exact half-up rounding against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.rounding import exact_mean, exact_sum, half_up_div


def expected_round(n: int, d: int, scale: int) -> float:
    q = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return float(q)


def test_half_up_ties_and_signs(spark):
    cases = [(5, 2, 0), (-5, 2, 0), (1005, 1000, 2), (-1005, 1000, 2), (2, 3, 2), (-2, 3, 2), (0, 7, 2), (7, -2, 0)]
    df = spark.createDataFrame(cases, "n long, d long, s int")
    got = [
        df.where(F.col("s") == s).select(half_up_div(F.col("n"), F.col("d"), s)).collect()
        for s in sorted({c[2] for c in cases})
    ]
    flat = [r[0] for g in got for r in g]
    want = [expected_round(n, d, s) for s in sorted({c[2] for c in cases}) for n, d, c_s in cases if c_s == s]
    assert flat == want


def test_division_by_zero_is_null(spark):
    row = spark.range(1).select(half_up_div(F.lit(5), F.lit(0), 2).alias("x")).first()
    assert row.x is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=40))
def test_mean_and_sum_of_cents_are_exact(spark, cents):
    # Made-up amounts in cents, turned into two-decimal doubles.
    df = spark.createDataFrame([(c / 100,) for c in cents], "x double")
    got = df.agg(exact_mean("x").alias("m"), exact_sum("x").alias("s")).first()
    assert got.m == expected_round(sum(cents), len(cents) * 100, 2)
    assert got.s == expected_round(sum(cents), 100, 2)


def test_only_nulls_give_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    got = df.agg(exact_mean("x").alias("m"), exact_sum("x").alias("s")).first()
    assert got.m is None and got.s is None
