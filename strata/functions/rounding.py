"""Exact, half-up rounding of money, distances and rates.

Doubles cannot hold most two-decimal amounts exactly, so sums and means of
doubles depend on the order of addition and round ties unpredictably.  Every
published figure is therefore computed on exact integers: each value is
converted to a whole number of millionths (``micros``), sums are exact
``DECIMAL(38,0)`` values, and the final quotient is rounded half away from
zero with integer division.  The result is returned as the double closest to
the rounded decimal, so it no longer depends on row order or partitioning.

NaN and infinite inputs have no decimal value; they become NULL and are
skipped like NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 10**6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def short_micros(c: Column | str) -> tuple[Column, Column]:
    """Whether a value is the double nearest to some millionths below 10**15, and these as a whole double.

    Such a double stands for that one decimal, so its millionths need no decimal
    arithmetic, which takes many times as long.
    """
    value = _col(c).try_cast("double")
    whole = F.rint(value * F.lit(float(MICROS_PER_UNIT)))
    return (F.abs(whole) < F.lit(1e15)) & (whole / F.lit(float(MICROS_PER_UNIT)) == value), whole


def micros(c: Column | str) -> Column:
    """The value as a whole number of millionths (DECIMAL(38,0)), NULL if not finite."""
    short, whole = short_micros(c)
    other = (_col(c).try_cast("decimal(28,6)") * F.lit(MICROS_PER_UNIT)).try_cast("decimal(38,0)")
    return F.when(short, whole.cast("bigint").cast("decimal(38,0)")).otherwise(other)


def half_up_div(numerator: Column, denominator: Column, scale: int) -> Column:
    """``round(numerator / denominator, scale)`` exactly, ties away from zero.

    Both sides must be whole numbers (integers or DECIMAL(p,0)).  NULL when
    either side is NULL or the denominator is zero.  Returns a double.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    abs_n, abs_d = F.abs(n), F.abs(d)
    magnitude = F.call_function("div", abs_n * F.lit(2 * 10**scale) + abs_d, abs_d * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -magnitude).otherwise(magnitude)
    quotient = n.cast("double") / F.nullif(d, F.lit(0)).cast("double")
    # Integer division gives a 64-bit number; larger quotients have no decimals a double could hold.
    exact = F.abs(quotient) < F.lit(9e18 / 10**scale)
    return F.when(exact, signed.cast("double") / F.lit(float(10**scale))).otherwise(quotient)


def short_half_up_div(numerator: Column, denominator: Column, scale: int) -> Column:
    """``half_up_div`` in 64-bit numbers: numerator * 10**scale within 4 * 10**18, denominator from 1 to 10**15."""
    magnitude = F.call_function(
        "div", F.abs(numerator) * F.lit(2 * 10**scale).cast("bigint") + denominator, denominator * F.lit(2).cast("bigint")
    )
    return F.when((numerator < 0) & (magnitude != 0), -magnitude).otherwise(magnitude).cast("double") / F.lit(float(10**scale))


def exact_sum(c: Column | str, scale: int = 2) -> Column:
    """Aggregate: the exact sum rounded half up to ``scale`` decimals; NULL if no value."""
    return half_up_div(F.sum(micros(c)), F.lit(MICROS_PER_UNIT), scale)


def exact_mean(c: Column | str, scale: int = 2) -> Column:
    """Aggregate: the exact mean of the non-NULL values rounded half up; NULL if none."""
    m = micros(c)
    return half_up_div(F.sum(m), F.count(m).cast("decimal(38,0)") * F.lit(MICROS_PER_UNIT), scale)


def unrounded_mean(c: Column | str) -> Column:
    """Aggregate: the exact sum of the non-NULL values divided by their count, as a double."""
    m = micros(c)
    return F.sum(m).cast("double") / (F.count(m).cast("double") * F.lit(float(MICROS_PER_UNIT)))


def exact_total(c: Column | str) -> Column:
    """Aggregate: the exact sum of the values as a double, no further rounding."""
    return F.sum(micros(c)).cast("double") / F.lit(float(MICROS_PER_UNIT))
