"""One-decimal rounding as the reports define it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scaling by a million and rounding recovers a value written with up to six
#: decimals, more than any sensor gives, as an exact integer.
UNIT_SCALE = 1_000_000


def r1(x: Column | str) -> Column:
    """Round a double to one decimal, ties to even, and turn -0.0 into 0.0.

    ``rint(x * 10) / 10`` rounds the scaled double, which is what rolling
    averages of doubles need.
    """
    c = F.col(x) if isinstance(x, str) else x
    return F.rint(c * 10) / 10 + F.lit(0.0)


def exact_units(x: Column | str, scale: int = UNIT_SCALE) -> Column:
    """A double as an exact whole number of ``1/scale`` units (a long).

    Summing these longs is exact and independent of row order, unlike a
    double sum, so means do not move with partitioning.  With ANSI mode on
    (Spark's default) an overflowing sum fails instead of wrapping; at the
    default scale that takes about 10^9 readings in one group.
    """
    c = F.col(x) if isinstance(x, str) else x
    return F.rint(c * F.lit(float(scale))).cast("long")


def exact_mean_r1(units_sum: Column, n: Column, scale: int = UNIT_SCALE) -> Column:
    """r1 of the exact mean ``units_sum / (n * scale)``; null when ``n`` is 0.

    Integer arithmetic: with ``q, rem = divmod(10 * |units_sum|, n * scale)``
    the result moves up when ``rem`` is over half the divisor, or exactly half
    and ``q`` is odd (ties to even).  ``q`` is ten times the mean, small
    enough that the division of the exact multiple ``num - rem`` is exact.
    """
    num = F.abs(units_sum).cast("long") * F.lit(10)
    den = n.cast("long") * F.lit(scale)
    rem = F.pmod(num, den)
    quotient = F.rint((num - rem) / den).cast("long")
    twice = rem * F.lit(2)
    bump = (F.when(twice > den, 1)
            .when((twice == den) & (F.pmod(quotient, F.lit(2)) == 1), 1)
            .otherwise(0))
    rounded = (quotient + bump).cast("double") / 10
    signed = F.when(units_sum < 0, -rounded).otherwise(rounded) + F.lit(0.0)
    return F.when(n > 0, signed)
