"""Exact money arithmetic and half-up rounding.

Money columns are doubles holding whole cents. Summing doubles and rounding
the average with `round` gives answers that depend on summation order and
on binary representation (1.005 is stored below 1.005). Aggregates therefore
work on integer cents and round with integer arithmetic, half up (away from
zero), and convert to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(col: Column) -> Column:
    """Cents of a money amount held as a double, rounded half up from the
    decimal value the double stands for (1.005 gives 101, not the 100 that
    rounding its binary value would give). NaN gives NULL."""
    return F.round(col.try_cast("decimal(38,10)") * 100, 0).cast("long")


def half_up_div(num: Column, den: Column) -> Column:
    """num / den rounded half up (away from zero) to an integer; NULL when den
    is 0 or NULL. num and den are integers of up to 30 digits, den non-negative;
    the quotient must fit a long."""
    num, den = num.cast("decimal(36,0)"), F.when(den > 0, den).cast("decimal(36,0)")
    mag = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -mag).otherwise(mag)


def cents_to_money(cents: Column) -> Column:
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast("double")


def r2_sum(cents_sum: Column) -> Column:
    """A cents sum as a money double."""
    return cents_to_money(cents_sum)


def r2_avg(cents_sum: Column, n: Column) -> Column:
    """Average of cents, rounded half up to whole cents, as money."""
    return cents_to_money(half_up_div(cents_sum, n))


def r_ratio(num: Column, den: Column, scale: int, places: int) -> Column:
    """scale * num / den rounded half up to `places` decimals, as a double;
    NULL when den is 0 or NULL. num and den are integer counts or cents."""
    factor = 10 ** places
    q = half_up_div(num.cast("decimal(30,0)") * (scale * factor), den)
    return (q.cast("decimal(38,0)") / F.lit(factor)).cast("double")


def r2_mean_of_counts(total: Column, n: Column) -> Column:
    """Average of integer counts rounded half up to 2 places."""
    return r_ratio(total, n, 1, 2)
