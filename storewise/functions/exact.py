"""Exact decimal ratios.

Spark's decimal division keeps at least six fractional digits and then rounds, so
rounding its quotient again to k places can round twice (0.0049996 becomes 0.005000
and then 0.01).  Doubles are worse.  ``ratio`` therefore rounds with one integral
division on exact decimals:

    ratio(n, d, k) = sign(n*d) * ((2*|n|*10^k + |d|) div (2*|d|)) * 10^-k

which is n/d rounded half away from zero to k places, for integer and decimal
inputs alike.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def times_power_of_ten(q: Column, k: int) -> Column:
    """q * 10^-k as decimal(38, k), exactly."""
    return (q.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-k))).cast(f"decimal(38,{k})")


def ratio(n, d, k: int) -> Column:
    """n / d rounded half away from zero to k places, as decimal(38, k).

    NULL when d is 0 or either side is NULL.
    """
    n, d = _col(n), _col(d)
    two_scale = F.lit(Decimal(2 * 10**k))
    q = F.call_function("div", F.abs(n) * two_scale + F.abs(d), F.abs(d) * F.lit(Decimal(2)))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d == 0, F.lit(None)).otherwise(times_power_of_ten(signed, k)).cast(
        f"decimal(38,{k})"
    )
