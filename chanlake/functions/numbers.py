"""Rounding rules the reports must reproduce exactly.

Three different rules are in use:
  * mean views: exact mean rounded to 2 places, halves away from zero, as a decimal;
  * image share: Python's round(x, 1) of a double (ties decided on the double's exact binary value);
  * detector confidence: half-even rounding to 4 places (`bround`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_away(total: Column, count: Column, scale: int = 2, precision: int = 12) -> Column:
    """Exact mean total/count rounded to `scale` places, halves away from zero, as decimal(precision, scale).

    Works on the integer sum and count, so there is no intermediate rounding: with q = 10**scale,
    round(total/count) = sign(total) * floor((2*q*|total| + count) / (2*count)).
    """
    q = 10 ** scale
    t = total.cast("decimal(38,0)")
    units = F.signum(t) * F.floor((F.abs(t) * (2 * q) + count) / (count * 2).cast("decimal(38,0)"))
    return F.when(count > 0, (units.cast("decimal(38,0)") / F.lit(q)).cast(f"decimal({precision},{scale})"))


def percent_python_round1(part: Column, whole: Column) -> Column:
    """100*part/whole as a double, rounded to 1 place exactly as Python's round(x, 1) does.

    Python decides ties on the exact binary value of x. With integers part and whole, a decimal tie
    only happens when m = 2000*part/whole is an odd integer; then x is the double nearest to m/20,
    and the sign of 20*x - m (computed exactly below: 16*x and 4*x are exact scalings and both
    subtractions cancel exactly) says whether x lies above or below the tie. Everywhere else the
    half-even `bround` of the double gives the same digit.
    """
    x = F.lit(100.0) * part.cast("double") / whole.cast("double")
    scaled = part.cast("decimal(38,0)") * 2000
    tie = (scaled % whole == 0) & ((F.floor(scaled / whole) % 2) == 1)
    m = F.floor(scaled / whole).cast("double")
    side = F.signum((F.lit(16.0) * x - m) + F.lit(4.0) * x)
    return F.when(whole == 0, F.lit(None).cast("double")) \
        .when(tie & (side != 0), (m + side) / F.lit(20.0)) \
        .otherwise(F.bround(x, 1))


def percent(part: Column, whole: Column) -> Column:
    """100*part/whole as an unrounded double."""
    return F.lit(100.0) * part.cast("double") / whole.cast("double")
