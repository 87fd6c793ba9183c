"""Exact rounding of quotients.

Rates are ratios of integer counters to integer microseconds. Computing them in
floating point and then rounding mis-rounds exact ties (0.605 is stored as
0.60499...). These helpers round the exact quotient half away from zero using
decimal integer arithmetic, then return a double.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def as_fraction(value: float | int | str | Decimal) -> tuple[int, int]:
    """A decimal parameter such as an uplift of 1.1 as an exact (numerator, denominator)."""
    frac = Fraction(Decimal(str(value)))
    return frac.numerator, frac.denominator


def _exact_round_ratio(n: Column, d: Column, places: int) -> Column:
    """Half-away rounding of n/d in decimal integer arithmetic (n, d integer-valued)."""
    scale = 10 ** places
    abs_n = F.abs(n)
    abs_d = F.nullif(F.abs(d), F.lit(0).cast(_WIDE))
    q = F.call_function("div", abs_n * F.lit(2 * scale).cast(_WIDE) + abs_d,
                        abs_d * F.lit(2).cast(_WIDE))
    negative = (n < 0) != (d < 0)
    return F.when(negative, -q).otherwise(q).cast("double") / F.lit(float(scale))


# A double quotient carries a relative error of a few 1e-16; when the scaled value's
# fraction is farther than this (relative to the value) from one half, rounding the
# double gives the same result as rounding the exact quotient.
_TIE_MARGIN = 1e-12


def round_ratio(num: Column, den: Column, places: int = 0, num_factor: int = 1,
                den_factor: int = 1) -> Column:
    """round(num x num_factor / (den x den_factor), places), half away from zero, for
    integer-valued columns and integer factors.

    NULL when either input is NULL or ``den`` is 0. Most rows are decided in double
    arithmetic; only quotients within a relative 1e-12 of a rounding boundary take
    the exact decimal path, so exact ties such as 0.605 still round to 0.61.
    """
    n = num.cast(_WIDE) * F.lit(num_factor).cast(_WIDE)
    d = den.cast(_WIDE) * F.lit(den_factor).cast(_WIDE)
    scale = float(10 ** places)
    scaled = (F.try_divide(num.cast("double") * F.lit(float(num_factor)),
                           den.cast("double") * F.lit(float(den_factor))) * F.lit(scale))
    mag = F.abs(scaled)
    frac = mag - F.floor(mag)
    near_tie = F.abs(frac - F.lit(0.5)) <= F.lit(_TIE_MARGIN) * F.greatest(mag, F.lit(1.0))
    fast = F.signum(scaled) * F.floor(mag + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)
    return (F.when(den == 0, F.lit(None).cast("double"))
             .when(near_tie, _exact_round_ratio(n, d, places) + F.lit(0.0))
             .otherwise(fast))


def to_cents(x: Column, places: int = 2) -> Column:
    """A double already rounded to ``places`` as an exact integer of 10^-places units."""
    return F.round(x * F.lit(10 ** places)).cast("long")
