"""Exact money and ratio arithmetic on scaled integers.

Amounts carry two decimals and scores four, so summing them as scaled integers is
exact, and a half-up rounded mean or rate can be taken with integer division.  This
avoids the drift of summing doubles and the double rounding of a decimal quotient.
Every helper returns a Column and stays inside whole-stage codegen.
"""

from pyspark.sql import Column, functions as F

_WIDE = "decimal(38,0)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def scaled(col, decimals: int = 2) -> Column:
    """The value times 10**decimals as an exact integer (decimal(38,0)); null for NaN or infinity."""
    c = _c(col)
    return F.when(~F.isnan(c), F.round(c * (10 ** decimals), 0).try_cast(_WIDE))


def scaled_sum(col, decimals: int = 2) -> Column:
    """Exact sum of a scaled column, as decimal(38,0)."""
    return F.sum(scaled(col, decimals))


def unscale(units, decimals: int = 2) -> Column:
    """Turn an exact integer count of 10**-decimals units back into the nearest double."""
    return (_c(units).cast(_WIDE) / F.lit(10 ** decimals).cast(_WIDE)).cast("double")


def _exact_div(a: Column, b: Column) -> Column:
    """Integral quotient of a non-negative a by a positive b, exactly."""
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def half_up_div(num, den) -> Column:
    """num / den rounded half away from zero to an integer; null unless den is positive."""
    n = _c(num).cast(_WIDE)
    d = _c(den).cast(_WIDE)
    mag = _exact_div((F.abs(n) * 2 + d).cast(_WIDE), (d * 2).cast(_WIDE))
    return F.when(d > 0, F.when(n < 0, -mag).otherwise(mag))


def money(units) -> Column:
    """Exact cents to rupees as a double."""
    return unscale(units, 2)


def mean_half_up(units_sum, count, decimals: int = 2) -> Column:
    """Exact mean of scaled units, rounded half up to `decimals`, as a double; null when count is 0."""
    return F.when(_c(count) > 0, unscale(half_up_div(units_sum, count), decimals))


def ratio_pct_half_up(part, whole, decimals: int) -> Column:
    """100 * part / whole rounded half up to `decimals`, as a double; null when whole is 0."""
    p = _c(part).cast(_WIDE)
    return F.when(_c(whole) > 0, unscale(half_up_div(p * (100 * 10 ** decimals), whole), decimals))


def exact_ratio_key(num, den) -> Column:
    """A sort key that orders num / den exactly for counts up to 10**12.

    floor(num * 10**24 / den) separates any two distinct such fractions, and equal
    fractions get equal keys, which a double ratio does not guarantee at that scale.
    """
    n = _c(num).cast(_WIDE)
    d = _c(den).cast(_WIDE)
    return F.when(d > 0, _exact_div((n * F.lit("1" + "0" * 24).cast(_WIDE)).cast(_WIDE), d))
