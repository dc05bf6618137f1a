"""Exact decimal rounding of ratios, computed in integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from migrawatch.functions.paths import col_


def ratio_half_even(num: Column | str, den: Column | str, scale: int = 100, digits: int = 1) -> Column:
    """``scale * num / den`` rounded to ``digits`` decimals, ties to even.

    The quotient is formed in integers, so a tie is a true tie of the
    rational value and never an artefact of binary floating point. Null
    when ``den`` is 0 or null.
    """
    n = col_(num).cast("long")
    d = F.nullif(col_(den).cast("long"), F.lit(0).cast("long"))
    factor = 10**digits
    scaled = n * F.lit(scale * factor)
    # Non-negative operands: the remainder is exact and the quotient an integer.
    q = ((scaled - scaled % d) / d).cast("long")
    r = scaled - q * d
    up = (F.lit(2) * r > d) | ((F.lit(2) * r == d) & (q % 2 == 1))
    rounded = q + F.when(up, 1).otherwise(0)
    return rounded.cast("double") / F.lit(float(factor))
