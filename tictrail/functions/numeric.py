"""Exact rounding of means, halves away from zero.

Means of integer scores and tic spans are rounded from their integer sum S
and count n with integer arithmetic only, so no binary fraction can push a
true half to the wrong side: round(S / n, d) = sign(S) * floor((2 * 10^d * |S| + n) / (2n)) / 10^d.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rounded_mean(total: str | Column, count: str | Column, decimals: int) -> Column:
    """Mean total / count of integers rounded to `decimals`, halves away from zero; null when count is 0.

    The arithmetic runs on decimal(38,0), exact far beyond any long sum.
    """
    dec = "decimal(38,0)"
    s = _c(total).cast(dec)
    n = _c(count).cast(dec)
    scale = 10**decimals
    num = F.lit(2 * scale).cast(dec) * F.abs(s) + n
    den = F.lit(2).cast(dec) * n
    quotient = (num - F.pmod(num, den)) / den
    signed = F.when(s < 0, -quotient).otherwise(quotient)
    return F.when(n > 0, signed.cast("double") / F.lit(float(scale)))


def round_half_away(col: str | Column, decimals: int) -> Column:
    """Rounds a double half away from zero at its shortest decimal form, as SQL numeric rounding does."""
    return F.round(_c(col), decimals)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))
