"""Ratios and dispersion measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ripple.functions.text import _col


def ratio_or_zero(numerator: Column | str, denominator: Column | str,
                  guard: Column | str | None = None) -> Column:
    """``numerator / denominator`` when ``guard > 0``, else 0.0.

    The guard defaults to the denominator.  A zero denominator under a positive
    guard gives NULL rather than an error; placeholder counts of -1 pass
    through and give negative ratios.
    """
    g = _col(guard) if guard is not None else _col(denominator)
    return F.when(g > 0, F.try_divide(_col(numerator).cast("double"),
                                      _col(denominator).cast("double"))).otherwise(F.lit(0.0))


def burstiness(std: Column | str, mean: Column | str) -> Column:
    """Goh-Barabasi burstiness ``(sigma - mu) / (sigma + mu)``.

    NULL when the deviation is NULL or both terms are 0.
    """
    s, m = _col(std), _col(mean)
    return F.try_divide(s - m, s + m)
