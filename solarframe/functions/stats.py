"""Statistics expressions that stay defined under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value, or null when it is NaN; aggregates over it skip NaN as they skip null."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def is_daytime(ghi: str | Column = "ghi", nan_is_day: bool = True) -> Column:
    """Daylight means positive global horizontal irradiance.

    Spark orders NaN above every number, so ``NaN > 0`` holds and a NaN reading counts as daytime unless
    ``nan_is_day`` is false.
    """
    g = _col(ghi)
    return (g > 0) if nan_is_day else ((g > 0) & ~F.isnan(g))


def pearson(x: str | Column, y: str | Column, skip_nan: bool = False) -> Column:
    """Pearson correlation over rows where both values are non-null.

    Null when fewer than two pairs exist (a single pair's NaN included) or a variance is zero, instead of the division error that
    ``corr`` raises under ANSI mode; NaN when a used value is NaN, unless ``skip_nan`` drops such pairs
    too. The co-moments are partial aggregates, so one pass serves any number of pairs.
    """
    xc, yc = _col(x), _col(y)
    if skip_nan:
        keep = ~F.isnan(xc) & ~F.isnan(yc)
        xc, yc = F.when(keep, xc), F.when(keep, yc)
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    return F.when(F.regr_count(yc, xc) >= 2, F.try_divide(sxy, F.sqrt(sxx * syy)))
