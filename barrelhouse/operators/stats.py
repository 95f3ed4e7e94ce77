"""Correlation and least-squares building blocks as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over the group's rows; null below two rows or for a constant side.

    Constancy is tested exactly with min and max, so rounding never turns a constant
    column into a huge correlation.
    """
    xc, yc = _c(x), _c(y)
    defined = (F.count(F.lit(1)) >= 2) & (F.min(xc) < F.max(xc)) & (F.min(yc) < F.max(yc))
    return F.when(defined, F.covar_samp(xc, yc) / (F.stddev_samp(xc) * F.stddev_samp(yc)))


def line_fit(x: str | Column, y: str | Column) -> dict[str, Column]:
    """Least-squares ``y = intercept + slope * x``; null below two rows or for constant x."""
    xc, yc = _c(x), _c(y)
    defined = (F.count(F.lit(1)) >= 2) & (F.min(xc) < F.max(xc))
    slope = F.covar_samp(xc, yc) / F.var_samp(xc)
    return {
        "slope": F.when(defined, slope),
        "intercept": F.when(defined, F.avg(yc) - slope * F.avg(xc)),
    }
