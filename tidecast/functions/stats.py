"""Statistical helpers expressed as native aggregates and column maths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def adjusted_skewness(x: Column, window=None) -> Column:
    """Bias-adjusted sample skewness (NULLs skipped).

    ``g1 * sqrt(n(n-1)) / (n-2)`` with ``g1 = m3 / m2^1.5`` from population
    moments; NULL with fewer than 3 values, 0 when every value is equal.
    Spark's ``skewness`` is ``g1`` and is NULL for a constant column.  With
    ``window`` the statistic is a window aggregate (joined back for free).
    """
    n, g1, sd = F.count(x), F.skewness(x), F.stddev_pop(x)
    if window is not None:
        n, g1, sd = n.over(window), g1.over(window), sd.over(window)
    n = n.cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(sd == 0, F.lit(0.0))
        .otherwise(F.coalesce(g1, F.lit(0.0)) * F.sqrt(n * (n - 1)) / (n - 2))
    )


def trailing(agg, col: Column, window, n: int) -> Column:
    """``agg`` over a trailing frame, NULL unless all ``n`` rows have a value.

    Spark aggregates partial frames; requiring ``count == n`` reproduces the
    all-or-nothing rule of a fixed-size rolling window.
    """
    return F.when(F.count(col).over(window) == n, agg(col).over(window))
