"""Distribution profiles of the targets: skewness, log decision, histograms,
kernel densities and quantiles, per series.

All statistics are aggregates with map-side combining or window aggregates
over the series partition; nothing gathers a series' values in one place
beyond what an exact per-series quantile needs (at most one value per day).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.stats import adjusted_skewness

SERIES = ("store_id", "product_id")

# Grid points of the kernel density table and the kernel cut-off in bandwidths:
# beyond 9 bandwidths a Gaussian kernel is below 3e-18 of its peak.
DENSITY_POINTS = 200
KERNEL_REACH = 9.0


def target_skewness(clean: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Bias-adjusted skewness of revenue, cogs and log1p(revenue) per series."""
    return clean.groupBy(*keys).agg(
        F.count("revenue").cast("long").alias("n"),
        adjusted_skewness(F.col("revenue")).alias("revenue_skew"),
        adjusted_skewness(F.col("cogs")).alias("cogs_skew"),
        adjusted_skewness(F.log1p("revenue")).alias("log_revenue_skew"),
    )


def log_targets(clean: DataFrame, keys: Sequence[str] = SERIES, threshold: float = 1.0) -> DataFrame:
    """``Revenue_Log`` = log1p(revenue) where the series' revenue skewness exceeds
    ``threshold`` (else revenue unchanged); ``COGS_Log`` = log1p(cogs) always.
    The decision is recorded per row as ``revenue_logged``."""
    skew = adjusted_skewness(F.col("revenue"), Window.partitionBy(*keys))
    logged = F.coalesce(skew > threshold, F.lit(False))
    return clean.withColumn("revenue_logged", logged).select(
        *keys, "sale_date",
        F.when(F.col("revenue_logged"), F.log1p("revenue")).otherwise(F.col("revenue")).alias("Revenue_Log"),
        F.log1p("cogs").alias("COGS_Log"), "revenue_logged")


def inverse_targets(logged: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Back to money: expm1 where the log was applied; identity otherwise."""
    return logged.select(
        *keys, "sale_date",
        F.when(F.col("revenue_logged"), F.expm1("Revenue_Log")).otherwise(F.col("Revenue_Log")).alias("revenue_money"),
        F.expm1("COGS_Log").alias("cogs_money"))


def _scaled(clean: DataFrame, keys) -> DataFrame:
    """Non-NULL revenue per series on the 'raw' and 'log' (log1p) scales."""
    v = F.col("revenue")
    return clean.where(v.isNotNull()).select(
        *keys, F.explode(F.array(
            F.struct(F.lit("raw").alias("scale"), v.alias("x")),
            F.struct(F.lit("log").alias("scale"), F.log1p(v).alias("x")))).alias("_s")
    ).select(*keys, "_s.scale", "_s.x")


def target_histogram(clean: DataFrame, keys: Sequence[str] = SERIES, bins: int = 50) -> DataFrame:
    """Equal-width bins of raw and log1p revenue per series, empty bins included.

    Bin i spans [lo + (i-1)w, lo + iw); the maximum goes to the last bin and a
    constant series puts everything in bin 1 (w = 0).
    """
    vals = _scaled(clean, keys)
    grp = [*keys, "scale"]
    w = Window.partitionBy(*grp)
    lo, hi = F.min("x").over(w), F.max("x").over(w)
    width = (hi - lo) / bins
    idx = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - lo) / width).cast("int") + 1, F.lit(bins)))
    counts = vals.select(*grp, idx.alias("bin")).groupBy(*grp, "bin").agg(F.count(F.lit(1)).alias("count"))
    edges = vals.groupBy(*grp).agg(F.min("x").alias("lo"), F.max("x").alias("hi")).select(
        *grp, "lo", ((F.col("hi") - F.col("lo")) / bins).alias("w"),
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return edges.join(counts, [*grp, "bin"], "left").select(
        *grp, F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def target_density(clean: DataFrame, keys: Sequence[str] = SERIES, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of raw and log1p revenue on a fixed grid per series.

    Bandwidth ``h = s * n^(-1/5)`` (sample deviation s).  Each value adds its
    kernel only to the grid points within ``KERNEL_REACH`` bandwidths, so the
    work per value is bounded by the grid size and usually far below it; the
    contributions are summed by a map-side-combined aggregate.  Series with
    fewer than two values or no spread give no rows.
    """
    vals = _scaled(clean, keys)
    grp = [*keys, "scale"]
    w = Window.partitionBy(*grp)
    n = F.count("x").over(w)
    s = F.stddev_samp("x").over(w)
    staged = vals.select(*grp, "x", n.alias("n"), s.alias("s"),
                         F.min("x").over(w).alias("lo"), F.max("x").over(w).alias("hi")
                         ).where((F.col("n") >= 2) & (F.col("s") > 0))
    staged = staged.withColumns({
        "h": F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)),
        "step": (F.col("hi") - F.col("lo")) / (points - 1),
    })

    def grid_index(offset):
        return F.greatest(F.lit(0), F.least(F.lit(points - 1), F.when(F.col("step") == 0, 0).otherwise(
            F.floor((F.col("x") + offset - F.col("lo")) / F.col("step"))).cast("int")))

    reach = F.lit(KERNEL_REACH) * F.col("h")
    near = staged.select(
        *grp, "x", "n", "h", "lo", "hi", "step",
        F.explode(F.sequence(grid_index(-reach), grid_index(reach) + 1)).alias("grid_index"))
    near = near.where(F.col("grid_index") <= points - 1)
    gx = F.col("lo") + F.col("grid_index") * F.col("step")
    kernel = F.exp(-F.pow((gx - F.col("x")) / F.col("h"), 2) / 2)
    norm = F.lit(1.0 / math.sqrt(2 * math.pi)) / (F.col("n") * F.col("h"))
    contrib = near.select(*grp, "grid_index", (kernel * norm).alias("k"))
    # Every grid point appears even where no value reaches it.
    grid = staged.groupBy(*grp).agg(F.first("lo").alias("lo"), F.first("hi").alias("hi")).select(
        *grp, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    sums = contrib.groupBy(*grp, "grid_index").agg(F.sum("k").alias("density"))
    return grid.join(sums, [*grp, "grid_index"], "left").select(
        *grp, F.col("grid_index").cast("int").alias("grid_index"),
        (F.col("lo") + F.col("grid_index") * (F.col("hi") - F.col("lo")) / (points - 1)).alias("x"),
        F.coalesce("density", F.lit(0.0)).alias("density"))


def approx_caps(clipped: DataFrame, keys: Sequence[str] = SERIES, multiplier: float = 20.0,
                quantile: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Exact spike verdict with approximate quantile caps (mergeable sketches).

    ``percentile_approx`` returns a value of the column whose rank is within
    ``n / accuracy`` of the exact rank, and it combines partial sketches
    map-side, so it scales to series (or groups) of any size.
    """
    v = F.col("revenue")
    return clipped.groupBy(*keys).agg(
        F.count(v).alias("_n"),
        F.coalesce(F.max(v) > F.lit(multiplier) * F.avg(v), F.lit(False)).alias("triggered"),
        F.percentile_approx(v, quantile, accuracy).alias("revenue_cap"),
        F.percentile_approx("cogs", quantile, accuracy).alias("cogs_cap"),
    ).where(F.col("_n") > 0).drop("_n")


def approx_group_quantiles(clean: DataFrame, keys: Sequence[str], value: str = "revenue",
                           quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group."""
    v = F.col(value)
    q = F.percentile_approx(v, list(quantiles), accuracy)
    names = [f"p{round(x * 100)}" for x in quantiles]
    return clean.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).cast("long").alias("n"), q.alias("_q")
    ).select(*keys, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
