"""Repair of daily series: latest versions, gap filling, clipping, capping.

All operators take ``keys`` (the columns naming a series) and a date column.
Per-series statistics are window aggregates over the series partition, so a
repair chain shuffles the data once, by series, and every later window on the
same keys reuses that partitioning.  A series holds at most one row per day,
so no partition can grow beyond the length of the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.versions import version_key

SERIES = ("store_id", "product_id")
TARGETS = ("revenue", "cogs")


def latest_versions(
    records: DataFrame,
    keys: Sequence[str] = SERIES,
    date_col: str = "sale_date",
    values: Sequence[str] = TARGETS,
) -> DataFrame:
    """Keep the latest version of each (keys, date): greatest ``ingested_at``,
    then greatest ``record_id``.

    ``records`` must already be usable (non-NULL date, NaN as NULL).  The
    chosen record's values are returned as they are, NULLs included.  The pick
    is a hash aggregate on an exact version key, combined map-side, so copies
    and restatements of a hot key are merged before they are shuffled.
    """
    group = [*keys, date_col]
    vk = version_key()
    picked = (
        records.withColumn("_version", vk)
        .groupBy(*group)
        .agg(
            F.max_by("record_id", "_version").alias("record_id"),
            *[F.max_by(v, "_version").alias(v) for v in values],
            F.max("ingested_at").alias("ingested_at"),
        )
    )
    return picked.select(*group, "record_id", *values, "ingested_at")


def continuity_report(
    records: DataFrame, keys: Sequence[str] = SERIES, date_col: str = "sale_date"
) -> DataFrame:
    """First and last day, expected days between them, distinct days, missing days."""
    d = F.col(date_col)
    return (
        records.groupBy(*keys)
        .agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"),
             F.count_distinct(d).alias("distinct_days"))
        .select(
            *keys, "first_date", "last_date",
            (F.datediff("last_date", "first_date") + 1).cast("long").alias("expected_days"),
            F.col("distinct_days").cast("long").alias("distinct_days"),
        )
        .withColumn("missing_days", F.col("expected_days") - F.col("distinct_days"))
    )


def fill_date_gaps(
    history: DataFrame,
    keys: Sequence[str] = SERIES,
    date_col: str = "sale_date",
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Make each series daily-continuous between its first and last day.

    Each row is expanded to itself plus the days missing before the series'
    next row (``lead`` over the series window), so the fill is a local
    generate within the series partition rather than a join against a
    calendar.  If a series had any missing day, every NULL target of that
    series (added or existing) becomes 0; a series without gaps is unchanged.
    ``history`` must hold one row per series and day.
    """
    d = F.col(date_col)
    by_series = Window.partitionBy(*keys)
    ordered = by_series.orderBy(d)
    nxt = F.lead(d).over(ordered)
    expanded = history.select(
        *keys, *targets, d.alias("_day"),
        (F.datediff(nxt, d) > 1).alias("_gap_after"),
        F.sequence(d, F.coalesce(F.date_sub(nxt, 1), d)).alias("_days"),
    ).withColumn("_has_gap", F.max(F.col("_gap_after").cast("int")).over(by_series) == 1)
    filled = expanded.select(
        *keys, "_has_gap", *targets, F.posexplode("_days").alias("_pos", date_col)
    )
    out = [*keys, date_col]
    for t in targets:
        original = F.when(F.col("_pos") == 0, F.col(t))
        out.append(F.when(F.col("_has_gap"), F.coalesce(original, F.lit(0.0))).otherwise(original).alias(t))
    return filled.select(*out)


def clip_negatives(history: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Negative targets become 0; NULL stays NULL (``greatest`` would turn NULL into 0)."""
    cols = [F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)).alias(c) if c in targets
            else F.col(c) for c in history.columns]
    return history.select(*cols)


def spike_verdict(trigger: str = "revenue", multiplier: float = 20.0, window=None):
    """``max > multiplier * mean`` of the non-NULL values, False if none.

    An aggregate, or a window aggregate over ``window`` when one is given.
    """
    t = F.col(trigger)
    mx, mean = F.max(t), F.avg(t)
    if window is not None:
        mx, mean = mx.over(window), mean.over(window)
    return F.coalesce(mx > F.lit(multiplier) * mean, F.lit(False))


def winsorize(
    history: DataFrame,
    keys: Sequence[str] = SERIES,
    targets: Sequence[str] = TARGETS,
    trigger: str = "revenue",
    multiplier: float = 20.0,
    quantile: float = 0.99,
) -> DataFrame:
    """Cap the targets of spiky series at each target's own exact quantile.

    A series is capped when the maximum of ``trigger`` exceeds ``multiplier``
    times its mean.  Each target is then capped at its ``quantile`` (linear
    interpolation between order statistics) over all of the series' non-NULL
    values.  Statistics are series-window aggregates: no join, no extra shuffle.
    """
    by_series = Window.partitionBy(*keys)
    capped = history.withColumn("_capped", spike_verdict(trigger, multiplier, by_series))
    cols = []
    for c in history.columns:
        if c in targets:
            q = F.percentile(F.when(F.col("_capped"), F.col(c)), quantile).over(by_series)
            cols.append(F.when(F.col("_capped") & (F.col(c) > q), q).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return capped.select(*cols)


def anomaly_report(
    usable: DataFrame,
    latest: DataFrame,
    clipped: DataFrame,
    keys: Sequence[str] = SERIES,
    date_col: str = "sale_date",
    multiplier: float = 20.0,
) -> DataFrame:
    """Per series: repeated rows, negative targets, mean/max revenue and spike verdict.

    ``usable`` are all delivered rows with a date (redeliveries included),
    ``latest`` the chosen versions and ``clipped`` the filled, clipped history.
    The three per-series aggregates are tiny and are joined on the keys.
    """
    dups = usable.groupBy(*keys).agg(
        (F.count(F.lit(1)) - F.count_distinct(date_col)).cast("long").alias("duplicate_rows"))
    negs = latest.groupBy(*keys).agg(
        F.count_if(F.col("revenue") < 0).cast("long").alias("negative_revenue"),
        F.count_if(F.col("cogs") < 0).cast("long").alias("negative_cogs"))
    spikes = clipped.groupBy(*keys).agg(
        F.avg("revenue").alias("mean_revenue"), F.max("revenue").alias("max_revenue"))
    return (
        dups.join(negs, list(keys), "left").join(spikes, list(keys), "left")
        .withColumn("is_outlier", F.coalesce(
            F.col("max_revenue") > F.lit(multiplier) * F.col("mean_revenue"), F.lit(False)))
        .select(*keys, "duplicate_rows",
                F.coalesce("negative_revenue", F.lit(0)).cast("long").alias("negative_revenue"),
                F.coalesce("negative_cogs", F.lit(0)).cast("long").alias("negative_cogs"),
                "mean_revenue", "max_revenue", "is_outlier")
    )
