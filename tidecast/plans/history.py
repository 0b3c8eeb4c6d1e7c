"""From the raw feed to the clean daily history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.stats import adjusted_skewness
from tidecast.functions.versions import version_key
from tidecast.operators.repair import clip_negatives, fill_date_gaps, latest_versions, spike_verdict, winsorize
from tidecast.sources.feed import usable_records

SERIES = ("store_id", "product_id")


def dedupe_sales(feed: DataFrame) -> DataFrame:
    """Latest version of each store, product and day among usable records."""
    return latest_versions(usable_records(feed))


def repair_history(latest: DataFrame, keys: Sequence[str] = SERIES, date_col: str = "sale_date",
                   multiplier: float = 20.0, quantile: float = 0.99) -> DataFrame:
    """Fill gaps, clip negatives and cap spikes, in that order."""
    base = latest.select(*keys, date_col, "revenue", "cogs")
    filled = fill_date_gaps(base, keys, date_col)
    return winsorize(clip_negatives(filled), keys, multiplier=multiplier, quantile=quantile)


def clean_sales_history(feed: DataFrame) -> DataFrame:
    """The repaired daily history of every (store, product) series."""
    return repair_history(dedupe_sales(feed))


def clipped_history(feed: DataFrame) -> DataFrame:
    """Gap-filled and clipped history, before spike capping."""
    latest = dedupe_sales(feed).select(*SERIES, "sale_date", "revenue", "cogs")
    return clip_negatives(fill_date_gaps(latest))


def summed_daily(history: DataFrame, keys: Sequence[str], date_col: str = "sale_date",
                 count_name: str = "products") -> DataFrame:
    """Sum the targets of every series of each ``keys`` group per day.

    A group's sum is NULL only when all of its values are NULL; the count is
    the number of series with a row that day.  The aggregate combines map-side,
    so a group holding a large share of all rows is split across tasks first.
    """
    return history.groupBy(*keys, date_col).agg(
        F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"),
        F.count(F.lit(1)).cast("long").alias(count_name))


def series_profile(usable: DataFrame, keys: Sequence[str] = SERIES, date_col: str = "sale_date") -> DataFrame:
    """One triage row per series: continuity, repeats, negatives, spikes, skewness, lateness, NULLs.

    The records are read once.  What each day contributes to the counts is carried
    through the repair as further columns, which are zero on added days.
    """
    late = F.col("ingested_at") > F.col(date_col).cast("timestamp_ntz") + F.expr("INTERVAL 2 DAYS")
    days = usable.withColumn("_version", version_key()).groupBy(*keys, date_col).agg(
        F.max_by("revenue", "_version").alias("revenue"), F.max_by("cogs", "_version").alias("cogs"),
        F.count(F.lit(1)).alias("_rows"), F.count_distinct(F.when(late, F.col("record_id"))).alias("_late"))
    counts = {
        "_present": F.lit(1),
        "_negative": F.coalesce(F.col("revenue") < 0, F.lit(False)).cast("int"),
        "_null": (F.col("revenue").isNull() | F.col("cogs").isNull()).cast("int"),
    }
    filled = fill_date_gaps(days.withColumns(counts), keys, date_col, ("revenue", "_rows", "_late", *counts))
    clipped = clip_negatives(filled, ("revenue",)).withColumn("_kept", F.col("revenue"))

    def total(name: str):
        return F.sum(name).cast("long")

    return winsorize(clipped, keys, targets=("_kept",)).groupBy(*keys).agg(
        F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"),
        (F.count(F.lit(1)) - total("_present")).alias("missing_days"),
        (total("_rows") - total("_present")).alias("duplicate_rows"),
        total("_negative").alias("negative_revenue"), spike_verdict().alias("is_outlier"),
        adjusted_skewness(F.col("_kept")).alias("revenue_skew"),
        total("_late").alias("late_records"), total("_null").alias("null_targets"))
