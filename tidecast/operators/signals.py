"""Side signals joined to the timeline: promotions, web traffic, inventory.

* Promotions are chain-wide intervals: expanded into days and counted, then
  joined on the date (a small, size-checked broadcast).
* Web sessions are summed per series and day before the join, so repeated
  rows or several channels never multiply timeline rows.
* Inventory totals are an as-of join: matched on the exact date, then carried
  forward over the series window; 0 before the first matched snapshot.

Traffic and inventory are aggregated by (series, day) with map-side combining,
then co-partitioned with the timeline by series, so the joins and the feature
windows that follow share the timeline's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.stats import trailing
from tidecast.operators.sizing import broadcast_if_small
from tidecast.operators.windows import previous_rows, series_window

SERIES = ("store_id", "product_id")


def usable_promotions(promos: DataFrame) -> DataFrame:
    """Every promotion row with ``usable`` (id and both dates present, start <= end)
    and ``days`` (interval length, both ends included; 0 when unusable)."""
    usable = (F.col("promo_id").isNotNull() & F.col("start_date").isNotNull()
              & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date")))
    usable = F.coalesce(usable, F.lit(False))
    return promos.select(
        "promo_id", "start_date", "end_date", usable.alias("usable"),
        F.when(usable, F.datediff("end_date", "start_date") + 1).otherwise(0).cast("int").alias("days"),
    )


def daily_promotions(promos: DataFrame) -> DataFrame:
    """Number of usable promotion rows covering each date (repeated rows count twice).

    Unusable rows are filtered before the expansion: ``sequence`` would count
    a reversed interval backwards.
    """
    return (
        usable_promotions(promos).where("usable")
        .select(F.explode(F.sequence("start_date", "end_date")).alias("promo_date"))
        .groupBy("promo_date").agg(F.count(F.lit(1)).alias("active_promos_count"))
    )


def promotion_features(timeline: DataFrame, daily: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Adds ``active_promos_count`` (0 when none) and ``is_promo_active``."""
    side = broadcast_if_small(daily.withColumnRenamed("promo_date", "_promo_date"))
    joined = timeline.join(side, timeline[date_col] == side["_promo_date"], "left").drop("_promo_date")
    count = F.coalesce(F.col("active_promos_count"), F.lit(0)).cast("long")
    return joined.withColumn("active_promos_count", count).withColumn(
        "is_promo_active", (count > 0).cast("int"))


def daily_sessions(sessions: DataFrame, keys: Sequence[str] = SERIES, date_col: str = "visit_date") -> DataFrame:
    """Sessions per series and day over every row and channel (NULL when all NULL),
    and the number of distinct channels after trimming and lower-casing."""
    return sessions.groupBy(*keys, date_col).agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.count_distinct(F.lower(F.trim("channel"))).cast("long").alias("channels"),
    )


def inventory_totals(snapshots: DataFrame, keys: Sequence[str] = SERIES, date_col: str = "snapshot_date") -> DataFrame:
    """Stock on hand and stockouts summed per series and snapshot date (0 when all NULL)."""
    return snapshots.groupBy(*keys, date_col).agg(
        F.coalesce(F.sum("stock_on_hand"), F.lit(0)).cast("long").alias("total_stock_on_hand"),
        F.coalesce(F.sum("stockout_flag"), F.lit(0)).cast("long").alias("total_stockouts"),
    )


def co_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by series so a join on (series, date) reuses the layout."""
    return df.repartition(*keys) if keys else df


def _attach(timeline: DataFrame, side: DataFrame, keys, date_col, side_date) -> DataFrame:
    side = co_partition(side.withColumnRenamed(side_date, "_side_date"), keys)
    cond = [timeline[k] == side[k] for k in keys] + [timeline[date_col] == side["_side_date"]]
    out = timeline.join(side, cond, "left")
    for k in keys:
        out = out.drop(side[k])
    return out.drop("_side_date")


def traffic_features(timeline: DataFrame, sessions_daily: DataFrame, keys=SERIES,
                     date_col="sale_date", side_date="visit_date") -> DataFrame:
    """Previous-row and previous-week sessions and their trailing 7-row mean.

    Same-day sessions are not kept: they are not known before the day ends.
    """
    joined = _attach(timeline, sessions_daily.select(*keys, side_date, F.col("sessions").alias("_s")),
                     keys, date_col, side_date)
    w = series_window(joined, keys, date_col)
    s = F.col("_s").cast("double")
    return joined.withColumns({
        "sessions_lag_1": F.lag(s, 1).over(w),
        "sessions_lag_7": F.lag(s, 7).over(w),
        "sessions_rolling_mean_7": trailing(F.avg, s, previous_rows(w, 7), 7),
    }).drop("_s")


def inventory_features(timeline: DataFrame, totals: DataFrame, keys=SERIES,
                       date_col="sale_date", side_date="snapshot_date") -> DataFrame:
    """Latest matched inventory totals carried forward (a backward as-of join).

    A snapshot counts only when its date is a date of the series' timeline; it
    is visible on its own day.  Before the first one both totals are 0.
    """
    side = totals.select(*keys, side_date, F.col("total_stock_on_hand").alias("_stock"),
                         F.col("total_stockouts").alias("_outs"))
    joined = _attach(timeline, side, keys, date_col, side_date)
    upto = series_window(joined, keys, date_col).rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumns({
        "total_stock_on_hand": F.coalesce(F.last("_stock", ignorenulls=True).over(upto), F.lit(0)).cast("long"),
        "total_stockouts": F.coalesce(F.last("_outs", ignorenulls=True).over(upto), F.lit(0)).cast("long"),
    }).drop("_stock", "_outs")


def interaction_columns() -> dict:
    """Weekend x payday, promotion x weekend, previous-day sessions per weekday number."""
    return {
        "weekend_x_payday": (F.col("is_weekend") * F.col("is_payday")).cast("int"),
        "promo_x_weekend": (F.col("is_promo_active") * F.col("is_weekend")).cast("int"),
        "sessions_per_dayofweek": (F.col("sessions_lag_1") / (F.col("day_of_week") + 1)).cast("double"),
    }


def promotion_uplift(clean: DataFrame, promos: DataFrame, keys: Sequence[str] = SERIES,
                     date_col: str = "sale_date") -> DataFrame:
    """Per promotion type, revenue on its days against promotion-free days.

    A day's control value is the mean revenue of the same series on the same weekday
    over days without any promotion; days of a series that has none count as
    unmatched.  Types that differ in case or outer blanks are one, and a day counts
    once per type however many promotions cover it.
    """
    usable = promos.select("promo_id", "start_date", "end_date", F.lower(F.trim("promo_type")).alias("promo_type")).where(
        "promo_id is not null and start_date <= end_date")
    by_day = usable.select("promo_type", F.explode(F.sequence("start_date", "end_date")).alias("_day")).groupBy(
        "_day").agg(F.collect_set("promo_type").alias("_types"))
    days = clean.where(F.col("revenue").isNotNull())
    days = days.join(broadcast_if_small(by_day), days[date_col] == by_day["_day"], "left")
    weekday = Window.partitionBy(*keys, F.weekday(date_col))
    control = F.avg(F.when(F.col("_types").isNull(), F.col("revenue"))).over(weekday)
    compared = days.select("revenue", "_types", control.alias("_control")).select(
        F.explode("_types").alias("promo_type"), "revenue", "_control")
    matched = F.col("_control").isNotNull()
    scores = compared.groupBy("promo_type").agg(
        F.count_if(matched).alias("matched_days"), F.count_if(~matched).alias("unmatched_days"),
        F.avg(F.when(matched, F.col("revenue"))).alias("promo_revenue"), F.avg("_control").alias("control_revenue"))
    return usable.select("promo_type").distinct().join(scores, "promo_type", "left").select(
        "promo_type", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("matched_days", "unmatched_days")],
        "promo_revenue", "control_revenue",
        (F.try_divide("promo_revenue", "control_revenue") - 1).alias("uplift"))
