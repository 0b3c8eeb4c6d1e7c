"""The master timeline: each series' history followed by the forecast calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("store_id", "product_id")
TARGETS = ("revenue", "cogs")


def horizon_dates(calendar: DataFrame, date_col: str = "forecast_date") -> Column:
    """The distinct calendar dates, sorted, as one array value.

    It is an uncorrelated scalar subquery: Spark evaluates it once and ships
    the array with the tasks, so attaching the calendar to every series needs
    neither a join nor a product of tables.  It holds one entry per distinct day.
    """
    return calendar.where(F.col(date_col).isNotNull()).select(F.array_sort(F.collect_set(date_col))).scalar()


def append_horizon(
    history: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str] = SERIES,
    date_col: str = "sale_date",
    targets: Sequence[str] = TARGETS,
    calendar_date_col: str = "forecast_date",
) -> DataFrame:
    """History rows (``is_test`` 0) plus, per series, one row per calendar date
    (``is_test`` 1, NULL targets).

    The calendar rows are generated from each series' last history row, inside
    the series partition.  Calendar dates that coincide with history dates are
    kept as separate rows; a repeated calendar date is taken once.
    """
    if calendar_date_col not in calendar.columns:
        raise ValueError(f"forecast calendar lacks column {calendar_date_col}")
    dates = horizon_dates(calendar, calendar_date_col)
    d = F.col(date_col)
    last_day = F.max(d).over(Window.partitionBy(*keys))
    staged = history.select(
        *keys, d.alias("_d"), *targets,
        F.when(d == last_day, dates).otherwise(F.array().cast("array<date>")).alias("_h"))
    row = F.struct(F.col("_d"), F.lit(0).alias("_is_test"), *[F.col(t).alias(t) for t in targets])
    future = F.transform("_h", lambda x: F.struct(
        x.alias("_d"), F.lit(1).alias("_is_test"),
        *[F.lit(None).cast("double").alias(t) for t in targets]))
    return (
        staged.select(*keys, F.explode(F.concat(F.array(row), future)).alias("_r"))
        .select(*keys, F.col("_r._d").alias(date_col), *[F.col(f"_r.{t}").alias(t) for t in targets],
                F.col("_r._is_test").alias("is_test"))
    )
