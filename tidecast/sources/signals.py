"""Readers of the side tables: web sessions, stock snapshots, promotions, calendar.

Side tables are optional: a missing file acts as an empty table of the
declared schema, so the feature table keeps a stable schema.  Traffic and
inventory headers are matched after trimming and lower-casing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.sources.tables import (
    FORECAST_DAYS, PROMOTIONS, STOCK_SNAPSHOTS, STORES, WEB_SESSIONS, read_table,
)


def read_web_sessions(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    """Web traffic rows; requires ``visit_date`` and ``sessions``."""
    return read_table(spark, path, WEB_SESSIONS, required=("store_id", "product_id", "visit_date", "sessions"),
                      fmt=fmt, normalise_names=True, optional=True)


def read_stock_snapshots(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    """Inventory snapshot rows, as given; requires the date and both counts."""
    return read_table(spark, path, STOCK_SNAPSHOTS,
                      required=("snapshot_date", "store_id", "product_id", "stock_on_hand", "stockout_flag"),
                      fmt=fmt, normalise_names=True, optional=True)


def read_promotions(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    """The promotion calendar; only the id and the two dates are used."""
    return read_table(spark, path, PROMOTIONS, required=("promo_id", "start_date", "end_date"),
                      fmt=fmt, optional=True)


def read_forecast_days(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    """The future calendar; fails when ``forecast_date`` is absent."""
    return read_table(spark, path, FORECAST_DAYS, required=("forecast_date",), fmt=fmt)


def read_stores(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, STORES, required=("store_id",), fmt=fmt)
