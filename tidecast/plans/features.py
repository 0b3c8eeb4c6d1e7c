"""The wide daily feature table over history plus the forecast calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.calendar import calendar_columns, event_columns, proximity_columns
from tidecast.operators.signals import (
    co_partition, daily_promotions, inventory_features, interaction_columns, promotion_features,
    traffic_features,
)
from tidecast.operators.timeline import append_horizon
from tidecast.operators.windows import history_feature_columns

SERIES = ("store_id", "product_id")

FEATURE_COLUMNS = [
    "revenue", "cogs", "is_test",
    "day_of_week", "day_of_month", "month", "quarter", "year", "week_of_year", "is_weekend",
    "is_month_start", "is_month_end",
    "revenue_lag_1", "revenue_lag_7", "revenue_lag_30", "rolling_mean_7", "rolling_std_7",
    "revenue_growth_rate",
    "active_promos_count", "is_promo_active",
    "sessions_lag_1", "sessions_lag_7", "sessions_rolling_mean_7",
    "total_stock_on_hand", "total_stockouts",
    "revenue_lag_14", "revenue_rolling_mean_7", "revenue_rolling_mean_30", "revenue_rolling_std_7",
    "is_payday", "is_double_day", "is_christmas",
    "days_to_payday", "days_to_double_day",
    "revenue_lag_2", "revenue_lag_3", "revenue_diff_1", "revenue_diff_7", "revenue_acceleration",
    "weekend_x_payday", "promo_x_weekend", "sessions_per_dayofweek",
]


def build_timeline(clean: DataFrame, calendar: DataFrame, keys: Sequence[str] = SERIES,
                   date_col: str = "sale_date") -> DataFrame:
    """Clean history plus the forecast calendar, laid out by series."""
    return append_horizon(co_partition(clean, keys), calendar, keys, date_col)


def enrich_timeline(timeline: DataFrame, promos: DataFrame, sessions_daily: DataFrame,
                    inventory: DataFrame, keys: Sequence[str] = SERIES,
                    date_col: str = "sale_date") -> DataFrame:
    """All feature groups on a timeline of (keys, date, revenue, cogs, is_test).

    ``sessions_daily`` holds (keys, visit_date, sessions) and ``inventory``
    (keys, snapshot_date, total_stock_on_hand, total_stockouts).
    """
    d = F.col(date_col)
    df = timeline.withColumns(calendar_columns(d))
    df = promotion_features(df, daily_promotions(promos), date_col)
    df = traffic_features(df, sessions_daily, keys, date_col)
    df = inventory_features(df, inventory, keys, date_col)
    df = df.withColumns(history_feature_columns(df, keys, date_col))
    df = df.withColumns({**event_columns(d), **proximity_columns(d)})
    df = df.withColumns(interaction_columns())
    return df.select(*keys, date_col, *FEATURE_COLUMNS)
