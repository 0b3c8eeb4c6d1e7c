"""The model matrix: the whitelisted features as doubles with NULLs filled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("store_id", "product_id")

# The 22 model inputs, in model order.
MODEL_FEATURES = [
    "day_of_week", "day_of_month", "month", "year", "is_weekend",
    "revenue_lag_1", "revenue_lag_7", "active_promos_count", "is_promo_active",
    "sessions_lag_1", "revenue_rolling_mean_7",
    "is_payday", "is_double_day", "is_christmas", "days_to_payday", "days_to_double_day",
    "revenue_diff_1", "revenue_diff_7", "revenue_acceleration",
    "weekend_x_payday", "promo_x_weekend", "sessions_per_dayofweek",
]
# Features that trees split as unordered categories, with the number of codes from 0 on.
CATEGORIES = {"day_of_week": 7, "month": 13, "is_weekend": 2, "is_promo_active": 2, "is_payday": 2}

# Features known for every day from the date and the promotion calendar, so never missing.
ALWAYS_KNOWN = {
    "day_of_week", "day_of_month", "month", "year", "is_weekend", "active_promos_count", "is_promo_active",
    "is_payday", "is_double_day", "is_christmas", "days_to_payday", "days_to_double_day",
    "weekend_x_payday", "promo_x_weekend",
}


def model_matrix(labelled: DataFrame, keys: Sequence[str] = SERIES, features=MODEL_FEATURES,
                 targets=("revenue", "cogs")) -> DataFrame:
    """Keys, split, targets and the features as doubles.

    A NULL feature takes the median of that feature over the same series'
    'train' rows (mean of the two middle values for an even count), or 0 when
    the series has none.  Medians are window aggregates over the series
    partition, so the fill needs no join.
    """
    by_series = Window.partitionBy(*keys)
    train = F.col("split") == "train"
    cols = []
    for f in features:
        x = F.col(f).cast("double")
        if f in ALWAYS_KNOWN:
            cols.append(x.alias(f))
            continue
        median = F.percentile(F.when(train, x), 0.5).over(by_series)
        cols.append(F.coalesce(x, median, F.lit(0.0)).alias(f))
    return labelled.select(*keys, "sale_date", "split", *targets, *cols)
