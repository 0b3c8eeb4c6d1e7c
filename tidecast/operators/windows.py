"""History features over a series window: lags, trailing statistics, momentum.

Every frame counts rows and ends at the previous row, so no feature of a row
sees its own target (or anything later).  All features of one table share one
window specification, which Spark evaluates with a single shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.stats import trailing

SERIES = ("store_id", "product_id")


def series_window(df: DataFrame, keys: Sequence[str] = SERIES, date_col: str = "sale_date"):
    """Rows of a series ordered by date (history before horizon on equal dates)."""
    order = [date_col] + (["is_test"] if "is_test" in df.columns else [])
    return Window.partitionBy(*keys).orderBy(*order)


def previous_rows(w, n: int):
    return w.rowsBetween(-n, -1)


def lag_columns(value: str, w, lags=(1, 7, 14, 30), prefix: str | None = None) -> dict[str, Column]:
    prefix = prefix or f"{value}_lag_"
    return {f"{prefix}{k}": F.lag(F.col(value), k).over(w).cast("double") for k in lags}


def rolling_mean_columns(value: str, w, sizes=(7, 30), prefix: str | None = None) -> dict[str, Column]:
    prefix = prefix or f"{value}_rolling_mean_"
    return {f"{prefix}{n}": trailing(F.avg, F.col(value), previous_rows(w, n), n) for n in sizes}


def rolling_std_columns(value: str, w, sizes=(7,), prefix: str | None = None) -> dict[str, Column]:
    prefix = prefix or f"{value}_rolling_std_"
    return {f"{prefix}{n}": trailing(F.stddev_samp, F.col(value), previous_rows(w, n), n) for n in sizes}


def growth_rate_column(value: str, w) -> Column:
    """``lag1 / lag2 - 1``; NULL when either is missing or ``lag2`` is 0."""
    lag1, lag2 = F.lag(F.col(value), 1).over(w), F.lag(F.col(value), 2).over(w)
    return F.try_divide(lag1, lag2) - F.lit(1.0)


def momentum_columns(value: str, w, prefix: str | None = None) -> dict[str, Column]:
    """Lags 2 and 3 filled with 0, first and weekly differences, acceleration.

    Lags 1 and 7 are not filled, so their differences are NULL where they are.
    """
    p = prefix or f"{value}_"
    lag1 = F.lag(F.col(value), 1).over(w)
    lag7 = F.lag(F.col(value), 7).over(w)
    lag2 = F.coalesce(F.lag(F.col(value), 2).over(w), F.lit(0.0))
    lag3 = F.coalesce(F.lag(F.col(value), 3).over(w), F.lit(0.0))
    diff1 = lag1 - lag2
    return {
        f"{p}lag_2": lag2.cast("double"),
        f"{p}lag_3": lag3.cast("double"),
        f"{p}diff_1": diff1.cast("double"),
        f"{p}diff_7": (lag1 - lag7).cast("double"),
        f"{p}acceleration": (diff1 - (lag2 - lag3)).cast("double"),
    }


def _project(df: DataFrame, keys, date_col, cols: dict[str, Column]) -> DataFrame:
    return df.select(*keys, date_col, *[c.alias(n) for n, c in cols.items()])


def sales_lags(df: DataFrame, keys=SERIES, date_col="sale_date", value="revenue", lags=(1, 7, 14, 30)):
    w = series_window(df, keys, date_col)
    return _project(df, keys, date_col, lag_columns(value, w, lags))


def rolling_mean(df: DataFrame, keys=SERIES, date_col="sale_date", value="revenue"):
    w = series_window(df, keys, date_col)
    cols = rolling_mean_columns(value, w, (7, 30))
    cols["rolling_mean_7"] = cols[f"{value}_rolling_mean_7"]
    return _project(df, keys, date_col, cols)


def rolling_std(df: DataFrame, keys=SERIES, date_col="sale_date", value="revenue"):
    w = series_window(df, keys, date_col)
    cols = rolling_std_columns(value, w, (7,))
    cols["rolling_std_7"] = cols[f"{value}_rolling_std_7"]
    return _project(df, keys, date_col, cols)


def growth_rate(df: DataFrame, keys=SERIES, date_col="sale_date", value="revenue"):
    w = series_window(df, keys, date_col)
    return _project(df, keys, date_col, {f"{value}_growth_rate": growth_rate_column(value, w)})


def momentum_features(df: DataFrame, keys=SERIES, date_col="sale_date", value="revenue"):
    w = series_window(df, keys, date_col)
    return _project(df, keys, date_col, momentum_columns(value, w))


def history_feature_columns(df: DataFrame, keys=SERIES, date_col="sale_date", value="revenue"):
    """All revenue-history features of the feature table, over one window."""
    w = series_window(df, keys, date_col)
    cols: dict[str, Column] = {}
    cols.update(lag_columns(value, w, (1, 7, 30)))
    means = rolling_mean_columns(value, w, (7, 30))
    stds = rolling_std_columns(value, w, (7,))
    cols["rolling_mean_7"] = means[f"{value}_rolling_mean_7"]
    cols["rolling_std_7"] = stds[f"{value}_rolling_std_7"]
    cols[f"{value}_growth_rate"] = growth_rate_column(value, w)
    cols.update(lag_columns(value, w, (14,)))
    cols.update(means)
    cols.update(stds)
    cols.update(momentum_columns(value, w))
    return cols
