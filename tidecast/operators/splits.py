"""Time-ordered splits shared by all series: holdout, expanding folds, early-
stopping tail, and the seeded attribution sample.

Splits cut on dates, never on rows, so every series has the same boundaries.
Fold and tail positions are ranked over the distinct dates: a table of at most
one row per calendar day, which is why a single ordered window is safe there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("store_id", "product_id")


def holdout_split(df: DataFrame, cut, date_col: str = "sale_date") -> DataFrame:
    """Adds ``split``: 'forecast' on horizon rows, else 'train' before ``cut`` and
    'validate' from ``cut`` on.  Apply after the features so lags keep history."""
    cut_col = F.lit(cut).cast("date")
    return df.withColumn("split", F.when(F.col("is_test") == 1, F.lit("forecast"))
                         .when(F.col(date_col) < cut_col, F.lit("train")).otherwise(F.lit("validate")))


def _ranked_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Distinct dates with their 0-based position and the number of dates."""
    dates = df.select(date_col).distinct()
    order = Window.orderBy(date_col)
    return dates.select(date_col, (F.row_number().over(order) - 1).alias("pos"),
                        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))


def expanding_folds(train_rows: DataFrame, n_folds: int = 3, date_col: str = "sale_date") -> DataFrame:
    """Time-series cross-validation folds over the distinct training dates.

    With n dates and t = n // (n_folds + 1), fold i validates on positions
    n - (n_folds - i)t .. n - (n_folds - 1 - i)t - 1 and trains on every earlier
    position; later dates are not part of the fold.
    """
    ranked = _ranked_dates(train_rows, date_col).withColumn(
        "t", F.floor(F.col("n") / (n_folds + 1)))
    folds = ranked.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("fold"))
    start = F.col("n") - (n_folds - F.col("fold")) * F.col("t")
    end = F.col("n") - (n_folds - 1 - F.col("fold")) * F.col("t")
    role = (F.when(F.col("pos") < start, F.lit("train"))
            .when(F.col("pos") < end, F.lit("validate")))
    return folds.select(F.col("fold").cast("int").alias("fold"), date_col, role.alias("role")).where(
        F.col("role").isNotNull())


def tail_split(history: DataFrame, head_fraction: float = 0.85, date_col: str = "sale_date") -> DataFrame:
    """The first floor(head_fraction * n) distinct dates 'train', the rest 'stop'."""
    ranked = _ranked_dates(history, date_col)
    return ranked.select(date_col, F.when(F.col("pos") < F.floor(F.col("n") * head_fraction), F.lit("train"))
                         .otherwise(F.lit("stop")).alias("role"))


def seeded_sample(rows: DataFrame, size: int = 2000, seed: int = 42,
                  keys: Sequence[str] = (*SERIES, "sale_date")) -> DataFrame:
    """Exactly ``min(size, count)`` distinct rows, drawn without replacement.

    ``rows`` must be unique by ``keys``.  Rows are ranked by a seeded hash of
    their key, which acts as a random permutation that does not depend on
    partitioning; the smallest ``size`` are kept.  Spark runs this as a
    distributed top-k (each task keeps at most ``size`` rows), so the sample
    never requires the population in one place and needs no shuffle of it.
    """
    key_cols = [F.col(k) for k in keys]
    rank = F.xxhash64(F.lit(seed), *key_cols)
    return rows.select(*keys).orderBy(rank, *key_cols).limit(size)
