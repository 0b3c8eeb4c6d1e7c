"""Declared schemas of the input tables and a validating reader.

Every table is read by column name and cast to its declared type, so files
written by other tools (or CSV exports) land in the same schema.  Column names
can be normalised (trimmed, lower-cased) before matching, a table can be
declared optional so that a missing file acts as an empty table, and required
columns are checked before any data is read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES_FEED = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("cogs", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

STOCK_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("stock_on_hand", T.LongType()),
    T.StructField("stockout_flag", T.IntegerType()),
])

WEB_SESSIONS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("visit_date", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

STORES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("store_format", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])

PROMOTIONS = T.StructType([
    T.StructField("promo_id", T.StringType()),
    T.StructField("promo_name", T.StringType()),
    T.StructField("promo_type", T.StringType()),
    T.StructField("discount_value", T.DoubleType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("applicable_category", T.StringType()),
    T.StructField("promo_channel", T.StringType()),
    T.StructField("stackable_flag", T.IntegerType()),
    T.StructField("min_order_value", T.LongType()),
])

FORECAST_DAYS = T.StructType([
    T.StructField("forecast_date", T.DateType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("cogs", T.DoubleType()),
])


class MissingColumnsError(ValueError):
    """A table lacks columns that the job requires."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` stored as one file or folder under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def _load(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    return reader.format(fmt).load(path)


def _is_missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: Iterable[str] = (),
    *,
    fmt: str = "parquet",
    normalise_names: bool = False,
    optional: bool = False,
) -> DataFrame:
    """Read ``path`` into ``schema``, checking ``required`` columns first.

    * ``normalise_names`` trims and lower-cases the stored column names before
      they are matched against the schema.
    * ``optional`` makes a missing path act as an empty table of ``schema``.
    * A declared column that is absent but not required is filled with NULL.
    """
    try:
        raw = _load(spark, path, fmt)
    except AnalysisException as err:
        if optional and _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise
    if normalise_names:
        raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    present = set(raw.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{path}: missing required column(s) {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def nan_to_null(col: str) -> F.Column:
    """NaN becomes NULL: Spark orders NaN above every number, so it would win maxima."""
    return F.nanvl(F.col(col), F.lit(None).cast("double")).alias(col)
