"""The raw sales feed: typed reading, validation, quarantine and ingestion.

The feed holds one row per delivered record.  A record without a sale date is
unusable and goes to a quarantine table; a record delivered twice (same
``record_id``) is one record; NaN targets become NULL.  Everything else is kept
as delivered, restatements included, so that later steps can pick versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.sources.sinks import write_table
from tidecast.sources.tables import SALES_FEED, nan_to_null, read_table

FEED_COLUMNS = [f.name for f in SALES_FEED.fields]


def read_sales_feed(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    """Read the feed with its declared schema; fail if any of its columns is absent."""
    return read_table(spark, path, SALES_FEED, required=FEED_COLUMNS, fmt=fmt)


def clean_values(feed: DataFrame) -> DataFrame:
    """The feed with NaN revenue and cogs turned into NULL."""
    return feed.select(*[nan_to_null(c) if c in ("revenue", "cogs") else F.col(c) for c in FEED_COLUMNS])


def usable_records(feed: DataFrame) -> DataFrame:
    """Records with a sale date, NaN targets as NULL (redeliveries still repeated)."""
    return clean_values(feed.where(F.col("sale_date").isNotNull()))


def quarantined_records(feed: DataFrame) -> DataFrame:
    """Records that cannot be placed on a day (NULL ``sale_date``)."""
    return clean_values(feed.where(F.col("sale_date").isNull()))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``record_id``.

    Rows sharing a ``record_id`` are identical redeliveries, so any one of them
    stands for the record.  The aggregate combines copies map-side before the
    shuffle, so a record delivered many times never lands whole on one task.
    """
    return records.dropDuplicates(["record_id"])


def ingest_sales_feed(spark: SparkSession, feed_path: str, out_dir: str, *, fmt: str = "parquet"):
    """Validate the feed and write usable records and quarantine as typed tables.

    Writes ``out_dir/records`` (one row per usable ``record_id``) and
    ``out_dir/quarantine`` (one row per unusable ``record_id``) and returns both
    tables as read back.  The job fails before writing if a column is absent.
    """
    feed = read_sales_feed(spark, feed_path, fmt=fmt)
    records = write_table(distinct_records(usable_records(feed)), f"{out_dir}/records")
    quarantine = write_table(distinct_records(quarantined_records(feed)), f"{out_dir}/quarantine")
    return records, quarantine
