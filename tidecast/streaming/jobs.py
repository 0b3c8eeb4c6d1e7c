"""Streaming and incremental jobs over the sales feed and side tables.

Each stream reads its table with the declared schema through the file source.  Every
micro-batch is aggregated and written under the run's folder (see
:mod:`tidecast.streaming.tables`), so a stop, a restart or a replayed batch leaves the
same final table.  No running sums are kept in streaming state, which would grow with
every key and day.  The jobs return the table over all batches so far:

* latest versions: per key the record with the greatest version key (``ingested_at``, then
  ``record_id``) - late records and restatements win exactly when they are newer;
* store daily revenue: sums over the latest versions, so a restatement replaces its
  predecessor's contribution;
* daily traffic and latest inventory: the batches' sums, added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.versions import version_key
from tidecast.sources.feed import clean_values
from tidecast.sources.tables import SALES_FEED, STOCK_SNAPSHOTS, WEB_SESSIONS
from tidecast.streaming.tables import read_batches, write_batch

SERIES = ["store_id", "product_id"]
LATEST_SCHEMA = ("store_id bigint, product_id bigint, sale_date date, record_id bigint, revenue double, "
                 "cogs double, ingested_at timestamp_ntz")
TRAFFIC_SCHEMA = ("store_id bigint, product_id bigint, visit_date date, sessions bigint, "
                  "channel_names array<string>")
INVENTORY_SCHEMA = ("store_id bigint, product_id bigint, latest_snapshot date, total_stock_on_hand bigint, "
                    "total_stockouts bigint")


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet file, or the files of the folder, at ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream takes a single file only from a path with a pattern; this one matches just ``path``.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# Latest versions ---------------------------------------------------------------

def latest_per_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_v", version_key()).groupBy(*SERIES, "sale_date").agg(
        *[F.max_by(c, "_v").alias(c) for c in ("record_id", "revenue", "cogs", "ingested_at")])


def write_versions(records: DataFrame, out_dir: str, batch_id: int) -> None:
    """The batch's latest version per key, and apart from them its records without a sale date."""
    dated = F.col("sale_date").isNotNull()
    write_batch(clean_values(records.where(~dated)), f"{out_dir}/quarantine", batch_id)
    write_batch(latest_per_key(clean_values(records.where(dated))), f"{out_dir}/latest", batch_id)


def latest_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per key the newest version of all batches."""
    return latest_per_key(read_batches(spark, f"{out_dir}/latest", LATEST_SCHEMA))


def stream_sales_latest(spark: SparkSession, feed: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest version of each store, product and day of a streamed feed."""
    run_to_end(read_stream(spark, feed, SALES_FEED, max_files_per_trigger),
               lambda batch, batch_id: write_versions(batch, out_dir, batch_id), f"{out_dir}/_checkpoint")
    return latest_versions(spark, out_dir)


def merge_sales_updates(spark: SparkSession, feed: DataFrame, out_dir: str, cutoff: str) -> DataFrame:
    """Build the latest-version table from records loaded before ``cutoff``,
    then merge the later records into it as one update batch."""
    before = F.coalesce(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(True))
    write_versions(feed.where(before), out_dir, 0)
    write_versions(feed.where(~before), out_dir, 1)
    return latest_versions(spark, out_dir)


# Store daily revenue -------------------------------------------------------------

def stream_store_daily_revenue(spark: SparkSession, feed: str, out_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per store and day, revenue and cogs summed over the latest versions of its products."""
    return stream_sales_latest(spark, feed, out_dir, max_files_per_trigger).groupBy("store_id", "sale_date").agg(
        F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"), F.count(F.lit(1)).alias("products"))


# Daily traffic -------------------------------------------------------------------

def stream_traffic_daily(spark: SparkSession, sessions: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily sessions (NULL while all are) and distinct channels per series; late reports included."""
    path, keys = f"{out_dir}/traffic_daily", [*SERIES, "visit_date"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(*keys).agg(
            F.sum("sessions").alias("sessions"),
            F.collect_set(F.lower(F.trim("channel"))).alias("channel_names")), path, batch_id)

    run_to_end(read_stream(spark, sessions, WEB_SESSIONS, max_files_per_trigger), handle, f"{out_dir}/_checkpoint")
    return read_batches(spark, path, TRAFFIC_SCHEMA).groupBy(*keys).agg(
        F.sum("sessions").alias("sessions"),
        F.size(F.array_distinct(F.flatten(F.collect_list("channel_names")))).cast("long").alias("channels"))


# Latest inventory ------------------------------------------------------------------

def newest_totals(rows: DataFrame) -> DataFrame:
    """Per series, its latest snapshot date and the totals summed over the rows of that date."""
    totals = ["total_stock_on_hand", "total_stockouts"]
    return rows.groupBy(*SERIES, "latest_snapshot").agg(*[F.sum(t).alias(t) for t in totals]).groupBy(*SERIES).agg(
        F.max("latest_snapshot").alias("latest_snapshot"), *[F.max_by(t, "latest_snapshot").alias(t) for t in totals])


def stream_inventory_latest(spark: SparkSession, snapshots: str, out_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Each series' most recent snapshot date with its stock and stockout totals."""
    path = f"{out_dir}/inventory_latest"

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = batch.select(*SERIES, F.col("snapshot_date").alias("latest_snapshot"),
                               F.coalesce("stock_on_hand", F.lit(0)).cast("long").alias("total_stock_on_hand"),
                               F.coalesce("stockout_flag", F.lit(0)).cast("long").alias("total_stockouts"))
        write_batch(newest_totals(counted), path, batch_id)

    run_to_end(read_stream(spark, snapshots, STOCK_SNAPSHOTS, max_files_per_trigger), handle, f"{out_dir}/_checkpoint")
    return newest_totals(read_batches(spark, path, INVENTORY_SCHEMA))
