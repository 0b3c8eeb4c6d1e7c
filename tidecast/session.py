"""Session settings and the shared working folder.

Jobs that write tables or cut lineage use the folder named by the session's
``spark.checkpoint.dir``; on a cluster that setting must point at storage every
executor can reach.  Only a local session without the setting gets a private
folder of its own.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for.  AQE re-plans joins and coalesces small
# shuffle partitions at run time; letting a join on (series, date) reuse a
# partitioning on the series alone keeps the feature pipeline on one shuffle.
# A shuffled byte of the feed becomes about 30 bytes in a sort, once gaps are filled and
# the forecast days added, so tasks read less than Spark's defaults of 64 and 128 MB.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}
# Feed rows for each partition of a shuffle: about 9 MB as delivered, 4 MB once repaired.
ROWS_IN_A_PARTITION = 200_000


def build_session(master: str | None = None, app_name: str = "tidecast", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_dir(spark)
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.session.timeZone":
            continue
        spark.conf.set(key, value)


def spread_shuffles(spark: SparkSession, rows: int) -> None:
    """Let shuffles start with partitions enough for ``rows`` feed rows, and never fewer than the session's.

    With a fixed number, each task would hold more the larger the feed is.
    """
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                   str(max(least, math.ceil(rows / ROWS_IN_A_PARTITION))))


def shared_dir(spark: SparkSession) -> str:
    """The folder for written tables and checkpoints, taken from the session."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="tidecast-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tidecast/{job}-{uuid.uuid4().hex[:12]}"
