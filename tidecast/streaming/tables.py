"""Tables that grow by micro-batches.

Each batch writes its aggregated rows to a folder named by the batch's number.  A batch
that runs again overwrites its own folder, so it counts once, and a stop leaves all
earlier batches as they were.  Readers aggregate over the batches once more.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches, with the columns of ``schema``; none if no batch has run yet."""
    try:
        return spark.read.schema(schema).parquet(path).drop("batch")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
