"""Writers: typed tables, CSV reports and lineage cuts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the table read back."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def finished_table(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``; it is built and written first unless an earlier run finished it.

    A one-row table beside it is written last and says that it is whole.
    """
    try:
        finished = spark.read.parquet(f"{path}-finished").count() == 1
    except AnalysisException:
        finished = False
    if not finished:
        write_table(build(), path)
        write_table(spark.range(1), f"{path}-finished")
    return spark.read.parquet(path)


def write_csv_report(df: DataFrame, path: str, order_by: list[str]) -> DataFrame:
    """Write ``df`` as CSV with a header, rows ordered by ``order_by``.

    The sort is a range-partitioned global sort, so the part files concatenated
    in name order give the report in order without funnelling it through one task.
    """
    df.orderBy(*order_by).write.mode("overwrite").option("header", "true").csv(path)
    return df.sparkSession.read.option("header", "true").schema(df.schema).csv(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and drop its lineage.

    Used before iterative work (model fitting) so that a lost executor recomputes
    from the checkpoint, not from the raw tables.
    """
    return df.checkpoint(eager=True)
