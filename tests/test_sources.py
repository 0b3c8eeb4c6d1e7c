import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.frames import feed
from tidecast import jobs, session
from tidecast.sources.signals import read_web_sessions
from tidecast.sources.tables import MissingColumnsError


def _folder_with(tmp_path, names):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    dest = tmp_path / "tables"
    dest.mkdir()
    for n in names:
        shutil.copy(os.path.join(src, f"{n}.parquet"), dest / f"{n}.parquet")
    return str(dest)


def test_absent_side_tables_act_as_empty(spark, tmp_path):
    folder = _folder_with(tmp_path, ["daily_revenue", "forecast_days"])
    table = jobs.build_feature_table(spark, folder)
    row = table.agg(F.max("active_promos_count").alias("p"), F.max("total_stock_on_hand").alias("s"),
                    F.count("sessions_lag_1").alias("l")).first()
    assert (row.p, row.s, row.l) == (0, 0, 0)
    assert len(table.columns) == 45


def test_side_table_headers_are_normalised(spark, tmp_path):
    path = str(tmp_path / "ws.parquet")
    spark.createDataFrame([(1, 2, "2023-01-01", "WEB", 3)],
                          "` Store_ID ` bigint, `product_id` bigint, `Visit_Date ` string, channel string, SESSIONS bigint"
                          ).write.parquet(path)
    row = read_web_sessions(spark, path).first()
    assert (row.store_id, row.sessions, str(row.visit_date)) == (1, 3, "2023-01-01")


def test_missing_required_column_fails(spark, tmp_path):
    path = str(tmp_path / "ws.parquet")
    spark.createDataFrame([(1, 2, "2023-01-01")], "store_id bigint, product_id bigint, visit_date string"
                          ).write.parquet(path)
    with pytest.raises(MissingColumnsError):
        read_web_sessions(spark, path)


def test_ingest_writes_records_and_quarantine_once_each(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    records = jobs.ingest_sales_feed(spark, data_dir)
    feed = spark.read.parquet(os.path.join(data_dir, "daily_revenue.parquet"))
    assert records.count() == records.select("record_id").distinct().count()
    bad = feed.where("sale_date IS NULL").select("record_id").distinct().count()
    assert records.count() + bad == feed.select("record_id").distinct().count()


def test_feed_reads_from_csv_and_report_writes_in_order(spark, tmp_path):
    from tidecast.sources.feed import read_sales_feed
    from tidecast.sources.sinks import write_csv_report
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "daily_revenue.parquet")
    csv_path = str(tmp_path / "feed_csv")
    spark.read.parquet(src).write.option("header", "true").csv(csv_path)
    feed = read_sales_feed(spark, csv_path, fmt="csv")
    assert dict(feed.dtypes)["ingested_at"] == "timestamp_ntz" and dict(feed.dtypes)["sale_date"] == "date"
    assert feed.count() == spark.read.parquet(src).count()
    report = write_csv_report(feed.where("sale_date IS NOT NULL").select(
        F.date_format("sale_date", "yyyy-MM-dd").alias("d"), "record_id"), str(tmp_path / "rep"), ["d", "record_id"])
    files = sorted(p for p in os.listdir(tmp_path / "rep") if p.endswith(".csv"))
    lines = []
    for name in files:
        with open(tmp_path / "rep" / name) as fh:
            lines += [ln for ln in fh.read().splitlines()[1:] if ln]
    days = [ln.split(",")[0] for ln in lines]
    assert days == sorted(days) and len(lines) == report.count()


def test_larger_feeds_are_dealt_over_more_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_IN_A_PARTITION", 10)
    started = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    for rows, partitions in ((35, 4), (600, 60)):
        folder = f"{tmp_path}/{rows}"
        feed(spark, [(i, i, 1, 1, 1.0, 1.0) for i in range(rows)]).write.parquet(f"{folder}/daily_revenue.parquet")
        jobs.Inputs(spark, folder).feed()
        assert spark.conf.get(started) == str(partitions)
    spark.conf.unset(started)


def test_refresh_does_not_shuffle_the_stored_table(spark, sf001, capsys):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        jobs.refresh_feature_table(spark, sf001).explain()
    finally:
        spark.conf.set(limit, before)
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "hashpartitioning" not in plan
