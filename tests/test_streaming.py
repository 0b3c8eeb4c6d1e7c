"""Streams fed in several files, stopped and restarted, end in the batch result."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tidecast import jobs, jobs_sql
from tidecast.streaming import jobs as streams


def _split_table(src: str, dest: str, parts: int) -> list[str]:
    """Write the rows of ``src`` as ``parts`` files, in row order."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_latest_versions_survive_restarts_and_batching(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    staged, source = tmp_path / "staged", tmp_path / "source"
    staged.mkdir()
    source.mkdir()
    files = _split_table(os.path.join(data_dir, "daily_revenue.parquet"), str(staged), 6)
    out = str(tmp_path / "out")
    # First run sees half of the files, one per micro-batch; the restart sees the rest.
    for f in files[:3]:
        shutil.copy(f, source)
    streams.stream_sales_latest(spark, str(source), out, max_files_per_trigger=1)
    for f in files[3:]:
        shutil.copy(f, source)
    streams.stream_sales_latest(spark, str(source), out, max_files_per_trigger=2)
    # A restart with nothing new changes nothing.
    result = streams.stream_sales_latest(spark, str(source), out)
    assert_matches_sql(result, jobs_sql.DEDUPE_SALES_SQL, data_dir, ["store_id", "product_id", "sale_date"])


def test_traffic_stream_counts_each_row_once_across_restarts(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    staged, source = tmp_path / "staged", tmp_path / "source"
    staged.mkdir()
    source.mkdir()
    files = _split_table(os.path.join(data_dir, "web_sessions.parquet"), str(staged), 4)
    out = str(tmp_path / "out")
    for f in files[:2]:
        shutil.copy(f, source)
    streams.stream_traffic_daily(spark, str(source), out, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(f, source)
    result = streams.stream_traffic_daily(spark, str(source), out, max_files_per_trigger=1)
    assert_matches_sql(result, jobs_sql.LOAD_WEB_SESSIONS_SQL, data_dir, ["store_id", "product_id", "visit_date"])


def test_incremental_merge_is_idempotent(spark, tmp_path):
    from tidecast.sources.feed import read_sales_feed
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    feed = read_sales_feed(spark, os.path.join(data_dir, "daily_revenue.parquet"))
    out = str(tmp_path / "merge")
    streams.merge_sales_updates(spark, feed, out, "2022-01-01 00:00:00")
    again = streams.merge_sales_updates(spark, feed, out, "2022-01-01 00:00:00")
    assert_matches_sql(again, jobs_sql.DEDUPE_SALES_SQL, data_dir, ["store_id", "product_id", "sale_date"])


def test_streams_read_a_table_kept_as_a_folder_or_as_one_file(spark, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    folder = tmp_path / "split"
    for table in ("stock_snapshots", "web_sessions"):
        (folder / f"{table}.parquet").mkdir(parents=True)
        _split_table(os.path.join(odd, f"{table}.parquet"), str(folder / f"{table}.parquet"), 3)
    for job in (jobs.stream_inventory_latest, jobs.stream_traffic_daily):
        whole, split = job(spark, odd), job(spark, str(folder))
        assert whole.count() == split.count() > 0
        assert whole.exceptAll(split).isEmpty()


@pytest.mark.parametrize("stop", ["before the write", "after the write"])
def test_a_stop_around_a_write_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, stop):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    source, out = tmp_path / "source", str(tmp_path / "out")
    source.mkdir()
    _split_table(os.path.join(data_dir, "web_sessions.parquet"), str(source), 3)
    write, calls = streams.write_batch, []

    def stopping(rows, path, batch_id):
        calls.append(batch_id)
        if stop == "after the write":
            write(rows, path, batch_id)
        if len(calls) == 2:
            raise OSError("made-up stop in the second batch")
        if stop == "before the write":
            write(rows, path, batch_id)

    monkeypatch.setattr(streams, "write_batch", stopping)
    with pytest.raises(Exception, match="made-up stop"):
        streams.stream_traffic_daily(spark, str(source), out, max_files_per_trigger=1)
    result = streams.stream_traffic_daily(spark, str(source), out, max_files_per_trigger=1)
    assert calls == [0, 1, 1, 2]
    assert_matches_sql(result, jobs_sql.LOAD_WEB_SESSIONS_SQL, data_dir, ["store_id", "product_id", "visit_date"])


def test_a_stream_without_files_gives_an_empty_table(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    assert streams.stream_store_daily_revenue(spark, str(source), str(tmp_path / "out")).isEmpty()
