import math

from pyspark.sql import functions as F

from tests.frames import day, feed, history
from tidecast.operators import repair
from tidecast.plans.history import dedupe_sales
from tidecast.sources.feed import usable_records


def values(df, col="revenue"):
    return [r[col] for r in df.orderBy("sale_date").collect()]


def test_gap_fill_zeroes_nulls_of_a_gapped_series(spark):
    h = spark.createDataFrame([(1, 1, day(1), 10.0, 1.0), (1, 1, day(2), None, 2.0), (1, 1, day(4), 40.0, 4.0)],
                              "store_id bigint, product_id bigint, sale_date date, revenue double, cogs double")
    rep = repair.continuity_report(h).first()
    assert (rep.expected_days, rep.distinct_days, rep.missing_days) == (4, 3, 1)
    assert values(repair.fill_date_gaps(h)) == [10.0, 0.0, 0.0, 40.0]


def test_series_without_gap_keeps_its_nulls(spark):
    h = history(spark, [10.0, None, 30.0])
    assert values(repair.fill_date_gaps(h)) == [10.0, None, 30.0]


def test_series_do_not_affect_each_other(spark):
    a = history(spark, [1.0, None, 3.0], product=1)
    b = spark.createDataFrame([(1, 2, day(1), 5.0, 1.0), (1, 2, day(3), 6.0, 1.0)],
                              "store_id bigint, product_id bigint, sale_date date, revenue double, cogs double")
    out = repair.fill_date_gaps(a.unionByName(b))
    assert values(out.where("product_id = 1")) == [1.0, None, 3.0]
    assert values(out.where("product_id = 2")) == [5.0, 0.0, 6.0]


def test_dedupe_then_fill_keeps_the_latest_version(spark):
    f = feed(spark, [(1, 1, 1, 1, 10.0, 1.0), (2, 1, 1, 1, 15.0, 1.0, 48), (3, 1, 1, 3, 30.0, 1.0)])
    latest = dedupe_sales(f).select("store_id", "product_id", "sale_date", "revenue", "cogs")
    assert values(repair.fill_date_gaps(latest)) == [15.0, 0.0, 30.0]


def test_latest_version_ties_break_on_record_id_and_keep_null(spark):
    # Same ingestion time: the greater record_id wins, even with a NULL value.
    rows = [(5, 1, 1, 1, 10.0, 1.0, 0), (7, 1, 1, 1, None, 2.0, -2)]
    f = feed(spark, rows)
    got = dedupe_sales(f).first()
    assert got.record_id == 7 and got.revenue is None and got.cogs == 2.0


def test_nan_becomes_null_and_null_dates_are_unusable(spark):
    f = feed(spark, [(1, 1, 1, 1, float("nan"), 1.0), (2, 1, 1, None, 5.0, 1.0)])
    rows = usable_records(f).collect()
    assert len(rows) == 1 and rows[0].revenue is None


def test_clip_negatives_keeps_nulls(spark):
    h = history(spark, [-5.0, None, 7.0], cogs=[1.0, -2.0, None])
    out = repair.clip_negatives(h).orderBy("sale_date").collect()
    assert [r.revenue for r in out] == [0.0, None, 7.0]
    assert [r.cogs for r in out] == [1.0, 0.0, None]


def test_winsorize_caps_each_target_at_its_own_quantile(spark):
    h = history(spark, [10.0] * 29 + [10000.0], cogs=[float(i) for i in range(1, 31)])
    out = repair.winsorize(h).orderBy("sale_date").collect()
    assert math.isclose(out[-1].revenue, 7102.9, rel_tol=1e-9)
    assert math.isclose(out[-1].cogs, 29.71, rel_tol=1e-9)
    assert out[0].revenue == 10.0


def test_winsorize_never_fires_on_twenty_values(spark):
    h = history(spark, [0.0] * 19 + [1e9])
    assert values(repair.winsorize(h))[-1] == 1e9


def test_anomaly_report_counts_repeats_and_negatives(spark):
    f = feed(spark, [(1, 1, 1, 1, -3.0, 1.0), (1, 1, 1, 1, -3.0, 1.0), (2, 1, 1, 2, 4.0, -1.0)])
    usable = usable_records(f)
    latest = repair.latest_versions(usable)
    clipped = repair.clip_negatives(repair.fill_date_gaps(latest.select(
        "store_id", "product_id", "sale_date", "revenue", "cogs")))
    rep = repair.anomaly_report(usable, latest, clipped).first()
    assert (rep.duplicate_rows, rep.negative_revenue, rep.negative_cogs) == (1, 1, 1)
    assert rep.max_revenue == 4.0 and rep.is_outlier is False


def test_fill_is_independent_of_partitioning(spark):
    h = spark.createDataFrame([(1, p, day(d), float(d * p), 1.0) for p in range(1, 6) for d in (1, 2, 5, 9)],
                              "store_id bigint, product_id bigint, sale_date date, revenue double, cogs double")
    a = sorted(repair.fill_date_gaps(h).collect())
    b = sorted(repair.fill_date_gaps(h.repartition(7, F.rand(3))).collect())
    assert a == b


def test_version_order_ignores_the_session_time_zone(spark):
    import datetime as dt
    # 02:30 does not exist on 2023-03-12 in New York; a zoned cast would make it
    # tie with 03:30 and let the smaller wall-clock time win on record_id.
    rows = [(10, 1, 1, dt.date(2023, 3, 11), 1.0, 1.0, dt.datetime(2023, 3, 12, 2, 30)),
            (5, 1, 1, dt.date(2023, 3, 11), 2.0, 2.0, dt.datetime(2023, 3, 12, 3, 30))]
    f = spark.createDataFrame(rows, "record_id bigint, store_id bigint, product_id bigint, sale_date date, "
                                    "revenue double, cogs double, ingested_at timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert dedupe_sales(f).first().record_id == 5
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
