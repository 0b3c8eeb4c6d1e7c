import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.frames import day, history
from tidecast.functions.calendar import calendar_columns, event_columns, proximity_columns
from tidecast.functions.stats import adjusted_skewness
from tidecast.operators import profile, signals, splits, windows
from tidecast.operators.timeline import append_horizon

CALENDAR_CASES = [
    # date, day_of_week, week_of_year, is_payday, is_double_day, is_christmas, days_to_payday, days_to_double_day
    ("2023-01-01", 6, 52, 1, 1, 0, 0, 0),
    ("2023-01-31", 1, 5, 0, 0, 0, 0, 1),
    ("2023-02-28", 1, 9, 0, 0, 0, 3, 5),
    ("2023-04-26", 2, 17, 0, 0, 0, 5, 9),
    ("2023-11-11", 5, 45, 0, 1, 0, 4, 0),
    ("2023-12-13", 2, 50, 0, 0, 0, 2, 30),
    ("2023-12-25", 0, 52, 1, 0, 1, 0, 18),
    ("2023-12-31", 6, 52, 0, 0, 0, 0, 12),
    ("2024-02-29", 3, 9, 0, 0, 0, 2, 4),
]


def test_calendar_events_and_distances(spark):
    df = spark.createDataFrame([(c[0],) for c in CALENDAR_CASES], "d string").select(F.to_date("d").alias("d"))
    d = F.col("d")
    cols = {**calendar_columns(d), **event_columns(d), **proximity_columns(d)}
    got = {r.d.isoformat(): r for r in df.select("d", *[c.alias(n) for n, c in cols.items()]).collect()}
    for date, dow, week, pay, dbl, xmas, to_pay, to_dbl in CALENDAR_CASES:
        r = got[date]
        assert (r.day_of_week, r.week_of_year, r.is_payday, r.is_double_day, r.is_christmas,
                r.days_to_payday, r.days_to_double_day) == (dow, week, pay, dbl, xmas, to_pay, to_dbl), date
    assert got["2024-02-29"].is_month_end == 1 and got["2023-01-01"].year == 2023


def _feature(spark, values, name):
    h = history(spark, values)
    cols = windows.history_feature_columns(h)
    return [r[0] for r in h.select(cols[name].alias(name), "sale_date").orderBy("sale_date").collect()]


def test_rolling_mean_and_std_need_the_whole_window(spark):
    vals = [10.0 * i for i in range(1, 9)]
    means = _feature(spark, vals, "revenue_rolling_mean_7")
    stds = _feature(spark, vals, "revenue_rolling_std_7")
    assert means[:7] == [None] * 7 and means[7] == 40.0
    assert stds[:7] == [None] * 7 and math.isclose(stds[7], 21.602469, rel_tol=1e-6)


def test_growth_rate_has_no_infinities(spark):
    assert _feature(spark, [10.0, 20.0, 0.0, 5.0, 7.0], "revenue_growth_rate") == [None, None, 1.0, -1.0, None]


def test_momentum(spark):
    assert _feature(spark, [10.0, 30.0, 60.0, 100.0], "revenue_diff_1") == [None, 10.0, 20.0, 30.0]
    assert _feature(spark, [10.0, 30.0, 60.0, 100.0], "revenue_acceleration") == [None, 10.0, 10.0, 10.0]


def test_promotions_count_both_ends_and_skip_reversed(spark):
    promos = spark.createDataFrame(
        [("a", day(1), day(3)), ("b", day(3), day(4)), ("c", day(5), day(2)), (None, day(1), day(5))],
        "promo_id string, start_date date, end_date date")
    got = {r.promo_date: r.active_promos_count for r in signals.daily_promotions(promos).collect()}
    assert got == {day(1): 1, day(2): 1, day(3): 2, day(4): 1}


def test_inventory_is_carried_forward_from_matching_days(spark):
    tl = history(spark, [1.0] * 5).withColumn("is_test", F.lit(0))
    snaps = spark.createDataFrame(
        [(day(0), 1, 1, 99, 0), (day(2), 1, 1, 5, 0), (day(2), 1, 1, 7, 1), (day(4), 1, 1, 3, None)],
        "snapshot_date date, store_id bigint, product_id bigint, stock_on_hand bigint, stockout_flag int")
    out = signals.inventory_features(tl, signals.inventory_totals(snaps)).orderBy("sale_date").collect()
    assert [r.total_stock_on_hand for r in out] == [0, 12, 12, 3, 3]
    assert [r.total_stockouts for r in out] == [0, 1, 1, 0, 0]


def test_traffic_is_summed_before_the_join(spark):
    tl = history(spark, [1.0] * 3).withColumn("is_test", F.lit(0))
    sess = spark.createDataFrame([(1, 1, day(1), "web", 4), (1, 1, day(1), "APP ", 6), (1, 1, day(2), "web", 20)],
                                 "store_id bigint, product_id bigint, visit_date date, channel string, sessions bigint")
    daily = signals.daily_sessions(sess)
    assert {r.visit_date: r.channels for r in daily.collect()} == {day(1): 2, day(2): 1}
    out = signals.traffic_features(tl, daily).orderBy("sale_date").collect()
    assert [r.sessions_lag_1 for r in out] == [None, 10.0, 20.0]


def test_horizon_lags_run_out(spark):
    h = history(spark, [float(i) for i in range(1, 11)])
    cal = spark.createDataFrame([(day(10 + i),) for i in range(1, 11)] + [(day(11),)], "forecast_date date")
    tl = append_horizon(h, cal)
    assert tl.count() == 20
    cols = windows.lag_columns("revenue", windows.series_window(tl), (1, 7))
    rows = tl.select("is_test", *[c.alias(n) for n, c in cols.items()]).where("is_test = 1").collect()
    assert sum(r.revenue_lag_1 is not None for r in rows) == 1
    assert sum(r.revenue_lag_7 is not None for r in rows) == 7


def test_features_never_look_at_the_current_or_later_days(spark):
    base = [float((i * 37) % 11 + 1) for i in range(40)]
    changed = list(base)
    changed[25] = 999.0
    feats = ["revenue_lag_1", "revenue_rolling_mean_30", "revenue_rolling_std_7", "revenue_growth_rate",
             "revenue_diff_7", "revenue_acceleration"]
    for name in feats:
        a, b = _feature(spark, base, name), _feature(spark, changed, name)
        assert a[:26] == b[:26], name


def test_skewness_is_bias_adjusted(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "x double")
    assert math.isclose(df.select(adjusted_skewness(F.col("x"))).first()[0], 2.232396, rel_tol=1e-6)
    const = spark.createDataFrame([(5.0,)] * 4, "x double")
    assert const.select(adjusted_skewness(F.col("x"))).first()[0] == 0.0


def test_expanding_folds_and_tail(spark):
    dates = spark.createDataFrame([(day(i),) for i in range(10)], "sale_date date")
    folds = {(r.fold, r.role): sorted(r.ps) for r in splits.expanding_folds(dates).withColumn(
        "p", F.datediff("sale_date", F.lit(day(0)))).groupBy("fold", "role").agg(F.collect_list("p").alias("ps")).collect()}
    assert folds[(0, "train")] == [0, 1, 2, 3] and folds[(0, "validate")] == [4, 5]
    assert folds[(2, "train")] == list(range(8)) and folds[(2, "validate")] == [8, 9]
    roles = [r.role for r in splits.tail_split(dates).orderBy("sale_date").collect()]
    assert roles.count("train") == 8 and roles[-2:] == ["stop", "stop"]


def test_seeded_sample_is_exact_and_stable(spark):
    rows = spark.createDataFrame([(1, p, day(d)) for p in range(30) for d in range(1, 101)],
                                 "store_id bigint, product_id bigint, sale_date date")
    a = splits.seeded_sample(rows, 2000, 42)
    b = splits.seeded_sample(rows.repartition(11), 2000, 42)
    c = splits.seeded_sample(rows, 2000, 7)
    ka, kb, kc = (set(map(tuple, x.collect())) for x in (a, b, c))
    assert len(ka) == 2000 and ka == kb and ka != kc
    assert splits.seeded_sample(rows.limit(50), 2000, 42).count() == 50


def test_date_literals_are_plain_dates():
    assert day(1) == dt.date(2023, 3, 1)


def test_approximate_quantiles_stay_within_their_rank_bound(spark):
    from tidecast.operators import profile
    vals = [float((i * 7919) % 1000) for i in range(3000)]
    df = spark.createDataFrame([(1, 1 + i % 2, day(1 + i % 1500), v, v) for i, v in enumerate(vals)],
                               "store_id bigint, product_id bigint, sale_date date, revenue double, cogs double")
    q = profile.approx_group_quantiles(df, ["store_id"]).first()
    ordered = sorted(vals)
    n = len(ordered)
    for p, got in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        ranks = [i for i, v in enumerate(ordered) if v == got]
        assert any(abs(r - p * (n - 1)) <= 0.01 * n for r in ranks)
    caps = profile.approx_caps(df).collect()
    assert len(caps) == 2 and all(c.triggered is False for c in caps)


def test_log_targets_turn_back_into_money(spark):
    rows = [(1, 1, i, 1.0 if i < 19 else 5000.0, float(i)) for i in range(20)]
    rows += [(1, 2, i, 10.0 + i, None) for i in range(20)]
    clean = spark.createDataFrame(rows, "store_id long, product_id long, sale_date int, revenue double, cogs double")
    logged = profile.log_targets(clean)
    assert {(r.product_id, r.revenue_logged) for r in logged.collect()} == {(1, True), (2, False)}
    back = {(r.product_id, r.sale_date): r for r in profile.inverse_targets(logged).collect()}
    for _, product, day, revenue, cogs in rows:
        assert back[product, day].revenue_money == pytest.approx(revenue)
        assert back[product, day].cogs_money == (None if cogs is None else pytest.approx(cogs))


def test_log_targets_return_to_money(spark):
    skewed = history(spark, [1.0] * 20 + [500.0, None])
    back = profile.inverse_targets(profile.log_targets(skewed)).orderBy("sale_date").collect()
    for got, want in zip(back, skewed.orderBy("sale_date").collect()):
        assert (got.revenue_money is None) == (want.revenue is None)
        assert want.revenue is None or abs(got.revenue_money - want.revenue) < 1e-9 * want.revenue
        assert want.cogs is None or abs(got.cogs_money - want.cogs) < 1e-9 * want.cogs
