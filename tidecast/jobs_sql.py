"""Expected-result SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is a complete query over views named like the input tables
(``daily_revenue``, ``forecast_days``, ``promotions``, ``web_sessions``,
``stock_snapshots``).  The SQL is written independently of the Spark plans -
plain joins against a generated calendar instead of the windowed fill, a
cross product for the horizon - so that tests comparing the two catch
mistakes in either.
"""

from __future__ import annotations


def _keys_sql(keys) -> str:
    return ", ".join(keys)


def _on(keys, a, b) -> str:
    return " AND ".join(f"{a}.{k} = {b}.{k}" for k in keys)


LATEST_CTE = """latest AS (
  SELECT store_id, product_id, sale_date, record_id,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
         CASE WHEN isnan(cogs) THEN NULL ELSE cogs END AS cogs, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id, product_id, sale_date
                                     ORDER BY ingested_at DESC, record_id DESC) AS rn
        FROM daily_revenue WHERE sale_date IS NOT NULL) t
  WHERE rn = 1)"""


def _filled_cte(keys, source: str, name: str = "filled") -> str:
    k = _keys_sql(keys)
    sel_keys = ", ".join(f"b.{x}" for x in keys)
    join = " AND ".join([f"s.{x} = b.{x}" for x in keys] + ["s.sale_date = CAST(g.d AS DATE)"])
    return f"""{name}_bounds AS (
  SELECT {k}, min(sale_date) AS lo, max(sale_date) AS hi, count(DISTINCT sale_date) AS n
  FROM {source} GROUP BY {k}),
{name} AS (
  SELECT {sel_keys}, CAST(g.d AS DATE) AS sale_date,
         CASE WHEN b.n < date_diff('day', b.lo, b.hi) + 1 THEN coalesce(s.revenue, 0) ELSE s.revenue END AS revenue,
         CASE WHEN b.n < date_diff('day', b.lo, b.hi) + 1 THEN coalesce(s.cogs, 0) ELSE s.cogs END AS cogs
  FROM {name}_bounds b, unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS g(d)
  LEFT JOIN {source} s ON {join})"""


CLIPPED_CTE = """clipped AS (
  SELECT store_id, product_id, sale_date,
         CASE WHEN revenue < 0 THEN 0.0 ELSE revenue END AS revenue,
         CASE WHEN cogs < 0 THEN 0.0 ELSE cogs END AS cogs
  FROM filled)"""

CLEAN_CTE = """caps AS (
  SELECT store_id, product_id,
         coalesce(max(revenue) > 20 * avg(revenue), false) AS capped,
         quantile_cont(revenue, 0.99) AS q_rev, quantile_cont(cogs, 0.99) AS q_cogs
  FROM clipped GROUP BY store_id, product_id),
clean AS (
  SELECT c.store_id, c.product_id, c.sale_date,
         CASE WHEN p.capped AND c.revenue > p.q_rev THEN p.q_rev ELSE c.revenue END AS revenue,
         CASE WHEN p.capped AND c.cogs > p.q_cogs THEN p.q_cogs ELSE c.cogs END AS cogs
  FROM clipped c JOIN caps p ON c.store_id = p.store_id AND c.product_id = p.product_id)"""

SERIES = ("store_id", "product_id")
HISTORY_CTES = ",\n".join([LATEST_CTE, _filled_cte(SERIES, "latest"), CLIPPED_CTE, CLEAN_CTE])


def _timeline_cte(keys, source: str = "clean") -> str:
    k = _keys_sql(keys)
    return f"""horizon AS (SELECT DISTINCT forecast_date AS d FROM forecast_days WHERE forecast_date IS NOT NULL),
timeline AS (
  SELECT {k}, sale_date, revenue, cogs, 0 AS is_test FROM {source}
  UNION ALL
  SELECT {", ".join("s." + x for x in keys)}, h.d, NULL, NULL, 1
  FROM (SELECT DISTINCT {k} FROM {source}) s CROSS JOIN horizon h)"""


PROMO_CTE = """daily_promos AS (
  SELECT CAST(g.d AS DATE) AS promo_date, count(*) AS active_promos_count
  FROM (SELECT * FROM promotions WHERE promo_id IS NOT NULL AND start_date IS NOT NULL
        AND end_date IS NOT NULL AND start_date <= end_date) p,
       unnest(generate_series(p.start_date, p.end_date, INTERVAL 1 DAY)) AS g(d)
  GROUP BY 1)"""

SESSIONS_CTE = """daily_sessions AS (
  SELECT store_id, product_id, visit_date, CAST(sum(sessions) AS BIGINT) AS sessions,
         count(DISTINCT lower(trim(channel))) AS channels
  FROM web_sessions GROUP BY 1, 2, 3)"""

INVENTORY_CTE = """inv_totals AS (
  SELECT store_id, product_id, snapshot_date,
         CAST(coalesce(sum(stock_on_hand), 0) AS BIGINT) AS total_stock_on_hand,
         CAST(coalesce(sum(stockout_flag), 0) AS BIGINT) AS total_stockouts
  FROM stock_snapshots GROUP BY 1, 2, 3)"""


def _roll(expr: str, fn: str, n: int) -> str:
    frame = f"OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count({expr}) {frame} = {n} THEN {fn}({expr}) {frame} END"


def feature_table_sql(keys=SERIES, sessions_src="daily_sessions", inv_src="inv_totals") -> str:
    """The feature-table SELECT over ``timeline``, ``daily_promos`` and the two side tables."""
    k = ", ".join(f"t.{x}" for x in keys)
    on_s = " AND ".join([f"s.{x} = t.{x}" for x in keys] + ["s.visit_date = t.sale_date"])
    on_i = " AND ".join([f"i.{x} = t.{x}" for x in keys] + ["i.snapshot_date = t.sale_date"])
    part = ", ".join(keys)
    return f"""base AS (
  SELECT {k}, t.sale_date, t.revenue, t.cogs, t.is_test,
         CAST(s.sessions AS DOUBLE) AS s_day, i.total_stock_on_hand AS inv_stock, i.total_stockouts AS inv_outs,
         CAST(coalesce(p.active_promos_count, 0) AS BIGINT) AS active_promos_count
  FROM timeline t
  LEFT JOIN {sessions_src} s ON {on_s}
  LEFT JOIN {inv_src} i ON {on_i}
  LEFT JOIN daily_promos p ON p.promo_date = t.sale_date),
feat AS (
  SELECT {part}, sale_date, revenue, cogs, is_test,
    CAST(isodow(sale_date) - 1 AS INT) AS day_of_week, CAST(day(sale_date) AS INT) AS day_of_month,
    CAST(month(sale_date) AS INT) AS month, CAST(quarter(sale_date) AS INT) AS quarter,
    CAST(year(sale_date) AS INT) AS year, CAST(weekofyear(sale_date) AS INT) AS week_of_year,
    CAST(isodow(sale_date) >= 6 AS INT) AS is_weekend, CAST(day(sale_date) = 1 AS INT) AS is_month_start,
    CAST(sale_date = last_day(sale_date) AS INT) AS is_month_end,
    lag(revenue, 1) OVER w AS revenue_lag_1, lag(revenue, 7) OVER w AS revenue_lag_7,
    lag(revenue, 30) OVER w AS revenue_lag_30,
    {_roll("revenue", "avg", 7)} AS rolling_mean_7,
    {_roll("revenue", "stddev_samp", 7)} AS rolling_std_7,
    CASE WHEN lag(revenue, 2) OVER w <> 0 THEN lag(revenue, 1) OVER w / lag(revenue, 2) OVER w - 1 END
      AS revenue_growth_rate,
    active_promos_count, CAST(active_promos_count > 0 AS INT) AS is_promo_active,
    lag(s_day, 1) OVER w AS sessions_lag_1, lag(s_day, 7) OVER w AS sessions_lag_7,
    {_roll("s_day", "avg", 7)} AS sessions_rolling_mean_7,
    CAST(coalesce(last_value(inv_stock IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT)
      AS total_stock_on_hand,
    CAST(coalesce(last_value(inv_outs IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT)
      AS total_stockouts,
    lag(revenue, 14) OVER w AS revenue_lag_14,
    {_roll("revenue", "avg", 7)} AS revenue_rolling_mean_7,
    {_roll("revenue", "avg", 30)} AS revenue_rolling_mean_30,
    {_roll("revenue", "stddev_samp", 7)} AS revenue_rolling_std_7,
    CAST(day(sale_date) IN (1, 5, 15, 25) AS INT) AS is_payday,
    CAST(day(sale_date) = month(sale_date) AS INT) AS is_double_day,
    CAST(month(sale_date) = 12 AND day(sale_date) BETWEEN 20 AND 25 AS INT) AS is_christmas,
    CAST(CASE WHEN day(sale_date) <= 1 THEN 1 - day(sale_date) WHEN day(sale_date) <= 5 THEN 5 - day(sale_date)
              WHEN day(sale_date) <= 15 THEN 15 - day(sale_date) WHEN day(sale_date) <= 25 THEN 25 - day(sale_date)
              ELSE 31 - day(sale_date) END AS INT) AS days_to_payday,
    CAST(CASE WHEN day(sale_date) <= month(sale_date) THEN month(sale_date) - day(sale_date)
              ELSE 31 - day(sale_date) + month(sale_date) END AS INT) AS days_to_double_day,
    coalesce(lag(revenue, 2) OVER w, 0) AS revenue_lag_2, coalesce(lag(revenue, 3) OVER w, 0) AS revenue_lag_3,
    lag(revenue, 1) OVER w - coalesce(lag(revenue, 2) OVER w, 0) AS revenue_diff_1,
    lag(revenue, 1) OVER w - lag(revenue, 7) OVER w AS revenue_diff_7,
    (lag(revenue, 1) OVER w - coalesce(lag(revenue, 2) OVER w, 0))
      - (coalesce(lag(revenue, 2) OVER w, 0) - coalesce(lag(revenue, 3) OVER w, 0)) AS revenue_acceleration
  FROM base
  WINDOW w AS (PARTITION BY {part} ORDER BY sale_date, is_test)),
features AS (
  SELECT *, CAST(is_weekend * is_payday AS INT) AS weekend_x_payday,
         CAST(is_promo_active * is_weekend AS INT) AS promo_x_weekend,
         sessions_lag_1 / (day_of_week + 1) AS sessions_per_dayofweek
  FROM feat)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


FEATURE_CTES = [HISTORY_CTES, _timeline_cte(SERIES), PROMO_CTE, SESSIONS_CTE, INVENTORY_CTE,
                feature_table_sql()]
KD = "store_id, product_id, sale_date"

DEDUPE_SALES_SQL = _with(LATEST_CTE) + "SELECT * FROM latest"

CONTINUITY_REPORT_SQL = """SELECT store_id, product_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
  CAST(date_diff('day', min(sale_date), max(sale_date)) + 1 AS BIGINT) AS expected_days,
  CAST(count(DISTINCT sale_date) AS BIGINT) AS distinct_days,
  CAST(date_diff('day', min(sale_date), max(sale_date)) + 1 - count(DISTINCT sale_date) AS BIGINT) AS missing_days
FROM daily_revenue WHERE sale_date IS NOT NULL GROUP BY 1, 2"""

FILL_DATE_GAPS_SQL = _with(LATEST_CTE, _filled_cte(SERIES, "latest")) + "SELECT * FROM filled"
CLIP_NEGATIVES_SQL = _with(LATEST_CTE, _filled_cte(SERIES, "latest"), CLIPPED_CTE) + "SELECT * FROM clipped"
CLEAN_SALES_HISTORY_SQL = _with(HISTORY_CTES) + "SELECT * FROM clean"
WINSORIZE_TARGETS_SQL = CLEAN_SALES_HISTORY_SQL

ANOMALY_REPORT_SQL = _with(LATEST_CTE, _filled_cte(SERIES, "latest"), CLIPPED_CTE) + """
SELECT d.store_id, d.product_id, d.duplicate_rows,
       CAST(n.negative_revenue AS BIGINT) AS negative_revenue, CAST(n.negative_cogs AS BIGINT) AS negative_cogs,
       c.mean_revenue, c.max_revenue, coalesce(c.max_revenue > 20 * c.mean_revenue, false) AS is_outlier
FROM (SELECT store_id, product_id, CAST(count(*) - count(DISTINCT sale_date) AS BIGINT) AS duplicate_rows
      FROM daily_revenue WHERE sale_date IS NOT NULL GROUP BY 1, 2) d
JOIN (SELECT store_id, product_id, count(*) FILTER (WHERE revenue < 0) AS negative_revenue,
             count(*) FILTER (WHERE cogs < 0) AS negative_cogs FROM latest GROUP BY 1, 2) n
  ON d.store_id = n.store_id AND d.product_id = n.product_id
JOIN (SELECT store_id, product_id, avg(revenue) AS mean_revenue, max(revenue) AS max_revenue
      FROM clipped GROUP BY 1, 2) c ON d.store_id = c.store_id AND d.product_id = c.product_id"""

APPEND_HORIZON_SQL = _with(HISTORY_CTES, _timeline_cte(SERIES)) + "SELECT * FROM timeline"

SALES_LAG_SLICE_SQL = _with(LATEST_CTE, _filled_cte(SERIES, "latest")) + f"""
SELECT {KD}, revenue, lag(revenue, 1) OVER w AS revenue_lag_1, lag(revenue, 7) OVER w AS revenue_lag_7,
  {_roll("revenue", "avg", 7)} AS revenue_rolling_mean_7
FROM filled WINDOW w AS (PARTITION BY store_id, product_id ORDER BY sale_date)"""

BUILD_FEATURE_TABLE_SQL = _with(*FEATURE_CTES) + "SELECT * FROM features"


def _feature_subset(*cols: str) -> str:
    return _with(*FEATURE_CTES) + f"SELECT {KD}, {', '.join(cols)} FROM features"


CALENDAR_FEATURES_SQL = _feature_subset(
    "day_of_week", "day_of_month", "month", "quarter", "year", "week_of_year", "is_weekend",
    "is_month_start", "is_month_end")
CALENDAR_EVENTS_SQL = _feature_subset("is_payday", "is_double_day", "is_christmas")
DAYS_TO_PAYDAY_SQL = _feature_subset("days_to_payday")
DAYS_TO_DOUBLE_DAY_SQL = _feature_subset("days_to_double_day")
SALES_LAGS_SQL = _feature_subset("revenue_lag_1", "revenue_lag_7", "revenue_lag_14", "revenue_lag_30")
ROLLING_MEAN_SQL = _feature_subset("revenue_rolling_mean_7", "revenue_rolling_mean_30", "rolling_mean_7")
ROLLING_STD_SQL = _feature_subset("revenue_rolling_std_7", "rolling_std_7")
GROWTH_RATE_SQL = _feature_subset("revenue_growth_rate")
MOMENTUM_FEATURES_SQL = _feature_subset(
    "revenue_lag_2", "revenue_lag_3", "revenue_diff_1", "revenue_diff_7", "revenue_acceleration")
INTERACTION_FEATURES_SQL = _feature_subset("weekend_x_payday", "promo_x_weekend", "sessions_per_dayofweek")
PROMOTION_FEATURES_SQL = _feature_subset("active_promos_count", "is_promo_active")
TRAFFIC_FEATURES_SQL = _feature_subset("sessions_lag_1", "sessions_lag_7", "sessions_rolling_mean_7")
INVENTORY_FEATURES_SQL = _feature_subset("total_stock_on_hand", "total_stockouts")

LOAD_PROMOTIONS_SQL = """SELECT promo_id, start_date, end_date,
  coalesce(promo_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date, false) AS usable,
  CAST(CASE WHEN promo_id IS NOT NULL AND start_date <= end_date THEN date_diff('day', start_date, end_date) + 1 ELSE 0 END AS INT) AS days
FROM promotions"""
DAILY_PROMOTIONS_SQL = _with(PROMO_CTE) + "SELECT promo_date, CAST(active_promos_count AS BIGINT) AS active_promos_count FROM daily_promos"
LOAD_WEB_SESSIONS_SQL = _with(SESSIONS_CTE) + "SELECT store_id, product_id, visit_date, sessions, CAST(channels AS BIGINT) AS channels FROM daily_sessions"
LOAD_STOCK_SNAPSHOTS_SQL = "SELECT snapshot_date, store_id, product_id, stock_on_hand, stockout_flag FROM stock_snapshots"
INVENTORY_TOTALS_SQL = _with(INVENTORY_CTE) + "SELECT * FROM inv_totals"

INGEST_SALES_FEED_SQL = """SELECT DISTINCT record_id, store_id, product_id, sale_date,
  CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
  CASE WHEN isnan(cogs) THEN NULL ELSE cogs END AS cogs, ingested_at
FROM daily_revenue WHERE sale_date IS NOT NULL"""

COMPANY_DAILY_TOTALS_SQL = _with(HISTORY_CTES) + """SELECT sale_date, sum(revenue) AS revenue, sum(cogs) AS cogs,
  CAST(count(*) AS BIGINT) AS series_count FROM clean GROUP BY 1"""
STORE_DAILY_TOTALS_SQL = _with(HISTORY_CTES) + """SELECT store_id, sale_date, sum(revenue) AS revenue, sum(cogs) AS cogs,
  CAST(count(*) AS BIGINT) AS products FROM clean GROUP BY 1, 2"""

STORE = ("store_id",)
STORE_FEATURE_TABLE_SQL = _with(
    HISTORY_CTES,
    """store_days AS (SELECT store_id, sale_date, sum(revenue) AS revenue, sum(cogs) AS cogs FROM clean GROUP BY 1, 2)""",
    _filled_cte(STORE, "store_days", "store_filled"),
    _timeline_cte(STORE, "store_filled"), PROMO_CTE,
    """store_sessions AS (SELECT store_id, visit_date, sum(sessions) AS sessions
  FROM web_sessions GROUP BY 1, 2)""",
    """store_inv AS (SELECT store_id, snapshot_date,
  CAST(coalesce(sum(stock_on_hand), 0) AS BIGINT) AS total_stock_on_hand,
  CAST(coalesce(sum(stockout_flag), 0) AS BIGINT) AS total_stockouts
  FROM stock_snapshots GROUP BY 1, 2)""",
    feature_table_sql(STORE, "store_sessions", "store_inv"),
) + "SELECT * FROM features"


def _skew(x: str) -> str:
    return f"CASE WHEN count({x}) < 3 THEN NULL WHEN stddev_pop({x}) = 0 THEN 0.0 ELSE skewness({x}) END"


TARGET_SKEWNESS_SQL = _with(HISTORY_CTES) + f"""SELECT store_id, product_id, CAST(count(revenue) AS BIGINT) AS n,
  {_skew("revenue")} AS revenue_skew, {_skew("cogs")} AS cogs_skew, {_skew("ln(1 + revenue)")} AS log_revenue_skew
FROM clean GROUP BY 1, 2"""

LOG_TARGETS_SQL = _with(HISTORY_CTES, f"""skews AS (SELECT store_id, product_id, {_skew("revenue")} AS s
  FROM clean GROUP BY 1, 2)""") + """SELECT c.store_id, c.product_id, c.sale_date,
  CASE WHEN coalesce(k.s > 1, false) THEN ln(1 + c.revenue) ELSE c.revenue END AS Revenue_Log,
  ln(1 + c.cogs) AS COGS_Log, coalesce(k.s > 1, false) AS revenue_logged
FROM clean c JOIN skews k ON c.store_id = k.store_id AND c.product_id = k.product_id"""

INVERSE_TARGETS_SQL = _with(HISTORY_CTES) + "SELECT store_id, product_id, sale_date, revenue AS revenue_money, cogs AS cogs_money FROM clean"

SCALED_CTE = """scaled AS (
  SELECT store_id, product_id, 'raw' AS scale, revenue AS x FROM clean WHERE revenue IS NOT NULL
  UNION ALL
  SELECT store_id, product_id, 'log' AS scale, ln(1 + revenue) AS x FROM clean WHERE revenue IS NOT NULL)"""

TARGET_HISTOGRAM_SQL = _with(HISTORY_CTES, SCALED_CTE, """edges AS (
  SELECT store_id, product_id, scale, min(x) AS lo, (max(x) - min(x)) / 50 AS w FROM scaled GROUP BY 1, 2, 3),
binned AS (
  SELECT s.store_id, s.product_id, s.scale,
         CASE WHEN e.w = 0 THEN 1 ELSE least(CAST(floor((s.x - e.lo) / e.w) AS INT) + 1, 50) END AS bin
  FROM scaled s JOIN edges e USING (store_id, product_id, scale))""") + """
SELECT e.store_id, e.product_id, e.scale, CAST(b.i AS INT) AS bin, e.lo + (b.i - 1) * e.w AS bin_low,
       e.lo + b.i * e.w AS bin_high,
       CAST((SELECT count(*) FROM binned x WHERE x.store_id = e.store_id AND x.product_id = e.product_id
             AND x.scale = e.scale AND x.bin = b.i) AS BIGINT) AS count
FROM edges e, range(1, 51) AS b(i)"""

TARGET_DENSITY_SQL = _with(HISTORY_CTES, SCALED_CTE, """st AS (
  SELECT store_id, product_id, scale, count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi,
         stddev_samp(x) * pow(count(*), -0.2) AS h
  FROM scaled GROUP BY 1, 2, 3 HAVING count(*) >= 2 AND stddev_samp(x) > 0),
grid AS (SELECT st.*, g.k, st.lo + g.k * (st.hi - st.lo) / 199 AS gx FROM st, range(0, 200) AS g(k))""") + """
SELECT g.store_id, g.product_id, g.scale, CAST(g.k AS INT) AS grid_index, g.gx AS x,
       sum(exp(-pow((g.gx - s.x) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN scaled s USING (store_id, product_id, scale)
GROUP BY g.store_id, g.product_id, g.scale, g.k, g.gx, g.n, g.h"""

SPLIT_EXPR = "CASE WHEN is_test = 1 THEN 'forecast' WHEN sale_date < DATE '2023-07-01' THEN 'train' ELSE 'validate' END"

HOLDOUT_SPLIT_SQL = _with(HISTORY_CTES, _timeline_cte(SERIES)) + f"SELECT {KD}, {SPLIT_EXPR} AS split FROM timeline"

TRAIN_DATES_CTE = f"""tdates AS (
  SELECT sale_date, CAST(row_number() OVER (ORDER BY sale_date) - 1 AS BIGINT) AS pos, count(*) OVER () AS n
  FROM (SELECT DISTINCT sale_date FROM timeline WHERE ({SPLIT_EXPR}) = 'train') d)"""

EXPANDING_FOLDS_SQL = _with(HISTORY_CTES, _timeline_cte(SERIES), TRAIN_DATES_CTE) + """
SELECT CAST(f.i AS INT) AS fold, d.sale_date,
       CASE WHEN d.pos < d.n - (3 - f.i) * (d.n // 4) THEN 'train' ELSE 'validate' END AS role
FROM tdates d, range(0, 3) AS f(i)
WHERE d.pos < d.n - (2 - f.i) * (d.n // 4)"""

TAIL_SPLIT_SQL = _with(HISTORY_CTES) + """SELECT sale_date,
  CASE WHEN row_number() OVER (ORDER BY sale_date) - 1 < floor(count(*) OVER () * 0.85) THEN 'train' ELSE 'stop' END AS role
FROM (SELECT DISTINCT sale_date FROM clean) d"""

_MODEL_FEATURES = [
    "day_of_week", "day_of_month", "month", "year", "is_weekend",
    "revenue_lag_1", "revenue_lag_7", "active_promos_count", "is_promo_active",
    "sessions_lag_1", "revenue_rolling_mean_7",
    "is_payday", "is_double_day", "is_christmas", "days_to_payday", "days_to_double_day",
    "revenue_diff_1", "revenue_diff_7", "revenue_acceleration",
    "weekend_x_payday", "promo_x_weekend", "sessions_per_dayofweek",
]

MODEL_MATRIX_SQL = _with(*FEATURE_CTES, f"labelled AS (SELECT *, {SPLIT_EXPR} AS split FROM features)",
                         "medians AS (SELECT store_id, product_id, " + ", ".join(
                             f"quantile_cont(CAST({f} AS DOUBLE), 0.5) FILTER (WHERE split = 'train') AS m_{f}"
                             for f in _MODEL_FEATURES) + " FROM labelled GROUP BY 1, 2)") + (
    f"SELECT l.store_id, l.product_id, l.sale_date, l.split, l.revenue, l.cogs, " + ", ".join(
        f"coalesce(CAST(l.{f} AS DOUBLE), m.m_{f}, 0.0) AS {f}" for f in _MODEL_FEATURES)
    + " FROM labelled l JOIN medians m ON l.store_id = m.store_id AND l.product_id = m.product_id")

NAIVE_CTE = f"""scored AS (
  SELECT store_id, product_id, 'lag_1' AS Model, revenue AS actual, revenue_lag_1 AS prediction FROM features
    WHERE ({SPLIT_EXPR}) = 'validate'
  UNION ALL SELECT store_id, product_id, 'lag_7', revenue, revenue_lag_7 FROM features WHERE ({SPLIT_EXPR}) = 'validate'
  UNION ALL SELECT store_id, product_id, 'rolling_mean_7', revenue, revenue_rolling_mean_7 FROM features
    WHERE ({SPLIT_EXPR}) = 'validate'),
kept AS (SELECT * FROM scored WHERE actual IS NOT NULL AND prediction IS NOT NULL)"""


def _metrics_sql(group: str) -> str:
    return f"""SELECT {group}, CAST(count(*) AS BIGINT) AS n, round_even(round(avg(abs(prediction - actual)), 9), 2) AS MAE,
  round_even(round(sqrt(avg((prediction - actual) * (prediction - actual))), 9), 2) AS RMSE,
  round_even(round(CASE WHEN sum((actual - m) * (actual - m)) > 0
    THEN 1 - sum((prediction - actual) * (prediction - actual)) / sum((actual - m) * (actual - m)) END, 9), 4) AS R2_Score
FROM (SELECT *, avg(actual) OVER (PARTITION BY {group}) AS m FROM kept) k GROUP BY {group}"""


BASELINE_METRICS_SQL = _with(*FEATURE_CTES, NAIVE_CTE) + _metrics_sql("Model")
PER_SERIES_METRICS_SQL = _with(*FEATURE_CTES, NAIVE_CTE) + _metrics_sql("store_id, product_id, Model")
BASELINE_LEADERBOARD_SQL = (
    "SELECT Model, MAE, RMSE, R2_Score, CAST(row_number() OVER (ORDER BY RMSE ASC NULLS LAST, Model) AS INT) AS rank "
    f"FROM ({BASELINE_METRICS_SQL}) b")
BASELINE_CHAMPION_SQL = f"SELECT Model, MAE, RMSE, R2_Score FROM ({BASELINE_LEADERBOARD_SQL}) l WHERE rank = 1"

SERIES_PROFILE_SQL = f"""SELECT c.store_id, c.product_id, c.first_date, c.last_date, c.missing_days,
  a.duplicate_rows, a.negative_revenue, a.is_outlier, s.revenue_skew,
  CAST(coalesce(l.late_records, 0) AS BIGINT) AS late_records,
  CAST(coalesce(z.null_targets, 0) AS BIGINT) AS null_targets
FROM ({CONTINUITY_REPORT_SQL}) c
LEFT JOIN ({ANOMALY_REPORT_SQL}) a ON a.store_id = c.store_id AND a.product_id = c.product_id
LEFT JOIN ({TARGET_SKEWNESS_SQL}) s ON s.store_id = c.store_id AND s.product_id = c.product_id
LEFT JOIN (SELECT store_id, product_id, count(DISTINCT record_id) AS late_records FROM daily_revenue
           WHERE sale_date IS NOT NULL AND ingested_at > CAST(sale_date AS TIMESTAMP) + INTERVAL 2 DAY
           GROUP BY 1, 2) l ON l.store_id = c.store_id AND l.product_id = c.product_id
LEFT JOIN ({_with(LATEST_CTE)} SELECT store_id, product_id,
           count(*) FILTER (WHERE revenue IS NULL OR cogs IS NULL) AS null_targets FROM latest GROUP BY 1, 2) z
  ON z.store_id = c.store_id AND z.product_id = c.product_id"""

STREAM_SALES_LATEST_SQL = DEDUPE_SALES_SQL
MERGE_SALES_UPDATES_SQL = DEDUPE_SALES_SQL
STREAM_TRAFFIC_DAILY_SQL = LOAD_WEB_SESSIONS_SQL
STREAM_STORE_DAILY_REVENUE_SQL = _with(LATEST_CTE) + """SELECT store_id, sale_date, sum(revenue) AS revenue,
  sum(cogs) AS cogs, CAST(count(*) AS BIGINT) AS products FROM latest GROUP BY 1, 2"""
STREAM_INVENTORY_LATEST_SQL = _with(INVENTORY_CTE) + """SELECT t.store_id, t.product_id, t.snapshot_date AS latest_snapshot,
  t.total_stock_on_hand, t.total_stockouts
FROM inv_totals t JOIN (SELECT store_id, product_id, max(snapshot_date) AS d FROM inv_totals GROUP BY 1, 2) m
  ON t.store_id = m.store_id AND t.product_id = m.product_id AND t.snapshot_date = m.d"""
REFRESH_FEATURE_TABLE_SQL = BUILD_FEATURE_TABLE_SQL

PROMOTION_UPLIFT_SQL = _with(HISTORY_CTES) + """,
usable AS (SELECT lower(trim(promo_type)) AS promo_type, start_date, end_date FROM promotions
  WHERE promo_id IS NOT NULL AND start_date <= end_date),
days AS (SELECT store_id, product_id, sale_date, revenue, isodow(sale_date) AS wd,
         EXISTS (SELECT 1 FROM usable u WHERE c.sale_date BETWEEN u.start_date AND u.end_date) AS promoted
  FROM clean c WHERE revenue IS NOT NULL),
control AS (SELECT store_id, product_id, wd, avg(revenue) AS value FROM days WHERE NOT promoted GROUP BY 1, 2, 3),
compared AS (SELECT t.promo_type, d.revenue, k.value
  FROM (SELECT DISTINCT promo_type FROM usable) t
  JOIN days d ON EXISTS (SELECT 1 FROM usable u WHERE u.promo_type = t.promo_type
                         AND d.sale_date BETWEEN u.start_date AND u.end_date)
  LEFT JOIN control k ON k.store_id = d.store_id AND k.product_id = d.product_id AND k.wd = d.wd)
SELECT t.promo_type, count(c.value) AS matched_days, count(c.revenue) - count(c.value) AS unmatched_days,
  avg(c.revenue) FILTER (WHERE c.value IS NOT NULL) AS promo_revenue, avg(c.value) AS control_revenue,
  avg(c.revenue) FILTER (WHERE c.value IS NOT NULL) / nullif(avg(c.value), 0) - 1 AS uplift
FROM (SELECT DISTINCT promo_type FROM usable) t LEFT JOIN compared c USING (promo_type) GROUP BY 1"""
