"""Runnable jobs over a folder of input tables.

Each job takes a session and the folder holding the tables (``daily_revenue``,
``forecast_days``, ``promotions``, ``web_sessions``, ``stock_snapshots``,
``stores``, one Parquet file or folder each) and returns a DataFrame.  Jobs
that persist their result write it under the session's shared folder
(``spark.checkpoint.dir``) and return the table as written.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.calendar import calendar_columns, event_columns, proximity_columns
from tidecast.operators import evaluate, explain, matrix, profile, repair, signals, splits, windows
from tidecast.operators.boosting import FALLBACK, FAMILIES, FULL_BUDGET, ModelBudget
from tidecast.operators.sizing import broadcast_if_small
from tidecast.operators.timeline import append_horizon as _append_horizon
from tidecast.plans import features, history, modelling
from tidecast.session import apply_recommended_conf, new_output_dir, spread_shuffles
from tidecast.sources import feed as feed_io
from tidecast.sources import signals as side_io
from tidecast.sources.sinks import cut_lineage, finished_table, write_table
from tidecast.sources.tables import table_path
from tidecast.streaming import jobs as streams

SERIES = ["store_id", "product_id"]
KEY_DATE = [*SERIES, "sale_date"]

# Holdout cut shared by all series: six months before the history ends.
HOLDOUT_CUT = "2023-07-01"
# Column predictors scored as baselines.
NAIVE_PREDICTORS = {"lag_1": "revenue_lag_1", "lag_7": "revenue_lag_7",
                    "rolling_mean_7": "revenue_rolling_mean_7"}


class Inputs:
    """Lazily read input tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        apply_recommended_conf(spark)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def feed(self) -> DataFrame:
        feed = feed_io.read_sales_feed(self.spark, self.path("daily_revenue"))
        spread_shuffles(self.spark, feed.count())
        return feed

    def calendar(self) -> DataFrame:
        return side_io.read_forecast_days(self.spark, self.path("forecast_days"))

    def promotions(self) -> DataFrame:
        return side_io.read_promotions(self.spark, self.path("promotions"))

    def web_sessions(self) -> DataFrame:
        return side_io.read_web_sessions(self.spark, self.path("web_sessions"))

    def snapshots(self) -> DataFrame:
        return side_io.read_stock_snapshots(self.spark, self.path("stock_snapshots"))

    def latest(self) -> DataFrame:
        return history.dedupe_sales(self.feed())

    def clean(self) -> DataFrame:
        return history.clean_sales_history(self.feed())

    def timeline(self) -> DataFrame:
        return features.build_timeline(self.clean(), self.calendar())

    def feature_table(self, feed: DataFrame | None = None, sessions: DataFrame | None = None) -> DataFrame:
        """The features of all series, or of those in the given part of the sales and sessions."""
        timeline = self.timeline() if feed is None else features.build_timeline(
            history.clean_sales_history(feed), self.calendar())
        return features.enrich_timeline(
            timeline, self.promotions(), signals.daily_sessions(self.web_sessions() if sessions is None else sessions),
            signals.inventory_totals(self.snapshots()))

    def summed_feature_table(self, keys: list[str]) -> DataFrame:
        """The features of series summed by ``keys``; without keys, those of the whole chain."""
        totals = history.summed_daily(self.clean(), keys).select(*keys, "sale_date", "revenue", "cogs")
        timeline = features.build_timeline(repair.fill_date_gaps(totals, keys), self.calendar(), keys)
        return features.enrich_timeline(
            timeline, self.promotions(), signals.daily_sessions(self.web_sessions(), keys),
            signals.inventory_totals(self.snapshots(), keys), keys)

    def labelled(self, cut: str = HOLDOUT_CUT) -> DataFrame:
        return splits.holdout_split(self.feature_table(), cut)

    def model_matrix(self, cut: str = HOLDOUT_CUT) -> DataFrame:
        return matrix.model_matrix(self.labelled(cut))


# Ingestion and repair ------------------------------------------------------

def ingest_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated usable records (one per record_id); unusable ones quarantined."""
    out = new_output_dir(spark, "ingest_sales_feed")
    records, _quarantine = feed_io.ingest_sales_feed(spark, table_path(data_dir, "daily_revenue"), out)
    return records


def dedupe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each store, product and day."""
    return Inputs(spark, data_dir).latest()


def continuity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: first/last day, expected, distinct and missing days."""
    return repair.continuity_report(feed_io.usable_records(Inputs(spark, data_dir).feed()))


def fill_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-continuous series with zero targets on added days."""
    latest = Inputs(spark, data_dir).latest().select(*KEY_DATE, "revenue", "cogs")
    return repair.fill_date_gaps(latest)


def clip_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled history with negative targets set to 0."""
    return history.clipped_history(Inputs(spark, data_dir).feed())


def winsorize_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped history with spiky series capped at their 0.99 quantiles."""
    return repair.winsorize(history.clipped_history(Inputs(spark, data_dir).feed()))


def clean_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired daily history, written as a table."""
    out = new_output_dir(spark, "clean_sales_history")
    inputs = Inputs(spark, data_dir)
    write_table(feed_io.distinct_records(feed_io.quarantined_records(inputs.feed())), f"{out}/quarantine")
    return write_table(inputs.clean(), f"{out}/history")


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: repeated rows, negatives, mean/max revenue and the spike verdict."""
    feed = Inputs(spark, data_dir).feed()
    usable = feed_io.usable_records(feed)
    latest = repair.latest_versions(usable)
    return repair.anomaly_report(usable, latest, history.clipped_history(feed))


# Timeline and features ----------------------------------------------------

def append_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean history (is_test 0) plus the forecast calendar (is_test 1) per series."""
    inputs = Inputs(spark, data_dir)
    return _append_horizon(inputs.clean(), inputs.calendar())


def sales_lag_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled revenue with lags 1 and 7 and the trailing 7-row mean."""
    latest = Inputs(spark, data_dir).latest().select(*KEY_DATE, "revenue", "cogs")
    filled = repair.fill_date_gaps(latest)
    w = windows.series_window(filled)
    cols = {**windows.lag_columns("revenue", w, (1, 7)),
            "revenue_rolling_mean_7": windows.rolling_mean_columns("revenue", w, (7,))["revenue_rolling_mean_7"]}
    return filled.select(*KEY_DATE, "revenue", *[c.alias(n) for n, c in cols.items()])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine calendar columns on every timeline row."""
    tl = Inputs(spark, data_dir).timeline()
    return tl.select(*KEY_DATE, *[c.alias(n) for n, c in calendar_columns(F.col("sale_date")).items()])


def calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payday, double-day and Christmas flags on every timeline row."""
    tl = Inputs(spark, data_dir).timeline()
    return tl.select(*KEY_DATE, *[c.alias(n) for n, c in event_columns(F.col("sale_date")).items()])


def days_to_payday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to the next payday stop on every timeline row."""
    tl = Inputs(spark, data_dir).timeline()
    return tl.select(*KEY_DATE, proximity_columns(F.col("sale_date"))["days_to_payday"].alias("days_to_payday"))


def days_to_double_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to the next double day on every timeline row."""
    tl = Inputs(spark, data_dir).timeline()
    return tl.select(*KEY_DATE, proximity_columns(F.col("sale_date"))["days_to_double_day"].alias("days_to_double_day"))


def sales_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue lags of 1, 7, 14 and 30 rows over history and horizon."""
    return windows.sales_lags(Inputs(spark, data_dir).timeline())


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7- and 30-row mean revenue excluding the current row."""
    return windows.rolling_mean(Inputs(spark, data_dir).timeline())


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7-row sample deviation of revenue excluding the current row."""
    return windows.rolling_std(Inputs(spark, data_dir).timeline())


def growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous row over the row before it, minus one."""
    return windows.growth_rate(Inputs(spark, data_dir).timeline())


def momentum_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled lags 2 and 3, differences and acceleration."""
    return windows.momentum_features(Inputs(spark, data_dir).timeline())


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend x payday, promotion x weekend, sessions per weekday number."""
    ft = Inputs(spark, data_dir).feature_table()
    return ft.select(*KEY_DATE, "weekend_x_payday", "promo_x_weekend", "sessions_per_dayofweek")


def load_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion rows with their usability and length in days."""
    return signals.usable_promotions(Inputs(spark, data_dir).promotions())


def daily_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active promotion count per covered date."""
    return signals.daily_promotions(Inputs(spark, data_dir).promotions())


def promotion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active promotion count and flag on every timeline row."""
    inputs = Inputs(spark, data_dir)
    out = signals.promotion_features(inputs.timeline(), signals.daily_promotions(inputs.promotions()))
    return out.select(*KEY_DATE, "active_promos_count", "is_promo_active")


def load_web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions and distinct channels per series."""
    return signals.daily_sessions(Inputs(spark, data_dir).web_sessions())


def traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-day/week sessions and their trailing mean on every timeline row."""
    inputs = Inputs(spark, data_dir)
    out = signals.traffic_features(inputs.timeline(), signals.daily_sessions(inputs.web_sessions()))
    return out.select(*KEY_DATE, "sessions_lag_1", "sessions_lag_7", "sessions_rolling_mean_7")


def load_stock_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated inventory snapshot rows, as given."""
    return Inputs(spark, data_dir).snapshots()


def inventory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock on hand and stockouts per series and snapshot date."""
    return signals.inventory_totals(Inputs(spark, data_dir).snapshots())


def inventory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest matched inventory totals carried over every timeline row."""
    inputs = Inputs(spark, data_dir)
    out = signals.inventory_features(inputs.timeline(), signals.inventory_totals(inputs.snapshots()))
    return out.select(*KEY_DATE, "total_stock_on_hand", "total_stockouts")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 43-column feature table per series over history and calendar, written."""
    out = new_output_dir(spark, "build_feature_table")
    return write_table(Inputs(spark, data_dir).feature_table(), f"{out}/features")


# Aggregated series ---------------------------------------------------------

def company_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain's single daily series of clean revenue and cogs."""
    clean = Inputs(spark, data_dir).clean()
    return history.summed_daily(clean, [], count_name="series_count")


def store_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day, clean revenue and cogs summed over its products."""
    return history.summed_daily(Inputs(spark, data_dir).clean(), ["store_id"])


def store_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with stores as series, written."""
    out = new_output_dir(spark, "store_feature_table")
    return write_table(Inputs(spark, data_dir).summed_feature_table(["store_id"]), f"{out}/features")


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue on promotion days against promotion-free days, per promotion type."""
    inputs = Inputs(spark, data_dir)
    return signals.promotion_uplift(inputs.clean(), inputs.promotions())


# Profiles ------------------------------------------------------------------

def target_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-adjusted skewness of revenue, cogs and log1p revenue per series."""
    return profile.target_skewness(Inputs(spark, data_dir).clean())


def log_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale training targets with the per-series log decision."""
    return profile.log_targets(Inputs(spark, data_dir).clean())


def inverse_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale targets mapped back to money."""
    return profile.inverse_targets(profile.log_targets(Inputs(spark, data_dir).clean()))


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 equal-width bins of raw and log1p revenue per series."""
    return profile.target_histogram(Inputs(spark, data_dir).clean())


def target_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of raw and log1p revenue on a 200-point grid per series."""
    return profile.target_density(Inputs(spark, data_dir).clean())


def approx_winsorize_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact spike verdict with sketch-based 0.99 caps per series."""
    return profile.approx_caps(history.clipped_history(Inputs(spark, data_dir).feed()))


def approx_store_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of daily series revenue per store."""
    return profile.approx_group_quantiles(Inputs(spark, data_dir).clean(), ["store_id"])


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One triage row per series: continuity, anomalies, skewness, lateness, NULLs."""
    return history.series_profile(feed_io.usable_records(Inputs(spark, data_dir).feed()))


# Splits and model inputs ----------------------------------------------------

def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """train / validate / forecast label of every timeline row."""
    return splits.holdout_split(Inputs(spark, data_dir).timeline(), HOLDOUT_CUT).select(*KEY_DATE, "split")


def _train_dates(inputs: Inputs) -> DataFrame:
    return splits.holdout_split(inputs.timeline(), HOLDOUT_CUT).where(F.col("split") == "train")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three expanding time folds over the training dates."""
    return splits.expanding_folds(_train_dates(Inputs(spark, data_dir)))


def tail_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training head (85%) and early-stopping tail of the history's dates."""
    return splits.tail_split(Inputs(spark, data_dir).clean())


def explain_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of exactly min(2000, n) training rows."""
    return splits.seeded_sample(_train_dates(Inputs(spark, data_dir)))


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 model features as doubles, NULLs filled with training medians."""
    return Inputs(spark, data_dir).model_matrix()


# Baselines ------------------------------------------------------------------

def _naive_scores(inputs: Inputs) -> DataFrame:
    valid = inputs.labelled().where(F.col("split") == "validate")
    return evaluate.naive_predictions(valid, SERIES, NAIVE_PREDICTORS)


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R-squared of three naive revenue predictors, all series pooled."""
    return evaluate.regression_metrics(_naive_scores(Inputs(spark, data_dir)), ["Model"])


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive predictors ranked by rounded RMSE, ties by name."""
    board = evaluate.leaderboard(baseline_metrics(spark, data_dir))
    return board.select("Model", "MAE", "RMSE", "R2_Score", "rank")


def baseline_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best naive predictor."""
    return evaluate.champions(baseline_leaderboard(spark, data_dir)).drop("rank")


def per_series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive predictor metrics per series, to find the worst-forecast series."""
    return evaluate.regression_metrics(_naive_scores(Inputs(spark, data_dir)), [*SERIES, "Model"])


# Models ---------------------------------------------------------------------

def _model_data(spark: SparkSession, data_dir: str) -> modelling.ModelData:
    return modelling.ModelData(Inputs(spark, data_dir).model_matrix())


def _summed_data(table: DataFrame, keys: list[str]) -> modelling.ModelData:
    """Model data of summed series, in which a target without a value counts as no sales."""
    labelled = splits.holdout_split(table.fillna(0.0, ["revenue", "cogs"]), HOLDOUT_CUT)
    return modelling.ModelData(matrix.model_matrix(labelled, keys), keys=keys)


def fit_boosted_trees(spark: SparkSession, data_dir: str,
                      budget: ModelBudget = FULL_BUDGET) -> DataFrame:
    """Validation-day predictions in money of each default preset, per target."""
    data, candidates = _model_data(spark, data_dir), modelling.default_candidates()
    return modelling.validation_predictions(data, modelling.grow_candidates(data, candidates, budget), candidates)


def cross_validate(spark: SparkSession, data_dir: str,
                   budget: ModelBudget = FULL_BUDGET) -> DataFrame:
    """Log RMSE of the depthwise preset over three expanding folds, per target."""
    return modelling.cross_validation_table(_model_data(spark, data_dir), FAMILIES["depthwise"].default, budget)


def tune_model(spark: SparkSession, data_dir: str,
               budget: ModelBudget = FULL_BUDGET) -> DataFrame:
    """Seeded search over the depthwise preset's space, per target."""
    return modelling.tuning_table(_model_data(spark, data_dir), "depthwise", budget)


def select_champions(spark: SparkSession, data_dir: str, budget: ModelBudget = FULL_BUDGET,
                     folder: str | None = None) -> DataFrame:
    """Leaderboard of default and tuned candidates per target, champion marked.

    ``folder`` keeps the leaderboard, the candidates' parameters and their trees; the
    explanation jobs read them from there.
    """
    folder = folder or new_output_dir(spark, "select_champions")
    return modelling.select_champions(_model_data(spark, data_dir), budget, folder)[0]


def benchmark_models(spark: SparkSession, data_dir: str, budget: ModelBudget = FULL_BUDGET,
                     folder: str | None = None) -> DataFrame:
    """Money-scale metrics of every default and tuned candidate per target."""
    return select_champions(spark, data_dir, budget, folder).select("target", "Model", "MAE", "RMSE", "R2_Score")


def learning_curve(spark: SparkSession, data_dir: str,
                   budget: ModelBudget = FULL_BUDGET) -> DataFrame:
    """Train and validation log RMSE after each round of the depthwise preset."""
    candidates = {t: {"depthwise": FAMILIES["depthwise"].default} for t in modelling.TARGETS}
    grown = modelling.grow_candidates(_model_data(spark, data_dir), candidates, budget)
    return grown.where("tree > 0").select(
        F.regexp_extract("name", "^[^/]*", 0).alias("target"), F.col("tree").alias("round"), "learn_rmse", "test_rmse")


def early_stopping_fit(spark: SparkSession, data_dir: str,
                       budget: ModelBudget = FULL_BUDGET) -> DataFrame:
    """Best round, rounds run and best tail RMSE of the fallback fit, per target."""
    seen = modelling.watch_tail(_model_data(spark, data_dir), {t: FALLBACK for t in modelling.TARGETS}, budget)
    return spark.createDataFrame(
        [(t, s["best_round"], s["rounds_run"], s["best_test_rmse"]) for t, s in seen.items()],
        "target string, best_round int, rounds_run int, best_test_rmse double")


def forecast_horizon(spark: SparkSession, data_dir: str,
                     budget: ModelBudget = FULL_BUDGET) -> DataFrame:
    """Non-negative revenue and cogs forecasts per series and forecast day; written as CSV."""
    report = modelling.forecast(_model_data(spark, data_dir), None, budget)
    return modelling.write_forecast(report, f"{new_output_dir(spark, 'forecast_horizon')}/report")


def store_forecast_horizon(spark: SparkSession, data_dir: str,
                           budget: ModelBudget = FULL_BUDGET) -> DataFrame:
    """Revenue and cogs forecasts of every store's summed series, for planning stock; written as CSV."""
    keys = ["store_id"]
    data = _summed_data(Inputs(spark, data_dir).summed_feature_table(keys), keys)
    report = modelling.forecast(data, None, budget)
    return modelling.write_forecast(report, f"{new_output_dir(spark, 'store_forecast_horizon')}/report", keys)


def financial_outlook(spark: SparkSession, data_dir: str, budget: ModelBudget = FULL_BUDGET) -> DataFrame:
    """Monthly revenue, cogs and gross profit per region, history and forecast side by side."""
    month = F.trunc("day", "month").cast("date").alias("month")
    past = store_daily_totals(spark, data_dir).select(
        "store_id", F.col("sale_date").alias("day"), F.col("revenue").alias("actual_revenue"),
        F.col("cogs").alias("actual_cogs"))
    future = store_forecast_horizon(spark, data_dir, budget).select(
        "store_id", F.to_date("forecast_date").alias("day"), F.col("revenue").alias("forecast_revenue"),
        F.col("cogs").alias("forecast_cogs"))
    regions = side_io.read_stores(spark, table_path(data_dir, "stores")).select("store_id", "region_code")
    sums = past.unionByName(future, allowMissingColumns=True).join(regions, "store_id", "left").groupBy(
        "region_code", month).agg(
            F.count_distinct("store_id").alias("stores"),
            *[F.sum(c).alias(c) for c in ("actual_revenue", "actual_cogs", "forecast_revenue", "forecast_cogs")])
    return sums.select(
        "region_code", "month", "stores", "actual_revenue", "actual_cogs",
        (F.col("actual_revenue") - F.col("actual_cogs")).alias("actual_profit"), "forecast_revenue", "forecast_cogs",
        (F.col("forecast_revenue") - F.col("forecast_cogs")).alias("forecast_profit"))


def forecast_backtest(spark: SparkSession, data_dir: str, cut: str = HOLDOUT_CUT,
                      budget: ModelBudget = FULL_BUDGET) -> DataFrame:
    """Errors of the one-pass forecast by days ahead, had it been made on the eve of ``cut``.

    Features and models see no sale, session or snapshot from ``cut`` on; the
    history since then is what they are scored on.
    """
    inputs, first_day = Inputs(spark, data_dir), F.lit(cut).cast("date")
    since = cut_lineage(inputs.clean().where(F.col("sale_date") >= first_day))
    days = since.select(F.col("sale_date").alias("forecast_date")).distinct()
    before = history.clean_sales_history(inputs.feed().where(F.col("sale_date") < first_day))
    table = features.enrich_timeline(
        features.build_timeline(before, days), inputs.promotions(),
        signals.daily_sessions(inputs.web_sessions().where(F.col("visit_date") < first_day)),
        signals.inventory_totals(inputs.snapshots().where(F.col("snapshot_date") < first_day)))
    data = modelling.ModelData(matrix.model_matrix(splits.holdout_split(table, cut)))
    report = modelling.forecast(data, None, budget)
    return write_table(modelling.accuracy_by_days_ahead(report, since, cut),
                       f"{new_output_dir(spark, 'forecast_backtest')}/errors")


def promotion_plan_forecast(spark: SparkSession, data_dir: str, budget: ModelBudget = FULL_BUDGET) -> DataFrame:
    """The chain's daily forecast with and without its planned promotions, by the same saved models."""
    out = new_output_dir(spark, "promotion_plan_forecast")
    data = _summed_data(Inputs(spark, data_dir).summed_feature_table([]), [])
    models = write_table(modelling.fit_on_history(data, None, budget), f"{out}/models")
    days = data.matrix.where("split = 'forecast'")
    no_promotion = {f: F.lit(0.0) for f in ("active_promos_count", "is_promo_active", "promo_x_weekend")}
    planned, without = (
        modelling.score_days(rows, models, []).withColumnsRenamed({c: f"{c}_{plan}" for c in ("revenue", "cogs")})
        for plan, rows in (("planned", days), ("without", days.withColumns(no_promotion))))
    counts = days.select(F.date_format("sale_date", "yyyy-MM-dd").alias("forecast_date"),
                         F.col("active_promos_count").cast("long").alias("active_promos_count"))
    effects = counts.join(planned, "forecast_date").join(without, "forecast_date").select(
        F.to_date("forecast_date").alias("forecast_date"), "active_promos_count", "revenue_planned", "revenue_without",
        (F.col("revenue_planned") - F.col("revenue_without")).alias("revenue_effect"), "cogs_planned", "cogs_without")
    return write_table(effects, f"{out}/effects")


def company_forecast(spark: SparkSession, data_dir: str, budget: ModelBudget = FULL_BUDGET,
                     folder: str | None = None) -> DataFrame:
    """The chain as one daily series, forecast by each target's champion; every stage written.

    Run again with the same ``folder``, it goes on after the last stage that was finished.
    """
    folder = folder or new_output_dir(spark, "company_forecast")
    table = finished_table(spark, f"{folder}/features", lambda: Inputs(spark, data_dir).summed_feature_table([]))
    data = _summed_data(table, [])
    _board, champions, _names, _forests = modelling.select_champions(data, budget, folder)
    report = modelling.forecast(data, champions, budget, patience=None)
    return modelling.write_forecast(report, f"{folder}/report", [])


# What a linear forecast of the chain can know of a future day.
CALENDAR_FEATURES = ["day_of_week", "day_of_month", "month", "year", "is_weekend", "active_promos_count",
                     "is_promo_active", "is_payday", "is_double_day", "is_christmas"]


def custom_model_forecast(spark: SparkSession, data_dir: str, learners: dict | None = None) -> DataFrame:
    """The chain's daily forecast by the caller's regressor per target, least squares by default; written as CSV."""
    inputs = Inputs(spark, data_dir)
    totals = history.summed_daily(inputs.clean(), []).select("sale_date", "revenue", "cogs")
    timeline = _append_horizon(repair.fill_date_gaps(totals, []), inputs.calendar(), [])
    day = F.col("sale_date")
    known = signals.promotion_features(timeline, signals.daily_promotions(inputs.promotions())).withColumns(
        {**calendar_columns(day), **event_columns(day)})
    learners = learners or {t: LinearRegression(solver="normal") for t in ("revenue", "cogs")}
    report = modelling.forecast_with(known, learners, CALENDAR_FEATURES)
    return modelling.write_forecast(report, f"{new_output_dir(spark, 'custom_model_forecast')}/report", [])


def custom_model_benchmark(spark: SparkSession, data_dir: str, budget: ModelBudget = FULL_BUDGET,
                           learners: dict | None = None, folder: str | None = None) -> DataFrame:
    """The chain's leaderboard with the caller's own learners in it; the winners' forecast is written too.

    ``learners`` maps a name to (MLlib regressor, its features), least squares on the
    calendar by default.
    """
    folder = folder or new_output_dir(spark, "custom_model_benchmark")
    learners = learners or {"linear": (LinearRegression(solver="normal"), CALENDAR_FEATURES)}
    table = finished_table(spark, f"{folder}/features", lambda: Inputs(spark, data_dir).summed_feature_table([]))
    data = modelling.ModelData(matrix.model_matrix(splits.holdout_split(table, HOLDOUT_CUT), []), [])
    board, champions, _names, _forests = modelling.select_champions(data, budget, folder, learners=learners)
    filled = _summed_data(table, [])
    report = modelling.forecast(filled, champions, budget, patience=None)
    for row in board.where("is_champion").collect():
        if row["target"] not in champions:
            column, (learner, inputs) = modelling.TARGETS[row["target"]], learners[row["Model"]]
            days = filled.matrix.withColumn("is_test", (F.col("split") == "forecast").cast("int"))
            own = modelling.forecast_with(days, {column: learner}, inputs)
            report = report.drop(column).join(own, "forecast_date").select("forecast_date", *modelling.TARGETS.values())
    modelling.write_forecast(report, f"{folder}/report", [])
    return board


def end_to_end_forecast(spark: SparkSession, data_dir: str, budget: ModelBudget = FULL_BUDGET,
                        folder: str | None = None) -> DataFrame:
    """Repair, features, tuning, champions and horizon forecast; every stage written.

    Run again with the same ``folder``, it goes on after the last stage that was finished.
    """
    folder = folder or new_output_dir(spark, "end_to_end_forecast")
    inputs = Inputs(spark, data_dir)
    clean = finished_table(spark, f"{folder}/history", inputs.clean)
    table = finished_table(spark, f"{folder}/features", lambda: features.enrich_timeline(
        features.build_timeline(clean, inputs.calendar()), inputs.promotions(),
        signals.daily_sessions(inputs.web_sessions()), signals.inventory_totals(inputs.snapshots())))
    data = modelling.ModelData(matrix.model_matrix(splits.holdout_split(table, HOLDOUT_CUT)))
    _board, champions, _names, _forests = modelling.select_champions(data, budget, folder)
    models = finished_table(spark, f"{folder}/models",
                            lambda: modelling.fit_on_history(data, champions, budget, patience=None))
    report = modelling.score_days(data.matrix.where("split = 'forecast'"), models)
    return modelling.write_forecast(report, f"{folder}/report")


def feature_importance(spark: SparkSession, data_dir: str,
                       budget: ModelBudget = FULL_BUDGET) -> DataFrame:
    """Top 10 features of the depthwise preset by its own importance, per target."""
    candidates = {t: {"depthwise": FAMILIES["depthwise"].default} for t in modelling.TARGETS}
    grown = modelling.grow_candidates(_model_data(spark, data_dir), candidates, budget)
    return explain.feature_importance(grown, {t: f"{t}/depthwise" for t in modelling.TARGETS})


def _champion_attributions(spark: SparkSession, data_dir: str, budget: ModelBudget, folder: str | None):
    """Attributions of each target's champion on the seeded sample, the champions' names, and all models."""
    folder = folder or new_output_dir(spark, "champion_models")
    data = _model_data(spark, data_dir)
    _board, _params, names, forests = modelling.select_champions(data, budget, folder)
    rows = explain.matrix_rows(data.matrix, splits.seeded_sample(data.matrix.where(F.col("split") == "train")))
    rows = rows.repartition(spark.sparkContext.defaultParallelism)
    parts = [explain.shap_values(rows, explain.load_ensemble(forests, name), t) for t, name in names.items()]
    return finished_table(spark, f"{folder}/shap", lambda: parts[0].unionByName(parts[1])), names, forests


def shap_values(spark: SparkSession, data_dir: str, budget: ModelBudget = FULL_BUDGET,
                folder: str | None = None) -> DataFrame:
    """Exact TreeSHAP attributions of each target's champion on the seeded sample.

    With the ``folder`` of an earlier champion search, nothing is fitted again.
    """
    return _champion_attributions(spark, data_dir, budget, folder)[0]


def shap_summary(spark: SparkSession, data_dir: str, budget: ModelBudget = FULL_BUDGET,
                 folder: str | None = None) -> DataFrame:
    """Mean |attribution|, spread, direction and rank per target and feature."""
    return explain.shap_summary(shap_values(spark, data_dir, budget, folder))


def shap_dependence(spark: SparkSession, data_dir: str, feature: str = "revenue_lag_1",
                    budget: ModelBudget = FULL_BUDGET, folder: str | None = None) -> DataFrame:
    """Mean attribution per value of one feature; an unknown name is reported and gives no rows."""
    if feature not in explain.MODEL_FEATURES:
        return explain.no_dependence(spark, feature)
    return explain.shap_dependence(shap_values(spark, data_dir, budget, folder), feature)


def explain_champion(spark: SparkSession, data_dir: str, budget: ModelBudget = FULL_BUDGET,
                     folder: str | None = None) -> DataFrame:
    """Each champion's features ranked by its own importance and by mean |attribution|."""
    shap, names, forests = _champion_attributions(spark, data_dir, budget, folder)
    importances = explain.feature_importance(forests, names, top_n=len(explain.MODEL_FEATURES))
    return importances.withColumnRenamed("rank", "importance_rank").join(
        explain.shap_summary(shap).withColumnRenamed("rank", "shap_rank"), ["target", "feature"]).select(
        "target", "feature", "importance_rank", "importance", "shap_rank", "mean_abs_shap",
        "p05", "p95", "direction")


# Streaming and incremental loads ---------------------------------------------

# Cutoff of the incremental-load job: records loaded from then on form the update batch.
MERGE_CUTOFF = "2023-07-01 00:00:00"


def stream_sales_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per store, product and day, maintained from the streamed feed."""
    feed = table_path(data_dir, "daily_revenue")
    return streams.stream_sales_latest(spark, feed, new_output_dir(spark, "stream_sales_latest"))


def merge_sales_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-version table built before a cutoff, then updated with later records."""
    return streams.merge_sales_updates(
        spark, Inputs(spark, data_dir).feed(), new_output_dir(spark, "merge_sales_updates"), MERGE_CUTOFF)


def refresh_feature_table(spark: SparkSession, data_dir: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """The feature table stored before a cutoff, brought up to date with later sales and sessions.

    A late sale can change lags, gap filling and caps over its whole series, so every
    series that the new rows name is computed again, and only those.  They are kept apart
    from the stored table and take the place of its rows on reading.
    """
    inputs, out = Inputs(spark, data_dir), new_output_dir(spark, "refresh_feature_table")
    feed, sessions, cut = inputs.feed(), inputs.web_sessions(), F.lit(cutoff).cast("timestamp_ntz")
    write_table(feed_io.distinct_records(feed_io.quarantined_records(feed)), f"{out}/quarantine")
    before = inputs.feature_table(feed.where(F.col("ingested_at") < cut), sessions.where(F.col("recorded_at") < cut))
    stored = write_table(before, f"{out}/stored")
    named = broadcast_if_small(cut_lineage(
        feed.where((F.col("ingested_at") >= cut) & F.col("sale_date").isNotNull()).select(*SERIES)
        .union(sessions.where(F.col("recorded_at") >= cut).select(*SERIES)).distinct()))
    fresh = inputs.feature_table(feed.join(named, SERIES, "left_semi"), sessions.join(named, SERIES, "left_semi"))
    return stored.join(named, SERIES, "left_anti").unionByName(write_table(fresh, f"{out}/refreshed"))


def stream_store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily revenue and cogs from latest versions, maintained from the stream."""
    feed = table_path(data_dir, "daily_revenue")
    return streams.stream_store_daily_revenue(spark, feed, new_output_dir(spark, "stream_store_daily_revenue"))


def stream_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions and channels per series, maintained from the streamed tracker table."""
    sessions = table_path(data_dir, "web_sessions")
    return streams.stream_traffic_daily(spark, sessions, new_output_dir(spark, "stream_traffic_daily"))


def stream_inventory_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' most recent snapshot totals, maintained from the streamed snapshots."""
    snapshots = table_path(data_dir, "stock_snapshots")
    return streams.stream_inventory_latest(spark, snapshots, new_output_dir(spark, "stream_inventory_latest"))
