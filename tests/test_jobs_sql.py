"""Every deterministic job against its expected-result SQL, on the smallest tables
and on the tables with NULLs, repeats and restatements."""

import os

import pytest

from tests.compare import assert_matches_sql
from tidecast import jobs, jobs_sql

KD = ["store_id", "product_id", "sale_date"]
SERIES = ["store_id", "product_id"]

CASES = {
    "ingest_sales_feed": ["record_id"],
    "dedupe_sales": KD,
    "continuity_report": SERIES,
    "fill_date_gaps": KD,
    "clip_negatives": KD,
    "winsorize_targets": KD,
    "clean_sales_history": KD,
    "anomaly_report": SERIES,
    "append_horizon": KD + ["is_test"],
    "sales_lag_slice": KD,
    "build_feature_table": KD + ["is_test"],
    "load_promotions": ["promo_id", "start_date", "end_date", "days"],
    "daily_promotions": ["promo_date"],
    "load_web_sessions": ["store_id", "product_id", "visit_date"],
    "inventory_totals": ["store_id", "product_id", "snapshot_date"],
    "company_daily_totals": ["sale_date"],
    "store_daily_totals": ["store_id", "sale_date"],
    "store_feature_table": ["store_id", "sale_date", "is_test"],
    "target_skewness": SERIES,
    "log_targets": KD,
    "target_histogram": SERIES + ["scale", "bin"],
    "target_density": SERIES + ["scale", "grid_index"],
    "expanding_folds": ["fold", "sale_date"],
    "tail_split": ["sale_date"],
    "model_matrix": KD + ["split"],
    "baseline_leaderboard": ["Model"],
    "per_series_metrics": SERIES + ["Model"],
    "series_profile": SERIES,
    "promotion_uplift": ["promo_type"],
    "merge_sales_updates": KD,
    "refresh_feature_table": KD + ["is_test"],
    "stream_store_daily_revenue": ["store_id", "sale_date"],
    "stream_inventory_latest": SERIES,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_matches_sql(df, getattr(jobs_sql, f"{name.upper()}_SQL"), data_dir, CASES[name])
