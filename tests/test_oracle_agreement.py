"""Every query with a DuckDB statement of its result matches it row by row at sf0.01."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest

from orderlake.plans import jobs
from orderlake.plans.oracle_sql import oracle_queries
from orderlake.schemas import FEEDS

JOB = {
    "stg_orders": jobs.stg_orders, "stg_order_items": jobs.stg_order_items,
    "stg_order_payments": jobs.stg_order_payments, "stg_order_reviews": jobs.stg_order_reviews,
    "stg_products": jobs.stg_products, "stg_customers": jobs.stg_customers,
    "stg_sellers": jobs.stg_sellers, "stg_category_translation": jobs.stg_category_translation,
    "item_rollup": jobs.item_rollup, "payment_rollup": jobs.payment_rollup,
    "payment_by_type": jobs.payment_by_type, "main_payment_type": jobs.main_payment_type,
    "review_rollup": jobs.review_rollup, "order_delivery_metrics": jobs.order_delivery_metrics,
    "delivery_metrics_calendar": jobs.delivery_metrics_calendar,
    "dwd_order_detail": jobs.dwd_order_detail,
    "dws_daily_order_summary": jobs.dws_daily_order_summary,
    "ads_daily_business_overview": jobs.ads_daily_business_overview,
    "daily_gmv_growth": jobs.daily_gmv_growth, "order_detail_report": jobs.order_detail_report,
    "daily_summary_report": jobs.daily_summary_report,
    "daily_overview_report": jobs.daily_overview_report, "kpi_totals": jobs.kpi_totals,
    "monthly_summary": jobs.monthly_summary, "latest_day_kpis": jobs.latest_day_kpis,
    "daily_trend_series": jobs.daily_trend_series, "chart_rate_series": jobs.chart_rate_series,
    "valid_order_items_by_category": jobs.valid_order_items_by_category,
    "ads_product_category_rank": jobs.ads_product_category_rank,
    "category_report": jobs.category_report,
    "top_categories_by_revenue": jobs.top_categories_by_revenue,
    "pareto_top_categories": jobs.pareto_top_categories,
    "ads_geo_state_summary": jobs.ads_geo_state_summary, "state_report": jobs.state_report,
    "top_states_by_gmv": jobs.top_states_by_gmv,
    "top_states_by_delivery_days": jobs.top_states_by_delivery_days,
    "ads_customer_rfm": jobs.ads_customer_rfm,
    "ads_customer_rfm_equal_buckets": jobs.ads_customer_rfm_equal_buckets,
    "rfm_segment_summary": jobs.rfm_segment_summary,
    "values_outside_domain": jobs.values_outside_domain,
    "load_constraint_check": jobs.load_constraint_check,
    "feed_sample_rows": jobs.feed_sample_rows, "null_token_cleanup": jobs.null_token_cleanup,
    "raw_feed_profile": jobs.raw_feed_profile, "raw_column_profile": jobs.raw_column_profile,
    "missing_value_ranking": jobs.missing_value_ranking,
    "dashboard_kpi_summary": jobs.dashboard_kpi_summary, "rfm_report": jobs.rfm_report,
    "dt_partition_rewrite": jobs.dt_partition_rewrite, "ods_landing": jobs.ods_landing,
    "landing_checks": jobs.landing_checks, "analysis_refresh": jobs.analysis_refresh,
    "publish_layers": jobs.publish_layers, "mart_column_profile": jobs.mart_column_profile,
    "check_summary": jobs.check_summary, "reconcile_core_layers": jobs.reconcile_core_layers,
    "reconcile_landing_snapshots": jobs.reconcile_landing_snapshots,
    "reconcile_analysis_marts": jobs.reconcile_analysis_marts,
    "warehouse_refresh": jobs.warehouse_refresh, "schema_test_suite": jobs.schema_test_suite,
    "csv_export_roundtrip": jobs.csv_export_roundtrip,
    "ods_quality_checks": jobs.ods_quality_checks, "dwd_quality_checks": jobs.dwd_quality_checks,
    "dws_quality_checks": jobs.dws_quality_checks, "ads_quality_checks": jobs.ads_quality_checks,
    "cross_layer_checks": jobs.cross_layer_checks, "quality_suite": jobs.quality_suite_job,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def duck(folder: str):
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


FOLDERS = {"sf0.01": "sf0.01", "odd": "odd"}
_CONNECTIONS = {}


def con_for(folder: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


def test_every_oracle_has_a_job():
    assert set(oracle_queries()) == set(JOB)


@pytest.mark.parametrize("scale", sorted(FOLDERS))
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_oracle(spark, scale, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], FOLDERS[scale])
    con = con_for(folder)
    df = JOB[name](spark, folder)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    res = con.execute(oracle_queries()[name])
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_mart_types_match_the_built_tables(spark, sf001):
    from orderlake.plans.oracle_sql import CORE_MART_TYPES
    t = jobs.core_tables(spark, sf001)
    for name, key in (("dwd_order_detail", "dwd"), ("dws_daily_order_summary", "dws"),
                      ("ads_daily_business_overview", "ads")):
        built = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in t[key].schema.fields)
        assert built == CORE_MART_TYPES[name]
