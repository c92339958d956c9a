"""Item-level marts and trend jobs against their DuckDB statements, and the quarantined rows."""

from __future__ import annotations

import json
import tempfile

import pytest

from orderlake.plans import arrivals, buyers, items, items_sql, logistics, sales, trends

from tests.conftest import data_dir
from tests.test_oracle_agreement import _key, _norm, con_for

CASES = {"order_item_detail": (items.dwd_order_item_detail, items_sql.ORDER_ITEM_DETAIL_SQL),
         "seller_performance": (items.dws_seller_performance_summary, items_sql.SELLER_PERFORMANCE_SQL),
         "cohorts": (trends.ads_customer_cohort_retention, trends.COHORT_RETENTION_SQL),
         "volumes": (trends.source_volume_checks, trends.SOURCE_VOLUME_SQL),
         "logistics": (logistics.dwd_logistics_detail, logistics.LOGISTICS_DETAIL_SQL),
         "lanes": (logistics.dws_delivery_performance_summary, logistics.DELIVERY_PERFORMANCE_SQL),
         "nearest_sellers": (logistics.ads_nearest_sellers, logistics.NEAREST_SELLERS_SQL),
         "purchases": (buyers.dws_customer_purchase_summary, buyers.PURCHASE_SUMMARY_SQL),
         "active_buyers": (buyers.ads_active_customer_trend, buyers.ACTIVE_TREND_SQL),
         "repurchase": (buyers.ads_repurchase_curve, buyers.REPURCHASE_CURVE_SQL),
         "affinity": (sales.ads_category_affinity, sales.CATEGORY_AFFINITY_SQL),
         "products": (sales.dws_product_sales_summary, sales.PRODUCT_SALES_SQL),
         "payment_types": (sales.dws_payment_type_summary, sales.PAYMENT_TYPE_SQL),
         "arrivals": (arrivals.streaming_order_refresh, arrivals.DAILY_ORDERS_SQL),
         "references": (items.referential_integrity_checks, items_sql.REFERENTIAL_INTEGRITY_SQL)}


@pytest.mark.parametrize("name", sorted(CASES))
def test_result_matches_its_statement(spark, name):
    job, sql = CASES[name]
    folder = data_dir("sf0.01")
    got = job(spark, folder, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    res = con_for(folder).execute(sql)
    assert got.columns == [d[0] for d in res.description]
    want = sorted((tuple(map(_norm, r)) for r in res.fetchall()), key=_key)
    assert sorted((tuple(map(_norm, r)) for r in got.collect()), key=_key) == want


def test_orphans_are_set_aside_whole(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    checks = items.referential_integrity_checks(spark, data_dir("sf0.01"), out).collect()
    rows = spark.read.parquet(f"{out}/reports/orphan_rows").collect()
    assert len(rows) == sum(c.orphan_rows for c in checks) > 0
    row = next(r for r in rows if r.child_column == "product_id")
    assert set(json.loads(row.row)) >= {"order_id", "product_id", "price"}
