"""The small order and item fixtures, with full expected outputs worked out by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from orderlake.plans import analysis, reports

DETAIL_SCHEMA = ("order_id string, customer_unique_id string, customer_state string, "
                 "order_status string, order_purchase_timestamp timestamp_ntz, "
                 "total_payment_amount decimal(18,2), is_delivered int, is_late_delivery int, "
                 "delivery_days int, average_review_score double")


def _ts(day: str) -> datetime:
    return datetime.fromisoformat(f"{day} 10:00:00")


@pytest.fixture(scope="module")
def detail(spark):
    rows = [
        ("n1", "b1", "PR", "delivered", _ts("2021-03-04"), Decimal("12.50"), 1, 0, 3, 4.0),
        ("n2", "b1", "PR", "delivered", _ts("2021-09-30"), Decimal("37.50"), 1, 1, 31, 2.0),
        ("n3", "b1", "PR", "invoiced", _ts("2021-12-24"), Decimal("10.00"), 0, 0, None, None),
        ("n4", "b2", "BA", "delivered", _ts("2021-12-01"), Decimal("240.00"), 1, 0, 6, 5.0),
        ("n5", "b3", "BA", "delivered", _ts("2020-05-17"), Decimal("60.00"), 1, 1, 14, 1.0),
        ("n6", "b4", "PR", "unavailable", _ts("2022-01-02"), Decimal("500.00"), 0, 0, None, None),
        ("n7", "b5", "CE", "delivered", _ts("2021-12-30"), Decimal("60.00"), 1, 0, 9, 3.0),
    ]
    return spark.createDataFrame(rows, DETAIL_SCHEMA)


def test_rfm_quantile_scores(detail):
    got = {r["customer_unique_id"]: r for r in analysis.customer_rfm(detail).collect()}
    # The buyer of the unavailable order is left out, and that order does not move the snapshot.
    expect = {"b1": (7, 3, 60, "451", "Champions"), "b2": (30, 1, 240, "215", "Hibernating"),
              "b3": (593, 1, 60, "122", "Lost"), "b5": (1, 1, 60, "544", "Champions")}
    assert {c: (r["recency"], r["frequency"], r["monetary"], r["rfm_cell"], r["segment"]) for c, r in got.items()} == expect


def test_rfm_equal_bucket_scores(detail):
    got = {r["customer_unique_id"]: r["rfm_cell"]
           for r in analysis.customer_rfm(detail, scoring="equal").collect()}
    assert got == {"b1": "341", "b2": "214", "b3": "122", "b5": "433"}


def test_segment_summary_shares(detail):
    rows = analysis.segment_summary(analysis.customer_rfm(detail)).collect()
    assert {r["segment"]: (r["customer_pct"], r["monetary_pct"]) for r in rows} == {
        "Champions": (50.0, 28.57), "Hibernating": (25.0, 57.14), "Lost": (25.0, 14.29)}


def test_rfm_report(detail):
    snapshot = analysis.rfm_snapshot(detail)
    r = reports.rfm_report(analysis.customer_rfm(detail, snapshot=snapshot), snapshot).first()
    assert r["snapshot_date"] == "2021-12-31"
    assert (r["customer_count"], r["repeat_customer_count"], r["segment_count"]) == (4, 1, 3)
    assert r["total_monetary"] == 420.0 and r["avg_frequency"] == 1.5


def test_state_summary(detail):
    rows = [tuple(r) for r in analysis.state_summary(detail).select(
        "gmv_rank", "customer_state", "gmv", "gmv_share_pct", "order_count", "customer_count",
        "aov", "delivery_rate", "late_delivery_rate", "avg_delivery_days",
        "avg_review_score").orderBy("gmv_rank").collect()]
    assert rows == [
        (1, "BA", 300.0, 71.43, 2, 2, 150.0, 1.0, 0.5, 10.0, 3.0),
        (2, "CE", 60.0, 14.29, 1, 1, 60.0, 1.0, 0.0, 9.0, 3.0),
        (3, "PR", 60.0, 14.29, 3, 1, 20.0, 0.6667, 0.5, 17.0, 3.0),
    ]


def test_state_without_deliveries_has_null_late_rate(spark):
    d = spark.createDataFrame([("o1", "c1", "XX", "shipped", _ts("2020-01-01"), Decimal("5"),
                                0, 0, None, None)], DETAIL_SCHEMA)
    assert analysis.state_summary(d).first()["late_delivery_rate"] is None


def test_category_rank_and_report(spark):
    items = spark.createDataFrame([
        ("n1", 1, "x1", "toys", Decimal("19.90"), Decimal("4.10")),
        ("n1", 2, "x1", "toys", Decimal("19.90"), Decimal("4.10")),
        ("n2", 1, "x2", "garden", Decimal("150.00"), Decimal("25.00")),
        ("n3", 1, "x3", "toys", Decimal("10.20"), Decimal("0.00")),
        ("n4", 1, "x4", "music", Decimal("30.00"), Decimal("6.00")),
    ], "order_id string, order_item_id int, product_id string, category string, "
       "price decimal(18,2), freight_value decimal(18,2)")
    rank = analysis.category_rank(items)
    rows = [tuple(r) for r in rank.orderBy("revenue_rank").collect()]
    assert rows == [
        (1, "garden", 150.0, 65.22, 65.22, 25.0, 1, 1, 1, 150.0),
        (2, "toys", 50.0, 21.74, 86.96, 8.2, 3, 2, 2, 16.67),
        (3, "music", 30.0, 13.04, 100.0, 6.0, 1, 1, 1, 30.0),
    ]
    assert reports.category_report(rank).first()["categories_for_80pct_revenue"] == 2


def test_categories_for_80_counts_one_past_the_line(spark):
    items = spark.createDataFrame(
        [("o1", 1, "p1", "a", Decimal("80"), Decimal("0")), ("o2", 1, "p2", "b", Decimal("20"), Decimal("0"))],
        "order_id string, order_item_id int, product_id string, category string, "
        "price decimal(18,2), freight_value decimal(18,2)")
    report = reports.category_report(analysis.category_rank(items)).first()
    assert report["categories_for_80pct_revenue"] == 2
