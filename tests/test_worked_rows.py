"""Logistics, buyer, sales and history jobs on a few rows made up for the test, with results worked out by hand."""

from __future__ import annotations

import math
import random
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest

from orderlake.operators.places import EARTH_KM, nearest
from orderlake.operators.ranking import medians
from orderlake.plans import arrivals, buyers, history, logistics, sales
from orderlake.schemas import feed

RUN = datetime(2024, 1, 1)


def table(spark, name, rows):
    return spark.createDataFrame(rows, feed(name).schema)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def shipments(spark):
    order = lambda n, buyer, approved, carried, delivered, due: (
        n, buyer, "delivered", "2023-01-01 00:00:00", approved, carried, delivered, due)
    feeds = {
        "orders": table(spark, "orders", [
            order("o1", "c1", "2023-01-01 12:00:00", "2023-01-03 11:59:59", "2023-01-04 12:00:00", "2023-01-03 00:00:00"),
            order("o2", "c2", "2023-01-02 00:00:00", None, None, "2023-01-09 00:00:00")]),
        "customers": table(spark, "customers", [("c1", "u1", "1", "x", "SP"), ("c2", "u2", "99999", "x", None)]),
        "sellers": table(spark, "sellers", [("s1", "2", "y", "RJ"), ("s2", "00001", "y", "SP")]),
        # Prefix 00001 lies at (0, 0), the middle of three points; 00002 at (0, 90), a quarter of the equator away.
        "geolocation": table(spark, "geolocation", [
            ("1", -5.0, 0.0, "", ""), ("00001", 0.0, -7.0, "", ""), ("00001", 0.0, -7.0, "", ""), ("1", 40.0, 3.0, "", ""),
            ("00002", -1.0, 90.0, "", ""), ("00002", 1.0, 90.0, "", ""), ("00002", float("nan"), 0.0, "", "")]),
        "order_items": table(spark, "order_items", [
            ("o1", 1, "p1", "s1", "2023-01-02 00:00:00", 10.0, 1.25), ("o1", 1, "p1", "s1", "2023-01-02 00:00:00", 10.0, 1.25),
            ("o1", 2, "p1", "s1", "2023-01-03 00:00:00", 10.0, None), ("o1", 3, "p2", "s2", "2023-01-09 00:00:00", 5.0, 2.0),
            ("o2", 1, "p2", "s9", None, 5.0, 1.0), ("o9", 1, "p2", "s2", None, 5.0, 1.0)])}
    return logistics.logistics_detail(feeds, RUN)


def test_logistics_detail(shipments):
    quarter = math.pi / 2 * EARTH_KM
    found = rows_of(shipments, "order_id", "seller_id", "seller_state", "customer_state", "item_count", "freight_amount",
                    "handling_days", "transit_days", "is_shipped_late", "is_delivered", "is_late_delivery", "distance_km")
    assert [r[:-1] for r in found] == [
        ("o1", "s1", "RJ", "SP", 2, Decimal("1.25"), 1, 1, 1, 1, 1), ("o1", "s2", "SP", "SP", 1, Decimal("2.00"), 1, 1, 0, 1, 1),
        ("o2", "s9", None, None, 1, Decimal("1.00"), None, None, 0, 0, 0)]
    assert found[0][-1] == pytest.approx(quarter) and found[1][-1] == 0 and found[2][-1] is None


def test_lanes(shipments):
    found = rows_of(logistics.delivery_performance(shipments, RUN), "seller_state", "customer_state", "shipment_count",
                    "late_delivery_rate", "avg_transit_days", "total_freight_amount", "avg_freight_per_item")
    assert found == [("RJ", "SP", 1, 1.0, 1.0, Decimal("1.25"), 0.625), ("SP", "SP", 1, 1.0, 1.0, Decimal("2.00"), 2.0),
                     ("unknown", "unknown", 1, None, None, Decimal("1.00"), 1.0)]


def test_medians(spark):
    values = [("a", 3.0), ("a", 1.0), ("a", 10.0), ("a", 2.0), ("b", 5.0), ("c", 1.0), ("c", 1.0), ("c", 9.0)]
    found = medians(spark.createDataFrame(values, "g string, v double").repartition(4), "g", "v")
    assert rows_of(found, "g", "v") == [("a", 2.5), ("b", 5.0), ("c", 1.0)]


def test_nearest_equals_comparing_all(spark):
    rng = random.Random(2)
    spot = lambda: (rng.choice([rng.gauss(-23, 0.3), rng.uniform(-90, 90)]), rng.choice([rng.gauss(-46, 0.3), rng.uniform(-180, 180), 179.99]))
    places, others = [(f"p{i}", *spot()) for i in range(80)], [(f"s{i:03}", *spot()) for i in range(120)]
    others += [(f"t{i}", *others[0][1:]) for i in range(9)] + [("u", *places[0][1:])]

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, x[1:]) for x in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return round(2 * EARTH_KM * math.asin(math.sqrt(min(1, h))), 6)
    expected = sorted((p[0], rank + 1, other) for p in places
                      for rank, (_, other) in enumerate(sorted((km(p, o), o[0]) for o in others)[:3]))
    found = nearest(spark.createDataFrame(places, "place string, lat double, lng double"),
                    spark.createDataFrame(others, "other string, lat double, lng double"), 3)
    assert rows_of(found, "place", "rank", "other") == sorted(expected, key=str)


@pytest.fixture(scope="module")
def purchases(spark):
    """Buyer a comes back after 10 days and again later, b after 40, c never; d's order was cancelled."""
    day = lambda text: datetime.fromisoformat(f"{text} 12:00:00")
    rows = [("1", "a", "delivered", day("2023-01-01"), 1, Decimal("10.00"), 0, 5.0), ("2", "a", "delivered", day("2023-01-11"), 2, Decimal("5.00"), 1, None),
            ("3", "a", "shipped", day("2023-01-12"), 0, Decimal("0.00"), 0, 4.0), ("4", "b", "", day("2023-01-02"), 1, Decimal("1.00"), 0, None),
            ("5", "b", "delivered", day("2023-02-11"), 1, Decimal("1.00"), 0, None), ("6", "c", "delivered", day("2023-01-31"), 1, Decimal("3.00"), 0, 1.0),
            ("7", "d", "canceled", day("2023-05-01"), 1, Decimal("9.00"), 0, 1.0)]
    return spark.createDataFrame(rows, "order_id string, customer_unique_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                                       "order_item_count bigint, total_payment_amount decimal(18,2), is_late_delivery int, average_review_score double")


def test_purchase_summary(spark, purchases):
    items = spark.createDataFrame([("1", "toys", Decimal("4.00")), ("2", "art", Decimal("3.00")), ("2", "art", Decimal("1.00")), ("4", "art", Decimal("1.00"))],
                                  "order_id string, category string, price decimal(18,2)")
    found = rows_of(buyers.purchase_summary(purchases, items, RUN).drop("dws_loaded_at", "dt"), "*")
    assert found == [("a", "2023-01-01", "2023-01-12", 3, 3, Decimal("15.00"), 5.0, 5.5, "art", 1, 4.5),
                     ("b", "2023-01-02", "2023-02-11", 2, 2, Decimal("2.00"), 1.0, 40.0, "art", 0, None),
                     ("c", "2023-01-31", "2023-01-31", 1, 1, Decimal("3.00"), 3.0, None, None, 0, 1.0)]


def test_active_buyers(purchases):
    found = {r[0]: r[1:] for r in rows_of(buyers.active_trend(purchases, RUN).drop("ads_loaded_at", "dt"), "*")}
    assert len(found) == 42
    assert found["2023-01-01"] == (1, 1, 1, 1) and found["2023-01-29"] == (0, 2, 0, 2)
    # The first order of b lapses on the 30th; a's last one keeps a active until February 8.
    assert found["2023-01-30"] == (0, 1, 0, 2) and found["2023-02-08"] == (0, 2, 0, 3) and found["2023-02-11"] == (1, 2, 0, 3)


def test_repurchase_curve(purchases):
    """c has been watched for 11 days only, so it no longer counts when b returns."""
    found = rows_of(buyers.repurchase_curve(purchases, RUN).drop("ads_loaded_at", "dt"), "*")
    assert [r[:3] for r in found] == [(10, 3, 1), (40, 1, 1)]
    assert [r[3] for r in found] == pytest.approx([1 / 3, 1.0])


def test_category_affinity(spark):
    baskets = ["ab", "aab", "abc", "c", "a"] + ["a" * 500]
    items = spark.createDataFrame([(str(i), c) for i, basket in enumerate(baskets) for c in basket], "order_id string, category string")
    found = rows_of(sales.category_affinity(items, RUN).drop("ads_loaded_at", "dt"), "*")
    assert found == [("a", "b", 3, 5, 3, 0.6, 1.0, 3 * 6 / 15), ("a", "c", 1, 5, 2, 0.2, 0.5, 0.6), ("b", "c", 1, 3, 2, 1 / 3, 0.5, 1.0)]


def test_a_change_taken_back_gives_three_versions(spark):
    seller = lambda name, state: (name, "01000", None, state)
    landings = {datetime(2021, 1, 1): [seller("s", "A"), seller("t", None)], datetime(2022, 1, 1): [seller("s", "B")],
                datetime(2023, 1, 1): [seller("s", "A"), seller("t", None)], datetime(2023, 6, 1): [seller("s", "A"), seller("t", None)]}
    bought = ["2020-12-31 23:59:59", "2021-01-01 00:00:00", "2021-12-31 23:59:59", "2022-01-01 00:00:00", "2023-09-01 00:00:00"]
    orders = table(spark, "orders", [(str(i), "c", "shipped", time, None, None, None, None) for i, time in enumerate(bought)])
    items = table(spark, "order_items", [(str(i), n, "p", name, None, 2.0, 0.0) for i in range(len(bought)) for n, name in enumerate("st")])
    found = history.dwd_seller_history(spark, {day: table(spark, "sellers", rows) for day, rows in landings.items()}, orders, items,
                                       tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert rows_of(found, "seller_id", "valid_from", "valid_to", "seller_state", "item_count", "product_revenue") == [
        ("s", "2021-01-01", "2022-01-01", "A", 2, Decimal("4.00")), ("s", "2022-01-01", "2023-01-01", "B", 1, Decimal("2.00")),
        ("s", "2023-01-01", None, "A", 1, Decimal("2.00")), ("t", "2021-01-01", "2022-01-01", None, 2, Decimal("4.00")),
        ("t", "2023-01-01", None, None, 1, Decimal("2.00"))]


def test_arrivals_are_landed_once(spark):
    raw, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    order = lambda n, day: (n, "c", "shipped", f"{day} 10:00:00", None, None, None, None)
    deliver = lambda name, part, rows: table(spark, name, rows).write.parquet(f"{raw}/raw_{name}-{part}")
    counts = lambda: rows_of(arrivals.streaming_order_refresh(spark, raw, out), "*")
    deliver("orders", 1, [order("a", "2023-01-01"), order("a", "2023-01-01")])
    deliver("order_payments", 1, [("a", 1, "boleto", 1, 2.0), ("b", 1, "boleto", 1, 5.5)])
    first = [("2023-01-01", 2, 1, 1, Decimal("2.00"))]
    assert counts() == first and counts() == first
    # The order of an earlier payment arrives, and a further payment of an earlier order.
    deliver("orders", 2, [order("b", "2023-01-02"), order("x", "2023-02-30")])
    deliver("order_payments", 2, [("a", 2, "voucher", 1, 1.0)])
    assert counts() == [("2023-01-01", 2, 1, 2, Decimal("3.00")), ("2023-01-02", 1, 1, 1, Decimal("5.50"))]
    assert arrivals.landed_rows(spark, "orders", out).count() == 4
