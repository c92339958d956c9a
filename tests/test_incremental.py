"""Merging deliveries into the stored order tables, on rows made up for the test."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from orderlake.plans.detail import daily_summary, order_detail
from orderlake.plans.incremental import merge_delivery, stored_detail, stored_summary
from orderlake.schemas import feed

NAMES = ("orders", "customers", "order_items", "order_payments", "order_reviews")


def order(number, bought, status="shipped", delivered=None):
    return (f"o{number}", f"c{number}", status, bought and f"{bought} 10:00:00", None, None, delivered and f"{delivered} 09:00:00",
            f"{bought} 00:00:00")


def item(number, price, place=1):
    return f"o{number}", place, "p", "s", None, price, 1.0


def review(number, score, name="r"):
    return f"{name}{number}", f"o{number}", score, None, "Nice", None, None


def buyer(number):
    return f"c{number}", f"u{number % 3}", "01000", "x", "SP"


DELIVERIES = [
    # Two days, an order whose time does not parse, and an item that comes before its order.
    {"orders": [order(1, "2023-01-30"), order(2, "2023-01-30"), order(3, "2023-01-31"), order(4, "2023-02-30")],
     "customers": [buyer(n) for n in range(1, 5)], "order_items": [item(1, 5.0), item(2, 7.5), item(9, 99.0)],
     "order_payments": [("o1", 1, "boleto", 1, 6.0)], "order_reviews": [review(1, 4)]},
    # One order moves on, one gets a second review, and one arrives; order 3 comes again as it was.
    {"orders": [order(2, "2023-01-30", "delivered", "2023-02-02"), order(9, "2023-02-01"), order(3, "2023-01-31")],
     "customers": [buyer(9)], "order_items": [item(9, 1.0, 2), item(2, 7.5)], "order_payments": [], "order_reviews": [review(1, 1, "s")]},
    # Order 3 gets another purchase date, so its old one has no orders left.
    {"orders": [order(3, "2023-03-01")], "customers": [], "order_items": [], "order_payments": [("o3", 1, "voucher", 1, 2.0)],
     "order_reviews": []},
]


def tables(spark, rows):
    return {name: spark.createDataFrame(rows[name], feed(name).schema) for name in NAMES}


def files(out, table):
    return {os.path.join(folder, name) for folder, _, names in os.walk(f"{out}/{table}") for name in names if name.endswith(".parquet")}


def without_stamp(df):
    return sorted((tuple(r) for r in df.drop("dwd_loaded_at", "dws_loaded_at", "dt").collect()), key=str)


@pytest.fixture(scope="module")
def merged(spark):
    """Output folder, and per merge: its counts and the files that the summary had afterwards."""
    out, steps = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    for day, rows in enumerate(DELIVERIES, 1):
        counts = merge_delivery(spark, tables(spark, rows), out, datetime(2024, 1, day))
        steps.append(({r[0]: (r[1], r[2]) for r in counts.collect()}, files(out, "dws")))
    return out, steps


def test_each_merge_reports_and_rewrites_the_changed_dates(merged):
    _, steps = merged
    assert [counts for counts, _ in steps] == [
        {"2023-01-30": (2, 0), "2023-01-31": (1, 0), None: (1, 0)},
        {"2023-01-30": (0, 2), "2023-02-01": (1, 0)},
        {"2023-03-01": (0, 1)}]
    untouched = {f for f in steps[0][1] if "2023-01-31" in f}
    assert untouched and untouched <= steps[1][1] and not untouched & steps[2][1]
    assert {f for f in steps[1][1] if "2023-01-30" in f} <= steps[2][1]


def test_stored_tables_equal_a_full_build(spark, merged):
    out, _ = merged
    rows = {name: [row for delivery in DELIVERIES for row in delivery[name]] for name in NAMES}
    rows["orders"] = [DELIVERIES[0]["orders"][0], DELIVERIES[0]["orders"][3], *DELIVERIES[1]["orders"][:2], *DELIVERIES[2]["orders"]]
    full = order_detail(*tables(spark, rows).values(), run_ts=datetime(2024, 1, 1))
    assert without_stamp(stored_detail(spark, out)) == without_stamp(full)
    assert without_stamp(stored_summary(spark, out)) == without_stamp(daily_summary(full, datetime(2024, 1, 1)))
    changed = {r.purchase_date: r.dws_loaded_at.day for r in stored_summary(spark, out).collect()}
    assert changed == {"2023-01-30": 2, "2023-02-01": 2, "2023-03-01": 3}


def test_merging_again_changes_nothing(spark, merged):
    out, steps = merged
    before = files(out, "")
    assert merge_delivery(spark, tables(spark, DELIVERIES[2]), out, datetime(2024, 5, 5)).count() == 0
    assert files(out, "") == before
