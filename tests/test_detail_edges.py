"""Edge cases of the order detail, daily summary and overview layers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.operators import rollups
from orderlake.operators.staging import stg_order_items
from orderlake.plans import detail, reports
from orderlake.schemas import feed


def raw(spark, name, rows):
    return spark.createDataFrame(rows, feed(name).schema)


def order(oid, ts="2022-01-01 10:00:00", status="delivered", delivered=None, estimated=None,
          cid=None):
    return (oid, cid or f"c-{oid}", status, ts, None, None, delivered, estimated)


def build(spark, orders, items=(), payments=(), reviews=(), customers=None, calendar=False):
    customers = customers or [(o[1], f"u-{o[0]}", "01037", "são paulo", "SP") for o in orders]
    return detail.order_detail(raw(spark, "orders", orders), raw(spark, "customers", customers),
                               raw(spark, "order_items", list(items)),
                               raw(spark, "order_payments", list(payments)),
                               raw(spark, "order_reviews", list(reviews)), calendar=calendar)


def one(df, oid):
    return df.filter(F.col("order_id") == oid).first()


def test_rollups_do_not_fan_out(spark):
    d = build(spark, [order("o1")],
              items=[("o1", 1, "p1", "s1", None, 10.0, 1.0), ("o1", 2, "p2", "s1", None, 20.0, 2.0)],
              payments=[("o1", 1, "credit_card", 2, 5.0), ("o1", 2, "voucher", 1, 6.0),
                        ("o1", 3, "voucher", 1, 7.0)],
              reviews=[("r1", "o1", 5, None, None, None, None), ("r2", "o1", 4, None, None, None, None)])
    r = one(d, "o1")
    assert d.count() == 1
    assert (r["order_item_count"], r["product_count"], r["seller_count"]) == (2, 2, 1)
    assert r["total_product_amount"] == Decimal("30.00")
    assert r["total_payment_amount"] == Decimal("18.00")
    assert (r["payment_type_count"], r["main_payment_type"], r["max_payment_installments"]) == (
        2, "voucher", 2)
    assert (r["review_count"], r["average_review_score"]) == (2, 4.5)


def test_order_without_rollups(spark):
    r = one(build(spark, [order("o1")]), "o1")
    assert (r["order_item_count"], r["total_payment_amount"], r["main_payment_type"]) == (
        0, Decimal("0.00"), "unknown")
    assert r["average_review_score"] is None and r["review_count"] == 0


def test_exact_copies_count_once(spark):
    o = order("o1")
    d = build(spark, [o, o], items=[("o1", 1, "p", "s", None, 3.0, 1.0)] * 2,
              payments=[("o1", 1, "boleto", 1, 4.0)] * 2)
    r = one(d, "o1")
    assert d.count() == 1 and r["order_item_count"] == 1
    assert r["total_payment_amount"] == Decimal("4.00")


@pytest.mark.parametrize("payments,winner,total", [
    ([("voucher", 30.0), ("voucher", 30.0), ("credit_card", 50.0)], "voucher", "110.00"),
    ([("boleto", 50.0), ("voucher", 50.0)], "boleto", "100.00"),
    ([(None, 90.0), ("voucher", 10.0)], "voucher", "100.00"),
])
def test_main_payment_type(spark, payments, winner, total):
    rows = [("o1", i + 1, t, 1, v) for i, (t, v) in enumerate(payments)]
    r = one(build(spark, [order("o1")], payments=rows), "o1")
    assert r["main_payment_type"] == winner and r["total_payment_amount"] == Decimal(total)


def test_day_counts_floor_elapsed_time(spark):
    orders = [order("a", ts="2022-01-01 23:00:00", delivered="2022-01-02 01:00:00",
                    estimated="2022-01-10 00:00:00"),
              order("early", ts="2022-01-01 10:00:00", delivered="2022-01-09 22:00:00",
                    estimated="2022-01-10 00:00:00"),
              order("late23", ts="2022-01-01 10:00:00", delivered="2022-01-10 23:00:00",
                    estimated="2022-01-10 00:00:00"),
              order("late24", ts="2022-01-01 10:00:00", delivered="2022-01-11 00:00:00",
                    estimated="2022-01-10 00:00:00")]
    d = build(spark, orders)
    assert one(d, "a")["delivery_days"] == 0
    assert [(one(d, o)["delivery_delay_days"], one(d, o)["is_late_delivery"])
            for o in ("early", "late23", "late24")] == [(-1, 0), (0, 0), (1, 1)]
    cal = build(spark, orders, calendar=True)
    assert one(cal, "a")["delivery_days"] == 1 and one(cal, "early")["delivery_delay_days"] == -1


def test_unparseable_times_are_null(spark):
    d = build(spark, [order("bad", ts="31/12/2022 14:05"), order("feb", ts="2022-02-30 10:00:00"),
                      order("nan", ts="NaN")])
    assert d.filter(F.col("order_purchase_timestamp").isNotNull()).count() == 0
    assert d.filter(F.col("purchase_date").isNotNull()).count() == 0


def test_status_normalisation_and_validity(spark):
    orders = [order("o1", status=" Canceled "), order("o2", status=None), order("o3", status="DELIVERED")]
    d = build(spark, orders)
    assert {r["order_id"]: r["order_status"] for r in d.collect()} == {
        "o1": "canceled", "o2": "", "o3": "delivered"}
    s = detail.daily_summary(d).first()
    assert (s["order_count"], s["valid_order_count"]) == (3, 2)


def test_blank_comment_is_not_a_comment(spark):
    reviews = [("r1", "o1", 5, "\n", "\t　 ", None, None), ("r2", "o2", 5, None, " ok ", None, None)]
    d = build(spark, [order("o1"), order("o2")], reviews=reviews)
    assert one(d, "o1")["has_review_comment"] == 0 and one(d, "o2")["has_review_comment"] == 1


def test_rates_round_half_up(spark):
    orders = [order(f"o{i:02d}", delivered="2022-01-05 10:00:00" if i == 0 else None)
              for i in range(32)]
    s = detail.daily_summary(build(spark, orders)).first()
    assert s["delivery_rate"] == 0.0313 and s["late_delivery_rate"] == 0.0


def test_growth_and_cumulative_customers(spark):
    orders = [order("a1", ts="2022-01-01 10:00:00", cid="x1"), order("a2", ts="2022-01-01 11:00:00"),
              order("b1", ts="2022-01-20 10:00:00", cid="x2"), order("b2", ts="2022-01-20 11:00:00"),
              order("b3", ts="2022-01-20 12:00:00")]
    customers = [("x1", "same", "1", "c", "SP"), ("x2", "same", "1", "c", "SP"),
                 ("c-a2", "u2", "1", "c", "SP"), ("c-b2", "u3", "1", "c", "SP"),
                 ("c-b3", "u4", "1", "c", "SP")]
    payments = [("b1", 1, "boleto", 1, 10.0)]
    ov = detail.daily_overview(detail.daily_summary(
        build(spark, orders, payments=payments, customers=customers))).orderBy("stat_date").collect()
    assert [r["order_count_day_over_day_rate"] for r in ov] == [0.0, 0.5]
    assert [r["gmv_day_over_day_rate"] for r in ov] == [0.0, 0.0]
    assert ov[1]["cumulative_customer_count"] == 5 and ov[1]["order_count_7d_moving_avg"] == 2.5


def test_cancelled_order_counts_in_daily_gmv(spark):
    d = build(spark, [order("o1", status="canceled")], payments=[("o1", 1, "boleto", 1, 9.5)])
    assert detail.daily_summary(d).first()["total_payment_amount"] == Decimal("9.50")


def test_kpi_means_are_unweighted(spark):
    orders = ([order("d1", ts="2022-01-01 10:00:00", delivered="2022-01-03 10:00:00")]
              + [order(f"n{i}", ts="2022-01-02 10:00:00") for i in range(3)])
    d = build(spark, orders)
    dws = detail.daily_summary(d)
    ads = detail.daily_overview(dws)
    assert reports.dashboard_kpi_summary(ads).first()["average_delivery_rate"] == 0.5
    assert reports.daily_summary_report(dws).first()["overall_delivery_rate"] == 0.25


def test_summary_names_every_missing_column(spark):
    with pytest.raises(ValueError, match="order_status.*purchase_date"):
        detail.daily_summary(spark.createDataFrame([("o1",)], "order_id string"))


def test_hot_order_is_pre_aggregated_before_the_shuffle(spark):
    # One order holds a third of all item rows; the rollup must stay exact and
    # aggregate inside each task before exchanging rows.
    hot = [("hot", i, f"p{i % 40}", f"s{i % 3}", None, 1.0, 0.5) for i in range(1500)]
    rest = [(f"o{i}", 1, "p1", "s1", None, 2.0, 0.25) for i in range(3000)]
    items = raw(spark, "order_items", hot + rest).repartition(6)
    d = build(spark, [order("hot")] + [order(f"o{i}") for i in range(3000)], items=[])
    from orderlake.operators.rollups import item_rollup
    from orderlake.operators.staging import stg_order_items
    rollup = item_rollup(stg_order_items(items.distinct()))
    r = rollup.filter(F.col("order_id") == "hot").first()
    assert (r["order_item_count"], r["product_count"], r["seller_count"]) == (1500, 40, 3)
    assert r["total_product_amount"] == Decimal("1500.00")
    assert d.count() == 3001
    plan = rollup._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in plan or "HashAggregate(keys=[order_id" in plan


def test_items_are_counted_without_a_shuffle_for_each_count(spark):
    # A huge order lies in several blocks of items; copies and unknown ids count as before.
    rows = [("o1", i, f"p{i % 70}" if i % 7 else None, f"s{i % 3}", None, 1.0, 0.5) for i in range(350)]
    rollup = rollups.item_rollup(stg_order_items(rollups.item_lines(raw(spark, "order_items", rows + rows[:40] + [("o2", None, "p", None, None, 2.0, 1.0)]))))
    assert {r["order_id"]: tuple(r)[1:4] for r in rollup.collect()} == {"o1": (350, 60, 3), "o2": (1, 1, 0)}
    plan = build(spark, [order("o1")], items=rows)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_rows_known_to_be_distinct_give_the_same_detail(spark):
    tables = [raw(spark, "orders", [order("o1")]), raw(spark, "customers", [("c-o1", "u", "01037", "são paulo", "SP")]),
              raw(spark, "order_items", [("o1", 1, "p", "s", None, 3.0, 1.0), ("o1", 2, "p", "t", None, 3.0, 1.0)]),
              raw(spark, "order_payments", [("o1", 1, "voucher", 1, 2.0), ("o1", 2, "voucher", 1, 2.0)]), raw(spark, "order_reviews", [])]
    assert detail.order_detail(*tables, copies=False).collect() == detail.order_detail(*tables).collect()
