"""Core layers: order detail (DWD), daily summary (DWS), daily overview (ADS).

The order detail is one wide row per order.  Rollups of items, payments
and reviews are aggregated per order before joining, so nothing fans out,
and all three come out hash-partitioned by ``order_id``: the joins that
attach them to the orders need no further exchange on the rollup side.
The daily tables aggregate the detail to one row per purchase date; their
windows then run over a calendar-bounded series.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (MONEY, date_key, flag, month_key, parse_ts, ratio,
                                 to_cents, with_audit)
from orderlake.operators.rollups import (delivery_metrics, item_lines, item_rollup,
                                         payment_rollup, review_lines, review_rollup)
from orderlake.operators.staging import (stg_customers, stg_order_items,
                                         stg_order_payments, stg_orders)
from orderlake.operators.windows import (moving_average, period_change, period_growth,
                                         running_total, series_window)
from orderlake.schemas import INVALID_STATUSES
from orderlake.sources.feeds import require_columns

ORDER_DETAIL_COLUMNS = [
    "order_id", "customer_id", "customer_unique_id", "customer_city", "customer_state",
    "order_status", "order_purchase_timestamp", "purchase_date", "purchase_month",
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "order_item_count", "product_count", "seller_count",
    "total_product_amount", "total_freight_amount", "total_payment_amount",
    "payment_type_count", "main_payment_type", "max_payment_installments",
    "average_review_score", "review_count", "has_review_comment", "delivery_days",
    "estimated_delivery_days", "delivery_delay_days", "is_delivered", "is_late_delivery",
]

# Columns the daily summary needs from the detail table.
DAILY_SUMMARY_INPUTS = [
    "order_id", "customer_unique_id", "order_status", "purchase_date",
    "total_payment_amount", "total_product_amount", "total_freight_amount",
    "is_delivered", "is_late_delivery", "review_count", "has_review_comment",
    "average_review_score",
]

OVERVIEW_INPUTS = [
    "purchase_date", "order_count", "valid_order_count", "paid_order_count",
    "unique_customer_count", "total_payment_amount", "total_product_amount",
    "total_freight_amount", "aov", "delivery_rate", "late_delivery_rate", "review_rate",
    "review_comment_rate", "average_review_score",
]


def order_lines(orders: DataFrame, calendar: bool = False) -> DataFrame:
    """Distinct orders, staged, with purchase date keys and delivery measures."""
    staged = stg_orders(orders.distinct())
    staged = staged.withColumns({
        "purchase_date": date_key("order_purchase_timestamp"),
        "purchase_month": month_key("order_purchase_timestamp"),
    })
    return delivery_metrics(staged, calendar=calendar)


def order_detail(orders: DataFrame, customers: DataFrame, items: DataFrame,
                 payments: DataFrame, reviews: DataFrame, run_ts: datetime | None = None,
                 calendar: bool = False, copies: bool = True) -> DataFrame:
    """One row per distinct order, any status, with buyer and rollup columns.

    Exact copy rows of every feed count once.  Orders without items,
    payments or reviews get zeros, 'unknown' and a NULL score.  With
    ``run_ts`` the table ends with ``dwd_loaded_at`` and ``dt``.  Without
    ``copies``, items and payments are known to be distinct.
    """
    # Rows of one buyer record are copies; grouping by its key leaves them dealt out for the join.
    buyers = stg_customers(customers).drop("customer_zip_code_prefix").dropDuplicates(["customer_id"])
    item_totals = item_rollup(stg_order_items(item_lines(items, copies)))
    # The first step of the payment rollup groups by these two, so copies are removed along the way.
    paid = payments.repartition("order_id", "payment_type").distinct() if copies else payments
    pay_totals = payment_rollup(stg_order_payments(paid))
    review_totals = review_rollup(review_lines(reviews))
    # Orders are dealt out by buyer record once, to remove copies and to join the buyers;
    # the three rollups then meet them on order_id.
    joined = (order_lines(orders.repartition("customer_id"), calendar).join(buyers, "customer_id", "left")
              .join(item_totals, "order_id", "left")
              .join(pay_totals, "order_id", "left")
              .join(review_totals, "order_id", "left"))
    zero = F.lit(0).cast(MONEY)
    filled = joined.withColumns({
        "order_item_count": F.coalesce("order_item_count", F.lit(0).cast("bigint")),
        "product_count": F.coalesce("product_count", F.lit(0).cast("bigint")),
        "seller_count": F.coalesce("seller_count", F.lit(0).cast("bigint")),
        "total_product_amount": F.coalesce("total_product_amount", zero),
        "total_freight_amount": F.coalesce("total_freight_amount", zero),
        "total_payment_amount": F.coalesce("total_payment_amount", zero),
        "payment_type_count": F.coalesce("payment_type_count", F.lit(0).cast("bigint")),
        "main_payment_type": F.coalesce("main_payment_type", F.lit("unknown")),
        "max_payment_installments": F.coalesce("max_payment_installments", F.lit(0)),
        "review_count": F.coalesce("review_count", F.lit(0).cast("bigint")),
        "has_review_comment": F.coalesce("has_review_comment", F.lit(0)),
    }).select(*ORDER_DETAIL_COLUMNS)
    return with_audit(filled, "dwd_loaded_at", run_ts) if run_ts else filled


def daily_summary(detail: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """One row per purchase date (cancelled orders included).

    Counts are flag sums; rates and means have 4 places and a zero
    denominator gives 0.  The detail table has one row per order, so the
    order count is a row count.
    """
    require_columns(detail, DAILY_SUMMARY_INPUTS, "order detail")
    d = detail.filter(F.col("purchase_date").isNotNull())
    agg = d.groupBy("purchase_date").agg(
        F.count("order_id").alias("order_count"),
        F.sum(flag(~F.col("order_status").isin(*INVALID_STATUSES))).cast("bigint")
        .alias("valid_order_count"),
        F.sum(flag(F.col("total_payment_amount") > 0)).cast("bigint").alias("paid_order_count"),
        F.count_distinct("customer_unique_id").alias("unique_customer_count"),
        F.sum("is_delivered").cast("bigint").alias("delivered_order_count"),
        F.sum("is_late_delivery").cast("bigint").alias("late_delivery_order_count"),
        F.sum(flag(F.col("review_count") > 0)).cast("bigint").alias("review_order_count"),
        F.sum("has_review_comment").cast("bigint").alias("review_comment_order_count"),
        F.sum("total_payment_amount").cast(MONEY).alias("total_payment_amount"),
        F.sum("total_product_amount").cast(MONEY).alias("total_product_amount"),
        F.sum("total_freight_amount").cast(MONEY).alias("total_freight_amount"),
        F.sum(F.col("average_review_score").cast("decimal(24,6)")).alias("score_sum"),
        F.count("average_review_score").alias("score_n"))
    out = agg.select(
        "purchase_date", "order_count", "valid_order_count", "paid_order_count",
        "unique_customer_count", "delivered_order_count", "late_delivery_order_count",
        ratio("delivered_order_count", "order_count", 4).alias("delivery_rate"),
        ratio("late_delivery_order_count", "delivered_order_count", 4).alias("late_delivery_rate"),
        "review_order_count", "review_comment_order_count",
        ratio("review_order_count", "order_count", 4).alias("review_rate"),
        ratio("review_comment_order_count", "review_order_count", 4).alias("review_comment_rate"),
        "total_payment_amount", "total_product_amount", "total_freight_amount",
        ratio("total_payment_amount", "order_count", 4).alias("aov"),
        ratio("total_product_amount", "order_count", 4).alias("avg_product_amount_per_order"),
        ratio("total_freight_amount", "order_count", 4).alias("avg_freight_amount_per_order"),
        ratio("score_sum", "score_n", 4, on_zero=None).alias("average_review_score"))
    return with_audit(out, "dws_loaded_at", run_ts) if run_ts else out


def daily_overview(summary: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Daily measures with 7-row moving averages, running totals, change and growth.

    Windows count rows in date order, not calendar days; dates without
    orders are not filled.  The input is one row per date, so the single
    ordered window is bounded by the calendar.
    """
    require_columns(summary, OVERVIEW_INPUTS, "daily summary")
    money0, count0 = F.lit(0).cast(MONEY), F.lit(0).cast("bigint")
    s = summary.select(
        F.col("purchase_date").alias("stat_date"),
        F.coalesce("order_count", count0).alias("orders"),
        F.coalesce("valid_order_count", count0).alias("valid"),
        F.coalesce("paid_order_count", count0).alias("paid"),
        F.coalesce("unique_customer_count", count0).alias("customers"),
        F.coalesce("total_payment_amount", money0).alias("gmv"),
        F.coalesce("total_product_amount", money0).alias("product"),
        F.coalesce("total_freight_amount", money0).alias("freight"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in (
            "aov", "delivery_rate", "late_delivery_rate", "review_rate",
            "review_comment_rate", "average_review_score")])
    w = series_window("stat_date")
    out = s.select(
        "stat_date", F.substring("stat_date", 1, 7).alias("stat_month"),
        F.col("orders").alias("daily_order_count"),
        F.col("valid").alias("daily_valid_order_count"),
        F.col("paid").alias("daily_paid_order_count"),
        F.col("customers").alias("daily_unique_customer_count"),
        F.col("gmv").cast("double").alias("daily_gmv"),
        F.col("product").cast("double").alias("daily_product_amount"),
        F.col("freight").cast("double").alias("daily_freight_amount"),
        F.col("aov").alias("daily_aov"),
        F.col("delivery_rate").alias("daily_delivery_rate"),
        F.col("late_delivery_rate").alias("daily_late_delivery_rate"),
        F.col("review_rate").alias("daily_review_rate"),
        F.col("review_comment_rate").alias("daily_review_comment_rate"),
        F.col("average_review_score").alias("daily_average_review_score"),
        ratio("valid", "orders", 4).alias("valid_order_rate"),
        ratio("paid", "orders", 4).alias("paid_order_rate"),
        moving_average("gmv", w, 7, 4).alias("gmv_7d_moving_avg"),
        moving_average("orders", w, 7, 4).alias("order_count_7d_moving_avg"),
        moving_average("aov", w, 7, 4).alias("aov_7d_moving_avg"),
        running_total("gmv", w).cast("double").alias("cumulative_gmv"),
        running_total("orders", w).cast("bigint").alias("cumulative_order_count"),
        running_total("customers", w).cast("bigint").alias("cumulative_customer_count"),
        period_change("gmv", w).cast("double").alias("gmv_day_over_day_change"),
        period_change("orders", w).cast("bigint").alias("order_count_day_over_day_change"),
        period_growth("gmv", w, 4).alias("gmv_day_over_day_rate"),
        period_growth("orders", w, 4).alias("order_count_day_over_day_rate"))
    return with_audit(out, "ads_loaded_at", run_ts) if run_ts else out


def daily_gmv_growth(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Daily GMV, its 7-row moving average and day-over-day growth from two feeds.

    Orders with a parseable purchase time, any status; payments of unknown
    orders are ignored.  Payments are summed per order before the join.
    """
    dated = (orders.select("order_id", date_key(parse_ts("order_purchase_timestamp"))
                           .alias("stat_date"))
             .filter(F.col("stat_date").isNotNull()).distinct())
    paid = (payments.distinct().groupBy("order_id")
            .agg(F.sum(to_cents("payment_value")).alias("paid")))
    daily = (dated.join(paid, "order_id", "left").groupBy("stat_date")
             .agg(F.count("order_id").alias("order_count"),
                  F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("gmv")))
    w = series_window("stat_date")
    return daily.select(
        "stat_date", "order_count", F.col("gmv").cast("double").alias("daily_gmv"),
        moving_average("gmv", w, 7, 4).alias("gmv_7d_moving_avg"),
        period_growth("gmv", w, 4).alias("gmv_day_over_day_rate"))
