"""Per-order rollups and delivery measures.

Every rollup groups by ``order_id`` with map-side partial aggregation, so
an order holding a large share of rows is pre-aggregated in each task
before the shuffle.  Their outputs are hash-partitioned by ``order_id``,
which lets the order detail join them without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (MONEY, calendar_days, elapsed_days, flag, has_text,
                                 ratio)


def item_lines(items: DataFrame, copies: bool = True) -> DataFrame:
    """Distinct raw items, with hashes in place of the product and seller ids, which are only counted.

    Rows are dealt out by order in blocks of a hundred items.  So most orders lie whole in one
    task, where ``item_rollup`` leaves one row of each to shuffle, and a huge order is still spread.
    Items without ``copies`` stay where they are.
    """
    hashed = lambda c: F.when(F.col(c).isNotNull(), F.xxhash64(c))
    lines = items.withColumns({c: hashed(c) for c in ("product_id", "seller_id")})
    if not copies:
        return lines
    return lines.withColumn("block", F.expr("order_item_id div 100")).repartition("order_id", "block").distinct().drop("block")


def item_rollup(items: DataFrame) -> DataFrame:
    """Item rows, distinct products and sellers, price and freight sums per order.

    Expects staged items (cents).  Distinct ids are gathered per order, inside each task
    first, so items are not shuffled once per count.
    """
    distinct = lambda c: F.size(F.collect_set(c)).cast("bigint")
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_item_count"),
        distinct("product_id").alias("product_count"),
        distinct("seller_id").alias("seller_count"),
        F.sum("price").cast(MONEY).alias("total_product_amount"),
        F.sum("freight_value").cast(MONEY).alias("total_freight_amount"))


def payment_by_type(payments: DataFrame) -> DataFrame:
    """Amount and number of payments per order and (non-NULL) method."""
    return (payments.filter(F.col("payment_type").isNotNull())
            .groupBy("order_id", "payment_type")
            .agg(F.sum("payment_value").cast(MONEY).alias("payment_amount"),
                 F.count(F.lit(1)).alias("payment_count")))


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Payment sum, distinct methods, largest installments and main method per order.

    Aggregates per (order, method) first, then per order, so the main
    method - the one with the largest summed amount, ties to the smallest
    name - comes out of the same pass as the totals.  NULL methods add to
    the total but never win; an order without a typed payment gets
    'unknown'.
    """
    per_type = payments.groupBy("order_id", "payment_type").agg(
        F.sum("payment_value").alias("amount"),
        F.max("payment_installments").alias("installments"))
    ranked = F.when(F.col("payment_type").isNotNull(),
                    F.struct(F.negative("amount").alias("neg_amount"),
                             F.col("payment_type").alias("payment_type")))
    return per_type.groupBy("order_id").agg(
        F.sum("amount").cast(MONEY).alias("total_payment_amount"),
        F.count("payment_type").alias("payment_type_count"),
        F.coalesce(F.min(ranked)["payment_type"], F.lit("unknown")).alias("main_payment_type"),
        F.max("installments").cast("int").alias("max_payment_installments"))


def main_payment_type(payments: DataFrame) -> DataFrame:
    """The method carrying the largest summed amount in each order."""
    return payment_rollup(payments).select("order_id", "main_payment_type")


def review_lines(reviews: DataFrame) -> DataFrame:
    """Distinct raw reviews, with a flag and a row hash in place of their texts.

    The texts are looked at before copies are removed, so no shuffle carries them, nor the
    review ids, which are only counted.
    """
    commented = flag(has_text("review_comment_title") | has_text("review_comment_message"))
    return reviews.select(
        "order_id", F.col("review_id").isNotNull().alias("has_id"), F.col("review_score").cast("int").alias("review_score"),
        commented.alias("commented"), F.xxhash64(*reviews.columns).alias("row_hash")).distinct()


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Mean score (2 places, NULLs skipped), review count, any comment text.

    Expects ``review_lines``.
    """
    agg = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
        F.count_if("has_id").alias("review_count"),
        F.max("commented").alias("has_review_comment"))
    return agg.select(
        "order_id",
        ratio("score_sum", "score_n", 2, on_zero=None).alias("average_review_score"),
        "review_count", F.col("has_review_comment").cast("int").alias("has_review_comment"))


def delivery_metrics(orders: DataFrame, calendar: bool = False) -> DataFrame:
    """Adds actual, estimated and delay days plus delivered and late flags.

    Days are whole elapsed days, floored, so 23:00 to 01:00 is 0 and two
    hours early is -1; ``calendar=True`` counts calendar dates instead.
    Expects staged (typed) order times.
    """
    days = calendar_days if calendar else elapsed_days
    purchase, delivered = "order_purchase_timestamp", "order_delivered_customer_date"
    estimated = "order_estimated_delivery_date"
    out = orders.withColumns({
        "delivery_days": days(purchase, delivered),
        "estimated_delivery_days": days(purchase, estimated),
        "delivery_delay_days": days(estimated, delivered),
        "is_delivered": flag(F.col(delivered).isNotNull()),
    })
    return out.withColumn("is_late_delivery", flag(F.col("delivery_delay_days") > 0))
