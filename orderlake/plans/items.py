"""Item-level marts: one row per item sold, and one row per seller."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import MONEY, category_label, flag, ratio, with_audit
from orderlake.operators.ranking import rank_rows
from orderlake.operators.references import Reference, orphan_rows, reference_check, value_counts
from orderlake.operators.rollups import review_lines, review_rollup
from orderlake.operators.staging import stg_order_items
from orderlake.plans.analysis import is_valid_status
from orderlake.plans.detail import order_lines
from orderlake.plans.jobs import write_report, write_table
from orderlake.schemas import DEFAULT_RUN_TS
from orderlake.session import fresh_dir
from orderlake.sources.feeds import read_feeds

# Every reference between the raw feeds.
REFERENCES = [
    Reference("raw_orders", "customer_id", "raw_customers", "customer_id"),
    Reference("raw_order_items", "order_id", "raw_orders", "order_id"),
    Reference("raw_order_payments", "order_id", "raw_orders", "order_id"),
    Reference("raw_order_reviews", "order_id", "raw_orders", "order_id"),
    Reference("raw_order_items", "product_id", "raw_products", "product_id"),
    Reference("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    Reference("raw_products", "product_category_name", "raw_category_translation", "product_category_name"),
    Reference("raw_customers", "customer_zip_code_prefix", "raw_geolocation", "geolocation_zip_code_prefix"),
    Reference("raw_sellers", "seller_zip_code_prefix", "raw_geolocation", "geolocation_zip_code_prefix"),
]


def _sold_items(items: DataFrame) -> DataFrame:
    """Typed items; rows that repeat order and item number are copies."""
    return stg_order_items(items.dropDuplicates(["order_id", "order_item_id"]))


def order_item_detail(f: dict[str, DataFrame], run_ts: datetime) -> DataFrame:
    """One wide row per item sold; items of unknown orders, products or sellers stay."""
    buyers = f["customers"].select("customer_id", "customer_unique_id", "customer_state").dropDuplicates(["customer_id"])
    orders = (order_lines(f["orders"]).select("order_id", "customer_id", "order_status", "purchase_date")
              .join(buyers, "customer_id", "left").drop("customer_id")
              .withColumn("is_valid_order", flag(is_valid_status())))
    names = f["category_translation"].distinct()
    products = (f["products"].select("product_id", "product_category_name").dropDuplicates(["product_id"])
                .join(names, "product_category_name", "left")
                .select("product_id", category_label("product_category_name_english", "product_category_name").alias("category")))
    sellers = f["sellers"].select("seller_id", "seller_city", "seller_state").dropDuplicates(["seller_id"])
    joined = (_sold_items(f["order_items"]).join(orders, "order_id", "left")
              .join(products, "product_id", "left").join(sellers, "seller_id", "left"))
    return with_audit(joined.select(
        "order_id", "order_item_id", "product_id", F.coalesce("category", F.lit("unknown")).alias("category"),
        "seller_id", "seller_city", "seller_state", "customer_unique_id", "customer_state", "order_status",
        F.coalesce("is_valid_order", F.lit(0)).alias("is_valid_order"), "purchase_date", "shipping_limit_date",
        "price", "freight_value"), "dwd_loaded_at", run_ts)


def seller_performance(f: dict[str, DataFrame], run_ts: datetime) -> DataFrame:
    """Sales, delivery quality and review scores of every seller, ranked by revenue.

    An order of several sellers counts for each, once per seller.
    """
    orders = (order_lines(f["orders"]).filter(is_valid_status()).select("order_id", "is_delivered", "is_late_delivery"))
    kept = _sold_items(f["order_items"]).join(orders.select("order_id"), "order_id", "left_semi")
    sales = kept.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.count_distinct("product_id").alias("product_count"),
        F.sum("price").cast(MONEY).alias("product_revenue"), F.sum("freight_value").cast(MONEY).alias("freight_revenue"))
    scores = review_rollup(review_lines(f["order_reviews"])).select("order_id", "average_review_score")
    served = (kept.select("seller_id", "order_id").distinct().join(orders, "order_id").join(scores, "order_id", "left")
              .groupBy("seller_id").agg(
                  F.count(F.lit(1)).alias("order_count"), F.sum("is_delivered").alias("delivered_order_count"),
                  F.sum("is_late_delivery").alias("_late"), F.count("average_review_score").alias("_scored"),
                  F.sum(F.col("average_review_score").cast("decimal(24,6)")).alias("_score")))
    known = f["sellers"].select("seller_id", "seller_state").dropDuplicates(["seller_id"])
    joined = known.join(sales.join(served, "seller_id"), "seller_id", "full")
    zero = lambda c, kind="bigint": F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    table = joined.select(
        "seller_id", "seller_state", zero("order_count"), zero("item_count"), zero("product_count"),
        zero("product_revenue", MONEY), zero("freight_revenue", MONEY), zero("delivered_order_count"),
        ratio("_late", "delivered_order_count", 4, on_zero=None).alias("late_delivery_rate"),
        ratio("_score", "_scored", 4, on_zero=None).alias("average_review_score"))
    ranked = rank_rows(table, [("product_revenue", "desc"), ("seller_id", "asc")], "revenue_rank")
    return with_audit(ranked.select("revenue_rank", *table.columns), "dws_loaded_at", run_ts)


def dwd_order_item_detail(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                          run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the order item detail table."""
    return write_table(order_item_detail(read_feeds(spark, raw_dir), run_ts), out_dir or fresh_dir(spark, "items"),
                       "dwd", "dwd_order_item_detail", run_ts.strftime("%Y-%m-%d"))


def dws_seller_performance_summary(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                                   run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the seller performance table."""
    return write_table(seller_performance(read_feeds(spark, raw_dir), run_ts), out_dir or fresh_dir(spark, "sellers"),
                       "dws", "dws_seller_performance_summary", run_ts.strftime("%Y-%m-%d"))


def referential_integrity_checks(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every reference between the raw feeds; orphan rows go to a quarantine table."""
    out = out_dir or fresh_dir(spark, "references")
    feeds = {f"raw_{name}": df for name, df in read_feeds(spark, raw_dir).items()}
    checks, quarantine = None, None
    for ref in REFERENCES:
        counts = value_counts(feeds[ref.child], feeds[ref.parent], ref)
        check, rows = reference_check(counts, ref), orphan_rows(feeds[ref.child], counts, ref)
        checks = check if checks is None else checks.union(check)
        quarantine = rows if quarantine is None else quarantine.union(rows)
    write_report(quarantine, out, "orphan_rows")
    return write_report(checks, out, "referential_integrity_checks")
