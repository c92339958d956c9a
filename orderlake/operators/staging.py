"""Staging views: typed, normalised projections of the landed feeds.

Each function is a lazy ``select`` over a raw or landed feed; rows are
neither dropped nor merged here (copies stay), so staging can be shared by
every mart and by the schema tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import normalize_status, parse_ts, to_cents

ORDER_TIMES = ("order_purchase_timestamp", "order_approved_at",
               "order_delivered_carrier_date", "order_delivered_customer_date",
               "order_estimated_delivery_date")

PRODUCT_MEASURES = ("product_name_lenght", "product_description_lenght",
                    "product_photos_qty", "product_weight_g", "product_length_cm",
                    "product_height_cm", "product_width_cm")


def stg_orders(orders: DataFrame) -> DataFrame:
    """Status normalised (NULL to '', trimmed, lower-cased); five times typed."""
    return orders.select(
        "order_id", "customer_id",
        normalize_status("order_status").alias("order_status"),
        *[parse_ts(c).alias(c) for c in ORDER_TIMES])


def stg_order_items(items: DataFrame) -> DataFrame:
    """Price and freight as cents defaulting to 0; shipping limit typed."""
    return items.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        parse_ts("shipping_limit_date").alias("shipping_limit_date"),
        to_cents("price").alias("price"),
        to_cents("freight_value").alias("freight_value"))


def stg_order_payments(payments: DataFrame) -> DataFrame:
    """Installments and value default to 0; negative values (reversals) stay."""
    return payments.select(
        "order_id", "payment_sequential", "payment_type",
        F.coalesce(F.col("payment_installments"), F.lit(0)).cast("int")
        .alias("payment_installments"),
        to_cents("payment_value").alias("payment_value"))


def stg_order_reviews(reviews: DataFrame) -> DataFrame:
    """Score kept as given (NULL and out-of-range too); two times typed."""
    return reviews.select(
        "review_id", "order_id", F.col("review_score").cast("int").alias("review_score"),
        "review_comment_title", "review_comment_message",
        parse_ts("review_creation_date").alias("review_creation_date"),
        parse_ts("review_answer_timestamp").alias("review_answer_timestamp"))


def stg_products(products: DataFrame) -> DataFrame:
    """Seven size and text-length attributes as integers, rounded half up."""
    return products.select(
        "product_id", "product_category_name",
        *[F.col(c).try_cast("decimal(20,0)").try_cast("int").alias(c)
          for c in PRODUCT_MEASURES])


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                            "customer_city", "customer_state")


def stg_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def stg_category_translation(translation: DataFrame) -> DataFrame:
    return translation.select("product_category_name", "product_category_name_english")
