"""Feed schemas, business keys, value domains and run defaults.

The nine raw feeds arrive as an export hands them over: identifiers and
timestamps as text, money and sizes as doubles.  Each feed has a declared
schema (never inferred), a business key and the name of its landed table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import (DoubleType, IntegerType, StringType, StructField,
                               StructType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D = StringType(), IntegerType(), DoubleType()


@dataclass(frozen=True)
class Feed:
    """One raw feed: file stem, landed table name, schema and business key."""

    raw_name: str
    ods_name: str
    schema: StructType
    key: tuple[str, ...]

    @property
    def short(self) -> str:
        return self.raw_name.removeprefix("raw_")


FEEDS: dict[str, Feed] = {f.raw_name: f for f in [
    Feed("raw_customers", "ods_customers", _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)), ("customer_id",)),
    Feed("raw_orders", "ods_orders", _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)), ("order_id",)),
    Feed("raw_order_items", "ods_order_items", _struct(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)),
        ("order_id", "order_item_id")),
    Feed("raw_order_payments", "ods_order_payments", _struct(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)),
        ("order_id", "payment_sequential")),
    Feed("raw_order_reviews", "ods_order_reviews", _struct(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S)), ("review_id",)),
    Feed("raw_products", "ods_products", _struct(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D),
        ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
        ("product_width_cm", D)), ("product_id",)),
    Feed("raw_sellers", "ods_sellers", _struct(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S)), ("seller_id",)),
    Feed("raw_geolocation", "ods_geolocation", _struct(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D),
        ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S)), ()),
    Feed("raw_category_translation", "ods_product_category_translation", _struct(
        ("product_category_name", S), ("product_category_name_english", S)),
        ("product_category_name",)),
]}

# Accepted values of the three coded columns.
ORDER_STATUSES = ("approved", "canceled", "created", "delivered", "invoiced",
                  "processing", "shipped", "unavailable")
PAYMENT_TYPES = ("credit_card", "debit_card", "boleto", "voucher", "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)

# Normalised statuses that make an order invalid for the analysis marts.
INVALID_STATUSES = ("canceled", "unavailable")

# Layer namespaces of the warehouse catalog.
LAYERS = ("ods", "dwd", "dws", "ads")

# Run stamp used when a caller does not pass one; a fixed value keeps
# reruns identical.
DEFAULT_RUN_TS = datetime(2024, 1, 1, 0, 0, 0)


def feed(name: str) -> Feed:
    """Look a feed up by its raw name (``raw_orders``) or short name (``orders``)."""
    return FEEDS[name if name.startswith("raw_") else f"raw_{name}"]
