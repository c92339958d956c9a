"""Shipments: how long they take, how far they go, and which sellers are near."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import MONEY, elapsed_days, flag, with_audit
from orderlake.operators.places import distance_km, locate_prefixes, nearest, padded_prefix
from orderlake.operators.staging import stg_order_items
from orderlake.plans.detail import order_lines
from orderlake.plans.jobs import write_table
from orderlake.schemas import DEFAULT_RUN_TS
from orderlake.session import fresh_dir
from orderlake.sources.feeds import read_feeds

SHIPMENT_FEEDS = ["orders", "customers", "order_items", "sellers", "geolocation"]

_TIME = r"CASE WHEN regexp_full_match({0}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_cast({0} AS TIMESTAMP) END"
_PLACES = """
places AS (SELECT prefix, median(lat) AS lat, median(lng) AS lng FROM (
  SELECT DISTINCT CASE WHEN length(geolocation_zip_code_prefix) < 5 THEN lpad(geolocation_zip_code_prefix, 5, '0')
                       ELSE geolocation_zip_code_prefix END AS prefix, geolocation_lat AS lat, geolocation_lng AS lng FROM raw_geolocation
  WHERE isfinite(geolocation_lat) AND isfinite(geolocation_lng)) WHERE prefix IS NOT NULL GROUP BY prefix)"""
_PADDED = "CASE WHEN length({0}) < 5 THEN lpad({0}, 5, '0') ELSE {0} END"
_KM = """CASE WHEN {0}.lat IS NOT NULL AND {1}.lat IS NOT NULL THEN
         2 * 6371 * asin(sqrt(least(1, sin(radians({1}.lat - {0}.lat) / 2) ** 2
         + cos(radians({0}.lat)) * cos(radians({1}.lat)) * sin(radians({1}.lng - {0}.lng) / 2) ** 2))) END"""

LOGISTICS_DETAIL_SQL = f"""
WITH {_PLACES},
orders AS (SELECT DISTINCT order_id, customer_id, {_TIME.format('order_approved_at')} AS approved,
             {_TIME.format('order_delivered_carrier_date')} AS carried, {_TIME.format('order_delivered_customer_date')} AS delivered,
             {_TIME.format('order_estimated_delivery_date')} AS estimated FROM raw_orders),
shipments AS (SELECT order_id, seller_id, count(*) AS item_count, max(latest) AS latest, sum(freight)::DECIMAL(18,2) AS freight_amount
  FROM (SELECT DISTINCT order_id, order_item_id, seller_id, {_TIME.format('shipping_limit_date')} AS latest,
               coalesce(CAST(CASE WHEN NOT isnan(freight_value) THEN freight_value END AS DECIMAL(18,2)), 0) AS freight FROM raw_order_items)
  GROUP BY order_id, seller_id),
buyers AS (SELECT DISTINCT customer_id, customer_state, {_PADDED.format('customer_zip_code_prefix')} AS prefix FROM raw_customers),
sellers AS (SELECT DISTINCT seller_id, seller_state, {_PADDED.format('seller_zip_code_prefix')} AS prefix FROM raw_sellers)
SELECT order_id, seller_id, seller_state, customer_state, item_count, freight_amount,
       floor(epoch(carried - approved) / 86400)::INT AS handling_days, floor(epoch(delivered - carried) / 86400)::INT AS transit_days,
       coalesce(carried > latest, false)::INT AS is_shipped_late, (delivered IS NOT NULL)::INT AS is_delivered,
       coalesce(floor(epoch(delivered - estimated) / 86400) > 0, false)::INT AS is_late_delivery, {_KM.format('b', 's')} AS distance_km,
       TIMESTAMP '2024-01-01 00:00:00' AS dwd_loaded_at, '2024-01-01' AS dt
FROM shipments JOIN orders USING (order_id) LEFT JOIN buyers USING (customer_id) LEFT JOIN sellers USING (seller_id)
LEFT JOIN places s ON s.prefix = sellers.prefix LEFT JOIN places b ON b.prefix = buyers.prefix"""

DELIVERY_PERFORMANCE_SQL = f"""
SELECT coalesce(seller_state, 'unknown') AS seller_state, coalesce(customer_state, 'unknown') AS customer_state,
       count(*) AS shipment_count, sum(is_delivered) AS delivered_shipment_count, sum(is_late_delivery) AS late_delivery_count,
       sum(is_shipped_late) AS shipped_late_count, CASE WHEN sum(is_delivered) > 0 THEN sum(is_late_delivery) / sum(is_delivered) END AS late_delivery_rate,
       avg(handling_days) AS avg_handling_days, avg(transit_days) AS avg_transit_days, avg(distance_km) AS avg_distance_km,
       sum(freight_amount)::DECIMAL(18,2) AS total_freight_amount, sum(freight_amount)::DOUBLE / sum(item_count) AS avg_freight_per_item,
       TIMESTAMP '2024-01-01 00:00:00' AS dws_loaded_at, '2024-01-01' AS dt
FROM ({LOGISTICS_DETAIL_SQL}) GROUP BY 1, 2"""

NEAREST_SELLERS_SQL = f"""
WITH {_PLACES},
regions AS (SELECT DISTINCT {_PADDED.format('customer_zip_code_prefix')} AS prefix FROM raw_customers),
sellers AS (SELECT DISTINCT seller_id, {_PADDED.format('seller_zip_code_prefix')} AS prefix FROM raw_sellers),
pairs AS (SELECT r.prefix, seller_id, {_KM.format('r', 's')} AS km FROM (SELECT * FROM regions JOIN places USING (prefix)) r,
                 (SELECT * FROM sellers JOIN places USING (prefix)) s)
SELECT prefix AS customer_zip_code_prefix, (row_number() OVER (PARTITION BY prefix ORDER BY km, seller_id))::INT AS distance_rank, seller_id,
       km AS distance_km, TIMESTAMP '2024-01-01 00:00:00' AS ads_loaded_at, '2024-01-01' AS dt FROM pairs QUALIFY distance_rank <= 5"""


def logistics_detail(f: dict[str, DataFrame], run_ts: datetime) -> DataFrame:
    """One row per order and seller: times, lateness and distance of what the seller sent."""
    places = locate_prefixes(f["geolocation"])
    at = lambda side: places.withColumnsRenamed({c: f"{side}_{c}" for c in places.columns})
    buyers = (f["customers"].dropDuplicates(["customer_id"])
              .select("customer_id", "customer_state", padded_prefix("customer_zip_code_prefix").alias("buyer_prefix"))
              .join(at("buyer"), "buyer_prefix", "left"))
    sellers = (f["sellers"].dropDuplicates(["seller_id"])
               .select("seller_id", "seller_state", padded_prefix("seller_zip_code_prefix").alias("from_prefix"))
               .join(at("from"), "from_prefix", "left"))
    approved, carried, delivered = "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"
    orders = order_lines(f["orders"]).select(
        "order_id", "customer_id", carried, elapsed_days(approved, carried).alias("handling_days"),
        elapsed_days(carried, delivered).alias("transit_days"), "is_delivered", "is_late_delivery").join(buyers, "customer_id", "left")
    shipments = (stg_order_items(f["order_items"].dropDuplicates(["order_id", "order_item_id"])).groupBy("order_id", "seller_id")
                 .agg(F.count(F.lit(1)).alias("item_count"), F.sum("freight_value").cast(MONEY).alias("freight_amount"),
                      F.max("shipping_limit_date").alias("latest")))
    table = shipments.join(orders, "order_id").join(sellers, "seller_id", "left")
    return with_audit(table.select(
        "order_id", "seller_id", "seller_state", "customer_state", "item_count", "freight_amount", "handling_days", "transit_days",
        flag(F.col(carried) > F.col("latest")).alias("is_shipped_late"), "is_delivered", "is_late_delivery",
        distance_km("buyer_lat", "buyer_lng", "from_lat", "from_lng").alias("distance_km")), "dwd_loaded_at", run_ts)


def delivery_performance(shipments: DataFrame, run_ts: datetime) -> DataFrame:
    """Volume, lateness, times, distance and freight of each lane from seller state to buyer state."""
    total = lambda c: F.sum(c).cast("bigint")
    lanes = shipments.groupBy(*(F.coalesce(c, F.lit("unknown")).alias(c) for c in ("seller_state", "customer_state"))).agg(
        F.count(F.lit(1)).alias("shipment_count"), total("is_delivered").alias("delivered_shipment_count"),
        total("is_late_delivery").alias("late_delivery_count"), total("is_shipped_late").alias("shipped_late_count"),
        F.try_divide(F.sum("is_late_delivery"), F.sum("is_delivered")).alias("late_delivery_rate"),
        F.avg("handling_days").alias("avg_handling_days"), F.avg("transit_days").alias("avg_transit_days"),
        F.avg("distance_km").alias("avg_distance_km"), F.sum("freight_amount").cast(MONEY).alias("total_freight_amount"),
        (F.sum("freight_amount").cast("double") / F.sum("item_count")).alias("avg_freight_per_item"))
    return with_audit(lanes, "dws_loaded_at", run_ts)


def nearest_sellers(f: dict[str, DataFrame], run_ts: datetime, count: int = 5) -> DataFrame:
    """The nearest sellers of every buyer region that can be located."""
    places = locate_prefixes(f["geolocation"]).checkpoint()
    regions = f["customers"].select(padded_prefix("customer_zip_code_prefix").alias("prefix")).distinct().join(places, "prefix")
    sellers = (f["sellers"].dropDuplicates(["seller_id"]).select("seller_id", padded_prefix("seller_zip_code_prefix").alias("prefix"))
               .join(places, "prefix").select(F.col("seller_id").alias("other"), "lat", "lng"))
    found = nearest(regions.withColumnRenamed("prefix", "place"), sellers, count)
    return with_audit(found.select(F.col("place").alias("customer_zip_code_prefix"), F.col("rank").alias("distance_rank"),
                                   F.col("other").alias("seller_id"), "distance_km"), "ads_loaded_at", run_ts)


def dwd_logistics_detail(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                         run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the logistics detail table."""
    return write_table(logistics_detail(read_feeds(spark, raw_dir, SHIPMENT_FEEDS), run_ts), out_dir or fresh_dir(spark, "logistics"),
                       "dwd", "dwd_logistics_detail", run_ts.strftime("%Y-%m-%d"))


def dws_delivery_performance_summary(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                                     run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the logistics detail, and from it the lane summary."""
    out = out_dir or fresh_dir(spark, "lanes")
    return write_table(delivery_performance(dwd_logistics_detail(spark, raw_dir, out, run_ts), run_ts), out,
                       "dws", "dws_delivery_performance_summary", run_ts.strftime("%Y-%m-%d"))


def ads_nearest_sellers(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                        run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the nearest sellers of every buyer region."""
    return write_table(nearest_sellers(read_feeds(spark, raw_dir, ["customers", "sellers", "geolocation"]), run_ts),
                       out_dir or fresh_dir(spark, "nearest"), "ads", "ads_nearest_sellers", run_ts.strftime("%Y-%m-%d"))
