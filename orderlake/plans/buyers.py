"""The buyer base: purchase histories, daily activity and the time to a second order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import MONEY, elapsed_days, ratio, with_audit
from orderlake.plans.analysis import rfm_orders, valid_order_items_by_category
from orderlake.plans.jobs import core_detail, write_table
from orderlake.schemas import DEFAULT_RUN_TS
from orderlake.session import fresh_dir
from orderlake.sources.feeds import read_feeds

ACTIVE_DAYS = 28

_KEPT = r"""
kept AS (SELECT order_id, customer_unique_id AS buyer, bought FROM (
  SELECT DISTINCT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                                              THEN try_cast(order_purchase_timestamp AS TIMESTAMP) END AS bought FROM raw_orders
  WHERE lower(regexp_replace(coalesce(order_status, ''), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) NOT IN ('canceled', 'unavailable'))
  JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers) USING (customer_id) WHERE bought IS NOT NULL)"""
_STAMP = "TIMESTAMP '2024-01-01 00:00:00' AS {}_loaded_at, '2024-01-01' AS dt"

PURCHASE_SUMMARY_SQL = rf"""
WITH {_KEPT},
items AS (SELECT DISTINCT order_id, order_item_id, product_id, coalesce(CAST(CASE WHEN NOT isnan(price) THEN price END AS DECIMAL(18,2)), 0) AS price
          FROM raw_order_items),
categories AS (SELECT DISTINCT product_id, coalesce(product_category_name_english, product_category_name) AS category
               FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name)),
liked AS (SELECT buyer, coalesce(category, 'unknown') AS main_category FROM kept JOIN items USING (order_id) LEFT JOIN categories USING (product_id)
          GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY buyer ORDER BY sum(price) DESC, coalesce(category, 'unknown')) = 1),
counts AS (SELECT order_id, count(*) AS n FROM items GROUP BY order_id),
paid AS (SELECT order_id, sum(coalesce(CAST(CASE WHEN NOT isnan(payment_value) THEN payment_value END AS DECIMAL(18,2)), 0)) AS paid
         FROM (SELECT DISTINCT * FROM raw_order_payments) GROUP BY order_id),
scores AS (SELECT order_id, floor(avg(review_score) * 100 + 0.5000001) / 100 AS score FROM (SELECT DISTINCT * FROM raw_order_reviews) GROUP BY order_id),
late AS (SELECT DISTINCT order_id, epoch(try_cast(order_delivered_customer_date AS TIMESTAMP) - try_cast(order_estimated_delivery_date AS TIMESTAMP)) >= 86400 AS late
         FROM raw_orders WHERE regexp_full_match(order_delivered_customer_date, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
           AND regexp_full_match(order_estimated_delivery_date, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d'))
SELECT buyer AS customer_unique_id, strftime(min(bought), '%Y-%m-%d') AS first_purchase_date, strftime(max(bought), '%Y-%m-%d') AS last_purchase_date,
       count(*) AS order_count, sum(coalesce(n, 0)) AS item_count, sum(coalesce(paid, 0))::DECIMAL(18,2) AS total_payment_amount,
       round(sum(coalesce(paid, 0))::DECIMAL(38,10) / count(*), 4)::DOUBLE AS aov,
       CASE WHEN count(*) > 1 THEN epoch(max(bought) - min(bought)) / 86400 / (count(*) - 1) END AS avg_days_between_orders,
       any_value(main_category) AS main_category, count(*) FILTER (late) AS late_delivery_count,
       floor(avg(score) * 10000 + 0.5000001) / 10000 AS average_review_score, {_STAMP.format('dws')}
FROM kept LEFT JOIN counts USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN scores USING (order_id) LEFT JOIN late USING (order_id)
LEFT JOIN liked USING (buyer) GROUP BY buyer"""

ACTIVE_TREND_SQL = f"""
WITH {_KEPT},
seen AS (SELECT DISTINCT buyer, bought::DATE AS day FROM kept), firsts AS (SELECT buyer, min(day) AS day FROM seen GROUP BY buyer),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM seen)
SELECT strftime(day, '%Y-%m-%d') AS stat_date, (SELECT count(*) FROM seen s WHERE s.day = d.day) AS active_customer_count,
       (SELECT count(DISTINCT buyer) FROM seen s WHERE s.day BETWEEN d.day - 27 AND d.day) AS active_28d_customer_count,
       (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS new_customer_count,
       (SELECT count(*) FROM firsts f WHERE f.day <= d.day) AS cumulative_customer_count, {_STAMP.format('ads')} FROM days d"""

REPURCHASE_CURVE_SQL = f"""
WITH {_KEPT},
orders AS (SELECT *, row_number() OVER (PARTITION BY buyer ORDER BY bought, order_id) AS nth FROM kept),
waits AS (SELECT floor(epoch(coalesce(max(bought) FILTER (nth = 2), (SELECT max(bought) FROM kept)) - min(bought)) / 86400)::INT AS day, count(*) > 1 AS returned
          FROM orders WHERE nth <= 2 GROUP BY buyer),
days AS (SELECT day, count(*) AS n FROM waits WHERE returned GROUP BY day),
risk AS (SELECT day, n, (SELECT count(*) FROM waits w WHERE w.day >= d.day) AS at_risk FROM days d)
SELECT day AS day_number, at_risk AS at_risk_count, n AS returned_count,
       1 - (SELECT product(1 - e.n / e.at_risk) FROM risk e WHERE e.day <= r.day) AS returned_share, {_STAMP.format('ads')} FROM risk r"""


def _elapsed_seconds(start: str, end: str) -> Column:
    """Seconds between two zone-less times."""
    seconds = lambda c: F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long") * 86400 + seconds(end) - seconds(start)


def purchase_summary(detail: DataFrame, labelled_items: DataFrame, run_ts: datetime) -> DataFrame:
    """Each buyer's orders, spend, rhythm, favourite category and service received."""
    kept = rfm_orders(detail)
    orders = kept.groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("first"), F.max("order_purchase_timestamp").alias("last"),
        F.count(F.lit(1)).alias("order_count"), F.sum("order_item_count").alias("item_count"),
        F.sum("total_payment_amount").cast(MONEY).alias("total_payment_amount"),
        F.sum("is_late_delivery").cast("bigint").alias("late_delivery_count"),
        F.sum(F.col("average_review_score").cast("decimal(24,6)")).alias("score"), F.count("average_review_score").alias("scored"))
    spent = (labelled_items.join(kept.select("order_id", "customer_unique_id"), "order_id")
             .groupBy("customer_unique_id", "category").agg(F.sum("price").alias("spent")))
    liked = spent.groupBy("customer_unique_id").agg(F.min(F.struct(-F.col("spent"), "category")).alias("liked"))
    day = lambda c: F.date_format(c, "yyyy-MM-dd")
    return with_audit(orders.join(liked, "customer_unique_id", "left").select(
        "customer_unique_id", day("first").alias("first_purchase_date"), day("last").alias("last_purchase_date"), "order_count",
        "item_count", "total_payment_amount", ratio("total_payment_amount", "order_count", 4).alias("aov"),
        F.try_divide(_elapsed_seconds("first", "last") / 86400, F.col("order_count") - 1).alias("avg_days_between_orders"),
        F.col("liked.category").alias("main_category"), "late_delivery_count",
        ratio("score", "scored", 4, on_zero=None).alias("average_review_score")), "dws_loaded_at", run_ts)


def active_trend(detail: DataFrame, run_ts: datetime) -> DataFrame:
    """New, active and all buyers so far on every calendar day, each person counted once.

    A purchase keeps a buyer active for ACTIVE_DAYS days, or until the next purchase does.  So each
    is a step up on its day and a step down when it lapses, and sums of steps give exact counts
    without comparing days or keeping buyers per window.
    """
    days = rfm_orders(detail).select("customer_unique_id", F.to_date("order_purchase_timestamp").alias("day")).distinct()
    own = Window.partitionBy("customer_unique_id").orderBy("day")
    lapse = F.least(F.date_add("day", ACTIVE_DAYS), F.coalesce(F.lead("day").over(own), F.date_add("day", ACTIVE_DAYS)))
    visits = days.select("day", F.lag("day").over(own).isNull().cast("long").alias("new"), lapse.alias("lapse"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    steps = (visits.select(F.inline(F.array(
        F.struct("day", one.alias("active"), "new", one.alias("step")),
        F.struct(F.col("lapse").alias("day"), none.alias("active"), none.alias("new"), (-one).alias("step")))))
        .groupBy("day").agg(*(F.sum(c).alias(c) for c in ("active", "new", "step"))))
    calendar = (days.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
                .select(F.explode(F.sequence("first", "last")).alias("day")))
    so_far = Window.partitionBy().orderBy("day")  # one row per calendar day
    table = calendar.join(steps, "day", "left").fillna(0, ["active", "new", "step"])
    return with_audit(table.select(
        F.date_format("day", "yyyy-MM-dd").alias("stat_date"), F.col("active").alias("active_customer_count"),
        F.sum("step").over(so_far).alias("active_28d_customer_count"), F.col("new").alias("new_customer_count"),
        F.sum("new").over(so_far).alias("cumulative_customer_count")), "ads_loaded_at", run_ts)


def repurchase_curve(detail: DataFrame, run_ts: datetime) -> DataFrame:
    """Share of buyers who came back within so many days of their first order.

    Buyers with one order so far count as still waiting, for as long as they have been watched
    (the Kaplan-Meier estimate), so recent buyers do not pull the share down.
    """
    at = F.col("order_purchase_timestamp")
    kept = rfm_orders(detail)
    nth = F.row_number().over(Window.partitionBy("customer_unique_id").orderBy(at, "order_id"))
    pairs = (kept.select("customer_unique_id", "order_id", at).withColumn("nth", nth).filter("nth <= 2")
             .groupBy("customer_unique_id").agg(F.min(at).alias("first"), F.max(F.when(F.col("nth") == 2, at)).alias("second")))
    end = kept.agg(F.max(at).alias("end"))
    waits = (pairs.join(F.broadcast(end)).withColumn("day", elapsed_days("first", F.coalesce("second", "end")))
             .groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.count("second").alias("returned")))
    # One row per day from here on.
    later = Window.partitionBy().orderBy(F.desc("day"))
    earlier = Window.partitionBy().orderBy("day")
    risk = waits.withColumn("at_risk", F.sum("n").over(later)).filter("returned > 0")
    stay = F.product(1 - F.col("returned") / F.col("at_risk")).over(earlier)
    return with_audit(risk.select(F.col("day").alias("day_number"), F.col("at_risk").alias("at_risk_count"),
                                  F.col("returned").alias("returned_count"), (1 - stay).alias("returned_share")), "ads_loaded_at", run_ts)


def dws_customer_purchase_summary(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                                  run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the purchase history of every buyer."""
    f = read_feeds(spark, raw_dir)
    items = valid_order_items_by_category(f["orders"], f["order_items"], f["products"], f["category_translation"])
    return write_table(purchase_summary(core_detail(spark, raw_dir, feeds=f), items, run_ts), out_dir or fresh_dir(spark, "purchases"),
                       "dws", "dws_customer_purchase_summary", run_ts.strftime("%Y-%m-%d"))


def ads_active_customer_trend(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                              run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the daily buyer counts."""
    return write_table(active_trend(core_detail(spark, raw_dir), run_ts), out_dir or fresh_dir(spark, "active"),
                       "ads", "ads_active_customer_trend", run_ts.strftime("%Y-%m-%d"))


def ads_repurchase_curve(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                         run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the repurchase curve."""
    return write_table(repurchase_curve(core_detail(spark, raw_dir), run_ts), out_dir or fresh_dir(spark, "repurchase"),
                       "ads", "ads_repurchase_curve", run_ts.strftime("%Y-%m-%d"))
