"""What sells and how it is paid: products, categories bought together, payment methods."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import MONEY, category_label, month_key, parse_ts, ratio, with_audit
from orderlake.operators.ranking import number_rows
from orderlake.operators.rollups import review_lines, review_rollup
from orderlake.operators.staging import stg_order_payments
from orderlake.plans.analysis import valid_order_items_by_category
from orderlake.plans.jobs import CATEGORY_FEEDS, write_table
from orderlake.schemas import DEFAULT_RUN_TS
from orderlake.session import fresh_dir
from orderlake.sources.feeds import read_feeds

_TIME = r"CASE WHEN regexp_full_match({0}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_cast({0} AS TIMESTAMP) END"
_MONEY = "coalesce(CAST(CASE WHEN NOT isnan({0}) THEN {0} END AS DECIMAL(18,2)), 0)"
_ITEMS = rf"""
orders AS (SELECT DISTINCT order_id, {_TIME.format('order_purchase_timestamp')} AS bought FROM raw_orders
  WHERE lower(regexp_replace(coalesce(order_status, ''), '^[\s\p{{Z}}\x{{85}}]+|[\s\p{{Z}}\x{{85}}]+$', '', 'g')) NOT IN ('canceled', 'unavailable')),
categories AS (SELECT DISTINCT product_id, coalesce(product_category_name_english, product_category_name, 'unknown') AS category
               FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name)),
items AS (SELECT order_id, product_id, seller_id, price, bought, coalesce(category, 'unknown') AS category FROM (SELECT DISTINCT * FROM raw_order_items)
          JOIN orders USING (order_id) LEFT JOIN categories USING (product_id))"""
_STAMP = "TIMESTAMP '2024-01-01 00:00:00' AS {}_loaded_at, '2024-01-01' AS dt"

CATEGORY_AFFINITY_SQL = f"""
WITH {_ITEMS}, baskets AS (SELECT DISTINCT order_id, category FROM items), counts AS (SELECT category, count(*) AS n FROM baskets GROUP BY category),
total AS (SELECT count(DISTINCT order_id) AS n FROM items),
pairs AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS n FROM baskets a JOIN baskets b USING (order_id)
          WHERE a.category < b.category GROUP BY ALL)
SELECT category_a, category_b, p.n AS pair_order_count, a.n AS order_count_a, b.n AS order_count_b, p.n / a.n AS confidence_a_to_b,
       p.n / b.n AS confidence_b_to_a, p.n * total.n / (a.n * b.n) AS lift, {_STAMP.format('ads')}
FROM pairs p JOIN counts a ON a.category = category_a JOIN counts b ON b.category = category_b, total"""

PRODUCT_SALES_SQL = f"""
WITH {_ITEMS},
scores AS (SELECT order_id, floor(avg(review_score) * 100 + 0.5000001) / 100 AS score FROM (SELECT DISTINCT * FROM raw_order_reviews) GROUP BY order_id),
rated AS (SELECT product_id, floor(avg(score) * 10000 + 0.5000001) / 10000 AS average_review_score
          FROM (SELECT DISTINCT product_id, order_id FROM items) JOIN scores USING (order_id) GROUP BY product_id),
sold AS (SELECT product_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count, count(DISTINCT seller_id) AS seller_count,
                sum({_MONEY.format('price')}) AS revenue, min({_MONEY.format('price')}) FILTER (price IS NOT NULL) AS min_price,
                max({_MONEY.format('price')}) FILTER (price IS NOT NULL) AS max_price,
                strftime(min(bought), '%Y-%m-%d') AS first_sale_date, strftime(max(bought), '%Y-%m-%d') AS last_sale_date FROM items GROUP BY product_id),
every AS (SELECT product_id, coalesce(category, 'unknown') AS category, coalesce(revenue, 0)::DECIMAL(18,2) AS product_revenue, sold.* EXCLUDE (product_id)
          FROM sold FULL JOIN categories USING (product_id))
SELECT product_id, category, row_number() OVER (PARTITION BY category ORDER BY product_revenue DESC, product_id) AS category_rank,
       coalesce(item_count, 0) AS item_count, coalesce(order_count, 0) AS order_count, coalesce(seller_count, 0) AS seller_count, product_revenue,
       min_price, max_price, first_sale_date, last_sale_date, average_review_score, {_STAMP.format('dws')}
FROM every LEFT JOIN rated USING (product_id)"""

PAYMENT_TYPE_SQL = f"""
WITH bought AS (SELECT DISTINCT order_id, strftime({_TIME.format('order_purchase_timestamp')}, '%Y-%m') AS purchase_month FROM raw_orders)
SELECT purchase_month, coalesce(payment_type, 'unknown') AS payment_type, count(DISTINCT order_id) AS order_count, count(*) AS payment_count,
       sum({_MONEY.format('payment_value')})::DECIMAL(18,2) AS payment_amount,
       round(100 * sum({_MONEY.format('payment_value')})::DECIMAL(30,8)
             / nullif(sum(sum({_MONEY.format('payment_value')})) OVER (PARTITION BY purchase_month), 0), 2)::DOUBLE AS amount_share_pct,
       avg(payment_installments) AS avg_installments, {_STAMP.format('dws')}
FROM (SELECT DISTINCT * FROM raw_order_payments) JOIN bought USING (order_id) WHERE purchase_month IS NOT NULL GROUP BY 1, 2"""


def category_affinity(labelled_items: DataFrame, run_ts: datetime) -> DataFrame:
    """Pairs of categories in one order, with confidence and lift.

    Orders are reduced to their set of categories, and equal sets are counted before any pairs are
    made.  So an order with very many items, or a set that very many orders share, costs no more.
    """
    sets = (labelled_items.groupBy("order_id").agg(F.array_sort(F.collect_set("category")).alias("basket"))
            .groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    single = sets.select(F.explode("basket").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("n"))
    after = F.expr("filter(basket, other -> other > category_a)")
    pairs = (sets.select("basket", F.explode("basket").alias("category_a"), "n").select("category_a", F.explode(after).alias("category_b"), "n")
             .groupBy("category_a", "category_b").agg(F.sum("n").alias("pair_order_count")))
    of = lambda side: single.select(F.col("category").alias(f"category_{side}"), F.col("n").alias(f"order_count_{side}"))
    total = F.broadcast(sets.agg(F.sum("n").alias("orders")))  # one row
    both, a, b = F.col("pair_order_count"), F.col("order_count_a"), F.col("order_count_b")
    return with_audit(pairs.join(of("a"), "category_a").join(of("b"), "category_b").join(total).select(
        "category_a", "category_b", both, a, b, (both / a).alias("confidence_a_to_b"), (both / b).alias("confidence_b_to_a"),
        (both * F.col("orders") / (a.cast("double") * b)).alias("lift")), "ads_loaded_at", run_ts)


def product_sales(f: dict[str, DataFrame], run_ts: datetime) -> DataFrame:
    """Sales, price range, sellers and review scores of every product, ranked within its category."""
    items = f["order_items"].dropDuplicates(["order_id", "order_item_id"])
    kept = valid_order_items_by_category(f["orders"], items, f["products"], f["category_translation"])
    bought = f["orders"].select("order_id", F.to_date(parse_ts("order_purchase_timestamp")).alias("day")).dropDuplicates(["order_id"])
    price = F.when(F.col("raw_price").isNotNull(), F.col("price"))
    sold = (kept.join(items.select("order_id", "order_item_id", "seller_id", F.col("price").alias("raw_price")), ["order_id", "order_item_id"])
            .join(bought, "order_id").groupBy("product_id").agg(
                F.count(F.lit(1)).alias("item_count"), F.count_distinct("seller_id").alias("seller_count"),
                F.sum("price").cast(MONEY).alias("product_revenue"), F.min(price).alias("min_price"), F.max(price).alias("max_price"),
                F.date_format(F.min("day"), "yyyy-MM-dd").alias("first_sale_date"),
                F.date_format(F.max("day"), "yyyy-MM-dd").alias("last_sale_date")))
    scores = review_rollup(review_lines(f["order_reviews"])).select("order_id", F.col("average_review_score").cast("decimal(24,6)").alias("score"))
    rated = (kept.select("product_id", "order_id").distinct().join(scores, "order_id", "left").groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("order_count"), F.sum("score").alias("score"), F.count("score").alias("scored")))
    names = f["category_translation"].distinct()
    known = (f["products"].select("product_id", "product_category_name").distinct().join(names, "product_category_name", "left")
             .select("product_id", category_label("product_category_name_english", "product_category_name").alias("category")))
    zero = lambda c, kind="bigint": F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    table = known.join(sold.join(rated, "product_id"), "product_id", "full").select(
        "product_id", F.coalesce("category", F.lit("unknown")).alias("category"), zero("item_count"), zero("order_count"), zero("seller_count"),
        zero("product_revenue", MONEY), "min_price", "max_price", "first_sale_date", "last_sale_date",
        ratio("score", "scored", 4, on_zero=None).alias("average_review_score"))
    # Numbered across all categories at once, so that a large category is spread over tasks.
    placed = number_rows(table, [("category", "asc"), ("product_revenue", "desc"), ("product_id", "asc")], "at")
    first = placed.groupBy("category").agg(F.min("at").alias("first"))
    ranked = placed.join(F.broadcast(first), "category").withColumn("category_rank", F.col("at") - F.col("first") + 1)
    return with_audit(ranked.select("product_id", "category", "category_rank", *table.columns[2:]), "dws_loaded_at", run_ts)


def payment_types(orders: DataFrame, payments: DataFrame, run_ts: datetime) -> DataFrame:
    """Orders, amount, share and instalments of each payment method per purchase month."""
    months = (orders.select("order_id", month_key(parse_ts("order_purchase_timestamp")).alias("purchase_month"))
              .filter("purchase_month IS NOT NULL").distinct())
    paid = payments.dropDuplicates(["order_id", "payment_sequential"])
    typed = stg_order_payments(paid.withColumn("payment_type", F.coalesce("payment_type", F.lit("unknown"))))
    counted = typed.join(paid.select("order_id", "payment_sequential", F.col("payment_installments").alias("instalments")),
                         ["order_id", "payment_sequential"])
    # Summed per order first, so that counting orders needs no distinct.
    per_order = counted.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("paid"), F.sum("instalments").alias("instalments"),
        F.count("instalments").alias("with_instalments"))
    table = per_order.join(months, "order_id").groupBy("purchase_month", "payment_type").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("n").alias("payment_count"), F.sum("paid").cast(MONEY).alias("payment_amount"),
        F.try_divide(F.sum("instalments"), F.sum("with_instalments")).alias("avg_installments"))
    month = F.sum("payment_amount").over(Window.partitionBy("purchase_month"))  # a few rows per month
    return with_audit(table.select("purchase_month", "payment_type", "order_count", "payment_count", "payment_amount",
                                   ratio(F.col("payment_amount") * 100, month, 2, on_zero=None).alias("amount_share_pct"),
                                   "avg_installments"), "dws_loaded_at", run_ts)


def ads_category_affinity(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                          run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the categories that are bought together."""
    f = read_feeds(spark, raw_dir, CATEGORY_FEEDS)
    items = valid_order_items_by_category(f["orders"], f["order_items"], f["products"], f["category_translation"])
    return write_table(category_affinity(items, run_ts), out_dir or fresh_dir(spark, "affinity"),
                       "ads", "ads_category_affinity", run_ts.strftime("%Y-%m-%d"))


def dws_product_sales_summary(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                              run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the sales summary of every product."""
    return write_table(product_sales(read_feeds(spark, raw_dir), run_ts), out_dir or fresh_dir(spark, "products"),
                       "dws", "dws_product_sales_summary", run_ts.strftime("%Y-%m-%d"))


def dws_payment_type_summary(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                             run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the monthly payment methods."""
    f = read_feeds(spark, raw_dir, ["orders", "order_payments"])
    return write_table(payment_types(f["orders"], f["order_payments"], run_ts), out_dir or fresh_dir(spark, "payments"),
                       "dws", "dws_payment_type_summary", run_ts.strftime("%Y-%m-%d"))
