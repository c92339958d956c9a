"""Jobs that follow the business over time: buyer cohorts, and the daily volume of each feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import MONEY, parse_ts, ratio, with_audit
from orderlake.plans.analysis import rfm_orders
from orderlake.plans.jobs import core_detail, write_report, write_table
from orderlake.schemas import DEFAULT_RUN_TS
from orderlake.session import fresh_dir
from orderlake.sources.feeds import read_feeds

# Days that a day's volume is compared with.
HISTORY_DAYS = 28
VOLUME_FEEDS = ["orders", "order_items", "order_payments", "order_reviews"]

COHORT_RETENTION_SQL = """
WITH bought AS (SELECT DISTINCT order_id, customer_id, try_cast(order_purchase_timestamp AS TIMESTAMP) AS bought_at FROM raw_orders
                WHERE regexp_full_match(order_purchase_timestamp, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
                  AND lower(trim(coalesce(order_status, ''))) NOT IN ('canceled', 'unavailable')),
paid AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM (SELECT DISTINCT * FROM raw_order_payments) GROUP BY order_id),
kept AS (SELECT customer_unique_id AS buyer, year(bought_at) * 12 + month(bought_at) - 1 AS month, coalesce(paid, 0) AS paid
         FROM bought JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers) USING (customer_id)
         LEFT JOIN paid USING (order_id) WHERE bought_at IS NOT NULL),
placed AS (SELECT *, min(month) OVER (PARTITION BY buyer) AS cohort FROM kept),
sizes AS (SELECT cohort, count(DISTINCT buyer) AS cohort_size FROM placed GROUP BY cohort),
grid AS (SELECT cohort, cohort_size, unnest(range(0, (SELECT max(month) FROM kept) - cohort + 1)) AS number FROM sizes),
months AS (SELECT cohort, month - cohort AS number, count(DISTINCT buyer) AS active, count(*) AS orders, sum(paid) AS revenue
           FROM placed GROUP BY ALL)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_month, number::INT AS month_number, cohort_size,
       coalesce(active, 0) AS active_customer_count, floor(coalesce(active, 0) * 10000.0 / cohort_size + 0.5) / 10000 AS retention_rate,
       coalesce(orders, 0) AS order_count, coalesce(revenue, 0)::DECIMAL(18,2) AS revenue,
       sum(coalesce(revenue, 0)) OVER w AS cumulative_revenue,
       floor(sum(coalesce(revenue, 0)) OVER w * 10000.0 / cohort_size + 0.5) / 10000 AS lifetime_value,
       TIMESTAMP '2024-01-01 00:00:00' AS ads_loaded_at, '2024-01-01' AS dt
FROM grid LEFT JOIN months USING (cohort, number) WINDOW w AS (PARTITION BY cohort ORDER BY number)"""

SOURCE_VOLUME_SQL = """
WITH days AS (SELECT DISTINCT order_id, CAST(try_cast(order_purchase_timestamp AS TIMESTAMP) AS DATE) AS day FROM raw_orders
              WHERE regexp_full_match(order_purchase_timestamp, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')),
delivered AS (""" + " UNION ALL ".join(f"SELECT 'raw_{name}' AS table_name, order_id FROM raw_{name}" for name in VOLUME_FEEDS) + """),
grid AS (SELECT table_name, CAST(unnest(generate_series((SELECT min(day) FROM days), (SELECT max(day) FROM days), INTERVAL 1 DAY)) AS DATE) AS day
         FROM (SELECT DISTINCT table_name FROM delivered)),
counts AS (SELECT table_name, day, count(*) AS n FROM delivered JOIN days USING (order_id) GROUP BY ALL),
rows AS (SELECT table_name, day, coalesce(n, 0) AS n, row_number() OVER w AS place,
                avg(coalesce(n, 0)) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean
         FROM grid LEFT JOIN counts USING (table_name, day) WINDOW w AS (PARTITION BY table_name ORDER BY day))
SELECT table_name, strftime(day, '%Y-%m-%d') AS stat_date, n AS row_count, CASE WHEN place > 28 THEN mean END AS expected_count,
       CASE WHEN place > 28 AND (n * 2 < mean OR n > mean * 2) THEN 'WARN' ELSE 'PASS' END AS status FROM rows"""


def cohort_retention(detail: DataFrame, run_ts: datetime) -> DataFrame:
    """Buyers, orders and revenue of each monthly cohort in every later month, quiet months included.

    Purchases are summed up per buyer and month before a buyer's first month is
    looked for, so a very busy buyer is a few rows.
    """
    at = F.col("order_purchase_timestamp")
    months = (rfm_orders(detail).withColumn("month", F.year(at) * 12 + F.month(at) - 1)
              .groupBy("customer_unique_id", "month")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_payment_amount").alias("paid")))
    placed = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_unique_id")))
    active = placed.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("orders").alias("orders"), F.sum("paid").alias("paid"))
    # From here on there is one row per pair of months.
    sizes = (active.withColumn("last", F.max("month").over(Window.partitionBy())).filter("month = cohort")
             .select("cohort", F.col("active").alias("cohort_size"), F.explode(F.sequence("cohort", "last")).alias("month")))
    grid = sizes.join(active, ["cohort", "month"], "left").fillna(0, ["active", "orders"])
    so_far = Window.partitionBy("cohort").orderBy("month")
    revenue = F.coalesce("paid", F.lit(0)).cast(MONEY)
    table = grid.withColumns({"revenue": revenue, "cumulative_revenue": F.sum(revenue).over(so_far).cast(MONEY)}).select(
        F.format_string("%04d-%02d", F.expr("cohort div 12"), F.expr("cohort % 12 + 1")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("month_number"), "cohort_size",
        F.col("active").alias("active_customer_count"), ratio("active", "cohort_size", 4).alias("retention_rate"),
        F.col("orders").alias("order_count"), "revenue", "cumulative_revenue",
        ratio("cumulative_revenue", "cohort_size", 4).alias("lifetime_value"))
    return with_audit(table, "ads_loaded_at", run_ts)


def source_volumes(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed and purchase day next to the mean of the days before; far-off days are marked.

    Every calendar day counts for every feed, so a feed that stops shows zeros.
    """
    days = (feeds["orders"].select("order_id", F.to_date(parse_ts("order_purchase_timestamp")).alias("day"))
            .filter("day IS NOT NULL").dropDuplicates(["order_id"]))
    counts = None
    for name in VOLUME_FEEDS:
        count = (feeds[name].groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).join(days, "order_id")
                 .groupBy("day").agg(F.sum("n").alias("row_count")).withColumn("table_name", F.lit(f"raw_{name}")))
        counts = count if counts is None else counts.union(count)
    calendar = (days.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
                .select(F.explode(F.sequence("first", "last")).alias("day"))
                .select("day", F.explode(F.array(*(F.lit(f"raw_{name}") for name in VOLUME_FEEDS))).alias("table_name")))
    by_day = Window.partitionBy("table_name").orderBy("day")
    mean = F.avg("row_count").over(by_day.rowsBetween(-HISTORY_DAYS, -1))
    rows = calendar.join(counts, ["day", "table_name"], "left").fillna(0, ["row_count"]).withColumn(
        "expected_count", F.when(F.row_number().over(by_day) > HISTORY_DAYS, mean))
    odd = (F.col("row_count") * 2 < F.col("expected_count")) | (F.col("row_count") > F.col("expected_count") * 2)
    return rows.select("table_name", F.date_format("day", "yyyy-MM-dd").alias("stat_date"), "row_count", "expected_count",
                       F.when(odd, "WARN").otherwise("PASS").alias("status"))


def ads_customer_cohort_retention(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                                  run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the cohort retention table."""
    return write_table(cohort_retention(core_detail(spark, raw_dir), run_ts), out_dir or fresh_dir(spark, "cohorts"),
                       "ads", "ads_customer_cohort_retention", run_ts.strftime("%Y-%m-%d"))


def source_volume_checks(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the daily volume of the order feeds and write the result."""
    return write_report(source_volumes(read_feeds(spark, raw_dir, VOLUME_FEEDS)), out_dir or fresh_dir(spark, "volumes"),
                        "source_volume_checks")
