"""Landing order feeds as their files arrive, with daily counts that stay right whatever comes first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import MONEY, date_key, parse_ts, to_cents
from orderlake.plans.jobs import write_report
from orderlake.schemas import feed
from orderlake.session import fresh_dir

STREAMED_FEEDS = ("orders", "order_payments")


def land_new_files(spark: SparkSession, source: str, name: str, out_dir: str, files_per_batch: int = 1000) -> None:
    """Land the rows of a feed's files that have not been landed yet, and stop.

    source: a folder that files are added to, or a pattern for several.  The checkpoint beside the table
    remembers which files were read, and the table's own log which batches were finished.  So a run after
    a failure goes on where the last one stopped, and no row is lost or landed twice.
    """
    f = feed(name)
    stream = spark.readStream.schema(f.schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    (stream.writeStream.format("parquet").option("path", f"{out_dir}/ods/{f.ods_name}")
     .option("checkpointLocation", f"{out_dir}/progress/{f.ods_name}").trigger(availableNow=True).start().awaitTermination())


def landed_rows(spark: SparkSession, name: str, out_dir: str) -> DataFrame:
    """What has been landed of a feed so far."""
    return spark.read.schema(feed(name).schema).parquet(f"{out_dir}/ods/{feed(name).ods_name}")


def daily_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order rows, orders, payments and their amount per purchase date.

    It depends only on which rows have been landed, not on when, and it counts copies once.
    """
    known = (orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.min(date_key(parse_ts("order_purchase_timestamp"))).alias("purchase_date"))
             .filter("purchase_date IS NOT NULL"))
    paid = (payments.select("order_id", "payment_sequential", to_cents("payment_value").alias("paid")).distinct()
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("paid").alias("paid")))
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    return known.join(paid, "order_id", "left").groupBy("purchase_date").agg(
        F.sum("n").alias("order_row_count"), F.count(F.lit(1)).alias("order_count"), total("payments", "bigint").alias("payment_count"),
        total("paid", MONEY).alias("gmv"))


def streaming_order_refresh(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land what is new of orders and payments, and bring the daily counts up to date.

    Any file or folder in raw_dir whose name begins with the feed's name is taken as a delivery of it.
    """
    out = out_dir or fresh_dir(spark, "arrivals")
    for name in STREAMED_FEEDS:
        land_new_files(spark, f"{raw_dir.rstrip('/')}/{feed(name).raw_name}*", name, out)
    return write_report(daily_orders(*(landed_rows(spark, name, out) for name in STREAMED_FEEDS)), out, "daily_orders")


DAILY_ORDERS_SQL = r"""
WITH orders AS (SELECT order_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                                      THEN strftime(try_cast(order_purchase_timestamp AS TIMESTAMP), '%Y-%m-%d') END AS purchase_date FROM raw_orders),
payments AS (SELECT order_id, count(*) AS n, sum(coalesce(CAST(CASE WHEN NOT isnan(payment_value) THEN payment_value END AS DECIMAL(18,2)), 0)) AS paid
             FROM (SELECT DISTINCT * FROM raw_order_payments) GROUP BY order_id),
days AS (SELECT purchase_date, sum(n)::BIGINT AS payment_count, sum(paid) AS gmv FROM (SELECT DISTINCT * FROM orders) JOIN payments USING (order_id) GROUP BY 1)
SELECT purchase_date, count(*) AS order_row_count, count(DISTINCT order_id) AS order_count, coalesce(any_value(payment_count), 0) AS payment_count,
       coalesce(any_value(gmv), 0)::DECIMAL(18,2) AS gmv FROM orders LEFT JOIN days USING (purchase_date) WHERE purchase_date IS NOT NULL GROUP BY purchase_date"""
