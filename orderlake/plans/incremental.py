"""Keeping the order detail and daily summary current from deliveries, without reloading everything.

A delivery holds the orders that are new or have moved on, and items, payments
and reviews of any order, also of earlier ones.  Three kinds of tables are kept
in the output folder:

``ods/<feed>``                   delivered items, payments and reviews, by purchase month of their order
``dwd/dwd_order_detail``         one row per order, by purchase month
``dws/dws_daily_order_summary``  one row per purchase date, by purchase date

A merge reads the months of the delivered orders alone, and writes a month of
the detail or a date of the summary only if an order in it really changed.  So merging a delivery again changes
nothing, and a merge that was cut short is finished by running it again: the
detail, from which changes are told, is written last.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from orderlake.functions import month_key, parse_ts
from orderlake.operators.staging import ORDER_TIMES
from orderlake.plans.detail import ORDER_DETAIL_COLUMNS, daily_summary, order_detail
from orderlake.schemas import feed
from orderlake.session import checkpoint_dir
from orderlake.sources.feeds import path_exists

ORDER_ROWS = ("order_items", "order_payments", "order_reviews")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table, or an empty one before the first merge."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _among(column: str, values: set[str | None]) -> Column:
    """Whether the column has one of the values (NULL too if listed), in a form that prunes partitions."""
    found = F.col(column).isin(*(v for v in values if v is not None))
    return found | F.col(column).isNull() if None in values else found


def _values(df: DataFrame, column: str) -> set[str | None]:
    """Distinct values of a calendar-bounded column."""
    return {r[0] for r in df.select(column).distinct().collect()}


def _replace(table: DataFrame, path: str, column: str, left: set[str | None]) -> None:
    """Write the partitions of table in place of the stored ones.

    left: partitions that rows have moved away from; those with no rows any more become empty.
    """
    emptied = left - _values(table.filter(_among(column, left)), column) if left else set()
    (table.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    for value in emptied:
        table.filter("false").drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value or NO_VALUE}")


def _as_delivered(detail: DataFrame) -> DataFrame:
    """Order rows of the detail in the form of the order feed."""
    return detail.select("order_id", "customer_id", "order_status", *(F.col(c).cast("string").alias(c) for c in ORDER_TIMES))


def _empty_detail(spark: SparkSession) -> DataFrame:
    feeds = [spark.createDataFrame([], feed(name).schema) for name in ("orders", "customers", *ORDER_ROWS)]
    return order_detail(*feeds, run_ts=datetime(1970, 1, 1))


def stored_detail(spark: SparkSession, out_dir: str) -> DataFrame:
    """The order detail as the merges so far have left it."""
    return _read(spark, f"{out_dir}/dwd/dwd_order_detail", _empty_detail(spark).schema)


def stored_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily summary as the merges so far have left it; dws_loaded_at tells when a date last changed."""
    return _read(spark, f"{out_dir}/dws/dws_daily_order_summary",
                 daily_summary(_empty_detail(spark), datetime(1970, 1, 1)).schema)


def _file_rows(delivered: DataFrame, name: str, months: DataFrame, read: set[str | None], out_dir: str) -> DataFrame:
    """Add delivered rows of a feed to the stored ones; returns all rows of the orders in ``months``."""
    names, path = feed(name).schema.names, f"{out_dir}/ods/{feed(name).ods_name}"
    stored = (_read(delivered.sparkSession, path, StructType([*feed(name).schema]).add("purchase_month", StringType()))
              .filter(_among("purchase_month", read)).select(*names, F.struct("purchase_month").alias("stored")))
    # Rows whose order has come or moved since are filed again under its month.
    filed = F.col("stored").isNotNull() & F.col("stored.purchase_month").eqNullSafe(F.col("purchase_month"))
    # The months deal rows out by order, which also brings copies together.
    rows = (stored.unionByName(delivered.select(*names), allowMissingColumns=True).join(months, "order_id")
            .groupBy(*names, "purchase_month").agg(F.max(filed).alias("filed")).checkpoint())
    (rows.filter("NOT filed").drop("filed").hint("rebalance", "purchase_month")
     .write.mode("append").partitionBy("purchase_month").parquet(path))
    return rows.select(*names)


def merge_delivery(spark: SparkSession, delivery: dict[str, DataFrame], out_dir: str, run_ts: datetime) -> DataFrame:
    """Merge a delivery of the five order feeds into the stored tables.

    A delivered order takes the place of its earlier row; items, payments and
    reviews are added to the earlier ones, copies once.  Buyers that are not
    delivered again stay as they were.  Rows of an order that has not come yet
    wait for it.  Returns purchase_date, new_order_count and
    changed_order_count for every date with a change.
    """
    checkpoint_dir(spark)
    detail = stored_detail(spark, out_dir)
    orders = delivery["orders"].dropDuplicates(["order_id"])
    touched = orders.select("order_id")
    for name in ORDER_ROWS:
        touched = touched.unionByName(delivery[name].select("order_id"))
    touched = touched.distinct().checkpoint()
    earlier = detail.join(touched, "order_id", "left_semi").checkpoint()
    orders = orders.unionByName(_as_delivered(earlier.join(orders, "order_id", "left_anti")))

    month = month_key(parse_ts("order_purchase_timestamp")).alias("purchase_month")
    months = touched.join(orders.select("order_id", month), "order_id", "left").checkpoint()
    read = {None} | _values(months, "purchase_month") | _values(earlier, "purchase_month")
    rows = [_file_rows(delivery[name], name, months, read, out_dir) for name in ORDER_ROWS]

    buyers = delivery["customers"].unionByName(
        earlier.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
        .join(delivery["customers"], "customer_id", "left_anti"), allowMissingColumns=True)
    row = F.struct(*ORDER_DETAIL_COLUMNS)
    changes = (order_detail(orders, buyers, *rows, run_ts=run_ts, copies=False).withColumn("row", row)
               .join(earlier.select("order_id", row.alias("earlier")), "order_id", "left")
               .filter(~F.col("row").eqNullSafe(F.col("earlier"))).drop("row").checkpoint())

    moved = changes.filter("earlier IS NOT NULL AND NOT earlier.purchase_date <=> purchase_date").select("earlier.*")
    left = {column: _values(moved, column) for column in ("purchase_date", "purchase_month")}
    dates, changed_months = (left[column] | _values(changes, column) for column in left)
    if dates:
        merged = (detail.filter(_among("purchase_month", changed_months)).join(changes, "order_id", "left_anti")
                  .unionByName(changes.drop("earlier")))
        # The detail tells what has changed, so it is written last: a merge that was cut short starts again.
        _replace(daily_summary(merged.filter(_among("purchase_date", dates)), run_ts),
                 f"{out_dir}/dws/dws_daily_order_summary", "purchase_date", left["purchase_date"] - {None})
        _replace(merged, f"{out_dir}/dwd/dwd_order_detail", "purchase_month", left["purchase_month"])
    return changes.groupBy("purchase_date").agg(F.count_if(F.col("earlier").isNull()).alias("new_order_count"),
                                                F.count_if(F.col("earlier").isNotNull()).alias("changed_order_count"))
