"""Records as they were: versions of the sellers from dated landings, and the sales that each version made."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import MONEY, normalize_status, parse_ts, to_cents, with_audit
from orderlake.plans.analysis import is_valid_status
from orderlake.schemas import feed
from orderlake.sources.landing import landed_schema, read_partition, write_partition


def versions(landed: DataFrame, key: str) -> DataFrame:
    """Runs of successive landings (``dt``) that hold the same record of a key.

    Returns the record's columns with valid_from and valid_to: the dt of the first landing and of the one
    after the last, NULL if the record is still there.  A record that changes and changes back gives three
    versions, and so does one that goes missing for a while (two).  Of several records that one landing has
    for a key, the smallest counts.
    """
    columns = [c for c in landed.columns if c != "dt"]
    # One row per landing.
    order = Window.partitionBy().orderBy("dt")
    landings = landed.select("dt").distinct().select("dt", F.lead("dt").over(order).alias("next"), F.lag("dt").over(order).alias("before"))
    records = (landed.groupBy(key, "dt").agg(F.min(F.struct(*columns)).alias("record")).join(F.broadcast(landings), "dt"))
    own = Window.partitionBy(key).orderBy("dt")
    goes_on = F.lag("dt").over(own).eqNullSafe(F.col("before")) & F.lag("record").over(own).eqNullSafe(F.col("record"))
    begins = F.when(F.col("before").isNotNull() & goes_on, 0).otherwise(1)
    runs = records.withColumn("begins", begins).withColumn("run", F.sum("begins").over(own))
    return (runs.groupBy(key, "run").agg(F.min("dt").alias("valid_from"), F.max(F.struct("dt", "next", "record")).alias("last"))
            .select("last.record.*", "valid_from", F.col("last.next").alias("valid_to")))


def seller_history(landed: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every version of every seller with the valid items sold, and their price, while it was valid.

    Sales are summed per seller and day before they meet the versions, which begin and end at midnight.
    """
    bought = (orders.select("order_id", normalize_status("order_status").alias("order_status"),
                            F.to_date(parse_ts("order_purchase_timestamp")).alias("day"))
              .filter(is_valid_status() & F.col("day").isNotNull()).dropDuplicates(["order_id"]))
    daily = (items.dropDuplicates(["order_id", "order_item_id"]).select("order_id", "seller_id", to_cents("price").alias("price"))
             .join(bought, "order_id").groupBy("seller_id", F.date_format("day", "yyyy-MM-dd").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue")))
    found = versions(landed.select(*feed("sellers").schema.names, "dt"), "seller_id")
    valid = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    sold = (found.select("seller_id", "valid_from", "valid_to").join(daily, "seller_id").filter(valid)
            .groupBy("seller_id", "valid_from").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue")))
    return found.join(sold, ["seller_id", "valid_from"], "left").select(
        "seller_id", "valid_from", "valid_to", "seller_zip_code_prefix", "seller_city", "seller_state",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("item_count"), F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("product_revenue"))


def dwd_seller_history(spark: SparkSession, landings: dict[datetime, DataFrame], orders: DataFrame, items: DataFrame,
                       out_dir: str) -> DataFrame:
    """Land each day's sellers in one table and write the history of all of them."""
    path, schema = f"{out_dir}/ods/{feed('sellers').ods_name}", landed_schema(feed("sellers").schema)
    for day, sellers in landings.items():
        write_partition(with_audit(sellers, "loaded_at", day), path, day.strftime("%Y-%m-%d"))
    history = seller_history(read_partition(spark, path, schema), orders, items)
    history.write.mode("overwrite").parquet(f"{out_dir}/dwd/dwd_seller_history")
    return spark.read.schema(history.schema).parquet(f"{out_dir}/dwd/dwd_seller_history")
