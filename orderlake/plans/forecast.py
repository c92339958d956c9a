"""How likely new orders are to arrive late, learned from past deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import calendar_days, flag, with_audit
from orderlake.operators.staging import stg_order_items
from orderlake.plans.detail import order_lines
from orderlake.plans.jobs import write_table
from orderlake.schemas import DEFAULT_RUN_TS
from orderlake.session import fresh_dir
from orderlake.sources.feeds import read_feeds

FORECAST_FEEDS = ["orders", "customers", "order_items", "products", "sellers"]
CUTOFF = datetime(2023, 1, 1)

# The effect of the promised time may change its slope at these days.
PROMISE_STEPS = [5, 10, 15, 20, 30]
INPUTS = ["promised_days", *(f"beyond_{d}_days" for d in PROMISE_STEPS), "item_count", "log_weight", "crosses_states"]


def _at(time: datetime):
    return F.lit(time.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def known_at_purchase(f: dict[str, DataFrame]) -> DataFrame:
    """Every distinct order with what is known when it is placed, and with its outcome.

    The inputs are the promised time, the number of items, the heaviest product and whether
    anything comes from another state.  Unknown ones count as 0.
    """
    sent = (stg_order_items(f["order_items"].dropDuplicates(["order_id", "order_item_id"])).select("order_id", "product_id", "seller_id")
            .join(f["products"].select("product_id", "product_weight_g"), "product_id", "left")
            .join(f["sellers"].select("seller_id", "seller_state"), "seller_id", "left")
            .groupBy("order_id").agg(F.count(F.lit(1)).cast("double").alias("item_count"), F.max("product_weight_g").alias("weight"),
                                     F.min("seller_state").alias("from_state"), F.max("seller_state").alias("to_state")))
    buyers = f["customers"].dropDuplicates(["customer_id"]).select("customer_id", "customer_state")
    orders = order_lines(f["orders"]).join(buyers, "customer_id", "left").join(sent, "order_id", "left")
    hours = (F.hour("order_purchase_timestamp") + F.minute("order_purchase_timestamp") / 60) / 24
    promised = calendar_days("order_purchase_timestamp", "order_estimated_delivery_date") - hours
    elsewhere = (F.col("from_state") != F.col("customer_state")) | (F.col("to_state") != F.col("customer_state"))
    weight = F.when(F.col("weight").between(0, 1e9), F.log1p("weight"))
    return orders.withColumns({
        "promised_days": promised, "log_weight": weight, "crosses_states": flag(elsewhere).cast("double"),
        **{f"beyond_{d}_days": F.greatest(promised - d, F.lit(0.0)) for d in PROMISE_STEPS}}).select(
        "order_id", "purchase_date", "order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_customer_date",
        "is_late_delivery", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in INPUTS))


def learn_lateness(orders: DataFrame, cutoff: datetime, path: str | None = None) -> PipelineModel:
    """Store a logistic model of lateness, learned from what was known at the cutoff, and return it.

    It learns from orders that had been delivered by then and were due by then.  Leaving out those
    due later keeps the early ones among them from making deliveries look better than they are.
    Two made-up orders without any known input, one late and one punctual, make sure that both
    outcomes exist even where there is no history; then every order gets a half.
    """
    past = orders.filter((F.col("order_purchase_timestamp") < _at(cutoff)) & (F.col("order_delivered_customer_date") < _at(cutoff))
                         & (F.col("order_estimated_delivery_date") < _at(cutoff)))
    prior = orders.sparkSession.range(2).select(F.col("id").cast("double").alias("late"), *(F.lit(0.0).alias(c) for c in INPUTS))
    rows = past.select(F.col("is_late_delivery").cast("double").alias("late"), *INPUTS).unionByName(prior)
    model = LogisticRegression(featuresCol="inputs", labelCol="late", regParam=1e-4, maxIter=50)
    path = path or fresh_dir(orders.sparkSession, "late_delivery_model")
    Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="inputs"), model]).fit(rows).write().overwrite().save(path)
    # A model fresh from training holds on to its session, which cannot be sent to tasks once a
    # query in it has been observed; the stored model holds only what was learned.
    return PipelineModel.load(path)


def forecast_lateness(orders: DataFrame, model: PipelineModel, cutoff: datetime, run_ts: datetime) -> DataFrame:
    """The chance to arrive late of every order placed at or after the cutoff.

    An order without an estimated delivery time has nothing to be late for: its chance is 0.
    """
    new = model.transform(orders.filter(F.col("order_purchase_timestamp") >= _at(cutoff)))
    chance = F.when(F.col("order_estimated_delivery_date").isNull(), 0.0).otherwise(vector_to_array("probability")[1])
    return with_audit(new.select("order_id", "purchase_date", chance.alias("late_probability")), "ads_loaded_at", run_ts)


def ads_late_delivery_forecast(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                               run_ts: datetime = DEFAULT_RUN_TS, cutoff: datetime = CUTOFF) -> DataFrame:
    """Learn and store the model of late deliveries, and build and write the forecast."""
    out = out_dir or fresh_dir(spark, "forecast")
    orders = known_at_purchase(read_feeds(spark, raw_dir, FORECAST_FEEDS))
    model = learn_lateness(orders, cutoff, f"{out}/models/late_delivery")
    return write_table(forecast_lateness(orders, model, cutoff, run_ts), out, "ads", "ads_late_delivery_forecast", run_ts.strftime("%Y-%m-%d"))
