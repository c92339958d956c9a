"""Analysis marts: buyer RFM scoring, category Pareto ranking, state summary.

The RFM table scores every buyer 1..5 on recency, frequency and monetary
value from exact global ranks (``orderlake.operators.ranking``), so the
scoring never funnels all buyers through one task.  The category and state
tables are aggregated to one row per category or state before any ordered
window runs, so those windows are bounded by the dimension, not the data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import (MONEY, category_label, elapsed_days, normalize_status,
                                 ratio, round_half_up, to_cents, with_audit)
from orderlake.operators.ranking import ntile_starts, quantile_starts, score_by_rank
from orderlake.operators.windows import pareto_share, rank_by_measure, share_of_total
from orderlake.schemas import INVALID_STATUSES
from orderlake.session import checkpoint_dir

RFM_COLUMNS = ["customer_unique_id", "recency", "frequency", "monetary", "r_score",
               "f_score", "m_score", "rfm_score", "rfm_cell", "segment"]


# Columns of the order detail that buyer scores and the state summary are made of.
MART_INPUTS = ["order_id", "customer_unique_id", "customer_state", "order_status", "order_purchase_timestamp",
               "total_payment_amount", "average_review_score", "delivery_days", "is_delivered", "is_late_delivery"]


def is_valid_status(status_col: str = "order_status"):
    """Normalised status not cancelled or unavailable ('' counts as valid)."""
    return ~F.col(status_col).isin(*INVALID_STATUSES)


def rfm_segment(r: str = "r_score", f: str = "f_score"):
    """Segment from recency and frequency scores (the monetary score is ignored)."""
    r, f = F.col(r), F.col(f)
    return (F.when(r >= 4, F.when(f <= 2, "Recent").when(f == 3, "Loyal").otherwise("Champions"))
            .when(r == 3, F.when(f <= 2, "Promising").otherwise("Loyal"))
            .when(r == 2, F.when(f <= 2, "Hibernating").otherwise("At Risk"))
            .otherwise(F.when(f <= 3, "Lost").otherwise("Cant Lose")))


def rfm_snapshot(detail: DataFrame):
    """Latest kept purchase time plus one day (a single value, or None)."""
    return rfm_orders(detail).agg(
        (F.max("order_purchase_timestamp") + F.expr("INTERVAL 1 DAY"))).first()[0]


def rfm_orders(detail: DataFrame) -> DataFrame:
    return detail.filter(is_valid_status() & F.col("customer_unique_id").isNotNull()
                         & F.col("order_purchase_timestamp").isNotNull())


def rfm_base(detail: DataFrame, snapshot=None) -> DataFrame:
    """Per buyer: recency, frequency, monetary.

    Kept orders are valid, with a buyer and a purchase time.  The snapshot
    is the latest kept purchase plus one day (computed once as a scalar
    when not given); recency is whole elapsed days from the buyer's last
    purchase to it.
    """
    snapshot = rfm_snapshot(detail) if snapshot is None else snapshot
    snap = F.lit(snapshot.strftime("%Y-%m-%d %H:%M:%S") if snapshot else None).cast("timestamp_ntz")
    per_buyer = rfm_orders(detail).groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count("order_id").alias("frequency"),
        F.sum("total_payment_amount").cast(MONEY).alias("monetary"))
    return per_buyer.select(
        "customer_unique_id", elapsed_days("last_purchase", snap).alias("recency"),
        "frequency", "monetary")


def customer_rfm(detail: DataFrame, scoring: str = "quantile", run_ts: datetime | None = None,
                 snapshot=None) -> DataFrame:
    """RFM scores and segment per buyer.

    ``scoring='quantile'`` cuts each rank at its quintiles; ``'equal'``
    uses five near-equal buckets (the SQL ``ntile`` variant).  Recency is
    ranked descending and the others ascending, ties by buyer id, so 5 is
    always best.  The buyer table is computed once and checkpointed, because
    three rankings and the result read it.
    """
    checkpoint_dir(detail.sparkSession)
    base = rfm_base(detail, snapshot).checkpoint(eager=False)  # written by the count below
    starts = (quantile_starts if scoring == "quantile" else ntile_starts)(base.count())
    measures = {"r_score": ("recency", "desc"), "f_score": ("frequency", "asc"), "m_score": ("monetary", "asc")}
    with ThreadPoolExecutor(max_workers=len(measures)) as pool:  # the rankings do not depend on each other
        scores = pool.map(lambda by: score_by_rank(base, [by, ("customer_unique_id", "asc")], starts), measures.values())
        scored = base.withColumns(dict(zip(measures, scores)))
    out = scored.select(
        "customer_unique_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).alias("rfm_score"),
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm_cell"),
        rfm_segment().alias("segment"))
    return with_audit(out, "ads_loaded_at", run_ts) if run_ts else out


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Size, mean measures and revenue share of each segment (at most eight rows)."""
    agg = rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("recency").alias("_rec"), F.sum("frequency").alias("_freq"),
        F.sum("monetary").alias("_mon"))
    total_n = F.sum("customer_count").over(Window.partitionBy())
    total_m = F.sum("_mon").over(Window.partitionBy())
    return agg.select(
        "segment", "customer_count",
        ratio(F.col("customer_count") * 100, total_n, 2).alias("customer_pct"),
        ratio("_rec", "customer_count", 1).alias("avg_recency"),
        ratio("_freq", "customer_count", 3).alias("avg_frequency"),
        ratio("_mon", "customer_count", 2).alias("avg_monetary"),
        round_half_up("_mon", 2).alias("total_monetary"),
        ratio(F.col("_mon") * 100, total_m, 2).alias("monetary_pct"))


def valid_order_items_by_category(orders: DataFrame, items: DataFrame, products: DataFrame,
                                  translation: DataFrame) -> DataFrame:
    """Distinct items of valid orders, labelled with their product category.

    Items of unknown orders are dropped by a semi join; unknown products
    and missing translations fall back to the raw name or 'unknown'.
    """
    # A semi join only tests existence, so the orders need no de-duplication:
    # only two of their columns are read and nothing wide is shuffled.
    valid_ids = (orders.select("order_id", normalize_status("order_status").alias("order_status"))
                 .filter(is_valid_status()).select("order_id"))
    # Copies are removed after it, where they already lie in one task.
    kept = items.join(valid_ids, "order_id", "left_semi").distinct()
    prods = products.select("product_id", "product_category_name").distinct()
    names = translation.select("product_category_name", "product_category_name_english").distinct()
    labelled = (kept.join(prods, "product_id", "left")
                .join(names, "product_category_name", "left"))
    return labelled.select(
        "order_id", "order_item_id", "product_id",
        category_label("product_category_name_english", "product_category_name").alias("category"),
        to_cents("price").alias("price"), to_cents("freight_value").alias("freight_value"))


def category_rank(labelled_items: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Categories ranked by item revenue with share and cumulative Pareto share."""
    agg = labelled_items.groupBy("category").agg(
        F.sum("price").cast(MONEY).alias("_rev"), F.sum("freight_value").cast(MONEY).alias("_fr"),
        F.count(F.lit(1)).alias("item_count"), F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("product_id").alias("product_count"))
    ranked = rank_by_measure(agg, "_rev", "category", "revenue_rank")
    out = ranked.select(
        "revenue_rank", "category", F.col("_rev").cast("double").alias("product_revenue"),
        share_of_total("_rev").alias("revenue_share_pct"),
        pareto_share("_rev", "revenue_rank").alias("cumulative_revenue_share_pct"),
        F.col("_fr").cast("double").alias("freight_revenue"),
        "item_count", "order_count", "product_count",
        ratio("_rev", "item_count", 2).alias("avg_item_price"))
    return with_audit(out, "ads_loaded_at", run_ts) if run_ts else out


def state_summary(detail: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Demand and delivery quality per buyer state for valid orders, ranked by GMV."""
    kept = detail.filter(is_valid_status() & F.col("customer_state").isNotNull())
    agg = kept.groupBy("customer_state").agg(
        F.sum("total_payment_amount").cast(MONEY).alias("_gmv"),
        F.count("order_id").alias("order_count"),
        F.count_distinct("customer_unique_id").alias("customer_count"),
        F.sum("is_delivered").alias("_delivered"), F.sum("is_late_delivery").alias("_late"),
        F.sum("delivery_days").alias("_days"), F.count("delivery_days").alias("_days_n"),
        F.sum(F.col("average_review_score").cast("decimal(24,6)")).alias("_score"),
        F.count("average_review_score").alias("_score_n"))
    ranked = rank_by_measure(agg, "_gmv", "customer_state", "gmv_rank")
    out = ranked.select(
        "gmv_rank", "customer_state", F.col("_gmv").cast("double").alias("gmv"),
        share_of_total("_gmv").alias("gmv_share_pct"), "order_count", "customer_count",
        ratio("_gmv", "order_count", 2).alias("aov"),
        ratio("_delivered", "order_count", 4).alias("delivery_rate"),
        ratio("_late", "_delivered", 4, on_zero=None).alias("late_delivery_rate"),
        ratio("_days", "_days_n", 2, on_zero=None).alias("avg_delivery_days"),
        ratio("_score", "_score_n", 2, on_zero=None).alias("avg_review_score"))
    return with_audit(out, "ads_loaded_at", run_ts) if run_ts else out
