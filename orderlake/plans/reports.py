"""One-row run reports over the marts.

Each report is a single global aggregation: partial aggregates are built in
every task and only one row per task reaches the final step.  Latest-day
values come from ``max_by`` rather than a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import MONEY, ratio, round_half_up

_EXACT = "decimal(24,6)"


def _dec(c: str):
    """A published 2- or 4-place double back to an exact decimal for sums."""
    return F.col(c).cast(_EXACT)


def order_detail_report(detail: DataFrame) -> DataFrame:
    """Rows, distinct orders and buyers, money totals, delivery counts, mean score."""
    return detail.agg(
        F.lit("dwd_order_detail").alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("order_id").alias("unique_order_count"),
        F.count_distinct("customer_unique_id").alias("unique_customer_count"),
        F.sum("total_payment_amount").cast(MONEY).alias("total_payment_amount"),
        F.sum("total_product_amount").cast(MONEY).alias("total_product_amount"),
        F.sum("is_delivered").cast("bigint").alias("delivered_order_count"),
        F.sum("is_late_delivery").cast("bigint").alias("late_delivery_order_count"),
        ratio(F.sum(_dec("average_review_score")), F.count("average_review_score"), 2,
              on_zero=None).alias("average_review_score"))


def daily_summary_report(summary: DataFrame) -> DataFrame:
    """Days, date range, order totals and overall rates as ratios of sums."""
    agg = summary.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("purchase_date").alias("start_date"), F.max("purchase_date").alias("end_date"),
        F.sum("order_count").cast("bigint").alias("total_order_count"),
        F.sum("valid_order_count").cast("bigint").alias("total_valid_order_count"),
        F.sum("total_payment_amount").cast(MONEY).alias("total_payment_amount"),
        F.sum("delivered_order_count").alias("_delivered"),
        F.sum("late_delivery_order_count").alias("_late"))
    return agg.select(
        F.lit("dws_daily_order_summary").alias("table_name"), "row_count", "start_date",
        "end_date", "total_order_count", "total_valid_order_count", "total_payment_amount",
        ratio(F.coalesce("total_payment_amount", F.lit(0)), F.coalesce("total_order_count", F.lit(0)), 4)
        .alias("overall_aov"),
        ratio(F.coalesce("_delivered", F.lit(0)), F.coalesce("total_order_count", F.lit(0)), 4)
        .alias("overall_delivery_rate"),
        ratio(F.coalesce("_late", F.lit(0)), F.coalesce("_delivered", F.lit(0)), 4)
        .alias("overall_late_delivery_rate"))


def daily_overview_report(overview: DataFrame) -> DataFrame:
    """Days, date range, totals, daily means and the latest day's values."""
    agg = overview.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("stat_date").alias("start_date"), F.max("stat_date").alias("end_date"),
        F.sum("daily_order_count").cast("bigint").alias("total_order_count"),
        F.sum(_dec("daily_gmv")).alias("_gmv"),
        F.max_by("daily_gmv", "stat_date").alias("latest_daily_gmv"),
        F.max_by("daily_order_count", "stat_date").alias("latest_daily_order_count"))
    return agg.select(
        F.lit("ads_daily_business_overview").alias("table_name"), "row_count", "start_date",
        "end_date", "total_order_count", round_half_up("_gmv", 2).alias("total_gmv"),
        ratio("_gmv", "row_count", 4, on_zero=None).alias("average_daily_gmv"),
        ratio("total_order_count", "row_count", 4, on_zero=None).alias("average_daily_order_count"),
        ratio(F.coalesce("_gmv", F.lit(0)), F.coalesce("total_order_count", F.lit(0)), 4)
        .alias("overall_aov"),
        F.col("end_date").alias("latest_stat_date"), "latest_daily_gmv",
        F.col("latest_daily_order_count").cast("bigint").alias("latest_daily_order_count"))


def dashboard_kpi_summary(overview: DataFrame) -> DataFrame:
    """Dashboard KPIs: totals, latest cumulative values, daily means, unweighted
    mean rates (days without reviews count score 0) and the latest day."""
    agg = overview.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("stat_date").alias("start_date"), F.max("stat_date").alias("end_date"),
        F.sum(_dec("daily_gmv")).alias("_gmv"),
        F.sum("daily_order_count").cast("bigint").alias("total_order_count"),
        F.max_by("cumulative_gmv", "stat_date").alias("_cum_gmv"),
        F.max_by("cumulative_order_count", "stat_date").alias("total_cumulative_order_count_latest"),
        F.sum(_dec("daily_delivery_rate")).alias("_dr"),
        F.sum(_dec("daily_late_delivery_rate")).alias("_lr"),
        F.sum(_dec("daily_review_rate")).alias("_rr"),
        F.sum(_dec("daily_average_review_score")).alias("_rs"),
        F.max_by("daily_gmv", "stat_date").alias("_lg"),
        F.max_by("daily_order_count", "stat_date").alias("latest_daily_order_count"),
        F.max_by("daily_aov", "stat_date").alias("_la"))
    return agg.select(
        "start_date", "end_date", round_half_up("_gmv", 2).alias("total_gmv"),
        "total_order_count", round_half_up("_cum_gmv", 2).alias("total_cumulative_gmv_latest"),
        "total_cumulative_order_count_latest",
        ratio("_gmv", "_rows", 2, on_zero=None).alias("average_daily_gmv"),
        ratio("total_order_count", "_rows", 2, on_zero=None).alias("average_daily_order_count"),
        ratio(F.coalesce("_gmv", F.lit(0)), F.coalesce("total_order_count", F.lit(0)), 4)
        .alias("overall_aov"),
        ratio("_dr", "_rows", 4, on_zero=None).alias("average_delivery_rate"),
        ratio("_lr", "_rows", 4, on_zero=None).alias("average_late_delivery_rate"),
        ratio("_rr", "_rows", 4, on_zero=None).alias("average_review_rate"),
        ratio("_rs", "_rows", 4, on_zero=None).alias("average_review_score"),
        F.col("end_date").alias("latest_stat_date"),
        round_half_up("_lg", 2).alias("latest_daily_gmv"),
        F.col("latest_daily_order_count").cast("bigint").alias("latest_daily_order_count"),
        round_half_up("_la", 4).alias("latest_daily_aov"))


def rfm_report(rfm: DataFrame, snapshot) -> DataFrame:
    """Snapshot date, buyer counts, mean measures, segments and total spend."""
    agg = rfm.agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if(F.col("frequency") > 1).alias("repeat_customer_count"),
        F.sum("recency").alias("_rec"), F.sum("frequency").alias("_freq"),
        F.sum("monetary").alias("_mon"),
        F.count_distinct("segment").alias("segment_count"))
    snapshot_date = snapshot.strftime("%Y-%m-%d") if snapshot else None
    return agg.select(
        F.lit("ads_customer_rfm").alias("table_name"),
        F.lit(snapshot_date).cast("string").alias("snapshot_date"), "customer_count",
        "repeat_customer_count",
        ratio("_rec", "customer_count", 1, on_zero=None).alias("avg_recency_days"),
        ratio("_freq", "customer_count", 3, on_zero=None).alias("avg_frequency"),
        ratio("_mon", "customer_count", 2, on_zero=None).alias("avg_monetary"),
        "segment_count", round_half_up("_mon", 2).alias("total_monetary"))


def category_report(rank: DataFrame) -> DataFrame:
    """Categories, revenue, top category and the categories needed for 80%.

    The 80% count is rows at or below 80 plus one, so a row landing exactly
    on 80 makes it one too many; the count is kept that way on purpose.
    """
    agg = rank.agg(
        F.count(F.lit(1)).alias("category_count"),
        F.sum(_dec("product_revenue")).alias("_rev"),
        F.min_by("category", "revenue_rank").alias("top_category"),
        F.min_by("product_revenue", "revenue_rank").alias("top_category_revenue"),
        F.min_by("revenue_share_pct", "revenue_rank").alias("top_category_share_pct"),
        F.count_if(F.col("cumulative_revenue_share_pct") <= 80).alias("_under"))
    return agg.select(
        F.lit("ads_product_category_rank").alias("table_name"), "category_count",
        round_half_up("_rev", 2).alias("total_product_revenue"), "top_category",
        "top_category_revenue", "top_category_share_pct",
        (F.col("_under") + 1).cast("bigint").alias("categories_for_80pct_revenue"))


def state_report(summary: DataFrame) -> DataFrame:
    """States, GMV, top state and top-three share, unweighted mean delivery days."""
    agg = summary.agg(
        F.count(F.lit(1)).alias("state_count"),
        F.sum(_dec("gmv")).alias("_gmv"),
        F.min_by("customer_state", "gmv_rank").alias("top_state"),
        F.min_by("gmv_share_pct", "gmv_rank").alias("top_state_gmv_share_pct"),
        F.sum(F.when(F.col("gmv_rank") <= 3, _dec("gmv_share_pct"))).alias("_top3"),
        F.sum(_dec("avg_delivery_days")).alias("_days"), F.count("avg_delivery_days").alias("_n"))
    return agg.select(
        F.lit("ads_geo_state_summary").alias("table_name"), "state_count",
        round_half_up("_gmv", 2).alias("total_gmv"), "top_state", "top_state_gmv_share_pct",
        round_half_up("_top3", 2).alias("top3_states_gmv_share_pct"),
        ratio("_days", "_n", 2, on_zero=None).alias("national_avg_delivery_days"))
