"""Dashboard series, top-k lists and the one-document payload.

Inputs are the daily overview (one row per date) and the small analysis
marts, so ordering and collecting them into arrays stays within calendar
or dimension bounds.  Top-k lists are a limit on a sort, which Spark runs
as a bounded top-k per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import ratio, round_half_up

RATE_COLUMNS = ("daily_delivery_rate", "daily_late_delivery_rate", "daily_review_rate",
                "gmv_day_over_day_rate", "order_count_day_over_day_rate")


def daily_trend_series(overview: DataFrame) -> DataFrame:
    return overview.select("stat_date", "daily_gmv", "daily_order_count", "daily_aov",
                           "gmv_7d_moving_avg", "cumulative_gmv",
                           "daily_delivery_rate").orderBy("stat_date")


def chart_rate_series(overview: DataFrame) -> DataFrame:
    """Daily rates scaled to percent (NULL as 0), not rounded again."""
    return overview.select(
        "stat_date", *[(F.coalesce(F.col(c), F.lit(0.0)) * 100).alias(f"{c}_pct")
                       for c in RATE_COLUMNS]).orderBy("stat_date")


def kpi_totals(overview: DataFrame) -> DataFrame:
    return overview.agg(
        round_half_up(F.sum(F.col("daily_gmv").cast("decimal(24,6)")), 2).alias("total_gmv"),
        F.sum("daily_order_count").cast("bigint").alias("total_orders"))


def latest_day_kpis(overview: DataFrame) -> DataFrame:
    return overview.orderBy(F.col("stat_date").desc()).limit(1).select(
        "stat_date", F.col("daily_gmv").alias("latest_daily_gmv"),
        F.col("daily_order_count").alias("latest_daily_order_count"),
        F.col("daily_aov").alias("latest_daily_aov"),
        F.col("daily_delivery_rate").alias("latest_daily_delivery_rate"))


def monthly_summary(overview: DataFrame) -> DataFrame:
    """GMV, orders and AOV per month; AOV is NULL for a month without orders."""
    agg = overview.groupBy("stat_month").agg(
        F.sum(F.col("daily_gmv").cast("decimal(24,6)")).alias("_gmv"),
        F.sum("daily_order_count").cast("bigint").alias("monthly_orders"))
    return agg.select(
        "stat_month", round_half_up("_gmv", 2).alias("monthly_gmv"), "monthly_orders",
        ratio("_gmv", "monthly_orders", 4, on_zero=None).alias("monthly_aov")).orderBy("stat_month")


def top_categories_by_revenue(rank: DataFrame, n: int = 15) -> DataFrame:
    return (rank.filter(F.col("revenue_rank") <= n)
            .select("revenue_rank", "category", round_half_up("product_revenue", 2)
                    .alias("product_revenue")).orderBy("revenue_rank"))


def pareto_top_categories(rank: DataFrame, n: int = 20) -> DataFrame:
    return (rank.filter(F.col("revenue_rank") <= n)
            .select("revenue_rank", "category", "product_revenue",
                    "cumulative_revenue_share_pct").orderBy("revenue_rank"))


def top_states_by_gmv(states: DataFrame, n: int = 12) -> DataFrame:
    return (states.filter(F.col("gmv_rank") <= n).select(
        "gmv_rank", "customer_state", round_half_up("gmv", 2).alias("gmv"), "gmv_share_pct",
        round_half_up(F.coalesce(F.col("late_delivery_rate"), F.lit(0.0)).cast("decimal(24,6)") * 100, 2)
        .alias("late_delivery_pct"),
        "avg_delivery_days").orderBy("gmv_rank"))


def top_states_by_delivery_days(states: DataFrame, n: int = 12) -> DataFrame:
    """The top-GMV states re-sorted by mean delivery days, NULL last."""
    top = states.filter(F.col("gmv_rank") <= n)
    w = Window.orderBy(F.col("avg_delivery_days").asc_nulls_last(), F.col("gmv_rank").asc())
    return top.select(F.row_number().over(w).cast("int").alias("chart_order"), "customer_state",
                      "avg_delivery_days", "gmv_rank").orderBy("chart_order")


def _ordered_lists(df: DataFrame, order_cols: list[str], fields: dict[str, object]):
    """Collect several columns into position-aligned arrays in a given order."""
    entry = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                     *[F.col(v).alias(k) if isinstance(v, str) else v.alias(k)
                       for k, v in fields.items()])
    ordered = F.array_sort(F.collect_list(entry))
    return {k: F.transform(ordered, _field_getter(k)) for k in fields}


def _field_getter(name: str):
    return lambda e: e[name]


def dashboard_payload(kpi: DataFrame, overview: DataFrame, segments: DataFrame,
                      categories: DataFrame, states: DataFrame) -> DataFrame:
    """One row of five sections; a section is NULL when its source is empty."""
    kpi_s = kpi.select(F.when(F.col("start_date").isNotNull(), F.struct(
        F.concat_ws(" ~ ", "start_date", "end_date").alias("date_range"),
        "total_gmv", "total_order_count", "overall_aov",
        F.col("average_delivery_rate").alias("avg_delivery_rate"),
        F.col("average_late_delivery_rate").alias("avg_late_delivery_rate"),
        "average_review_score")).alias("kpi"))
    daily = _ordered_lists(overview, ["stat_date"], {
        "dates": "stat_date", "gmv": round_half_up("daily_gmv", 2),
        "gmv_7d": round_half_up("gmv_7d_moving_avg", 2)})
    daily_s = overview.agg(F.when(F.count(F.lit(1)) > 0, F.struct(
        *[v.alias(k) for k, v in daily.items()])).alias("daily"))
    seg = segments.withColumn("_neg", F.negative(F.col("total_monetary").cast("decimal(24,6)")))
    rfm = _ordered_lists(seg, ["_neg", "segment"], {
        "segments": "segment", "customer_count": "customer_count", "customer_pct": "customer_pct",
        "total_monetary": round_half_up("total_monetary", 2), "monetary_pct": "monetary_pct"})
    rfm_s = seg.agg(F.when(F.count(F.lit(1)) > 0, F.struct(
        *[v.alias(k) for k, v in rfm.items()])).alias("rfm"))
    top = categories.filter(F.col("revenue_rank") <= 15)
    par = categories.filter(F.col("revenue_rank") <= 20)
    top_l = _ordered_lists(top, ["revenue_rank"], {
        "top_names": "category", "top_revenue": round_half_up("product_revenue", 2)})
    par_l = _ordered_lists(par, ["revenue_rank"], {
        "pareto_names": "category", "pareto_revenue": round_half_up("product_revenue", 2),
        "pareto_cumulative": "cumulative_revenue_share_pct"})
    cat_counts = categories.agg(
        (F.count_if(F.col("cumulative_revenue_share_pct") <= 80) + 1).cast("int")
        .alias("categories_for_80pct"),
        F.count(F.lit(1)).cast("int").alias("total_categories"))
    cat_parts = _one_row(top.agg(*[v.alias(k) for k, v in top_l.items()]),
                         par.agg(*[v.alias(k) for k, v in par_l.items()]), cat_counts)
    cat_s = cat_parts.select(F.when(F.col("total_categories") > 0, F.struct(
        "top_names", "top_revenue", "pareto_names", "pareto_revenue",
        "pareto_cumulative", "categories_for_80pct", "total_categories")).alias("category"))
    geo_top = states.filter(F.col("gmv_rank") <= 12)
    geo = _ordered_lists(geo_top, ["gmv_rank"], {
        "states": "customer_state", "gmv": round_half_up("gmv", 2),
        "gmv_share_pct": "gmv_share_pct",
        "late_delivery_rate": round_half_up(F.coalesce(F.col("late_delivery_rate"), F.lit(0.0))
                                            .cast("decimal(24,6)") * 100, 2),
        "avg_delivery_days": "avg_delivery_days"})
    geo_s = geo_top.agg(F.when(F.count(F.lit(1)) > 0, F.struct(
        *[v.alias(k) for k, v in geo.items()])).alias("geo"))
    return _one_row(kpi_s, daily_s, rfm_s, cat_s, geo_s).select(
        "kpi", "daily", "rfm", "category", "geo")


def _one_row(*parts: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into a single row.

    The frames are stacked (missing columns as NULL) and folded by one
    aggregation that keeps each column's non-NULL value; no join is needed.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])
