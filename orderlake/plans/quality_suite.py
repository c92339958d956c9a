"""The standard quality suite (96 checks) and the declarative schema tests (35).

Layer tables are passed in as DataFrames (``None`` when a table is absent);
each table is scanned once for all of its rules.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.quality import (CHECK_COLUMNS, binary_flag, comparison_check,
                                         non_negative, not_null, run_table_checks, unique,
                                         within_unit_range)
from orderlake.schemas import FEEDS, ORDER_STATUSES, PAYMENT_TYPES, REVIEW_SCORES

DWD_REQUIRED = ["order_id", "customer_unique_id", "purchase_date", "order_status",
                "total_payment_amount", "total_product_amount", "total_freight_amount",
                "is_delivered", "is_late_delivery", "dt"]
DWD_AMOUNTS = ["total_payment_amount", "total_product_amount", "total_freight_amount"]
DWS_NON_NEGATIVE = ["order_count", "valid_order_count", "paid_order_count",
                    "unique_customer_count", "delivered_order_count",
                    "late_delivery_order_count", "total_payment_amount",
                    "total_product_amount", "total_freight_amount", "aov"]
DWS_RATES = ["delivery_rate", "late_delivery_rate", "review_rate", "review_comment_rate"]
ADS_NON_NEGATIVE = ["daily_order_count", "daily_valid_order_count", "daily_paid_order_count",
                    "daily_unique_customer_count", "daily_gmv", "daily_product_amount",
                    "daily_freight_amount", "daily_aov", "cumulative_gmv",
                    "cumulative_order_count", "cumulative_customer_count"]
ADS_RATES = ["daily_delivery_rate", "daily_late_delivery_rate", "daily_review_rate",
             "daily_review_comment_rate", "valid_order_rate", "paid_order_rate"]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ods_checks(spark: SparkSession, landed: dict[str, DataFrame | None],
               check_time: datetime) -> DataFrame:
    """Per landed table: exists, has rows, carries ``loaded_at`` and ``dt``."""
    return _union([
        run_table_checks(spark, landed.get(f.ods_name), "ODS", f.ods_name, check_time,
                         audit_columns=["loaded_at", "dt"])
        for f in FEEDS.values()])


def dwd_checks(spark: SparkSession, detail: DataFrame | None, check_time: datetime) -> DataFrame:
    rules = ([unique("order_id", "primary_key_duplicate_check"),
              not_null("order_id", "primary_key_null_check")]
             + [non_negative(c, f"negative_amount_check_{c}") for c in DWD_AMOUNTS]
             + [not_null("purchase_date", "purchase_date_null_check")]
             + [binary_flag(c, f"binary_flag_check_{c}")
                for c in ("is_delivered", "is_late_delivery")])
    return run_table_checks(spark, detail, "DWD", "dwd_order_detail", check_time,
                            required=DWD_REQUIRED, rules=rules)


def dws_checks(spark: SparkSession, summary: DataFrame | None, check_time: datetime) -> DataFrame:
    rules = ([unique("purchase_date", "date_granularity_check")]
             + [non_negative(c, f"non_negative_metric_check_{c}") for c in DWS_NON_NEGATIVE]
             + [within_unit_range(c, f"rate_range_check_{c}") for c in DWS_RATES])
    return run_table_checks(spark, summary, "DWS", "dws_daily_order_summary", check_time,
                            rules=rules)


def ads_checks(spark: SparkSession, overview: DataFrame | None, check_time: datetime) -> DataFrame:
    rules = ([unique("stat_date", "date_granularity_check")]
             + [non_negative(c, f"non_negative_metric_check_{c}") for c in ADS_NON_NEGATIVE]
             + [within_unit_range(c, f"rate_range_check_{c}") for c in ADS_RATES])
    return run_table_checks(spark, overview, "ADS", "ads_daily_business_overview", check_time,
                            rules=rules)


def cross_layer_checks(spark: SparkSession, detail: DataFrame | None, summary: DataFrame | None,
                       overview: DataFrame | None, check_time: datetime) -> DataFrame:
    """Order counts and GMV agree across the detail, daily summary and overview.

    Each side is a one-row aggregate; the three are folded into one row by
    stacking and a single aggregation.
    """
    if detail is None or summary is None or overview is None:
        return spark.createDataFrame([], run_table_checks(
            spark, None, "CROSS_LAYER", "x", check_time).schema)
    parts = (detail.agg(F.count_distinct("order_id").alias("dwd_orders"))
             .unionByName(summary.agg(
                 F.sum("order_count").alias("dws_orders"),
                 F.round(F.sum("total_payment_amount"), 2).cast("decimal(24,2)").alias("dws_gmv")),
                 allowMissingColumns=True)
             .unionByName(overview.agg(
                 F.sum("daily_order_count").alias("ads_orders"),
                 F.round(F.sum(F.col("daily_gmv").cast("decimal(24,6)")), 2)
                 .cast("decimal(24,2)").alias("ads_gmv")), allowMissingColumns=True))
    one = parts.agg(*[F.first(c, ignorenulls=True).alias(c) for c in parts.columns])
    rows = [
        comparison_check(check_time, "CROSS_LAYER", "DWD_vs_DWS", "order_count_consistency_check",
                         F.col("dwd_orders"), F.coalesce(F.col("dws_orders"), F.lit(0)), None,
                         "distinct detail orders = sum of daily order_count"),
        comparison_check(check_time, "CROSS_LAYER", "DWS_vs_ADS", "order_count_consistency_check",
                         F.coalesce(F.col("dws_orders"), F.lit(0)),
                         F.coalesce(F.col("ads_orders"), F.lit(0)), None,
                         "sum of order_count = sum of daily_order_count"),
        comparison_check(check_time, "CROSS_LAYER", "DWS_vs_ADS", "gmv_consistency_check",
                         F.coalesce(F.col("dws_gmv"), F.lit(0)),
                         F.coalesce(F.col("ads_gmv"), F.lit(0)), 0.01,
                         "|summary GMV - overview GMV| < 0.01"),
    ]
    return one.select(F.inline(F.array(*rows))).select(*CHECK_COLUMNS)


def quality_suite(spark: SparkSession, landed: dict[str, DataFrame | None],
                  detail: DataFrame | None, summary: DataFrame | None,
                  overview: DataFrame | None, check_time: datetime) -> DataFrame:
    """All 96 checks as one result table (ODS 36, DWD 20, DWS 17, ADS 20, cross 3)."""
    return _union([ods_checks(spark, landed, check_time), dwd_checks(spark, detail, check_time),
                   dws_checks(spark, summary, check_time), ads_checks(spark, overview, check_time),
                   cross_layer_checks(spark, detail, summary, overview, check_time)])


# (model, column, test) of the declarative schema tests.
SCHEMA_TESTS = (
    [(m, c, t) for m, c in [
        ("stg_customers", "customer_id"), ("stg_orders", "order_id"),
        ("stg_products", "product_id"), ("stg_sellers", "seller_id"),
        ("dwd_order_detail", "order_id"), ("dws_daily_order_summary", "purchase_date"),
        ("ads_daily_business_overview", "stat_date"), ("ads_customer_rfm", "customer_unique_id"),
        ("ads_product_category_rank", "category"), ("ads_geo_state_summary", "customer_state")]
     for t in ("not_null", "unique")]
    + [(m, c, "not_null") for m, c in [
        ("stg_customers", "customer_unique_id"), ("stg_orders", "customer_id"),
        ("stg_order_items", "order_id"), ("stg_order_payments", "order_id"),
        ("stg_order_reviews", "review_id"), ("stg_order_reviews", "order_id"),
        ("dwd_order_detail", "customer_id"), ("dwd_order_detail", "purchase_date"),
        ("dws_daily_order_summary", "order_count"), ("ads_customer_rfm", "segment"),
        ("ads_product_category_rank", "revenue_rank"), ("ads_geo_state_summary", "gmv_rank")]]
    + [("stg_orders", "order_status", "accepted_values"),
       ("stg_order_payments", "payment_type", "accepted_values"),
       ("stg_order_reviews", "review_score", "accepted_values")]
)

ACCEPTED = {"order_status": ORDER_STATUSES, "payment_type": PAYMENT_TYPES,
            "review_score": REVIEW_SCORES}


def _failures(column: str, test: str):
    """Aggregate counting NULL rows, or distinct values outside the domain."""
    c = F.col(column)
    if test == "not_null":
        return F.count_if(c.isNull())
    return F.count_distinct(F.when(~c.isin(*ACCEPTED[column]), c))


def schema_tests(model_df: DataFrame, model: str, tests: list[tuple[str, str]]) -> DataFrame:
    """One model's tests: NULL rows, repeated values, or values outside the domain.

    All tests but uniqueness come from one aggregation over the model.  Repeated
    values need their own grouping, which also counts the NULL rows of its column.
    """
    unique = [column for column, test in tests if test == "unique"]
    plain = [(column, test) for column, test in tests
             if test != "unique" and not (test == "not_null" and column in unique)]
    parts = []
    for column in unique:
        groups = model_df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        parts.append((groups.agg(
            F.count_if(F.col(column).isNotNull() & (F.col("_n") > 1)).alias("unique"),
            F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0)).alias("not_null")),
            [(column, t, t) for c, t in tests if c == column and t in ("unique", "not_null")]))
    if plain:
        parts.append((model_df.agg(*[_failures(c, t).alias(f"f{i}") for i, (c, t) in enumerate(plain)]),
                      [(c, t, f"f{i}") for i, (c, t) in enumerate(plain)]))
    rows = _union([counts.select(F.inline(F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.lit(test).alias("test"), F.col(name).cast("bigint").alias("failures"))
        for column, test, name in wanted]))) for counts, wanted in parts])
    return rows.select(F.lit(model).alias("model"), "column_name", "test", "failures",
                       F.when(F.col("failures") == 0, "PASS").otherwise("FAIL").alias("status"))


def schema_test_suite(models: dict[str, DataFrame]) -> DataFrame:
    """All schema tests over the given staging views and marts, one row per test."""
    by_model: dict[str, list[tuple[str, str]]] = {}
    for model, column, test in SCHEMA_TESTS:
        by_model.setdefault(model, []).append((column, test))
    return _union([schema_tests(models[m], m, tests) for m, tests in by_model.items()])
