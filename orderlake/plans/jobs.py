"""Runnable jobs: each reads the raw feeds from a folder, builds one warehouse
product, writes what the product's run writes, and returns it.

Every job takes ``(spark, raw_dir)`` plus optional ``out_dir`` and
``run_ts``.  Without ``out_dir`` a fresh run folder under the session's
warehouse directory is used.  Written tables are partitioned by ``dt`` and
replaced partition by partition, so rerunning with the same ``run_ts``
rewrites the same snapshot instead of adding a second one.  Returned
frames are read back from what was written whenever the job writes.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import profile as prof
from orderlake.operators import rollups, staging
from orderlake.operators.quality import check_summary as summarise_checks
from orderlake.plans import analysis, dashboard, detail, quality_suite, reports
from orderlake.schemas import DEFAULT_RUN_TS, FEEDS, LAYERS, ORDER_STATUSES, PAYMENT_TYPES, REVIEW_SCORES, feed
from orderlake.session import fresh_dir
from orderlake.sources import catalog
from orderlake.sources.feeds import path_exists, read_feed, read_feeds
from orderlake.sources.landing import (landed_schema, null_token_cleanup as clean_tokens,
                                       ods_landing as land_all, read_landed, read_partition,
                                       review_surrogate_key as add_review_key, with_audit,
                                       write_partition)

log = logging.getLogger(__name__)

CORE_FEEDS = ["orders", "customers", "order_items", "order_payments", "order_reviews"]
CATEGORY_FEEDS = ["orders", "order_items", "products", "category_translation"]


# ---------------------------------------------------------------- helpers

def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_dir(spark, purpose)


def _dt(run_ts: datetime) -> str:
    return run_ts.strftime("%Y-%m-%d")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def concurrently(*steps):
    """Run independent Spark actions side by side and return their results in order.

    Each step submits its own jobs; running them from separate threads lets
    the scheduler overlap small jobs instead of queueing them one by one.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def write_table(df: DataFrame, out_dir: str, layer: str, name: str, dt: str) -> DataFrame:
    """Write a ``dt``-partitioned table and return its snapshot read back."""
    path = f"{out_dir}/{layer}/{name}"
    write_partition(df, path, dt)
    return read_partition(df.sparkSession, path, df.schema, dt)


def write_report(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a small report table (replacing the previous one) and read it back."""
    path = f"{out_dir}/reports/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def core_detail(spark: SparkSession, raw_dir: str, run_ts: datetime | None = None,
                calendar: bool = False, feeds: dict[str, DataFrame] | None = None) -> DataFrame:
    """The order detail table, built lazily from the five order feeds."""
    f = feeds or read_feeds(spark, raw_dir, CORE_FEEDS)
    return detail.order_detail(f["orders"], f["customers"], f["order_items"],
                               f["order_payments"], f["order_reviews"], run_ts, calendar)


def core_tables(spark: SparkSession, raw_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                feeds: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Detail, daily summary and daily overview, built lazily with one run stamp."""
    dwd = core_detail(spark, raw_dir, run_ts, feeds=feeds)
    dws = detail.daily_summary(dwd, run_ts)
    ads = detail.daily_overview(dws, run_ts)
    return {"dwd": dwd, "dws": dws, "ads": ads}


def _labelled_items(spark: SparkSession, raw_dir: str,
                    feeds: dict[str, DataFrame] | None = None) -> DataFrame:
    f = feeds or read_feeds(spark, raw_dir, CATEGORY_FEEDS)
    return analysis.valid_order_items_by_category(f["orders"], f["order_items"], f["products"],
                                                  f["category_translation"])


def _landed_feeds(spark: SparkSession, ods_dir: str, dt: str, names: list[str]) -> dict[str, DataFrame]:
    return {feed(n).short: read_landed(spark, ods_dir, n, dt) for n in names}


# ---------------------------------------------------------------- raw profiling

def raw_feed_profile(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, columns and surplus copy rows (full and by business key) of each feed."""
    out = _out(spark, out_dir, "raw_profile")
    feeds = {f.raw_name: (read_feed(spark, raw_dir, n), f.key) for n, f in FEEDS.items()}
    return write_report(prof.table_profiles(feeds), out, "raw_feed_profile")


def raw_column_profile(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type, missing count and rate, and distinct values of every raw feed column."""
    out = _out(spark, out_dir, "raw_profile")
    feeds = {f.raw_name: read_feed(spark, raw_dir, n) for n, f in FEEDS.items()}
    return write_report(prof.column_profiles(feeds), out, "raw_column_profile")


def missing_value_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw feed columns with missing values, worst first within each feed."""
    feeds = {f.raw_name: read_feed(spark, raw_dir, n) for n, f in FEEDS.items()}
    return prof.missing_value_ranking(prof.column_profiles(feeds))


def feed_sample_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The first five rows of five feeds by business key, for the profile report."""
    names = ["raw_orders", "raw_order_items", "raw_order_payments", "raw_products", "raw_sellers"]
    return _union([prof.sample_rows(read_feed(spark, raw_dir, n), n, FEEDS[n].key) for n in names])


def values_outside_domain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct raw status, payment type and score values outside their domains."""
    return _union([
        prof.values_outside_domain(read_feed(spark, raw_dir, "orders"), "raw_orders",
                                   "order_status", ORDER_STATUSES),
        prof.values_outside_domain(read_feed(spark, raw_dir, "order_payments"),
                                   "raw_order_payments", "payment_type", PAYMENT_TYPES),
        prof.values_outside_domain(read_feed(spark, raw_dir, "order_reviews"),
                                   "raw_order_reviews", "review_score", REVIEW_SCORES)])


KEYED_FEEDS = ["raw_orders", "raw_order_items", "raw_order_payments", "raw_customers",
               "raw_products", "raw_sellers"]


def load_constraint_check(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                          run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Check six keyed feeds against their primary key and NOT NULL columns, then
    land only the feeds that pass; a failing feed is refused, as a database
    load with those constraints would refuse it.  Returns the check report."""
    out = _out(spark, out_dir, "constraint_load")
    report = write_report(_union([
        prof.key_constraint_check(read_feed(spark, raw_dir, n), n, FEEDS[n].key)
        for n in KEYED_FEEDS]), out, "load_constraint_check")
    # The report has one row per feed: a bounded list of names comes back.
    passing = [r["table_name"] for r in report.filter(F.col("status") == "PASS")
               .select("table_name").collect()]
    if passing:
        land_all(spark, raw_dir, f"{out}/ods", run_ts, names=passing)
    return report


def null_token_cleanup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw orders with empty and NaN-like text tokens turned into NULL."""
    return clean_tokens(read_feed(spark, raw_dir, "orders"))


# ---------------------------------------------------------------- landing

def ods_landing(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land the nine feeds as ``dt``-partitioned ODS tables and report each load."""
    out = _out(spark, out_dir, "ods_landing")
    audit = land_all(spark, raw_dir, f"{out}/ods", run_ts)
    return write_report(audit, out, "ods_load_audit")


def landing_checks(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                   run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land the feeds, register them, and run the 49 landing checks."""
    out = _out(spark, out_dir, "landing_checks")
    ods_dir, dt = f"{out}/ods", _dt(run_ts)
    land_all(spark, raw_dir, ods_dir, run_ts)
    for ns in LAYERS:
        catalog.ensure_namespace(spark, ns)
    for f in FEEDS.values():
        catalog.register_table(spark, "ods", f.ods_name, f"{ods_dir}/{f.ods_name}")
    rows = [F.struct(F.lit("schema_exists").alias("check_type"), F.lit(ns).alias("schema"),
                     F.lit("").alias("table"), F.lit("").alias("column"),
                     F.lit("exists").alias("expected"),
                     F.lit("exists" if spark.catalog.databaseExists(ns) else "missing").alias("actual"),
                     F.lit("PASS" if spark.catalog.databaseExists(ns) else "FAIL").alias("status"))
            for ns in LAYERS]
    base = spark.range(1).select(F.inline(F.array(*rows)))
    parts = [base]
    for f in FEEDS.values():
        exists = spark.catalog.tableExists(f"ods.{f.ods_name}")
        table = spark.table(f"ods.{f.ods_name}").filter(F.col("dt") == dt) if exists else None
        cols = table.columns if exists else []
        raw_n = read_feed(spark, raw_dir, f.raw_name).agg(F.count(F.lit(1)).alias("raw_n"))
        landed_n = (table.agg(F.count(F.lit(1)).alias("n")) if exists
                    else spark.range(1).select(F.lit(0).cast("bigint").alias("n")))
        counts = landed_n.unionByName(raw_n, allowMissingColumns=True)
        counts = counts.agg(F.first("n", ignorenulls=True).alias("n"),
                            F.first("raw_n", ignorenulls=True).alias("raw_n"))

        def row(check_type, column, expected, actual, ok):
            return F.struct(F.lit(check_type).alias("check_type"), F.lit("ods").alias("schema"),
                            F.lit(f.ods_name).alias("table"), F.lit(column).alias("column"),
                            F.lit(expected).cast("string").alias("expected"),
                            (actual if not isinstance(actual, str) else F.lit(actual))
                            .cast("string").alias("actual"),
                            F.when(ok if not isinstance(ok, bool) else F.lit(ok), "PASS")
                            .otherwise("FAIL").alias("status"))
        checks = [
            row("table_exists", "", "exists", "exists" if exists else "missing", exists),
            row("row_count_positive", "", "> 0", F.col("n"), F.col("n") > 0),
            row("column_exists", "loaded_at", "exists",
                "exists" if "loaded_at" in cols else "missing", "loaded_at" in cols),
            row("column_exists", "dt", "exists", "exists" if "dt" in cols else "missing",
                "dt" in cols),
            F.struct(F.lit("raw_row_count_match").alias("check_type"), F.lit("ods").alias("schema"),
                     F.lit(f.ods_name).alias("table"), F.lit("").alias("column"),
                     F.col("raw_n").cast("string").alias("expected"),
                     F.col("n").cast("string").alias("actual"),
                     F.when(F.col("n") == F.col("raw_n"), "PASS").otherwise("FAIL").alias("status")),
        ]
        parts.append(counts.select(F.inline(F.array(*checks))))
    return write_report(_union(parts), out, "landing_checks")


def dt_partition_rewrite(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land raw orders three times (day 1, day 2, day 1 again) into one table and
    show that the repeated day replaced its partition while the other stayed."""
    out = _out(spark, out_dir, "dt_rewrite")
    path = f"{out}/ods/ods_orders"
    orders = read_feed(spark, raw_dir, "orders")
    for ts in (datetime(2024, 1, 1), datetime(2024, 1, 2), datetime(2024, 1, 1)):
        write_partition(with_audit(orders, "loaded_at", ts), path, _dt(ts))
    table = read_partition(spark, path, landed_schema(feed("orders").schema))
    return table.groupBy("dt").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("order_id").alias("distinct_order_count"),
        F.max("loaded_at").alias("loaded_at")).orderBy("dt")


def review_surrogate_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every review row with a unique technical key (review ids repeat)."""
    return add_review_key(read_feed(spark, raw_dir, "order_reviews"))


# ---------------------------------------------------------------- staging views

def stg_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_orders(read_feed(spark, raw_dir, "orders"))


def stg_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_order_items(read_feed(spark, raw_dir, "order_items"))


def stg_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_order_payments(read_feed(spark, raw_dir, "order_payments"))


def stg_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_order_reviews(read_feed(spark, raw_dir, "order_reviews"))


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_products(read_feed(spark, raw_dir, "products"))


def stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_customers(read_feed(spark, raw_dir, "customers"))


def stg_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_sellers(read_feed(spark, raw_dir, "sellers"))


def stg_category_translation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_category_translation(read_feed(spark, raw_dir, "category_translation"))


# ---------------------------------------------------------------- per-order rollups

def item_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items, distinct products and sellers, price and freight per order."""
    items = rollups.item_lines(read_feed(spark, raw_dir, "order_items"))
    return rollups.item_rollup(staging.stg_order_items(items))


def payment_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment sum, number of methods and largest installments per order."""
    pays = staging.stg_order_payments(read_feed(spark, raw_dir, "order_payments").distinct())
    return rollups.payment_rollup(pays).select("order_id", "total_payment_amount",
                                               "payment_type_count", "max_payment_installments")


def payment_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    pays = staging.stg_order_payments(read_feed(spark, raw_dir, "order_payments").distinct())
    return rollups.payment_by_type(pays)


def main_payment_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    pays = staging.stg_order_payments(read_feed(spark, raw_dir, "order_payments").distinct())
    return rollups.main_payment_type(pays)


def review_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rollups.review_rollup(rollups.review_lines(read_feed(spark, raw_dir, "order_reviews")))


_DELIVERY = ["order_id", "delivery_days", "estimated_delivery_days", "delivery_delay_days",
             "is_delivered", "is_late_delivery"]


def order_delivery_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Elapsed-day delivery measures per distinct order."""
    return detail.order_lines(read_feed(spark, raw_dir, "orders")).select(*_DELIVERY)


def delivery_metrics_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar-day delivery measures per distinct order."""
    return detail.order_lines(read_feed(spark, raw_dir, "orders"), calendar=True).select(*_DELIVERY)


# ---------------------------------------------------------------- core layers

def dwd_order_detail(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                     run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the order detail table, its report and its column profile."""
    out = _out(spark, out_dir, "dwd")
    table = write_table(core_detail(spark, raw_dir, run_ts), out, "dwd", "dwd_order_detail",
                        _dt(run_ts))
    concurrently(
        lambda: write_report(reports.order_detail_report(table), out, "order_detail_report"),
        lambda: write_report(prof.column_profile(table, "dwd_order_detail"), out,
                             "dwd_order_detail_profile"))
    return table


def dws_daily_order_summary(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                            run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the daily order summary and its report."""
    out = _out(spark, out_dir, "dws")
    dws = detail.daily_summary(core_detail(spark, raw_dir, run_ts), run_ts)
    table = write_table(dws, out, "dws", "dws_daily_order_summary", _dt(run_ts))
    write_report(reports.daily_summary_report(table), out, "daily_summary_report")
    return table


def ads_daily_business_overview(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                                run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the daily business overview, its report and column profile."""
    out = _out(spark, out_dir, "ads")
    ads = core_tables(spark, raw_dir, run_ts)["ads"]
    table = write_table(ads, out, "ads", "ads_daily_business_overview", _dt(run_ts))
    concurrently(
        lambda: write_report(reports.daily_overview_report(table), out, "daily_overview_report"),
        lambda: write_report(prof.column_profile(table, "ads_daily_business_overview"), out,
                             "ads_daily_business_overview_profile"))
    return table


def order_detail_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.order_detail_report(core_detail(spark, raw_dir))


def daily_summary_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_summary_report(core_tables(spark, raw_dir)["dws"])


def daily_overview_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_overview_report(core_tables(spark, raw_dir)["ads"])


def mart_column_profile(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                        run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Column profile of the three core marts, built with one run stamp."""
    out = _out(spark, out_dir, "mart_profile")
    t = _written_core(spark, raw_dir, out, run_ts)
    return prof.column_profiles({"dwd_order_detail": t["dwd"], "dws_daily_order_summary": t["dws"],
                                 "ads_daily_business_overview": t["ads"]})


def daily_gmv_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily GMV, 7-row moving average and growth straight from orders and payments."""
    return detail.daily_gmv_growth(read_feed(spark, raw_dir, "orders"),
                                   read_feed(spark, raw_dir, "order_payments"))


def _written_core(spark: SparkSession, raw_dir: str, out: str, run_ts: datetime,
                  feeds: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Write detail, summary and overview in turn; each layer is built from the
    previous one read back, so every layer is computed once."""
    dt = _dt(run_ts)
    dwd = write_table(core_detail(spark, raw_dir, run_ts, feeds=feeds), out, "dwd",
                      "dwd_order_detail", dt)
    dws = write_table(detail.daily_summary(dwd, run_ts), out, "dws", "dws_daily_order_summary", dt)
    ads = write_table(detail.daily_overview(dws, run_ts), out, "ads",
                      "ads_daily_business_overview", dt)
    return {"dwd": dwd, "dws": dws, "ads": ads}


# ---------------------------------------------------------------- analysis marts

def ads_customer_rfm(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                     run_ts: datetime = DEFAULT_RUN_TS, scoring: str = "quantile") -> DataFrame:
    """Score buyers, write the RFM table, its segment summary and its report."""
    out = _out(spark, out_dir, "rfm")
    # The scoring passes over the detail more than once (snapshot and buyer
    # count, then ranks), so the detail is written once and read back.
    dwd = write_table(core_detail(spark, raw_dir, run_ts), out, "dwd", "dwd_order_detail",
                      _dt(run_ts))
    snapshot = analysis.rfm_snapshot(dwd)
    rfm = analysis.customer_rfm(dwd, scoring, run_ts, snapshot=snapshot)
    table = write_table(rfm, out, "ads", "ads_customer_rfm", _dt(run_ts))
    concurrently(
        lambda: write_report(analysis.segment_summary(table), out,
                             "ads_customer_rfm_segment_summary"),
        lambda: write_report(reports.rfm_report(table, snapshot), out, "rfm_report"))
    return table


def ads_customer_rfm_equal_buckets(spark: SparkSession, raw_dir: str,
                                   run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Buyer scoring with five near-equal score buckets."""
    return analysis.customer_rfm(core_detail(spark, raw_dir, run_ts), "equal", run_ts)


def rfm_segment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analysis.segment_summary(analysis.customer_rfm(core_detail(spark, raw_dir)))


def rfm_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    dwd = core_detail(spark, raw_dir)
    snapshot = analysis.rfm_snapshot(dwd)
    return reports.rfm_report(analysis.customer_rfm(dwd, snapshot=snapshot), snapshot)


def valid_order_items_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _labelled_items(spark, raw_dir)


def ads_product_category_rank(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                              run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rank categories by revenue; write the table and its report."""
    out = _out(spark, out_dir, "category")
    table = write_table(analysis.category_rank(_labelled_items(spark, raw_dir), run_ts), out,
                        "ads", "ads_product_category_rank", _dt(run_ts))
    write_report(reports.category_report(table), out, "category_report")
    return table


def category_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_report(analysis.category_rank(_labelled_items(spark, raw_dir)))


def ads_geo_state_summary(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                          run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Summarise valid orders per buyer state; write the table and its report."""
    out = _out(spark, out_dir, "state")
    table = write_table(analysis.state_summary(core_detail(spark, raw_dir, run_ts), run_ts), out,
                        "ads", "ads_geo_state_summary", _dt(run_ts))
    write_report(reports.state_report(table), out, "state_report")
    return table


def state_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.state_report(analysis.state_summary(core_detail(spark, raw_dir)))


# ---------------------------------------------------------------- dashboard

def _overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return core_tables(spark, raw_dir)["ads"]


def dashboard_kpi_summary(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "dashboard")
    return write_report(reports.dashboard_kpi_summary(_overview(spark, raw_dir)), out,
                        "dashboard_kpi_summary")


def daily_trend_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.daily_trend_series(_overview(spark, raw_dir))


def chart_rate_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.chart_rate_series(_overview(spark, raw_dir))


def kpi_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.kpi_totals(_overview(spark, raw_dir))


def latest_day_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.latest_day_kpis(_overview(spark, raw_dir))


def monthly_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.monthly_summary(_overview(spark, raw_dir))


def top_categories_by_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.top_categories_by_revenue(analysis.category_rank(_labelled_items(spark, raw_dir)))


def pareto_top_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.pareto_top_categories(analysis.category_rank(_labelled_items(spark, raw_dir)))


def top_states_by_gmv(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.top_states_by_gmv(analysis.state_summary(core_detail(spark, raw_dir)))


def top_states_by_delivery_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.top_states_by_delivery_days(analysis.state_summary(core_detail(spark, raw_dir)))


def dashboard_payload(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                      run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Assemble the dashboard document and write it as one JSON file."""
    out = _out(spark, out_dir, "dashboard")
    t = _written_core(spark, raw_dir, out, run_ts)
    rfm = analysis.customer_rfm(t["dwd"], run_ts=run_ts)
    payload = dashboard.dashboard_payload(
        reports.dashboard_kpi_summary(t["ads"]), t["ads"], analysis.segment_summary(rfm),
        analysis.category_rank(_labelled_items(spark, raw_dir), run_ts),
        analysis.state_summary(t["dwd"], run_ts))
    path = f"{out}/dashboard/dashboard_payload"
    payload.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(payload.schema).json(path)


# ---------------------------------------------------------------- quality

def _landed_map(spark: SparkSession, ods_dir: str, dt: str) -> dict[str, DataFrame | None]:
    """Landed snapshots by table name; ``None`` for a table that was never written."""
    return {f.ods_name: (read_partition(spark, f"{ods_dir}/{f.ods_name}", landed_schema(f.schema), dt)
                         if path_exists(spark, f"{ods_dir}/{f.ods_name}") else None)
            for f in FEEDS.values()}


def _check_time(run_ts: datetime) -> datetime:
    return run_ts


def ods_quality_checks(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                       run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    out = _out(spark, out_dir, "ods_checks")
    land_all(spark, raw_dir, f"{out}/ods", run_ts)
    return quality_suite.ods_checks(spark, _landed_map(spark, f"{out}/ods", _dt(run_ts)),
                                    _check_time(run_ts))


def dwd_quality_checks(spark: SparkSession, raw_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    return quality_suite.dwd_checks(spark, core_detail(spark, raw_dir, run_ts), _check_time(run_ts))


def dws_quality_checks(spark: SparkSession, raw_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    return quality_suite.dws_checks(spark, core_tables(spark, raw_dir, run_ts)["dws"],
                                    _check_time(run_ts))


def ads_quality_checks(spark: SparkSession, raw_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    return quality_suite.ads_checks(spark, core_tables(spark, raw_dir, run_ts)["ads"],
                                    _check_time(run_ts))


def cross_layer_checks(spark: SparkSession, raw_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    t = core_tables(spark, raw_dir, run_ts)
    return quality_suite.cross_layer_checks(spark, t["dwd"], t["dws"], t["ads"], _check_time(run_ts))


def quality_suite_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                      run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land and build the layers, run all 96 checks, write results and summary."""
    out = _out(spark, out_dir, "quality")
    _, t = concurrently(lambda: land_all(spark, raw_dir, f"{out}/ods", run_ts),
                        lambda: _written_core(spark, raw_dir, out, run_ts))
    results = quality_suite.quality_suite(spark, _landed_map(spark, f"{out}/ods", _dt(run_ts)),
                                          t["dwd"], t["dws"], t["ads"], _check_time(run_ts))
    written = write_report(results, out, "quality_check_results")
    write_report(summarise_checks(written), out, "quality_check_summary")
    return written


def check_summary(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                  run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Checks, passes and failures per layer of the standard suite."""
    return summarise_checks(quality_suite_job(spark, raw_dir, out_dir, run_ts))


def schema_test_suite(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                      run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The 35 declarative tests on staging views and marts."""
    out = _out(spark, out_dir, "schema_tests")
    f = read_feeds(spark, raw_dir)
    dt = _dt(run_ts)
    # Marts are written once and tested from their tables, so each test
    # scans a stored table instead of recomputing the mart.
    t = _written_core(spark, raw_dir, out, run_ts, feeds=f)
    rfm, cats, states = concurrently(
        lambda: write_table(analysis.customer_rfm(t["dwd"], run_ts=run_ts), out, "ads",
                            "ads_customer_rfm", dt),
        lambda: write_table(analysis.category_rank(_labelled_items(spark, raw_dir, f), run_ts),
                            out, "ads", "ads_product_category_rank", dt),
        lambda: write_table(analysis.state_summary(t["dwd"], run_ts), out, "ads",
                            "ads_geo_state_summary", dt))
    models = {
        "stg_customers": staging.stg_customers(f["customers"]),
        "stg_orders": staging.stg_orders(f["orders"]),
        "stg_products": staging.stg_products(f["products"]),
        "stg_sellers": staging.stg_sellers(f["sellers"]),
        "stg_order_items": staging.stg_order_items(f["order_items"]),
        "stg_order_payments": staging.stg_order_payments(f["order_payments"]),
        "stg_order_reviews": staging.stg_order_reviews(f["order_reviews"]),
        "dwd_order_detail": t["dwd"], "dws_daily_order_summary": t["dws"],
        "ads_daily_business_overview": t["ads"],
        "ads_customer_rfm": rfm, "ads_product_category_rank": cats,
        "ads_geo_state_summary": states,
    }
    return write_report(quality_suite.schema_test_suite(models), out, "schema_test_results")


# ---------------------------------------------------------------- reconciliation

def _core_metrics(t: dict[str, DataFrame]) -> DataFrame:
    """The 23 preset totals of the three core layers as one row."""
    r1 = reports.order_detail_report(t["dwd"])
    fr = t["dwd"].agg(F.sum("total_freight_amount").cast("decimal(18,2)").alias("fr"))
    r2 = reports.daily_summary_report(t["dws"])
    dws_more = t["dws"].agg(
        F.sum("total_product_amount").cast("decimal(18,2)").alias("dws_pr"),
        F.sum("total_freight_amount").cast("decimal(18,2)").alias("dws_fr"))
    r3 = reports.daily_overview_report(t["ads"])
    parts = [
        r1.select(*[F.col(c).alias(f"dwd__{c}") for c in (
            "row_count", "unique_order_count", "unique_customer_count", "total_payment_amount",
            "total_product_amount", "delivered_order_count", "late_delivery_order_count",
            "average_review_score")]),
        fr.select(F.col("fr").alias("dwd__total_freight_amount")),
        r2.select(*[F.col(c).alias(f"dws__{c}") for c in (
            "row_count", "total_order_count", "total_valid_order_count", "total_payment_amount",
            "overall_aov")]),
        dws_more.select(F.col("dws_pr").alias("dws__total_product_amount"),
                        F.col("dws_fr").alias("dws__total_freight_amount")),
        r3.select(*[F.col(c).alias(f"ads__{c}") for c in (
            "row_count", "total_order_count", "total_gmv", "average_daily_gmv", "overall_aov",
            "latest_daily_gmv", "latest_daily_order_count")]),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])


def _core_metric_specs():
    from orderlake.operators.reconcile import Metric
    money, mean = 0.01, 0.05
    spec = {
        "DWD": [("row_count", 0), ("unique_order_count", 0), ("unique_customer_count", 0),
                ("total_payment_amount", money), ("total_product_amount", money),
                ("total_freight_amount", money), ("delivered_order_count", 0),
                ("late_delivery_order_count", 0), ("average_review_score", mean)],
        "DWS": [("row_count", 0), ("total_order_count", 0), ("total_valid_order_count", 0),
                ("total_payment_amount", money), ("total_product_amount", money),
                ("total_freight_amount", money), ("overall_aov", mean)],
        "ADS": [("row_count", 0), ("total_order_count", 0), ("total_gmv", money),
                ("average_daily_gmv", mean), ("overall_aov", mean), ("latest_daily_gmv", money),
                ("latest_daily_order_count", 0)],
    }
    return [Metric(f"{layer.lower()}__{name}", float(tol), layer)
            for layer, items in spec.items() for name, tol in items]


def reconcile_core_layers(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                          run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Core layers built from the raw feeds against the same built from their
    landed copies, on 23 preset totals."""
    out = _out(spark, out_dir, "reconcile_core")
    land_all(spark, raw_dir, f"{out}/ods", run_ts, names=[f"raw_{n}" for n in CORE_FEEDS])
    return compare_core_builds(spark, raw_dir, _landed_feeds(spark, f"{out}/ods", _dt(run_ts), CORE_FEEDS),
                               out, run_ts)


def compare_core_builds(spark: SparkSession, raw_dir: str, feeds: dict[str, DataFrame], out_dir: str | None = None,
                        run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Core layers built from the raw feeds against the same built from ``feeds``, on 23 preset totals."""
    from orderlake.operators.reconcile import reconcile_numbers
    out = _out(spark, out_dir, "reconcile_core")
    # Both builds are written once; the 23 metrics then read stored tables.
    left, right = concurrently(
        lambda: _written_core(spark, raw_dir, f"{out}/left", run_ts),
        lambda: _written_core(spark, raw_dir, f"{out}/right", run_ts, feeds=feeds))
    report = reconcile_numbers(_core_metrics(left), _core_metrics(right), _core_metric_specs())
    return write_report(report, out, "core_layer_comparison")


def _analysis_metrics(rfm: DataFrame, cats: DataFrame, states: DataFrame) -> DataFrame:
    parts = [
        rfm.agg(F.count(F.lit(1)).alias("rfm__customer_count"),
                F.round(F.sum("monetary"), 2).alias("rfm__total_monetary"),
                F.count_distinct("segment").alias("rfm__segment_count"),
                F.sum("frequency").alias("rfm__total_frequency")),
        cats.agg(F.count(F.lit(1)).alias("category__category_count"),
                 F.round(F.sum(F.col("product_revenue").cast("decimal(24,6)")), 2)
                 .alias("category__total_product_revenue"),
                 F.min_by("category", "revenue_rank").alias("category__top_category")),
        states.agg(F.count(F.lit(1)).alias("state__state_count"),
                   F.round(F.sum(F.col("gmv").cast("decimal(24,6)")), 2).alias("state__total_gmv"),
                   F.min_by("customer_state", "gmv_rank").alias("state__top_state"),
                   F.sum("order_count").alias("state__total_order_count")),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(
        parts[2], allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])


def reconcile_analysis_marts(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                             run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Analysis marts from the raw feeds against the same from landed copies."""
    from orderlake.operators.reconcile import Metric, reconcile_mixed
    out = _out(spark, out_dir, "reconcile_analysis")
    names = CORE_FEEDS + ["products", "category_translation"]
    land_all(spark, raw_dir, f"{out}/ods", run_ts, names=[f"raw_{n}" for n in names])
    landed = _landed_feeds(spark, f"{out}/ods", _dt(run_ts), names)

    def build(feeds, side):
        # Each build writes what the marts need of its detail once, and they read it back.
        dwd = write_table(core_detail(spark, raw_dir, run_ts, feeds=feeds).select(*analysis.MART_INPUTS),
                          f"{out}/{side}", "dwd", "dwd_order_detail", _dt(run_ts))
        return (analysis.customer_rfm(dwd), analysis.category_rank(_labelled_items(spark, raw_dir, feeds)),
                analysis.state_summary(dwd))
    metrics = [Metric("rfm__customer_count", 0.0, "rfm"), Metric("rfm__total_monetary", 1.0, "rfm"),
               Metric("rfm__segment_count", 0.0, "rfm"), Metric("rfm__total_frequency", 0.0, "rfm"),
               Metric("category__category_count", 0.0, "category"),
               Metric("category__total_product_revenue", 1.0, "category"),
               Metric("category__top_category", None, "category"),
               Metric("state__state_count", 0.0, "state"), Metric("state__total_gmv", 1.0, "state"),
               Metric("state__top_state", None, "state"),
               Metric("state__total_order_count", 0.0, "state")]
    left, right = concurrently(lambda: build(read_feeds(spark, raw_dir, names), "left"),
                               lambda: build(landed, "right"))
    report = reconcile_mixed(_analysis_metrics(*left), _analysis_metrics(*right), metrics)
    return write_report(report, out, "analysis_mart_comparison")


def reconcile_landing_snapshots(spark: SparkSession, raw_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Land four feeds on two days and compare the two snapshots metric by metric."""
    from orderlake.operators.reconcile import Metric, reconcile_numbers
    out = _out(spark, out_dir, "reconcile_landing")
    names = ["orders", "order_items", "order_payments", "order_reviews"]
    days = (datetime(2024, 1, 1), datetime(2024, 1, 2))
    for ts in days:
        land_all(spark, raw_dir, f"{out}/ods", ts, names=[f"raw_{n}" for n in names])

    def metrics(dt: str) -> DataFrame:
        parts = []
        for n in names:
            df = read_landed(spark, f"{out}/ods", n, dt)
            aggs = [F.count(F.lit(1)).alias(f"{n}__row_count"),
                    F.count_distinct("order_id").alias(f"{n}__distinct_order_id")]
            if n == "order_items":
                aggs += [F.round(F.sum(F.col("price").try_cast("decimal(24,6)")), 2).alias(f"{n}__price_sum"),
                         F.round(F.sum(F.col("freight_value").try_cast("decimal(24,6)")), 2)
                         .alias(f"{n}__freight_sum")]
            if n == "order_payments":
                aggs.append(F.round(F.sum(F.col("payment_value").try_cast("decimal(24,6)")), 2)
                            .alias(f"{n}__payment_value_sum"))
            parts.append(df.agg(*aggs))
        stacked = parts[0]
        for p in parts[1:]:
            stacked = stacked.unionByName(p, allowMissingColumns=True)
        return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])
    specs = []
    for n in names:
        specs += [Metric(f"{n}__row_count", 0.0, f"raw_{n}"),
                  Metric(f"{n}__distinct_order_id", 0.0, f"raw_{n}")]
        if n == "order_items":
            specs += [Metric(f"{n}__price_sum", 0.01, f"raw_{n}"),
                      Metric(f"{n}__freight_sum", 0.01, f"raw_{n}")]
        if n == "order_payments":
            specs.append(Metric(f"{n}__payment_value_sum", 0.01, f"raw_{n}"))
    report = reconcile_numbers(metrics(_dt(days[0])), metrics(_dt(days[1])), specs,
                               group_col="table_name")
    report = report.withColumnRenamed("difference", "abs_diff")
    return write_report(report, out, "landing_snapshot_comparison")


# ---------------------------------------------------------------- CSV

def csv_export_roundtrip(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the geolocation feed twice to one folder as CSV and read it back."""
    from orderlake.sources.csv import csv_export, csv_scan
    out = _out(spark, out_dir, "csv_export")
    geo = read_feed(spark, raw_dir, "geolocation")
    for _ in range(2):
        csv_export(geo, f"{out}/export/geolocation")
    return csv_scan(spark, f"{out}/export/geolocation", feed("geolocation").schema)


# ---------------------------------------------------------------- end-to-end runs

def _run_steps(steps, stop_on_failure: bool = True):
    """Run named steps in order; after the first failure later steps are skipped."""
    results, failed = [], False
    for order, (name, step) in enumerate(steps, start=1):
        if failed:
            results.append((order, name, "SKIPPED", None))
            continue
        try:
            rows = step()
        except Exception as exc:
            # The run table records the failure and later steps are skipped.
            log.warning("step %s failed: %s", name, exc)
            results.append((order, name, "FAIL", None))
            failed = stop_on_failure
        else:
            results.append((order, name, "PASS", rows))
    return results


class QualityGateError(RuntimeError):
    """Raised when the quality suite reports a failed check."""


def warehouse_refresh(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                      run_ts: datetime = DEFAULT_RUN_TS, fail_on_check: bool = True) -> DataFrame:
    """Profile, land, build detail, summary and overview, check, then KPIs.

    Every layer is written as a ``dt`` partition, so a rerun with the same
    ``run_ts`` replaces rather than duplicates.  The quality step fails when
    any check fails, unless ``fail_on_check`` is False.  Returns the run table.
    """
    out = _out(spark, out_dir, "refresh")
    dt = _dt(run_ts)
    state: dict[str, DataFrame] = {}

    def profile():
        concurrently(lambda: raw_feed_profile(spark, raw_dir, out),
                     lambda: raw_column_profile(spark, raw_dir, out))

    def land():
        write_report(land_all(spark, raw_dir, f"{out}/ods", run_ts), out, "ods_load_audit")
        state["feeds"] = _landed_feeds(spark, f"{out}/ods", dt, list(FEEDS))

    def build_dwd():
        state["dwd"] = write_table(core_detail(spark, raw_dir, run_ts, feeds=state["feeds"]),
                                   out, "dwd", "dwd_order_detail", dt)
        concurrently(
            lambda: write_report(reports.order_detail_report(state["dwd"]), out, "order_detail_report"),
            lambda: write_report(prof.column_profile(state["dwd"], "dwd_order_detail"), out,
                                 "dwd_order_detail_profile"))

    def build_dws():
        state["dws"] = write_table(detail.daily_summary(state["dwd"], run_ts), out, "dws",
                                   "dws_daily_order_summary", dt)
        write_report(reports.daily_summary_report(state["dws"]), out, "daily_summary_report")

    def build_ads():
        state["ads"] = write_table(detail.daily_overview(state["dws"], run_ts), out, "ads",
                                   "ads_daily_business_overview", dt)
        concurrently(
            lambda: write_report(reports.daily_overview_report(state["ads"]), out, "daily_overview_report"),
            lambda: write_report(prof.column_profile(state["ads"], "ads_daily_business_overview"), out,
                                 "ads_daily_business_overview_profile"))

    def checks():
        results = write_report(quality_suite.quality_suite(
            spark, _landed_map(spark, f"{out}/ods", dt), state["dwd"], state["dws"],
            state["ads"], _check_time(run_ts)), out, "quality_check_results")
        write_report(summarise_checks(results), out, "quality_check_summary")
        failed = results.filter(F.col("status") == "FAIL").count()
        if failed and fail_on_check:
            raise QualityGateError(f"{failed} quality checks failed")

    def kpis():
        ads = state["ads"]
        concurrently(
            lambda: write_report(reports.dashboard_kpi_summary(ads), out, "dashboard_kpi_summary"),
            lambda: write_report(dashboard.daily_trend_series(ads), out, "daily_trend_series"),
            lambda: write_report(dashboard.chart_rate_series(ads), out, "chart_rate_series"))

    steps = [("Raw Data Profiling", profile), ("Raw to ODS Loading", land),
             ("DWD Order Detail Building", build_dwd), ("DWS Daily Order Summary Building", build_dws),
             ("ADS Daily Business Overview Building", build_ads), ("Data Quality Checks", checks),
             ("Dashboard Chart Building", kpis)]
    runs = _run_steps(steps)
    table = spark.createDataFrame([(o, n, s) for o, n, s, _ in runs],
                                  "step_order int, step_name string, status string")
    return write_report(table, out, "pipeline_run")


def analysis_refresh(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                     run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build the three analysis marts with their reports; record each step."""
    out = _out(spark, out_dir, "analysis")
    f = read_feeds(spark, raw_dir, CORE_FEEDS + ["products", "category_translation"])
    dwd_core = {k: f[k] for k in CORE_FEEDS}

    def rfm():
        dwd = detail_table()
        snapshot = analysis.rfm_snapshot(dwd)
        table = write_table(analysis.customer_rfm(dwd, run_ts=run_ts, snapshot=snapshot),
                            out, "ads", "ads_customer_rfm", _dt(run_ts))
        write_report(analysis.segment_summary(table), out, "ads_customer_rfm_segment_summary")
        write_report(reports.rfm_report(table, snapshot), out, "rfm_report")
        return table.count()

    def category():
        table = write_table(analysis.category_rank(_labelled_items(spark, raw_dir, f), run_ts),
                            out, "ads", "ads_product_category_rank", _dt(run_ts))
        write_report(reports.category_report(table), out, "category_report")
        return table.count()

    def state_mart():
        table = write_table(analysis.state_summary(detail_table(), run_ts),
                            out, "ads", "ads_geo_state_summary", _dt(run_ts))
        write_report(reports.state_report(table), out, "state_report")
        return table.count()

    state: dict[str, DataFrame] = {}

    def detail_table() -> DataFrame:
        # Two of the three marts read the order detail: it is written once.
        if "dwd" not in state:
            state["dwd"] = write_table(core_detail(spark, raw_dir, run_ts, feeds=dwd_core), out,
                                       "dwd", "dwd_order_detail", _dt(run_ts))
        return state["dwd"]

    runs = _run_steps([("Customer RFM Segmentation", rfm), ("Product Category Ranking", category),
                       ("Geographic State Summary", state_mart)])
    table = spark.createDataFrame(runs, "step_order int, step_name string, status string, "
                                        "output_rows bigint")
    return write_report(table, out, "analysis_run")


def publish_layers(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                   run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build every layer, then register it: ods, staging, dwd, dws and ads namespaces."""
    out = _out(spark, out_dir, "publish")
    dt = _dt(run_ts)
    land_all(spark, raw_dir, f"{out}/ods", run_ts)
    f = _landed_feeds(spark, f"{out}/ods", dt, list(FEEDS))
    t = _written_core(spark, raw_dir, out, run_ts, feeds=f)
    dwd = t["dwd"]
    concurrently(
        lambda: write_table(analysis.customer_rfm(dwd, run_ts=run_ts), out, "ads",
                            "ads_customer_rfm", dt),
        lambda: write_table(analysis.category_rank(_labelled_items(spark, raw_dir, f), run_ts),
                            out, "ads", "ads_product_category_rank", dt),
        lambda: write_table(analysis.state_summary(dwd, run_ts), out, "ads",
                            "ads_geo_state_summary", dt))
    expected = []
    for fd in FEEDS.values():
        catalog.register_table(spark, "ods", fd.ods_name, f"{out}/ods/{fd.ods_name}")
        expected.append(("ods", fd.ods_name))
    for name, sql in catalog.staging_view_sql("ods", dt).items():
        catalog.register_view(spark, "staging", name, sql)
        expected.append(("staging", name))
    for layer, name in [("dwd", "dwd_order_detail"), ("dws", "dws_daily_order_summary"),
                        ("ads", "ads_daily_business_overview"), ("ads", "ads_customer_rfm"),
                        ("ads", "ads_product_category_rank"), ("ads", "ads_geo_state_summary")]:
        catalog.register_table(spark, layer, name, f"{out}/{layer}/{name}")
        expected.append((layer, name))
    # The catalog says what was published; objects of earlier runs are left out.
    found = catalog.published_objects(spark, ["ods", "staging", "dwd", "dws", "ads"])
    return found.join(spark.createDataFrame(expected, "namespace string, object_name string"),
                      ["namespace", "object_name"])


# ---------------------------------------------------------------- database copies

def ods_database_load(spark: SparkSession, raw_dir: str, url: str,
                      properties: dict[str, str] | None = None, schema: str = "ods",
                      run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Full-refresh the nine feeds into database tables ``<schema>.ods_*``.

    Empty and NaN-like text is stored as NULL.  A table whose write fails is
    reported as ERROR and the remaining tables still load.  Row counts are
    taken from the database after each write.
    """
    from orderlake.sources.jdbc import jdbc_full_refresh, jdbc_scan
    rows = []
    for f in FEEDS.values():
        target = f"{schema}.{f.ods_name}"
        source = clean_tokens(read_feed(spark, raw_dir, f.raw_name))
        raw_n = source.count()
        try:
            jdbc_full_refresh(with_audit(source, "loaded_at", run_ts), url, target, properties)
            loaded = jdbc_scan(spark, url, target, properties).count()
            status = "PASS" if loaded == raw_n else "FAIL"
        except Exception as exc:
            # One table failing does not stop the others; the report says ERROR.
            log.warning("loading %s failed: %s", target, exc)
            loaded, status = None, "ERROR"
        rows.append((target, raw_n, len(f.schema.fields), loaded,
                     None if loaded is None else loaded == raw_n, status))
    return spark.createDataFrame(rows, "full_table_name string, raw_row_count bigint, "
                                       "raw_column_count int, loaded_row_count bigint, "
                                       "row_count_match boolean, status string")


def database_table_scan(spark: SparkSession, raw_dir: str, url: str,
                        properties: dict[str, str] | None = None,
                        table: str = "ods.ods_sellers") -> DataFrame:
    """Write the seller feed to a database table and read the whole table back."""
    from orderlake.sources.jdbc import jdbc_full_refresh, jdbc_scan
    jdbc_full_refresh(read_feed(spark, raw_dir, "sellers"), url, table, properties)
    return jdbc_scan(spark, url, table, properties)


def reconcile_database_copy(spark: SparkSession, raw_dir: str, url: str,
                            properties: dict[str, str] | None = None,
                            out_dir: str | None = None,
                            run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Copy the three core tables into a database and compare 21 totals, including
    first and last dates (compared as text, by equality)."""
    from orderlake.sources.jdbc import jdbc_full_refresh, jdbc_scan
    out = _out(spark, out_dir, "reconcile_database")
    mine = _written_core(spark, raw_dir, out, run_ts)
    names = {"dwd": "dwd.dwd_order_detail", "dws": "dws.dws_daily_order_summary",
             "ads": "ads.ads_daily_business_overview"}
    copies = {}
    for layer, table in names.items():
        jdbc_full_refresh(mine[layer], url, table, properties)
        copies[layer] = jdbc_scan(spark, url, table, properties)
    return write_report(compare_core_copies(mine, copies), out, "database_copy_comparison")


def compare_core_copies(mine: dict[str, DataFrame], copies: dict[str, DataFrame]) -> DataFrame:
    """21 totals of the core tables against a copy held elsewhere.

    Dates compare as 'yyyy-MM-dd' text by equality; numbers by
    |warehouse - copy| against 0 (counts), 0.01 (money) or 0.05 (means).
    Values are reported as text.
    """
    def metrics(t: dict[str, DataFrame]) -> DataFrame:
        r1 = reports.order_detail_report(t["dwd"])
        r2 = reports.daily_summary_report(t["dws"])
        r3 = reports.daily_overview_report(t["ads"])
        extra_dwd = t["dwd"].agg(F.sum("total_freight_amount").alias("fr"))
        extra_dws = t["dws"].agg(F.sum("total_product_amount").alias("pr"))
        parts = [
            r1.select(F.col("row_count").alias("dwd_row_count"),
                      F.col("unique_order_count").alias("dwd_unique_order_count"),
                      F.col("total_payment_amount").alias("dwd_total_payment_amount"),
                      F.col("total_product_amount").alias("dwd_total_product_amount"),
                      F.col("delivered_order_count").alias("dwd_delivered_order_count"),
                      F.col("average_review_score").alias("dwd_average_review_score")),
            extra_dwd.select(F.col("fr").alias("dwd_total_freight_amount")),
            r2.select(F.col("row_count").alias("dws_row_count"),
                      F.col("total_order_count").alias("dws_total_order_count"),
                      F.col("total_payment_amount").alias("dws_total_payment_amount"),
                      F.col("start_date").alias("dws_start_date"),
                      F.col("end_date").alias("dws_end_date")),
            extra_dws.select(F.col("pr").alias("dws_total_product_amount")),
            r3.select(F.col("row_count").alias("ads_row_count"),
                      F.col("total_order_count").alias("ads_total_order_count"),
                      F.col("total_gmv").alias("ads_total_gmv"),
                      F.col("average_daily_gmv").alias("ads_average_daily_gmv"),
                      F.col("latest_daily_gmv").alias("ads_latest_daily_gmv"),
                      F.col("latest_daily_order_count").alias("ads_latest_daily_order_count"),
                      F.col("start_date").alias("ads_start_date"),
                      F.col("end_date").alias("ads_end_date")),
        ]
        stacked = parts[0]
        for p in parts[1:]:
            stacked = stacked.unionByName(p, allowMissingColumns=True)
        return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])

    from orderlake.operators.reconcile import fold_sides
    one = fold_sides(metrics(mine), metrics(copies))
    money, mean = 0.01, 0.05
    spec = [("dwd_row_count", 0), ("dwd_unique_order_count", 0), ("dwd_total_payment_amount", money),
            ("dwd_total_product_amount", money), ("dwd_total_freight_amount", money),
            ("dwd_delivered_order_count", 0), ("dwd_average_review_score", mean),
            ("dws_row_count", 0), ("dws_total_order_count", 0), ("dws_total_payment_amount", money),
            ("dws_total_product_amount", money), ("dws_start_date", None), ("dws_end_date", None),
            ("ads_row_count", 0), ("ads_total_order_count", 0), ("ads_total_gmv", money),
            ("ads_average_daily_gmv", mean), ("ads_latest_daily_gmv", money),
            ("ads_latest_daily_order_count", 0), ("ads_start_date", None), ("ads_end_date", None)]
    rows = []
    for name, tol in spec:
        lv, rv = F.col(f"l_{name}"), F.col(f"r_{name}")
        if tol is None:
            diff, ok = F.lit(None).cast("double"), F.coalesce(lv == rv, F.lit(False))
        else:
            diff = F.abs(lv.cast("decimal(38,6)") - rv.cast("decimal(38,6)")).cast("double")
            ok = F.coalesce(diff <= F.lit(float(tol)), F.lit(False))
        rows.append(F.struct(F.lit(name).alias("metric_name"),
                             lv.cast("decimal(38,6)").cast("double").cast("string").alias("warehouse_value")
                             if tol is not None else lv.cast("string").alias("warehouse_value"),
                             rv.cast("decimal(38,6)").cast("double").cast("string").alias("database_value")
                             if tol is not None else rv.cast("string").alias("database_value"),
                             diff.alias("difference"),
                             F.lit(None if tol is None else float(tol)).cast("double").alias("tolerance"),
                             F.when(ok, "PASS").otherwise("FAIL").alias("status")))
    return one.select(F.inline(F.array(*rows)))
