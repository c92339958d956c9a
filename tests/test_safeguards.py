"""Edge cases of loads, times, paths and publishing that must not pass silently."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.__main__ import main
from orderlake.functions.expressions import elapsed_days, parse_ts
from orderlake.plans import dashboard, detail, jobs, reports
from orderlake.schemas import feed
from orderlake.sources import catalog
from orderlake.sources.csv import csv_scan_any_encoding
from orderlake.sources.landing import land_feed, read_partition, landed_schema

from tests.conftest import data_dir


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_load_without_rows_replaces_the_partition(spark):
    path, schema = f"{fresh()}/ods_sellers", feed("sellers").schema
    one = spark.createDataFrame([("s1", "01000", "bahia", "BA")], schema)
    first, second = datetime(2024, 1, 1), datetime(2024, 1, 2)
    land_feed(spark, one, path, first)
    land_feed(spark, one, path, second)
    assert land_feed(spark, one.limit(0), path, first) == 0
    left = read_partition(spark, path, landed_schema(schema)).select("seller_id", "dt").collect()
    assert [tuple(r) for r in left] == [("s1", "2024-01-02")]


def test_time_text_with_a_line_break_is_no_time(spark):
    texts = ["2022-01-01 10:00:00", "2022-01-01 10:00:00\n", " 2022-01-01 10:00:00", "2022-02-30 10:00:00"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_ts("t").isNotNull()).collect()
    assert [r[0] for r in got] == [True, False, False, False]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_day_counts_do_not_depend_on_the_zone(spark, zone):
    # The second pair spans an hour that New York skipped.
    pairs = [("2022-01-01 23:00:00", "2022-01-02 01:00:00", 0), ("2022-03-12 03:00:00", "2022-03-13 02:30:00", 0),
             ("2022-01-02 01:00:00", "2022-01-01 23:00:00", -1), ("2022-01-01 10:00:00", "2022-01-03 10:00:00", 2)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.createDataFrame(pairs, "a string, b string, want int").select(
            elapsed_days(parse_ts("a"), parse_ts("b")).alias("days"), "want")
        assert all(r.days == r.want for r in times.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_csv_path_with_a_space_and_a_percent_sign(spark):
    folder = f"{fresh()}/in dir 5%"
    spark.createDataFrame([("é1", "x")], "a string, b string").write.option("header", True).csv(folder)
    schema = spark.createDataFrame([], "a string, b string").schema
    assert csv_scan_any_encoding(spark, folder, schema).select("a", "b").collect() == [("é1", "x")]


def test_publishing_never_drops_a_managed_table(spark):
    catalog.ensure_namespace(spark, "kept")
    spark.sql("CREATE TABLE IF NOT EXISTS kept.sales AS SELECT 7 AS amount")
    with pytest.raises(ValueError, match="managed"):
        catalog.register_table(spark, "kept", "sales", fresh(), partitioned=False)
    assert spark.table("kept.sales").first().amount == 7
    found = catalog.published_objects(spark, ["kept"]).collect()
    assert [tuple(r) for r in found] == [("kept", "sales", "table")]


def test_dashboard_sections_are_null_without_rows(spark):
    t = jobs.core_tables(spark, data_dir("sf0.001"))
    none = t["ads"].limit(0)
    empty = spark.createDataFrame([], "customer_count bigint, segment string, customer_pct double, "
                                      "total_monetary double, monetary_pct double")
    ranks = spark.createDataFrame([], "revenue_rank int, category string, product_revenue double, cumulative_revenue_share_pct double")
    states = spark.createDataFrame([], "gmv_rank int, customer_state string, gmv double, gmv_share_pct double, "
                                       "late_delivery_rate double, avg_delivery_days double")
    row = dashboard.dashboard_payload(reports.dashboard_kpi_summary(none), none, empty, ranks, states).first()
    assert list(row) == [None] * 5


def test_failed_run_gives_a_failing_exit_code(spark, monkeypatch):
    monkeypatch.setattr("orderlake.__main__.build_session", lambda master: spark)
    raw, out = data_dir("sf0.001"), fresh()
    assert main(["warehouse_refresh", raw, "--out", out]) == 1
    assert main(["warehouse_refresh", raw, "--out", out, "--allow-failed-checks"]) == 0
    for table in ("dwd_order_detail", "ads_daily_business_overview"):
        assert spark.read.parquet(f"{out}/reports/{table}_profile").count() > 20


def test_no_shuffle_carries_review_texts(spark):
    plan = jobs.core_detail(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    below = [line for line in plan.split("\n") if "review_comment_message" in line]
    assert below and not any("Exchange" in line or "HashAggregate" in line for line in below)
