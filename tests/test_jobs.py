"""Landing, partition rewrites, quality gates, CSV round trips, reconciliation
and catalog publishing, run on the smallest test folder."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.operators import profile as prof
from orderlake.operators.quality import check_summary
from orderlake.plans import analysis, jobs, quality_suite
from orderlake.schemas import feed
from orderlake.sources.csv import csv_export, csv_scan
from orderlake.sources.feeds import read_feed
from orderlake.sources.landing import null_token_cleanup, ods_landing, review_surrogate_key

from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_landing_keeps_every_row_and_rerun_replaces(spark, small):
    out = fresh()
    first = {r["ods_table"]: r for r in jobs.ods_landing(spark, small, out).collect()}
    assert len(first) == 9 and all(r["status"] == "PASS" for r in first.values())
    jobs.ods_landing(spark, small, out)
    orders = spark.read.parquet(f"{out}/ods/ods_orders")
    assert orders.count() == read_feed(spark, small, "orders").count()
    assert set(orders.columns) >= {"loaded_at", "dt"}


def test_landing_names_all_missing_feeds(spark, small):
    empty = fresh()
    with pytest.raises(FileNotFoundError, match="raw_orders.*raw_sellers"):
        ods_landing(spark, empty, fresh(), datetime(2024, 1, 1), names=["raw_orders", "raw_sellers"])


def test_dt_partition_rewrite_keeps_other_days(spark, small):
    rows = jobs.dt_partition_rewrite(spark, small, fresh()).collect()
    n = read_feed(spark, small, "orders").count()
    assert [r["dt"] for r in rows] == ["2024-01-01", "2024-01-02"]
    assert all(r["row_count"] == n for r in rows)


def test_null_tokens_become_null_exactly(spark):
    df = spark.createDataFrame([("", "nan", " nan", "NAN", "NULL", "x", "N/A", None)],
                               feed("orders").schema)
    r = null_token_cleanup(df).first()
    assert list(r) == [None, None, " nan", "NAN", None, "x", None, None]


def test_review_keys_are_unique(spark, small):
    reviews = read_feed(spark, small, "order_reviews")
    keyed = review_surrogate_key(reviews.unionAll(reviews))
    assert keyed.select("review_row_id").distinct().count() == 2 * reviews.count()


def test_landing_checks_all_pass(spark, small):
    rows = jobs.landing_checks(spark, small, fresh()).collect()
    assert len(rows) == 49 and all(r["status"] == "PASS" for r in rows)


def test_quality_suite_has_96_checks_and_flags_faults(spark, small):
    out = fresh()
    results = jobs.quality_suite_job(spark, small, out)
    assert results.count() == 96
    summary = {r["layer"]: r for r in check_summary(results).collect()}
    assert summary["ALL"]["total_checks"] == 96
    # A detail table with a negative amount, a repeated order and a bad flag
    # (made-up rows) must fail exactly those rules.
    bad = spark.createDataFrame(
        [("o1", "u1", "2022-01-01", "delivered", -1.0, 1.0, 1.0, 1, 2, "2024-01-01"),
         ("o1", "u1", "2022-01-01", "delivered", 1.0, 1.0, 1.0, 0, 0, "2024-01-01")],
        "order_id string, customer_unique_id string, purchase_date string, order_status string, "
        "total_payment_amount double, total_product_amount double, total_freight_amount double, "
        "is_delivered int, is_late_delivery int, dt string")
    checks = {r["check_name"]: r["status"] for r in
              quality_suite.dwd_checks(spark, bad, datetime(2024, 1, 1)).collect()}
    failed = {k for k, v in checks.items() if v == "FAIL"}
    assert failed == {"primary_key_duplicate_check", "negative_amount_check_total_payment_amount",
                      "binary_flag_check_is_late_delivery"}
    absent = quality_suite.dws_checks(spark, None, datetime(2024, 1, 1)).collect()
    assert [(r["check_name"], r["status"]) for r in absent] == [("file_existence_check", "FAIL")]


def test_warehouse_refresh_stops_at_failed_checks_and_reruns_identically(spark, small):
    out = fresh()
    run = [tuple(r) for r in jobs.warehouse_refresh(spark, small, out).orderBy("step_order").collect()]
    failed = spark.read.parquet(f"{out}/reports/quality_check_results").filter("status = 'FAIL'").count()
    statuses = [s for _, _, s in run]
    if failed:
        assert statuses == ["PASS"] * 5 + ["FAIL", "SKIPPED"]
    else:
        assert statuses == ["PASS"] * 7
    first = spark.read.parquet(f"{out}/dwd/dwd_order_detail").collect()
    jobs.warehouse_refresh(spark, small, out, fail_on_check=False)
    again = spark.read.parquet(f"{out}/dwd/dwd_order_detail").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    ran = jobs.warehouse_refresh(spark, small, fresh(), fail_on_check=False).collect()
    assert all(r["status"] == "PASS" for r in ran)


def test_csv_export_round_trip(spark, small):
    geo = read_feed(spark, small, "geolocation")
    back = jobs.csv_export_roundtrip(spark, small, fresh())
    assert back.count() == geo.count()
    assert back.exceptAll(geo).count() == 0 and geo.exceptAll(back).count() == 0


def test_csv_scan_keeps_quoted_line_breaks(spark):
    # Made-up review rows with quotes, commas, line breaks and blank text.
    rows = [("r1", "o1", 5, 'say "hi", ok', "line1\r\nline2", "2022-01-01 00:00:00", None),
            ("r2", "o2", None, "", "  ", None, "x"), ("r3", "o3", 1, None, "é😀", None, None)]
    df = spark.createDataFrame(rows, feed("order_reviews").schema)
    path = os.path.join(fresh(), "reviews")
    csv_export(df, path, quote_all=False)
    back = csv_scan(spark, path, feed("order_reviews").schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_reconcile_landing_snapshots_all_zero(spark, small):
    rows = jobs.reconcile_landing_snapshots(spark, small, fresh()).collect()
    assert len(rows) == 11 and all(r["abs_diff"] == 0 and r["status"] == "PASS" for r in rows)


def test_reconcile_core_layers_identical_inputs(spark, small):
    rows = jobs.reconcile_core_layers(spark, small, fresh()).collect()
    assert len(rows) == 23 and all(r["status"] == "PASS" for r in rows)


def test_publish_layers_queryable_by_sql(spark, small):
    published = jobs.publish_layers(spark, small, fresh()).collect()
    kinds = [r["kind"] for r in published]
    assert kinds.count("view") == 8 and kinds.count("table") == 15
    n = spark.sql("SELECT count(*) FROM staging.stg_orders").first()[0]
    assert n == read_feed(spark, small, "orders").count()
    assert spark.sql("SELECT count(*) FROM ads.ads_geo_state_summary").first()[0] > 0


def test_schema_tests(spark, small):
    rows = jobs.schema_test_suite(spark, small, fresh()).collect()
    assert len(rows) == 35
    status = {(r["model"], r["column_name"], r["test"]): r["status"] for r in rows}
    assert status[("dwd_order_detail", "order_id", "unique")] == "PASS"


def test_no_python_udfs_in_core_plans(spark, small):
    t = jobs.core_tables(spark, small)
    for df in t.values():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_ignore_partition_count(spark, small):
    before = sorted(map(tuple, jobs.core_tables(spark, small)["ads"].collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, jobs.core_tables(spark, small)["ads"].collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_constraint_check_refuses_failing_feeds(spark, small):
    out = fresh()
    report = {r["table_name"]: r["status"] for r in
              jobs.load_constraint_check(spark, small, out).collect()}
    for name, status in report.items():
        landed = os.path.exists(f"{out}/ods/{feed(name).ods_name}")
        assert landed == (status == "PASS"), name


def test_key_constraint_counts_every_repeated_row(spark):
    from orderlake.operators.profile import key_constraint_check
    # Made-up rows: one key on three rows, one NULL key, one clean row.
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 3), ("b", 4)],
                               "order_id string, v int")
    r = key_constraint_check(df, "t", ("order_id",)).first()
    assert (r["row_count"], r["duplicate_key_rows"], r["null_key_rows"], r["status"]) == (
        5, 3, 1, "FAIL")


def test_schema_tests_count_failures(spark):
    from orderlake.plans.quality_suite import schema_tests
    df = spark.createDataFrame([("", 1), ("shipped", 2), ("Nope", 3), ("Nope", 4), (None, 5)],
                               "order_status string, k int")
    got = {r["test"]: r for r in schema_tests(df, "m", [("order_status", t) for t in (
        "accepted_values", "unique", "not_null")]).collect()}
    accepted = got["accepted_values"]
    assert (accepted["failures"], accepted["status"]) == (2, "FAIL")
    unique = got["unique"]
    assert unique["failures"] == 1
    assert got["not_null"]["failures"] == 1


def test_reconcile_flags_differences(spark):
    from orderlake.operators.reconcile import Metric, reconcile_mixed, reconcile_numbers
    left = spark.createDataFrame([(10, 5.00, "a")], "n long, money double, top string")
    right = spark.createDataFrame([(10, 5.02, "b")], "n long, money double, top string")
    rows = {r["metric_name"]: r for r in reconcile_numbers(
        left.select("n", "money"), right.select("n", "money"),
        [Metric("n", 0.0, "X"), Metric("money", 0.01, "X")]).collect()}
    assert rows["n"]["status"] == "PASS" and rows["money"]["status"] == "FAIL"
    assert abs(rows["money"]["difference"] - 0.02) < 1e-12
    text = reconcile_mixed(left, right, [Metric("top", None, "X")]).first()
    assert (text["left_text"], text["right_text"], text["status"]) == ("a", "b", "FAIL")


def test_encoding_detection_reads_latin1_and_bom(spark):
    from orderlake.sources.csv import csv_scan_any_encoding
    folder = fresh()
    # Made-up buyer rows with accented city names.
    header = "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
    body = 'c1,u1,01037,"são paulo",SP\nc2,u2,00054,"bogotá, d.c.",DC\n'
    for name, data in (("utf8.csv", (header + body).encode("utf-8")),
                       ("bom.csv", b"\xef\xbb\xbf" + (header + body).encode("utf-8")),
                       ("latin1.csv", (header + body).encode("latin-1"))):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    rows = csv_scan_any_encoding(spark, folder, feed("customers").schema).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r["source_file"]), set()).add(
            (r["customer_id"], r["customer_zip_code_prefix"], r["customer_city"]))
    expect = {("c1", "01037", "são paulo"), ("c2", "00054", "bogotá, d.c.")}
    assert by_file == {"utf8.csv": expect, "bom.csv": expect, "latin1.csv": expect}


def test_csv_files_with_signs_in_their_names_and_empty_files(spark):
    from orderlake.sources.csv import csv_scan_any_encoding
    schema = feed("category_translation").schema
    folder, empty = fresh(), fresh()
    for name in ("feed[1].csv", "feed 1 {a}*?.csv", "100%.csv"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write("local,english\nmóveis,furniture\n".encode("latin-1"))
    for where in (folder, empty):
        open(os.path.join(where, "none.csv"), "wb").close()
    found = csv_scan_any_encoding(spark, folder, schema).collect()
    assert [tuple(r)[:2] for r in found] == [("móveis", "furniture")] * 3
    nothing = csv_scan_any_encoding(spark, empty, schema)
    assert nothing.count() == 0 and nothing.columns == [*schema.names, "source_file"]


def test_sample_rows_keep_copies(spark):
    from orderlake.operators.profile import sample_rows
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("c",), ("d",), ("e",), ("f",)], "k string")
    rows = [(r["sample_rank"], r["sample_key"]) for r in
            sample_rows(df, "t", ("k",)).orderBy("sample_rank").collect()]
    assert rows == [(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, "d")]


def test_reconcile_analysis_marts_identical_inputs(spark, small):
    rows = jobs.reconcile_analysis_marts(spark, small, fresh()).collect()
    assert len(rows) == 11 and all(r["status"] == "PASS" for r in rows)
    names = {r["metric_name"]: r for r in rows}
    assert names["top_category"]["left_text"] == names["top_category"]["right_text"]
    assert names["total_gmv"]["tolerance"] == 1.0


def test_dashboard_payload_sections(spark, small):
    doc = jobs.dashboard_payload(spark, small, fresh()).collect()
    assert len(doc) == 1
    p = doc[0]
    assert " ~ " in p["kpi"]["date_range"]
    dates = p["daily"]["dates"]
    assert dates == sorted(dates) and len(dates) == len(p["daily"]["gmv"]) == len(p["daily"]["gmv_7d"])
    monetary = p["rfm"]["total_monetary"]
    assert monetary == sorted(monetary, reverse=True)
    cat = p["category"]
    assert len(cat["top_names"]) <= 15 and len(cat["pareto_names"]) <= 20
    assert cat["pareto_cumulative"] == sorted(cat["pareto_cumulative"])
    assert cat["total_categories"] >= len(cat["pareto_names"])
    assert len(p["geo"]["states"]) <= 12


def test_analysis_refresh_records_rows(spark, small):
    rows = jobs.analysis_refresh(spark, small, fresh()).orderBy("step_order").collect()
    assert [r["status"] for r in rows] == ["PASS"] * 3
    assert all(r["output_rows"] > 0 for r in rows)


def test_core_copy_comparison(spark, small):
    out = fresh()
    mine = jobs._written_core(spark, small, f"{out}/a", datetime(2024, 1, 1))
    same = jobs._written_core(spark, small, f"{out}/b", datetime(2024, 1, 1))
    rows = jobs.compare_core_copies(mine, same).collect()
    assert len(rows) == 21 and all(r["status"] == "PASS" for r in rows)
    dates = {r["metric_name"]: r for r in rows if r["metric_name"].endswith("_date")}
    assert all(r["tolerance"] is None and r["warehouse_value"] == r["database_value"]
               for r in dates.values())
    # A copy missing its last day disagrees on rows, totals and the end date.
    last = mine["dws"].agg(F.max("purchase_date")).first()[0]
    short = dict(same, dws=same["dws"].filter(F.col("purchase_date") != last))
    failed = {r["metric_name"] for r in jobs.compare_core_copies(mine, short).collect()
              if r["status"] == "FAIL"}
    assert {"dws_row_count", "dws_end_date", "dws_total_order_count"} <= failed


def test_ordered_export_keeps_key_order(spark):
    import glob
    df = spark.range(0, 500, 1, 7).select((F.col("id") * 7919 % 500).alias("k"),
                                          F.col("id").cast("string").alias("v"))
    path = os.path.join(fresh(), "ordered")
    csv_export(df.repartition(5), path, order_by=[F.col("k").desc()])
    keys = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part, encoding="utf-8") as fh:
            keys += [int(line.split(",")[0].strip('"')) for line in fh.read().splitlines()[1:]]
    assert keys == sorted(range(500), reverse=True)


def test_value_rules_on_absent_columns_are_skipped(spark, small):
    dwd = jobs.core_detail(spark, small, datetime(2024, 1, 1)).drop("total_freight_amount")
    checks = {r["check_name"]: r["status"] for r in
              quality_suite.dwd_checks(spark, dwd, datetime(2024, 1, 1)).collect()}
    assert checks["required_column_check_total_freight_amount"] == "FAIL"
    assert "negative_amount_check_total_freight_amount" not in checks
    assert len(checks) == 19


def test_command_line_runs_a_job(small):
    import subprocess
    import sys
    out = fresh()
    proc = subprocess.run(
        [sys.executable, "-m", "orderlake", "analysis_refresh", small, "--out", out,
         "--run-ts", "2024-02-03 04:05:06", "--master", "local[2]"],
        capture_output=True, text=True, timeout=600,
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert proc.returncode == 0, proc.stderr[-2000:]
    assert "Customer RFM Segmentation" in proc.stdout
    assert os.path.isdir(os.path.join(out, "ads", "ads_customer_rfm", "dt=2024-02-03"))


def test_marts_are_compared_on_the_columns_that_they_read(spark, small):
    out = fresh()
    jobs.reconcile_analysis_marts(spark, small, out)
    for side in ("left", "right"):
        stored = spark.read.parquet(f"{out}/{side}/dwd/dwd_order_detail")
        assert stored.drop("dt").columns == analysis.MART_INPUTS
        assert stored.count() == jobs.order_delivery_metrics(spark, small).count()


def test_long_rows_are_compared_by_digest(spark):
    rows = spark.createDataFrame([("a" * 5000, 0.0), ("a" * 5000, -0.0), ("a" * 4999 + "b", 0.0), (None, 0.0)], "text string, x double")
    assert {len(r[0]) for r in rows.select(prof._row_text(rows, rows.columns)).collect()} == {16}
    assert tuple(prof.table_profile(rows, "t", ("x",)).first()) == ("t", 4, 2, 1, "x", 3)
