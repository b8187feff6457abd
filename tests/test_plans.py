"""Physical plans: rules stay in the JVM, scans are pruned, big groups are not sorted in one task."""

from __future__ import annotations

import contextlib
import io

import pytest

from starmart.plans import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    jobs.run_sales_by_month, jobs.run_sales_by_channel, jobs.run_revenue_by_country_year,
    jobs.run_load_dim_users, jobs.run_load_dim_products, jobs.run_check_primary_keys,
    jobs.run_junk_value_report, jobs.run_mean_sale_gap_by_year, jobs.run_next_sale_gap,
])
def test_no_python_in_cleaning_or_reports(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_fact_scan_is_pruned_and_filtered(spark):
    text = plan_text(jobs.run_sales_by_month(spark, data_dir("sf0.001")))
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "product_quantity" in line]
    assert scans, text
    assert all("user_uuid" not in s and "card_number" not in s for s in scans)
    assert "IsNotNull(product_code)" in text
    assert "BroadcastHashJoin" in text


def test_mean_gap_needs_no_window(spark):
    text = plan_text(jobs.run_mean_sale_gap_by_year(spark, data_dir("sf0.001")))
    assert "Window" not in text


def test_next_gap_windows_only_within_ranges(spark):
    text = plan_text(jobs.run_next_sale_gap(spark, data_dir("sf0.001")))
    windows = [line for line in text.splitlines() if line.strip().startswith("Arguments") and "windowspecdefinition" in line]
    assert windows
    assert all("windowspecdefinition(__range" in w or "windowspecdefinition(__range" in w.replace(" ", "") for w in windows)


def test_bucketed_star_joins_sales_without_a_shuffle(spark):
    from starmart.plans import reports

    tables = jobs.run_build_bucketed_star(spark, data_dir("sf0.01"), database="bucketed_test")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orders, times = tables["orders_table"], tables["dim_date_times"]
        per_sale = orders.groupBy("date_uuid").count()
        joined = per_sale.join(times.select("date_uuid", "month"), "date_uuid")
        text = plan_text(joined)
        assert "SortMergeJoin" in text and "Exchange" not in text
        plain = jobs.run_sales_by_month(spark, data_dir("sf0.01")).collect()
        bucketed = reports.sales_by_month(orders, tables["dim_products"], times).collect()
        assert bucketed == plain
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_release_removes_only_staged_folders(spark):
    import os

    from starmart import runtime

    first = jobs.run_sales_by_month(spark, data_dir("sf0.001")).collect()
    base = runtime.work_dir(spark).replace("file:", "") + "/starmart"
    assert os.listdir(base)
    removed = jobs.release(spark)
    assert removed > 0
    assert not [d for d in os.listdir(base) if not d.startswith(".")]
    assert jobs.run_sales_by_month(spark, data_dir("sf0.001")).collect() == first


def test_command_line_runs_a_job(spark, capsys):
    import os
    import tempfile

    from starmart.__main__ import job_names, main

    assert "sales_by_month" in job_names() and "build_star" in job_names()
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "months")
    main(["sales_by_month", data_dir("sf0.001"), "--out", out], spark=spark)
    assert spark.read.parquet(out).count() == 12
    main(["--list"], spark=spark)
    assert "next_sale_gap" in capsys.readouterr().out


def test_reports_over_a_stored_star_match_the_jobs(spark):
    import os
    import tempfile

    from starmart.plans import reports, star

    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "star")
    summary = {r.table_name: r.rows for r in jobs.run_build_star(spark, data_dir("sf0.001"), target).collect()}
    t = star.read_star(spark, target)
    assert {name: df.count() for name, df in t.items()} == summary
    stored = reports.sales_by_channel(t["orders_table"], t["dim_products"], t["dim_store_details"]).collect()
    assert stored == jobs.run_sales_by_channel(spark, data_dir("sf0.001")).collect()


def test_store_reports_shuffle_sums_instead_of_order_lines(spark):
    text = plan_text(jobs.run_sales_by_channel(spark, data_dir("sf0.01")))
    assert "partial_sum(product_quantity" in text


def test_one_range_per_task_and_no_shuffle_before_the_window(spark):
    from starmart.operators.ordered import next_in_group

    rows = spark.range(4000).selectExpr("1 as g", "id as o")
    result = next_in_group(rows, "g", ["o"], ["o"], num_ranges=16)
    text = plan_text(result)
    assert text.count("hashpartitioning(__range") <= 2  # the boundary rows alone
    assert result.where("next_o = o + 1").count() == 3999


def test_every_report_runs_on_a_stored_star(spark, tmp_path):
    jobs.run_build_star(spark, data_dir("sf0.001"), str(tmp_path)).collect()
    jobs.run_build_star(spark, data_dir("sf0.001"), str(tmp_path)).collect()
    for job in (jobs.run_sales_by_month, jobs.run_stores_by_country, jobs.run_mean_sale_gap_by_year):
        assert job(spark, str(tmp_path)).collect() == job(spark, data_dir("sf0.001")).collect()
    insights = [jobs.run_sales_insights(spark, d) for d in (str(tmp_path), data_dir("sf0.001"))]
    assert len({frozenset(map(tuple, r.collect())) for r in insights}) == 1


def test_nine_answers_read_the_order_lines_once(spark):
    text = plan_text(jobs.run_sales_insights(spark, data_dir("sf0.001")))
    assert "product_code" not in text and "all_lines" in text
