"""Shape of the physical plans: what is read, where Python runs, and how
windows are partitioned."""

from __future__ import annotations

import pytest

from menulytics import reports
from menulytics.operators import timeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sample(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("report", ["clean_order_lines", "item_performance", "monthly_performance", "staff_performance"])
def test_order_line_scans_skip_notes(spark, sample, report):
    plan = _plan(getattr(reports, report)(spark, sample))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_id" in line]
    assert scans and all("line_note" not in line for line in scans)


@pytest.mark.parametrize("report", ["item_performance", "scenario_suite", "item_insights", "diagnose_sales",
                                    "standardize_pos_sales"])
def test_python_only_for_category_spellings(spark, sample, report):
    plan = _plan(getattr(reports, report)(spark, sample))
    assert "BatchEvalPython" not in plan
    for line in plan.splitlines():
        if "ArrowEvalPython" in line:
            assert "_canonical_udf" in line


def test_no_window_without_partition_over_lines(spark, sample):
    plan = _plan(reports.clean_order_lines(spark, sample))
    windows = [line for line in plan.splitlines() if " Window " in f" {line.strip()} "]
    assert all("windowspecdefinition(site_id" in line or "windowspecdefinition(order_id" in line for line in windows)


def test_item_reports_never_copy_the_till_lines(spark, sample):
    folder = spark.sparkContext.getCheckpointDir()
    files = spark.sparkContext._jvm.java.io.File(folder.removeprefix("file:"))
    before = set(files.list())
    for report in ("opportunity_list", "item_insights"):
        getattr(reports, report)(spark, sample).collect()
    new = [name for name in files.list() if name not in before and name.startswith("menulytics-")]
    written = [sorted(spark._jvm.java.io.File(f"{files.getPath()}/{name}/clean").list()) for name in new]
    assert written == [["clean_menu", "cost_waste", "item_days"]] * 2


def test_forecasts_start_from_written_item_days(spark, sample):
    plan = _plan(reports.demand_forecast(spark, sample))
    assert not [line for line in plan.splitlines() if "FileScan parquet" in line and "order_id" in line]


def test_dayparts_choose_sites_after_summing_lines(spark):
    lines = spark.createDataFrame([], "site_id long, order_ts timestamp_ntz, order_id long, line_revenue double, line_gp_after_waste double")
    timed = spark.createDataFrame([], "site_id long, has_date_only boolean")
    assert "LeftSemi" not in _plan(timeline.daypart_performance(lines, timed))
