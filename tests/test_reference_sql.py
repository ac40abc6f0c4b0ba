"""Every report with reference SQL equals that SQL, run by DuckDB over the
same tables, on the small sample and on the sample with nulls, repeated
rows and repeated keys."""

from __future__ import annotations

import importlib
import math
from datetime import date, datetime

import duckdb
import pytest

from menulytics import reports
from menulytics.sources.tables import TABLES

# Report name -> (operator module, SQL constant).
REFERENCE_SQL = {
    "item_pairs": ("baskets", "ITEM_PAIRS_SQL"),
    "measured_elasticity": ("pricing", "MEASURED_ELASTICITY_SQL"),
    "revenue_at_menu_in_force": ("pricing", "REVENUE_AT_MENU_IN_FORCE_SQL"),
    "seat_utilization": ("bookings", "SEAT_UTILIZATION_SQL"),
    "menu_price_history": ("history", "MENU_PRICE_HISTORY_SQL"),
    "late_arrivals": ("history", "LATE_ARRIVALS_SQL"),
    "action_plan": ("rankings", "ACTION_PLAN_SQL"),
    "assign_item_ids": ("matching", "ASSIGN_ITEM_IDS_SQL"),
    "basic_checks": ("diagnostics", "BASIC_CHECKS_SQL"),
    "booking_summary": ("bookings", "BOOKING_SUMMARY_SQL"),
    "category_benchmarks": ("performance", "CATEGORY_BENCHMARKS_SQL"),
    "category_summary": ("performance", "CATEGORY_SUMMARY_SQL"),
    "chain_category_summary": ("chain", "CHAIN_CATEGORY_SUMMARY_SQL"),
    "chain_site_league": ("chain", "CHAIN_SITE_LEAGUE_SQL"),
    "clean_menu": ("cleaning", "CLEAN_MENU_SQL"),
    "clean_order_lines": ("cleaning", "CLEAN_ORDER_LINES_SQL"),
    "consultant_tags": ("performance", "CONSULTANT_TAGS_SQL"),
    "contribution_shares": ("performance", "CONTRIBUTION_SHARES_SQL"),
    "cost_scenario": ("scenarios", "COST_SCENARIO_SQL"),
    "cost_waste": ("cleaning", "COST_WASTE_SQL"),
    "waste_by_reason": ("cleaning", "WASTE_BY_REASON_SQL"),
    "daily_units": ("performance", "DAILY_UNITS_SQL"),
    "data_quality_notes": ("quality", "DATA_QUALITY_NOTES_SQL"),
    "data_quality_report": ("quality", "DATA_QUALITY_REPORT_SQL"),
    "daypart_performance": ("timeline", "DAYPART_PERFORMANCE_SQL"),
    "derive_menu_distinct": ("pos", "DERIVE_MENU_DISTINCT_SQL"),
    "derive_menu_mean": ("pos", "DERIVE_MENU_MEAN_SQL"),
    "derive_menu_median": ("pos", "DERIVE_MENU_MEDIAN_SQL"),
    "diagnose_menu": ("diagnostics", "DIAGNOSE_MENU_SQL"),
    "diagnose_relationships": ("diagnostics", "DIAGNOSE_RELATIONSHIPS_SQL"),
    "diagnose_sales": ("diagnostics", "DIAGNOSE_SALES_SQL"),
    "diagnose_waste": ("diagnostics", "DIAGNOSE_WASTE_SQL"),
    "duplicate_menu_items": ("cleaning", "DUPLICATE_MENU_ITEMS_SQL"),
    "expected_metrics": ("evaluation", "EXPECTED_METRICS_SQL"),
    "health_status": ("diagnostics", "HEALTH_STATUS_SQL"),
    "ingest_bookings_batch": ("cleaning", "INGEST_BOOKINGS_BATCH_SQL"),
    "insight_summary": ("insights", "INSIGHT_SUMMARY_SQL"),
    "item_insights": ("insights", "ITEM_INSIGHTS_SQL"),
    "item_issue_detection": ("insights", "ITEM_ISSUE_DETECTION_SQL"),
    "item_performance": ("performance", "ITEM_PERFORMANCE_SQL"),
    "label_recall": ("evaluation", "LABEL_RECALL_SQL"),
    "line_gp_after_waste": ("timeline", "LINE_GP_AFTER_WASTE_SQL"),
    "menu_engineering": ("performance", "MENU_ENGINEERING_SQL"),
    "menu_gate": ("cleaning", "MENU_GATE_SQL"),
    "menu_matrix_points": ("rankings", "MENU_MATRIX_POINTS_SQL"),
    "menu_thresholds": ("performance", "MENU_THRESHOLDS_SQL"),
    "monthly_performance": ("timeline", "MONTHLY_PERFORMANCE_SQL"),
    "normalize_categories": ("cleaning", "NORMALIZE_CATEGORIES_SQL"),
    "opportunity_list": ("rankings", "OPPORTUNITY_LIST_SQL"),
    "opportunity_range": ("insights", "OPPORTUNITY_RANGE_SQL"),
    "order_date_gate": ("cleaning", "ORDER_DATE_GATE_SQL"),
    "orphan_keys": ("matching", "ORPHAN_KEYS_SQL"),
    "overall_quality": ("diagnostics", "OVERALL_QUALITY_SQL"),
    "parse_money": ("cleaning", "PARSE_MONEY_SQL"),
    "prepared_pos_sales": ("pos", "PREPARED_POS_SALES_SQL"),
    "price_lines": ("matching", "PRICE_LINES_SQL"),
    "price_scenario": ("scenarios", "PRICE_SCENARIO_SQL"),
    "profit_projection": ("insights", "PROFIT_PROJECTION_SQL"),
    "rank_quadrants": ("performance", "RANK_QUADRANTS_SQL"),
    "reconcile_totals": ("quality", "RECONCILE_TOTALS_SQL"),
    "reliability_score": ("quality", "RELIABILITY_SCORE_SQL"),
    "repair_pos_amounts": ("pos", "REPAIR_POS_AMOUNTS_SQL"),
    "risk_list": ("rankings", "RISK_LIST_SQL"),
    "scenario_suite": ("scenarios", "SCENARIO_SUITE_SQL"),
    "staff_attendance_summary": ("staff", "STAFF_ATTENDANCE_SUMMARY_SQL"),
    "staff_performance": ("staff", "STAFF_PERFORMANCE_SQL"),
    "standardize_pos_sales": ("pos", "STANDARDIZE_POS_SALES_SQL"),
    "standardize_pos_sales_lenient": ("pos", "STANDARDIZE_POS_SALES_LENIENT_SQL"),
    "time_granularity": ("timeline", "TIME_GRANULARITY_SQL"),
    "time_highlights": ("timeline", "TIME_HIGHLIGHTS_SQL"),
    "top_insights": ("insights", "TOP_INSIGHTS_SQL"),
    "top_items_by_class": ("rankings", "TOP_ITEMS_BY_CLASS_SQL"),
    "top_margin_items": ("rankings", "TOP_MARGIN_ITEMS_SQL"),
    "top_staff": ("staff", "TOP_STAFF_SQL"),
    "top_waste_items": ("rankings", "TOP_WASTE_ITEMS_SQL"),
    "topline_metrics": ("performance", "TOPLINE_METRICS_SQL"),
    "unmatched_sales": ("matching", "UNMATCHED_SALES_SQL"),
    "unmatched_waste": ("matching", "UNMATCHED_WASTE_SQL"),
    "unsold_items": ("matching", "UNSOLD_ITEMS_SQL"),
    "validate_menu": ("quality", "VALIDATE_MENU_SQL"),
    "validate_orders": ("quality", "VALIDATE_ORDERS_SQL"),
    "validation_scorecard": ("evaluation", "VALIDATION_SCORECARD_SQL"),
    "validation_summary": ("quality", "VALIDATION_SUMMARY_SQL"),
    "waste_strategy": ("insights", "WASTE_STRATEGY_SQL"),
    "weekday_performance": ("timeline", "WEEKDAY_PERFORMANCE_SQL"),
}


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (datetime, date)):
        return value.isoformat()
    return value


def _sort_key(row):
    """Exact fields first, then floats rounded coarsely, so that summation
    order never changes the order of rows."""
    exact = tuple(repr(v) for v in row if not isinstance(v, float))
    coarse = tuple(round(v, 2) for v in row if isinstance(v, float))
    return exact, coarse


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("report", sorted(REFERENCE_SQL))
def test_report_equals_reference_sql(spark, dataset, report):
    folder, con = dataset
    module, constant = REFERENCE_SQL[report]
    sql = getattr(importlib.import_module(f"menulytics.operators.{module}"), constant)
    rel = con.sql(sql)
    expected = _rows(rel.fetchall())
    got = _rows(getattr(reports, report)(spark, folder).select(*rel.columns).collect())
    assert len(got) == len(expected)
    mismatched = [(g, e) for g, e in zip(got, expected) if not _same(g, e)]
    assert not mismatched, mismatched[:3]
