"""A five-item site worked by hand: every line sells one unit, and waste is
logged in several entries per item so that an item's waste never
duplicates it."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from menulytics import reports
from tests.conftest import write_exports

MENU = [("Burger", "Mains", "10", "4", 30, [2, 3]), ("Pizza", "mains", "£12.00", "5", 25, [3]),
        ("Pasta", "Main Dishes", "14", "6", 15, [1, 1, 2]), ("Salad", "Starters", "8", "3", 20, [2]),
        ("Soup", "starter", "6", "GBP 2", 10, [1])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    exported = datetime(2023, 12, 31)
    menu = [(1, None, f" {name} ", cat, price, cost, exported) for name, cat, price, cost, _, _ in MENU]
    lines, order_id = [], 0
    start = datetime(2024, 1, 1, 12, 0)
    for name, _, _, _, units, _ in MENU:
        for i in range(units):
            order_id += 1
            when = start + timedelta(days=i, hours=order_id % 10)
            lines.append((1, order_id, 1, when.strftime("%Y-%m-%d %H:%M:%S"), None, name, "1", 7, None, when))
    waste = [(1, exported, name, str(q), None, None) for name, _, _, _, _, qs in MENU for q in qs]
    sites = [(1, "S000001", "Test Site", "gastro_pub", "Area", 50, "lines", None, None)]
    return write_exports(spark, str(tmp_path_factory.mktemp("worked")), sites=sites, menu_items=menu,
                         order_lines=lines, waste_logs=waste)


def _by_name(df, key="item_name"):
    return {r[key]: r for r in df.collect()}


def test_item_performance(spark, folder):
    perf = _by_name(reports.item_performance(spark, folder))
    assert set(perf) == {"Burger", "Pizza", "Pasta", "Salad", "Soup"}
    assert perf["Burger"].units_sold == 30 and perf["Burger"].waste_qty == 5.0
    assert perf["Burger"].gross_profit == pytest.approx(180) and perf["Burger"].gp_after_waste == pytest.approx(160)
    assert perf["Pizza"].category == "Mains" and perf["Pizza"].sell_price == 12.0
    assert perf["Pasta"].gp_after_waste == pytest.approx(96)
    assert perf["Soup"].cost_per_unit == 2.0 and perf["Soup"].category == "Starters"
    top = reports.topline_metrics(spark, folder).collect()[0]
    assert top.total_revenue == pytest.approx(1030) and top.total_gp == pytest.approx(615)
    assert top.total_waste_cost == pytest.approx(67) and top.total_gp_after_waste == pytest.approx(548)
    assert top.total_units_sold == 100


def test_thresholds_and_classes(spark, folder):
    th = reports.menu_thresholds(spark, folder).collect()[0]
    assert th.item_count == 5 and th.p == 0.7
    assert th.units_threshold == pytest.approx(24) and th.margin_threshold == pytest.approx(0.62)
    classes = {r.item_name: r.menu_engineering_class for r in reports.menu_engineering(spark, folder).collect()}
    assert classes == {"Burger": "Plowhorse", "Pizza": "Plowhorse", "Pasta": "Dog", "Salad": "Puzzle", "Soup": "Puzzle"}


def test_consultant_tags(spark, folder):
    names = {r.item_name: r.item_id for r in reports.clean_menu(spark, folder).collect()}
    tags = {r.item_id: r.tags for r in reports.consultant_tags(spark, folder).collect()}
    assert tags[names["Pasta"]] == ["Overpriced Risk", "High Waste Risk", "Top Waste Contributor"]
    assert tags[names["Burger"]] == [] and tags[names["Pizza"]] == []


def test_issues(spark, folder):
    names = {r.item_id: r.item_name for r in reports.clean_menu(spark, folder).collect()}
    issues = {(names[r.item_id], r.issue) for r in reports.item_issue_detection(spark, folder).collect()}
    assert ("Burger", "avoidable_waste") in issues
    assert ("Pasta", "overpriced_low_volume") in issues and ("Pasta", "avoidable_waste") in issues
    # Pasta's waste is exactly a fifth of its gross profit, which is not above the limit.
    assert ("Pasta", "high_waste_ratio") not in issues


def test_scenarios(spark, folder):
    suite = {r.scenario: r for r in reports.scenario_suite(spark, folder).collect()}
    assert suite["A_premium_up_8"].delta_revenue == pytest.approx(0)
    assert suite["A_premium_up_8"].delta_gp_after_waste == pytest.approx(0)
    assert suite["B_puzzles_down_10"].delta_revenue == pytest.approx(-2.2)
    assert suite["B_puzzles_down_10"].delta_gp_after_waste == pytest.approx(-10.2)
    assert suite["C_mains_up_5"].delta_revenue == pytest.approx(2.7)
    assert suite["C_mains_up_5"].delta_gp_after_waste == pytest.approx(17.7)
    assert suite["D_cost_inflation_5"].delta_revenue == pytest.approx(0)
    assert suite["D_cost_inflation_5"].delta_gp_after_waste == pytest.approx(-20.75)
    assert {r.direction for r in suite.values()} == {"neutral"}


def test_zero_change_gives_zero_delta(spark, folder):
    from menulytics.operators.scenarios import price_scenario
    perf = reports.item_performance(spark, folder)
    rows = price_scenario(perf, pct=0.0).join(perf, ["site_id", "item_id"]).collect()
    assert all(r.new_revenue == pytest.approx(r.revenue) for r in rows)
    assert all(r.new_gp_after_waste == pytest.approx(r.gp_after_waste) for r in rows)
