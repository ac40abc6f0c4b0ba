"""An item without an exported code, at a site that exports codes, counts like any other; the chain is made up for the test."""

from __future__ import annotations

from datetime import date

import pytest

from menulytics import reports
from tests.conftest import ts, write_exports


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    site = (1, "S000001", "One", "cafe", "north", 40, "lines", date(2020, 1, 1), None)
    menu = [(1, 7, "Soup", "Starters", "6.00", "2.00", ts("2024-01-01")), (1, None, "Pie", "Mains", "12.00", "4.00", ts("2024-01-01"))]
    lines = [(1, 1, 1, "2024-02-01 12:00:00", 7, "Soup", "1", 5, None, ts("2024-02-01")),
             (1, 1, 2, "2024-02-01 12:00:00", None, "Pie", "2", 5, None, ts("2024-02-01"))]
    waste = [(1, ts("2024-02-02"), "Pie", "3", "dropped", None)]
    labels = [(1, "Pie", ["mains"], None, True, False, "hero")]
    return write_exports(spark, str(tmp_path_factory.mktemp("codes")), sites=[site], menu_items=menu, order_lines=lines, waste_logs=waste, item_labels=labels)


def test_revenue_and_waste_are_whole(spark, folder):
    items = {r.item_name: r for r in reports.item_performance(spark, folder).collect()}
    assert items["Pie"].item_id is None and (items["Pie"].revenue, items["Pie"].waste_cost) == (24.0, 12.0)
    assert sum(r.line_revenue for r in reports.price_lines(spark, folder).collect()) == 30.0
    month = reports.monthly_performance(spark, folder).collect()[0]
    assert (month.revenue, month.gp_after_waste) == (30.0, 8.0)


def test_insights_name_the_item(spark, folder):
    found = reports.item_insights(spark, folder).collect()
    assert all(r.id and r.label for r in found) and any("pie" in r.id for r in found)
    recall = {r.label: r.found for r in reports.label_recall(spark, folder).collect()}
    assert recall["opportunity"] == int(any("pie" in r.id and r.type == "opportunity" for r in found))
