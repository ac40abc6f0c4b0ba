"""Planning reports on chains worked by hand; all names and numbers are made up for the tests."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from menulytics import reports
from menulytics.operators.forecasts import demand_forecast
from menulytics.operators.pos import standardize_pos_sales
from tests.conftest import ts, write_exports

SITE = (1, "S000001", "One", "cafe", "north", 40, "lines", date(2020, 1, 1), None)


def line(order, no, when, name, qty="1"):
    return (1, order, no, when, None, name, qty, 5, None, ts("2024-12-31"))


@pytest.fixture(scope="module")
def repriced(spark, tmp_path_factory):
    """Soup rises from 4 to 5 in June and is unreadable in September; Pie starts in June."""
    menu = [(1, None, "Soup", "Starters", "4", "1", ts("2024-01-01")), (1, None, "Tea", "Drinks", "2", "1", ts("2024-01-01")),
            (1, None, "Soup", "Starters", "5", "2", ts("2024-06-01")), (1, None, "Tea", "Drinks", "2", "1", ts("2024-06-01")),
            (1, None, "Pie", "Mains", "9", "3", ts("2024-06-01")),
            (1, None, "Soup", "Starters", "TBC", "2", ts("2024-09-01")), (1, None, "Tea", "Drinks", "2", "1", ts("2024-09-01")),
            *[(1, None, f"Side {i}", "Sides", "1", "0", ts("2024-09-01")) for i in range(30)]]
    lines = [line(1, 1, "2023-12-30 10:00:00", "Soup"), line(2, 1, "2024-05-31 23:59:59", "Soup", "4"), line(2, 2, "2024-05-31 23:59:59", "Tea", "5"),
             line(3, 1, "2024-06-01 00:00:00", "Soup", "2"), line(3, 2, "2024-06-01 00:00:00", "Tea", "6"),
             line(4, 1, "2024-02-01 12:00:00", "Pie"), line(5, 1, "2024-10-01 12:00:00", "Soup"), line(6, 1, "2024-10-01 12:00:00", "Gift card")]
    roster = [(5, 1, "Ann", " Server", None, date(2024, 5, 22)), (6, 1, "Bo", None, None, date(2020, 1, 1)), (7, 2, "Cy", "Manager", None, date(2024, 12, 1))]
    bookings = [(i, site, ts(when), covers, None, status, None, ts("2024-01-01")) for i, (site, when, covers, status) in enumerate([
        (1, "2024-03-01T19:15", 4, "Booked"), (1, "2024-03-01T19:45", 2, None), (1, "2024-03-08T12:00", None, "Arrived"),
        (1, "2024-03-08T19:00", 9, "no_show"), (3, "2024-03-08T19:00", 5, "Arrived")])]
    return write_exports(spark, str(tmp_path_factory.mktemp("repriced")), sites=[SITE], menu_items=menu, order_lines=lines,
                         staff_roster=roster, bookings=bookings)


def test_revenue_at_the_menu_in_force(spark, repriced):
    rows = {r.month: (r.revenue, r.gross_profit, r.unpriced_lines) for r in reports.revenue_at_menu_in_force(spark, repriced).collect()}
    assert rows == {"2023-12": (4.0, 3.0, 0), "2024-05": (26.0, 17.0, 0), "2024-06": (22.0, 12.0, 0), "2024-02": (9.0, 6.0, 0), "2024-10": (5.0, 3.0, 1)}


def test_measured_elasticity(spark, repriced):
    rows = reports.measured_elasticity(spark, repriced).collect()
    assert [(r.category, r.price_changes) for r in rows] == [("Starters", 1)]
    assert rows[0].elasticity == pytest.approx(math.log((2 / 8) / (5 / 11)) / math.log(5 / 4)) and not rows[0].plausible


def test_staff_hours(spark, repriced):
    rows = {(r.site_id, r.month): r for r in reports.staff_hours_from_roster(spark, repriced).collect()}
    assert len(rows) == 2 * 5
    may = rows[1, "2024-05"]
    assert may.staff_by_role == {"server": 1, "unknown": 1} and may.hours == pytest.approx(160 + 160 * 10 / 31)
    assert rows[1, "2024-02"].staff == 1 and (rows[2, "2024-10"].staff_by_role, rows[2, "2024-10"].hours, rows[2, "2024-10"].revenue_per_hour) == ({}, 0.0, 0.0)


def test_seat_utilization(spark, repriced):
    rows = {(r.site_id, r.day_of_week, r.hour): tuple(r)[3:] for r in reports.seat_utilization(spark, repriced).collect()}
    assert rows == {(1, "Friday", 19): (3.0, 6, 3 / 40, 6 / 40), (1, "Friday", 12): (0.0, 0, 0.0, 0.0), (3, "Friday", 19): (5.0, 5, None, None)}


def test_item_pairs_count_orders_once(spark, tmp_path):
    menu = [(1, None, n, "Mains", "4", "1", ts("2024-01-01")) for n in "ABC"] + [(1, None, f"Dish {i:03}", "Mains", "4", "1", ts("2024-01-01")) for i in range(150)]
    lines = [line(1, 1, "2024-02-01", "B"), line(1, 2, "2024-02-01", "A"), line(1, 3, "2024-02-01", "B", "3"), line(2, 1, "2024-02-01", "A"),
             line(3, 1, "2024-02-01", "C"), line(3, 2, "2024-02-01", "off the menu")]
    lines += [line(4, i + 1, "2024-02-01", f"Dish {i % 150:03}") for i in range(3000)]
    rows = reports.item_pairs(spark, write_exports(spark, str(tmp_path), sites=[SITE], menu_items=menu, order_lines=lines))
    assert rows.count() == 1 + 150 * 149 // 2
    assert [tuple(r)[1:] for r in rows.where("item_a = 'A'").collect()] == [("A", "B", 1, 2, 1, 2.0)]


def test_forecast_beats_its_bound_and_ignores_the_test_span(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lines = reports.clean_order_lines(spark, folder)
    menu = reports.clean_menu(spark, folder).cache()
    rows = demand_forecast(lines, menu).toPandas()
    assert rows.forecast_units.ge(0).all() and rows.groupby(["site_id", "item_name"]).size().eq(56).all()
    sold = lines.where("matched").groupBy("site_id", "item_name", F.to_date("order_ts").alias("day")).agg(F.sum("qty").alias("n")).toPandas()
    spans = lines.groupBy("site_id").agg(F.to_date(F.min("order_ts")).alias("first"), F.to_date(F.max("order_ts")).alias("last")).toPandas().set_index("site_id")
    units = {}
    for r in sold.itertuples():
        if r.day <= spans["last"][r.site_id] - timedelta(28):
            units[r.site_id, r.item_name, r.day.weekday()] = units.get((r.site_id, r.item_name, r.day.weekday()), 0) + r.n
    ours = plain = 0.0
    for r in rows[rows.is_test].itertuples():
        first, known = spans["first"][r.site_id], spans["last"][r.site_id] - timedelta(28)
        days = sum((first + timedelta(i)).weekday() == r.sale_date.weekday() for i in range((known - first).days + 1))
        ours += (r.actual_units - r.forecast_units) ** 2
        plain += (r.actual_units - units.get((r.site_id, r.item_name, r.sale_date.weekday()), 0) / days) ** 2
    assert ours <= 1.05 * plain, ours / plain
    last = lines.groupBy("site_id").agg(F.max("order_ts").alias("last"))
    changed = lines.join(last, "site_id").withColumn("qty", F.when(F.col("order_ts") > F.date_sub("last", 27), F.col("qty") * 50).otherwise(F.col("qty")))
    key = lambda frame: {(r.site_id, r.item_name, r.sale_date): r.forecast_units for r in frame[frame.is_test].itertuples()}
    assert key(demand_forecast(changed, menu).toPandas()) == key(rows)
    print("squared error over that of weekday means:", ours / plain)
