"""Column expressions on small rows, odd ones included."""

from __future__ import annotations

from datetime import datetime

import pytest

from menulytics.functions.categories import canonical_category
from menulytics.functions.dates import ORDER_LINE_LAYOUTS, POS_LAYOUTS, parse_timestamp
from menulytics.functions.numbers import div0, parse_money, plain_decimal, round_half_even
from menulytics.functions.text import short_label, strip
from menulytics.operators.cleaning import normalize_status


def _values(spark, rows, expr, schema="v string"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_plain_decimal(spark):
    rows = ["1", " 2 ", "2.0", "1.5", "-1", "0", ".5", "5.", "two", "", None, "1e3", "nan", "inf", "1.2.3", "+1"]
    got = _values(spark, rows, plain_decimal("v"))
    assert got == [1.0, 2.0, 2.0, 1.5, -1.0, 0.0, 0.5, 5.0, None, None, None, None, None, None, None, None]


def test_parse_money(spark):
    rows = ["12.50", "£1,250.00", "GBP 9.00", " 12.5 ", "TBC", "", None, "usd 3", "€4", "$1,000", "1E3", "nan",
            "Gbp\t7.25"]
    got = _values(spark, rows, parse_money("v"))
    assert got == [12.5, 1250.0, 9.0, 12.5, None, None, None, 3.0, 4.0, 1000.0, None, None, 7.25]


def test_round_half_even_matches_numpy(spark):
    import numpy as np
    rows = [1.015, 2.675, 0.125, 0.135, -1.005, 10.0, 1e-9, 123.455]
    got = _values(spark, rows, round_half_even("v", 2), "v double")
    assert got == [float(np.round(x, 2)) for x in rows]
    assert _values(spark, [0.5, 1.5, 2.5, -0.5], round_half_even("v"), "v double") == [0.0, 2.0, 2.0, -0.0]


def test_div0(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0), (1.0, -1.0), (None, 1.0)], "a double, b double")
    assert [r[0] for r in df.select(div0("a", "b")).collect()] == [0.5, 0.0, 0.0, None]


def test_order_line_layouts(spark):
    rows = [" 2024-03-05 18:42:00\t", "2024-03-05T18:42:00", "2024-03-05", "03/05/2024 18:42", "25/03/2024 18:42",
            "2024-13-45", "N/A", "", None, "2024-02-30 10:00:00", "2024-3-5 18:42:00", "2024-03-05 18:42"]
    got = _values(spark, rows, parse_timestamp("v", ORDER_LINE_LAYOUTS))
    assert got == [datetime(2024, 3, 5, 18, 42), datetime(2024, 3, 5, 18, 42), datetime(2024, 3, 5),
                   datetime(2024, 3, 5, 18, 42), datetime(2024, 3, 25, 18, 42), None, None, None, None, None, None,
                   None]


def test_pos_layouts_skip_iso_t_and_date_only(spark):
    got = _values(spark, ["2024-03-05T18:42:00", "2024-03-05", "2024-03-05 18:42:00"], parse_timestamp("v", POS_LAYOUTS))
    assert got == [None, None, datetime(2024, 3, 5, 18, 42)]


@pytest.mark.parametrize("raw,expected", [
    ("MAINS", "Mains"), ("Main Dishes", "Mains"), ("entrees", "Mains"), ("mainss", "Mains"), ("  Sweets\t", "Desserts"),
    ("Appetiser", "Starters"), ("sidess", "Sides"), ("Bar", "Bar"), ("breakfast specials", "Breakfast Specials"),
    ("hot-pot", "Hot-Pot"), ("", "Uncategorized"), ("  ", "Uncategorized"), (None, "Uncategorized"),
    ("PUDDINGS", "Puddings"), ("beverage", "Drinks"),
])
def test_canonical_category(raw, expected):
    assert canonical_category(raw) == expected


def test_category_udf_over_distinct_spellings(spark):
    from menulytics.functions.categories import category_map
    df = spark.createDataFrame([("MAINS",), ("MAINS",), (None,), ("mainss",), ("Bar",)], "category string")
    got = {r.raw_category: r.category for r in category_map(df).collect()}
    assert got == {"MAINS": "Mains", None: "Uncategorized", "mainss": "Mains", "Bar": "Bar"}


def test_booking_status(spark):
    rows = ["Arrived", " show ", "Seated", "Booked", "No-show", "no_show", "NO SHOW", "Cancelled", "cancelled", None,
            "later"]
    got = _values(spark, rows, normalize_status("v"))
    assert got == ["Arrived", "Arrived", "Arrived", "Booked", "No-show", "No-show", "No-show", "Cancelled",
                   "Cancelled", None, None]


def test_strip_and_label(spark):
    assert _values(spark, ["\t Fresh Lager\t", "x"], strip("v")) == ["Fresh Lager", "x"]
    names = ["Short name", "A name that is longer than twenty-two", "Exactly twenty-two ch"]
    assert _values(spark, names, short_label("v")) == ["Short name", "A name that is long...", "Exactly twenty-two ch"]


def test_second_sixty_and_huge_quantities_are_unreadable(spark):
    from menulytics.functions.dates import parse_timestamp
    from menulytics.functions.numbers import plain_decimal

    rows = spark.createDataFrame([("2024-03-05 18:42:60", "99999999999999999999"), ("2024-03-05 18:42:59", "2.0")], "t string, q string")
    got = rows.select(parse_timestamp("t").isNotNull(), plain_decimal("q").try_cast("long")).collect()
    assert [tuple(r) for r in got] == [(False, None), (True, 2)]
