"""Validation of the cleaned tables and data-quality scoring.

Checks are profiled with one aggregation per table and site; each check is
then a struct that is present only when it fires, and the fired checks are
exploded into one row each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulytics.functions.categories import mentions
from menulytics.operators.cleaning import INGEST_BOOKINGS_SQL
from menulytics.operators.performance import ITEM_TABLES_SQL


def _fired(df: DataFrame, checks: list[tuple[Column, str, str, Column]]) -> DataFrame:
    """One row per (site_id, check) whose condition holds."""
    structs = [F.when(cond, F.struct(F.lit(name).alias("check"), F.lit(sev).alias("severity"),
                                     count.cast("long").alias("count")))
               for cond, name, sev, count in checks]
    return df.select("site_id", F.inline(F.array_compact(F.array(*structs))))


def _menu_profile(lines_sites: DataFrame, menu: DataFrame) -> DataFrame:
    names = menu.groupBy("site_id", "item_name").agg(F.count(F.lit(1)).alias("_n"))
    dup = names.groupBy("site_id").agg(F.count_if(F.col("_n") > 1).alias("duplicate_names"))
    prof = menu.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sell_price") <= 0).alias("price_not_positive"),
        F.count_if((F.col("cost_per_unit") > F.col("sell_price")) & (F.col("sell_price") > 0)).alias("cost_above_price"),
        F.count_if(mentions("category", "main")).alias("mains_rows"),
        F.avg("sell_price").alias("avg_price"), F.min("sell_price").alias("min_price"),
        F.max("sell_price").alias("max_price"),
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.count_if(F.col("sell_price").isNull() | F.col("cost_per_unit").isNull()).alias("missing_price_count"),
        F.percentile(F.when(F.col("sell_price") > 0, F.col("sell_price")), 0.99).alias("_p99"))
    return lines_sites.join(prof, "site_id", "left").join(dup, "site_id", "left").fillna(
        0, ["rows", "price_not_positive", "cost_above_price", "mains_rows", "duplicate_names", "missing_price_count"])


def validate_menu(lines_sites: DataFrame, menu: DataFrame) -> DataFrame:
    """Errors and warnings raised on each 'lines' site's clean menu."""
    p = _menu_profile(lines_sites, menu)
    has = F.col("rows") > 0
    return _fired(p, [
        (~has, "menu_empty", "error", F.lit(0)),
        (has & (F.col("price_not_positive") > 0), "price_not_positive", "warning", F.col("price_not_positive")),
        (has & (F.col("cost_above_price") > 0), "cost_above_price", "warning", F.col("cost_above_price")),
        (has & (F.col("duplicate_names") > 0), "duplicate_names", "warning", F.col("duplicate_names")),
        (has & (F.col("mains_rows") == 0), "no_mains", "warning", F.lit(0)),
    ])


def _lines_profile(lines_sites: DataFrame, item_days: DataFrame, costed_waste: DataFrame) -> DataFrame:
    prof = item_days.groupBy("site_id").agg(
        F.sum("lines").alias("lines"), F.sum(F.when(F.col("matched"), 0).otherwise(F.col("lines"))).alias("unmatched"),
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
        F.countDistinct("sale_date").alias("days"),
        F.count_if(F.col("qty") <= 0).alias("qty_not_positive"))
    waste = costed_waste.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("waste_rows"), F.sum("waste_cost").alias("waste_total"))
    df = lines_sites.join(prof, "site_id", "left").join(waste, "site_id", "left").fillna(
        0, ["lines", "unmatched", "days", "qty_not_positive", "waste_rows"]).fillna(0.0, ["waste_total"])
    return df.withColumn("days_span", F.timestamp_diff("DAY", F.col("first_order"), F.col("last_order")))


def validate_orders(lines_sites: DataFrame, item_days: DataFrame, costed_waste: DataFrame) -> DataFrame:
    """Errors, warnings and notes raised on each 'lines' site's clean sales, given as matched item days."""
    p = _lines_profile(lines_sites, item_days, costed_waste)
    n, has = F.col("lines"), F.col("lines") > 0
    return _fired(p, [
        (~has, "orders_empty", "error", F.lit(0)),
        (has & (n < 100), "few_orders", "warning", n),
        (has & (n >= 100) & (n < 500), "some_orders", "info", n),
        (has & (F.col("days_span") < 30), "short_span", "warning", F.col("days_span")),
        (has & (F.col("unmatched") > 0), "orphan_items", "warning", F.col("unmatched")),
        (F.col("waste_rows") == 0, "no_waste", "info", F.lit(0)),
    ])


def validation_summary(lines_sites: DataFrame, menu: DataFrame, item_days: DataFrame, costed_waste: DataFrame,
                       menu_findings: DataFrame, order_findings: DataFrame) -> DataFrame:
    """Per 'lines' site: whether the cleaned data may be analysed, with the
    menu, sales, waste and category facts validation reports."""
    m = _menu_profile(lines_sites, menu)
    o = _lines_profile(lines_sites, item_days, costed_waste)
    errors = (menu_findings.unionByName(order_findings).where(F.col("severity") == "error")
              .groupBy("site_id").agg(F.count(F.lit(1)).alias("_errors")))
    df = m.join(o, "site_id").join(errors, "site_id", "left")
    return df.select(
        "site_id", F.col("_errors").isNull().alias("valid"), F.col("rows").alias("menu_items"), "avg_price",
        "min_price", "max_price", F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        F.col("mains_rows").alias("mains_items_matched"), F.col("lines").alias("total_orders"), "first_order",
        "last_order", "days_span", (F.col("waste_rows") > 0).alias("has_waste_data"),
        F.col("waste_total").alias("total_waste"))


def data_quality_report(lines_sites: DataFrame, menu: DataFrame, item_days: DataFrame, costed_waste: DataFrame,
                        roster: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per 'lines' site: row counts of the five sources, date coverage and
    gaps, and counts of price and quantity problems."""
    m = _menu_profile(lines_sites, menu)
    o = _lines_profile(lines_sites, item_days, costed_waste)
    staff = roster.groupBy("site_id").agg(F.count(F.lit(1)).alias("staff_row_count"))
    book = bookings.groupBy("site_id").agg(F.count(F.lit(1)).alias("bookings_row_count"))
    suspicious = menu.join(m.select("site_id", "_p99"), "site_id").groupBy("site_id").agg(
        F.count_if(F.col("sell_price") > F.lit(1.5) * F.col("_p99")).alias("suspicious_high_price_count"))
    df = (m.join(o, "site_id").join(staff, "site_id", "left").join(book, "site_id", "left")
          .join(suspicious, "site_id", "left")
          .fillna(0, ["staff_row_count", "bookings_row_count", "suspicious_high_price_count"]))
    gaps = F.coalesce(F.datediff(F.to_date("last_order"), F.to_date("first_order")) + 1 > F.col("days"), F.lit(False))
    return df.select(
        "site_id", F.col("lines").alias("orders_row_count"), F.col("rows").alias("menu_item_count"),
        F.col("waste_rows").alias("waste_row_count"), "staff_row_count", "bookings_row_count",
        F.col("first_order").alias("date_min"), F.col("last_order").alias("date_max"),
        F.col("days").alias("num_days_covered"), gaps.alias("has_gaps_in_days"), "missing_price_count",
        F.col("price_not_positive").alias("zero_or_negative_price_count"), "suspicious_high_price_count",
        F.col("qty_not_positive").alias("zero_or_negative_qty_count"))


def data_quality_notes(report: DataFrame) -> DataFrame:
    """The ordered data-quality notes of each site."""
    sales = F.col("orders_row_count") > 0
    problems = [
        (F.col("has_gaps_in_days"), "gaps"),
        (F.col("missing_price_count") > 0, "missing_price"),
        (F.col("zero_or_negative_price_count") > 0, "non_positive_price"),
        (F.col("zero_or_negative_qty_count") > 0, "non_positive_qty"),
        (F.col("suspicious_high_price_count") > 0, "high_price"),
    ]
    any_problem = F.lit(False)
    for cond, _ in problems:
        any_problem = any_problem | cond
    notes = [F.when(~sales, F.lit("no_sales")).otherwise(F.lit("coverage"))]
    notes += [F.when(cond, F.lit(name)) for cond, name in problems]
    notes.append(F.when(sales & ~any_problem, F.lit("all_clear")))
    df = report.select("site_id", F.posexplode(F.array_compact(F.array(*notes))).alias("pos", "note"))
    return df.select("site_id", (F.col("pos") + 1).cast("int").alias("position"), "note")


def reliability_score(report: DataFrame) -> DataFrame:
    """A 0-100 reliability score of each site's data, its level and the
    penalties behind it."""
    rows, days = F.col("orders_row_count"), F.col("num_days_covered")
    penalties = [
        (rows < 5000, "sales_very_low", 20), ((rows >= 5000) & (rows < 20000), "sales_low", 10),
        (days < 90, "days_very_short", 20), ((days >= 90) & (days < 180), "days_short", 10),
        (F.col("has_gaps_in_days"), "gaps", 10),
        (F.col("menu_item_count") == 0, "no_menu", 5), (F.col("waste_row_count") == 0, "no_waste", 5),
        (F.col("staff_row_count") == 0, "no_staff", 5), (F.col("bookings_row_count") == 0, "no_bookings", 5),
    ]
    total = sum((F.when(c, F.lit(p)).otherwise(F.lit(0)) for c, _, p in penalties), F.lit(0))
    score = F.least(F.greatest(F.lit(100.0) - total, F.lit(0.0)), F.lit(100.0))
    codes = F.array_compact(F.array(*[F.when(c, F.lit(code)) for c, code, _ in penalties]))
    df = report.select("site_id", score.alias("score"), codes.alias("penalties"))
    level = F.when(F.col("score") >= 80, "high").when(F.col("score") >= 60, "medium").otherwise("low")
    return df.select("site_id", "score", level.alias("level"), "penalties")


def reconcile_totals(topline: DataFrame, categories: DataFrame) -> DataFrame:
    """Per site: do the topline units and revenue agree with the category
    summary totals?"""
    cats = categories.groupBy("site_id").agg(
        F.sum("units_sold").alias("category_units"), F.sum("total_revenue").alias("category_revenue"))
    df = cats.join(topline.select("site_id", F.col("total_units_sold").alias("topline_units"),
                                  F.col("total_revenue").alias("topline_revenue")), "site_id", "left")
    tu, cu, tr, cr = F.col("topline_units"), F.col("category_units"), F.col("topline_revenue"), F.col("category_revenue")
    units_bad = ((tu == 0) & (cu > 0)) | (F.abs(tu - cu) > 2)
    diff = F.abs(tr - cr)
    rev_bad = ((tr == 0) & (cr > 0)) | ((tr > 0) & (diff > 1) & (diff > F.lit(0.001) * tr))
    return df.select("site_id", "topline_units", "category_units", "topline_revenue", "category_revenue",
                     F.coalesce(units_bad, F.lit(False)).alias("units_mismatch"),
                     F.coalesce(rev_bad, F.lit(False)).alias("revenue_mismatch"))


# ---------------------------------------------------------------- reference SQL

QUALITY_TABLES_SQL = ITEM_TABLES_SQL + f""",
current_bookings AS ({INGEST_BOOKINGS_SQL}),
lines_sites AS (SELECT site_id FROM sites WHERE feed = 'lines'),
menu_profile AS (
  SELECT s.site_id, count(m.item_name) AS rows, count(*) FILTER (WHERE m.sell_price <= 0) AS price_not_positive,
         count(*) FILTER (WHERE m.cost_per_unit > m.sell_price AND m.sell_price > 0) AS cost_above_price,
         count(*) FILTER (WHERE contains(lower(m.category), 'main')) AS mains_rows,
         avg(m.sell_price) AS avg_price, min(m.sell_price) AS min_price, max(m.sell_price) AS max_price,
         coalesce(list_sort(list_distinct(list(m.category))), []) AS categories,
         count(*) FILTER (WHERE m.item_name IS NOT NULL AND (m.sell_price IS NULL OR m.cost_per_unit IS NULL))
           AS missing_price_count,
         quantile_cont(m.sell_price, 0.99) FILTER (WHERE m.sell_price > 0) AS p99,
         coalesce((SELECT count(*) FROM (SELECT item_name FROM clean_menu x WHERE x.site_id = s.site_id GROUP BY item_name
                                         HAVING count(*) > 1)), 0) AS duplicate_names
  FROM lines_sites s LEFT JOIN clean_menu m USING (site_id) GROUP BY s.site_id),
lines_profile AS (
  SELECT s.site_id, count(l.order_id) AS lines, count(*) FILTER (WHERE NOT l.matched) AS unmatched,
         min(l.order_ts) AS first_order, max(l.order_ts) AS last_order,
         count(DISTINCT CAST(l.order_ts AS DATE)) AS days, count(*) FILTER (WHERE l.qty <= 0) AS qty_not_positive,
         coalesce((SELECT count(*) FROM cost_waste w WHERE w.site_id = s.site_id), 0) AS waste_rows,
         coalesce((SELECT sum(waste_cost) FROM cost_waste w WHERE w.site_id = s.site_id), 0.0) AS waste_total,
         date_diff('day', min(l.order_ts), max(l.order_ts))
           - CASE WHEN max(l.order_ts)::TIME < min(l.order_ts)::TIME THEN 1 ELSE 0 END AS days_span
  FROM lines_sites s LEFT JOIN clean_order_lines l USING (site_id) GROUP BY s.site_id),
menu_checks AS (
  SELECT site_id, 'menu_empty' AS "check", 'error' AS severity, 0 AS count FROM menu_profile WHERE rows = 0
  UNION ALL SELECT site_id, 'price_not_positive', 'warning', price_not_positive FROM menu_profile
    WHERE rows > 0 AND price_not_positive > 0
  UNION ALL SELECT site_id, 'cost_above_price', 'warning', cost_above_price FROM menu_profile
    WHERE rows > 0 AND cost_above_price > 0
  UNION ALL SELECT site_id, 'duplicate_names', 'warning', duplicate_names FROM menu_profile
    WHERE rows > 0 AND duplicate_names > 0
  UNION ALL SELECT site_id, 'no_mains', 'warning', 0 FROM menu_profile WHERE rows > 0 AND mains_rows = 0),
order_checks AS (
  SELECT site_id, 'orders_empty' AS "check", 'error' AS severity, 0 AS count FROM lines_profile WHERE lines = 0
  UNION ALL SELECT site_id, 'few_orders', 'warning', lines FROM lines_profile WHERE lines > 0 AND lines < 100
  UNION ALL SELECT site_id, 'some_orders', 'info', lines FROM lines_profile WHERE lines >= 100 AND lines < 500
  UNION ALL SELECT site_id, 'short_span', 'warning', days_span FROM lines_profile WHERE lines > 0 AND days_span < 30
  UNION ALL SELECT site_id, 'orphan_items', 'warning', unmatched FROM lines_profile WHERE lines > 0 AND unmatched > 0
  UNION ALL SELECT site_id, 'no_waste', 'info', 0 FROM lines_profile WHERE waste_rows = 0),
quality_report AS (
  SELECT m.site_id, o.lines AS orders_row_count, m.rows AS menu_item_count, o.waste_rows AS waste_row_count,
         coalesce((SELECT count(*) FROM staff_roster r WHERE r.site_id = m.site_id), 0) AS staff_row_count,
         coalesce((SELECT count(*) FROM current_bookings b WHERE b.site_id = m.site_id), 0) AS bookings_row_count,
         o.first_order AS date_min, o.last_order AS date_max, o.days AS num_days_covered,
         coalesce(date_diff('day', CAST(o.first_order AS DATE), CAST(o.last_order AS DATE)) + 1 > o.days, false)
           AS has_gaps_in_days,
         m.missing_price_count, m.price_not_positive AS zero_or_negative_price_count,
         coalesce((SELECT count(*) FROM clean_menu x WHERE x.site_id = m.site_id AND x.sell_price > 1.5 * m.p99), 0)
           AS suspicious_high_price_count,
         o.qty_not_positive AS zero_or_negative_qty_count
  FROM menu_profile m JOIN lines_profile o USING (site_id)),
reliability AS (
  SELECT site_id, CAST(least(greatest(100.0
           - CASE WHEN orders_row_count < 5000 THEN 20 WHEN orders_row_count < 20000 THEN 10 ELSE 0 END
           - CASE WHEN num_days_covered < 90 THEN 20 WHEN num_days_covered < 180 THEN 10 ELSE 0 END
           - CASE WHEN has_gaps_in_days THEN 10 ELSE 0 END - CASE WHEN menu_item_count = 0 THEN 5 ELSE 0 END
           - CASE WHEN waste_row_count = 0 THEN 5 ELSE 0 END - CASE WHEN staff_row_count = 0 THEN 5 ELSE 0 END
           - CASE WHEN bookings_row_count = 0 THEN 5 ELSE 0 END, 0.0), 100.0) AS DOUBLE) AS score,
         list_filter([CASE WHEN orders_row_count < 5000 THEN 'sales_very_low' END,
                      CASE WHEN orders_row_count >= 5000 AND orders_row_count < 20000 THEN 'sales_low' END,
                      CASE WHEN num_days_covered < 90 THEN 'days_very_short' END,
                      CASE WHEN num_days_covered >= 90 AND num_days_covered < 180 THEN 'days_short' END,
                      CASE WHEN has_gaps_in_days THEN 'gaps' END, CASE WHEN menu_item_count = 0 THEN 'no_menu' END,
                      CASE WHEN waste_row_count = 0 THEN 'no_waste' END, CASE WHEN staff_row_count = 0 THEN 'no_staff' END,
                      CASE WHEN bookings_row_count = 0 THEN 'no_bookings' END], lambda x: x IS NOT NULL) AS penalties
  FROM quality_report)
"""
VALIDATE_MENU_SQL = QUALITY_TABLES_SQL + "SELECT * FROM menu_checks"
VALIDATE_ORDERS_SQL = QUALITY_TABLES_SQL + "SELECT * FROM order_checks"
VALIDATION_SUMMARY_SQL = QUALITY_TABLES_SQL + """
SELECT m.site_id,
       NOT EXISTS (SELECT 1 FROM (SELECT * FROM menu_checks UNION ALL SELECT * FROM order_checks) f
                   WHERE f.site_id = m.site_id AND f.severity = 'error') AS valid,
       m.rows AS menu_items, m.avg_price, m.min_price, m.max_price, m.categories, m.mains_rows AS mains_items_matched,
       o.lines AS total_orders, o.first_order, o.last_order, o.days_span, o.waste_rows > 0 AS has_waste_data,
       o.waste_total AS total_waste
FROM menu_profile m JOIN lines_profile o USING (site_id)"""
DATA_QUALITY_REPORT_SQL = QUALITY_TABLES_SQL + "SELECT * FROM quality_report"
RELIABILITY_SCORE_SQL = QUALITY_TABLES_SQL + """
SELECT site_id, score, CASE WHEN score >= 80 THEN 'high' WHEN score >= 60 THEN 'medium' ELSE 'low' END AS level, penalties
FROM reliability"""
DATA_QUALITY_NOTES_SQL = QUALITY_TABLES_SQL + """
SELECT site_id, CAST(generate_subscripts(notes, 1) AS INTEGER) AS position, unnest(notes) AS note
FROM (SELECT site_id, list_filter([
        CASE WHEN orders_row_count = 0 THEN 'no_sales' ELSE 'coverage' END,
        CASE WHEN has_gaps_in_days THEN 'gaps' END, CASE WHEN missing_price_count > 0 THEN 'missing_price' END,
        CASE WHEN zero_or_negative_price_count > 0 THEN 'non_positive_price' END,
        CASE WHEN zero_or_negative_qty_count > 0 THEN 'non_positive_qty' END,
        CASE WHEN suspicious_high_price_count > 0 THEN 'high_price' END,
        CASE WHEN orders_row_count > 0 AND NOT (has_gaps_in_days OR missing_price_count > 0
             OR zero_or_negative_price_count > 0 OR zero_or_negative_qty_count > 0 OR suspicious_high_price_count > 0)
             THEN 'all_clear' END], lambda x: x IS NOT NULL) AS notes FROM quality_report)"""
RECONCILE_TOTALS_SQL = QUALITY_TABLES_SQL + """
SELECT c.site_id, t.total_units_sold AS topline_units, c.cu AS category_units, t.total_revenue AS topline_revenue,
       c.cr AS category_revenue,
       coalesce((t.total_units_sold = 0 AND c.cu > 0) OR abs(t.total_units_sold - c.cu) > 2, false) AS units_mismatch,
       coalesce((t.total_revenue = 0 AND c.cr > 0)
                OR (t.total_revenue > 0 AND abs(t.total_revenue - c.cr) > 1 AND abs(t.total_revenue - c.cr) > 0.001 * t.total_revenue),
                false) AS revenue_mismatch
FROM (SELECT site_id, CAST(sum(units_sold) AS BIGINT) AS cu, sum(total_revenue) AS cr FROM category_summary GROUP BY site_id) c
LEFT JOIN topline t USING (site_id)"""
